"""DataFrame operators of the loyalty workload, one module per stage."""
