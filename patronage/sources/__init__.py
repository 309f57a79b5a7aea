"""Table sources and sinks: declared raw schemas, loaders, required-column checks, writers."""
