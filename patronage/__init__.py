"""patronage: card-loyalty customer analytics expressed as Spark DataFrame plans.

The library turns raw card transactions, loyalty profile versions, a message bank and a
reward catalog into validated and cleaned tables, per-customer transaction aggregates,
a customer feature table, K-Means segments with personas, churn and health forests,
ranked reward recommendations, new-applicant placements, message texts and the summary
tables behind reports. Every step is a DataFrame transformation or a Spark ML fit, so the
same code runs on a laptop and on a cluster.
"""

__all__ = ["session"]
