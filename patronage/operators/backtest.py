"""Judging a rule about customers as of many past dates in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .features import DORMANT_AFTER_DAYS


def dormancy_backtest(purchases: DataFrame, dormant_days: int = DORMANT_AFTER_DAYS) -> DataFrame:
    """At each past month start: how many customers the dormancy rule flags or not, and how many of either
    bought in the month that begins there. ``purchases`` has Customer_ID and Transaction_Date.

    A customer is one row for each month with purchases. Between one such month and the next the last purchase
    stays the same, so customers who share both are counted together before the month starts are listed.
    """
    months = purchases.where("Customer_ID != '' AND Transaction_Date IS NOT NULL").groupBy(
        "Customer_ID", F.trunc("Transaction_Date", "month").alias("month")).agg(F.max(F.to_date("Transaction_Date")).alias("last_day"))
    following = F.lead("month").over(Window.partitionBy("Customer_ID").orderBy("month"))
    spells = months.withColumn("next_month", following).groupBy("month", "last_day", "next_month").agg(F.count(F.lit(1)).alias("n"))
    latest = months.agg(F.max("month").alias("latest"))
    until = F.coalesce("next_month", "latest")
    starts = spells.crossJoin(latest).where(until > F.col("month")).withColumn("until", until).withColumn(
        "cutoff", F.explode(F.expr("sequence(add_months(month, 1), until, interval 1 month)")))
    flag = (F.datediff("cutoff", "last_day") > dormant_days).cast("int").alias("dormancy_flag")
    returned = F.coalesce(F.sum(F.when(F.col("cutoff") == F.col("next_month"), F.col("n"))), F.lit(0))
    return starts.groupBy("cutoff", flag).agg(F.sum("n").alias("customers"), returned.alias("returned")).withColumn(
        "return_share", F.col("returned") / F.col("customers"))


# Reference SQL (DuckDB) over a view ``clean_transactions``: every customer at every month start.
DORMANCY_BACKTEST_SQL = f"""
WITH rows AS (SELECT Customer_ID, Transaction_Date::DATE AS d FROM clean_transactions WHERE Customer_ID <> '' AND Transaction_Date IS NOT NULL),
cutoffs AS (
  SELECT unnest(generate_series(date_trunc('month', min(d)) + INTERVAL 1 MONTH, date_trunc('month', max(d)), INTERVAL 1 MONTH))::DATE AS cutoff FROM rows
),
judged AS (
  SELECT cutoff, Customer_ID, CAST(cutoff - max(d) FILTER (d < cutoff) > {DORMANT_AFTER_DAYS} AS INT) AS dormancy_flag,
    bool_or(d >= cutoff AND d < cutoff + INTERVAL 1 MONTH) AS back
  FROM rows CROSS JOIN cutoffs GROUP BY cutoff, Customer_ID HAVING min(d) < cutoff
)
SELECT cutoff, dormancy_flag, count(*) AS customers, count(*) FILTER (back) AS returned, count(*) FILTER (back) / count(*) AS return_share
FROM judged GROUP BY cutoff, dormancy_flag
"""
