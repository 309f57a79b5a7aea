"""Comparing the totals that profiles carry with the transactions they should come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cleaning import latest_versions

#: Sums that differ by less are equal.
TOLERANCE = 0.005
#: A profile's totals cover so many months.
MONTHS = 6


def profile_totals(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Purchases and spend of each customer by the profile and by the history, and whether they agree.

    ``history`` has Customer_ID, Transaction_Date and Purchase_Amount; only its last six months count. Of a
    customer's ``profiles`` the latest does; of several the one with the smallest totals. A customer that one
    side lacks has nulls there. status is history_only, profile_only, incomplete (a total is null), agree or differ.
    """
    latest = history.agg(F.max("Transaction_Date").alias("latest"))
    # The latest date is one row; the rest is grouped where it lies.
    recent = history.where("Customer_ID != ''").crossJoin(F.broadcast(latest)).where(
        F.col("Transaction_Date") > F.col("latest") - F.make_ym_interval(F.lit(0), F.lit(MONTHS)))
    bought = recent.groupBy("Customer_ID").agg(F.count(F.lit(1)).alias("history_transactions"),
                                               F.coalesce(F.sum("Purchase_Amount"), F.lit(0.0)).alias("history_spend"))
    totals = ("Total_Transactions_6M", "Total_Spend_6M")
    known = latest_versions(profiles.where("Customer_ID != ''").select("Customer_ID", "Updated_At", *totals), tie_breakers=totals).select(
        "Customer_ID", F.col(totals[0]).alias("profile_transactions"), F.col(totals[1]).alias("profile_spend"), F.lit(True).alias("known"))
    gap = F.col("history_spend") - F.col("profile_spend")
    status = (F.when(F.col("known").isNull(), "history_only").when(F.col("history_transactions").isNull(), "profile_only")
              .when(F.col("profile_transactions").isNull() | F.col("profile_spend").isNull(), "incomplete")
              .when((F.col("profile_transactions") == F.col("history_transactions")) & (F.abs(gap) < TOLERANCE), "agree")
              .otherwise("differ"))
    return known.join(bought, "Customer_ID", "full").select(
        "Customer_ID", "profile_transactions", "history_transactions", "profile_spend", "history_spend",
        gap.alias("spend_gap"), status.alias("status"))


# Reference SQL (DuckDB) over views ``parsed_transactions`` and ``parsed_profiles``.
PROFILE_TOTALS_SQL = f"""
WITH h AS (
  SELECT Customer_ID, count(*) AS history_transactions, coalesce(sum(Purchase_Amount), 0) AS history_spend FROM parsed_transactions
  WHERE Customer_ID <> '' AND Transaction_Date > (SELECT max(Transaction_Date) FROM parsed_transactions) - INTERVAL {MONTHS} MONTH
  GROUP BY Customer_ID
),
p AS (
  SELECT Customer_ID, Total_Transactions_6M AS profile_transactions, Total_Spend_6M AS profile_spend FROM parsed_profiles WHERE Customer_ID <> ''
  QUALIFY row_number() OVER (PARTITION BY Customer_ID ORDER BY Updated_At DESC NULLS LAST, Total_Transactions_6M NULLS LAST, Total_Spend_6M NULLS LAST) = 1
)
SELECT coalesce(p.Customer_ID, h.Customer_ID) AS Customer_ID, profile_transactions, history_transactions, profile_spend, history_spend,
  history_spend - profile_spend AS spend_gap,
  CASE WHEN p.Customer_ID IS NULL THEN 'history_only' WHEN h.Customer_ID IS NULL THEN 'profile_only'
    WHEN profile_transactions IS NULL OR profile_spend IS NULL THEN 'incomplete'
    WHEN profile_transactions = history_transactions AND abs(history_spend - profile_spend) < {TOLERANCE} THEN 'agree' ELSE 'differ' END AS status
FROM p FULL JOIN h ON p.Customer_ID = h.Customer_ID
"""
