"""Sketch-based variants for histories too large for exact distinct counts and quantiles:
HyperLogLog++ distinct counts and Greenwald-Khanna quantiles, both merged from per-partition
sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (target: within 5 %).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 100_000


def distinct_customers_by_category(clean: DataFrame) -> DataFrame:
    valid = clean.where(F.col("Customer_ID").isNotNull() & (F.col("Customer_ID") != ""))
    return valid.groupBy("Product_Category").agg(
        F.approx_count_distinct("Customer_ID", DISTINCT_RSD).cast("long").alias("customers"),
        F.count(F.lit(1)).alias("purchases"))


def amount_quartiles_by_tier(clean: DataFrame) -> DataFrame:
    rows = clean.where(F.col("Purchase_Amount").isNotNull())
    q = F.percentile_approx("Purchase_Amount", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return rows.groupBy("Membership_Tier").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "Membership_Tier", "rows", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"))


def approx_quantile(df: DataFrame, column: str, p: float) -> float | None:
    return df.agg(F.percentile_approx(column, p, QUANTILE_ACCURACY).alias("q")).first()["q"]


def approx_medians(df: DataFrame, columns) -> dict[str, float | None]:
    if not columns:
        return {}
    row = df.agg(*[F.percentile_approx(c, 0.5, QUANTILE_ACCURACY).alias(f"m{i}")
                   for i, c in enumerate(columns)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}
