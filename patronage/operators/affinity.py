"""Which brands the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The brands of a customer are paired in blocks of about so many, each in a task of its own.
BLOCK_BRANDS = 1000


def brand_affinity(purchases: DataFrame, block_brands: int = BLOCK_BRANDS) -> DataFrame:
    """For every two brands that a customer of ``purchases`` (Customer_ID, Brand) bought both of: how many did,
    with support, confidence either way and lift.

    Repeated purchases count once. Rows without a customer or a brand are left out. The pairs of a customer with
    very many brands are made in several tasks, and no customer's brands are gathered in one place.
    """
    bought = purchases.where("Customer_ID != '' AND Brand != ''").select("Customer_ID", F.col("Brand").alias("brand")).distinct()
    blocks = bought.groupBy("Customer_ID").agg(F.ceil(F.count(F.lit(1)) / block_brands).alias("blocks"))
    blocked = bought.join(blocks, "Customer_ID")
    # Every first brand meets all second ones in its own block.
    first = blocked.select("Customer_ID", F.col("brand").alias("brand_a"), F.pmod(F.xxhash64("brand"), F.col("blocks")).alias("block"))
    second = blocked.select("Customer_ID", F.col("brand").alias("brand_b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    pairs = first.join(second, ["Customer_ID", "block"]).where("brand_a < brand_b").groupBy("brand_a", "brand_b").agg(
        F.count(F.lit(1)).alias("customers_both"))
    buyers = bought.groupBy("brand").agg(F.count(F.lit(1)).alias("n"))
    customers = blocks.agg(F.count(F.lit(1)).alias("n"))
    both, a, b, n = (F.col(c) for c in ("customers_both", "a", "b", "n"))
    return pairs.join(buyers.select(F.col("brand").alias("brand_a"), F.col("n").alias("a")), "brand_a").join(
        buyers.select(F.col("brand").alias("brand_b"), F.col("n").alias("b")), "brand_b").crossJoin(customers).select(
        "brand_a", "brand_b", "customers_both", (both / n).alias("support"), (both / a).alias("confidence_a_b"),
        (both / b).alias("confidence_b_a"), (both * n / (a.cast("double") * b)).alias("lift"))


# Reference SQL (DuckDB) over a view ``clean_transactions``.
BRAND_AFFINITY_SQL = """
WITH bought AS (SELECT DISTINCT Customer_ID, Brand FROM clean_transactions WHERE Customer_ID <> '' AND Brand <> ''),
buyers AS (SELECT Brand, count(*) AS n FROM bought GROUP BY Brand),
pairs AS (
  SELECT a.Brand AS brand_a, b.Brand AS brand_b, count(*) AS customers_both
  FROM bought a JOIN bought b ON a.Customer_ID = b.Customer_ID AND a.Brand < b.Brand GROUP BY ALL
)
SELECT brand_a, brand_b, customers_both, customers_both / c.n AS support, customers_both / a.n AS confidence_a_b,
  customers_both / b.n AS confidence_b_a, customers_both * c.n / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN buyers a ON a.Brand = brand_a JOIN buyers b ON b.Brand = brand_b
CROSS JOIN (SELECT count(DISTINCT Customer_ID) AS n FROM bought) c
"""
