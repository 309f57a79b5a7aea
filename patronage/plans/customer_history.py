"""Jobs that follow customers over time: purchase cohorts, profile versions and moves between segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import aggregates as agg
from ..operators import cleaning as cl
from ..operators import features as fe
from ..operators import segmentation as sg
from ..operators.affinity import brand_affinity as brands_bought_together
from ..operators.backtest import dormancy_backtest
from ..operators.reconciliation import profile_totals
from ..session import scratch_path
from ..sources.sinks import read_version, write_version
from ..sources.tables import PROFILES, TRANSACTIONS, read_raw
from . import customer_tables as ct
from .segments import segmentation_run

TRACKED_LABELS = ("Membership_Tier", "Churn_Risk", "Customer_Health")
MIGRATION_START = dt.date(2026, 4, 1)


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """For every month of first purchase and every month since: its customers, those who bought, and
    what they spent. Rows without a customer or a date are left out."""
    # One row per customer and month, so a customer with very many purchases is small before the window.
    months = purchases.where("Customer_ID != '' AND Transaction_Date IS NOT NULL").groupBy(
        "Customer_ID", F.trunc("Transaction_Date", "month").alias("month")).agg(F.sum("Purchase_Amount").alias("spend"))
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("Customer_ID"))).groupBy(
        "cohort_month", "month").agg(F.count(F.lit(1)).alias("active"), F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"))
    sizes = cohorts.where("month = cohort_month").select("cohort_month", F.col("active").alias("cohort_size"))
    every = sizes.crossJoin(cohorts.agg(F.max("month").alias("latest"))).withColumn(
        "month", F.explode(F.expr("sequence(cohort_month, latest, interval 1 month)")))
    active = F.coalesce("active", F.lit(0))
    return every.join(cohorts, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"), "cohort_size",
        active.alias("active_customers"), (active / F.col("cohort_size")).alias("retention"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"))


def purchase_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many customers of each first-purchase month still buy in later months, and what they spend."""
    return cohort_retention(ct.clean_transactions(spark, base))


def brand_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Which brands the same customers buy, for cross-selling offers."""
    return brands_bought_together(ct.clean_transactions(spark, base))


def dormancy_rule_backtest(spark: SparkSession, base: str) -> DataFrame:
    """How many of the customers that the dormancy rule would have flagged at past month starts bought again."""
    return dormancy_backtest(ct.clean_transactions(spark, base))


def profile_totals_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Each profile's six-month totals beside those of the transaction history."""
    return profile_totals(cl.parse_transactions(read_raw(spark, base, TRANSACTIONS)), cl.parse_profiles(read_raw(spark, base, PROFILES)))


def one_row_per_version(versions: DataFrame) -> DataFrame:
    """Customer_ID, valid_from and the tracked labels; of several rows with one time the one with the
    smallest labels (nulls last) counts."""
    order = [x for c in TRACKED_LABELS for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    return versions.groupBy("Customer_ID", "valid_from").agg(F.min(F.struct(*order)).alias("v")).select(
        "Customer_ID", "valid_from", *[F.col(f"v.{c}").alias(c) for c in TRACKED_LABELS])


def version_history(versions: DataFrame) -> DataFrame:
    """The period in which each version held, and which labels it changed."""
    by_time = Window.partitionBy("Customer_ID").orderBy("valid_from")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.lag(c).over(by_time)), F.lit(c)) for c in TRACKED_LABELS]))
    valid_to = F.lead("valid_from").over(by_time)
    return versions.select(
        "Customer_ID", "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"), *TRACKED_LABELS,
        F.when(F.row_number().over(by_time) == 1, F.array().cast("array<string>")).otherwise(changed).alias("changed"))


def profile_version_history(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Every profile version with its period of validity and what it changed.

    The versions are merged into the history stored at ``table`` (a new one if not given). Periods follow
    from the set of versions alone, so late, repeated and reordered deliveries give the same history."""
    table = table or scratch_path(spark, "profile-versions")
    new = ct.clean_profiles(spark, base).select("Customer_ID", F.col("Updated_At").alias("valid_from"), *TRACKED_LABELS)
    known = read_version(spark, table)
    merged = one_row_per_version(new if known is None else known.unionByName(new))
    return version_history(write_version(merged, table))


def segment_migration(spark: SparkSession, base: str, since: dt.date = MIGRATION_START, model: str | None = None) -> DataFrame:
    """How many customers moved between segments: by their purchases before ``since``, and by all.

    ``model`` is a saved segment model; without one the session's segmentation is saved first. Both
    placements load it and fit nothing."""
    if not model:
        model = scratch_path(spark, "segment-model")
        segmentation_run(spark, base).model().save(spark, model)
    segments = sg.SegmentModel.load(spark, model)
    earlier = agg.transaction_aggregates(ct.clean_transactions(spark, base).where(F.col("Transaction_Date") < F.lit(since)))
    profiles = ct.current_profiles(spark, base).join(earlier.select("Customer_ID"), "Customer_ID", "left_semi")

    def placed(features: DataFrame, side: str) -> DataFrame:
        return segments.place(features.select("Customer_ID", *sg.SEGMENT_FEATURES)).select(
            "Customer_ID", F.col("cluster_id").alias(f"{side}_cluster"), F.col("persona").alias(f"{side}_persona"))

    moves = placed(fe.customer_features(profiles, earlier), "from").join(
        placed(ct.customer_features(spark, base), "to"), "Customer_ID").groupBy(
        "from_cluster", "from_persona", "to_cluster", "to_persona").agg(F.count(F.lit(1)).alias("customers"))
    return moves.withColumn("share", F.col("customers") / F.sum("customers").over(Window.partitionBy("from_cluster")))
