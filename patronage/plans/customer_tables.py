"""Jobs that build the cleaned tables, the transaction aggregates and the customer features
from the raw tables under ``base``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates as agg
from ..operators import cleaning as cl
from ..operators import features as fe
from ..session import hadoop_path, scratch_path
from ..sources.sinks import read_version, write_table, write_version
from ..sources.tables import BANK, PROFILES, TRANSACTIONS, read_raw, table_path

# Materialized tables shared by the jobs of one session: (application, table, base, input
# fingerprint) -> DataFrame over files in the checkpoint folder.
_SHARED: dict = {}


def _fingerprint(spark: SparkSession, base: str, tables) -> tuple:
    """Size and last change of the tables' files, on any file system that Spark reads."""
    out = []
    for t in tables:
        path, files = hadoop_path(spark, table_path(spark, base, t))
        found = files.listStatus(path) if files.exists(path) else []
        out.append((t, *sorted((x.getPath().getName(), x.getLen(), x.getModificationTime()) for x in found)))
    return tuple(out)


def shared(spark: SparkSession, base: str, name: str, tables, build):
    """Build a materialized table once per session and input state, then reuse it."""
    key = (spark.sparkContext.applicationId, name, base, _fingerprint(spark, base, tables))
    if key not in _SHARED:
        _SHARED[key] = build()
    return _SHARED[key]


def clear_shared() -> None:
    """Forget the shared tables (the next job rebuilds them)."""
    _SHARED.clear()


def clean_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned card transactions (strip, de-duplicate, parse, median fill)."""
    return shared(spark, base, "clean_transactions", [TRANSACTIONS],
                  lambda: cl.clean_transactions(read_raw(spark, base, TRANSACTIONS)))


def clean_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned profile versions (strip, de-duplicate, parse, median fill)."""
    return shared(spark, base, "clean_profiles", [PROFILES],
                  lambda: cl.clean_profiles(read_raw(spark, base, PROFILES)))


def clean_recommendation_bank(spark: SparkSession, base: str) -> DataFrame:
    """Message bank with stripped text, repeats removed in source order, nulls as ''."""
    return cl.clean_recommendation_bank(read_raw(spark, base, BANK))


def current_profiles(spark: SparkSession, base: str) -> DataFrame:
    """The latest profile version of each customer."""
    return cl.merge_current_profiles(None, clean_profiles(spark, base))


def current_profiles_merge(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Upsert the profile versions into the current-profile table stored at ``table`` (a new one if not
    given) and return it. Merging the same or older versions again changes nothing."""
    table = table or scratch_path(spark, "current-profiles")
    return write_version(cl.merge_current_profiles(read_version(spark, table), clean_profiles(spark, base)), table)


def quarantine_bad_transactions(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Split the raw transactions into two tables under ``output`` (a new folder if not given):
    ``usable_transactions``, unchanged, and ``quarantined_transactions`` with the first failed check,
    which is returned."""
    output = output or scratch_path(spark, "quarantine")
    usable, bad = cl.split_quarantine(read_raw(spark, base, TRANSACTIONS))
    write_table(usable, f"{output}/usable_transactions")
    return spark.read.parquet(write_table(bad, f"{output}/quarantined_transactions"))


def median_fill_values(spark: SparkSession, base: str) -> DataFrame:
    """The median each numeric column receives during cleaning, or that it stays unfilled."""
    rows = []
    for table, parse, columns in ((TRANSACTIONS, cl.parse_transactions, cl.TX_NUMERIC_COLUMNS),
                                  (PROFILES, cl.parse_profiles, cl.PROFILE_NUMERIC_COLUMNS)):
        parsed = parse(read_raw(spark, base, table))
        for p in cl.median_fill_plan(parsed, columns):
            rows.append((table, p["column"], int(p["null_count"]), float(p["non_null_share"]),
                         bool(p["filled"]), p["median"]))
    return spark.createDataFrame(rows, "table string, column string, null_count bigint, "
                                       "non_null_share double, filled boolean, median double")


def customer_transaction_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """All per-customer transaction aggregates."""
    return agg.transaction_aggregates(clean_transactions(spark, base))


def _aggregate_group(columns):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return customer_transaction_aggregates(spark, base).select("Customer_ID", *columns)
    return job


customer_rfm_aggregates = _aggregate_group(agg.RFM_COLUMNS)
customer_reward_aggregates = _aggregate_group(agg.REWARD_COLUMNS)
customer_engagement_aggregates = _aggregate_group(agg.ENGAGEMENT_COLUMNS)
customer_channel_counts = _aggregate_group(agg.CHANNEL_COLUMNS)
customer_favorites = _aggregate_group(agg.FAVORITE_COLUMNS)
customer_spending_diversity = _aggregate_group(agg.DIVERSITY_COLUMNS)
customer_purchase_interval = _aggregate_group(agg.INTERVAL_COLUMNS)
customer_seasonality = _aggregate_group(agg.SEASONALITY_COLUMNS)


def monthly_category_spend(spark: SparkSession, base: str) -> DataFrame:
    """Spend, purchases and active customers per month and product category."""
    return agg.monthly_category_spend(clean_transactions(spark, base))


def customer_features(spark: SparkSession, base: str, as_of: dt.datetime = fe.DEFAULT_AS_OF) -> DataFrame:
    """Current profile + 43 features per customer."""
    def build():
        profiles = current_profiles(spark, base)
        return fe.customer_features(profiles, customer_transaction_aggregates(spark, base), as_of)
    return shared(spark, base, f"customer_features@{as_of.isoformat()}", [TRANSACTIONS, PROFILES], build)


def features_of(transactions: DataFrame, profiles: DataFrame, as_of: dt.datetime = fe.DEFAULT_AS_OF) -> DataFrame:
    """The feature table of some raw transactions and profiles, such as those known at an earlier time."""
    return fe.customer_features(cl.merge_current_profiles(None, cl.clean_profiles(profiles)),
                                agg.transaction_aggregates(cl.clean_transactions(transactions)), as_of)


def _feature_group(columns):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return customer_features(spark, base).select("Customer_ID", *columns)
    return job


rfm_features = _feature_group(fe.RFM_FEATURES)
reward_features = _feature_group(fe.REWARD_FEATURES)
engagement_features = _feature_group(fe.ENGAGEMENT_FEATURES)
shopping_features = _feature_group(fe.SHOPPING_FEATURES)
value_features = _feature_group(fe.VALUE_FEATURES)
status_scores = _feature_group(fe.STATUS_FEATURES)
derived_flags = _feature_group(fe.FLAG_FEATURES)
