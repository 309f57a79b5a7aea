"""Placing new applicants in the trained segments.

An applicant row becomes a one-row profile; when it carries a parseable purchase date and an
amount, that purchase becomes a one-transaction history whose aggregates follow the regular
aggregate definitions with the purchase day plus one as reference time. Features then follow
the customer feature definitions, are scaled with the training scaling and matched to the
nearest trained centroid; the distance is turned into a 0-100 similarity relative to the
training distances and into a confidence label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip, to_double, to_timestamp_strict
from ..session import materialize
from . import features as fe
from .cleaning import PROFILE_NUMERIC_COLUMNS, strip_text_columns

NEW_CUSTOMER = "new_customer"
CONFIDENCE_LABELS = ((90, "Excellent"), (75, "Strong"), (60, "Moderate"), (40, "Weak Match"))
OUTLIER = "Outlier"
PROFILE_ONLY_COLUMNS = ("Reward_Expiry_Risk", "Upgrade_Readiness", "Customer_Health", "Churn_Risk",
                        "Updated_At")


def applicant_profiles(applicants: DataFrame) -> DataFrame:
    """Trimmed and parsed applicant rows (no median filling), keyed by a row id."""
    df = strip_text_columns(applicants).withColumn("__row", F.monotonically_increasing_id())
    types = {f.name: f.dataType for f in applicants.schema.fields}
    cols = []
    for c in df.columns:
        if c == "Customer_Since":
            cols.append(to_timestamp_strict(c).alias(c))
        elif c in PROFILE_NUMERIC_COLUMNS:
            cols.append(to_double(c, types.get(c)).alias(c))
        else:
            cols.append(F.col(c))
    df = df.select(*cols)
    for c in PROFILE_ONLY_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string" if c != "Updated_At" else "timestamp_ntz"))
    applicant_id = F.when(F.col("Customer_ID").isNull() | (F.col("Customer_ID") == ""),
                          F.lit(NEW_CUSTOMER)).otherwise(F.col("Customer_ID"))
    return df.withColumn("applicant_id", applicant_id)


def single_purchase_aggregates(profiles: DataFrame) -> DataFrame:
    """Aggregates of the one-transaction history of applicants who bring a purchase."""
    ts = to_timestamp_strict(strip("Transaction_Date"))
    amount = F.col("Purchase_Amount").cast("double")
    rows = profiles.select("__row", ts.alias("ts"), amount.alias("amt")).where(
        F.col("ts").isNotNull() & F.col("amt").isNotNull())
    zero, one = F.lit(0.0), F.lit(1)
    return rows.select(
        F.col("__row").cast("string").alias("Customer_ID"),
        one.cast("int").alias("tx_recency"), one.cast("long").alias("tx_frequency"),
        F.col("amt").alias("tx_total_spend"), F.col("amt").alias("tx_aov"),
        zero.alias("tx_rw_earned"), zero.alias("tx_rw_redeemed"), zero.alias("tx_rw_avail"),
        F.lit(0).cast("long").alias("tx_coupon_count"), zero.alias("tx_web_visits"),
        zero.alias("tx_sess_duration"), zero.alias("tx_wishlist"), zero.alias("tx_cart_abandon"),
        F.lit(0).cast("long").alias("tx_email_clicks"), F.lit(0).cast("long").alias("tx_push_clicks"),
        zero.alias("tx_app_opened"), F.lit(0).cast("long").alias("tx_online_cnt"),
        F.lit(0).cast("long").alias("tx_offline_cnt"),
        (F.weekday("ts") >= 5).cast("long").alias("tx_weekend_cnt"),
        F.lit("Unknown").alias("tx_favorite_category"), F.lit("Unknown").alias("tx_favorite_brand"),
        F.lit("Unknown").alias("tx_top_merchant"), F.lit(0).cast("long").alias("tx_category_diversity"),
        F.lit(0).cast("long").alias("tx_brand_diversity"), zero.alias("tx_spending_diversity_score"),
        F.lit(180.0).alias("tx_average_days_between_purchases"), zero.alias("tx_seasonality_score"))


def applicant_features(applicants: DataFrame, as_of=fe.DEFAULT_AS_OF) -> DataFrame:
    """Feature table of applicants: applicant_id, Submitted_At and every customer feature."""
    # Stored once: both sides of the join below must see the same row ids.
    profiles = materialize(applicant_profiles(applicants), "applicants")
    keyed = profiles.withColumn("Customer_ID", F.col("__row").cast("string"))
    base = fe.base_features(keyed.drop("Transaction_Date", "Purchase_Amount"),
                            single_purchase_aggregates(profiles), as_of)
    return base.withColumn("high_value_customer_flag", F.lit(0))


def similarity(distance, d_min: float, d_max: float):
    if d_max <= d_min:
        return F.lit(100.0)
    scaled = (distance - F.lit(d_min)) / F.lit(d_max - d_min)
    return 100.0 * (1 - F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0)))


def confidence(sim):
    out = None
    for bound, label in CONFIDENCE_LABELS:
        out = (F if out is None else out).when(sim >= bound, F.lit(label))
    return out.otherwise(F.lit(OUTLIER))
