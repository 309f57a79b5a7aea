"""Customer feature table: current profile left-joined to the transaction aggregates, plus
43 derived features in six groups (recency/frequency/spend, rewards, engagement, shopping
behaviour, value, status scores and flags).

All features are column expressions over the joined row except the high-value flag, whose
75th-percentile threshold is one exact order statistic of the whole table computed by
small aggregation passes (never a window without keys, never a single-task buffer).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sqltext import round_half_up_sql
from ..functions.stats import exact_percentile
from ..functions.text import clip, days_between
from ..session import materialize

DEFAULT_AS_OF = dt.datetime(2026, 7, 1)

RFM_FEATURES = ("recency", "frequency", "monetary", "total_spend", "average_order_value",
                "purchase_frequency", "days_since_last_purchase")
REWARD_FEATURES = ("reward_points_earned", "reward_points_redeemed", "reward_utilization_pct",
                   "coupon_usage_pct", "reward_redemption_rate", "average_reward_per_transaction")
ENGAGEMENT_FEATURES = ("website_visits", "session_duration", "wishlist_added", "cart_abandoned",
                       "email_click_rate", "push_notification_response", "app_usage_score",
                       "customer_engagement_score")
SHOPPING_FEATURES = ("favorite_category", "favorite_brand", "top_merchant", "online_purchase_ratio",
                     "offline_purchase_ratio", "weekend_shopping_ratio", "average_monthly_spend",
                     "seasonality_score", "spending_diversity_score", "category_diversity",
                     "brand_diversity", "average_days_between_purchases")
VALUE_FEATURES = ("customer_lifetime_value", "estimated_annual_spend", "profitability_score")
STATUS_FEATURES = ("customer_health_score", "upgrade_readiness_score", "churn_risk_score",
                   "loyalty_score")
FLAG_FEATURES = ("high_value_customer_flag", "dormancy_flag", "premium_customer_flag")
ALL_FEATURES = (RFM_FEATURES + REWARD_FEATURES + ENGAGEMENT_FEATURES + SHOPPING_FEATURES
                + VALUE_FEATURES + STATUS_FEATURES + FLAG_FEATURES)

# Label scores (exact label match; anything else gets the fallback).
ENGAGEMENT_RANK = {"High": 90.0, "Medium": 60.0, "Low": 30.0}
ENGAGEMENT_RANK_OTHER = 50.0
HEALTH_SCORE = {"Healthy": 100.0, "Stable": 70.0, "Needs Attention": 40.0, "Critical": 10.0}
HEALTH_SCORE_OTHER = 50.0
UPGRADE_SCORE = {"High": 100.0, "Medium": 60.0, "Low": 30.0, "No": 0.0}
UPGRADE_SCORE_OTHER = 0.0
CHURN_SCORE = {"High": 90.0, "Medium": 50.0, "Low": 10.0}
CHURN_SCORE_OTHER = 20.0
TIER_SCORE = {"Bronze": 25.0, "Silver": 50.0, "Gold": 75.0, "Platinum": 100.0}
TIER_SCORE_OTHER = 25.0
PREMIUM_TIERS = ("Gold", "Platinum")

# Percentile of total spend from which a customer counts as high value.
HIGH_VALUE_QUANTILE = 0.75
DORMANT_AFTER_DAYS = 60


# Profile columns whose names equal a feature name up to case. Spark resolves names without
# regard to case, so the feature table carries these profile inputs with a ``profile_`` prefix.
CASE_COLLISIONS = ("Average_Order_Value", "Days_Since_Last_Purchase", "Purchase_Frequency")


def feature_table_name(profile_column: str) -> str:
    return f"profile_{profile_column}" if profile_column in CASE_COLLISIONS else profile_column


def rename_colliding(profiles: DataFrame) -> DataFrame:
    return profiles.withColumnsRenamed({c: feature_table_name(c) for c in CASE_COLLISIONS
                                        if c in profiles.columns})


def label_score(column: str, scores: dict[str, float], other: float) -> Column:
    expr = None
    for label, score in scores.items():
        expr = (F if expr is None else expr).when(F.col(column) == label, F.lit(score))
    return expr.otherwise(F.lit(other))


def _d(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def base_features(profiles: DataFrame, aggregates: DataFrame,
                  as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """All features except the high-value flag, one row per profile row."""
    profiles = rename_colliding(profiles)
    df = profiles.join(aggregates, "Customer_ID", "left")
    freq = F.col("frequency")
    has_freq = freq > 0

    def per_tx(c):
        return F.when(has_freq, F.coalesce(_d(c), F.lit(0.0)) / freq).otherwise(F.lit(0.0))

    df = df.select(
        "*",
        F.coalesce(_d("tx_recency"), _d("profile_Days_Since_Last_Purchase"), F.lit(60.0)).alias("recency"),
        F.coalesce(_d("tx_frequency"), _d("Total_Transactions_6M"), F.lit(1.0)).alias("frequency"),
        F.coalesce(_d("tx_total_spend"), _d("Total_Spend_6M"), F.lit(0.0)).alias("monetary"),
    )
    util = F.coalesce(_d("Reward_Utilization"), F.lit(0.0))
    df = df.select(
        "*",
        F.col("monetary").alias("total_spend"),
        F.when(has_freq, F.col("monetary") / freq)
        .otherwise(F.coalesce(_d("profile_Average_Order_Value"), F.lit(0.0))).alias("average_order_value"),
        (freq / 6.0).alias("purchase_frequency"),
        F.col("recency").alias("days_since_last_purchase"),
        F.coalesce(_d("tx_rw_earned"), F.col("monetary") * 0.01).alias("reward_points_earned"),
        F.coalesce(_d("tx_rw_redeemed"), F.lit(0.0)).alias("reward_points_redeemed"),
        F.coalesce(_d("tx_web_visits"), F.lit(0.0)).alias("website_visits"),
        F.coalesce(_d("tx_sess_duration"), F.lit(0.0)).alias("session_duration"),
        F.coalesce(_d("tx_wishlist"), F.lit(0.0)).alias("wishlist_added"),
        F.coalesce(_d("tx_cart_abandon"), F.lit(0.0)).alias("cart_abandoned"),
        per_tx("tx_email_clicks").alias("email_click_rate"),
        per_tx("tx_push_clicks").alias("push_notification_response"),
    )
    earned, redeemed = F.col("reward_points_earned"), F.col("reward_points_redeemed")
    avail = F.coalesce(_d("tx_rw_avail"), F.lit(0.0))
    app_usage = clip(F.coalesce(_d("tx_app_opened"), F.lit(0.0)) * 10 + F.col("website_visits") * 2
                     + F.col("session_duration"), 0.0, 100.0)
    df = df.select(
        "*",
        clip(F.when(earned > 0, redeemed / (earned + 1e-5) * 100).otherwise(util * 100), 0.0, 100.0)
        .alias("reward_utilization_pct"),
        F.when(has_freq, clip(F.coalesce(_d("tx_coupon_count"), F.lit(0.0)) / freq * 100, 0.0, 100.0))
        .otherwise(F.lit(0.0)).alias("coupon_usage_pct"),
        clip(F.when(earned + avail > 0, redeemed / (earned + avail + 1e-5)).otherwise(util), 0.0, 1.0)
        .alias("reward_redemption_rate"),
        F.when(has_freq, earned / freq).otherwise(F.lit(0.0)).alias("average_reward_per_transaction"),
        app_usage.alias("app_usage_score"),
    )
    rank = label_score("Loyalty_Engagement", ENGAGEMENT_RANK, ENGAGEMENT_RANK_OTHER)
    engagement = clip(0.6 * (0.4 * F.col("app_usage_score")
                             + 0.3 * clip(F.col("website_visits") * 5, 0.0, 100.0)
                             + 15 * F.col("email_click_rate") + 15 * F.col("push_notification_response"))
                      + 0.4 * rank, 0.0, 100.0)

    def ratio(c, fallback):
        return F.when(has_freq, F.coalesce(_d(c), F.lit(0.0)) / freq).otherwise(F.lit(fallback))

    tenure_days = days_between(F.col("Customer_Since"), F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
    tenure = clip(F.coalesce(tenure_days / 365.25, F.lit(2.0)), 0.5, 20.0)
    df = df.select(
        "*",
        engagement.alias("customer_engagement_score"),
        F.coalesce(F.col("tx_favorite_category"), F.lit("General")).alias("favorite_category"),
        F.coalesce(F.col("tx_favorite_brand"), F.col("Preferred_Brand"), F.lit("Unknown"))
        .alias("favorite_brand"),
        F.coalesce(F.col("tx_top_merchant"), F.lit("Online")).alias("top_merchant"),
        ratio("tx_online_cnt", 0.5).alias("online_purchase_ratio"),
        ratio("tx_offline_cnt", 0.5).alias("offline_purchase_ratio"),
        ratio("tx_weekend_cnt", 0.25).alias("weekend_shopping_ratio"),
        (F.col("total_spend") / 6.0).alias("average_monthly_spend"),
        F.coalesce(_d("tx_seasonality_score"), F.lit(0.0)).alias("seasonality_score"),
        F.coalesce(_d("tx_spending_diversity_score"), F.lit(0.0)).alias("spending_diversity_score"),
        F.coalesce(F.col("tx_category_diversity"), F.lit(1)).cast("int").alias("category_diversity"),
        F.coalesce(F.col("tx_brand_diversity"), F.lit(1)).cast("int").alias("brand_diversity"),
        F.coalesce(_d("tx_average_days_between_purchases"), F.lit(30.0))
        .alias("average_days_between_purchases"),
        F.round(F.col("average_order_value") * F.col("purchase_frequency") * 12 * tenure, 2)
        .alias("customer_lifetime_value"),
        label_score("Customer_Health", HEALTH_SCORE, HEALTH_SCORE_OTHER).alias("customer_health_score"),
        label_score("Upgrade_Readiness", UPGRADE_SCORE, UPGRADE_SCORE_OTHER).alias("upgrade_readiness_score"),
        label_score("Churn_Risk", CHURN_SCORE, CHURN_SCORE_OTHER).alias("churn_risk_score"),
        (F.col("recency") > DORMANT_AFTER_DAYS).cast("int").alias("dormancy_flag"),
        F.coalesce(F.col("Membership_Tier").isin(*PREMIUM_TIERS), F.lit(False)).cast("int")
        .alias("premium_customer_flag"),
    )
    tier = label_score("Membership_Tier", TIER_SCORE, TIER_SCORE_OTHER)
    df = df.select(
        "*",
        F.round(F.col("average_monthly_spend") * 12, 2).alias("estimated_annual_spend"),
        clip(0.3 * tier + 0.3 * F.col("customer_engagement_score")
             + 0.2 * (100 - F.col("churn_risk_score")) + 0.2 * F.col("reward_utilization_pct"),
             0.0, 100.0).alias("loyalty_score"),
    )
    df = df.withColumn("profitability_score", F.round(F.col("estimated_annual_spend") * 0.15
                                                      - F.col("reward_points_redeemed") * 0.01, 2))
    profile_cols = [c for c in profiles.columns]
    keep = [c for c in ALL_FEATURES if c != "high_value_customer_flag"]
    return df.select(*profile_cols, *keep)


def prefix_aggregates(aggregates: DataFrame) -> DataFrame:
    """Name every aggregate column ``tx_*`` so it cannot collide with a profile column."""
    return aggregates.select("Customer_ID", *[
        F.col(c).alias(c if c.startswith("tx_") else f"tx_{c}")
        for c in aggregates.columns if c != "Customer_ID"])


def add_high_value_flag(features: DataFrame, threshold: float | None) -> DataFrame:
    flag = (F.col("total_spend") >= F.lit(threshold)) if threshold is not None else F.lit(False)
    return features.withColumn("high_value_customer_flag", flag.cast("int"))


def customer_features(profiles: DataFrame, aggregates: DataFrame,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The complete feature table (profile columns + 43 features), one row per profile row.

    The table without the flag is materialized once, because the exact percentile needs a
    few passes over it and the result is read again by the caller.
    """
    base = materialize(base_features(profiles, prefix_aggregates(aggregates), as_of), "features")
    threshold = exact_percentile(base, "total_spend", HIGH_VALUE_QUANTILE)
    out = add_high_value_flag(base, threshold)
    return out.select(*[feature_table_name(c) for c in profiles.columns], *ALL_FEATURES)


def _case(column: str, scores: dict[str, float], other: float) -> str:
    arms = " ".join(f"WHEN {column} = '{k}' THEN {v}" for k, v in scores.items())
    return f"CASE {arms} ELSE {other} END"


def _clip(x: str, lo: float, hi: float) -> str:
    return f"CASE WHEN ({x}) IS NULL THEN NULL ELSE least(greatest({x}, {lo}), {hi}) END"


def _round2(x: str) -> str:
    return round_half_up_sql(x, 2)


# Reference SQL (DuckDB) of the customer feature table over views ``current_profiles`` and
# ``aggregates`` (the transaction aggregates), written from the feature definitions.
CUSTOMER_FEATURES_SQL = f"""
WITH j AS (
  SELECT p.* RENAME (Average_Order_Value AS profile_Average_Order_Value,
                     Days_Since_Last_Purchase AS profile_Days_Since_Last_Purchase,
                     Purchase_Frequency AS profile_Purchase_Frequency),
         a.* EXCLUDE (Customer_ID)
  FROM current_profiles p LEFT JOIN aggregates a USING (Customer_ID)),
f1 AS (
  SELECT *, coalesce(CAST(tx_recency AS DOUBLE), profile_Days_Since_Last_Purchase, 60) AS recency,
         coalesce(CAST(tx_frequency AS DOUBLE), Total_Transactions_6M, 1) AS frequency,
         coalesce(tx_total_spend, Total_Spend_6M, 0) AS monetary,
         coalesce(Reward_Utilization, 0) AS u
  FROM j),
f2 AS (
  SELECT *, monetary AS total_spend,
    CASE WHEN frequency > 0 THEN monetary / frequency ELSE coalesce(profile_Average_Order_Value, 0) END AS average_order_value,
    frequency / 6.0 AS purchase_frequency, recency AS days_since_last_purchase,
    coalesce(tx_rw_earned, monetary * 0.01) AS reward_points_earned,
    coalesce(tx_rw_redeemed, 0) AS reward_points_redeemed,
    coalesce(tx_web_visits, 0) AS website_visits, coalesce(tx_sess_duration, 0) AS session_duration,
    coalesce(tx_wishlist, 0) AS wishlist_added, coalesce(tx_cart_abandon, 0) AS cart_abandoned,
    CASE WHEN frequency > 0 THEN coalesce(tx_email_clicks, 0) / frequency ELSE 0 END AS email_click_rate,
    CASE WHEN frequency > 0 THEN coalesce(tx_push_clicks, 0) / frequency ELSE 0 END AS push_notification_response
  FROM f1),
f3 AS (
  SELECT *,
    {_clip("CASE WHEN reward_points_earned > 0 THEN reward_points_redeemed / (reward_points_earned + 1e-5) * 100 ELSE u * 100 END", 0, 100)} AS reward_utilization_pct,
    CASE WHEN frequency > 0 THEN {_clip("coalesce(tx_coupon_count, 0) / frequency * 100", 0, 100)} ELSE 0 END AS coupon_usage_pct,
    {_clip("CASE WHEN reward_points_earned + coalesce(tx_rw_avail, 0) > 0 THEN reward_points_redeemed / (reward_points_earned + coalesce(tx_rw_avail, 0) + 1e-5) ELSE u END", 0, 1)} AS reward_redemption_rate,
    CASE WHEN frequency > 0 THEN reward_points_earned / frequency ELSE 0 END AS average_reward_per_transaction,
    {_clip("coalesce(tx_app_opened, 0) * 10 + website_visits * 2 + session_duration", 0, 100)} AS app_usage_score
  FROM f2),
f4 AS (
  SELECT *,
    {_clip("0.6 * (0.4 * app_usage_score + 0.3 * " + _clip("website_visits * 5", 0, 100) + " + 15 * email_click_rate + 15 * push_notification_response) + 0.4 * " + _case("Loyalty_Engagement", ENGAGEMENT_RANK, ENGAGEMENT_RANK_OTHER), 0, 100)} AS customer_engagement_score,
    coalesce(favorite_category, 'General') AS favorite_category_f,
    coalesce(favorite_brand, Preferred_Brand, 'Unknown') AS favorite_brand_f,
    coalesce(top_merchant, 'Online') AS top_merchant_f,
    CASE WHEN frequency > 0 THEN coalesce(tx_online_cnt, 0) / frequency ELSE 0.5 END AS online_purchase_ratio,
    CASE WHEN frequency > 0 THEN coalesce(tx_offline_cnt, 0) / frequency ELSE 0.5 END AS offline_purchase_ratio,
    CASE WHEN frequency > 0 THEN coalesce(tx_weekend_cnt, 0) / frequency ELSE 0.25 END AS weekend_shopping_ratio,
    total_spend / 6.0 AS average_monthly_spend,
    coalesce(seasonality_score, 0) AS seasonality_score_f,
    coalesce(spending_diversity_score, 0) AS spending_diversity_score_f,
    CAST(coalesce(category_diversity, 1) AS INTEGER) AS category_diversity_f,
    CAST(coalesce(brand_diversity, 1) AS INTEGER) AS brand_diversity_f,
    coalesce(average_days_between_purchases, 30) AS average_days_between_purchases_f,
    {_round2("average_order_value * purchase_frequency * 12 * " + _clip("coalesce(floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(Customer_Since)) / 86400e6) / 365.25, 2)", 0.5, 20))} AS customer_lifetime_value,
    {_case("Customer_Health", HEALTH_SCORE, HEALTH_SCORE_OTHER)} AS customer_health_score,
    {_case("Upgrade_Readiness", UPGRADE_SCORE, UPGRADE_SCORE_OTHER)} AS upgrade_readiness_score,
    {_case("Churn_Risk", CHURN_SCORE, CHURN_SCORE_OTHER)} AS churn_risk_score,
    {_case("Membership_Tier", TIER_SCORE, TIER_SCORE_OTHER)} AS tier_score,
    CAST(recency > 60 AS INTEGER) AS dormancy_flag,
    CAST(coalesce(Membership_Tier IN ('Gold', 'Platinum'), false) AS INTEGER) AS premium_customer_flag
  FROM f3),
f5 AS (
  SELECT *, {_round2("average_monthly_spend * 12")} AS estimated_annual_spend,
    {_clip("0.3 * tier_score + 0.3 * customer_engagement_score + 0.2 * (100 - churn_risk_score) + 0.2 * reward_utilization_pct", 0, 100)} AS loyalty_score
  FROM f4),
q AS (SELECT quantile_cont(total_spend, 0.75) AS q75 FROM f5)
SELECT Customer_ID, recency, frequency, monetary, total_spend, average_order_value, purchase_frequency,
  days_since_last_purchase, reward_points_earned, reward_points_redeemed, reward_utilization_pct,
  coupon_usage_pct, reward_redemption_rate, average_reward_per_transaction, website_visits,
  session_duration, wishlist_added, cart_abandoned, email_click_rate, push_notification_response,
  app_usage_score, customer_engagement_score, favorite_category_f AS favorite_category,
  favorite_brand_f AS favorite_brand, top_merchant_f AS top_merchant, online_purchase_ratio,
  offline_purchase_ratio, weekend_shopping_ratio, average_monthly_spend,
  seasonality_score_f AS seasonality_score, spending_diversity_score_f AS spending_diversity_score,
  category_diversity_f AS category_diversity, brand_diversity_f AS brand_diversity,
  average_days_between_purchases_f AS average_days_between_purchases, customer_lifetime_value,
  estimated_annual_spend, {_round2("estimated_annual_spend * 0.15 - reward_points_redeemed * 0.01")} AS profitability_score,
  customer_health_score, upgrade_readiness_score, churn_risk_score, loyalty_score,
  CAST(total_spend >= q.q75 AS INTEGER) AS high_value_customer_flag, dormancy_flag, premium_customer_flag
FROM f5 CROSS JOIN q
"""
