"""Recommendation jobs: eligibility, scores, top three rewards, reward texts, next best
action with its bank message, and the headline and display tables built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports as rp
from ..operators import rewards as rw
from ..session import scratch_path
from ..sources.sinks import read_csv, write_table
from ..sources.tables import CATALOG, read_raw
from . import customer_tables as ct

TOP_SCORE_BINS = 18


def reward_candidates(spark: SparkSession, base: str, features: DataFrame | None = None) -> DataFrame:
    features = features if features is not None else ct.customer_features(spark, base)
    return rw.with_candidates(features, read_raw(spark, base, CATALOG))


def reward_eligibility(spark: SparkSession, base: str) -> DataFrame:
    """Every (customer, reward) pair with its allow/deny verdict."""
    return rw.eligibility(reward_candidates(spark, base))


def reward_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score of every eligible (customer, reward) pair."""
    return rw.scores(reward_candidates(spark, base))


def _top3(spark, base, features=None) -> DataFrame:
    return rw.top_rewards(reward_candidates(spark, base, features))


def top3_rewards(spark: SparkSession, base: str) -> DataFrame:
    """Best three eligible rewards per customer, names and scores."""
    return _top3(spark, base).select("Customer_ID", "top_rewards", "scores")


def recommend_existing_customer(spark: SparkSession, base: str, customer_id: str | None = None) -> DataFrame:
    """Top rewards of one customer looked up by id (trimmed); no row for an unknown id. Without
    an id the smallest customer id of the feature table is used."""
    top = top3_rewards(spark, base)
    if customer_id is None:
        key = top.agg(F.min("Customer_ID").alias("k"))
        return top.join(F.broadcast(key), top["Customer_ID"] == key["k"]).drop("k")
    return top.where(F.col("Customer_ID") == customer_id.strip())


def top_reward_mentions(spark: SparkSession, base: str, limit: int = 10) -> DataFrame:
    """How many customers have each reward in their top three; the ten most frequent."""
    top = top3_rewards(spark, base)
    return (top.select("Customer_ID", F.explode(F.array_distinct("top_rewards")).alias("reward_name"))
            .groupBy("reward_name").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.desc("customers"), "reward_name").limit(limit))


def top_score_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Equal-width histogram (18 bins) of each customer's best reward score."""
    top = top3_rewards(spark, base).select(F.try_element_at("scores", F.lit(1)).alias("top_score"))
    return rp.equal_width_histogram(top, "top_score", TOP_SCORE_BINS)


def rewards_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Number of catalog rewards per reward category."""
    return (read_raw(spark, base, CATALOG).groupBy("category")
            .agg(F.count(F.lit(1)).alias("rewards")).orderBy(F.desc("rewards"), "category"))


def _context_top3(spark, base, features=None) -> DataFrame:
    return _top3(spark, base, features)


def top3_reward_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Reason, business benefit and customer benefit of every recommended reward."""
    top = _context_top3(spark, base)
    rows = top.select("Customer_ID", "ctx", F.posexplode(F.arrays_zip("top_rewards", "scores")).alias("pos", "r"))
    texts = rw.reward_texts(F.col("ctx.persona"), F.col("ctx.fav"), F.col("r.top_rewards"), F.col("ctx.churn"))
    return rows.select("Customer_ID", (F.col("pos") + 1).cast("int").alias("rank"),
                       F.col("r.top_rewards").alias("reward_name"), F.col("r.scores").alias("score"), *texts)


def business_insight_text(spark: SparkSession, base: str) -> DataFrame:
    """Five insight sentences per customer."""
    top = _context_top3(spark, base)
    return top.select("Customer_ID", *rw.business_insight(
        F.col("ctx.persona"), F.col("ctx.cluster"), F.col("top_rewards"), F.col("ctx.churn"),
        F.col("monetary")))


def flat_view(top: DataFrame) -> DataFrame:
    return top.select("Customer_ID", F.array_join("top_rewards", ", ").alias("top_3"),
                      F.try_element_at("scores", F.lit(1)).alias("top_score"))


def recommendation_flat_view(spark: SparkSession, base: str) -> DataFrame:
    """Top three names as one text and the best score, per customer."""
    return flat_view(top3_rewards(spark, base))


def top_customers_by_score(spark: SparkSession, base: str, score_floor: float = 0.0,
                           limit: int = 50) -> DataFrame:
    """Customers whose best score reaches the floor, best first, at most ``limit`` rows."""
    flat = recommendation_flat_view(spark, base)
    return (flat.where(F.coalesce(F.col("top_score"), F.lit(0.0)) >= score_floor)
            .orderBy(F.col("top_score").desc_nulls_last(), "Customer_ID").limit(limit))


def recommendation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Customers, customers with a recommendation, mean best score, distinct rewards used."""
    top = top3_rewards(spark, base)
    first = F.try_element_at("scores", F.lit(1))
    head = top.agg(F.count(F.lit(1)).alias("customers"),
                   F.count_if(F.size("top_rewards") > 0).alias("recommended"),
                   F.avg(first).alias("mean_top_score"))
    used = (top.select(F.explode("top_rewards").alias("r")).distinct()
            .agg(F.count(F.lit(1)).alias("distinct_rewards")))
    return head.crossJoin(used).select(F.col("customers").cast("long"), F.col("recommended").cast("long"),
                                       "mean_top_score", F.col("distinct_rewards").cast("long"))


def next_best_action(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based next action per customer from churn risk and health."""
    profiles = ct.current_profiles(spark, base)
    return profiles.select("Customer_ID", rw.next_best_action(profiles).alias("action"))


def bank_action_messages(spark: SparkSession, base: str) -> DataFrame:
    """Message-bank text for each action, with default sentences when nothing matches."""
    return rw.bank_action_messages(ct.clean_recommendation_bank(spark, base)).orderBy("pos").drop("pos")


def customer_action_board(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: tier, spend, labels, next action, its bank message and top rewards."""
    top = _top3(spark, base)
    messages = rw.bank_action_messages(ct.clean_recommendation_bank(spark, base)).drop("pos")
    board = top.select("Customer_ID", "Membership_Tier", "total_spend", "Churn_Risk", "Customer_Health",
                       rw.next_best_action(top).alias("action"), "top_rewards", "scores")
    return (board.join(F.broadcast(messages), "action", "left")
            .select("Customer_ID", "Membership_Tier", "total_spend", "Churn_Risk", "Customer_Health",
                    "action", F.col("message").alias("action_message"), "top_rewards", "scores"))


def exported_rewards_reload(spark: SparkSession, base: str, export: str | None = None) -> DataFrame:
    """The reward names and scores of a recommendation export kept as CSV text (Customer_ID, top_rewards,
    scores); without ``export`` the top rewards are exported first."""
    export = export or write_table(top3_rewards(spark, base), scratch_path(spark, "rewards-export"), "csv")
    return read_csv(spark, export).select("Customer_ID", rw.reward_names("top_rewards").alias("top_rewards"),
                                          rw.reward_score_list("scores").alias("scores"))
