"""New-applicant jobs (features, segment placement, similarity, rewards) and the
segment-aware recommendation jobs and dashboard headline numbers built on them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import newcustomers as nc
from ..operators import rewards as rw
from ..operators import segmentation as sg
from ..session import output_folder
from ..sources.sinks import write_table
from ..sources.tables import APPLICANTS, CATALOG, read_raw
from . import customer_tables as ct
from . import recommendations as rec
from .segments import segmentation_run

SEGMENT_COLUMNS = list(sg.SEGMENT_FEATURES)


def new_applicant_features(spark: SparkSession, base: str) -> DataFrame:
    """The ten segmentation features of every applicant row."""
    feats = nc.applicant_features(read_raw(spark, base, APPLICANTS))
    return feats.select("applicant_id", "Submitted_At", *[
        F.col(c).cast("int").alias(c) if c == "category_diversity" else F.col(c).cast("double").alias(c)
        for c in SEGMENT_COLUMNS])


def predict_new_customers(spark: SparkSession, base: str, output: str | None = None,
                          restarts: int = sg.RESTARTS, save: bool = True, model: str | None = None) -> DataFrame:
    """Whole new-customer job: nearest trained cluster, distance, similarity 0-100, confidence,
    persona, top rewards and insight per applicant row; written under ``output`` when saving.
    ``model`` is the folder of a saved segment model; without one the session's segmentation is used."""
    output = output_folder(spark, output, save, "new-customer-predictions")
    segments = sg.SegmentModel.load(spark, model) if model else segmentation_run(spark, base, restarts).model()
    sim = nc.similarity(F.col("distance"), segments.min_distance, segments.max_distance)
    placed = segments.place(nc.applicant_features(read_raw(spark, base, APPLICANTS))).withColumn(
        "similarity", sim).withColumn("confidence", nc.confidence(F.col("similarity")))
    top = rw.top_rewards(rw.with_candidates(placed, read_raw(spark, base, CATALOG)))
    insight = rw.business_insight(F.col("ctx.persona"), F.col("ctx.cluster"), F.col("top_rewards"),
                                  F.col("ctx.churn"), F.col("monetary"))
    out = top.select("applicant_id", "Submitted_At", "cluster_id", "persona",
                     F.round("distance", 4).alias("distance"), "similarity", "confidence",
                     "top_rewards", "scores", insight[0], insight[-1])
    if output:
        write_table(out, os.path.join(output, "new_customer_predictions"))
    return out


def similarity_confidence(spark: SparkSession, base: str) -> DataFrame:
    """Distance, similarity and confidence label of every applicant."""
    return predict_new_customers(spark, base, save=False).select("applicant_id", "Submitted_At", "cluster_id",
                                                     "distance", "similarity", "confidence")


def predicted_cluster_counts(spark: SparkSession, base: str) -> DataFrame:
    """Applicants per predicted cluster, in cluster-id order."""
    return (predict_new_customers(spark, base, save=False).groupBy("cluster_id", "persona")
            .agg(F.count(F.lit(1)).alias("applicants")).orderBy("cluster_id"))


def segmented_features(spark: SparkSession, base: str) -> DataFrame:
    """Customer features with cluster_id and persona of the session's segmentation."""
    seg = segmentation_run(spark, base).segments().select("Customer_ID", "cluster_id", "persona")
    return ct.customer_features(spark, base).join(seg, "Customer_ID", "left")


def recommend_for_cluster(spark: SparkSession, base: str) -> DataFrame:
    """Per cluster: the representative customer (smallest id), its reward payload and size."""
    top = rec._top3(spark, base, segmented_features(spark, base))
    reps = top.groupBy("cluster_id").agg(F.min("Customer_ID").alias("Customer_ID"),
                                         F.count(F.lit(1)).alias("cluster_size"))
    return (top.join(reps, ["cluster_id", "Customer_ID"])
            .select("cluster_id", "persona", "Customer_ID", "cluster_size", "top_rewards", "scores")
            .orderBy("cluster_id"))


def recommendation_export(spark: SparkSession, base: str, output: str | None = None,
                          save: bool = True) -> DataFrame:
    """Whole recommendation job for all (segmented) customers: action, bank message, top three
    rewards with reasons and benefits, insight, impact and customer message; written to two
    folders under ``output`` when saving is on."""
    output = output_folder(spark, output, save, "recommendation-export")
    top = rec._top3(spark, base, segmented_features(spark, base))
    messages = rw.bank_action_messages(ct.clean_recommendation_bank(spark, base)).drop("pos")
    ctx = F.col("ctx")
    detailed = F.transform(F.arrays_zip("top_rewards", "scores"), lambda r: F.struct(
        r["top_rewards"].alias("reward_name"), r["scores"].alias("score"),
        *rw.reward_texts(ctx["persona"], ctx["fav"], r["top_rewards"], ctx["churn"])))
    insight = rw.business_insight(ctx["persona"], ctx["cluster"], F.col("top_rewards"), ctx["churn"],
                                  F.col("monetary"))
    board = top.select("Customer_ID", "cluster_id", "persona", rw.next_best_action(top).alias("action"),
                       detailed.alias("top_3_rewards"), "scores", insight[0], insight[-1])
    names = F.array_join(F.col("top_3_rewards.reward_name"), ", ")
    message = F.regexp_replace(F.concat(
        F.coalesce("persona", F.lit("Unknown")), F.lit(" in cluster "), F.coalesce(F.col("cluster_id"), F.lit(-1)).cast("string"),
        F.lit(": prioritize "), F.when(names == "", F.lit("the recommended rewards")).otherwise(names), F.lit(". "), F.regexp_replace("customer_insight", r"\.+$", ""),
        F.lit(" Expected impact: "), F.regexp_replace("expected_impact", r"\.+$", "")), r"\.+$", "")
    out = (board.join(F.broadcast(messages.withColumnRenamed("message", "action_message")), "action", "left")
           .withColumn("customer_message", F.concat(message, F.lit("."))))
    if output:
        write_table(out, os.path.join(output, "recommendations"))
        write_table(out, os.path.join(output, "ai_recommendations"))
    return out


def kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    """Customers, clusters, customers with a recommendation, mean applicant similarity and
    mean best reward score, in one row."""
    summary = rec.recommendation_summary(spark, base)
    k = segmentation_run(spark, base).chosen()["k"]
    sim = predict_new_customers(spark, base, save=False).agg(F.avg("similarity").alias("mean_similarity"))
    return summary.crossJoin(sim).select(
        "customers", F.lit(k).alias("clusters"), F.col("recommended").alias("recommendations"),
        "mean_similarity", "mean_top_score")


def prediction_flat_view(spark: SparkSession, base: str) -> DataFrame:
    """Applicant predictions for display: top reward names as one text and the best score."""
    pred = predict_new_customers(spark, base, save=False)
    return pred.select("applicant_id", "Submitted_At", "cluster_id", "persona", "similarity", "confidence",
                       F.array_join("top_rewards", ", ").alias("top_3"),
                       F.try_element_at("scores", F.lit(1)).alias("top_score"))


def applicant_fit_summary(spark: SparkSession, base: str, similarity_floor: float = 0.0) -> DataFrame:
    """How well applicants of at least the given similarity fit their segments: per cluster, and over all
    (predicted_cluster null)."""
    kept = predict_new_customers(spark, base, save=False).where(F.coalesce("similarity", F.lit(0.0)) >= similarity_floor)
    measures = [F.count(F.lit(1)).alias("applicants"), F.countDistinct("persona").alias("personas"),
                F.avg("similarity").alias("mean_similarity"), F.max("similarity").alias("best_similarity"),
                F.avg("distance").alias("mean_distance"), F.mode("confidence", True).alias("main_confidence")]
    return kept.groupBy(F.col("cluster_id").alias("predicted_cluster")).agg(*measures).unionByName(
        kept.agg(*measures).withColumn("predicted_cluster", F.lit(None).cast("int")))


def campaign_audience(spark: SparkSession, base: str, personas=None, clusters=None, score_floor: float = 0.0,
                      output: str | None = None) -> DataFrame:
    """Customers of the chosen personas and clusters (all if not given) whose best reward scores at least
    ``score_floor``, with their action and that reward; written as the campaign's audience."""
    best = F.try_element_at("top_3_rewards", F.lit(1))
    out = recommendation_export(spark, base, save=False).select(
        "Customer_ID", "persona", "cluster_id", "action", best["reward_name"].alias("top_reward"), best["score"].alias("top_score"))
    out = out.where(F.coalesce("top_score", F.lit(0.0)) >= score_floor)
    for column, chosen in (("persona", personas), ("cluster_id", clusters)):
        out = out if chosen is None else out.where(F.col(column).isin(*chosen))
    return spark.read.parquet(write_table(out, output_folder(spark, output, True, "campaign-audience")))
