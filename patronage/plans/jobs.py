"""Whole jobs that chain the stages: ingest, scoring and the end-to-end run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning as cl
from ..operators import rewards as rw
from ..operators.validation import TableValidation, union_all
from ..session import output_folder, scratch_path
from ..sources.sinks import stored_tables, write_table
from ..sources.tables import BANK, INGEST_TABLES, PROFILES, TRANSACTIONS, load_tables
from . import customer_tables as ct
from . import models as md
from . import recommendations as rec
from .segments import cluster_statistics, segmentation_run

CLEANERS = {TRANSACTIONS: cl.clean_transactions, PROFILES: cl.clean_profiles,
            BANK: cl.clean_recommendation_bank}
CLEAN_NAMES = {TRANSACTIONS: "clean_transactions", PROFILES: "clean_profiles",
               BANK: "clean_recommendation_bank"}


def ingest_tables(spark: SparkSession, base: str, output: str | None = None, save: bool = True) -> DataFrame:
    """Load the three raw tables (failing on missing tables or columns), validate, clean and,
    when ``output`` is given, write the cleaned tables, findings and column statistics.
    One row per table: raw rows, cleaned rows, findings. Nothing is written with saving off."""
    output = output_folder(spark, output, save, "ingest")
    raw = load_tables(spark, base, INGEST_TABLES)
    rows = []
    findings, stats = [], []
    for name in INGEST_TABLES:
        check = TableValidation(name, raw[name])
        clean = CLEANERS[name](raw[name])
        f = check.findings()
        findings.append(f)
        stats.append(check.column_stats().drop("pos"))
        if output:
            write_table(clean, os.path.join(output, CLEAN_NAMES[name]))
        rows.append((name, raw[name].count(), clean.count(), f.count()))
    if output:
        write_table(union_all(findings), os.path.join(output, "validation_findings"), "json")
        write_table(union_all(stats), os.path.join(output, "validation_column_stats"), "json")
    return spark.createDataFrame(rows, "table string, raw_rows bigint, clean_rows bigint, finding_count bigint")


def score_customers(spark: SparkSession, base: str, bundle: str | None = None,
                    output: str | None = None, save: bool = True) -> DataFrame:
    """Whole score job: predicted states from the model bundle (trained in this run when none
    is given), next action from the predictions, bank message, top rewards and insight;
    the scored table is written when saving is on."""
    output = output_folder(spark, output, save, "scored-customers")
    features = ct.customer_features(spark, base)
    bundle = bundle or md.train_state_models(spark, base).select("bundle").first()["bundle"]
    states = md.predict_states(features, bundle)
    segments = segmentation_run(spark, base).segments().drop("distance")
    # Rewards and action both follow the predicted states.
    scored = features.join(states, "Customer_ID", "left").join(segments, "Customer_ID", "left").withColumns(
        {"Churn_Risk": F.col("predicted_Churn_Risk"), "Customer_Health": F.col("predicted_Customer_Health")})
    top = rec._top3(spark, base, scored)
    messages = rw.bank_action_messages(ct.clean_recommendation_bank(spark, base)).drop("pos")
    insight = rw.business_insight(F.col("ctx.persona"), F.col("ctx.cluster"), F.col("top_rewards"),
                                  F.col("ctx.churn"), F.col("monetary"))
    out = (top.select("Customer_ID", "predicted_Churn_Risk", "predicted_Customer_Health",
                        rw.next_best_action(top).alias("action"), "top_rewards", "scores", *insight)
           .join(F.broadcast(messages.withColumnRenamed("message", "action_message")), "action", "left"))
    if output:
        write_table(out, os.path.join(output, "scored_customers"))
    return out


def run_all_stages(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """End to end in one session: ingest, features, segmentation, model training and
    recommendations, handing DataFrames between stages. Returns one row per stage output
    with its row count; artifacts are written under ``output`` (a new checkpoint-folder
    path when not given)."""
    from . import newcustomers as nc
    from . import segments as sgp
    output = output or scratch_path(spark, "run")
    ingest = ingest_tables(spark, base, os.path.join(output, "ingest"))
    features = ct.customer_features(spark, base)
    write_table(features, os.path.join(output, "customer_features"))
    segments = sgp.segment_customers(spark, base, os.path.join(output, "segments"))
    write_table(cluster_statistics(spark, base), os.path.join(output, "segments", "cluster_statistics"))
    models = os.path.join(output, "models")
    report = md.train_state_models(spark, base, models)
    scored = score_customers(spark, base, models, os.path.join(output, "scores"))
    recs = nc.recommendation_export(spark, base, os.path.join(output, "recommendations"))
    counts = [("ingest", ingest.count()), ("customer_features", features.count()),
              ("segments", segments.count()), ("model_report", report.count()),
              ("scored_customers", scored.count()), ("recommendations", recs.count())]
    return spark.createDataFrame(counts, "stage string, rows bigint").withColumn("output", F.lit(output))


def artifact_inventory(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    """Rows and columns of every table that a full run stored under ``run`` (made here if not given);
    the inventory is written beside them."""
    run = run or run_all_stages(spark, base).first()["output"]
    rows = [(name, table.count(), len(table.columns)) for name, table in stored_tables(spark, run) if name != "artifact_inventory"]
    found = spark.createDataFrame(rows, "artifact string, row_count bigint, column_count bigint")
    return spark.read.parquet(write_table(found, os.path.join(run, "artifact_inventory")))
