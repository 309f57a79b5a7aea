"""From raw documents to packed training sequences: the stages of a corpus, each over what the last kept.

Run with ``run(spark, base)``, where ``base`` holds the tables documents, labels and benchmark. The
tokenizer's vocabulary is looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import decontamination, lines, neardup, packing, quality
from patronage.llm.tables import read_table, stored


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to clash with no column of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality_model(docs, read_table(spark, base, "labels", "doc_id", "quality"))
    return docs.filter(quality.quality_score(model) >= quality.THRESHOLD)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; n_chars follows the text."""
    counts = stored(lines.count_lines(docs), "line-counts")
    name = _free_name(docs, "_lines")
    found = lines.drop_frequent_lines(docs, counts, name)
    changed = F.col(f"{name}.n_dropped") > 0
    new = {"text": F.when(changed, F.col(f"{name}.text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length(f"{name}.text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return found.withColumns(new).drop(name)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates, the one of smallest doc_id."""
    gone = neardup.near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    items = read_table(spark, base, "benchmark", "item_id", "text")
    name = _free_name(docs, "_found")
    return decontamination.mark_contamination(docs, items, name).filter(F.col(f"{name}.n_hit") == 0).drop(name)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents' token ids in sequences of 4,096."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
