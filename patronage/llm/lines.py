"""Dropping lines that many documents share, reversibly.

An exact table counts for every line how many documents hold it; documents that come or go add to
or take from the counts. The lines that reached the limit are also held in cuckoo filters, one for
each shard of the keys. They are small enough to go to every task, and can forget lines that fell
below the limit again. The rare lines that a filter takes for frequent ones are known from the exact
table and are listed beside it, so that the outcome is exact and no text is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.cuckoo import CuckooFilter
from patronage.llm.spans import Buffer, buffers, in_buffers
from patronage.llm.tables import read_table, stored

MIN_DOCUMENTS = 10
#: Filters sent to the tasks at once; what goes beyond this takes another pass over the documents.
PASS_BYTES = 64_000_000
SHARDS = 64


def line_keys(texts: Buffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line with anything but blanks: two hashes of its key, and its number in the buffer.

    The key is the line without blanks at its ends, with A-Z in lower case.
    """
    starts, ends, _ = texts.words()
    line_ends = np.flatnonzero(texts.bytes == 10)
    line = np.searchsorted(line_ends, starts)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    last = np.append(first[1:], len(line)) - 1 if len(first) else first
    a, b = starts[first], ends[last]
    return texts.hasher()(a, b), texts.hasher(which=1)(a, b), line[first]


def count_lines(docs: DataFrame) -> DataFrame:
    """The reference-count table: per line key (key, key2) the number of documents that hold it.

    Every row of ``docs`` counts as a document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in buffers(batch):
                key, key2, line = line_keys(texts)
                text = np.searchsorted(texts.ends, np.flatnonzero(texts.bytes == 10)[line])
                order = np.lexsort((text, key2, key))
                key, key2, text = key[order], key2[order], text[order]
                other = np.append(True, (key[1:] != key[:-1]) | (key2[1:] != key2[:-1]))
                first = other | np.append(True, text[1:] != text[:-1]) if len(key) else other[:0]
                at = np.flatnonzero(other[:len(key)])
                if len(at):
                    yield pa.record_batch({"key": key[at].view(np.int64), "key2": key2[at].view(np.int64),
                                           "documents": np.add.reduceat(first.astype(np.int64), at)})

    return docs.select("text").mapInArrow(run, "key long, key2 long, documents long").groupBy("key", "key2").agg(
        F.sum("documents").alias("documents"))


def changed_counts(counts: DataFrame, added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """The reference-count table after documents came (``added``) and went (``removed``)."""
    for docs, sign in ((added, 1), (removed, -1)):
        if docs is not None:
            counts = counts.unionByName(count_lines(docs).withColumn("documents", F.col("documents") * sign))
    return counts.groupBy("key", "key2").agg(F.sum("documents").alias("documents")).filter("documents > 0")


def _shard():
    return F.pmod("key2", F.lit(SHARDS)).cast("int").alias("shard")


def build_filters(counts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """A cuckoo filter (shard, filter) for each shard of the lines in at least ``min_documents``."""
    def build(keys: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.of(keys["key"].drop_duplicates().to_numpy().view(np.uint64))
        return pd.DataFrame({"shard": keys["shard"][:1], "filter": [made.dump()]})

    return counts.filter(F.col("documents") >= min_documents).select("key", _shard()).groupBy("shard").applyInPandas(
        build, "shard int, filter binary")


def changed_filters(filters: DataFrame, before: DataFrame, after: DataFrame,
                    min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The filters after the counts changed: lines that reached the limit are added, lines that fell
    below it are taken out, and nothing else is touched."""
    old, new = (x.filter(F.col("documents") >= min_documents).select("key").distinct() for x in (before, after))
    change = old.join(new, "key", "left_anti").withColumn("gone", F.lit(True)).unionByName(
        new.join(old, "key", "left_anti").withColumn("gone", F.lit(False)))
    # The shard comes from the second hash, which the counts hold.
    shards = before.unionByName(after).select("key", _shard()).distinct()

    def update(own: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        gone, new = (keys["key"][keys["gone"] == x].to_numpy(np.int64).view(np.uint64) for x in (True, False))
        made = CuckooFilter.load(own["filter"].iloc[0]) if len(own) else CuckooFilter.of(new)
        made.remove(gone)
        if len(own) and not made.add(new):
            raise ValueError("a filter is full; build it anew from the counts")
        return pd.DataFrame({"shard": [int((own if len(own) else keys)["shard"].iloc[0])], "filter": [made.dump()]})

    return filters.groupBy("shard").cogroup(change.join(shards, "key").groupBy("shard")).applyInPandas(
        update, "shard int, filter binary")


def _has(filters: dict[int, CuckooFilter], key: np.ndarray, key2: np.ndarray) -> np.ndarray:
    shard, out = key2.view(np.int64) % SHARDS, np.zeros(len(key), bool)
    for i, own in filters.items():
        at = np.flatnonzero(shard == i)
        out[at] = own.has(key[at])
    return out


def _false_hits(counts: DataFrame, filters: dict[int, CuckooFilter], min_documents: int) -> set[tuple[int, int]]:
    """The keys below the limit that the filters hold for frequent ones: two in a billion."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = _has(filters, *(batch[k].to_numpy().view(np.uint64) for k in ("key", "key2")))
            yield batch.filter(pa.array(hit))

    rare = counts.filter(F.col("documents") < min_documents).select("key", "key2")
    return {(x.key % 2**64, x.key2 % 2**64) for x in rare.mapInArrow(run, "key long, key2 long").collect()}


def _drop(filters: dict[int, CuckooFilter], false_hits: set[tuple[int, int]]):
    def run(column: pa.Array) -> pa.Array:
        rows = []
        for texts in in_buffers(column):
            buffer = Buffer(texts)
            key, key2, line = line_keys(buffer)
            hit = _has(filters, key, key2)
            if false_hits:
                at = np.flatnonzero(hit)
                hit[at] = [pair not in false_hits for pair in zip(key[at].tolist(), key2[at].tolist(), strict=True)]
            after = np.searchsorted(np.flatnonzero(buffer.bytes == 10), buffer.ends) + 1
            before = np.append(0, after[:-1])
            hit = line[hit]
            cuts = np.searchsorted(hit, np.append(before, after[-1:]))
            for i, text in enumerate(texts):
                gone = set((hit[cuts[i]:cuts[i + 1]] - before[i]).tolist())
                if gone:
                    text = b"\n".join(x for k, x in enumerate(text.split(b"\n")) if k not in gone)
                rows.append({"n_lines": int(after[i] - before[i]), "n_dropped": len(gone), "text": text.decode()})
        return pa.array(rows, pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("text", pa.string())]))

    return F.arrow_udf(run, "n_lines long, n_dropped long, text string", F.ArrowUDFType.SCALAR)


def drop_frequent_lines(docs: DataFrame, counts: DataFrame, column: str, min_documents: int = MIN_DOCUMENTS,
                        filters: DataFrame | None = None) -> DataFrame:
    """``docs`` with a struct ``column``: n_lines, n_dropped and the text without its frequent lines.

    Lines are split at line ends; those of at least ``min_documents`` documents by ``counts`` go. Lines
    of blanks alone always stay. A null text is one empty line. Rows and other columns stay as they
    are; a column of the same name is replaced.
    """
    filters = stored(filters if filters is not None else build_filters(counts, min_documents), "line-filters")
    sizes = {x.shard: x.size for x in filters.select("shard", F.octet_length("filter").alias("size")).collect()}
    passes: list[list[int]] = [[]]
    for shard, size in sizes.items():
        if passes[-1] and sum(sizes[x] for x in passes[-1]) + size > PASS_BYTES:
            passes.append([])
        passes[-1].append(shard)
    for i, shards in enumerate(passes):
        own = {x.shard: CuckooFilter.load(bytes(x.filter)) for x in filters.filter(F.col("shard").isin(shards)).collect()}
        drop = _drop(own, _false_hits(counts, own, min_documents) if own else set())
        if i:
            docs = stored(docs, "lines")
            new = drop(F.col(f"{column}.text"))
            docs = docs.withColumn("_more", new).withColumn(column, F.struct(
                F.col(f"{column}.n_lines"), (F.col(f"{column}.n_dropped") + F.col("_more.n_dropped")).alias("n_dropped"),
                F.col("_more.text"))).drop("_more")
        else:
            docs = docs.withColumn(column, drop("text"))
    return docs


def documents_without_frequent_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per document its lines, how many went because ten documents or more have them, and a digest
    of the text that stays."""
    docs = read_table(spark, base, "documents", "doc_id", "text")
    counts = stored(count_lines(docs), "line-counts")
    return drop_frequent_lines(docs, counts, "lines").select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("lines.text"), 256).alias("kept_sha256"))
