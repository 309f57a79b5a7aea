"""Near duplicates by circulant MinHash, confirmed on the full sets of word shingles.

One permutation scatters the shingles, and one more, shifted by a step for each coordinate, gives the
whole signature: a shingle's values for all coordinates are neighbours in one table. Documents that
agree in a band of coordinates are candidates. Candidates are gathered in clusters; inside a cluster
every two sets are compared exactly, in blocks of bounded size, and only what holds a group together
leaves the task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.components import components
from patronage.llm.spans import Buffer, buffers, mix, word_windows
from patronage.llm.tables import read_table, stored

SHINGLE_WORDS = 5
SIMILARITY = 80
#: Two sets of similarity 0.8 agree in no band with a chance of 3 in a million.
BANDS, ROWS = 40, 6
#: A block of a cluster has about so many documents and shingles at most.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1000, 500_000

_PLACES = 1 << 20
_AT_ONCE = 20_000


def shingles(texts: Buffer, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, in order of text and hash, and each text's bounds in them."""
    starts, ends, cuts = texts.words()
    hashes, text = word_windows(texts.hasher()(starts, ends), cuts, size)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[:len(text)]
    return hashes[first], np.searchsorted(text[first], np.arange(texts.n + 1))


def signatures(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of each text that has shingles."""
    turned = np.random.default_rng(5).permutation(_PLACES).astype(np.uint32)
    table = np.lib.stride_tricks.sliding_window_view(np.append(turned, turned[:BANDS * ROWS]), BANDS * ROWS)
    place = (mix(hashes) & np.uint64(_PLACES - 1)).astype(np.int64)
    full = cuts[:-1][np.diff(cuts) > 0]
    out = np.full((len(full), BANDS * ROWS), _PLACES, np.uint32)
    for i in range(0, len(place), _AT_ONCE):
        # The texts with shingles in this stretch, the first of which may have begun earlier.
        a, b = np.searchsorted(full, [i, i + _AT_ONCE])
        a -= a == len(full) or full[a] > i
        at = np.maximum(full[a:b] - i, 0)
        out[a:b] = np.minimum(out[a:b], np.minimum.reduceat(table[place[i:i + _AT_ONCE]], at))
    return out


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per row with a doc_id: n_shingles, a digest of its set (set1, set2), and its bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in buffers(batch):
                hashes, cuts = shingles(texts, size)
                full = np.diff(cuts) > 0
                sums = [np.append(np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(k)))) for k in (1, 2)]
                coordinates = signatures(hashes, cuts).astype(np.uint64).reshape(-1, BANDS, ROWS)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), coordinates.shape[:2])
                for k in range(ROWS):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + coordinates[:, :, k])
                offsets = np.append(0, np.cumsum(full * BANDS)).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": rows["doc_id"], "n_shingles": np.diff(cuts),
                    "set1": (sums[0][cuts[1:]] - sums[0][cuts[:-1]]).view(np.int64),
                    "set2": (sums[1][cuts[1:]] - sums[1][cuts[:-1]]).view(np.int64),
                    "bands": pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, set1 long, set2 long, bands array<long>")


def _roots(linked: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """The smallest row number reachable from each row and each column of a matrix of links; if both
    are the ``same`` documents they have one number."""
    rows, columns = np.arange(linked.shape[0]), np.arange(linked.shape[1]) + (0 if same else linked.shape[0])
    none = linked.shape[0] + linked.shape[1]
    a, b = np.nonzero(linked)
    first_a = np.flatnonzero(np.diff(a, prepend=-1))
    order = np.argsort(b, kind="stable")
    first_b = np.flatnonzero(np.diff(b[order], prepend=-1))
    while len(a):
        old = rows.copy(), columns.copy()
        at = a[first_a]
        rows[at] = np.minimum(rows[at], np.minimum.reduceat(columns[b], first_a))
        at = b[order][first_b]
        columns[at] = np.minimum(columns[at], np.minimum.reduceat(rows[a[order]], first_b))
        if same:
            rows = columns = np.minimum(rows, columns)
        if (rows == old[0]).all() and (columns == old[1]).all():
            break
    return np.minimum(rows, none), np.minimum(columns, none)


def common(hashes: np.ndarray, cuts: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The number of shingles that each set of ``rows`` shares with each of ``columns``.

    Shingles of many sets are multiplied as a matrix, those of few are counted pair by pair.
    """
    text = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    _, shingle, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    place = np.full((2, len(cuts) - 1), -1)
    place[0, rows], place[1, columns] = np.arange(len(rows)), np.arange(len(columns))
    out = np.zeros((len(rows), len(columns)), np.float32)
    many = np.flatnonzero(counts > 32)
    for i in range(0, len(many), 1024):
        number = np.full(len(counts), -1)
        number[many[i:i + 1024]] = np.arange(len(many[i:i + 1024]))
        at = number[shingle] >= 0
        has = np.zeros((len(cuts) - 1, 1024), np.float32)
        has[text[at], number[shingle[at]]] = 1
        out += has[rows] @ has[columns].T
    few = np.flatnonzero((counts[shingle] > 1) & (counts[shingle] <= 32))
    order = few[np.argsort(shingle[few], kind="stable")]
    shingle, text = shingle[order], text[order]
    for step in range(1, 32):
        together = np.flatnonzero(shingle[step:] == shingle[:-step]) if len(shingle) > step else ()
        if not len(together):
            break
        for a, b in ((text[together], text[together + step]), (text[together + step], text[together])):
            a, b = place[0, a], place[1, b]
            inside = (a >= 0) & (b >= 0)
            out += np.bincount(a[inside] * len(columns) + b[inside], minlength=out.size).reshape(out.shape)
    return out


def _confirm(size: int, similarity: int):
    """Links that hold each cluster of a task together, given its documents: (a, b)."""
    def run(docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["cluster", "doc_id"], kind="stable")
        ids, side, cluster = docs["doc_id"].to_numpy(), docs["side"].to_numpy(), docs["cluster"].to_numpy()
        hashes, cuts = shingles(Buffer([(x or "").encode() for x in docs["text"]]), size)
        found: list[pd.DataFrame] = []
        first = np.flatnonzero(np.append(True, cluster[1:] != cluster[:-1]))
        for a, b in zip(first, np.append(first[1:], len(ids)), strict=True):
            own = side[a:b]
            same = not own.any()
            rows, columns = (np.arange(b - a),) * 2 if same else (np.flatnonzero(own == 0), np.flatnonzero(own == 1))
            sizes = np.diff(cuts[a:b + 1])
            shared = common(hashes[cuts[a]:cuts[b]], cuts[a:b + 1] - cuts[a], rows, columns)
            linked = 100 * shared >= similarity * (sizes[rows][:, None] + sizes[columns] - shared)
            at, to = _roots(linked, same)
            both = np.append(rows, columns)
            found.append(pd.DataFrame({"a": ids[a:b][both], "b": ids[a:b][both[np.append(at, to)]]}))
        out = pd.concat(found)
        return out[out["a"] != out["b"]].drop_duplicates()

    return run


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of documents whose sets of ``size``-word shingles agree in ``similarity`` percent or more.

    Words are cut at ASCII blanks, with A-Z in lower case. A text of fewer words is one shingle; a text
    without words is linked with nothing. Similar means shared shingles by shingles of either. Returns
    doc_id, n_shingles, component_id (the smallest doc_id that links lead to, itself included) and kept
    (whether that is itself), a row for each row of ``docs`` (doc_id, text; an integer doc_id). Rows that
    repeat a doc_id belong together; a row without doc_id is linked with nothing and kept.
    """
    sketch = stored(sketches(docs, size), "sketches")
    known = sketch.filter("doc_id is not null and n_shingles > 0")
    # Equal sets are one: the smallest id stands for all of them.
    sets = known.groupBy("set1", "set2").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles"))
    copies = known.join(sets.select("set1", "set2", "first"), ["set1", "set2"]).filter("doc_id != first").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b"))
    firsts = known.join(sets.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    banded = stored(firsts.select("doc_id", F.explode("bands").alias("band")), "bands")
    centres = banded.groupBy("band").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).filter(
        "centre != last").select("band", "centre")
    candidates = banded.join(centres, "band").filter("doc_id != centre").select(
        F.col("doc_id").alias("a"), F.col("centre").alias("b"))
    clusters = components(candidates).select(F.col("id").alias("doc_id"), F.col("root").alias("cluster"))
    sized = clusters.join(known.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")), "doc_id")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    total = sized.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = int(total // BLOCK_SHINGLES + 1)
    # Small clusters share tasks. Of a large one every two blocks meet in a task of their own.
    small = F.col("blocks") == 1
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = sized.join(blocks, "cluster").select("doc_id", "cluster", "blocks", F.pmod(
        F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block"), other).select(
        "doc_id", "cluster", F.when(small, F.pmod(F.xxhash64("cluster"), F.lit(tasks))).otherwise(
            F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other"))).alias("task"), small.alias("small"),
        (F.col("block") > F.col("other")).cast("int").alias("side"))
    texts = docs.select("doc_id", "text").filter("doc_id is not null").join(placed, "doc_id")
    links = texts.groupBy("small", "task").applyInPandas(_confirm(size, similarity), "a long, b long")
    groups = components(stored(links.unionByName(copies), "confirmed-links"))
    root = F.coalesce("root", "doc_id")
    return sketch.select("doc_id", "n_shingles").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", root.alias("component_id"), F.coalesce(root == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of four words."""
    return near_duplicates(read_table(spark, base, "documents", "doc_id", "text"), size=4)
