"""Removing passages that an earlier document has too, by suffix order of many texts at once.

Every stretch of ``LENGTH`` bytes has an anchor: the place inside it whose next bytes have the least
hash. Equal stretches have equal anchors, so stretches that may repeat meet in one task, cut from their
documents as short strings with the anchor in the same column. There the suffix order is built column
by column: each round puts one more symbol before every string, updates the column's Burrows-Wheeler
order and the common prefixes of neighbours, and so finds all equal stretches that begin there. Rounds
are bounded by the strings' length and not by the documents', and pass over the strings in order.

A stretch also holds the 32 bytes that begin or end with its anchor. Where those are in one document
alone the stretch is left out beforehand, by a bitmap of fixed size. It lets some through that do not
repeat, never the other way, so the outcome is exact.

Where a passage of very many documents begins or ends, each document's own bytes make its string
another one. Anchors of too many different strings for a task are therefore split: there every stretch
is looked up by its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.spans import Buffer, buffers, mix, ranges
from patronage.llm.tables import read_table, stored, stored_for_now

LENGTH = 50
ANCHOR = 16
#: Stretches that can share an anchor: it lies within all of them.
LEAD = LENGTH - ANCHOR + 1
COLUMNS = LEAD - 1 + LENGTH
#: The bitmap of repeated surroundings has so many bits at any size of the input: 32 MB.
BITS = 1 << 28
#: A task compares about so many strings at once; anchors of more are split by stretch.
STRINGS = 100_000
#: Whole copies of earlier texts need no search. A list of up to so many goes to every task; more are
#: searched like all other texts, with the same outcome.
LISTED_COPIES = 2_000_000


class Anchors:
    """For the stretch that begins at each byte of a buffer: the hash of its anchor."""

    def __init__(self, texts: Buffer):
        self.texts = texts
        x = texts.bytes.astype(np.uint64)
        for step in (1, 2, 4):
            x = x[:-step] | (x[step:] << np.uint64(8 * step))
        self.hashes = mix(x[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ (x[8:] * np.uint64(0xC2B2AE3D27D4EB4F)))
        least, width = self.hashes, 1
        while width < LEAD:
            step = min(width, LEAD - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        self.least = least

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First stretch, and last plus one, of each run with one anchor; the anchor; the text's number."""
        sizes = np.maximum(self.texts.ends - self.texts.starts - LENGTH + 1, 0)
        at = ranges(self.texts.starts, sizes)
        text = np.repeat(np.arange(self.texts.n), sizes)
        value = self.least[at]
        first = np.flatnonzero(np.append(True, (value[1:] != value[:-1]) | (text[1:] != text[:-1]))[:len(at)])
        last = np.append(first[1:], len(at))[:len(first)] - 1
        first, end, text = at[first], at[last] + 1, text[first]
        found = []
        while len(first):
            # The anchor is the first place of least hash; beyond it the next such place follows.
            anchor = first + (self.hashes[first[:, None] + np.arange(LEAD)] == self.least[first][:, None]).argmax(1)
            stop = np.minimum(end, anchor + 1)
            found.append((first, stop, anchor, text))
            more = stop < end
            first, end, text = stop[more], end[more], text[more]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def surroundings(self, first: np.ndarray, end: np.ndarray, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Of stretches that begin ``ANCHOR`` bytes or more before the anchor, and then of the others:
        which runs have such, and the hashes of the bytes about the anchor that they all hold."""
        for has, place in ((first <= anchor - ANCHOR, anchor - ANCHOR), (end - 1 > anchor - ANCHOR, anchor)):
            place = place[has]
            yield has, mix(self.hashes[place] * np.uint64(0x9E3779B97F4A7C15) ^ self.hashes[place + ANCHOR])


def _slot(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each hash, and the rest of it as 32 bits."""
    return ((hashes & np.uint64(0xFFFFFFFF)) % np.uint64(shards)).astype(np.int64), (hashes >> np.uint64(32)).astype(np.uint32)


def _has_anchors(texts: Buffer) -> bool:
    return bool((texts.ends - texts.starts >= LENGTH).any())


def repeated_surroundings(docs: DataFrame, shards: int) -> np.ndarray:
    """The bitmap of the anchors' surroundings that more than one row has, a part of it for each shard."""
    bits = BITS // shards

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for _, texts in buffers(batch):
                if _has_anchors(texts):
                    own = Anchors(texts)
                    *runs, text = own.runs()
                    parts = list(own.surroundings(*runs))
                    value, text = (np.concatenate(x) for x in ([x for _, x in parts], [text[has] for has, _ in parts]))
                    order = np.lexsort((text, value))
                    value, text = value[order], text[order]
                    found.append(value[np.append(True, (value[1:] != value[:-1]) | (text[1:] != text[:-1]))])
            values = np.sort(np.concatenate(found))
            # Two of a kind are as good as more.
            values = values[np.append([True, True], values[2:] != values[:-2])[:len(values)]]
            shard, rest = _slot(values, shards)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            full = np.flatnonzero(np.diff(cuts))
            yield pa.record_batch({"shard": full.astype(np.int32), "anchors": pa.array(
                [rest[order[cuts[i]:cuts[i + 1]]].tobytes() for i in full], pa.binary())})

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(np.concatenate([np.frombuffer(x, np.uint32) for x in rows["anchors"]]))
        again = values[1:][values[1:] == values[:-1]].astype(np.uint64)
        here = np.zeros(bits, bool)
        here[(again * np.uint64(bits)) >> np.uint64(32)] = True
        return pd.DataFrame({"shard": rows["shard"][:1], "bits": [np.packbits(here).tobytes()]})

    out = np.zeros((shards, -(-bits // 8)), np.uint8)
    found = docs.select("text").mapInArrow(anchors, "shard int, anchors binary").groupBy("shard").applyInPandas(
        repeated, "shard int, bits binary")
    for row in found.toLocalIterator():
        out[row.shard] = np.frombuffer(row.bits, np.uint8)
    return out


def repeated_strings(docs: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """The strings of stretches in the bitmap: anchor, lead (the anchor's place in the string), string,
    and where it stands: doc_id, version, at (in bytes)."""
    shards, bits = len(bitmap), BITS // len(bitmap)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in buffers(batch):
                if not _has_anchors(texts):
                    continue
                own = Anchors(texts)
                first, end, anchor, text = own.runs()
                hit = np.zeros((2, len(first)), bool)
                for i, (has, value) in enumerate(own.surroundings(first, end, anchor)):
                    shard, rest = _slot(value, shards)
                    slot = (rest.astype(np.uint64) * np.uint64(bits)) >> np.uint64(32)
                    hit[i, has] = (shared.value[shard, slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7)).astype(np.uint8))) & 1
                between = anchor - ANCHOR + 1
                first = np.where(hit[0], first, np.maximum(first, between))
                end = np.where(hit[1], end, np.minimum(end, between))
                some = hit.any(0) & (first < end)
                first, end, anchor, text = first[some], end[some], anchor[some], text[some]
                sizes = end - first + LENGTH - 1
                offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
                strings = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(
                    texts.bytes[ranges(first, sizes)])])
                yield pa.record_batch({
                    "anchor": own.hashes[anchor].view(np.int64), "lead": (anchor - first).astype(np.int32), "string": strings,
                    "doc_id": rows["doc_id"].take(pa.array(text)), "version": rows["version"].take(pa.array(text)),
                    "at": (first - texts.starts[text]).astype(np.int32)})

    return docs.select("doc_id", "version", "text").mapInArrow(
        run, "anchor long, lead int, string binary, doc_id long, version long, at int")


def earliest_sources(anchor: np.ndarray, lead: np.ndarray, strings: list[bytes], source: np.ndarray) -> np.ndarray:
    """For each string (row) and column in which a stretch may begin, the least source of all strings of
    its anchor with the same stretch there; the largest number where no stretch begins."""
    n = len(strings)
    sizes = np.fromiter(map(len, strings), np.int64, n)
    begin = LEAD - 1 - lead.astype(np.int64)
    # Symbols column by column, 0 where a string has none.
    symbols = np.zeros((COLUMNS, n), np.int16)
    row = np.repeat(np.arange(n), sizes)
    symbols[ranges(begin, sizes), row] = np.frombuffer(b"".join(strings), np.uint8).astype(np.int16) + 1
    group = np.unique(anchor, return_inverse=True)[1] * 512
    out = np.full((n, LEAD), np.iinfo(np.int64).max)
    order, prefix = np.argsort(group, kind="stable"), np.zeros(n + 1, np.int64)
    for column in range(COLUMNS - 1, -1, -1):
        key = (group + symbols[column])[order]
        new = np.argsort(key, kind="stable")
        key = key[new]
        before, after = new[:-1], new[1:]
        same = np.flatnonzero((key[1:] == key[:-1]) & (key[1:] % 512 > 0))
        # Neighbours with the same symbol share what all between them shared, and one symbol more.
        longer = np.zeros(n + 1, np.int64)
        if len(same):
            between = np.stack([before[same] + 1, after[same] + 1], 1).ravel()
            longer[same + 1] = np.minimum.reduceat(prefix, between)[::2] + 1
        order, prefix = order[new], longer
        if column < LEAD:
            first = np.flatnonzero(prefix[:n] < LENGTH)
            least = np.repeat(np.minimum.reduceat(source[order], first), np.diff(np.append(first, n)))
            here = (begin[order] <= column) & (column + LENGTH <= (begin + sizes)[order])
            out[order[here], column] = least[here]
    return out


def _combined(tables: list[pa.Table]) -> pa.Table:
    """Equal strings as one row, with the least and the largest document that has them."""
    return pa.concat_tables(tables).group_by(["anchor", "lead", "string"]).aggregate(
        [("source", "min"), ("last", "max")]).rename_columns(["anchor", "lead", "string", "source", "last"])


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal strings of a partition as one row, so that a string of very many documents is few rows."""
    held: list[pa.Table] = []
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        if sum(x.num_rows for x in held) >= 5 * STRINGS:
            yield from _combined(held).to_batches()
            held = []
    if held:
        yield from _combined(held).to_batches()


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combined rows of a partition in order of anchor, about ``STRINGS`` at a time, each anchor in one table."""
    held: list[pa.Table] = []
    size, limit = 0, STRINGS
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        size += batch.num_rows
        if size >= limit:
            rows = _combined(held).combine_chunks().sort_by("anchor")
            # More rows of the last anchor may follow.
            whole = int(np.searchsorted(rows["anchor"].to_numpy(), rows["anchor"][-1].as_py()))
            if whole:
                yield rows.slice(0, whole)
            held = [rows.slice(whole)]
            size = held[0].num_rows
            limit = max(STRINGS, 2 * size)
    if size:
        yield _combined(held).combine_chunks().sort_by("anchor")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least sources of all stretches of a partition's strings, which come in order of anchor, in runs
    (string, first, last, source), where some document has the string that is not the source."""
    for own in _whole_anchors(batches):
        lead, last = own["lead"].to_numpy(), own["last"].to_numpy()
        found = earliest_sources(own["anchor"].to_numpy(), lead, own["string"].to_pylist(), own["source"].to_numpy())
        begins = np.column_stack([np.ones(len(found), bool), found[:, 1:] != found[:, :-1]])
        row, column = np.nonzero(begins)
        end = np.append(column[1:], LEAD)
        end[np.append(row[1:] != row[:-1], True)] = LEAD
        source = found[row, column]
        real = source < last[row]
        row, shift = row[real], LEAD - 1 - lead[row[real]]
        yield pa.record_batch({
            "string": own["string"].take(pa.array(row)).combine_chunks(), "first": (column[real] - shift).astype(np.int32),
            "last": (end[real] - 1 - shift).astype(np.int32), "source": source[real]})


def _keys(value: str | Column = "string") -> tuple[Column, Column]:
    return F.xxhash64(value).alias("key"), F.xxhash64(F.lit(1), value).alias("key2")


def whole_copies(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, version, size in bytes) whose whole text a smaller doc_id has too."""
    texts = docs.select("doc_id", "version", F.xxhash64(F.lit(1), "text").alias("version2"), F.octet_length("text").alias("size")).filter(
        F.col("size") >= LENGTH)
    first = texts.groupBy("version", "version2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    return texts.join(first, ["version", "version2"]).filter("first < doc_id").select("doc_id", "version", "size").distinct()


def repeated_spans(docs: DataFrame) -> DataFrame:
    """What each document (doc_id, version, text) shares with one of smaller doc_id: doc_id, version,
    spans (array of start and end in bytes, which may overlap)."""
    copies = stored(whole_copies(docs), "whole-copies")
    copies = copies.limit(0) if copies.count() > LISTED_COPIES else copies
    docs = docs.join(F.broadcast(copies), ["doc_id", "version"], "left_anti")
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with stored_for_now(repeated_strings(docs, repeated_surroundings(docs, shards)), "repeated-strings") as found:
        hit = stored(_hit_stretches(found), "repeated-stretches")
    return hit.unionByName(copies.select("doc_id", "version", F.lit(0).alias("start"), F.col("size").alias("end"))).groupBy(
        "doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _crowded_anchors(found: DataFrame) -> DataFrame:
    """Anchors of more than about ``STRINGS`` different strings, counted on a share of them by hash. The
    count only chooses how an anchor's strings are compared; the outcome is the same."""
    share = max(1, STRINGS // 1000)
    return found.select("anchor", F.xxhash64("string").alias("key")).filter(F.pmod("key", F.lit(share)) == 0).distinct().groupBy(
        "anchor").count().filter(F.col("count") > STRINGS // share).select("anchor")


def _hit_by_hash(found: DataFrame) -> DataFrame:
    """Like ``_hit_stretches``, by a hash of every single stretch, however many strings an anchor has."""
    shift = F.explode(F.sequence(F.lit(0), F.octet_length("string") - LENGTH)).alias("shift")
    stretches = found.select("doc_id", "version", "at", "string", shift).select(
        *_keys(F.expr(f"substring(string, shift + 1, {LENGTH})")), "doc_id", "version", (F.col("at") + F.col("shift")).alias("start"))
    sources = stretches.groupBy("key", "key2").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).filter(
        "source < last")
    return stretches.join(sources, ["key", "key2"]).filter("source < doc_id").select(
        "doc_id", "version", "start", (F.col("start") + LENGTH).alias("end"))


def _hit_stretches(found: DataFrame) -> DataFrame:
    """Where documents have stretches of smaller ones (doc_id, version, start, end), given all strings."""
    strings = "anchor long, lead int, string binary, source long, last long"
    crowded = F.broadcast(stored(_crowded_anchors(found), "crowded-anchors"))
    sources = found.join(crowded, "anchor", "left_anti").select(
        "anchor", "lead", "string", F.col("doc_id").alias("source"), F.col("doc_id").alias("last")).mapInArrow(
        _combine, strings).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compared, "string binary, first int, last int, source long")
    return found.select(*_keys(), "doc_id", "version", "at").join(
        sources.select(*_keys(), "first", "last", "source"), ["key", "key2"]).filter("source < doc_id").select(
        "doc_id", "version", (F.col("at") + F.col("first")).alias("start"),
        (F.col("at") + F.col("last") + LENGTH).alias("end")).unionByName(_hit_by_hash(found.join(crowded, "anchor", "left_semi")))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(texts.cast(pa.binary()).to_pylist(), spans, strict=True):
        text = text or b""
        covered = np.zeros(len(text) + 2, np.int64)
        if own.is_valid:
            for name, step in (("start", 1), ("end", -1)):
                np.add.at(covered, own.values.field(name).to_numpy() + 1, step)
        gone = np.cumsum(covered) > 0
        kept = np.frombuffer(text, np.uint8)[~gone[1:-1]] if own.is_valid else text
        rows.append({"n_bytes": len(text), "n_removed": int(gone.sum()),
                     "n_spans": int((gone[1:] & ~gone[:-1]).sum()), "text": bytes(kept)})
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                     ("text", pa.binary())]))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Documents without the bytes of any stretch of ``LENGTH`` that a smaller doc_id has too.

    ``docs`` needs doc_id (an integer) and text; null is empty. Stretches are judged on the texts as they
    came, and never cross documents. Rows that repeat a doc_id are not earlier than each other; a row
    without doc_id neither loses anything nor takes anything from others. Returns doc_id, n_bytes,
    n_removed, n_spans (runs of removed bytes) and text (binary, as a cut may fall inside a character).
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version"))
    spans = repeated_spans(docs.filter("doc_id is not null"))
    cut = F.arrow_udf(_cut, "n_bytes long, n_removed long, n_spans long, text binary", F.ArrowUDFType.SCALAR)
    return docs.join(spans, ["doc_id", "version"], "left").select("doc_id", cut("text", "spans").alias("cut")).select(
        "doc_id", "cut.*")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Per document how much of it stands in an earlier one, and a digest of the rest."""
    return drop_repeats(read_table(spark, base, "documents", "doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
