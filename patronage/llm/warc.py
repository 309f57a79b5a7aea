"""WARC files and the audit of their replicas by hash trees.

Every record of a file is a leaf; the leaves of each range of offsets are hashed in order into a node,
and each ``FANOUT`` neighbouring ranges into the next one up to the file's root. Two replicas are
compared from the roots down, and only below nodes that differ, so the work after hashing follows the
damage and not the size of the archive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.tables import stored

#: Bytes of a range at the lowest level, and ranges in each range of the next.
RANGE_BYTES, FANOUT = 1 << 16, 16
#: Levels above the lowest: the highest range holds 4 GB; larger files have several.
LEVELS = 4
#: A file is closed when it has so many bytes.
FILE_BYTES = 8 << 20

_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.I)


def warc_record(identity: str, url: str | None, body: bytes) -> bytes:
    """One resource record. Control characters of the URL, which would end its line, become ``%XX``."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", url or "")
    head = (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{identity}>\r\nWARC-Target-URI: {url}\r\n"
            f"WARC-Payload-Digest: sha256:{hashlib.sha256(body).hexdigest()}\r\nContent-Type: text/html\r\n"
            f"Content-Length: {len(body)}\r\n\r\n")
    return head.encode() + body + b"\r\n\r\n"


def warc_files(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) as WARC files (file, content) of about ``FILE_BYTES``; null html is empty.
    Store the result before using it twice, as file names follow the tasks that made them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, content, size = TaskContext.get().partitionId(), 0, [], 0

        def file() -> pa.RecordBatch:
            return pa.record_batch({"file": [f"pages-{part:05}-{number:05}.warc"], "content": pa.array([b"".join(content)], pa.binary())})

        for batch in batches:
            for row in batch.to_pylist():
                content.append(warc_record(str(row["page_id"]), row["url"], (row["html"] or "").encode()))
                size += len(content[-1])
                if size >= FILE_BYTES:
                    yield file()
                    number, content, size = number + 1, [], 0
        if content:
            yield file()

    return pages.select("page_id", "url", "html").mapInArrow(run, "file string, content binary")


def split_records(content: bytes) -> Iterator[tuple[int, int]]:
    """Offset and length of each record. Bytes that form no record are one up to the next record's start."""
    at = 0
    while at < len(content):
        head = content.find(b"\r\n\r\n", at)
        length = _LENGTH.search(content, at, head + 2) if content.startswith(b"WARC/", at) and head > 0 else None
        end = head + 4 + int(length[1]) + 4 if length else -1
        if not length or content[end - 4:end] != b"\r\n\r\n":
            end = content.find(b"\r\n\r\nWARC/", at + 1) + 4
            end = len(content) if end < 4 else end
        yield at, end - at
        at = end


def record_digests(files: DataFrame) -> DataFrame:
    """A leaf for each record of WARC files (file, content): file, offset, length, digest. Rows that repeat
    a file are one file only if they are equal."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                content = row["content"] or b""
                found = list(split_records(content))
                yield pa.record_batch({
                    "file": pa.array([row["file"]] * len(found), pa.string()), "offset": pa.array([a for a, _ in found], pa.int64()),
                    "length": pa.array([n for _, n in found], pa.int64()),
                    "digest": pa.array([hashlib.sha256(memoryview(content)[a:a + n]).hexdigest() for a, n in found], pa.string())})

    return files.select("file", "content").mapInArrow(run, "file string, offset long, length long, digest string").distinct()


def hash_tree(leaves: DataFrame) -> DataFrame:
    """The nodes above the leaves: file, level (0 lowest), node (the range's number) and digest."""
    def above(below: DataFrame, order: str, node) -> DataFrame:
        return below.groupBy("file", node.cast("long").alias("node")).agg(F.sha2(F.concat_ws(",", F.transform(
            F.array_sort(F.collect_list(F.struct(order, "digest"))),
            lambda x: F.concat_ws(":", x[order].cast("string"), x["digest"]))), 256).alias("digest"))

    level = above(leaves, "offset", F.floor(F.col("offset") / RANGE_BYTES))
    tree = level.withColumn("level", F.lit(0))
    for i in range(1, LEVELS + 1):
        level = above(level, "node", F.floor(F.col("node") / FANOUT))
        tree = tree.unionByName(level.withColumn("level", F.lit(i)))
    return tree


def _different(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ, or that one side lacks."""
    return a.select(*keys, F.col("digest").alias("left")).join(
        b.select(*keys, F.col("digest").alias("right")), keys, "full").filter(~F.col("left").eqNullSafe(F.col("right")))


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Where the replica of WARC files (file, content; file is never null) is not what the original is.

    Returns file, offset, kind (changed, missing or added), and the record's length and digest in both;
    nothing for equal replicas. A record that moved is missing at one offset and added at another.
    """
    leaves = [stored(record_digests(x), "leaves") for x in (original, replica)]
    trees = [stored(hash_tree(x), "hash-tree") for x in leaves]
    bad = _different(*(x.filter(F.col("level") == LEVELS) for x in trees), ["file", "node"])
    for level in range(LEVELS - 1, -1, -1):
        parents = bad.select("file", F.col("node").alias("parent"))
        below = [x.filter(F.col("level") == level).withColumn("parent", F.floor(F.col("node") / FANOUT)).join(
            parents, ["file", "parent"], "left_semi") for x in trees]
        bad = _different(*below, ["file", "node"])
        bad = stored(bad.select("file", "node"), "damaged-ranges")
    a, b = (x.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(bad, ["file", "node"], "left_semi") for x in leaves)
    both = a.select("file", "offset", F.col("length").alias("length"), F.col("digest").alias("digest")).join(
        b.select("file", "offset", F.col("length").alias("replica_length"), F.col("digest").alias("replica_digest")),
        ["file", "offset"], "full")
    return both.filter(~F.col("digest").eqNullSafe(F.col("replica_digest"))).select(
        "file", "offset", F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "added").otherwise(
            "changed").alias("kind"), "length", "replica_length", "digest", "replica_digest")
