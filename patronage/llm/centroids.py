"""Exact k-means in whole numbers by Shallot search.

Every vector remembers its nearest and its second-nearest centroid, an upper bound of the distance to the
nearest and a lower bound of the distance to all others. After a round the bounds widen by how far the
centroids moved; while they still part, nothing is compared. Otherwise the search starts from the closer of
the two remembered centroids and takes the others in order of their distance to it, until they lie outside a
ball that shrinks with every better one found. What is left is compared by whole-number distances, so ties
and results don't depend on rounding, on the order of rows or on how they are dealt.

A round is one pass over blocks of vectors. It writes them again with their bounds and with the sums of each
cluster, of which Spark adds up one row for each block and cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.tables import read_table, stored, stored_for_now
from patronage.llm.vectors import blocks, matrix, usable, whole_numbers

CLUSTERS, ROUNDS, SIZE = 40, 5, 64
#: Distances are widened by this share, far more than floating-point numbers lose.
MARGIN = 1e-9

_STATE = np.dtype([("near", np.int32), ("second", np.int32), ("upper", np.float64), ("lower", np.float64)])


class Centroids:
    """Centroids with their neighbours in order of distance, and how far each moved since the last round."""

    def __init__(self, own: np.ndarray, before: np.ndarray | None = None):
        self.own = own.astype(np.int64)
        squares = np.stack([((self.own - x) ** 2).sum(1) for x in self.own])
        self.order = np.argsort(squares, axis=1, kind="stable")
        self.apart = np.sqrt(np.take_along_axis(squares, self.order, 1)) * (1 - MARGIN)
        moved = np.zeros(len(own)) if before is None else np.sqrt(((self.own - before) ** 2).sum(1)) * (1 + MARGIN)
        self.moved = moved
        # How far the others of each centroid moved at most.
        first, second = np.argmax(moved), np.sort(np.append(moved, 0))[-2]
        self.others_moved = np.where(np.arange(len(own)) == first, second, moved[first])

    def distances(self, vectors: np.ndarray, which: np.ndarray) -> np.ndarray:
        """The squared distance of each vector to its own one of the centroids."""
        gaps = vectors - self.own[which]
        return np.einsum("ij,ij->i", gaps, gaps)

    def search(self, vectors: np.ndarray, state: np.ndarray) -> None:
        """Bring nearest and second-nearest centroids and the bounds of ``state`` up to date."""
        state["upper"] += self.moved[state["near"]]
        state["lower"] -= self.others_moved[state["near"]]
        half = self.apart[:, 1] / 2 if len(self.own) > 1 else np.full(1, np.inf)
        parted = np.maximum(state["lower"], half[state["near"]])
        rows = np.flatnonzero(state["upper"] >= parted)
        nearest = self.distances(vectors[rows], state["near"][rows])
        state["upper"][rows] = np.sqrt(nearest) * (1 + MARGIN)
        still = state["upper"][rows] >= parted[rows]
        rows, nearest = rows[still], nearest[still]
        near, second = state["near"][rows], state["second"][rows]
        next_nearest = np.where(near == second, np.iinfo(np.int64).max, self.distances(vectors[rows], second))
        near, nearest, second, next_nearest = _ordered(near, nearest, second, next_nearest)
        start, reach = near.copy(), np.sqrt(nearest) * (1 + MARGIN)
        left = np.arange(len(rows))
        for step in range(len(self.own)):
            left = left[self.apart[start[left], step] <= reach[left] + np.sqrt(next_nearest[left]) * (1 + MARGIN)]
            if not len(left):
                break
            tried = self.order[start[left], step]
            new = (tried != near[left]) & (tried != second[left])
            at, tried = left[new], tried[new]
            found = self.distances(vectors[rows[at]], tried)
            _, _, tried, found = _ordered(tried, found, second[at], next_nearest[at], swap=True)
            near[at], nearest[at], second[at], next_nearest[at] = _ordered(near[at], nearest[at], tried, found)
        state["near"][rows], state["second"][rows] = near, second
        state["upper"][rows], state["lower"][rows] = np.sqrt(nearest) * (1 + MARGIN), np.sqrt(next_nearest) * (1 - MARGIN)


def _ordered(a: np.ndarray, far_a: np.ndarray, b: np.ndarray, far_b: np.ndarray, swap: bool = False) -> tuple[np.ndarray, ...]:
    """Each pair of centroids with the closer one first, or last with ``swap``; the smaller number is closer of two as far."""
    turn = ((far_b < far_a) | (far_b == far_a) & (b < a)) != swap
    return np.where(turn, b, a), np.where(turn, far_b, far_a), np.where(turn, a, b), np.where(turn, far_a, far_b)


def _sums(vectors: np.ndarray, near: np.ndarray, distances: np.ndarray) -> list[dict]:
    """Count, distances and components of each cluster in a block, added up."""
    order = np.argsort(near, kind="stable")
    first = np.flatnonzero(np.diff(near[order], prepend=-1))
    total = np.add.reduceat(vectors[order], first, axis=0)
    return [{"cluster": c, "n": n, "distance": d, "total": t} for c, n, d, t in zip(
        near[order][first].tolist(), np.diff(np.append(first, len(near))).tolist(), np.add.reduceat(distances[order], first).tolist(),
        total.tolist(), strict=True)]


def _round(table: DataFrame, centroids: Centroids, size: int) -> DataFrame:
    """The blocks with every vector's cluster, its distance and new bounds."""
    sums = pa.list_(pa.struct({"cluster": pa.int32(), "n": pa.int64(), "distance": pa.int64(), "total": pa.list_(pa.int64())}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own = matrix(batch["vectors"][i], size).astype(np.int64)
                if "state" in batch.schema.names:
                    state = np.frombuffer(batch["state"][i].as_buffer(), _STATE).copy()
                else:
                    state = np.full(len(own), np.array((0, min(1, len(centroids.own) - 1), np.inf, -np.inf), _STATE))
                centroids.search(own, state)
                distances = centroids.distances(own, state["near"])
                yield pa.record_batch({
                    "vec_id": batch["vec_id"].slice(i, 1), "vectors": batch["vectors"].slice(i, 1), "state": [state.tobytes()],
                    "cluster": pa.array([state["near"]], pa.list_(pa.int32())), "distance": pa.array([distances], pa.list_(pa.int64())),
                    "sums": pa.array([_sums(own, state["near"], distances)], sums)})

    kind = table.schema["vec_id"].dataType.simpleString()
    return table.mapInArrow(run, f"vec_id {kind}, vectors binary, state binary, cluster array<int>, distance array<long>, "
                                 "sums array<struct<cluster:int,n:long,distance:long,total:array<long>>>")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE, seed: str = "2") -> DataFrame:
    """The cluster of every vector of ``size`` components in ``vectors`` (vec_id, embedding).

    Centroids start as the ``clusters`` vectors of lowest sha256 of "seed:vec_id" (null ids last; all vectors,
    if there are fewer) and move ``rounds`` times to the floor of their vectors' mean; one without vectors
    stays. Of two centroids as near the one of smaller number wins. Vectors of another size, or with null, endless
    or huge components, take no part. Returns vec_id, cluster, distance (squared), cluster_inertia and
    inertia (distances of the cluster and of all), and centroid_sha256, a row for each vector; none without vectors.
    """
    spark = vectors.sparkSession
    own = usable(vectors.select("vec_id", "embedding"), size)
    first = own.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "embedding").limit(
        clusters).toArrow()
    columns = "vec_id {}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string".format(
        vectors.schema["vec_id"].dataType.simpleString())
    if not first.num_rows:
        return spark.createDataFrame([], columns)
    centroids = Centroids(whole_numbers(first["embedding"].combine_chunks(), size))
    totals = [F.sum(F.col("x.total")[i]) for i in range(size)]
    with ExitStack() as last:
        table = last.enter_context(stored_for_now(blocks(own, size, "vec_id"), "vectors"))
        for _ in range(rounds):
            # The blocks of the round before go as soon as the new ones are there.
            before = last.pop_all()
            with before:
                table = last.enter_context(stored_for_now(_round(table, centroids, size), "clustered-vectors"))
            moved = centroids.own.copy()
            for row in table.select(F.explode("sums").alias("x")).groupBy("x.cluster").agg(F.sum("x.n"), F.array(*totals)).collect():
                moved[row[0]] = np.array(row[2]) // row[1]
            centroids = Centroids(moved, centroids.own)
        done = stored(_round(table, centroids, size).drop("vectors", "state"), "clusters")
    inertia = dict(map(tuple, done.select(F.explode("sums").alias("x")).groupBy("x.cluster").agg(F.sum("x.distance")).collect()))
    rows = [(c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids.own[c].tolist())).encode()).hexdigest())
            for c in inertia]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return done.select(F.inline(F.arrays_zip("vec_id", "cluster", "distance"))).join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every embedding of 64 components, among 40 after five rounds."""
    return cluster_vectors(read_table(spark, base, "embeddings", "vec_id", "embedding"))
