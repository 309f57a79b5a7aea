"""K-Means for many models at once: every (K, restart) pair is fitted in the same passes.

Spark's K-Means fits one model per call and has no restarts. Choosing K from 2 to 8 with 20
restarts each would then mean 140 separate fits, each a chain of small jobs. Here one Lloyd
iteration is one job for all models still running: inside each partition numpy assigns the
partition's points to the nearest centre of every model and emits per-(model, cluster) point
counts, coordinate sums and squared distances (at most sum(K) x restarts rows per partition);
a small group-by combines the partitions and the driver updates the centres. Models stop
individually when no centre moves more than ``tol``.

Start centres depend on every point (k-means||): in a few passes each point becomes a candidate
with a chance in proportion to its squared distance from the candidates so far, candidates are
weighted by the points nearest to them, and k-means++ picks each model's centres from those few
hundred. Chances come from a hash of the key, so results are deterministic for a given seed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Passes that look for start centres, and the candidates that each pass finds on average.
SEEDING_PASSES = 4
CANDIDATES_PER_PASS = 100
# Points whose distances to all centres are held at once.
ROWS_AT_ONCE = 512


@dataclass
class FittedModel:
    k: int
    restart: int
    centers: np.ndarray
    cost: float
    iterations: int


def _squared_distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    d2 = (x ** 2).sum(1)[:, None] - 2 * x @ centers.T + (centers ** 2).sum(1)[None, :]
    return np.maximum(d2, 0.0)


def _coordinates(batch: pa.RecordBatch, dim: int) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _kmeans_pp(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ over weighted points."""
    centers = [points[rng.choice(len(points), p=weights / weights.sum())]]
    d2 = ((points - centers[0]) ** 2).sum(1)
    for _ in range(1, k):
        chance = weights * d2
        if chance.sum() <= 0:
            chance = weights
        centers.append(points[rng.choice(len(points), p=chance / chance.sum())])
        d2 = np.minimum(d2, ((points - centers[-1]) ** 2).sum(1))
    return np.array(centers, dtype=float)


def packed(points: DataFrame, key: str, seed: int) -> DataFrame:
    """``points`` (key, x) with thousands of points to a row, one after another in ``x``, and the chances drawn for them in
    ``u``. Every pass reads all points, and most of its time would go into handing them over row by row."""
    draws = [F.pmod(F.xxhash64(key, F.lit(seed + turn + 1)), F.lit(1 << 52)) / F.lit(float(1 << 52))
             for turn in range(SEEDING_PASSES)]

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch({c: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v)
                                       for c, v in (("x", batch["x"].flatten()), ("u", batch["u"].flatten()))})

    return points.select("x", F.array(*draws).alias("u")).mapInArrow(pack, "x array<double>, u array<double>")


def seeding_candidates(first: np.ndarray, blocks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Candidates for start centres, found among all points of the packed ``blocks`` and beginning with the point ``first``,
    and how many points are nearest to each."""
    found = first[None, :]
    dim = len(first)

    def parts(batch):
        """A few points at a time, so that their distances to all candidates stay in the processor's cache."""
        x = _coordinates(batch, dim)
        for start in range(0, len(x), ROWS_AT_ONCE):
            part = slice(start, start + ROWS_AT_ONCE)
            yield part, x[part], _squared_distances(x[part], found)

    def total_distance(batches):
        for batch in batches:
            yield pa.record_batch({"d2": [float(sum(d2.min(1).sum() for _, _, d2 in parts(batch)))]})

    def chosen(batches):
        for batch in batches:
            u = batch["u"].flatten().to_numpy(zero_copy_only=False).reshape(-1, SEEDING_PASSES)[:, turn]
            taken = [x[u[part] < CANDIDATES_PER_PASS * d2.min(1) / total] for part, x, d2 in parts(batch)]
            yield pa.record_batch({"x": pa.array([row for rows in taken for row in rows], pa.list_(pa.float64()))})

    def nearest(batches):
        for batch in batches:
            counts = np.zeros(len(found), dtype=int)
            for _, _, d2 in parts(batch):
                counts += np.bincount(d2.argmin(1), minlength=len(found))
            yield pa.record_batch({"i": pa.array(np.arange(len(found)), pa.int32()), "n": pa.array(counts, pa.int64())})

    points = blocks.select("x")
    for turn in range(SEEDING_PASSES):
        total = points.mapInArrow(total_distance, "d2 double").agg(F.sum("d2")).first()[0]
        if not total or total < 1e-12:
            break
        rows = blocks.mapInArrow(chosen, "x array<double>").collect()
        if rows:
            found = np.unique(np.concatenate([found, np.array([r["x"] for r in rows], dtype=float)]), axis=0)
    counts = points.mapInArrow(nearest, "i int, n long").groupBy("i").agg(F.sum("n").alias("n")).collect()
    weights = np.zeros(len(found))
    for r in counts:
        weights[r["i"]] = r["n"]
    return found, weights


def _partial_sums(models: dict, dim: int):
    """mapInArrow function: per-(model, cluster) count and coordinate sums, and each model's squared cost in the row
    of its first cluster.

    Models of the same size are worked on together, for a few rows at a time, so that one matrix product gives all
    their distances and these stay in the processor's cache."""
    by_size: dict[int, list[int]] = {}
    for m, c in models.items():
        by_size.setdefault(len(c), []).append(m)
    # Distances without the point's own square, as products of (x, 1); rows are clusters, then models.
    weights = {}
    for k, found in by_size.items():
        centers = np.array([models[m] for m in found]).transpose(1, 0, 2).reshape(-1, dim)
        weights[k] = np.column_stack([-2 * centers, (centers ** 2).sum(1)])

    def run(batches):
        sums = {k: np.zeros((k * len(found), dim + 1)) for k, found in by_size.items()}
        cost = {k: np.zeros(len(found)) for k, found in by_size.items()}
        for batch in batches:
            x = _coordinates(batch, dim)
            for start in range(0, len(x), ROWS_AT_ONCE):
                rows = x[start:start + ROWS_AT_ONCE]
                points, squares = np.column_stack([rows, np.ones(len(rows))]), (rows ** 2).sum(1)
                for k, found in by_size.items():
                    d2 = (weights[k] @ points.T).reshape(k, len(found), len(rows))
                    least = d2.min(0)
                    cost[k] += np.maximum(least + squares, 0.0).sum(1)
                    member = d2 == least
                    if np.count_nonzero(member) > least.size:
                        free = np.ones(least.shape, dtype=bool)
                        for own in member:  # of equally near centres the first one counts
                            own &= free
                            free ^= own
                    sums[k] += member.reshape(-1, len(rows)).astype(float) @ points
        for k, found in by_size.items():
            first = np.zeros((k, len(found)))
            first[0] = cost[k]
            yield pa.record_batch({
                "model": pa.array(np.tile(found, k), pa.int32()),
                "cluster": pa.array(np.repeat(np.arange(k), len(found)), pa.int32()),
                "n": pa.array(sums[k][:, dim], pa.int64()),
                "cost": pa.array(first.ravel()),
                **{f"s{i}": pa.array(np.ascontiguousarray(sums[k][:, i])) for i in range(dim)}})
    return run


def fit_many(points: DataFrame, key: str, column: str, ks, restarts: int, seed: int = 42,
             max_iter: int = 100, tol: float = 1e-4) -> dict[int, FittedModel]:
    """Best model per K (lowest within-cluster sum of squares) over ``restarts`` seedings.
    ``points`` has a key column and an array<double> column of coordinates."""
    data = points.select(key, F.col(column).alias("x"))
    first = data.orderBy(F.xxhash64(key, F.lit(seed)), key).select("x").first()
    if first is None:
        raise ValueError("there are no points to cluster")
    blocks = packed(data, key, seed).persist(StorageLevel.MEMORY_AND_DISK)
    candidates, weights = seeding_candidates(np.array(first["x"], dtype=float), blocks)
    dim = candidates.shape[1]
    models, meta = {}, {}
    for k in ks:
        for r in range(restarts):
            mid = len(models)
            models[mid] = _kmeans_pp(candidates, weights, min(k, len(candidates)),
                                     np.random.default_rng(seed + r + 1000 * k))
            meta[mid] = (k, r)
    active = dict(models)
    cost, iters = {m: float("inf") for m in models}, {m: 0 for m in models}
    schema = "model int, cluster int, n long, cost double, " + ", ".join(f"s{i} double" for i in range(dim))
    data = blocks.select("x")
    for it in range(max_iter + 1):
        if not active:
            break
        sums = (data.mapInArrow(_partial_sums(active, dim), schema)
                .groupBy("model", "cluster")
                .agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"),
                     *[F.sum(f"s{i}").alias(f"s{i}") for i in range(dim)])
                .collect())
        by_model: dict[int, list] = {}
        for row in sums:
            by_model.setdefault(row["model"], []).append(row)
        finished = []
        for m, c in active.items():
            rows = by_model.get(m, [])
            cost[m] = float(sum(r["cost"] for r in rows))
            if it == max_iter:
                finished.append(m)
                continue
            new = c.copy()
            for r in rows:
                if r["n"] > 0:
                    new[r["cluster"]] = np.array([r[f"s{i}"] for i in range(dim)]) / r["n"]
            shift = np.sqrt(((new - c) ** 2).sum(1)).max() if len(c) else 0.0
            models[m], iters[m] = new, it + 1
            if shift <= tol:
                finished.append(m)
        for m in finished:
            active.pop(m, None)
        active = {m: models[m] for m in active}
    # The costs above belong to the centres before their last update; score final centres.
    final = (data.mapInArrow(_partial_sums(models, dim), schema).groupBy("model")
             .agg(F.sum("cost").alias("cost")).collect())
    blocks.unpersist()
    for row in final:
        cost[row["model"]] = float(row["cost"])
    best: dict[int, FittedModel] = {}
    for m, (k, r) in meta.items():
        cand = FittedModel(k, r, models[m], cost[m], iters[m])
        if k not in best or (cand.cost, cand.restart) < (best[k].cost, best[k].restart):
            best[k] = cand
    return best
