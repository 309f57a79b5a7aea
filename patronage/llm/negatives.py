"""Hard negatives by score bounds along a spanning tree of anchors.

An anchor's negatives are rows of other labels that score nearly as high as one of its positives, the
best-scoring rows of its own label. Scores are inner products. Anchors are linked to a spanning tree of
short edges: a candidate's score at an anchor differs from that at the anchor's parent by the edge's length
times the candidate's norm at most. Only candidates whose bounds overlap the window that still counts are
scored again.

Anchors are taken in groups of bounded size, against all rows in blocks: every task keeps the few best rows of
each anchor, and Spark picks the best of all tasks. No vector is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.tables import stored, stored_for_now
from patronage.llm.vectors import blocks, matrix, usable, whole_numbers

POSITIVES, NEGATIVES = 5, 5
#: A negative scores this percentage of its positive at least.
LEAST_SHARE = 80
#: About so many anchors are taken at a time.
ANCHORS = 2048


class AnchorTree:
    """A minimum spanning tree over anchors, to be walked with the bounds of many candidates."""

    def __init__(self, own: np.ndarray):
        self.own = own.astype(np.int64)
        squares = (self.own**2).sum(1)
        parent, edge = np.zeros(len(own), np.int64), np.full(len(own), np.inf)
        inside, order, at = np.zeros(len(own), bool), [], 0
        for _ in range(len(own)):
            inside[at] = True
            order.append(at)
            far = np.where(inside, -1, squares + squares[at] - 2 * (self.own @ self.own[at]))
            nearer = far < edge
            parent[nearer & ~inside], edge[nearer & ~inside] = at, far[nearer & ~inside]
            at = int(np.argmin(np.where(inside, np.inf, edge)))
        self.edges = np.sqrt(edge) * (1 + 1e-9)
        self.children: list[list[int]] = [[] for _ in order]
        sizes = np.ones(len(own), np.int64)
        for i in reversed(order[1:]):
            sizes[parent[i]] += sizes[i]
            self.children[parent[i]].append(i)
        # The largest branch comes last, so few bounds wait at a time, however deep the tree.
        for own_children in self.children:
            own_children.sort(key=lambda i: sizes[i])

    def walk(self, vectors: np.ndarray, window: Callable[[int], tuple[float, float]], visit: Callable[[int, np.ndarray, np.ndarray], None]) -> None:
        """For each anchor, ``visit`` gets the rows of ``vectors`` that may score within its ``window``, and their scores."""
        largest = int(np.abs(vectors).max(initial=0)) * int(np.abs(self.own).max(initial=0)) * vectors.shape[1]
        # Products of floating-point numbers are exact and fast up to 53 bits.
        kind = np.float64 if largest < 1 << 52 else np.int64
        vectors, anchors = vectors.astype(kind), self.own.astype(kind)
        norms = np.sqrt((vectors.astype(np.float64)**2).sum(1)) * (1 + 1e-9)
        slack = 1 + largest * 1e-12
        nothing = np.full(len(vectors), np.inf)
        waiting = [(0, -nothing, nothing)] if len(anchors) else []
        while waiting:
            i, low, high = waiting.pop()
            reach = self.edges[i] * norms + slack if i else 0
            low, high = low - reach, high + reach
            least, most = window(i)
            rows = np.flatnonzero((high >= least) & (low <= most))
            scores = (vectors @ anchors[i])[rows] if 2 * len(rows) > len(vectors) else vectors[rows] @ anchors[i]
            if self.children[i]:
                low[rows] = high[rows] = scores
                # The last one to wait is the next to go on, so the largest branch lies below the others.
                waiting += [(child, low, high) for child in reversed(self.children[i])]
            visit(i, rows, scores.astype(np.int64))


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Where the ``n`` highest scores are, the smaller id first of equal ones."""
    rows = np.arange(len(scores))
    if len(scores) > n:
        rows = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
    return rows[np.lexsort((ids[rows], -scores[rows]))[:n]]


class _Kept:
    """The best rows so far of one anchor, or of one of its positives."""

    def __init__(self, n: int, least: float = -np.inf, most: float = np.inf):
        self.n, self.least, self.most = n, least, most
        self.scores = self.ids = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores >= self.least) & (scores <= self.most)
        scores, ids = np.append(self.scores, scores[inside]), np.append(self.ids, ids[inside])
        rows = _best(scores, ids, self.n)
        self.scores, self.ids = scores[rows], ids[rows]
        if len(rows) == self.n:
            self.least = max(self.least, self.scores[-1])


def _best_rows(table: DataFrame, size: int, tree: AnchorTree, ids: np.ndarray, labels: np.ndarray, wanted: list[list[tuple]], n: int,
               same: bool) -> DataFrame:
    """For each anchor and each of its ``wanted`` windows (least, most), the ``n`` best rows of each task, of
    the ``same`` label or of others: (anchor, most, vec_id, score)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [[_Kept(n, *window) for window in own] for own in wanted]
        for batch in batches:
            for k in range(batch.num_rows):
                own_ids, own_labels = (batch[x][k].values.to_numpy(zero_copy_only=False) for x in ("vec_id", "label"))

                def visit(i: int, rows: np.ndarray, scores: np.ndarray) -> None:
                    fits = ((own_labels[rows] == labels[i]) == same) & (own_ids[rows] != ids[i])
                    for own in kept[i]:
                        own.add(scores[fits], own_ids[rows[fits]])

                tree.walk(matrix(batch["vectors"][k], size), lambda i: (
                    min((x.least for x in kept[i]), default=np.inf), max((x.most for x in kept[i]), default=-np.inf)), visit)
        found = [(i, None if same else x.most, own, score) for i, all_kept in enumerate(kept) for x in all_kept
                 for own, score in zip(x.ids.tolist(), x.scores.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)] or [pa.array([], pa.int64())] * 4,
                                         ["anchor", "most", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("anchor", "most").orderBy(F.desc("score"), "vec_id"))
    return table.mapInArrow(run, "anchor long, most long, vec_id long, score long").withColumn("rank", rank).filter(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_share: int = LEAST_SHARE) -> DataFrame:
    """The hardest negatives for each positive of each anchor among ``vectors`` (vec_id, label: integers; embedding).

    Anchors are the rows whose vec_id is divisible by ``every``. An anchor's positives are the ``positives``
    best-scoring other rows of its label; a positive's negatives are the ``negatives`` best-scoring rows of other
    labels with ``least_share`` to 100 percent of its score. Of equal scores the smaller vec_id comes first. Rows
    without id, label or vector, or with null, endless or huge components, take no part. Of vectors of unequal
    sizes the components that both have are multiplied. Rows that repeat a vec_id count each, but never as
    partners of each other. Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    spark = vectors.sparkSession
    own = usable(vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").dropna(subset=["vec_id", "label"]))
    size, count = own.agg(F.max(F.size("embedding")), F.count(F.when(F.col("vec_id") % every == 0, 1))).first()
    found = [spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")]
    groups = -(-count // ANCHORS)
    with stored_for_now(blocks(own, size or 0, "vec_id", "label"), "vectors") as table:
        for group in range(groups):
            anchors = own.filter((F.col("vec_id") % every == 0) & (F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group)).toArrow().combine_chunks()
            ids, labels = (anchors[x].to_numpy() for x in ("vec_id", "label"))
            if not len(ids):
                continue
            tree = AnchorTree(whole_numbers(anchors["embedding"].combine_chunks(), size))
            with stored_for_now(_best_rows(table, size, tree, ids, labels, [[(-np.inf, np.inf)]] * len(ids), positives, True), "positives") as best:
                windows: list[set] = [set() for _ in ids]
                for x in best.select("anchor", "score").distinct().collect():
                    if x.score >= 0:
                        windows[x.anchor].add((-(-least_share * x.score // 100), x.score))
                worst = _best_rows(table, size, tree, ids, labels, [sorted(x) for x in windows], negatives, False)
                names = spark.createDataFrame(list(enumerate(ids.tolist())), "anchor long, anchor_id long")
                pairs = best.select("anchor", F.col("vec_id").alias("positive_id"), F.col("score").alias("most"))
                found.append(stored(worst.join(pairs, ["anchor", "most"]).join(F.broadcast(names), "anchor").select(
                    "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("most").alias("positive_score"),
                    F.col("score").alias("negative_score")), "hard-negatives"))
    return reduce(DataFrame.unionByName, found[1:] or found)
