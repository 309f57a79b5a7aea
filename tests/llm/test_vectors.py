"""Operators on embedding vectors against plain versions of what they compute."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import centroids, negatives

BAD = [(None, None), (901, [1.0] * 63), (902, [0.5] * 63 + [None]), (903, [float("nan")] * 64), (904, [float("inf")] * 64), (905, [])]


def table(spark, rows):
    return spark.createDataFrame([(i, None if x is None else [None if v is None else float(v) for v in x], 1, "x") for i, x in rows],
                                 "vec_id long, embedding array<float>, cluster int, sums string")


def whole(rows):
    return [(i, np.floor(256 * np.array(x, np.float32).astype(float)).astype(int)) for i, x in rows
            if x is not None and len(x) == 64 and None not in x and np.isfinite(x).all()]


@pytest.fixture(scope="module", params=["odd", "grid", "few", "none"])
def vectors(request, spark, data_dir):
    random = np.random.default_rng(4)
    if request.param == "odd":
        return spark.read.parquet(os.path.join(data_dir, "odd", "embeddings.parquet"))
    if request.param == "none":
        return table(spark, BAD)
    # A coarse grid makes ties, and a third of the vectors are the same.
    rows = [(i, random.integers(0, 2, 64) / 4 * (random.random(64) < 0.1) if i % 3 else np.full(64, 0.25)) for i in range(600)]
    return table(spark, BAD + (rows if request.param == "grid" else rows[:7]))


def test_clusters(vectors):
    own = whole([(x.vec_id, x.embedding) for x in vectors.collect()])
    own.sort(key=lambda x: hashlib.sha256(f"2:{x[0]}".encode()).hexdigest())
    x = np.array([v for _, v in own]).reshape(-1, 64)
    centres = x[:40].copy()
    for step in range(6):
        far = ((x[:, None] - centres) ** 2).sum(2)
        near = far.argmin(1) if len(x) else np.zeros(0, int)
        if step < 5:
            for c in set(near):
                centres[c] = x[near == c].sum(0) // (near == c).sum()
    distance = far[np.arange(len(x)), near]
    expected = Counter((i, c, d, distance[near == c].sum(), distance.sum(), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
                       for (i, _), c, d in zip(own, near, distance))
    assert Counter(map(tuple, centroids.cluster_vectors(vectors.repartition(3)).collect())) == expected


def test_bounds_spare_most_of_the_search():
    random = np.random.default_rng(1)
    x = np.concatenate([random.integers(-20, 20, (300, 64)) + 200 * random.integers(-1, 2, 64) for _ in range(9)])
    own, state = centroids.Centroids(x[::300]), np.full(len(x), np.array((0, 1, np.inf, -np.inf), centroids._STATE))
    own.search(x, state)
    assert (state["near"] == np.repeat(np.arange(9), 300)).all()
    moved = centroids.Centroids(np.stack([x[state["near"] == c].sum(0) // 300 for c in range(9)]), own.own)
    seen, plain = [], moved.distances
    moved.distances = lambda vectors, which: seen.append(len(which)) or plain(vectors, which)
    moved.search(x, state)
    assert sum(seen) < len(x) / 10


def test_hard_negatives(vectors, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 5)
    rows = vectors.select("vec_id", (F.col("vec_id") * 7 % 3 if "label" not in vectors.columns else F.col("label")).alias("label"), "embedding")
    numbers = [(x.vec_id, x.label, np.floor(256 * np.array(x.embedding, np.float32).astype(float)).astype(int)) for x in rows.collect()
               if None not in (x.vec_id, x.label, x.embedding) and None not in x.embedding and np.isfinite(x.embedding).all()]
    expected = Counter()
    for anchor, label, x in numbers:
        scored = sorted((-int(x[:len(y)] @ y[:len(x)]), i, own) for i, own, y in numbers if i != anchor) if anchor % 20 == 0 else []
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
            expected.update((anchor, i, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(fits, 1))
    assert Counter(map(tuple, negatives.hard_negatives(rows.repartition(3), every=20).collect())) == expected
    assert expected or len(numbers) < 10


def test_bounds_leave_out_candidates_outside_the_window():
    random = np.random.default_rng(2)
    centres = random.integers(-100, 100, (8, 64))
    near = lambda n: np.concatenate([c + random.integers(-3, 4, (n, 64)) for c in centres])
    anchors, x = near(20), near(200).astype(np.int32)
    seen = 0

    def visit(i, rows, scores):
        nonlocal seen
        seen += len(rows)
        every = x @ anchors[i]
        assert (every[rows] == scores).all() and set(np.flatnonzero(every >= 150_000)) <= set(rows)

    negatives.AnchorTree(anchors).walk(x, lambda i: (150_000, np.inf), visit)
    assert seen < len(x) * len(anchors) / 2
