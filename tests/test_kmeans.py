import tracemalloc

import numpy as np
import pyarrow as pa

from patronage.operators.kmeans import SEEDING_PASSES, _partial_sums, fit_many, packed


def test_batched_kmeans_recovers_blobs_and_reports_exact_cost(spark):
    rng = np.random.default_rng(3)
    truth = np.array([[0.0, 0.0], [10.0, 10.0], [-10.0, 8.0]])
    pts = np.concatenate([c + rng.normal(0, 0.5, size=(60, 2)) for c in truth])
    df = spark.createDataFrame([(f"p{i}", [float(a), float(b)]) for i, (a, b) in enumerate(pts)],
                               "id string, x array<double>").repartition(3)
    best = fit_many(df, "id", "x", [2, 3, 4], restarts=4, seed=7)
    found = best[3].centers
    for c in truth:
        assert np.min(np.sqrt(((found - c) ** 2).sum(1))) < 0.5
    d2 = ((pts[:, None, :] - found[None, :, :]) ** 2).sum(-1).min(1)
    assert abs(best[3].cost - d2.sum()) < 1e-6 * max(1.0, d2.sum())
    assert best[2].cost >= best[3].cost >= best[4].cost


def test_partial_sums_equal_a_search_of_every_centre():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 3))
    # The first two centres of the second model are the same, so all their points are ties.
    models = {4: x[:2], 7: np.concatenate([x[:1], x[:1], x[5:6]]), 9: x[10:12]}
    batches = [pa.record_batch({"x": pa.array(part.tolist())}) for part in (x[:700], x[700:])]
    got = {(r["model"], r["cluster"]): r for r in pa.Table.from_batches(_partial_sums(models, 3)(iter(batches))).to_pylist()}
    assert len(got) == 7
    for m, centers in models.items():
        d2 = ((x[:, None] - centers[None]) ** 2).sum(2)
        assert abs(sum(got[m, i]["cost"] for i in range(len(centers))) - d2.min(1).sum()) < 1e-6
        assert sum(got[m, i]["n"] for i in range(len(centers))) == len(x)
        for i in range(len(centers)):
            assert np.allclose([got[m, i][f"s{j}"] for j in range(3)], x[nearest(d2) == i].sum(0))
    assert got[7, 1]["n"] == 0


def nearest(d2):
    """The first of the nearest centres, with distances equal up to rounding."""
    return (d2 <= d2.min(1, keepdims=True) + 1e-9).argmax(1)


def test_distances_of_a_whole_batch_are_never_held_at_once():
    x = np.random.default_rng(6).normal(size=(20_000, 10))
    models = {m: x[m:m + 2 + m % 7] for m in range(140)}
    batch = pa.record_batch({"x": pa.array(x.tolist())})
    tracemalloc.start()
    list(_partial_sums(models, 10)(iter([batch])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 3_000_000


def test_passes_read_whole_blocks_of_points(spark):
    points = {f"p{i}": [float(i), -float(i)] for i in range(3000)}
    blocks = packed(spark.createDataFrame(list(points.items()), "id string, x array<double>").repartition(2), "id", 7).collect()
    assert len(blocks) == 2
    assert sorted(x for b in blocks for x in zip(b["x"][::2], b["x"][1::2], strict=True)) == sorted(map(tuple, points.values()))
    draws = [u for b in blocks for u in b["u"]]
    assert len(set(draws)) == SEEDING_PASSES * len(points) and 0 <= min(draws) and max(draws) < 1
