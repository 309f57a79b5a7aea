import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from patronage.operators import segmentation as sg
from patronage.plans.segments import PROFILE_COLUMNS, SegmentationRun


def made_features(spark, heavy=False):
    """Made-up customers in three groups, one without any figures and, if asked for, one with enormous ones."""
    rng = np.random.default_rng(5)
    names = list(dict.fromkeys([*sg.SEGMENT_FEATURES, *sg.PROFILE_MEANS.values()]))
    rows = [(f"c{i}", *(float(x) for x in 20 + 10 * (i % 3) + rng.normal(size=len(names)))) for i in range(300)]
    rows.append(("gaps", *[None] * len(names)))
    if heavy:
        rows.append(("heavy", *[1e9] * len(names)))
    table = spark.createDataFrame(rows, "Customer_ID string, " + ", ".join(f"{n} double" for n in names))
    return table.withColumns({c: F.lit("Low") for c in PROFILE_COLUMNS if c not in names})


def test_one_enormous_customer_changes_neither_k_nor_clusters(spark):
    runs = [SegmentationRun(spark, "", restarts=2, k_range=(2, 4), features=made_features(spark, heavy)) for heavy in (False, True)]
    plain, heavy = ({r.Customer_ID: (r.cluster_id, r.persona, r.distance) for r in run.segments().collect()} for run in runs)
    assert runs[0].chosen()["k"] == runs[1].chosen()["k"] == 3
    assert heavy.pop("heavy")[0] == 2 and heavy == plain
    assert sum(runs[1].chosen()["sizes"]) == 302


def test_customers_are_placed_once_for_every_k(spark):
    run = SegmentationRun(spark, "", restarts=2, k_range=(2, 4), features=made_features(spark))
    run.metrics()
    for k in (2, 3, 4):
        rows = run.evaluate(k)["labelled"]
        assert "InMemoryTableScan" in rows._jdf.queryExecution().executedPlan().toString() and "ArrowEvalPython" not in (
            rows._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")[0])
        found = rows.select("features", "cluster_id", "distance").collect()
        d = np.sqrt(((np.array([r.features.toArray() for r in found])[:, None] - run.evaluate(k)["centers"]) ** 2).sum(2))
        assert [r.cluster_id for r in found] == list(d.argmin(1)) and np.allclose([r.distance for r in found], d.min(1))


def test_the_first_of_equally_near_centres_counts(spark):
    rows = spark.createDataFrame([([0.0, 0.0],), ([3.0, 4.0],)], "x array<double>").select(array_to_vector("x").alias("features"))
    assert [(r.cluster_id, r.distance) for r in sg.assign(rows, [[1.0, 0.0], [0.0, 1.0], [0.0, 4.0]]).collect()] == [(0, 1.0), (2, 3.0)]


def silhouette(x, labels):
    scores = []
    for i, own in enumerate(labels):
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        if (labels == own).sum() == 1:
            scores.append(0.0)
            continue
        a = d[labels == own].sum() / ((labels == own).sum() - 1)
        b = min(d[labels == c].mean() for c in set(labels) - {own})
        scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return np.mean(scores)


def test_euclidean_silhouette_equals_all_pairs_or_stays_within_its_bound(spark):
    rng = np.random.default_rng(3)
    labels = np.array([0] * 200 + [1] * 150 + [2] * 30 + [3])
    x = rng.normal(size=(len(labels), 3)) + labels[:, None]
    x[5:9] = x[5]  # repeated customers
    rows = [(f"c{i}", int(c), [float(v) for v in p]) for i, (c, p) in enumerate(zip(labels, x, strict=True))]
    table = spark.createDataFrame(rows, "Customer_ID string, cluster_id int, x array<double>").withColumn("features", array_to_vector("x"))
    expected = silhouette(x, labels)
    exact, error = sg.euclidean_silhouette(table)
    assert abs(exact - expected) < 1e-9 and error == 0
    near, error = sg.euclidean_silhouette(table, members=50)
    assert near != exact and abs(near - expected) <= error < 0.5
    assert sg.euclidean_silhouette(table.where("cluster_id = 0")) is None


def test_each_persona_has_texts_of_its_own():
    profile = dict.fromkeys(sg.PROFILE_MEANS, 2.0) | {"top_category": "Fuel", "top_brand": None, "top_tier": "Gold", "top_churn": "Low"}
    texts = {p: sg.persona_texts(profile, dict.fromkeys(sg.PROFILE_MEANS, 1.0), p) for p in [*sg.PERSONA_WEIGHTS, sg.FALLBACK_PERSONA]}
    assert len({summary for summary, _ in texts.values()}) == 7
    assert "around Fuel and unknown" in texts["Premium Traveler"][0] and "spend 2.00x" in texts["Value Shopper"][1]
    empty = sg.persona_texts(dict.fromkeys(profile), dict.fromkeys(sg.PROFILE_MEANS), "Dormant Customer")
    assert "0 days ago" in empty[0] and "mostly unknown" in empty[1]
