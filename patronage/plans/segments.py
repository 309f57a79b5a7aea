"""Segmentation jobs: scaling, K evaluation and selection, the final labelling with
profiles and personas, quality measures and the principal-component views."""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.ml.functions import vector_to_array

from ..functions.stats import exact_medians, exact_percentiles_by_group
from ..operators.kmeans import fit_many
from ..operators import segmentation as sg
from ..session import output_folder
from ..sources.sinks import write_table
from . import customer_tables as ct

PREPROCESS_NUMERIC = ("recency", "frequency", "monetary", "average_order_value", "purchase_frequency",
                      "reward_utilization_pct", "coupon_usage_pct", "reward_redemption_rate",
                      "customer_engagement_score", "app_usage_score", "online_purchase_ratio",
                      "weekend_shopping_ratio", "customer_lifetime_value", "spending_diversity_score",
                      "category_diversity", "brand_diversity", "average_days_between_purchases")
PREPROCESS_CATEGORICAL = ("Membership_Tier", "Gender", "Income_Level", "favorite_category")
BOXPLOT_FEATURES = ("monetary", "frequency", "recency", "customer_engagement_score")
ROWS_PER_PARTITION = 200_000
# Feature columns that describe a cluster; they travel beside the vectors, so no join brings them back.
PROFILE_COLUMNS = tuple(dict.fromkeys([*sg.PROFILE_MEANS.values(), *sg.PROFILE_MODES.values()]))


class SegmentationRun:
    """One segmentation of the customer feature table: scaled vectors (cached once), one best
    K-Means model per evaluated K, and the chosen clustering with its labelled customers. Extreme
    customers are labelled like all others, but scale, centres, personas and the choice of K come from
    the typical ones."""

    def __init__(self, spark: SparkSession, base: str, restarts: int = sg.RESTARTS,
                 k_range=sg.K_RANGE, k: int | None = None, features: DataFrame | None = None):
        self.spark = spark
        self.features = ct.customer_features(spark, base) if features is None else features
        rows = self.features.withColumn("typical", sg.typical(self.features))
        self.scaling = sg.fit_scaling(rows.where("typical"))
        kept = ("Customer_ID", "typical", *PROFILE_COLUMNS)
        vectors = sg.with_vector(sg.standardize(rows, self.scaling, keep=kept)).select(*kept, "features")
        # Every K-Means iteration is one job over these partitions: at least one for each core.
        parts = max(spark.sparkContext.defaultParallelism, self.features.count() // ROWS_PER_PARTITION)
        self.vectors = vectors.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
        self.restarts, self.k_range, self.fixed_k = restarts, k_range, k
        self._evaluated: dict[int, dict] = {}
        self._models: dict = {}
        self._centers: dict = {}
        self._labelled: dict[int, DataFrame] = {}

    def _fit(self, ks) -> None:
        todo = [k for k in ks if k not in self._models]
        if todo:
            points = self.vectors.where("typical").select("Customer_ID", vector_to_array("features").alias("x"))
            self._models.update(fit_many(points, "Customer_ID", "x", todo, self.restarts, sg.SEED))
            self._centers.update({k: sg.renumbered(self._models[k].centers, self.scaling)[0] for k in todo})
            # Customers are placed once for every K; the figures of each clustering read the stored places.
            placed = self.vectors.withColumns({f"nearest_{k}": sg.nearest(self._centers[k]) for k in todo}).persist(
                StorageLevel.MEMORY_AND_DISK)
            self._labelled.update({k: placed.select(*self.vectors.columns, f"nearest_{k}.*") for k in todo})

    def evaluate(self, k: int) -> dict:
        if k in self._evaluated:
            return self._evaluated[k]
        self._fit([k])
        model, centers, labelled = self._models[k], self._centers[k], self._labelled[k]
        labels = labelled.select("Customer_ID", "cluster_id", "distance")
        core = labelled.where("typical")
        profiles = [r.asDict() for r in sg.cluster_profiles(core).collect()]
        baseline = sg.population_baseline(core)
        personas = sg.assign_personas(profiles, baseline)
        result = {
            "k": k, "model": model, "centers": centers, "labels": labels, "labelled": labelled,
            "profiles": profiles, "baseline": baseline,
            "personas": personas, "inertia": float(model.cost),
            "silhouette": float(sg.squared_silhouette(core)) if len(profiles) > 1 else None,
            "interpretability": sg.interpretability(profiles, personas),
            "sizes": [r["count"] for r in labels.groupBy("cluster_id").count().orderBy("cluster_id").collect()],
        }
        self._evaluated[k] = result
        return result

    def metrics(self) -> list[dict]:
        lo, hi = self.k_range
        ks = list(range(lo, hi + 1))
        self._fit(ks)
        with ThreadPoolExecutor(max_workers=len(ks)) as pool:
            return list(pool.map(self.evaluate, ks))

    def chosen(self) -> dict:
        if self.fixed_k:
            return self.evaluate(self.fixed_k)
        return self.evaluate(sg.select_k(self.metrics()))

    def model(self) -> sg.SegmentModel:
        """The chosen segments in a form that can be saved and placed customers with."""
        c = self.chosen()
        span = c["labelled"].where("typical").agg(F.min("distance").alias("lo"), F.max("distance").alias("hi")).first()
        return sg.SegmentModel(self.scaling, c["centers"].tolist(), c["personas"], span["lo"], span["hi"])

    def segments(self) -> DataFrame:
        c = self.chosen()
        personas = self.spark.createDataFrame(list(c["personas"].items()), "cluster_id int, persona string")
        return c["labels"].join(F.broadcast(personas), "cluster_id").select(
            "Customer_ID", "cluster_id", "persona", F.round("distance", 4).alias("distance"))


_RUNS: dict = {}


def segmentation_run(spark: SparkSession, base: str, restarts: int = sg.RESTARTS,
                     k_range=sg.K_RANGE, k: int | None = None) -> SegmentationRun:
    """The segmentation of ``base`` for this session, fitted once and shared by every job that
    reads segments, so all of them see the same clusters."""
    key = (spark.sparkContext.applicationId, base, restarts, tuple(k_range), k,
           ct._fingerprint(spark, base, ["card_transactions", "loyalty_profiles"]))
    if key not in _RUNS:
        _RUNS[key] = SegmentationRun(spark, base, restarts, k_range, k)
    return _RUNS[key]


def clear_runs() -> None:
    _RUNS.clear()


def standardized_segmentation_features(spark: SparkSession, base: str) -> DataFrame:
    """The ten segmentation features per customer, median-filled and standardized."""
    features = ct.customer_features(spark, base)
    return sg.standardize(features, sg.fit_scaling(features))


def feature_preprocessing_stats(spark: SparkSession, base: str) -> DataFrame:
    """Fitted preprocessing: numeric median, mean, population std; categorical mode, categories."""
    features = ct.customer_features(spark, base)
    num = list(PREPROCESS_NUMERIC)
    medians = exact_medians(features, num)
    filled = features.na.fill({c: v for c, v in medians.items() if v is not None})
    row = filled.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(num)],
                     *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(num)]).first()
    rows = []
    for i, c in enumerate(num):
        std = row[f"s{i}"]
        rows.append((c, "numeric", medians[c], row[f"m{i}"], std if std else 1.0, None, None))
    for c in PREPROCESS_CATEGORICAL:
        counts = features.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        top = counts.orderBy(F.desc("n"), c).limit(1).collect()
        mode = top[0][c] if top else None
        cats = sorted(r[c] for r in counts.select(c).collect())
        rows.append((c, "categorical", None, None, None, mode, cats))
    return spark.createDataFrame(rows, "feature string, kind string, median double, mean double, "
                                       "std double, mode string, categories array<string>")


def kmeans_k_evaluation(spark: SparkSession, base: str, restarts: int = sg.RESTARTS) -> DataFrame:
    """Inertia, silhouette (squared Euclidean) and interpretability of the typical customers, and cluster sizes of all,
    per K."""
    run = segmentation_run(spark, base, restarts)
    rows = [(m["k"], m["inertia"], m["silhouette"], m["interpretability"],
             [int(s) for s in m["sizes"]]) for m in run.metrics()]
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double, "
                                       "interpretability double, cluster_sizes array<bigint>")


def k_selection(spark: SparkSession, base: str, restarts: int = sg.RESTARTS) -> DataFrame:
    """The K evaluation with the candidate window and the selected K marked."""
    run = segmentation_run(spark, base, restarts)
    metrics = run.metrics()
    chosen, candidates = sg.select_k(metrics), [m["k"] for m in sg.k_candidates(metrics)]
    rows = [(m["k"], m["inertia"], m["silhouette"], m["interpretability"], m["k"] in candidates, m["k"] == chosen)
            for m in metrics]
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double, interpretability double, "
                                       "candidate boolean, selected boolean")


def segment_customers(spark: SparkSession, base: str, output: str | None = None,
                      restarts: int = sg.RESTARTS, k: int | None = None, save: bool = True) -> DataFrame:
    """Whole segment job: choose K, fit, label, profile, name personas; with ``output`` write
    the model, labelled customers, profiles and a summary document."""
    output = output_folder(spark, output, save, "segments")
    run = segmentation_run(spark, base, restarts, k=k)
    segments = run.segments()
    if output:
        c = run.chosen()
        run.model().save(spark, os.path.join(output, "segment_model"))
        write_table(segments, os.path.join(output, "customer_segments"))
        write_table(cluster_profile_table(run), os.path.join(output, "cluster_profiles"))
        summary = {"k": c["k"], "inertia": c["inertia"], "silhouette": c["silhouette"],
                   "interpretability": c["interpretability"], "sizes": c["sizes"],
                   "personas": {str(k2): v for k2, v in c["personas"].items()},
                   "metrics": [{"k": m["k"], "inertia": m["inertia"], "silhouette": m["silhouette"],
                                "interpretability": m["interpretability"]} for m in run._evaluated.values()]}
        spark.createDataFrame([(json.dumps(summary),)], "summary string").coalesce(1).write.mode(
            "overwrite").text(os.path.join(output, "cluster_summary"))
    return segments


def cluster_profile_table(run: SegmentationRun) -> DataFrame:
    c = run.chosen()
    personas = run.spark.createDataFrame(list(c["personas"].items()), "cluster_id int, persona string")
    return sg.cluster_profiles(c["labelled"]).join(F.broadcast(personas), "cluster_id").orderBy("cluster_id")


def cluster_profiles(spark: SparkSession, base: str, restarts: int = sg.RESTARTS) -> DataFrame:
    """Per cluster size, share, rounded means, modes and distribution texts, with its persona."""
    return cluster_profile_table(segmentation_run(spark, base, restarts))


def persona_assignment(spark: SparkSession, base: str, restarts: int = sg.RESTARTS) -> DataFrame:
    """Six persona scores per cluster and the greedily assigned persona."""
    run = segmentation_run(spark, base, restarts)
    c = run.chosen()
    rows = []
    for p in c["profiles"]:
        scores = sg.persona_scores(p, c["baseline"])
        for name, score in scores.items():
            rows.append((p["cluster_id"], name, float(score), c["personas"][p["cluster_id"]] == name))
    return spark.createDataFrame(rows, "cluster_id int, persona string, score double, assigned boolean")


def persona_descriptions(spark: SparkSession, base: str, restarts: int = sg.RESTARTS) -> DataFrame:
    """What each cluster's customers are like, and why the cluster has its persona."""
    c = segmentation_run(spark, base, restarts).chosen()
    rows = [(p["cluster_id"], c["personas"][p["cluster_id"]], *sg.persona_texts(p, c["baseline"], c["personas"][p["cluster_id"]]))
            for p in c["profiles"]]
    return spark.createDataFrame(rows, "cluster_id int, persona string, summary string, explanation string")


def cluster_interpretability(spark: SparkSession, base: str, restarts: int = sg.RESTARTS) -> DataFrame:
    """Interpretability of the chosen clustering: separation, persona diversity and score."""
    c = segmentation_run(spark, base, restarts).chosen()
    diversity = len(set(c["personas"].values())) / c["k"]
    separation = (c["interpretability"] - 0.3 * diversity) / 0.7
    return spark.createDataFrame([(c["k"], float(separation), float(diversity), float(c["interpretability"]))],
                                 "k int, separation double, persona_diversity double, interpretability double")


def silhouette_score(spark: SparkSession, base: str, restarts: int = sg.RESTARTS) -> DataFrame:
    """Euclidean silhouette over all customers with its error bound, and the squared-Euclidean one that chooses K."""
    c = segmentation_run(spark, base, restarts).chosen()
    score, error = sg.euclidean_silhouette(c["labelled"]) or (None, None)
    return spark.createDataFrame([(c["k"], score, error, c["silhouette"])],
                                 "k int, silhouette double, error_bound double, silhouette_squared double")


def cluster_distance_stats(spark: SparkSession, base: str, restarts: int = sg.RESTARTS) -> DataFrame:
    """Minimum, maximum and mean distance to the nearest centroid of the customers who shaped the clusters."""
    c = segmentation_run(spark, base, restarts).chosen()
    return c["labelled"].where("typical").agg(F.min("distance").alias("min_distance"), F.max("distance").alias("max_distance"),
                           F.avg("distance").alias("mean_distance"))


def boxplot_stats(labelled: DataFrame, features=BOXPLOT_FEATURES) -> DataFrame:
    """Per cluster and feature of ``labelled`` (cluster_id, features): exact quartiles, the outermost values within
    1.5 interquartile ranges of them, and the mean. A cluster without any value of a feature has no row for it."""
    quartiles = exact_percentiles_by_group(labelled, "cluster_id", list(features), [0.25, 0.5, 0.75])
    fences = labelled.sparkSession.createDataFrame(
        [(c, f, *q, q[0] - 1.5 * (q[2] - q[0]), q[2] + 1.5 * (q[2] - q[0])) for (c, f), q in quartiles.items()],
        "cluster_id int, feature string, q1 double, median double, q3 double, low double, high double")
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])
    long = labelled.select("cluster_id", F.inline(entries)).where(F.col("x").isNotNull())
    return long.join(F.broadcast(fences), ["cluster_id", "feature"]).groupBy("cluster_id", "feature", "q1", "median", "q3").agg(
        F.avg("x").alias("mean"), F.min(F.when(F.col("x") >= F.col("low"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("high"), F.col("x"))).alias("upper_whisker")).orderBy("cluster_id", "feature")


def cluster_boxplot_stats(spark: SparkSession, base: str, restarts: int = sg.RESTARTS) -> DataFrame:
    """Box-plot figures of four features in every cluster."""
    return boxplot_stats(segmentation_run(spark, base, restarts).chosen()["labelled"])


def _z(spark, base):
    z = standardized_segmentation_features(spark, base)
    return z, [f"z_{c}" for c in sg.SEGMENT_FEATURES]


def pca_explained_variance(spark: SparkSession, base: str) -> DataFrame:
    """Variance, share and running share per principal component of the standardized features."""
    z, cols = _z(spark, base)
    _, cov, _ = sg.covariance(z, cols)
    vals, _ = sg.principal_components(cov)
    total = float(vals.sum())
    ratios = vals / total if total else np.zeros_like(vals)
    cum = np.cumsum(ratios)
    rows = [(i + 1, float(vals[i]), float(ratios[i]), float(cum[i])) for i in range(len(vals))]
    return spark.createDataFrame(rows, "component int, variance double, ratio double, cumulative double")


def pca_customer_projection(spark: SparkSession, base: str) -> DataFrame:
    """First two principal-component coordinates of every customer."""
    z, cols = _z(spark, base)
    mean, cov, _ = sg.covariance(z, cols)
    _, vecs = sg.principal_components(cov)

    def proj(j):
        expr = None
        for i, c in enumerate(cols):
            term = (F.col(c) - F.lit(float(mean[i]))) * F.lit(float(vecs[i, j]))
            expr = term if expr is None else expr + term
        return expr
    return z.select("Customer_ID", proj(0).alias("pc1"), proj(1).alias("pc2"))


def persona_distribution(spark: SparkSession, base: str, restarts: int = sg.RESTARTS) -> DataFrame:
    """Customers per assigned persona, most common first."""
    seg = segment_customers(spark, base, restarts=restarts, save=False)
    return seg.groupBy("persona").agg(F.count(F.lit(1)).alias("customers")).orderBy(F.desc("customers"), "persona")


def cluster_comparison_normalized(spark: SparkSession, base: str, restarts: int = sg.RESTARTS) -> DataFrame:
    """Each cluster's eight profile means as percent of the largest cluster mean (0 max -> 1)."""
    prof = cluster_profile_table(segmentation_run(spark, base, restarts))
    names = [n for n in sg.PROFILE_MEANS if n != "avg_order_value"]
    maxima = prof.agg(*[F.max(n).alias(f"max_{n}") for n in names])
    out = prof.crossJoin(F.broadcast(maxima))
    return out.select("cluster_id", "persona", *[
        F.round(100.0 * F.col(n) / F.when(F.col(f"max_{n}") == 0, F.lit(1.0)).otherwise(F.col(f"max_{n}")), 2)
        .alias(f"{n}_pct") for n in names])


FEATURE_GROUPS = {
    "rfm": "RFM_FEATURES", "rewards": "REWARD_FEATURES", "engagement": "ENGAGEMENT_FEATURES",
    "shopping": "SHOPPING_FEATURES", "value": "VALUE_FEATURES", "status": "STATUS_FEATURES",
    "flags": "FLAG_FEATURES",
}


def feature_metadata(spark: SparkSession, base: str) -> DataFrame:
    """The feature table's columns with their group, Spark type and the table's row count."""
    from ..operators import features as fe
    features = ct.customer_features(spark, base)
    group_of = {c: g for g, attr in FEATURE_GROUPS.items() for c in getattr(fe, attr)}
    rows = [(f.name, group_of.get(f.name, "profile"), f.dataType.simpleString(), i)
            for i, f in enumerate(features.schema.fields)]
    meta = spark.createDataFrame(rows, "column string, feature_group string, data_type string, position int")
    return meta.crossJoin(features.agg(F.count(F.lit(1)).alias("rows"))).orderBy("position")


def preprocessed_features(spark: SparkSession, base: str) -> DataFrame:
    """The fitted preprocessing applied to every customer: numeric features median-filled and
    standardized (population std), categorical features mode-filled and one-hot encoded over
    their sorted categories (unseen values encode as all zeros), concatenated in that order."""
    features = ct.customer_features(spark, base)
    stats = feature_preprocessing_stats(spark, base).collect()
    parts = []
    for r in stats:
        c = r["feature"]
        if r["kind"] == "numeric":
            x = F.coalesce(F.col(c).cast("double"), F.lit(r["median"]))
            parts.append(F.array(((x - F.lit(r["mean"])) / F.lit(r["std"])).alias(c)))
        else:
            value = F.coalesce(F.col(c), F.lit(r["mode"]))
            parts.append(F.array(*[(value == F.lit(cat)).cast("double") for cat in (r["categories"] or [])]))
    return features.select("Customer_ID", F.concat(*parts).alias("features"))


def cluster_statistics(spark: SparkSession, base: str, restarts: int = sg.RESTARTS) -> DataFrame:
    """Per cluster: size, persona, raw-unit centroid of the ten segmentation features and the
    profile means, in one table (profile and statistics joined on the cluster id)."""
    run = segmentation_run(spark, base, restarts)
    c = run.chosen()
    cols = list(sg.SEGMENT_FEATURES)
    rows = []
    for i, center in enumerate(c["centers"]):
        raw = [float(center[j] * run.scaling.stds[f] + run.scaling.means[f]) for j, f in enumerate(cols)]
        rows.append((i, *raw))
    centroids = spark.createDataFrame(rows, "cluster_id int, " + ", ".join(f"centroid_{f} double" for f in cols))
    return cluster_profile_table(run).join(centroids, "cluster_id", "full_outer").orderBy("cluster_id")
