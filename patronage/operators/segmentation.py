"""Customer segmentation: standardized features, K-Means with restarts, cluster quality
(inertia, silhouette, interpretability), cluster profiles and persona naming, and the
principal-component views used by the segment charts.

Heavy work (scaling, every K-Means fit, labelling, profiling, distance statistics) runs on
Spark over all customers, and so do the silhouettes. Only K-row tables (centroids, profiles, persona
scores) reach the driver, and a bounded number of each cluster's members where the Euclidean silhouette
is asked for.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import column_profiles, exact_medians, order_statistics

SEGMENT_FEATURES = ("recency", "frequency", "monetary", "reward_utilization_pct",
                    "customer_engagement_score", "online_purchase_ratio", "spending_diversity_score",
                    "category_diversity", "average_days_between_purchases", "weekend_shopping_ratio")
K_RANGE = (2, 8)
RESTARTS = 20
SEED = 42
SILHOUETTE_WINDOW = 0.05
# Members of a cluster that stand for it when distances to all its members are averaged.
SILHOUETTE_MEMBERS = 1000
# At most this share of the customers at either end of a feature can be too extreme to shape clusters.
EXTREME_SHARE = 0.01

# Profile means reported per cluster and the seven used for interpretability.
PROFILE_MEANS = {"avg_spend": "monetary", "avg_frequency": "frequency",
                 "avg_order_value": "average_order_value", "avg_recency": "recency",
                 "avg_reward_utilization": "reward_utilization_pct",
                 "avg_engagement": "customer_engagement_score", "avg_online_ratio": "online_purchase_ratio",
                 "avg_diversity": "category_diversity", "avg_lifetime_value": "customer_lifetime_value"}
INTERPRETABILITY_MEANS = ("avg_spend", "avg_frequency", "avg_recency", "avg_reward_utilization",
                          "avg_engagement", "avg_online_ratio", "avg_diversity")
PROFILE_MODES = {"top_category": "favorite_category", "top_brand": "favorite_brand",
                 "top_tier": "Membership_Tier", "top_churn": "Churn_Risk"}
BASELINE_MEANS = {"S": "avg_spend", "Fq": "avg_frequency", "R": "avg_reward_utilization",
                  "E": "avg_engagement", "O": "avg_online_ratio", "D": "avg_diversity",
                  "L": "avg_lifetime_value", "Rc": "avg_recency"}

# Persona score weights over value/population ratios (C = churn safety); dict order breaks ties.
PERSONA_WEIGHTS = {
    "Premium Traveler": {"S": .35, "E": .2, "L": .2, "Fq": .1, "D": .1, "C": .05},
    "Luxury Lifestyle": {"S": .4, "L": .25, "E": .15, "D": .1, "R": .05, "C": .05},
    "Digital Explorer": {"O": .35, "E": .25, "Fq": .2, "D": .1, "S": .1},
    "Value Shopper": {"R": .35, "Fq": .25, "S": .2, "E": .1, "D": .1},
    "Dormant Customer": {"Rc": .35, "notE": .25, "notFq": .2, "notC": .2},
    "Loyal Cashback User": {"R": .35, "Fq": .25, "S": .2, "O": .1, "E": .1},
}
FALLBACK_PERSONA = "Balanced Growth Segment"

# What sets each persona's customers apart, and what to do for them; filled with the cluster's profile.
PERSONA_SUMMARIES = {
    "Premium Traveler": "Spends {avg_spend:,.0f} on average, is worth {avg_lifetime_value:,.0f} over a lifetime and rarely leaves; "
                        "offer premium rewards around {top_category} and {top_brand}.",
    "Luxury Lifestyle": "Has the highest spend ({avg_spend:,.0f}) and lifetime value ({avg_lifetime_value:,.0f}), mostly in the "
                        "{top_tier} tier; offer few, exclusive rewards.",
    "Digital Explorer": "Makes {online_pct:.1f}% of its purchases online, with an engagement of {avg_engagement:.1f} of 100; "
                        "reach it through the app.",
    "Value Shopper": "Redeems {avg_reward_utilization:.1f}% of its points and buys {avg_frequency:.1f} times; price and points "
                     "matter more to it than brands.",
    "Dormant Customer": "Last bought {avg_recency:.0f} days ago, with an engagement of {avg_engagement:.1f} of 100; win it back before "
                        "offering anything else.",
    "Loyal Cashback User": "Comes back {avg_frequency:.1f} times and redeems {avg_reward_utilization:.1f}% of its points; reward "
                           "repeated purchases with cashback.",
    FALLBACK_PERSONA: "Lies near the average in spend ({avg_spend:,.0f}), engagement ({avg_engagement:.1f} of 100) and rewards; "
                      "there is room to grow in all three.",
}
RATIO_NAMES = {"S": "spend", "Fq": "frequency", "R": "reward utilization", "E": "engagement", "O": "online share",
               "D": "diversity", "L": "lifetime value", "Rc": "days since the last purchase"}


@dataclass
class Scaling:
    medians: dict
    means: dict
    stds: dict


@dataclass
class SegmentModel:
    """All that is needed to place customers in fitted segments, without fitting again."""

    scaling: Scaling
    centers: list[list[float]]     # scaled space, row i is cluster i
    personas: dict[int, str]
    min_distance: float
    max_distance: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON document, replacing an earlier one."""
        spark.createDataFrame([(json.dumps(asdict(self)),)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        found = json.loads(spark.read.text(path).first()[0])
        return cls(**{**found, "scaling": Scaling(**found["scaling"]),
                      "personas": {int(k): v for k, v in found["personas"].items()}})

    def place(self, features: DataFrame) -> DataFrame:
        """``features`` with the nearest cluster's cluster_id and persona, and the distance to its centre."""
        z = with_vector(standardize(features, self.scaling, keep=features.columns))
        names = F.create_map(*[F.lit(x) for pair in self.personas.items() for x in pair])
        return assign(z, self.centers).select(*features.columns, "cluster_id", "distance").withColumn(
            "persona", names[F.col("cluster_id")])


def typical(features: DataFrame, columns=SEGMENT_FEATURES) -> Column:
    """Whether a customer takes part in shaping clusters. Left out are the few who lie farther beyond the middle 98
    in 100 values of a feature than those values spread: one of them could take up a cluster, or stretch the scale for
    everybody. Tables of under 100 customers leave out nobody."""
    profiles = column_profiles(features, list(columns))
    ends = {c: (int(p["count"] * EXTREME_SHARE), p["count"] - 1 - int(p["count"] * EXTREME_SHARE))
            for c, p in profiles.items() if p["count"]}
    values = order_statistics(features, {c: list(ranks) for c, ranks in ends.items()}, profiles)
    inside = F.lit(True)
    for c, (first, last) in ends.items():
        low, high = values[c][first], values[c][last]
        inside &= F.coalesce(F.col(c).cast("double").between(2 * low - high, 2 * high - low), F.lit(True))
    return inside


def fit_scaling(features: DataFrame, columns=SEGMENT_FEATURES) -> Scaling:
    """Exact medians (to fill gaps), then mean and population std of the filled columns."""
    cols = list(columns)
    medians = exact_medians(features, cols)
    filled = features.na.fill({c: v for c, v in medians.items() if v is not None})
    row = filled.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    means = {c: row[f"m{i}"] or 0.0 for i, c in enumerate(cols)}
    stds = {c: (row[f"s{i}"] or 0.0) for i, c in enumerate(cols)}
    stds = {c: (s if s > 0 else 1.0) for c, s in stds.items()}
    return Scaling(medians, means, stds)


def standardize(features: DataFrame, scaling: Scaling, columns=SEGMENT_FEATURES,
                keep=("Customer_ID",)) -> DataFrame:
    """Customer_ID + z_<feature> columns: (x filled with the median - mean) / population std."""
    out = [F.col(k) for k in keep if k in features.columns]
    for c in columns:
        x = F.coalesce(F.col(c).cast("double"), F.lit(scaling.medians[c]))
        out.append(((x - F.lit(scaling.means[c])) / F.lit(scaling.stds[c])).alias(f"z_{c}"))
    return features.select(*out)


def with_vector(z: DataFrame, columns=SEGMENT_FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=[f"z_{c}" for c in columns], outputCol="features").transform(z)


def renumbered(centers, scaling: Scaling, columns=SEGMENT_FEATURES):
    """Cluster ids ordered by ascending raw centroid spend, so ids do not depend on seeds.
    Returns (centers in new order, old->new id map)."""
    centers = np.array(centers)
    spend_idx = list(columns).index("monetary")
    raw_spend = centers[:, spend_idx] * scaling.stds["monetary"] + scaling.means["monetary"]
    order = sorted(range(len(centers)), key=lambda i: (raw_spend[i], i))
    mapping = {old: new for new, old in enumerate(order)}
    return centers[order], mapping


def nearest(centers) -> Column:
    """cluster_id of the centroid nearest to each vector in ``features`` (the first of equally near ones) and the
    Euclidean distance to it. Centroids are a few numbers, which each task compares with many vectors at once."""
    centers = np.array(centers, dtype=float)

    def found(x: pa.Array) -> pa.Array:
        points = x.flatten().to_numpy(zero_copy_only=False).reshape(-1, centers.shape[1])
        squares = sum((points[:, i, None] - centers[None, :, i]) ** 2 for i in range(centers.shape[1]))
        return pa.StructArray.from_arrays([pa.array(squares.argmin(1), pa.int32()), pa.array(np.sqrt(squares.min(1)))],
                                          ["cluster_id", "distance"])

    return F.arrow_udf(found, "cluster_id int, distance double")(vector_to_array("features"))


def assign(vectors: DataFrame, centers: np.ndarray) -> DataFrame:
    """``vectors`` with the cluster_id of the nearest centroid and the Euclidean distance to it."""
    return vectors.withColumn("__nearest", nearest(centers)).select("*", "__nearest.*").drop("__nearest")


def euclidean_silhouette(labelled: DataFrame, members: int = SILHOUETTE_MEMBERS, seed: int = SEED) -> tuple[float, float] | None:
    """Mean Euclidean silhouette over all customers, and how far it may be off; None with a single cluster.

    A customer's mean distance to a cluster is taken over ``members`` of it, chosen by a hash of the customer id, as
    all pairs would be quadratic. The second value carries three standard errors of those means over to the
    silhouette. It is 0, and the silhouette exact, if no cluster has more members."""
    rows = labelled.select("Customer_ID", "cluster_id", vector_to_array("features").alias("x"))
    sizes = {r["cluster_id"]: r["count"] for r in rows.groupBy("cluster_id").count().collect()}
    if len(sizes) < 2:
        return None
    order = Window.partitionBy("cluster_id").orderBy(F.xxhash64("Customer_ID", F.lit(seed)), "Customer_ID")
    drawn = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= members).drop("place").collect()
    clusters = sorted(sizes)
    points = [np.array([r["x"] for r in drawn if r["cluster_id"] == c]) for c in clusters]
    ids = [{r["Customer_ID"] for r in drawn if r["cluster_id"] == c} for c in clusters]

    def scores(batches):
        for batch in batches:
            x = np.array(batch["x"].to_pylist(), dtype=float).reshape(batch.num_rows, -1)
            own = np.searchsorted(clusters, batch["cluster_id"].to_numpy())
            names = batch["Customer_ID"].to_pylist()
            mean, error = np.zeros((len(x), len(clusters))), np.zeros((len(x), len(clusters)))
            for j, (c, p) in enumerate(zip(clusters, points, strict=True)):
                itself = np.array([o == j and n in ids[j] for o, n in zip(own, names, strict=True)], dtype=int)
                total, squares = np.zeros(len(x)), np.zeros(len(x))
                for start in range(0, len(x), 1000):
                    part = slice(start, start + 1000)
                    d2 = sum((x[part, i, None] - p[None, :, i]) ** 2 for i in range(x.shape[1]))
                    total[part], squares[part] = np.sqrt(d2).sum(1), d2.sum(1)
                n = np.maximum(len(p) - itself, 1)
                mean[:, j] = total / n
                spread = np.maximum(squares / n - mean[:, j] ** 2, 0.0)
                error[:, j] = 3 * np.sqrt(spread / n * (1 - len(p) / sizes[c]))
            at = np.arange(len(x))
            a, a_error = mean[at, own], error[at, own]
            mean[at, own], error[at, own] = np.inf, 0.0
            b, b_error = mean.min(1), error.max(1)
            larger = np.maximum(a, b)
            counts = (np.array([sizes[c] for c in clusters])[own] > 1) & (larger > 0)
            larger = np.where(larger > 0, larger, 1.0)
            yield pa.record_batch({"score": [float(((b - a) / larger)[counts].sum())],
                                   "error": [float(((a_error + b_error) / larger)[counts].sum())]})

    found = rows.mapInArrow(scores, "score double, error double").agg(F.sum("score"), F.sum("error")).first()
    return found[0] / sum(sizes.values()), found[1] / sum(sizes.values())


def squared_silhouette(labelled: DataFrame):
    """Spark's linear-time silhouette (squared Euclidean) over every customer."""
    return ClusteringEvaluator(featuresCol="features", predictionCol="cluster_id",
                               distanceMeasure="squaredEuclidean").evaluate(labelled)


def _mode_rows(df: DataFrame, key: str, column: str) -> DataFrame:
    counts = df.where(F.col(column).isNotNull()).groupBy(key, column).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(key).agg(F.min_by(column, F.struct(-F.col("n"), F.col(column))).alias(column))


def _distribution_text(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    counts = df.groupBy(key, column).agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("n")).alias("neg"), F.coalesce(F.col(column), F.lit("Unknown")).alias("v"),
        F.col("n").alias("n")))).alias("items"), F.sum("n").alias("total"))
    text = F.array_join(F.transform("items", lambda it: F.concat(
        it["v"], F.lit(": "), F.format_number(100.0 * it["n"] / F.col("total"), 1), F.lit("%"))), ", ")
    return per.select(key, text.alias(name))


def cluster_profiles(labelled: DataFrame) -> DataFrame:
    """Per cluster: size, share, rounded means, modal category/brand/tier/churn, tier and churn
    distribution text. ``labelled`` is the feature table with ``cluster_id``."""
    total = labelled.agg(F.count(F.lit(1)).alias("total"))
    means = labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        *[F.round(F.avg(src), 2).alias(name) for name, src in PROFILE_MEANS.items()])
    out = means.crossJoin(F.broadcast(total)).withColumn(
        "share_pct", F.round(100.0 * F.col("size") / F.col("total"), 1)).drop("total")
    for name, src in PROFILE_MODES.items():
        out = out.join(_mode_rows(labelled, "cluster_id", src).withColumnRenamed(src, name), "cluster_id", "left")
    out = out.join(_distribution_text(labelled, "cluster_id", "Membership_Tier", "tier_distribution"),
                   "cluster_id", "left")
    out = out.join(_distribution_text(labelled, "cluster_id", "Churn_Risk", "churn_distribution"),
                   "cluster_id", "left")
    return out.orderBy("cluster_id")


def population_baseline(labelled: DataFrame) -> dict:
    row = labelled.agg(*[F.avg(src).alias(name) for name, src in PROFILE_MEANS.items()]).first()
    return {name: row[name] for name in PROFILE_MEANS}


def _ratio(value, base) -> float:
    if base is None or base == 0 or (isinstance(base, float) and math.isnan(base)):
        return 1.0 if (value or 0) > 0 else 0.0
    return (value or 0.0) / base


def churn_safety(churn_label) -> float:
    label = (churn_label or "").lower()
    if label in ("low", "healthy"):
        return 1.0
    if label in ("medium", "stable"):
        return 0.6
    return 0.2


def persona_scores(profile: dict, baseline: dict) -> dict:
    r = {k: _ratio(profile.get(v), baseline.get(v)) for k, v in BASELINE_MEANS.items()}
    r["C"] = churn_safety(profile.get("top_churn"))
    r["notE"], r["notFq"], r["notC"] = max(0.0, 1 - r["E"]), max(0.0, 1 - r["Fq"]), max(0.0, 1 - r["C"])
    return {p: sum(w * r[k] for k, w in weights.items()) for p, weights in PERSONA_WEIGHTS.items()}


def assign_personas(profiles: list[dict], baseline: dict) -> dict:
    """Greedy: in cluster-id order, each cluster takes its best-scoring unused persona; when all
    six are used the rest are the balanced segment. K rows, so this runs on the driver."""
    used, out = set(), {}
    for p in sorted(profiles, key=lambda p: p["cluster_id"]):
        scores = persona_scores(p, baseline)
        ranked = sorted(scores.items(), key=lambda kv: -kv[1])
        choice = next((name for name, _ in ranked if name not in used), FALLBACK_PERSONA)
        used.add(choice)
        out[p["cluster_id"]] = choice
    return out


def persona_texts(profile: dict, baseline: dict, persona: str) -> tuple[str, str]:
    """What a cluster's customers are like, and which figures, as multiples of the average customer's, gave the persona."""
    known = {k: "unknown" if v is None and k.startswith("top_") else v or 0.0 for k, v in profile.items()}
    summary = PERSONA_SUMMARIES[persona].format(**known, online_pct=100 * known["avg_online_ratio"])
    ratios = [f"{name} {_ratio(profile.get(BASELINE_MEANS[k]), baseline.get(BASELINE_MEANS[k])):.2f}x" for k, name in RATIO_NAMES.items()]
    return summary, (f"{persona}: against the average customer, {', '.join(ratios)}; churn risk is mostly "
                     f"{known['top_churn']}, the tier mostly {known['top_tier']}.")


def interpretability(profiles: list[dict], personas: dict) -> float:
    """0.7 x mean |z| of seven profile means across clusters (sample std, 0 -> 1) + 0.3 x
    distinct personas per cluster."""
    k = len(profiles)
    if k == 0:
        return 0.0
    zs = []
    for name in INTERPRETABILITY_MEANS:
        vals = np.array([p.get(name) or 0.0 for p in profiles], dtype=float)
        sd = vals.std(ddof=1) if k > 1 else 0.0
        sd = sd if sd > 0 else 1.0
        zs.append(np.abs((vals - vals.mean()) / sd))
    separation = float(np.mean(zs))
    return 0.7 * separation + 0.3 * (len(set(personas.values())) / k)


def k_candidates(metrics: list[dict]) -> list[dict]:
    """The evaluations within 0.05 of the best silhouette."""
    scored = [m for m in metrics if m.get("silhouette") is not None]
    best = max((m["silhouette"] for m in scored), default=None)
    return [m for m in scored if best - m["silhouette"] < SILHOUETTE_WINDOW]


def select_k(metrics: list[dict]) -> int:
    """The candidate with the highest interpretability, then silhouette, then lowest inertia."""
    found = k_candidates(metrics)
    if not found:
        return min(metrics, key=lambda m: m["inertia"])["k"]
    return max(found, key=lambda m: (m["interpretability"], m["silhouette"], -m["inertia"]))["k"]


def covariance(z: DataFrame, columns) -> tuple[np.ndarray, np.ndarray, int]:
    """Column means and covariance (divisor n - 1) from one aggregation of sums and
    cross-products."""
    cols = list(columns)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"p{i}_{j}"))
    row = z.agg(*aggs).first()
    n = row["n"]
    s = np.array([row[f"s{i}"] or 0.0 for i in range(len(cols))])
    mean = s / n if n else s
    cov = np.zeros((len(cols), len(cols)))
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            v = ((row[f"p{i}_{j}"] or 0.0) - n * mean[i] * mean[j]) / (n - 1) if n > 1 else 0.0
            cov[i, j] = cov[j, i] = v
    return mean, cov, n


def principal_components(cov: np.ndarray):
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals)
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs
