"""Exact order statistics (medians, interpolated percentiles) for arbitrarily large tables.

Spark's exact ``percentile`` keeps every distinct value of a column in one aggregation
buffer and merges all buffers in a single task. Here the rank-k value is found instead by
histogram refinement: each pass counts the values of the current candidate range in a
fixed number of equal-width buckets (a distributed aggregate whose result is at most
``buckets`` rows per target), keeps the bucket that holds rank k, and repeats inside it.
A range whose values are all equal, or that holds few enough values to fetch, ends the
search. Memory on the driver is bounded by ``buckets`` and ``fetch_limit`` whatever the
table size; several columns and ranks are resolved in the same passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class _Target:
    column: str
    rank: int          # 0-based rank among the column's non-null values, ascending
    lo: float
    hi: float
    below: int = 0     # values of the column strictly below ``lo``
    value: float | None = None


def column_profiles(df: DataFrame, columns: list[str]) -> dict[str, dict]:
    """Rows, non-null count, min and max of every column, in one aggregation pass."""
    if not columns:
        return {}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        aggs += [F.count(F.col(c)).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: {"rows": row["__rows"], "count": row[f"n{i}"], "min": row[f"lo{i}"], "max": row[f"hi{i}"]}
            for i, c in enumerate(columns)}


def order_statistics(df: DataFrame, requests: dict[str, list[int]],
                     profiles: dict[str, dict] | None = None,
                     buckets: int = 1024, fetch_limit: int = 20_000) -> dict[str, dict[int, float]]:
    """Exact rank-k values: ``{column: [k, ...]}`` -> ``{column: {k: value}}``.

    Ranks are 0-based among the non-null values in ascending order; out-of-range ranks are
    skipped.
    """
    profiles = profiles or column_profiles(df, list(requests))
    targets: list[_Target] = []
    for c, ranks in requests.items():
        p = profiles[c]
        for k in sorted(set(ranks)):
            if 0 <= k < (p["count"] or 0):
                targets.append(_Target(c, k, float(p["min"]), float(p["max"])))
    open_targets = [t for t in targets if t.value is None]
    for t in open_targets:
        if t.lo == t.hi:
            t.value = t.lo
    while True:
        open_targets = [t for t in targets if t.value is None]
        if not open_targets:
            break
        _refine(df, open_targets, buckets, fetch_limit)
    out: dict[str, dict[int, float]] = {c: {} for c in requests}
    for t in targets:
        out[t.column][t.rank] = t.value
    return out


def _refine(df: DataFrame, targets: list[_Target], buckets: int, fetch_limit: int) -> None:
    # Ranks that are still sought in the same range share its histogram.
    ranges = list(dict.fromkeys((t.column, t.lo, t.hi) for t in targets))
    entries = []
    for i, (column, lo, hi) in enumerate(ranges):
        v = F.col(column).cast("double")
        width = (hi - lo) / buckets
        bucket = F.least(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1)).cast("int")
        inside = v.between(F.lit(lo), F.lit(hi))
        entries.append(F.when(inside, F.struct(F.lit(i).alias("t"), bucket.alias("b"), v.alias("v"))))
    hist = (df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
            .groupBy("e.t", "e.b")
            .agg(F.count(F.lit(1)).alias("n"), F.min("e.v").alias("lo"), F.max("e.v").alias("hi"))
            .collect())
    per_target: dict[int, list] = {}
    for r in hist:
        per_target.setdefault(r["t"], []).append(r)
    for found in per_target.values():
        found.sort(key=lambda r: r["b"])
    fetch: list[_Target] = []
    for t, i in [(t, ranges.index((t.column, t.lo, t.hi))) for t in targets]:
        seen = t.below
        for r in per_target.get(i, []):
            if seen + r["n"] > t.rank:
                t.below, t.lo, t.hi = seen, float(r["lo"]), float(r["hi"])
                if t.lo == t.hi:
                    t.value = t.lo
                elif r["n"] <= fetch_limit:
                    fetch.append(t)
                break
            seen += r["n"]
    if fetch:
        _fetch_exact(df, fetch)


def _fetch_exact(df: DataFrame, targets: list[_Target]) -> None:
    """Fetch the few values of each remaining range and pick the rank directly."""
    entries = []
    for i, t in enumerate(targets):
        v = F.col(t.column).cast("double")
        entries.append(F.when(v.between(F.lit(t.lo), F.lit(t.hi)),
                              F.struct(F.lit(i).alias("t"), v.alias("v"))))
    rows = (df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
            .groupBy("e.t", "e.v").agg(F.count(F.lit(1)).alias("n")).collect())
    per_target: dict[int, list] = {}
    for r in rows:
        per_target.setdefault(r["t"], []).append((r["v"], r["n"]))
    for i, t in enumerate(targets):
        seen = t.below
        for v, n in sorted(per_target.get(i, [])):
            if seen + n > t.rank:
                t.value = float(v)
                break
            seen += n


def exact_medians(df: DataFrame, columns: list[str],
                  profiles: dict[str, dict] | None = None) -> dict[str, float | None]:
    """Exact median of each column's non-null values (mean of the middle pair); None if empty."""
    profiles = profiles or column_profiles(df, columns)
    requests = {}
    for c in columns:
        m = profiles[c]["count"] or 0
        requests[c] = [(m - 1) // 2, m // 2] if m else []
    stats = order_statistics(df, requests, profiles)
    out = {}
    for c in columns:
        m = profiles[c]["count"] or 0
        out[c] = None if not m else (stats[c][(m - 1) // 2] + stats[c][m // 2]) / 2.0
    return out


def exact_percentile(df: DataFrame, column: str, p: float) -> float | None:
    """Percentile with linear interpolation between closest ranks (numpy's default rule)."""
    prof = column_profiles(df, [column])
    n = prof[column]["count"] or 0
    if not n:
        return None
    pos = p * (n - 1)
    lo_k, hi_k = math.floor(pos), math.ceil(pos)
    stats = order_statistics(df, {column: [lo_k, hi_k]}, prof)[column]
    a, b = stats[lo_k], stats[hi_k]
    return a + (b - a) * (pos - lo_k)


def exact_percentiles_by_group(df: DataFrame, group: str, columns: list[str], shares: list[float]) -> dict[tuple, list[float]]:
    """For each value of ``group`` (few) and each column with values there: the percentiles at ``shares``, by
    linear interpolation between closest ranks. No group is sorted or gathered in one place."""
    groups = sorted(x[0] for x in df.select(group).distinct().where(F.col(group).isNotNull()).collect())
    names = {(g, c): f"g{i}_{k}" for i, g in enumerate(groups) for k, c in enumerate(columns)}
    wide = df.select(*[F.when(F.col(group) == g, F.col(c)).cast("double").alias(name) for (g, c), name in names.items()])
    profiles = column_profiles(wide, list(names.values())) if names else {}
    places = {own: [p * (profiles[name]["count"] - 1) for p in shares] for own, name in names.items() if profiles[name]["count"]}
    ranks = {names[own]: sorted({r for x in at for r in (math.floor(x), math.ceil(x))}) for own, at in places.items()}
    found = order_statistics(wide, ranks, profiles) if ranks else {}
    out = {}
    for own, at in places.items():
        value = found[names[own]]
        out[own] = [value[math.floor(x)] + (value[math.ceil(x)] - value[math.floor(x)]) * (x - math.floor(x)) for x in at]
    return out
