import datetime as dt

from pyspark.sql import types as T

from patronage.operators.cleaning import latest_versions

SCHEMA = T.StructType([
    T.StructField("Customer_ID", T.StringType()),
    T.StructField("Updated_At", T.TimestampNTZType()),
    T.StructField("Membership_Tier", T.StringType()),
    T.StructField("Churn_Risk", T.StringType()),
    T.StructField("Customer_Health", T.StringType()),
    T.StructField("Total_Spend", T.DoubleType()),
])


def _brute_force(rows):
    """The first row per key after sorting: newest version (null last), then tie-breakers and
    the remaining columns ascending with nulls last."""
    def key(r):
        ts = r[1]
        parts = [(ts is None, -(ts - dt.datetime(1970, 1, 1)).total_seconds() if ts else 0)]
        parts += [(v is None, v if v is not None else "") for v in r[2:5]]
        parts += [(r[5] is None, r[5] if r[5] is not None else 0.0)]
        return parts
    best = {}
    for r in sorted(rows, key=key):
        best.setdefault(r[0], r)
    return sorted(best.values())


def test_latest_version_per_key_matches_sort(spark):
    t0 = dt.datetime(2026, 3, 29, 1, 30)
    # Made-up profile versions for the test: one key holds most rows, versions tie, tie-breakers
    # are null, and versions differ only below the second.
    rows = [("HOT", t0 + dt.timedelta(minutes=i % 50), f"T{i % 7}", None if i % 3 else "Low",
             "Stable", float(i)) for i in range(400)]
    rows += [("A", t0, None, "Low", "Stable", 1.0), ("A", t0, "Gold", "Low", "Stable", 2.0),
             ("A", t0, "Gold", None, "Stable", 0.5), ("A", None, "Bronze", "Low", "Stable", 9.0)]
    rows += [("B", t0 + dt.timedelta(microseconds=1), "Silver", "High", None, None),
             ("B", t0, "Bronze", "High", "Stable", 3.0), ("B", t0 + dt.timedelta(microseconds=1), "Silver", "High",
                                                       None, 4.0)]
    rows += [("C", None, None, None, None, None), ("C", None, "Gold", None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = sorted(tuple(r) for r in latest_versions(df).collect())
    assert got == _brute_force(rows)
    assert latest_versions(df).columns == df.columns
