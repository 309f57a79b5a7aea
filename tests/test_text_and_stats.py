import datetime as dt
import random

import numpy as np

from patronage.functions.stats import exact_medians, exact_percentile, order_statistics
from patronage.functions.text import days_between, strip, to_double, to_timestamp_strict, yes_no_flag


def test_strip_and_strict_parsing(spark):
    rows = [(" \t2026-02-28\n", "12.50", "Yes"), ("2026-02-30", "12x", "yes"), ("2026-2-3", "1,250", "No"),
            ("2026-02-28 23:59:59", "-7", "True"), ("2026-02-28 25:00:00", " 8 ", None), ("", "", "")]
    df = spark.createDataFrame(rows, "d string, a string, f string")
    out = df.select(to_timestamp_strict(strip("d")).alias("d"), to_double(strip("a")).alias("a"),
                    yes_no_flag("f").alias("f")).collect()
    assert [r["d"] for r in out] == [dt.datetime(2026, 2, 28), None, None, dt.datetime(2026, 2, 28, 23, 59, 59),
                                     None, None]
    assert [r["a"] for r in out] == [12.5, None, None, -7.0, 8.0, None]
    assert [r["f"] for r in out] == [1, None, 0, None, None, None]


def test_days_between_rounds_down(spark):
    df = spark.sql("select timestamp_ntz'2026-06-29 11:00:00' a, timestamp_ntz'2026-07-01 10:00:00' b, "
                   "timestamp_ntz'2026-07-01 11:00:00' c")
    r = df.select(days_between("a", "b").alias("x"), days_between("a", "c").alias("y"),
                  days_between("b", "a").alias("z")).first()
    assert (r["x"], r["y"], r["z"]) == (1, 2, -2)


def test_order_statistics_match_numpy(spark):
    rnd = random.Random(7)
    values = [rnd.choice([1.0, 2.0, 2.0, 3.5]) for _ in range(300)] + [rnd.uniform(-1e6, 1e6) for _ in range(900)]
    values += [None] * 40
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    clean = sorted(v for v in values if v is not None)
    ks = [0, 1, 599, 600, len(clean) - 1]
    got = order_statistics(df, {"x": ks}, buckets=16, fetch_limit=20)["x"]
    assert [got[k] for k in ks] == [clean[k] for k in ks]
    assert exact_medians(df, ["x"])["x"] == float(np.median(clean))
    assert abs(exact_percentile(df, "x", 0.75) - float(np.percentile(clean, 75))) < 1e-6


def test_medians_of_empty_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 4.0), (None, 4.0)], "a double, b double")
    assert exact_medians(df, ["a", "b"]) == {"a": None, "b": 4.0}
