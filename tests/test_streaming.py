import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from patronage.operators import aggregates as agg
from patronage.operators import cleaning as cl
from patronage.sources.tables import RAW_SCHEMAS, TRANSACTIONS, read_raw
from patronage.streaming.customer_stream import run_customer_stream
from patronage.functions.text import ntz_micros
from patronage.streaming.daily_channel import event_time_before, judged_sums, run_daily_channel_stream


def _raw(spark, n=60, start=0):
    # Made-up transactions spread over a few arrival days, with repeats and junk values.
    cols = [f.name for f in RAW_SCHEMAS[TRANSACTIONS].fields]
    rows = []
    for i in range(start, start + n):
        r = {c: None for c in cols}
        r.update({"Customer_ID": f"CU{i % 7:010d}" if i % 11 else " ", "Transaction_ID": f"TX{i:012d}",
                  "Transaction_Date": f"2026-03-{1 + i % 20:02d}" if i % 13 else "31/03/2026",
                  "Purchase_Amount": str(10 + i) if i % 9 else "12x", "Coupon_Used": "Yes" if i % 2 else "No",
                  "Reward_Points_Earned": i, "Reward_Points_Available": 100 - i,
                  "Ingested_At": dt.datetime(2026, 3, 1 + i // 20, 8, i % 60)})
        rows.append(tuple(r[c] for c in cols))
    rows.append(rows[3])
    return spark.createDataFrame(rows, RAW_SCHEMAS[TRANSACTIONS])


def _same(a, b, key="Customer_ID"):
    a = a.toPandas().sort_values(key).reset_index(drop=True)
    b = b.select(*a.columns).toPandas().sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    for c in a.columns:
        if a[c].dtype.kind in "fi":
            assert np.allclose(a[c].astype(float), b[c].astype(float), equal_nan=True), c
        else:
            assert ((a[c] == b[c]) | (a[c].isna() & b[c].isna())).all(), c


def test_stream_resumes_without_loss_or_double_counting(spark, tmp_path):
    first, second = _raw(spark, 40, 0), _raw(spark, 40, 40)
    source = str(tmp_path / "source")
    first.write.parquet(f"{source}/part1")
    table_root, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    run_customer_stream(spark, f"{source}/*", RAW_SCHEMAS[TRANSACTIONS], table_root, ckpt)
    second.write.parquet(f"{source}/part2")
    table = run_customer_stream(spark, f"{source}/*", RAW_SCHEMAS[TRANSACTIONS], table_root, ckpt)
    run_customer_stream(spark, f"{source}/*", RAW_SCHEMAS[TRANSACTIONS], table_root, ckpt)
    want = agg.transaction_aggregates(cl.parse_transactions(first.unionByName(second)))
    _same(table.aggregates(), want)


def test_customer_stream_reads_files_together(spark, tmp_path):
    raw, source = _raw(spark, 60), str(tmp_path / "source")
    raw.repartition(5).write.parquet(source)
    table = run_customer_stream(spark, source, RAW_SCHEMAS[TRANSACTIONS], str(tmp_path / "table"), str(tmp_path / "ckpt"))
    assert len(table.committed()) == 1
    _same(table.aggregates(), agg.transaction_aggregates(cl.parse_transactions(raw)))


def test_watermark_drops_only_rows_behind_earlier_arrivals(spark):
    # Made-up arrivals: the third row's event is more than three days behind the latest event
    # that arrived before it; the fourth arrives together with the second's event time only.
    schema = "tid string, arrival timestamp_ntz, e timestamp_ntz, channel string, amt double"
    rows = [("a", dt.datetime(2026, 3, 10, 8), dt.datetime(2026, 3, 10), "Online", 1.0),
            ("b", dt.datetime(2026, 3, 10, 9), dt.datetime(2026, 3, 20), "Online", 2.0),
            ("c", dt.datetime(2026, 3, 10, 10), dt.datetime(2026, 3, 16, 23), "Online", 4.0),
            ("d", dt.datetime(2026, 3, 10, 9), dt.datetime(2026, 3, 1), "App", 8.0),
            ("b", dt.datetime(2026, 3, 11, 9), dt.datetime(2026, 3, 20), "Online", 16.0)]
    sums = judged_sums(spark.createDataFrame(rows, schema)).collect()
    got = {(r["day"].isoformat(), r["channel"]): (r["spend"], r["purchases"]) for r in sums if r["purchases"]}
    assert sum(r["late_rows"] for r in sums) == 2 and max(r["latest"] for r in sums) == dt.datetime(2026, 3, 20)
    assert sum(r["rows"] for r in sums) == len(rows)
    assert got == {("2026-03-10", "Online"): (1.0, 1), ("2026-03-20", "Online"): (2.0, 1)}


def test_watermark_matches_brute_force_with_bulk_arrivals(spark):
    # Made-up arrivals: half the rows share one bulk-load stamp, the rest fall on a few seconds
    # (some in the same microsecond), spanning a day boundary; event times jump back and forth.
    rng = np.random.default_rng(7)
    bulk = dt.datetime(2026, 3, 10, 23, 59, 59, 500000)
    stamps = [bulk, bulk + dt.timedelta(microseconds=1), dt.datetime(2026, 3, 10, 23, 59, 59),
              dt.datetime(2026, 3, 11, 0, 0, 0), dt.datetime(2026, 3, 11, 0, 0, 0, 999999),
              dt.datetime(2026, 3, 11, 0, 1, 0), dt.datetime(2026, 3, 9, 12)]
    rows = []
    for i in range(300):
        arrival = bulk if i % 2 else stamps[int(rng.integers(len(stamps)))]
        event = dt.datetime(2026, 3, 1) + dt.timedelta(hours=int(rng.integers(0, 24 * 20)))
        rows.append((f"t{i}", arrival, event, "Online", 1.0))
    schema = "tid string, arrival timestamp_ntz, e timestamp_ntz, channel string, amt double"
    carried = dt.datetime(2026, 3, 5)
    table = spark.createDataFrame(rows, schema)
    got = {r["tid"]: r["prior_max"] for r in table.withColumn("a_us", ntz_micros("arrival")).join(event_time_before(table, carried), "a_us").collect()}
    for tid, arrival, _, _, _ in rows:
        earlier = [e for _, a, e, _, _ in rows if a < arrival] + [carried]
        assert got[tid] == max(earlier), tid
    assert len(got) == len(rows)


def test_daily_channels_do_not_depend_on_files_and_runs(spark, tmp_path, data_dir):
    raw = read_raw(spark, f"{data_dir}/sf0.001", TRANSACTIONS)
    parts = raw.withColumn("part", F.pmod(F.xxhash64("Transaction_ID", "Brand"), F.lit(3)))

    def run(name, *numbers):
        for k in numbers:
            parts.where(f"part = {k}").drop("part").orderBy(F.rand(k)).coalesce(1).write.parquet(f"{tmp_path}/{name}/part{k}")
        table = run_daily_channel_stream(spark, f"{tmp_path}/{name}/*", RAW_SCHEMAS[TRANSACTIONS], f"{tmp_path}/{name}-table",
                                         f"{tmp_path}/{name}-progress", max_files_per_trigger=1)
        return table, {(x.day, x.channel): (round(x.spend, 4), x.purchases) for x in table.totals().collect()}

    raw.coalesce(1).write.parquet(f"{tmp_path}/one/part0")
    one, whole = run("one")
    shuffled, found = run("three", 0, 1, 2)
    assert found == whole and shuffled.late_rows() == one.late_rows() > 0
    assert run("two", 1)[1] != whole
    twice, found = run("two", 0, 2)
    assert found == whole and twice.late_rows() == one.late_rows()
    days = {x.day for x in spark.read.parquet(f"{tmp_path}/two-table/finished").select("day").distinct().collect()}
    assert days == {d for d, _ in whole if d + dt.timedelta(days=4) <= max(d for d, _ in whole)}
