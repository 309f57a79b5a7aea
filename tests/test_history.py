import datetime as dt

import numpy as np
import pytest

from patronage.operators.affinity import brand_affinity
from patronage.operators.backtest import dormancy_backtest
from patronage.operators.cleaning import parse_transactions
from patronage.operators.messages import parse_replies
from patronage.operators.reconciliation import profile_totals
from patronage.plans.customer_history import cohort_retention, one_row_per_version, version_history
from patronage.plans.messages import write_messages
from patronage.sources.sinks import read_version, stored_tables, write_table, write_version


def day(month, number=1):
    return dt.datetime(2026, month, number)


def test_cohorts_have_every_month_up_to_the_latest(spark):
    rows = [("a", day(1), 10.0), ("a", day(1, 9), 5.0), ("a", day(3), None), ("b", day(1), 1.0), ("c", day(2), 2.0),
            (None, day(1), 9.0), ("", day(1), 9.0), ("d", None, 9.0)]
    found = cohort_retention(spark.createDataFrame(rows, "Customer_ID string, Transaction_Date timestamp_ntz, Purchase_Amount double"))
    assert sorted(tuple(r)[0:2] + tuple(r)[2:] for r in found.collect()) == [
        (dt.date(2026, 1, 1), 0, 2, 2, 1.0, 16.0), (dt.date(2026, 1, 1), 1, 2, 0, 0.0, 0.0),
        (dt.date(2026, 1, 1), 2, 2, 1, 0.5, 0.0), (dt.date(2026, 2, 1), 0, 1, 1, 1.0, 2.0),
        (dt.date(2026, 2, 1), 1, 1, 0, 0.0, 0.0)]


VERSIONS = "Customer_ID string, valid_from timestamp_ntz, Membership_Tier string, Churn_Risk string, Customer_Health string"


def test_history_is_the_same_for_late_and_repeated_versions(spark, tmp_path):
    first, late, last = ("a", day(1), "Gold", "Low", None), ("a", day(2), "Gold", "High", None), ("a", day(3), None, "High", None)
    tie = ("a", day(3), "Silver", "High", "Stable")
    expected = [(day(1), day(2), False, []), (day(2), day(3), False, ["Churn_Risk"]),
                (day(3), None, True, ["Membership_Tier", "Customer_Health"])]
    table = str(tmp_path / "history")
    for batch in ([first, last, tie], [late, first]):
        new, known = spark.createDataFrame(batch, VERSIONS), read_version(spark, table)
        write_version(one_row_per_version(new if known is None else known.unionByName(new)), table)
    found = version_history(read_version(spark, table)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.is_current, r.changed) for r in found] == expected


def test_stored_tables_are_found_at_any_depth(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (2, None)], "a int, b string")
    write_table(rows, str(tmp_path / "run/x/one"))
    write_table(rows.limit(0), str(tmp_path / "run/empty"))
    write_table(rows, str(tmp_path / "run/two"), "json")
    found = {name: (table.count(), len(table.columns)) for name, table in stored_tables(spark, str(tmp_path / "run"))}
    assert found == {"one": (2, 2), "two": (2, 2), "empty": (0, 2)}


def _purchases(spark, rows):
    return spark.createDataFrame(rows, "Customer_ID string, Brand string, Transaction_Date timestamp_ntz, Purchase_Amount double")


def test_brand_pairs_of_customers_with_many_brands(spark):
    rng = np.random.default_rng(3)
    rows = [(f"C{i}", f"b{int(b)}", None, None) for i in range(30) for b in rng.integers(0, 25, 3 if i else 80)]
    rows += [(None, "b1", None, None), ("", "b2", None, None), ("C1", None, None, None), ("C1", "", None, None), ("D", "b1", None, None)]
    sets = {c: {b for own, b, _, _ in rows if own == c and b} for c, _, _, _ in rows if c}
    buyers = lambda *brands: sum(set(brands) <= own for own in sets.values())
    found = {(x.brand_a, x.brand_b): tuple(x)[2:] for x in brand_affinity(_purchases(spark, rows), block_brands=4).collect()}
    brands = sorted(set().union(*sets.values()))
    for k, a in enumerate(brands):
        for b in brands[k + 1:]:
            both, n = buyers(a, b), len(sets)
            if both:
                assert found.pop((a, b)) == pytest.approx((both, both / n, both / buyers(a), both / buyers(b), both * n / buyers(a) / buyers(b)))
    assert found == {}


def test_dormancy_backtest_equals_a_loop_over_the_month_starts(spark):
    rng = np.random.default_rng(5)
    rows = [(f"C{int(rng.integers(40))}", "b", dt.datetime(2025, 1, 10) + dt.timedelta(days=int(rng.integers(500)), hours=23), 1.0) for _ in range(150)]
    rows += [(None, "b", dt.datetime(2024, 1, 1), 1.0), ("C1", "b", None, 1.0)]
    real = [(c, t) for c, _, t, _ in rows if c and t]
    expected = {}
    cutoff, last = dt.datetime(2025, 2, 1), max(t for _, t in real)
    while cutoff <= last:
        following = (cutoff + dt.timedelta(days=32)).replace(day=1)
        for c in {c for c, t in real if t < cutoff}:
            day = max(t for own, t in real if own == c and t < cutoff).date()
            n, back = expected.get((cutoff.date(), int((cutoff.date() - day).days > 60)), (0, 0))
            expected[cutoff.date(), int((cutoff.date() - day).days > 60)] = (
                n + 1, back + any(own == c and cutoff <= t < following for own, t in real))
        cutoff = following
    found = {(x.cutoff, x.dormancy_flag): (x.customers, x.returned) for x in dormancy_backtest(_purchases(spark, rows)).collect()}
    assert found == expected


def test_every_status_of_profile_totals(spark):
    day = lambda n: dt.datetime(2026, 6, 30) - dt.timedelta(days=n)
    history = _purchases(spark, [("new", "b", day(0), 5.0), ("same", "b", day(9), 2.0), ("same", "b", day(8), None), ("more", "b", day(7), 1.0),
                                 ("open", "b", day(6), 1.0), ("old", "b", day(200), 9.0), ("", "b", day(1), 1.0), (None, "b", None, 1.0)])
    profiles = spark.createDataFrame(
        [("same", day(1), 2.0, 2.004), ("same", day(2), 7.0, 7.0), ("same", day(1), 3.0, 1.0), ("more", day(1), 2.0, 1.0), ("open", day(1), None, 1.0), ("old", day(1), 1.0, 9.0)],
        "Customer_ID string, Updated_At timestamp_ntz, Total_Transactions_6M double, Total_Spend_6M double")
    found = {x.Customer_ID: (x.status, x.history_transactions, x.profile_transactions) for x in profile_totals(history, profiles).collect()}
    assert found == {"new": ("history_only", 1, None), "same": ("agree", 2, 2.0), "more": ("differ", 1, 2.0), "open": ("incomplete", 1, None),
                     "old": ("profile_only", None, 1.0)}


def test_messages_are_looked_up_by_the_whole_payload(spark, tmp_path):
    # Customers and replies made up for this test.
    payload = lambda *scores: spark.createDataFrame(
        [(f"C{i}", ["Cashback"], [float(x)], None, "Gold") for i, x in enumerate(scores)],
        "Customer_ID string, top_rewards array<string>, scores array<double>, favorite_category string, Membership_Tier string")
    reply = '{"customer_message": "hello %d"}'
    replies = parse_replies(spark.createDataFrame([(f"C{i}", f"R{i}", reply % i) for i in range(2)], "Customer_ID string, Response_ID string, Response_Text string"))
    store = str(tmp_path / "store")
    run = lambda payloads, name: {x.Customer_ID: (x.source, x.customer_message) for x in write_messages(
        spark, payloads, store, str(tmp_path / name), replies).collect()}
    template = "We have selected rewards tailored to your profile, including Cashback."
    assert run(payload(1, 2, 3), "a") == {"C0": ("reply", "hello 0"), "C1": ("reply", "hello 1"), "C2": ("rendered", template)}
    assert run(payload(1, 2, 3), "b") == {"C0": ("cache", "hello 0"), "C1": ("cache", "hello 1"), "C2": ("cache", template)}
    # A changed score alone asks for a new text, and the old reply is no answer to it.
    assert run(payload(1, 5, 3), "c") == {"C0": ("cache", "hello 0"), "C1": ("rendered", template), "C2": ("cache", template)}
