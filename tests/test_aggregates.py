import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pytest

from patronage.functions.sqltext import with_views
from patronage.operators import aggregates as agg
from patronage.operators.aggregates import TRANSACTION_AGGREGATES_SQL, transaction_aggregates
from patronage.operators.cleaning import CLEAN_TRANSACTIONS_SQL, clean_transactions
from patronage.sources.tables import RAW_SCHEMAS, TRANSACTIONS, read_raw


def _compare(spark_pdf, duck_pdf):
    a = spark_pdf.sort_values("Customer_ID").reset_index(drop=True)
    b = duck_pdf.sort_values("Customer_ID").reset_index(drop=True)
    assert len(a) == len(b)
    for c in a.columns:
        if a[c].dtype.kind in "fi":
            assert np.allclose(a[c].astype(float), b[c].astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            assert ((a[c] == b[c]) | (a[c].isna() & b[c].isna())).all(), c


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_aggregates_match_reference_sql(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = transaction_aggregates(clean_transactions(read_raw(spark, base, TRANSACTIONS))).toPandas()
    con = duckdb.connect()
    con.execute(f"create view card_transactions as select * from '{base}/card_transactions.parquet'")
    want = con.sql(with_views(TRANSACTION_AGGREGATES_SQL, {"clean_transactions": CLEAN_TRANSACTIONS_SQL})).df()
    _compare(got, want)


def _tx(spark, rows):
    # Made-up transactions covering the edge cases of the aggregate definitions.
    cols = [f.name for f in RAW_SCHEMAS[TRANSACTIONS].fields]
    full = []
    for r in rows:
        base = {c: None for c in cols}
        base.update({"Transaction_ID": f"TX{len(full):012d}", "Ingested_At": dt.datetime(2026, 7, 1)})
        base.update(r)
        full.append(tuple(base[c] for c in cols))
    return spark.createDataFrame(full, RAW_SCHEMAS[TRANSACTIONS])


def test_edge_customers(spark):
    rows = [
        {"Customer_ID": "A", "Transaction_Date": "2026-03-01", "Purchase_Amount": "10", "Product_Category": "x"},
        {"Customer_ID": "B", "Transaction_Date": "2026-03-01 08:00:00", "Purchase_Amount": "5",
         "Product_Category": "b", "Store_Channel": "Online"},
        {"Customer_ID": "B", "Transaction_Date": "2026-03-01 20:00:00", "Purchase_Amount": "7",
         "Product_Category": "a", "Store_Channel": "Offline"},
        {"Customer_ID": "B", "Transaction_Date": "2026-03-04 07:00:00", "Purchase_Amount": "12x",
         "Product_Category": None, "Store_Channel": "App"},
        {"Customer_ID": "C", "Transaction_Date": "N/A", "Purchase_Amount": None},
        {"Customer_ID": "C", "Transaction_Date": None, "Purchase_Amount": None},
        {"Customer_ID": " \t", "Transaction_Date": "2026-06-30", "Purchase_Amount": "1"},
    ]
    out = {r["Customer_ID"]: r for r in transaction_aggregates(clean_transactions(_tx(spark, rows))).collect()}
    assert set(out) == {"A", "B", "C"}
    a, b, c = out["A"], out["B"], out["C"]
    assert a["average_days_between_purchases"] == 180.0 and a["seasonality_score"] == 0.0
    assert a["tx_recency"] == (dt.date(2026, 7, 1) - dt.date(2026, 3, 1)).days
    # gaps: 12h -> 0 days, 2d11h -> 2 days; mean over two gaps
    assert b["average_days_between_purchases"] == 1.0
    assert b["favorite_category"] == "a" and b["category_diversity"] == 2
    assert b["tx_online_cnt"] == 2 and b["tx_offline_cnt"] == 1
    assert c["tx_recency"] == 90 and c["average_days_between_purchases"] == 30.0
    assert c["favorite_category"] == "Unknown" and c["tx_aov"] is not None


def _purchases(spark):
    # Made-up purchases: customer D has many more than the others, some without a date, amount or brand.
    return clean_transactions(_tx(spark, [
        {"Customer_ID": "D" if i % 3 else f"E{i % 7}", "Transaction_Date": None if i % 11 == 5 else f"2026-0{1 + i % 5}-{10 + i % 17} 0{i % 9}:30:00",
         "Purchase_Amount": "x" if i % 13 == 4 else str(i * 1.5), "Product_Category": "abc"[i % 3], "Brand": None if i % 5 == 1 else f"b{i % 4}",
         "Store_Channel": ("Online", "In-Store")[i % 2], "Coupon_Used": ("Yes", "No", None)[i % 3]} for i in range(120)]))


def test_busy_customers_get_the_same_aggregates(spark, monkeypatch):
    clean = _purchases(spark)
    want = transaction_aggregates(clean).toPandas()
    monkeypatch.setattr(agg, "MANY_PURCHASES", 12)
    monkeypatch.setattr(agg, "MOST_BUSY_CUSTOMERS", 10**9)
    _compare(transaction_aggregates(clean).toPandas(), want)


def test_purchases_are_shuffled_once_and_not_multiplied(spark):
    plan = transaction_aggregates(_purchases(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and plan.count("Aggregate") == 1
