import duckdb
import numpy as np
import pytest

from patronage.operators import cleaning as cl
from patronage.operators import features as fe
from patronage.operators.aggregates import transaction_aggregates
from patronage.plans.reference_sql import _features
from patronage.sources.tables import PROFILES, TRANSACTIONS, read_raw


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_features_match_reference_sql(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    profiles = cl.merge_current_profiles(None, cl.clean_profiles(read_raw(spark, base, PROFILES)))
    aggregates = transaction_aggregates(cl.clean_transactions(read_raw(spark, base, TRANSACTIONS)))
    got = fe.customer_features(profiles, aggregates).toPandas().sort_values("Customer_ID").reset_index(drop=True)
    con = duckdb.connect()
    for t in (TRANSACTIONS, PROFILES):
        con.execute(f"create view {t} as select * from '{base}/{t}.parquet'")
    want = con.sql(_features(fe.ALL_FEATURES)).df().sort_values("Customer_ID").reset_index(drop=True)
    assert len(got) == len(want)
    for c in want.columns:
        a, b = got[c], want[c]
        if b.dtype.kind in "fi":
            # value features round half up in Spark and half even in DuckDB
            tol = 0.011 if c in fe.VALUE_FEATURES else 1e-9
            assert np.allclose(a.astype(float), b.astype(float), rtol=1e-9, atol=tol, equal_nan=True), c
        else:
            assert ((a == b) | (a.isna() & b.isna())).all(), c
