from collections import Counter

import pytest

from patronage.operators import cleaning as cl


@pytest.mark.parametrize("most", [cl.MOST_REPEATED, 0])
def test_each_different_row_stays_once(spark, monkeypatch, most):
    monkeypatch.setattr(cl, "MOST_REPEATED", most)
    # Gaps do not enter a hash, so the first two rows share one although they differ.
    rows = [("a", None, 1), (None, "a", 1), ("b", "c", 2), ("b", "c", 2), ("b", "c", 3), (None, None, None), (None, None, None)]
    found = cl.without_repeats(spark.createDataFrame(rows, "x string, y string, n long"))
    assert Counter(tuple(r) for r in found.collect()) == Counter(set(rows))


def test_only_rows_with_a_repeated_hash_are_shuffled(spark):
    table = spark.range(1000).selectExpr("cast(id % 990 AS string) AS x")
    plan = cl.without_repeats(table)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan and cl.without_repeats(table).count() == 990
