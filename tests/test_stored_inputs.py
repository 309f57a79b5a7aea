"""Tables on any file system, as one file or as a folder of several."""

import pytest

from patronage.functions.text import to_timestamp_strict
from patronage.operators.messages import parse_replies
from patronage.operators.rewards import PREMIUM_PERSONAS, _eligible
from patronage.plans import customer_tables as ct
from patronage.sources.sinks import read_csv
from patronage.sources.tables import TRANSACTIONS, MissingInputError, discover_tables, read_raw
from pyspark.sql import functions as F


def test_changed_and_missing_tables_are_noticed_behind_a_url(spark, tmp_path):
    base = f"file://{tmp_path}"
    with pytest.raises(MissingInputError, match=TRANSACTIONS):
        read_raw(spark, base, TRANSACTIONS)
    spark.range(3).write.parquet(f"{base}/{TRANSACTIONS}.parquet")
    before = ct._fingerprint(spark, base, [TRANSACTIONS])
    spark.range(30).write.mode("append").parquet(f"{base}/{TRANSACTIONS}.parquet")
    assert ct._fingerprint(spark, base, [TRANSACTIONS]) != before
    assert discover_tables(spark, base) == [TRANSACTIONS]


def test_csv_default_only_where_nothing_is_stored(spark, tmp_path):
    default = spark.range(1)
    assert read_csv(spark, f"{tmp_path}/none", default) is default
    spark.range(2).write.option("header", True).csv(f"{tmp_path}/some")
    assert read_csv(spark, f"{tmp_path}/some", default).count() == 2


def test_second_sixty_is_no_time(spark):
    rows = spark.createDataFrame([("2026-01-01 10:00:60",), ("2026-01-01 10:00:59",)], "t string")
    assert [x[0] is None for x in rows.select(to_timestamp_strict("t")).collect()] == [True, False]


def test_only_a_whole_json_object_is_a_reply(spark):
    # Replies made up for this test.
    replies = {'{"customer_message": " hi "}': (True, "hi"), '{"customer_message": "hi"} Hope this helps': (False, None),
               '{"a": 1} {"b": 2}': (False, None), '{"customer_message": "x", "customer_message": "y"}': (True, "y"),
               '```json\n{"customer_message": "hi"}\n```': (False, None), '{"customer_message": 0}': (True, None),
               '{"customer_message": [1, 2]}': (True, "[1,2]"), '["hi"]': (False, None), "": (False, None), None: (False, None),
               '{"customer_message": "  "}': (True, None), '{"customer_message": "h': (False, None), '{"a": NaN}': (False, None)}
    rows = spark.createDataFrame([("C", str(i), text) for i, text in enumerate(replies)],
                                 "Customer_ID string, Response_ID string, Response_Text string")
    found = {int(x.Response_ID): (x.parsed_ok, x.customer_message) for x in parse_replies(rows).collect()}
    assert [found[i] for i in range(len(replies))] == list(replies.values())


def test_cluster_rules_follow_the_persona(spark):
    customer = lambda persona, cluster: F.struct(
        F.lit(persona).alias("persona"), F.lit(cluster).alias("cluster"), F.lit("Bronze").alias("tier"), F.lit(0.0).alias("spend"),
        F.lit(0.0).alias("online"), F.lit(0.0).alias("util"), F.lit("general").alias("fav"), F.lit("low").alias("churn"))
    reward = F.struct(F.array(F.lit("cashback")).alias("tags"), F.lit("cashback").alias("text"), F.lit(5).alias("priority"),
                      F.lit("Cashback").alias("category"))
    for cluster in (0, 1, 2):
        row = spark.range(1).select(*(_eligible(customer(p, cluster), reward).alias(p) for p in (*PREMIUM_PERSONAS, "Value Shopper"))).first()
        assert list(row) == [False, False, True]
