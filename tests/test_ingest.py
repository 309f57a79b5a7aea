"""What loading promises: declared types, extra columns, and every missing column named at once."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.operators.cleaning import clean_recommendation_bank
from patronage.operators.rewards import reward_names, reward_score_list
from patronage.plans.jobs import ingest_tables
from patronage.plans.segments import boxplot_stats
from patronage.sources.tables import BANK, INGEST_TABLES, PROFILES, TRANSACTIONS, MissingInputError, load_tables, read_raw


@pytest.fixture
def base(spark, data_dir, tmp_path):
    """A copy of the three tables with narrower numbers, an extra column each and without some columns."""
    def copy(**changes):
        folder = f"{tmp_path}/{len(list(tmp_path.iterdir()))}"
        for name in INGEST_TABLES:
            table = read_raw(spark, f"{data_dir}/sf0.001", name).withColumn("Extra", F.lit("kept"))
            changes.get(name, lambda df: df)(table).write.parquet(f"{folder}/{name}.parquet")
        return folder
    return copy


def test_tables_are_read_by_their_declared_schema(spark, base):
    folder = base(**{TRANSACTIONS: lambda df: df.withColumn("Age", F.col("Age").cast("int")).withColumn("Quantity", F.col("Quantity").cast("string"))})
    types = {f.name: f.dataType for f in load_tables(spark, folder)[TRANSACTIONS].schema}
    # A column of another kind stays as it is stored, so that validation can report it.
    assert types["Age"] == T.LongType() and types["Quantity"] == T.StringType() and types["Extra"] == T.StringType()
    assert load_tables(spark, folder)[TRANSACTIONS].agg(F.sum("Age")).first()[0] > 0


def test_every_missing_column_is_named_at_once(spark, base):
    folder = base(**{TRANSACTIONS: lambda df: df.drop("Brand", "Age"), PROFILES: lambda df: df.drop("City")})
    with pytest.raises(MissingInputError, match="Age, Brand.*City"):
        load_tables(spark, folder)


def test_extra_columns_pass_through_and_output_is_written_only_when_asked(spark, base, tmp_path):
    folder = base()
    rows = {x["table"]: x for x in ingest_tables(spark, folder, f"{tmp_path}/out").collect()}
    bank = spark.read.parquet(f"{tmp_path}/out/clean_recommendation_bank")
    assert bank.where("Extra = 'kept'").count() == rows[BANK].clean_rows < rows[BANK].raw_rows
    assert spark.read.parquet(f"{tmp_path}/out/clean_transactions").where("Extra = 'kept'").count() == rows[TRANSACTIONS].clean_rows
    assert spark.read.json(f"{tmp_path}/out/validation_findings").count() == sum(x.finding_count for x in rows.values())
    before = sorted(x.name for x in tmp_path.iterdir())
    assert {x["table"]: x for x in ingest_tables(spark, folder, save=False).collect()} == rows
    assert sorted(x.name for x in tmp_path.iterdir()) == before


def test_extra_bank_columns_come_from_the_kept_row(spark):
    rows = spark.createDataFrame([(3, " a ", None), (2, "a", "second"), (1, "a\n", None), (4, None, "x")], "Sheet_Row long, Customer_ID string, Note string")
    assert sorted(map(tuple, clean_recommendation_bank(rows).collect())) == [(1, "a", None), (4, "", "x")]


def test_blank_reward_texts_give_no_names(spark):
    rows = spark.createDataFrame([("\n",), (" \t\r\n",), ('\n["a\\n", " ", "\\t"]\n',), ('{"name": "\\n", "reward": " b"}',), ("c\n",)], "t string")
    assert [x[0] for x in rows.select(reward_names("t")).collect()] == [[], [], ["a"], ["b"], ["c"]]
    assert spark.sql("SELECT '\\n[1, 2]\\n' AS t").select(reward_score_list("t")).first()[0] == [1.0, 2.0]


def test_box_plots_equal_exact_percentiles(spark):
    rng = np.random.default_rng(8)
    rows = [(int(c), float(np.round(x, 2)), None if c == 2 else float(y)) for c, x, y in zip(rng.integers(0, 3, 400), rng.lognormal(3, 2, 400), rng.integers(0, 4, 400))]
    found = {(x.cluster_id, x.feature): x for x in boxplot_stats(spark.createDataFrame(rows, "cluster_id int, a double, b double"), ("a", "b")).collect()}
    assert set(found) == {(0, "a"), (0, "b"), (1, "a"), (1, "b"), (2, "a")}
    for (cluster, feature), got in found.items():
        own = np.array([(a, b)[feature == "b"] for c, a, b in rows if c == cluster])
        q1, median, q3 = np.percentile(own, [25, 50, 75])
        inside = own[(own >= q1 - 1.5 * (q3 - q1)) & (own <= q3 + 1.5 * (q3 - q1))]
        assert (got.q1, got.median, got.q3, got["mean"], got.lower_whisker, got.upper_whisker) == pytest.approx(
            (q1, median, q3, own.mean(), inside.min(), inside.max()))
