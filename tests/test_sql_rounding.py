import duckdb
from pyspark.sql import functions as F

from patronage.functions.sqltext import round_half_up_sql

# Values on or next to a half-cent tie, as doubles: printed ties, products that land just below
# a tie, negatives, tiny and large magnitudes.
VALUES = [39504.075, 133101.3 * 0.15, 0.125, 2.675, -2.675, 1e-05, 0.005, 2.5, 1234567.345,
          4922853.225, 1.0 / 3.0, -0.015, 0.0, 98765432.105]


def test_sql_half_up_rounding_equals_spark_round(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "x double")
    want = [r[0] for r in df.select(F.round("x", 2)).collect()]
    con = duckdb.connect()
    got = [con.sql(f"SELECT {round_half_up_sql(repr(v) + '::DOUBLE', 2)}").fetchall()[0][0] for v in VALUES]
    assert got == want
