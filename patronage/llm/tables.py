"""Reading corpus tables and storing intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from patronage.session import scratch_path


def read_table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet").select(*columns)


def _written(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path), path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read back, so that a lost
    executor costs one read and not the work before it."""
    return _written(df, name)[0]


@contextmanager
def stored_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, but deleted at the end of the block. What is made from it has to be stored by then."""
    table, path = _written(df, name)
    try:
        yield table
    finally:
        jvm, context = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc
        made = jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(context.hadoopConfiguration()).delete(made, True)
