"""Writers for job outputs. Parquet is the default format; CSV and JSON are offered for
hand-off to spreadsheet and report consumers. Every writer replaces earlier output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import hadoop_path, path_exists


def _flatten_for_text(df: DataFrame) -> DataFrame:
    """CSV cannot hold arrays or structs: encode such columns as JSON text at the edge."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    writer = (_flatten_for_text(df) if fmt == "csv" else df).write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        # Nulls are written, so that a column without any value is still read back.
        writer.option("ignoreNullFields", False).json(path)
    else:
        writer.parquet(path)
    return path


def read_csv(spark: SparkSession, path: str, default: DataFrame | None = None) -> DataFrame | None:
    """Read a header CSV; ``default`` when nothing is stored at ``path``."""
    if default is not None and not path_exists(spark, path):
        return default
    return spark.read.option("header", True).csv(path)


def _versions(spark: SparkSession, table: str) -> list[int]:
    path, files = hadoop_path(spark, table)
    found = [x.getPath() for x in files.listStatus(path)] if files.exists(path) else []
    return sorted(int(x.getName()[1:]) for x in found if x.getName()[1:].isdigit() and path_exists(spark, f"{x}/_SUCCESS"))


def read_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest complete version of a table kept by ``write_version``; None when there is none."""
    done = _versions(spark, table)
    return spark.read.parquet(f"{table}/v{done[-1]}") if done else None


def write_version(df: DataFrame, table: str) -> DataFrame:
    """Store ``df`` as the next version of a table and read it back. ``df`` may read the version before,
    and a write that fails leaves that one in place."""
    done = _versions(df.sparkSession, table)
    return df.sparkSession.read.parquet(write_table(df, f"{table}/v{done[-1] + 1 if done else 1}"))


def stored_tables(spark: SparkSession, folder: str) -> list[tuple[str, DataFrame]]:
    """Name and rows of every Parquet or JSON table under ``folder``, at any depth. Saved models aren't tables."""
    path, files = hadoop_path(spark, folder)
    names = {x.getPath().getName(): x for x in files.listStatus(path)}
    for end, read in ((".parquet", spark.read.parquet), (".json", spark.read.json)):
        if any(x.startswith("part-") and x.endswith(end) for x in names):
            return [(path.getName(), read(folder))]
    if "metadata" in names:
        return []
    return [table for _, x in sorted(names.items()) if x.isDirectory() for table in stored_tables(spark, x.getPath().toString())]
