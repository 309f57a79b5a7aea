"""Reading a stored table as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import hadoop_path


def table_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int) -> DataFrame:
    """The files of the table at ``source``, a folder or a single file, as they arrive."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    path, files = hadoop_path(spark, source)
    if files.exists(path) and files.getFileStatus(path).isFile():
        # Streams watch folders: the one around the file, for files of its name.
        folder, name = source.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)
