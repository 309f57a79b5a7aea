"""Session helpers: a tuned local session for tests and tools, and the shared folder for
materialized intermediate tables.

Long plans (cleaning with a de-duplicating shuffle, reused by several aggregations and
order-statistic passes) are cut by writing them once to the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that setting must point at shared storage; a
machine-local folder is only created when the session runs in local mode and nothing was
configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIR: dict[str, str] = {}


def local_session(app: str = "patronage", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with the settings this library is tuned for (AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialized tables.

    Order: the SparkContext's checkpoint folder, then ``spark.checkpoint.dir``; a fresh local
    temporary folder is used only for local-mode sessions that configured neither.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        key = sc.applicationId
        if key not in _LOCAL_DIR:
            _LOCAL_DIR[key] = tempfile.mkdtemp(prefix="patronage-ckpt-")
        configured = _LOCAL_DIR[key]
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Cuts the lineage (a lost executor re-reads files instead of recomputing the shuffle) and
    keeps the columnar layout, so later passes that need a few columns prune the rest.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/materialized/{name}-{uuid.uuid4().hex}"
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for job outputs and stream state."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output: str | None, save: bool, name: str) -> str | None:
    """Where a job writes: the given folder, a new folder under the checkpoint folder when none
    is given, or nowhere when saving is off."""
    if not save:
        return None
    return output or scratch_path(spark, name)


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, which may be any that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, files = hadoop_path(spark, path)
    return files.exists(found)
