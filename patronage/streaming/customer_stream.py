"""Per-customer recency, frequency, spend and reward totals kept current from a stream of
arriving transactions (Structured Streaming).

Rows are stripped, de-duplicated against every row seen before (state keyed by a SHA-256 of
the stripped row, so the state holds 32-byte keys rather than rows), parsed, and folded into a
stateful per-customer aggregation whose totals are all mergeable (counts, sums, maxima). No
watermark: late rows are never dropped. Each micro-batch's updated customers are appended to a
log-structured table partition ``batch_id=<n>`` with a commit marker, so a batch replayed after
a failure rewrites the same partition and a restart from the checkpoint neither loses nor
double-counts a row. Reading takes each customer's row from its latest committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import days_between
from ..operators import aggregates as agg
from ..operators import cleaning as cl
from .source import table_stream

# Files that one batch reads. Each batch has a fixed cost and goes through the state of all customers.
FILES_PER_BATCH = 100


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    return path, path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def running_totals(stream: DataFrame) -> DataFrame:
    """Streaming plan: strip, drop rows seen before, parse, fold into per-customer totals."""
    stripped = cl.strip_text_columns(stream)
    keyed = stripped.withColumn("__h", cl.row_digest(stripped))
    fresh = keyed.dropDuplicates(["__h"]).drop("__h")
    rows = cl.coerce(fresh, cl.TX_DATE_COLUMNS, cl.TX_NUMERIC_COLUMNS, cl.TX_FLAG_COLUMNS)
    return rows.groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("Transaction_Date").alias("last_ts"),
        F.sum("Purchase_Amount").alias("spend"),
        F.count("Purchase_Amount").alias("amt_cnt"),
        F.sum("Reward_Points_Earned").alias("earned"),
        F.sum("Reward_Points_Redeemed").alias("redeemed"),
        F.max("Reward_Points_Available").alias("avail"),
        F.count_if(F.col("Coupon_Used") == 1).alias("coupons"))


class CustomerTotalsTable:
    """Log-structured customer table: ``root/updates/batch_id=<n>`` + ``root/_commits/<n>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path, self._fs = _fs(spark, self.root)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        marker = self._path(f"{self.root}/_commits/{batch_id}")
        if self._fs.exists(marker):
            return
        batch.write.mode("overwrite").parquet(f"{self.root}/updates/batch_id={batch_id}")
        self._fs.create(marker, True).close()

    def committed(self) -> list[int]:
        folder = self._path(f"{self.root}/_commits")
        if not self._fs.exists(folder):
            return []
        return sorted(int(s.getPath().getName()) for s in self._fs.listStatus(folder))

    def current(self) -> DataFrame:
        done = self.committed()
        updates = self.spark.read.parquet(f"{self.root}/updates").where(F.col("batch_id").isin(*done))
        cols = [c for c in updates.columns if c not in ("Customer_ID", "batch_id")]
        latest = updates.groupBy("Customer_ID").agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
        return latest.select("Customer_ID", "r.*")

    def aggregates(self) -> DataFrame:
        """The RFM and reward aggregates of every non-empty customer id."""
        cur = self.current()
        latest = cur.agg(F.max("last_ts").alias("m")).first()["m"]
        ref = (F.lit(str(latest)).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")) if latest is not None \
            else F.lit(None).cast("timestamp_ntz")
        valid = cur.where(F.col("Customer_ID").isNotNull() & (F.col("Customer_ID") != ""))
        return valid.select(
            "Customer_ID",
            F.coalesce(days_between(F.col("last_ts"), ref), F.lit(agg.NO_DATE_RECENCY)).cast("int").alias("tx_recency"),
            F.col("n").cast("long").alias("tx_frequency"),
            F.coalesce(F.col("spend"), F.lit(0.0)).alias("tx_total_spend"),
            (F.col("spend") / F.col("amt_cnt")).alias("tx_aov"),
            F.coalesce(F.col("earned"), F.lit(0.0)).alias("tx_rw_earned"),
            F.coalesce(F.col("redeemed"), F.lit(0.0)).alias("tx_rw_redeemed"),
            F.col("avail").cast("double").alias("tx_rw_avail"),
            F.col("coupons").cast("long").alias("tx_coupon_count"))


def run_customer_stream(spark: SparkSession, source: str, schema: T.StructType, table_root: str,
                        checkpoint: str, max_files_per_trigger: int = FILES_PER_BATCH) -> CustomerTotalsTable:
    """Process everything available at ``source`` (then stop) and return the table. Running it
    again with the same checkpoint continues where the previous run stopped."""
    table = CustomerTotalsTable(spark, table_root)
    stream = table_stream(spark, source, schema, max_files_per_trigger)
    query = (running_totals(stream).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, batch_id: table.upsert(df, batch_id))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table
