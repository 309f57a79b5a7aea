"""Daily spend and purchases per store channel from the transaction stream, with late rows
dropped against a three-day watermark.

The watermark of a row arriving at time a is the latest event time among rows that arrived
strictly before a, minus three days; of rows with one transaction id only the earliest arrival
counts. Both follow from when a row arrived, not from the file or the run that brought it, so the
stream only stores the rows, by month of arrival. Once it has read what there is, months of arrival with new
rows, and those after them, are judged: rows that arrived before can't be changed by later ones. In the usual
order that is the last month. The judged sums of each month of arrival are stored too, and
add up to the result. Folders are replaced by Spark's dynamic partition overwrite, so a batch
or a month that is written again changes nothing.

Within the judged months the watermark is computed exactly and without a global sort: rows are first
reduced to one row per distinct arrival instant (combined map-side, so a bulk load sharing one
arrival stamp is a single row); the maximum event time of every earlier second comes from a
prefix over the per-second maxima (one row per second, accumulated per day and across days, so
its size is bounded by the time span, not by the data), and instants of the same second are
handled by a window over that second's instants. Purchases are added up by instant, event time and channel
before the watermark is joined to them, so a bulk load is small there as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import ntz_micros, strip, to_double, to_timestamp_strict
from ..session import path_exists
from .source import table_stream

LATENESS_DAYS = 3
FILES_PER_BATCH = 1000


def event_rows(raw: DataFrame) -> DataFrame:
    """tid, arrival, event time, channel and parsed amount of rows with an arrival and a valid event time."""
    return raw.select(
        strip("Transaction_ID").alias("tid"), F.col("Ingested_At").alias("arrival"),
        to_timestamp_strict(strip("Transaction_Date")).alias("e"), strip("Store_Channel").alias("channel"),
        to_double(strip("Purchase_Amount")).alias("amt")).where(F.col("e").isNotNull() & F.col("arrival").isNotNull())


def event_time_before(rows: DataFrame, carried_max: dt.datetime | None) -> DataFrame:
    """For every arrival instant (a_us) ``prior_max``: the latest event time among rows (of ``rows`` or,
    through ``carried_max``, of earlier days) that arrived strictly before it."""
    spark = rows.sparkSession
    rows = rows.withColumn("second", F.date_trunc("second", "arrival")).withColumn("a_us", ntz_micros("arrival"))
    # One row per distinct arrival instant, combined map-side: rows loaded together with one
    # arrival stamp collapse to a single row before any shuffle or window.
    arrivals = rows.groupBy("second", "a_us").agg(F.max("e").alias("amx"))
    second_max = arrivals.groupBy("second").agg(F.max("amx").alias("mx")).withColumn("day", F.to_date("second"))
    # Prefix over days on the driver: one value per active day of this batch.
    day_max = sorted((r["day"], r["mx"]) for r in second_max.groupBy("day").agg(F.max("mx").alias("mx")).collect())
    carry, prefix = carried_max, []
    for day, mx in day_max:
        prefix.append((day, carry))
        carry = mx if carry is None or (mx is not None and mx > carry) else carry
    before_day = spark.createDataFrame(prefix, "day date, before_day timestamp_ntz")
    # At most 86,400 seconds per day and 1,000,000 arrival instants per second.
    w_seconds = Window.partitionBy("day").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = (second_max.join(F.broadcast(before_day), "day")
               .withColumn("before_second", F.greatest(F.col("before_day"), F.max("mx").over(w_seconds)))
               .select("second", "before_second"))
    w_instants = Window.partitionBy("second").orderBy("a_us").rowsBetween(Window.unboundedPreceding, -1)
    return (arrivals.join(seconds, "second")
            .withColumn("prior_max", F.greatest(F.col("before_second"), F.max("amx").over(w_instants)))
            .select("a_us", "prior_max"))


def judged_sums(rows: DataFrame, carried_max: dt.datetime | None = None, earlier_ids: DataFrame | None = None) -> DataFrame:
    """Per month of arrival, day and channel of event ``rows``: spend and purchases, how many rows were late or
    repeated, and the latest event time. ``carried_max`` and ``earlier_ids`` (tid) come from earlier months of arrival."""
    order = ("arrival", "e", "channel", "amt")
    firsts = rows.groupBy("tid").agg(F.min(F.struct(*order)).alias("r"), F.count(F.lit(1)).alias("n")).select("tid", "n", "r.*")
    repeated = F.lit(False)
    if earlier_ids is not None:
        known = earlier_ids.select(F.col("tid").alias("known_id")).distinct().withColumn("known", F.lit(True))
        firsts = firsts.join(known, firsts["tid"].eqNullSafe(known["known_id"]), "left")
        repeated = F.coalesce("known", F.lit(False))
    bought = firsts.groupBy("arrival", "e", "channel", repeated.alias("repeated")).agg(F.sum("amt").alias("spend"), F.count(F.lit(1)).alias("n"))
    late = F.coalesce(F.col("e") < F.col("prior_max") - F.make_dt_interval(F.lit(LATENESS_DAYS)), F.lit(False))
    kept = ~F.col("repeated") & ~late
    judged = bought.withColumn("a_us", ntz_micros("arrival")).join(event_time_before(rows, carried_max), "a_us").withColumn("late", late)
    sums = judged.groupBy(F.trunc("arrival", "month").alias("arrived"), F.to_date("e").alias("day"), "channel").agg(
        F.sum(F.when(kept, F.col("spend"))).alias("spend"), F.coalesce(F.sum(F.when(kept, F.col("n"))), F.lit(0)).alias("purchases"),
        F.coalesce(F.sum(F.when(~F.col("repeated") & F.col("late"), F.col("n"))), F.lit(0)).alias("late_rows"))
    # Every row counts for its month of arrival, also one that only repeats another.
    every = rows.groupBy(F.trunc("arrival", "month").alias("arrived"), F.to_date("e").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("rows"), F.max("e").alias("latest"))
    same = every["arrived"].eqNullSafe(sums["arrived"]) & every["day"].eqNullSafe(sums["day"]) & every["channel"].eqNullSafe(sums["channel"])
    return every.join(sums, same, "left").select(
        every["arrived"], every["day"], every["channel"], "spend", F.coalesce("purchases", F.lit(0)).alias("purchases"),
        F.coalesce("late_rows", F.lit(0)).alias("late_rows"), "rows", "latest")


class DailyChannelTable:
    """Event rows and judged sums by month of arrival, and the finished days, in folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, part: str) -> DataFrame | None:
        path = f"{self.root}/{part}"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def _replace(self, rows: DataFrame, part: str, *folders: str) -> None:
        """Write ``rows`` in place of what their folders held; others stay as they are."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(f"{self.root}/{part}")

    def store(self, raw_batch: DataFrame, batch_id: int) -> None:
        rows = event_rows(raw_batch).withColumns({"arrived": F.trunc("arrival", "month"), "batch": F.lit(batch_id)})
        self._replace(rows, "events", "arrived", "batch")

    def judge(self) -> None:
        """Judge the months of arrival with new rows and all after them."""
        events, sums = self._read("events"), self._read("sums")
        if events is None:
            return
        seen = {} if sums is None else dict(map(tuple, sums.groupBy("arrived").agg(F.sum("rows")).collect()))
        new = [month for month, n in events.groupBy("arrived").count().collect() if seen.get(month) != n]
        if not new:
            return
        since = F.col("arrived") >= F.lit(min(new))
        carried = None if sums is None else sums.where(~since).agg(F.max("latest")).first()[0]
        self._replace(judged_sums(events.where(since), carried, events.where(~since)), "sums", "arrived")
        # A day is finished when its rows would all be late. Months of days that changed are written again.
        latest = self._read("sums").agg(F.max("latest")).first()[0]
        changed = self._read("sums").where(since).select(F.trunc("day", "month").alias("month")).distinct()
        finished = self.totals().where(F.date_add("day", LATENESS_DAYS + 1) <= F.lit(latest.date()))
        self._replace(finished.withColumn("month", F.trunc("day", "month")).join(changed, "month", "left_semi"), "finished", "month")

    def totals(self) -> DataFrame:
        """Spend and purchases of every day and channel so far."""
        sums = self._read("sums")
        if sums is None:
            return self.spark.createDataFrame([], "day date, channel string, spend double, purchases bigint")
        return sums.where("purchases > 0").groupBy("day", "channel").agg(
            F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"), F.sum("purchases").cast("long").alias("purchases"))

    def late_rows(self) -> int:
        sums = self._read("sums")
        return 0 if sums is None else (sums.agg(F.sum("late_rows")).first()[0] or 0)


def run_daily_channel_stream(spark: SparkSession, source: str, schema: T.StructType, root: str,
                             checkpoint: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DailyChannelTable:
    """Store everything available at ``source``, judge it and return the table. Running it again with the same
    checkpoint continues where the previous run stopped."""
    table = DailyChannelTable(spark, root)
    stream = table_stream(spark, source, schema, max_files_per_trigger)
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, batch_id: table.store(df, batch_id))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    table.judge()
    return table
