"""Message jobs: reply parsing, personalized texts, pending requests and the batch job."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import messages as ms
from ..session import output_folder, path_exists, scratch_path
from ..sources.sinks import write_table
from ..sources.tables import PROFILES, RESPONSES, TRANSACTIONS, read_raw
from . import customer_tables as ct
from . import recommendations as rec

CHANGED_SINCE = dt.date(2026, 6, 25)


def message_response_parse(spark: SparkSession, base: str) -> DataFrame:
    """Latest reply per customer parsed into five fields, with parsed_ok."""
    return ms.parse_replies(ms.latest_replies(read_raw(spark, base, RESPONSES)))


def personalized_messages(spark: SparkSession, base: str, output: str | None = None, save: bool = True) -> DataFrame:
    """Five message texts per customer: parsed reply fields, template fallbacks otherwise;
    written as the message table when saving is on."""
    output = output_folder(spark, output, save, "personalized-messages")
    top = rec.top3_rewards(spark, base)
    out = ms.personalized(top, message_response_parse(spark, base))
    if output:
        write_table(out, os.path.join(output, "personalized_messages"))
    return out


def pending_message_requests(spark: SparkSession, base: str) -> DataFrame:
    """Customers still needing a generated message, and why."""
    return ms.pending(rec.top3_rewards(spark, base), message_response_parse(spark, base))


def write_messages(spark: SparkSession, payloads: DataFrame, store: str, output: str, replies: DataFrame | None = None) -> DataFrame:
    """Write the message table of ``payloads`` to ``output``, taking texts from ``store`` and adding new ones to it."""
    known = spark.read.parquet(store) if path_exists(spark, store) else None
    written = spark.read.parquet(write_table(ms.with_stored_texts(payloads, known, replies), output))
    # Texts are stored after the messages, so a run that stops between the two makes them once more.
    written.where("source != 'cache'").select("payload_key", "response_id", *ms.FIELDS).write.mode("append").parquet(store)
    return written


def message_generation_batch(spark: SparkSession, base: str, output: str | None = None, store: str | None = None) -> DataFrame:
    """Whole message job: stored texts for payloads that are known at ``store`` (a new one if not given); for the
    others the customer's parsed reply, with templates for what it lacks. Asking the text generator is left to the
    caller: ``pending_message_requests`` lists whom to ask for."""
    output = output or scratch_path(spark, "message-batch")
    payloads = rec._top3(spark, base).select(*ms.PAYLOAD)
    return write_messages(spark, payloads, store or scratch_path(spark, "message-texts"), os.path.join(output, "message_results"),
                          message_response_parse(spark, base)).select("Customer_ID", "payload_key", *ms.FIELDS, "source")


def message_cache_reuse(spark: SparkSession, base: str, since: dt.date = CHANGED_SINCE, store: str | None = None,
                        output: str | None = None) -> DataFrame:
    """The message table after customer data changed: made once from what had arrived before ``since`` and once from
    everything. Only customers whose payload differs get new texts (source rendered)."""
    store, output = store or scratch_path(spark, "message-texts"), output or scratch_path(spark, "messages")
    transactions, profiles = read_raw(spark, base, TRANSACTIONS), read_raw(spark, base, PROFILES)
    start = F.lit(f"{since} 00:00:00").cast("timestamp_ntz")
    earlier = ct.features_of(transactions.where(F.col("Ingested_At") < start), profiles.where(F.col("Updated_At") < start))
    write_messages(spark, rec._top3(spark, base, earlier).select(*ms.PAYLOAD), store, os.path.join(output, "before"))
    now = write_messages(spark, rec._top3(spark, base).select(*ms.PAYLOAD), store, os.path.join(output, "now"))
    return now.select("Customer_ID", "source", *ms.FIELDS)
