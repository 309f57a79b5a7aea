"""Message texts: parsing generated replies into five fields with per-field template
fallbacks, and finding the customers whose messages still have to be generated.

A reply counts only when its whole text
is one JSON object. The latest reply per customer is chosen with ``max_by``, a partially
aggregated reduction, so a customer with very many replies stays cheap.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("customer_insight", "business_justification", "customer_message", "retention_strategy",
          "upsell_opportunity")
UNAVAILABLE = "unavailable"


def latest_replies(responses: DataFrame) -> DataFrame:
    """One reply per customer: greatest Received_At, then greatest Response_ID."""
    latest = responses.groupBy("Customer_ID").agg(F.max_by(
        F.struct("Response_ID", "Response_Text"), F.struct("Received_At", "Response_ID")).alias("r"))
    return latest.select("Customer_ID", "r.Response_ID", "r.Response_Text")


def _field(v: Column, key: str) -> Column:
    sub = F.try_variant_get(v, f"$.{key}", "variant")
    kind = F.schema_of_variant(sub)
    text = F.btrim(F.try_variant_get(sub, "$", "string"), F.lit(" \t\r\n"))
    as_json = F.to_json(sub)
    falsy = as_json.isin("false", "0", "0.0", "[]", "{}", "null", '""')
    return (F.when(sub.isNull(), F.lit(None))
            .when(kind == "STRING", F.when(text != "", text))
            .when(falsy, F.lit(None).cast("string"))
            .otherwise(as_json))


def _one_object(text: str | None) -> str | None:
    def refuse(constant: str) -> None:
        raise ValueError(constant)

    repeated: list[bool] = []

    def once(pairs: list[tuple[str, object]]) -> dict[str, object]:
        found = dict(pairs)
        repeated.append(len(found) < len(pairs))
        return found

    try:
        value = json.loads(text or "", object_pairs_hook=once, parse_constant=refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    return json.dumps(value, ensure_ascii=False) if any(repeated) else text


def _json_object(text: Column) -> Column:
    """The text if it is, as a whole, one valid JSON object, else null. Of a repeated key the last
    value stays. Spark's own parsers stop after the first value and would accept text behind it."""
    return F.arrow_udf(lambda column: pa.array([_one_object(x) for x in column.to_pylist()], pa.string()),
                       "string", F.ArrowUDFType.SCALAR)(text)


def parse_replies(replies: DataFrame) -> DataFrame:
    """parsed_ok and the five fields of each reply (null where unusable)."""
    whole = _json_object(F.col("Response_Text"))
    ok = whole.isNotNull()
    v = F.try_parse_json(whole)
    df = replies.select("Customer_ID", "Response_ID", F.coalesce(ok, F.lit(False)).alias("parsed_ok"),
                        F.when(ok, v).alias("v"))
    return df.select("Customer_ID", "Response_ID", "parsed_ok", *[_field(F.col("v"), k).alias(k) for k in FIELDS])


def templates(names: Column, persona: Column, cluster: Column) -> dict[str, Column]:
    """Deterministic message texts used when no usable reply exists."""
    n = F.when(F.size(names) > 0, F.array_join(names, ", ")).otherwise(F.lit(UNAVAILABLE))
    return {
        "customer_insight": F.concat(F.lit("Customer profile indicates "), persona,
                                     F.lit(" behavior in cluster "), cluster, F.lit(".")),
        "business_justification": F.concat(F.lit("These recommendations were selected because the structured "
                                                 "profile supports the following rewards: "), n, F.lit(".")),
        "customer_message": F.concat(F.lit("We have selected rewards tailored to your profile, including "),
                                     n, F.lit(".")),
        "retention_strategy": F.lit("Maintain engagement with timely, relevant offers aligned to the "
                                    "customer profile."),
        "upsell_opportunity": F.lit("Use the recommended rewards to deepen engagement and encourage "
                                    "continued spending."),
    }


def personalized(customers: DataFrame, parsed: DataFrame, persona: Column | None = None,
                 cluster: Column | None = None) -> DataFrame:
    """Five texts per customer: the parsed reply field where non-null, else its template.
    ``customers`` carries Customer_ID and top_rewards."""
    p = persona if persona is not None else F.lit(UNAVAILABLE)
    c = cluster if cluster is not None else F.lit(UNAVAILABLE)
    joined = customers.join(parsed.drop("Response_ID", "parsed_ok"), "Customer_ID", "left")
    tmpl = templates(F.col("top_rewards"), p, c)
    return joined.select("Customer_ID", *[F.coalesce(F.col(k), tmpl[k]).alias(k) for k in FIELDS])


def pending(customers: DataFrame, parsed: DataFrame) -> DataFrame:
    """Customers without a usable reply: no_reply or unusable_reply."""
    status = parsed.select("Customer_ID", "parsed_ok")
    joined = customers.select("Customer_ID").join(status, "Customer_ID", "left")
    return (joined.where(~F.coalesce(F.col("parsed_ok"), F.lit(False)))
            .select("Customer_ID", F.when(F.col("parsed_ok").isNull(), "no_reply")
                    .otherwise("unusable_reply").alias("reason")))


#: What a message is written from. Texts are used again only for customers whose payload is the same in all of it.
PAYLOAD = ("Customer_ID", "top_rewards", "scores", "favorite_category", "Membership_Tier")


def payload_key(df: DataFrame, columns=PAYLOAD) -> Column:
    """Stable cache key of a message payload: SHA-256 of its JSON with sorted keys."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in sorted(columns)])), 256)


def rendered(payloads: DataFrame, replies: DataFrame | None = None) -> DataFrame:
    """``payloads`` with the five texts: each field of the customer's parsed reply, or else its template.
    source is reply where any field comes from one, response_id names it."""
    texts = templates(F.col("top_rewards"), F.lit(UNAVAILABLE), F.lit(UNAVAILABLE))
    if replies is None:
        return payloads.withColumns({**texts, "response_id": F.lit(None).cast("string"), "source": F.lit("rendered")})
    own = replies.where("parsed_ok").select("Customer_ID", F.col("Response_ID").alias("response_id"), *[F.col(c).alias(f"reply_{c}") for c in FIELDS])
    found = F.coalesce(*[F.col(f"reply_{c}") for c in FIELDS]).isNotNull()
    return payloads.join(own, "Customer_ID", "left").select(
        *payloads.columns, *[F.coalesce(f"reply_{c}", texts[c]).alias(c) for c in FIELDS], F.when(found, F.col("response_id")).alias("response_id"),
        F.when(found, "reply").otherwise("rendered").alias("source"))


def with_stored_texts(payloads: DataFrame, store: DataFrame | None, replies: DataFrame | None = None) -> DataFrame:
    """The five texts of every payload: those of ``store`` (payload_key, response_id, texts) where it has the
    same payload (source cache), otherwise new ones.

    A reply answers the payload it was first used for: once its texts are stored, it is not used for another."""
    keyed = payloads.withColumn("payload_key", payload_key(payloads))
    if store is None:
        return rendered(keyed, replies)
    texts = store.dropDuplicates(["payload_key"])
    if replies is not None:
        replies = replies.join(store.select(F.col("response_id").alias("Response_ID")), "Response_ID", "left_anti")
    return keyed.join(texts, "payload_key").withColumn("source", F.lit("cache")).unionByName(
        rendered(keyed.join(texts, "payload_key", "left_anti"), replies))
