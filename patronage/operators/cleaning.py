"""Cleaning of the raw tables: strip text, drop repeated rows, coerce types, fill gaps.

Every step is a projection except the de-duplication (one shuffle of the rows' hashes, after which
only rows that share a hash are compared) and the median fill (exact medians from a few small
aggregation passes over the materialized, de-duplicated table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sqltext import WS, PLAIN_DECIMAL_SQL, clean_table_sql, strict_timestamp_sql, with_views
from ..functions.stats import column_profiles, exact_medians
from ..functions.text import ntz_micros, strip, to_double, to_timestamp_strict, yes_no_flag
from ..session import materialize
from ..sources.tables import BANK, PROFILES, RAW_SCHEMAS, TRANSACTION_FLAGS, TRANSACTIONS

TX_DATE_COLUMNS = ("Transaction_Date", "Customer_Since")
TX_NUMERIC_COLUMNS = ("Age", "Quantity", "Purchase_Amount", "Reward_Points_Earned",
                      "Reward_Points_Redeemed", "Reward_Points_Available", "Reward_Points_Expired",
                      "Website_Visits", "Session_Duration_Min")
TX_FLAG_COLUMNS = ("Coupon_Used",) + TRANSACTION_FLAGS

PROFILE_DATE_COLUMNS = ("Customer_Since",)
PROFILE_NUMERIC_COLUMNS = ("Age", "Total_Transactions_6M", "Total_Spend_6M", "Average_Order_Value",
                           "Reward_Utilization", "Reward_Expiry_Risk", "Purchase_Frequency",
                           "Days_Since_Last_Purchase")

BANK_TEXT_COLUMNS = ("Customer_ID", "Customer_Insight", "Business_Issue", "Recommended_Action",
                     "Expected_Impact", "Customer_Message")

# Rows are told apart by their hashes unless more hashes than this repeat, as every task holds those that do.
MOST_REPEATED = 4_000_000

# A column is median-filled when at least this share of its values is present.
MIN_FILL_COVERAGE = 0.5


def strip_text_columns(df: DataFrame) -> DataFrame:
    """Strip white space from both ends of every string column."""
    return df.select(*[strip(f.name).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row; rows equal in every column, and no others, share it."""
    return F.sha2(F.to_json(F.struct(*df.columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}), 256)


def without_repeats(df: DataFrame) -> DataFrame:
    """Each different row of ``df`` once.

    Most rows have a hash that no other row has, so they have no equal and stay where they are. Only the others are
    shuffled and compared in full. ``df`` is read three times, so it should be a stored table or a projection of one."""
    plain = [f.name for f in df.schema.fields if isinstance(f.dataType, T.AtomicType)]
    if not plain:
        return df.dropDuplicates()
    hashed = df.withColumn("__hash", F.xxhash64(*plain))
    repeated = materialize(hashed.groupBy("__hash").count().where(F.col("count") > 1).select("__hash"), "repeated-hashes")
    found = repeated.count()
    if not found:
        return df
    if found > MOST_REPEATED:
        return df.dropDuplicates()
    single = hashed.join(F.broadcast(repeated), "__hash", "left_anti").select(*df.columns)
    return single.unionByName(hashed.join(F.broadcast(repeated), "__hash", "left_semi").select(*df.columns).dropDuplicates())


def coerce(df: DataFrame, dates=(), numerics=(), flags=()) -> DataFrame:
    """Parse date, numeric and Yes/No columns in place; other columns pass through."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in df.schema.fields:
        name = f.name
        if name in dates:
            cols.append(to_timestamp_strict(name).alias(name))
        elif name in numerics:
            cols.append(to_double(name, types[name]).alias(name))
        elif name in flags:
            cols.append(yes_no_flag(name).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def parse_transactions(raw: DataFrame) -> DataFrame:
    """Steps 1-5 of transaction cleaning: strip, de-duplicate, parse dates, numbers, flags."""
    return coerce(without_repeats(strip_text_columns(raw)), TX_DATE_COLUMNS, TX_NUMERIC_COLUMNS,
                  TX_FLAG_COLUMNS)


def parse_profiles(raw: DataFrame) -> DataFrame:
    """Steps 1-4 of profile cleaning: strip, de-duplicate, parse the date and the numbers."""
    return coerce(without_repeats(strip_text_columns(raw)), PROFILE_DATE_COLUMNS,
                  PROFILE_NUMERIC_COLUMNS)


def median_fill_plan(parsed: DataFrame, columns) -> list[dict]:
    """Per column: null count, non-null share, whether it is filled, and its exact median."""
    columns = [c for c in columns if c in parsed.columns]
    profiles = column_profiles(parsed, columns)
    medians = exact_medians(parsed, columns, profiles)
    plan = []
    for c in columns:
        rows, count = profiles[c]["rows"], profiles[c]["count"] or 0
        share = (count / rows) if rows else 0.0
        plan.append({"column": c, "null_count": rows - count, "non_null_share": share,
                     "filled": share >= MIN_FILL_COVERAGE, "median": medians[c]})
    return plan


def fill_with_medians(parsed: DataFrame, plan: list[dict]) -> DataFrame:
    values = {p["column"]: p["median"] for p in plan if p["filled"] and p["median"] is not None}
    return parsed.na.fill(values) if values else parsed


def clean_transactions(raw: DataFrame, fill: bool = True) -> DataFrame:
    """Cleaned transactions; with ``fill`` numeric gaps get the column's exact median."""
    parsed = parse_transactions(raw)
    if not fill:
        return parsed
    parsed = materialize(parsed, "clean_transactions")
    return fill_with_medians(parsed, median_fill_plan(parsed, TX_NUMERIC_COLUMNS))


def clean_profiles(raw: DataFrame, fill: bool = True) -> DataFrame:
    """Cleaned profile versions; all versions of a customer stay."""
    parsed = parse_profiles(raw)
    if not fill:
        return parsed
    parsed = materialize(parsed, "clean_profiles")
    return fill_with_medians(parsed, median_fill_plan(parsed, PROFILE_NUMERIC_COLUMNS))


def clean_recommendation_bank(raw: DataFrame) -> DataFrame:
    """Strip the text columns, keep the first (smallest Sheet_Row) of rows with equal text,
    then turn null text into empty strings. Text columns absent from the input stay absent, and
    other columns pass through with the row that is kept."""
    text = [c for c in BANK_TEXT_COLUMNS if c in raw.columns]
    others = [c for c in raw.columns if c not in text and c != "Sheet_Row"]
    stripped = raw.select("Sheet_Row", *[strip(c).alias(c) for c in text], *others)
    kept = stripped.groupBy(*text).agg(F.min("Sheet_Row").alias("Sheet_Row"), *[
        F.min_by(F.struct(c), F.struct("Sheet_Row"))[c].alias(c) for c in others])
    return kept.select("Sheet_Row", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in text], *others)


def latest_versions(df: DataFrame, key: str = "Customer_ID", version: str = "Updated_At",
                    tie_breakers=("Membership_Tier", "Churn_Risk", "Customer_Health")) -> DataFrame:
    """One row per key: the greatest version; ties go to the smallest tie-breaker values
    (nulls last), then to the smallest remaining columns, so any input order gives the same
    row.

    Written as the minimum of one sort-key struct per row rather than a per-key window: the
    minimum is combined map-side before the shuffle, so a key with very many versions is
    reduced in parallel instead of being sorted in one task.
    """
    rest = [c for c in df.columns if c not in (key, version, *tie_breakers)]

    def asc_nulls_last(c):
        return [F.col(c).isNull(), F.col(c)]

    newest_first = [F.col(version).isNull(), -ntz_micros(version)]
    order = newest_first + [x for c in (*tie_breakers, *rest) for x in asc_nulls_last(c)]
    payload = [c for c in df.columns if c != key]
    ranked = F.struct(*[x.alias(f"__o{i}") for i, x in enumerate(order)],
                      F.struct(*payload).alias("__row"))
    return (df.groupBy(key).agg(F.min(ranked).alias("__best"))
            .select(key, *[F.col("__best.__row")[c].alias(c) for c in payload])
            .select(*df.columns))


def merge_current_profiles(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert profile versions into a current-profile table by Customer_ID.

    The result depends only on the set of versions seen, so re-applying a batch or applying
    batches in any order gives the same table, and an older version never replaces a newer.
    """
    rows = updates if current is None else current.unionByName(updates)
    return latest_versions(rows)


QUARANTINE_REASONS = ("missing_customer", "bad_date", "bad_amount", "negative_amount")


def quarantine_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check of a raw transaction, null when it passes."""
    cid = strip("Customer_ID")
    date = to_timestamp_strict(strip("Transaction_Date"))
    amount = to_double(strip("Purchase_Amount"))
    reason = (F.when(cid.isNull() | (cid == ""), F.lit("missing_customer"))
              .when(date.isNull(), F.lit("bad_date"))
              .when(amount.isNull(), F.lit("bad_amount"))
              .when(amount < 0, F.lit("negative_amount")))
    return df.withColumn("reason", reason)


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable raw rows unchanged, quarantined rows with Transaction_ID, Ingested_At, reason)."""
    tagged = quarantine_reason(raw)
    usable = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select("Transaction_ID", "Ingested_At", "reason")
    return usable, bad


def _raw_kinds(table: str) -> list[tuple[str, str]]:
    return [(f.name, "text" if isinstance(f.dataType, T.StringType) else "other")
            for f in RAW_SCHEMAS[table].fields]


# Reference SQL (DuckDB, raw tables as views) of the cleaned transactions and profiles.
CLEAN_TRANSACTIONS_SQL = clean_table_sql(TRANSACTIONS, _raw_kinds(TRANSACTIONS), TX_DATE_COLUMNS,
                                         TX_NUMERIC_COLUMNS, TX_FLAG_COLUMNS)
PARSED_TRANSACTIONS_SQL = clean_table_sql(TRANSACTIONS, _raw_kinds(TRANSACTIONS), TX_DATE_COLUMNS,
                                          TX_NUMERIC_COLUMNS, TX_FLAG_COLUMNS, fill=False)
CLEAN_PROFILES_SQL = clean_table_sql(PROFILES, _raw_kinds(PROFILES), PROFILE_DATE_COLUMNS,
                                     PROFILE_NUMERIC_COLUMNS, ())
PARSED_PROFILES_SQL = clean_table_sql(PROFILES, _raw_kinds(PROFILES), PROFILE_DATE_COLUMNS,
                                      PROFILE_NUMERIC_COLUMNS, (), fill=False)


def _median_fill_sql(table: str, view: str, columns) -> str:
    return "\nUNION ALL".join(f"""
SELECT '{table}' AS "table", '{c}' AS "column", count(*) - count({c}) AS null_count,
  CASE WHEN count(*) > 0 THEN count({c}) / count(*) ELSE 0 END AS non_null_share,
  count(*) > 0 AND count({c}) >= {MIN_FILL_COVERAGE} * count(*) AS filled, median({c}) AS median
FROM {view}""" for c in columns)


# Reference SQL (DuckDB) of the fill value of every numeric column of both cleaned tables.
MEDIAN_FILL_VALUES_SQL = with_views(
    _median_fill_sql(TRANSACTIONS, "parsed_transactions", TX_NUMERIC_COLUMNS) + "\nUNION ALL"
    + _median_fill_sql(PROFILES, "parsed_profiles", PROFILE_NUMERIC_COLUMNS),
    {"parsed_transactions": PARSED_TRANSACTIONS_SQL, "parsed_profiles": PARSED_PROFILES_SQL})

# Reference SQL (DuckDB) of the quarantined raw transactions with their first failed check.
QUARANTINE_SQL = f"""
WITH t AS (
  SELECT Transaction_ID, Ingested_At, trim(Customer_ID, {WS}) AS cid,
    trim(Transaction_Date, {WS}) AS d, trim(Purchase_Amount, {WS}) AS a
  FROM {TRANSACTIONS}
),
r AS (
  SELECT Transaction_ID, Ingested_At,
    CASE WHEN cid IS NULL OR cid = '' THEN 'missing_customer'
         WHEN {strict_timestamp_sql("d")} IS NULL THEN 'bad_date'
         WHEN a IS NULL OR NOT regexp_matches(a, {PLAIN_DECIMAL_SQL}) THEN 'bad_amount'
         WHEN TRY_CAST(a AS DOUBLE) < 0 THEN 'negative_amount' END AS reason
  FROM t
)
SELECT Transaction_ID, Ingested_At, reason FROM r WHERE reason IS NOT NULL
"""


# Reference SQL (DuckDB) of the current-profile table over a view ``clean_profiles``.
CURRENT_PROFILES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY Updated_At DESC,
    Membership_Tier ASC NULLS LAST, Churn_Risk ASC NULLS LAST, Customer_Health ASC NULLS LAST,
    Customer_Since ASC NULLS LAST, Age ASC NULLS LAST, Gender ASC NULLS LAST, City ASC NULLS LAST,
    Occupation ASC NULLS LAST, Income_Level ASC NULLS LAST, Total_Transactions_6M ASC NULLS LAST,
    Total_Spend_6M ASC NULLS LAST, Average_Order_Value ASC NULLS LAST, Preferred_Brand ASC NULLS LAST,
    Reward_Utilization ASC NULLS LAST, Reward_Expiry_Risk ASC NULLS LAST,
    Purchase_Frequency ASC NULLS LAST, Loyalty_Engagement ASC NULLS LAST,
    Days_Since_Last_Purchase ASC NULLS LAST, Upgrade_Readiness ASC NULLS LAST) AS rn
  FROM clean_profiles) WHERE rn = 1
"""


def _bank_sql() -> str:
    stripped = ", ".join(f"trim({c}, {WS}) AS {c}" for c in BANK_TEXT_COLUMNS)
    text = ", ".join(BANK_TEXT_COLUMNS)
    emptied = ", ".join(f"coalesce({c}, '') AS {c}" for c in BANK_TEXT_COLUMNS)
    return f"""
WITH s AS (SELECT Sheet_Row, {stripped} FROM {BANK}),
k AS (SELECT min(Sheet_Row) AS Sheet_Row, {text} FROM s GROUP BY {text})
SELECT Sheet_Row, {emptied} FROM k"""


# Reference SQL (DuckDB) of the cleaned message bank.
CLEAN_BANK_SQL = _bank_sql()
