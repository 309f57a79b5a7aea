"""Raw input tables of the loyalty workload and their declared schemas.

Tables are stored one per folder or file under a base path (``{base}/{name}.parquet`` or
``{base}/{name}``). Loading never coerces values; cleaning does that. A loader fails when a
required table or column is missing and passes extra columns through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import hadoop_path, path_exists

TRANSACTIONS = "card_transactions"
PROFILES = "loyalty_profiles"
BANK = "recommendation_bank"
CATALOG = "reward_catalog"
APPLICANTS = "new_applicants"
RESPONSES = "message_responses"

# The three tables of the ingest job, in report order.
INGEST_TABLES = (TRANSACTIONS, PROFILES, BANK)

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRANSACTION_FLAGS = ("Product_Viewed", "Wishlist_Added", "Cart_Abandoned", "Email_Clicked",
                     "Push_Notification_Clicked", "App_Opened")

RAW_SCHEMAS: dict[str, T.StructType] = {
    TRANSACTIONS: _schema(
        ("Customer_ID", S), ("Transaction_ID", S), ("Transaction_Date", S), ("Membership_Tier", S),
        ("Customer_Since", S), ("Age", L), ("Gender", S), ("City", S), ("Occupation", S),
        ("Income_Level", S), ("Store_Channel", S), ("Brand", S), ("Product_Category", S),
        ("Product_Name", S), ("Quantity", L), ("Purchase_Amount", S), ("Coupon_Used", S),
        ("Reward_Points_Earned", L), ("Reward_Points_Redeemed", L), ("Reward_Points_Available", L),
        ("Reward_Points_Expired", L), ("Reward_Source", S),
        *[(f, S) for f in TRANSACTION_FLAGS],
        ("Website_Visits", L), ("Session_Duration_Min", L), ("Ingested_At", TS)),
    PROFILES: _schema(
        ("Customer_ID", S), ("Membership_Tier", S), ("Customer_Since", S), ("Age", L), ("Gender", S),
        ("City", S), ("Occupation", S), ("Income_Level", S), ("Total_Transactions_6M", L),
        ("Total_Spend_6M", D), ("Average_Order_Value", D), ("Preferred_Brand", S),
        ("Reward_Utilization", D), ("Reward_Expiry_Risk", D), ("Purchase_Frequency", D),
        ("Loyalty_Engagement", S), ("Days_Since_Last_Purchase", L), ("Upgrade_Readiness", S),
        ("Customer_Health", S), ("Churn_Risk", S), ("Updated_At", TS)),
    BANK: _schema(
        ("Sheet_Row", L), ("Customer_ID", S), ("Customer_Insight", S), ("Business_Issue", S),
        ("Recommended_Action", S), ("Expected_Impact", S), ("Customer_Message", S)),
    CATALOG: _schema(
        ("reward_id", S), ("reward_name", S), ("category", S), ("description", S),
        ("eligibility_tags", T.ArrayType(S)), ("business_priority", T.IntegerType()),
        ("cost_score", T.IntegerType()), ("expected_roi", D)),
    APPLICANTS: _schema(
        ("Customer_ID", S), ("Membership_Tier", S), ("Customer_Since", S), ("Age", L), ("Gender", S),
        ("City", S), ("Occupation", S), ("Income_Level", S), ("Total_Transactions_6M", L),
        ("Total_Spend_6M", D), ("Average_Order_Value", D), ("Preferred_Brand", S),
        ("Reward_Utilization", D), ("Purchase_Frequency", D), ("Loyalty_Engagement", S),
        ("Days_Since_Last_Purchase", L), ("Transaction_Date", S), ("Purchase_Amount", D),
        ("Submitted_At", TS)),
    RESPONSES: _schema(
        ("Response_ID", S), ("Customer_ID", S), ("Received_At", TS), ("Model_Name", S),
        ("Response_Text", S)),
}

# Columns a table must carry for the jobs to run (the bank's text columns are optional:
# a missing search column is skipped by the message lookup).
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    name: tuple(f.name for f in schema.fields) for name, schema in RAW_SCHEMAS.items()
}
REQUIRED_COLUMNS[BANK] = ("Sheet_Row", "Customer_ID", "Customer_Message")


class MissingInputError(ValueError):
    """A required table or column is absent."""


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """Path of table ``name`` under ``base``: ``name.parquet`` when present, else ``name``."""
    candidate = f"{base.rstrip('/')}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else candidate.removesuffix(".parquet")


def table_exists(spark: SparkSession, base: str, name: str) -> bool:
    return path_exists(spark, table_path(spark, base, name))


#: Stored types that are read as a wider declared one.
WIDER = {L: (T.ByteType(), T.ShortType(), T.IntegerType()), D: (T.FloatType(),)}


def declared_schema(name: str, stored: T.StructType) -> T.StructType:
    """The schema to read a stored table with: declared types where the stored ones fit them, and all else as it is
    stored. Extra columns stay; columns of another type are left to validation, which reports them."""
    declared = {f.name: f.dataType for f in RAW_SCHEMAS.get(name, T.StructType()).fields}
    return T.StructType([T.StructField(f.name, declared[f.name] if f.dataType in WIDER.get(declared.get(f.name), ()) else f.dataType, True)
                         for f in stored.fields])


def missing_columns(name: str, df: DataFrame) -> list[str]:
    return [c for c in REQUIRED_COLUMNS.get(name, ()) if c not in df.columns]


def _read_stored(spark: SparkSession, base: str, name: str) -> DataFrame:
    path = table_path(spark, base, name)
    stored = spark.read.parquet(path)
    schema = declared_schema(name, stored.schema)
    return stored if schema == stored.schema else spark.read.schema(schema).parquet(path)


def read_raw(spark: SparkSession, base: str, name: str, check: bool = True) -> DataFrame:
    """Load one raw table by its declared schema (no coercion); optionally fail on missing columns."""
    if not table_exists(spark, base, name):
        raise MissingInputError(f"missing required table(s): {name}")
    df = _read_stored(spark, base, name)
    if check:
        require_columns({name: df})
    return df


def require_columns(tables: dict[str, DataFrame]) -> None:
    """Fail if any table lacks a required column, naming every one of every table."""
    lacking = {name: missing for name, df in tables.items() if (missing := missing_columns(name, df))}
    if lacking:
        raise MissingInputError("; ".join(f"table {name} lacks required column(s): {', '.join(c)}" for name, c in lacking.items()))


def load_tables(spark: SparkSession, base: str, names=INGEST_TABLES) -> dict[str, DataFrame]:
    """Load a named set of raw tables; fails naming every absent table, then every absent column of all of them."""
    absent = [n for n in names if not table_exists(spark, base, n)]
    if absent:
        raise MissingInputError(f"missing required table(s): {', '.join(absent)}")
    tables = {n: read_raw(spark, base, n, check=False) for n in names}
    require_columns(tables)
    return tables


def discover_tables(spark: SparkSession, base: str) -> list[str]:
    """Names of all tables stored under a base folder."""
    path, files = hadoop_path(spark, base)
    return sorted(x.getPath().getName().removesuffix(".parquet") for x in files.listStatus(path))
