"""Validation jobs over the raw tables: individual checks, the findings table, remediation
hints, column statistics and the per-table summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.validation import TableValidation, type_mismatches, union_all
from ..sources.tables import BANK, INGEST_TABLES, PROFILES, TRANSACTIONS, read_raw


def validations(spark: SparkSession, base: str, names=INGEST_TABLES) -> list[TableValidation]:
    return [TableValidation(n, read_raw(spark, base, n)) for n in names]


def _over(names, method, columns):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return union_all([getattr(v, method)().select(*columns) for v in validations(spark, base, names)])
    return job


missing_values_check = _over(INGEST_TABLES, "missing_values",
                             ["table", "column", "missing_count", "missing_pct"])
duplicate_rows_check = _over(INGEST_TABLES, "duplicate_rows", ["table", "duplicate_count", "sample"])
empty_columns_check = _over(INGEST_TABLES, "empty_columns", ["table", "column"])
invalid_dates_check = _over((TRANSACTIONS, PROFILES), "invalid_dates",
                            ["table", "column", "invalid_count", "samples"])
invalid_monetary_check = _over((TRANSACTIONS, PROFILES), "invalid_monetary",
                               ["table", "column", "negative_count", "non_numeric_count", "samples"])
duplicate_customer_ids_check = _over((TRANSACTIONS, PROFILES), "duplicate_customer_ids",
                                     ["table", "duplicate_count", "repeated_ids", "samples"])
invalid_categoricals_check = _over((TRANSACTIONS, PROFILES), "invalid_categoricals",
                                   ["table", "column", "invalid_count", "samples", "valid_values"])
validation_findings = _over(INGEST_TABLES, "findings",
                            ["table", "rule_order", "rule", "column", "count_1", "count_2", "pct"])
validation_fix_suggestions = _over(INGEST_TABLES, "fix_suggestions", ["table", "rule", "column", "fix"])
validation_column_stats = _over(INGEST_TABLES, "column_stats",
                                ["table", "column", "data_type", "missing_count", "missing_pct",
                                 "is_empty", "distinct_count"])
validation_table_summary = _over(INGEST_TABLES, "summary",
                                 ["table", "rows", "columns", "total_missing", "duplicate_rows",
                                  "issues", "is_clean"])


def column_type_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Raw columns stored in another type than expected, with the conversion that each needs."""
    rows = [(name, *row) for name in INGEST_TABLES for row in type_mismatches(read_raw(spark, base, name).schema)]
    return spark.createDataFrame(rows, "table string, column string, expected_kind string, actual_type string, fix string")


__all__ = ["missing_values_check", "duplicate_rows_check", "empty_columns_check",
           "invalid_dates_check", "invalid_monetary_check", "duplicate_customer_ids_check",
           "invalid_categoricals_check", "validation_findings", "validation_fix_suggestions",
           "validation_column_stats", "validation_table_summary", "column_type_mismatches", "BANK"]
