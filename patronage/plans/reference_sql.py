"""DuckDB reference SQL of the queries whose results SQL can state, composed from the SQL
kept beside each operator. Raw tables are expected as views under their own names."""

from __future__ import annotations

from ..functions.sqltext import with_views
from ..operators import aggregates as agg
from ..operators import features as fe
from ..operators import validation as va
from ..sources.tables import BANK, INGEST_TABLES, PROFILES, RAW_SCHEMAS, TRANSACTIONS
from ..operators import reports as rp
from ..operators.affinity import BRAND_AFFINITY_SQL
from ..operators.backtest import DORMANCY_BACKTEST_SQL
from ..operators.cleaning import (CLEAN_PROFILES_SQL, CLEAN_TRANSACTIONS_SQL, CURRENT_PROFILES_SQL,
                                  CLEAN_BANK_SQL, MEDIAN_FILL_VALUES_SQL, PARSED_PROFILES_SQL,
                                  PARSED_TRANSACTIONS_SQL, QUARANTINE_SQL)
from ..operators.reconciliation import PROFILE_TOTALS_SQL
from ..operators.rewards import REWARDS_PER_CATEGORY_SQL
from ..streaming.monthly_store import MONTHLY_HISTORY_SQL
from .reports import SPEND_BINS, STATUS_COLUMNS


def _aggregates(columns=None) -> str:
    body = with_views(agg.TRANSACTION_AGGREGATES_SQL, {"clean_transactions": CLEAN_TRANSACTIONS_SQL})
    if columns is None:
        return body
    return with_views(f"SELECT Customer_ID, {', '.join(columns)} FROM aggregates",
                      {"aggregates": body})


def _current_profiles() -> str:
    return with_views(CURRENT_PROFILES_SQL, {"clean_profiles": CLEAN_PROFILES_SQL})


def _features(columns=None) -> str:
    body = with_views(fe.CUSTOMER_FEATURES_SQL, {"current_profiles": _current_profiles(),
                                                 "aggregates": _aggregates()})
    if columns is None:
        return body
    return with_views(f"SELECT Customer_ID, {', '.join(columns)} FROM features", {"features": body})


def _on_current_profiles(sql: str) -> str:
    return with_views(sql, {"current_profiles": _current_profiles()})


def _text_columns(table: str) -> set[str]:
    return {c for c, t in _types(table).items() if t == "string"}


def _union(parts) -> str:
    return "\nUNION ALL\n".join(f"SELECT * FROM ({p})" for p in parts)


def _types(table: str) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in RAW_SCHEMAS[table].fields}


def _validation_parts() -> dict[str, str]:
    checks = (TRANSACTIONS, PROFILES)
    return {
        "missing": _union([va.missing_values_sql(t) for t in INGEST_TABLES]),
        "duplicates": _union([va.duplicate_count_sql(t, va.TABLE_RULES[t].compare_exclude)
                              for t in INGEST_TABLES]),
        "empty": _union([f'SELECT "table", "column" FROM ({va.column_stats_sql(t, _types(t))}) '
                         f'WHERE is_empty' for t in INGEST_TABLES]),
        "dates": _union([va.invalid_dates_sql(t, va.TABLE_RULES[t].date_columns) for t in checks]),
        "money": _union([va.invalid_monetary_sql(t, va.TABLE_RULES[t].money_columns, _text_columns(t))
                         for t in checks]),
        "ids": _union([va.duplicate_customer_ids_sql(TRANSACTIONS), va.duplicate_customer_ids_sql(PROFILES)]),
        "categoricals": _union([va.invalid_categoricals_sql(TRANSACTIONS, va.TRANSACTION_VOCABULARIES),
                                va.invalid_categoricals_sql(PROFILES, va.PROFILE_VOCABULARIES)]),
    }


def reference_sql() -> dict[str, str]:
    parts = _validation_parts()
    findings = va.findings_sql(**parts)
    return {
        "validation_findings": findings,
        "validation_table_summary": va.table_summary_sql(INGEST_TABLES, parts["missing"], parts["duplicates"],
                                                         findings),
        "missing_values_check": _union([va.missing_values_sql(t) for t in INGEST_TABLES]),
        "validation_column_stats": _union([va.column_stats_sql(t, _types(t)) for t in INGEST_TABLES]),
        "empty_columns_check": _union([f'SELECT "table", "column" FROM ({va.column_stats_sql(t, _types(t))}) '
                                       f'WHERE is_empty' for t in INGEST_TABLES]),
        "invalid_categoricals_check": _union([
            va.invalid_categoricals_sql(TRANSACTIONS, va.TRANSACTION_VOCABULARIES),
            va.invalid_categoricals_sql(PROFILES, va.PROFILE_VOCABULARIES)]),
        "invalid_dates_check": _union([va.invalid_dates_sql(t, va.TABLE_RULES[t].date_columns)
                                       for t in (TRANSACTIONS, PROFILES)]),
        "invalid_monetary_check": _union([va.invalid_monetary_sql(t, va.TABLE_RULES[t].money_columns,
                                                                  _text_columns(t))
                                          for t in (TRANSACTIONS, PROFILES)]),
        "duplicate_customer_ids_check": _union([va.duplicate_customer_ids_sql(TRANSACTIONS),
                                                va.duplicate_customer_ids_sql(PROFILES)]),
        "current_profiles_merge": _current_profiles(),
        "quarantine_bad_transactions": QUARANTINE_SQL,
        "median_fill_values": MEDIAN_FILL_VALUES_SQL,
        "tier_counts": _on_current_profiles(rp.TIER_COUNTS_SQL),
        "profile_status_counts": _on_current_profiles(rp.label_shares_sql(STATUS_COLUMNS)),
        "rewards_per_category": REWARDS_PER_CATEGORY_SQL,
        "clean_recommendation_bank": CLEAN_BANK_SQL,
        "spend_histogram": with_views(
            rp.equal_width_histogram_sql("current_profiles", "Total_Spend_6M", SPEND_BINS),
            {"current_profiles": with_views(CURRENT_PROFILES_SQL, {"clean_profiles": PARSED_PROFILES_SQL})}),
        "rfm_features": _features(fe.RFM_FEATURES),
        "reward_features": _features(fe.REWARD_FEATURES),
        "engagement_features": _features(fe.ENGAGEMENT_FEATURES),
        "shopping_features": _features(fe.SHOPPING_FEATURES),
        "value_features": _features(fe.VALUE_FEATURES),
        "status_scores": _features(fe.STATUS_FEATURES),
        "derived_flags": _features(fe.FLAG_FEATURES),
        "clean_transactions": CLEAN_TRANSACTIONS_SQL,
        "clean_profiles": CLEAN_PROFILES_SQL,
        "customer_transaction_aggregates": _aggregates(),
        "customer_rfm_aggregates": _aggregates(agg.RFM_COLUMNS),
        "customer_reward_aggregates": _aggregates(agg.REWARD_COLUMNS),
        "customer_engagement_aggregates": _aggregates(agg.ENGAGEMENT_COLUMNS),
        "customer_channel_counts": _aggregates(agg.CHANNEL_COLUMNS),
        "customer_favorites": _aggregates(agg.FAVORITE_COLUMNS),
        "customer_spending_diversity": _aggregates(agg.DIVERSITY_COLUMNS),
        "customer_purchase_interval": _aggregates(agg.INTERVAL_COLUMNS),
        "customer_seasonality": _aggregates(agg.SEASONALITY_COLUMNS),
        "monthly_category_spend": with_views(agg.MONTHLY_CATEGORY_SPEND_SQL,
                                             {"clean_transactions": CLEAN_TRANSACTIONS_SQL}),
        "brand_affinity": with_views(BRAND_AFFINITY_SQL, {"clean_transactions": CLEAN_TRANSACTIONS_SQL}),
        "dormancy_rule_backtest": with_views(DORMANCY_BACKTEST_SQL, {"clean_transactions": CLEAN_TRANSACTIONS_SQL}),
        "monthly_transaction_store": with_views(MONTHLY_HISTORY_SQL, {"parsed_transactions": PARSED_TRANSACTIONS_SQL}),
        "profile_totals_reconciliation": with_views(PROFILE_TOTALS_SQL, {
            "parsed_transactions": PARSED_TRANSACTIONS_SQL, "parsed_profiles": PARSED_PROFILES_SQL}),
    }
