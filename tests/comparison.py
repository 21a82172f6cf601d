"""Helpers for comparing Spark and DuckDB results, and the queries that have reference SQL."""

import math
from collections.abc import Callable
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame

from tierflow.queries import (
    bronze,
    bronze_sql,
    gold,
    gold_sql,
    monitoring,
    monitoring_sql,
    serving,
    serving_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
)
from tierflow.queries.dataset import SCHEMAS


class Case(NamedTuple):
    """A Spark query, its reference SQL, and the columns that the SQL leaves unspecified."""

    query: Callable[..., DataFrame]
    sql: str
    open_columns: tuple[str, ...] = ()


QUERY_CASES = [
    Case(bronze.ingest_sales_api, bronze_sql.LANDED_ORDERS, ("record",)),
    Case(bronze.ingest_inventory_api, bronze_sql.LANDED_STOCK_DAYS),
    Case(bronze.ingest_partner_drops, bronze_sql.PARTNER_FILES),
    Case(bronze.ingest_whole_pulls, bronze_sql.COMPLETE_PULL_RECORDS, ("record",)),
    Case(bronze.bronze_read_ndjson, bronze_sql.NDJSON_ORDERS, ("_id", "_bronze_path")),
    Case(bronze.bronze_read_csv, bronze_sql.CSV_ORDERS),
    Case(bronze.bronze_schema_drift, bronze_sql.FIELD_TYPES),
    Case(bronze.bronze_presence, bronze_sql.DELIVERY_COMPLETENESS),
    Case(bronze.partner_drop_resends, bronze_sql.DUPLICATE_UPLOADS),
    Case(bronze.api_page_chains, bronze_sql.PULL_OUTCOMES),
    Case(bronze.api_request_health, bronze_sql.REQUEST_HEALTH),
    Case(bronze.late_arrival_profile, bronze_sql.ARRIVAL_PROFILE),
    Case(silver.bronze_to_silver_sales, silver_sql.SILVER_SALES),
    Case(silver.bronze_to_silver_inventory, silver_sql.SILVER_INVENTORY),
    Case(silver.bronze_to_silver_customers, silver_sql.SILVER_CUSTOMERS),
    Case(silver.bronze_files_to_silver, silver_sql.FILE_LOAD_SUMMARY),
    Case(silver.mixed_files_to_silver, silver_sql.HASHED_SALES_FROM_ALL_FILES),
    Case(silver.normalize_sales, silver_sql.NORMALIZED_SALES),
    Case(silver.normalize_inventory, silver_sql.NORMALIZED_INVENTORY),
    Case(silver.dedup_sales, silver_sql.LATEST_ORDER_RECORDS),
    Case(silver.dedup_inventory, silver_sql.LATEST_STOCK_RECORDS),
    Case(silver.business_key_hash, silver_sql.KEY_HASHES),
    Case(silver.status_enum_map, silver_sql.MAPPED_STATUSES),
    Case(silver.validate_sales, silver_sql.SALES_RECORD_OUTCOMES),
    Case(silver.validate_inventory, silver_sql.INVENTORY_RECORD_OUTCOMES),
    Case(silver.quarantine_table, silver_sql.QUARANTINED_RECORDS, ("payload",)),
    Case(silver.dq_results, silver_sql.RULE_RESULTS, ("run_id", "run_timestamp")),
    Case(silver.custom_range_rule, silver_sql.OUT_OF_RANGE_ORDERS),
    Case(silver.rule_failures, silver_sql.RULE_IMPACT),
    Case(silver.tier_attrition, silver_sql.ROWS_PER_TIER),
    Case(silver.quarantine_resolution, silver_sql.RESOLVED_REJECTS),
    Case(silver.restatement_window_fit, silver_sql.CORRECTION_DELAYS),
    Case(
        gold.silver_to_gold_daily,
        gold_sql.REGISTRY_AFTER_LOAD,
        ("last_refreshed_at", "description"),
    ),
    Case(gold.bronze_to_gold_backfill, gold_sql.REVENUE_BY_CATEGORY),
    Case(gold.bronze_partition_recovery, gold_sql.FACTS_FROM_API),
    Case(gold.gold_late_day_load, gold_sql.BACKFILLED_FACTS),
    Case(gold.checked_gold_load, gold_sql.VALIDATED_LOAD_OUTCOMES),
    Case(gold.dim_product_merge, gold_sql.MERGED_PRODUCTS),
    Case(gold.dim_customer_merge, gold_sql.MERGED_CUSTOMERS),
    Case(gold.dim_customer_changes, gold_sql.CUSTOMER_CHANGES),
    Case(gold.product_history_rebuild, gold_sql.PRODUCT_VERSIONS),
    Case(gold.dim_customer_audit, gold_sql.CUSTOMER_HISTORY_VIOLATIONS),
    Case(gold.orders_asof_customer, gold_sql.ORDERS_WITH_VERSION),
    Case(gold.fact_orders_window_replace, gold_sql.FACTS_AFTER_WINDOW),
    Case(gold.replace_where, gold_sql.FACTS_AFTER_MARCH_REPLACED),
    Case(gold.checked_fact_write, gold_sql.VALIDATED_WRITE_COUNTS),
    Case(gold.daily_revenue_summary, gold_sql.DAILY_REVENUE),
    Case(gold.metric_recompute_affected, gold_sql.REVENUE_AFTER_WINDOW),
    Case(gold.customer_features, gold_sql.LIFETIME_FEATURES, ("feature_refreshed_at",)),
    Case(gold.customer_features_rolling, gold_sql.ROLLING_FEATURES),
    Case(gold.validate_gold, gold_sql.GOLD_RULE_RESULTS),
    Case(gold.check_violations, gold_sql.CONSTRAINT_VIOLATIONS),
    Case(gold.fact_orphan_keys, gold_sql.ORPHAN_KEYS),
    Case(gold.fact_reconciliation, gold_sql.FACT_RECONCILIATION),
    Case(gold.revenue_overcount, gold_sql.OVERCOUNTED_REVENUE),
    Case(gold.registry_upsert, gold_sql.REGISTRY_ENTRIES),
    Case(serving.gold_catalog_publish, serving_sql.PUBLISHED_RELATIONS),
    Case(
        serving.role_views_follow_load,
        serving_sql.CATEGORIES_BY_ROLE_BEFORE_AND_AFTER_LOAD,
    ),
    Case(serving.v_fact_orders, serving_sql.ORDERS_WITH_PRODUCTS),
    Case(serving.rls_fact_orders, serving_sql.ORDERS_NOT_CANCELLED),
    Case(serving.v_dim_customer_current, serving_sql.CURRENT_CUSTOMERS),
    Case(
        serving.v_customer_features,
        serving_sql.FEATURES_WITH_STATUS,
        ("feature_refreshed_at",),
    ),
    Case(serving.v_daily_revenue_summary, serving_sql.REVENUE_TREND),
    Case(serving.revenue_7d_calendar, serving_sql.CALENDAR_WEEK_REVENUE),
    Case(serving.measures_by_calendar, serving_sql.MEASURES_BY_PERIOD),
    Case(serving.measures_by_day, serving_sql.CALENDAR_WITH_MEASURES),
    Case(serving.measures_by_category, serving_sql.MEASURES_BY_CATEGORY_AND_STATUS),
    Case(serving.measures_by_role, serving_sql.WEEKLY_MEASURES_BY_ROLE),
    Case(serving.measure_revenue_7d_avg, serving_sql.SMOOTHED_REVENUE),
    Case(serving.measures_top_products, serving_sql.TOP_PRODUCTS),
    Case(monitoring.job_success_rate, monitoring_sql.HOURLY_SUCCESS_RATE),
    Case(monitoring.failure_rate_alert, monitoring_sql.FAILURE_RATE_ALERTS),
    Case(monitoring.recent_failures, monitoring_sql.FAILED_RUNS),
    Case(monitoring.job_incidents, monitoring_sql.INCIDENTS),
    Case(monitoring.source_freshness, monitoring_sql.LAST_WRITES),
    Case(monitoring.bronze_absence_alert, monitoring_sql.INACTIVITY_ALERTS),
    Case(monitoring.bronze_cadence_alert, monitoring_sql.ADAPTIVE_INACTIVITY_ALERTS),
    Case(monitoring.load_volume_check, monitoring_sql.LOAD_VOLUMES),
    Case(monitoring.function_failure_alert, monitoring_sql.FAILURE_BURSTS),
    Case(monitoring.heartbeat_absence_alert, monitoring_sql.MISSED_HEARTBEATS),
    Case(monitoring.dq_log_failures, monitoring_sql.LOGGED_RULE_FAILURES),
    Case(monitoring.dq_violations_top, monitoring_sql.LATEST_VIOLATIONS),
    Case(monitoring.dq_pass_rate, monitoring_sql.DAILY_PASS_RATE),
    Case(monitoring.registry_freshness, monitoring_sql.TABLE_FRESHNESS),
    Case(monitoring.registry_latest, monitoring_sql.LATEST_REFRESHES),
    Case(monitoring.registry_daily_sla, monitoring_sql.DAILY_SLA),
    Case(monitoring.source_health_panel, monitoring_sql.SOURCE_HEALTH),
    Case(monitoring.escalation_list, monitoring_sql.ESCALATIONS),
    Case(monitoring.operations_kpi_row, monitoring_sql.SUMMARY_KPIS),
    Case(streams.stream_files_to_silver, streams_sql.SILVER_FROM_STOCK_FILES),
    Case(streams.stream_latest_orders, streams_sql.LATEST_ORDERS),
    Case(streams.stream_daily_revenue, streams_sql.RESTATED_REVENUE),
    Case(streams.stream_dim_customer, streams_sql.CUSTOMER_VERSIONS),
    Case(streams.stream_job_success_rate, streams_sql.HOURLY_DISTINCT_RESULTS),
    Case(streams.stream_run_outcomes, streams_sql.RUN_OUTCOMES),
    Case(streams.stream_source_silences, streams_sql.INGESTION_GAPS),
    Case(streams.stream_function_failure_alert, monitoring_sql.FAILURE_BURSTS),
]


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(str(path)).create_view(name)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, column order and rows (with duplicates) match, ignoring row order."""
    expected = connect(data_dir).sql(sql)
    assert actual_df.columns == expected.columns
    actual_rows = _sort_rows(
        zip(*(column.to_pylist() for column in actual_df.toArrow().columns))
    )
    expected_rows = _sort_rows(expected.fetchall())
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_rows(rows) -> list[tuple]:
    normalized_rows = [tuple(map(_to_naive_utc, row)) for row in rows]
    return sorted(
        normalized_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def _to_naive_utc(value):
    return (
        value.replace(tzinfo=None) - value.utcoffset()
        if _is_timezone_aware(value)
        else value
    )


def _is_timezone_aware(value) -> bool:
    return isinstance(value, datetime) and value.tzinfo is not None


def _values_equal(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12)
    return type(ours) is type(theirs) and ours == theirs
