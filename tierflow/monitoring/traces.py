"""Monitoring based on structured application logs, with JSON details in ``properties``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    percentile,
    unix_date,
    when,
)

from tierflow.functions.json_text import extract_fields_as_text
from tierflow.functions.times import (
    MINUTE,
    floor_units,
    from_units,
    utc_day,
    within_last,
)
from tierflow.operators.silences import detect_inactivity
from tierflow.session import create_small_df

# Resource types that identify logs from ingestion functions and the report server.
FUNCTION_APP = "WEB/SITES"
REPORT_SERVER = "ANALYSISSERVICES/SERVERS"

_WARNING_LEVEL = 2


def get_failed_executions(traces: DataFrame) -> DataFrame:
    """Return the ``resource_name`` and timestamp of each failed ingestion function execution."""
    is_failed = (
        extract_fields_as_text(col("properties"), "status")["status"] == "Failed"
    )
    executions = traces.filter((col("resource_type") == FUNCTION_APP) & is_failed)
    return executions.select("resource_name", "time_generated")


def count_failures_per_minute(traces: DataFrame) -> DataFrame:
    """Count ``failures`` per app and minute, with ``time_generated`` truncated to the minute."""
    minute = from_units(floor_units(col("time_generated"), MINUTE), MINUTE)
    return (
        get_failed_executions(traces)
        .groupBy("resource_name", minute.alias("time_generated"))
        .agg(count("*").alias("failures"))
    )


def detect_failure_bursts(
    traces: DataFrame, threshold: int = 10, window_minutes: int = 5
) -> DataFrame:
    """Return sliding windows (one-minute slide) where an app's failures exceed ``threshold``."""
    return find_windows_above_threshold(
        count_failures_per_minute(traces), threshold, window_minutes
    )


def find_windows_above_threshold(
    failures: DataFrame, threshold: int, window_minutes: int
) -> DataFrame:
    """Sum ``failures`` per app over sliding windows and keep those above ``threshold``."""
    window = F.window("time_generated", f"{window_minutes} minutes", "1 minute")
    return (
        failures.groupBy("resource_name", window)
        .agg(F.sum("failures").alias("failures"))
        .filter(col("failures") > threshold)
        .select(
            "resource_name",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "failures",
        )
    )


def get_heartbeats(traces: DataFrame) -> DataFrame:
    """Return all report server log rows, each of which counts as a heartbeat."""
    return traces.filter(col("resource_type") == REPORT_SERVER)


def detect_missed_heartbeats(traces: DataFrame, threshold_hours: int = 1) -> DataFrame:
    """Return hourly checks where no report server had logged anything for ``threshold_hours``."""
    key = "resource_type"
    servers = [{key: REPORT_SERVER, "limit_hours": threshold_hours}]
    expected = create_small_df(
        traces.sparkSession, servers, f"{key} string, limit_hours int"
    )
    alerts = detect_inactivity(
        get_heartbeats(traces), expected, traces, key, "time_generated"
    )
    return alerts.select("checked_at", col("last_seen").alias("last_heartbeat"))


def get_logged_rule_failures(
    traces: DataFrame, now: datetime, hours: int = 2
) -> DataFrame:
    """Return rule failures logged by validation jobs in the last ``hours`` hours."""
    details = col("details")
    fields = ("component", "rule_name", "failed_rows", "table_name")
    return (
        traces.filter(within_last(col("time_generated"), hours, now))
        .filter(col("severity_level") >= _WARNING_LEVEL)
        .withColumn("details", extract_fields_as_text(col("properties"), *fields))
        .filter(details.component == "dq-runner")
        .select(
            "time_generated",
            coalesce(details.rule_name, lit("")).alias("rule_name"),
            _parse_number(details.failed_rows, r"[+-]?\d+", "int").alias("failed_rows"),
            coalesce(details.table_name, lit("")).alias("table_name"),
        )
    )


def count_loaded_rows(traces: DataFrame, now: datetime, hours: int) -> DataFrame:
    """Sum the record counts reported by ingestion per ``source`` in the last ``hours`` hours."""
    loads = _get_completed_loads(
        traces.filter(within_last(col("time_generated"), hours, now))
    )
    return loads.groupBy("source").agg(F.sum("records").alias("rows_loaded"))


def compute_load_volumes(
    traces: DataFrame, days: int = 14, min_factor: float = 2
) -> DataFrame:
    """Compare each source's volume per load date with its median over the preceding ``days`` days.

    This catches successful loads with unusually few records, which trigger no other alert. A day
    is LOW or HIGH if it deviates by a factor greater than both ``min_factor`` and the squared ratio
    of the upper to lower quartile, giving volatile sources a wider tolerance. The status is
    NO_BASELINE if fewer than half of the preceding days have a load. Log rows are deduplicated.
    """
    daily_volumes = (
        _get_completed_loads(traces.distinct())
        .groupBy("source", utc_day(col("time_generated")).alias("load_date"))
        .agg(count("records").alias("loads"), F.sum("records").alias("records"))
        .dropna()
    )
    baseline_window = (
        Window.partitionBy("source")
        .orderBy(unix_date("load_date"))
        .rangeBetween(-days, -1)
    )
    quartiles = percentile("records", [0.25, 0.5, 0.75]).over(baseline_window)
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    factor = greatest(((q3 + 1) / (q1 + 1)) ** 2, lit(min_factor))
    status = (
        when(median.isNull(), "NO_BASELINE")
        .when(col("records") < median / factor, "LOW")
        .when(col("records") > median * factor, "HIGH")
        .otherwise("OK")
    )
    has_baseline = count("*").over(baseline_window) >= days / 2
    return daily_volumes.withColumn("quartiles", when(has_baseline, quartiles)).select(
        *daily_volumes.columns, median.alias("usual_records"), status.alias("status")
    )


def _get_completed_loads(traces: DataFrame) -> DataFrame:
    return (
        traces.filter(col("message") == "ingestion.complete")
        .withColumn(
            "details",
            extract_fields_as_text(col("properties"), "source", "record_count"),
        )
        .select(
            "time_generated",
            col("details.source").alias("source"),
            _parse_number(col("details.record_count"), r"\d+", "bigint").alias(
                "records"
            ),
        )
    )


def _parse_number(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
