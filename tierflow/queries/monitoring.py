"""Queries for the operations dashboard and its alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierflow.monitoring import panels, quality, registry, runs, storage, traces
from tierflow.queries.dataset import REPORT_TIME, read_table


def job_success_rate(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Compute each job's hourly success rate over the last twelve hours."""
    return runs.compute_hourly_success_rate(read_table(spark, data_dir, "run_log"), now)


def failure_rate_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which more than five percent of scheduler events were failures."""
    return runs.get_failure_rate_alerts(read_table(spark, data_dir, "run_log"))


def recent_failures(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the runs that failed in the last two hours."""
    return runs.get_failed_runs(read_table(spark, data_dir, "run_log"), now)


def job_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each job's consecutive failures into incidents and compute the time to recovery."""
    return runs.detect_incidents(read_table(spark, data_dir, "run_log"))


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return each source's last bronze write time and freshness status."""
    return storage.check_source_freshness(
        read_table(spark, data_dir, "storage_log"), now
    )


def bronze_absence_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly alerts for sources with an ingest job but no writes in the prior six hours."""
    storage_log, run_log = _read_tables(spark, data_dir, "storage_log", "run_log")
    return storage.get_inactivity_alerts(
        storage_log, runs.filter_ingest_jobs(run_log)
    ).drop("limit_hours")


def bronze_cadence_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactivity alerts using thresholds derived from each source's write cadence."""
    storage_log, run_log = _read_tables(spark, data_dir, "storage_log", "run_log")
    thresholds = storage.compute_inactivity_thresholds(storage_log)
    return storage.get_inactivity_alerts(
        storage_log, runs.filter_ingest_jobs(run_log), thresholds
    )


def load_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's daily record count and flag anomalies against the preceding weeks."""
    return traces.compute_load_volumes(read_table(spark, data_dir, "app_traces"))


def function_failure_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute windows in which an ingestion app failed more than ten times."""
    return traces.detect_failure_bursts(read_table(spark, data_dir, "app_traces"))


def heartbeat_absence_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly checks that found no report server heartbeat in the preceding hour."""
    return traces.detect_missed_heartbeats(read_table(spark, data_dir, "app_traces"))


def dq_log_failures(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the rule failures recorded in the structured logs in the last two hours."""
    return traces.get_logged_rule_failures(
        read_table(spark, data_dir, "app_traces"), now
    )


def dq_violations_top(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the 200 most recent rule failures from the last seven days."""
    return quality.get_latest_violations(read_table(spark, data_dir, "dq_history"), now)


def dq_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pass rate of data quality checks per table and day."""
    return quality.compute_daily_pass_rate(read_table(spark, data_dir, "dq_history"))


def registry_freshness(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return each gold table's owner, row count and last refresh, flagged stale after 26 hours."""
    return registry.check_table_freshness(
        read_table(spark, data_dir, "registry_writes"), now
    )


def registry_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold table's latest refresh time, even if writes arrived out of order."""
    return registry.get_latest_refreshes(read_table(spark, data_dir, "registry_writes"))


def registry_daily_sla(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the daily SLA status of each gold table."""
    return registry.check_daily_sla(
        read_table(spark, data_dir, "registry_writes"), now.date()
    )


def source_health_panel(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return one health summary row per source."""
    logs = _read_tables(spark, data_dir, "run_log", "app_traces", "dq_history")
    return panels.summarize_source_health(*logs, now)


def escalation_list(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the issues that currently require escalation under the on-call rules."""
    logs = _read_tables(
        spark, data_dir, "run_log", "dq_history", "registry_writes", "app_traces"
    )
    return panels.get_escalations(*logs, now)


def operations_kpi_row(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Compute the dashboard's summary KPIs."""
    logs = _read_tables(spark, data_dir, "run_log", "dq_history", "registry_writes")
    return panels.compute_summary_kpis(*logs, now)


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
