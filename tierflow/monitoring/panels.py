"""Dashboard panels built from multiple logs. Each log is aggregated before they are combined."""

from datetime import UTC, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    try_divide,
    when,
    zeroifnull,
)

from tierflow.functions.times import within_last
from tierflow.monitoring.quality import (
    deduplicate_checks,
    sum_failing_rows,
    compute_pass_rate,
)
from tierflow.monitoring.registry import is_stale, get_latest_entries
from tierflow.monitoring.runs import (
    FAILED,
    SUCCEEDED,
    filter_ingest_jobs,
    get_latest_run_results,
)
from tierflow.monitoring.storage import INACTIVITY_THRESHOLD_HOURS
from tierflow.monitoring.traces import get_heartbeats, count_loaded_rows
from tierflow.operators.validation import Severity

# Lookback window for the dashboard panels.
LOOKBACK_HOURS = 12
# Escalate a table when the failure rate of its ERROR-severity checks exceeds this threshold.
ERROR_RATE_THRESHOLD_PERCENT = 5
# Minimum success rate for a green dashboard status.
GREEN_THRESHOLD_PERCENT = 95

# On-call response SLA in minutes, by escalation reason.
RESPONSE_SLA_MINUTES = {
    "server_unreachable": 15,
    "job_failure": 30,
    "dq_error_rate": 60,
    "gold_stale": 120,
}


def summarize_source_health(
    run_log: DataFrame, traces: DataFrame, rule_history: DataFrame, now: datetime
) -> DataFrame:
    """Return one row per source with its latest run, recent row count and data quality results."""
    source_name = regexp_extract("table_name", r"(?s)\A(?:bronze|silver)_(.*)", 1)
    quality_metrics = (
        _get_recent_checks(rule_history, now)
        .groupBy(source_name.alias("source"))
        .agg(
            compute_pass_rate().alias("dq_pass_rate"),
            sum_failing_rows(Severity.ERROR).alias("rejects"),
        )
    )
    on_time = col("last_run_at") >= now - timedelta(hours=INACTIVITY_THRESHOLD_HOURS)
    return (
        filter_ingest_jobs(get_latest_run_results(run_log, now))
        .join(count_loaded_rows(traces, now, LOOKBACK_HOURS), "source", "left")
        .join(quality_metrics, "source", "left")
        .select(
            "source",
            "last_run_at",
            when(col("failed"), "failed")
            .when(on_time, "ok")
            .otherwise("late")
            .alias("status"),
            zeroifnull("rows_loaded").alias("rows_loaded"),
            "dq_pass_rate",
            zeroifnull("rejects").alias("quarantine_count"),
        )
    )


def get_escalations(
    run_log: DataFrame,
    rule_history: DataFrame,
    registry_writes: DataFrame,
    traces: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return the issues that currently require escalation, with their response SLAs."""
    failing_tables = (
        _get_recent_checks(
            rule_history.filter(col("severity") == Severity.ERROR.value), now
        )
        .groupBy("table_name")
        .agg((count_if(~col("passed")) * 100 / count("*")).alias("error_rate"))
        .filter(col("error_rate") > ERROR_RATE_THRESHOLD_PERCENT)
    )
    unreachable_server = (
        get_heartbeats(traces)
        .filter(within_last(col("time_generated"), 1, now))
        .agg(count("*").alias("heartbeats"))
        .filter("heartbeats = 0")
    )
    subjects_by_reason = {
        "server_unreachable": unreachable_server.select(lit("report_server")),
        "job_failure": get_latest_run_results(run_log, now)
        .filter("failed")
        .select("job_name"),
        "dq_error_rate": failing_tables.select("table_name"),
        "gold_stale": get_latest_entries(registry_writes)
        .filter(is_stale(now))
        .select("table_name"),
    }
    escalations = (
        subjects.toDF("subject").select(
            lit(reason).alias("reason"),
            "subject",
            lit(RESPONSE_SLA_MINUTES[reason]).alias("response_minutes"),
        )
        for reason, subjects in subjects_by_reason.items()
    )
    return reduce(DataFrame.union, escalations)


def compute_summary_kpis(
    run_log: DataFrame,
    rule_history: DataFrame,
    registry_writes: DataFrame,
    now: datetime,
) -> DataFrame:
    """Summarize today's runs, success rate, rule pass rate and stale gold tables in one row."""
    midnight = datetime.combine(now.astimezone(UTC).date(), time.min, UTC)
    status = col("status")
    success_count = count_if(col("ended") & ~col("failed"))
    completed_count = count_if("ended")
    run_metrics = (
        run_log.filter(col("time_generated").between(midnight, now))
        .groupBy("run_id")
        .agg(
            bool_or(status.isin(SUCCEEDED, FAILED)).alias("ended"),
            bool_or(status == FAILED).alias("failed"),
        )
        .agg(
            count("*").alias("runs_today"),
            try_divide(success_count * 100, completed_count).alias("success_rate"),
        )
    )
    rate = col("success_rate")
    status_color = when(rate < GREEN_THRESHOLD_PERCENT, "red").when(
        rate.isNotNull(), "green"
    )
    checks = deduplicate_checks(rule_history).filter(
        col("run_at").between(midnight, now)
    )
    kpi_dfs = [
        run_metrics.withColumn("success_light", status_color),
        checks.agg(
            try_divide(count_if("passed") * 100, count("*")).alias("dq_pass_rate")
        ),
        get_latest_entries(registry_writes).agg(
            count("*").alias("gold_tables"),
            count_if(is_stale(now)).alias("stale_tables"),
        ),
    ]
    combined = reduce(lambda acc, df: acc.unionByName(df, True), kpi_dfs)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def _get_recent_checks(rule_history: DataFrame, now: datetime) -> DataFrame:
    return deduplicate_checks(rule_history).filter(
        within_last(col("run_at"), LOOKBACK_HOURS, now)
    )
