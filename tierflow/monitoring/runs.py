"""Job monitoring based on the scheduler log, which has one row per run status change."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    substr,
    when,
)

from tierflow.functions.times import (
    HOUR,
    MINUTE,
    ceil_units,
    elapsed,
    floor_units,
    from_units,
    hour_start,
    within_last,
)

# Run statuses as reported by the scheduler.
STARTED = "InProgress"
SUCCEEDED = "Succeeded"
FAILED = "Failed"
CANCELLED = "Cancelled"
# Ingestion job names are this prefix followed by the source name.
INGEST_PREFIX = "ingest_"


def count_status(status: str) -> Column:
    """Return an aggregate that counts log rows with the given status."""
    return count_if(col("status") == status)


def compute_hourly_success_rate(
    run_log: DataFrame, now: datetime, hours: int = 12
) -> DataFrame:
    """Compute the percentage of log rows reporting success per job and hour, newest first."""
    succeeded = count_status(SUCCEEDED)
    total = count("*")
    return (
        run_log.filter(within_last(col("time_generated"), hours, now))
        .groupBy(hour_start(col("time_generated")).alias("hour_start"), "job_name")
        .agg(
            total.alias("total"),
            succeeded.alias("succeeded"),
            count_status(FAILED).alias("failed"),
            (F.round(succeeded * 1000 / total) / 10).alias("success_rate"),
        )
        .orderBy(desc("hour_start"), "job_name")
    )


def get_failure_rate_alerts(run_log: DataFrame, threshold_pct: float = 5) -> DataFrame:
    """Return hourly checks where failures exceed ``threshold_pct`` of the past hour's log rows."""
    checked_at = from_units(ceil_units(col("time_generated"), HOUR), HOUR)
    return (
        run_log.groupBy(checked_at.alias("checked_at"))
        .agg(count("*").alias("total"), count_status(FAILED).alias("failed"))
        .withColumn("failure_rate", col("failed") * 100 / col("total"))
        .filter(col("failure_rate") > threshold_pct)
    )


def get_failed_runs(run_log: DataFrame, now: datetime, hours: int = 2) -> DataFrame:
    """Return failed runs and their error messages from the last ``hours`` hours, newest first."""
    return (
        run_log.filter(within_last(col("time_generated"), hours, now))
        .filter(col("status") == FAILED)
        .select("time_generated", "job_name", "run_id", "error_message")
        .orderBy(desc("time_generated"), "job_name", "run_id")
    )


def get_latest_run_results(run_log: DataFrame, now: datetime) -> DataFrame:
    """Return each job's latest completion time as of ``now`` and whether a run failed then."""
    event_time = col("time_generated")
    status = col("status")
    last_completed_at = F.max(when(status.isin(SUCCEEDED, FAILED), event_time))
    last_failed_at = F.max(when(status == FAILED, event_time))
    return (
        run_log.filter(event_time <= now)
        .groupBy("job_name")
        .agg(
            last_completed_at.alias("last_run_at"),
            (last_failed_at == last_completed_at).alias("failed"),
        )
    )


def detect_incidents(run_log: DataFrame) -> DataFrame:
    """Group each job's consecutive failures into incidents that end at the next success.

    ``recovered_at`` and ``minutes_down`` are null for ongoing incidents. To avoid skew on
    high-volume jobs, the next success is looked up first within the same job and minute, then
    in a summary with one row for each later minute.
    """
    event_time = col("time_generated")
    is_failed = col("status") == FAILED
    completed_runs = (
        run_log.filter(col("status").isin(SUCCEEDED, FAILED))
        .select("job_name", "run_id", "status", event_time)
        .distinct()
        .withColumn("minute", floor_units(event_time, MINUTE))
    )
    # Sort newest first, with failures first on ties, so a simultaneous success is not a recovery.
    minute_window = Window.partitionBy("job_name", "minute").orderBy(
        event_time.desc(), is_failed.desc()
    )
    success_time = when(~is_failed, event_time)
    run_groups = (
        completed_runs.withColumn(
            "next_success", F.min(success_time).over(minute_window)
        )
        .groupBy("job_name", "minute", "next_success")
        .agg(
            F.min(when(is_failed, event_time)).alias("started_at"),
            count_if(is_failed).alias("failures"),
        )
    )
    later_minutes_window = (
        Window.partitionBy("job_name")
        .orderBy(desc("minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    minute_summary = (
        run_groups.groupBy("job_name", "minute")
        .agg(F.min("next_success").alias("first_success"))
        .withColumn("later_success", F.min("first_success").over(later_minutes_window))
    )
    return (
        run_groups.filter("failures > 0")
        .join(minute_summary, ["job_name", "minute"])
        .groupBy(
            "job_name", coalesce("next_success", "later_success").alias("recovered_at")
        )
        .agg(
            F.min("started_at").alias("started_at"), F.sum("failures").alias("failures")
        )
        .select(
            *("job_name", "started_at", "recovered_at", "failures"),
            elapsed(col("started_at"), col("recovered_at"), MINUTE).alias(
                "minutes_down"
            ),
        )
    )


def filter_ingest_jobs(jobs: DataFrame) -> DataFrame:
    """Keep rows whose ``job_name`` matches ``ingest_<source>`` and add a ``source`` column."""
    job_name = col("job_name")
    ingest_jobs = jobs.filter(
        job_name.startswith(INGEST_PREFIX) & (job_name != INGEST_PREFIX)
    )
    return ingest_jobs.withColumn(
        "source", substr(job_name, lit(len(INGEST_PREFIX) + 1))
    )
