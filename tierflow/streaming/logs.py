"""Streaming monitoring tables built from the scheduler, storage and application logs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tierflow.functions.times import SECOND, elapsed, hour_start, utc_day
from tierflow.lake import Lake
from tierflow.monitoring.runs import CANCELLED, FAILED, STARTED, SUCCEEDED, count_status
from tierflow.monitoring.storage import INACTIVITY_THRESHOLD_HOURS, get_bronze_writes
from tierflow.monitoring.traces import (
    find_windows_above_threshold,
    count_failures_per_minute,
)
from tierflow.operators.silences import (
    build_hourly_spans,
    merge_spans,
    find_gaps_between_spans,
)
from tierflow.session import cached
from tierflow.sources.filesystem import StateFile
from tierflow.sources.writes import merge_into
from tierflow.streaming.batches import (
    MicroBatch,
    LiveTable,
    track_days_by_key,
    rows_and_days,
)

# Maximum allowed duration of a load.
RUN_TIMEOUT_SECONDS = 3600


class HourlySuccess(LiveTable):
    """Success and failure counts per job and hour, with redelivered events deduplicated.

    Distinct events are partitioned by day. A duplicate always has the same date as its original,
    so only the days in a batch are deduplicated and re-aggregated.
    """

    def __init__(self, lake: Lake):
        super().__init__(lake, "live_job_success", ["day"], tiny_partitions=True)
        self._events = self._state("events", ["day"])

    def read(self) -> DataFrame:
        return self.table.read().drop("day")

    def apply(self, batch: MicroBatch) -> None:
        events_df = batch.rows.filter(col("status").isin(SUCCEEDED, FAILED)).select(
            *("run_id", "job_name", "status", "time_generated"),
            utc_day(col("time_generated")).alias("day"),
        )
        with cached(events_df):
            days = merge_into(
                self._events, events_df, events_df.columns, lambda df: df.distinct()
            )
        self.table.replace_partitions(
            _aggregate_hourly_success(self._events.read(days)), days
        )


class RunOutcomes(LiveTable):
    """One row per run, combining start and end events that may arrive out of order."""

    def __init__(self, lake: Lake, timeout_seconds: float = RUN_TIMEOUT_SECONDS):
        super().__init__(lake, "live_runs", ["first_day"])
        self._limit_seconds = timeout_seconds

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        day = utc_day(col("time_generated"))
        return super().start(
            track_days_by_key(stream_df, struct("run_id"), day), trigger_interval
        )

    def read(self) -> DataFrame:
        duration = elapsed(col("started_at"), col("ended_at"), SECOND)
        return self.table.read().select(
            *("run_id", "job_name", "started_at", "ended_at", "outcome"),
            duration.alias("duration_seconds"),
            (duration > self._limit_seconds).alias("over_limit"),
        )

    def apply(self, batch: MicroBatch) -> None:
        status = col("status")
        event_time = col("time_generated")
        with rows_and_days(batch) as (batch_df, days):
            events_df = batch_df.select(
                "run_id",
                "job_name",
                when(status == STARTED, event_time).alias("started_at"),
                when(status.isin(SUCCEEDED, FAILED, CANCELLED), event_time).alias(
                    "ended_at"
                ),
                status.alias("outcome"),
                utc_day(event_time).alias("first_day"),
            )
            merge_into(
                self.table,
                events_df,
                ["run_id"],
                _aggregate_earliest_events,
                elsewhere=days,
            )


class SourceSilences(LiveTable):
    """Gaps longer than ``hours`` in a source's writes to bronze.

    The state stores activity spans rather than individual writes. A late write extends or merges
    spans, so there is one row per gap regardless of the log's size.
    """

    def __init__(self, lake: Lake, hours: int = INACTIVITY_THRESHOLD_HOURS):
        super().__init__(lake, "live_silences")
        self._activity = self._state("activity")
        self._log_end = StateFile(self._activity.files, f"{self._home}/log_end.json")
        self._hours = hours

    def apply(self, batch: MicroBatch) -> None:
        batch_end_micros = unix_micros(F.max("time_generated"))
        (log_end_micros,) = batch.rows.agg(
            greatest(batch_end_micros, lit(self._log_end.read()))
        ).first()
        new_spans_df = build_hourly_spans(
            get_bronze_writes(batch.rows), "source", "time_generated"
        )
        all_spans_df = self._activity.read(like=new_spans_df).unionByName(new_spans_df)
        self._activity.overwrite(merge_spans(all_spans_df, "source", self._hours))
        self._log_end.write(log_end_micros)
        as_of = timestamp_micros(lit(log_end_micros).cast("bigint"))
        self.table.overwrite(
            find_gaps_between_spans(self._activity.read(), "source", self._hours, as_of)
        )


class FailureBursts(LiveTable):
    """Sliding windows in which an ingestion app failed more than ``threshold`` times.

    Each batch's failure counts are stored per app and minute, partitioned by day. Windows that
    start on those days, or overlap them from the previous day, are recomputed no matter how late
    the batch arrives.
    """

    def __init__(self, lake: Lake, threshold: int = 10, window_minutes: int = 5):
        if window_minutes > 24 * 60:
            raise ValueError("a window can be one day long at most")
        super().__init__(lake, "live_failure_bursts", ["day"], tiny_partitions=True)
        self._failures = self._state("failures", ["day"])
        self._limit = threshold
        self._minutes = window_minutes

    def read(self) -> DataFrame:
        return self.table.read().drop("day")

    def apply(self, batch: MicroBatch) -> None:
        metadata_columns = {
            "day": utc_day(col("time_generated")),
            "batch": lit(batch.name),
        }
        with cached(
            count_failures_per_minute(batch.rows).withColumns(metadata_columns)
        ) as counts_df:
            affected_partitions = merge_into(
                self._failures, counts_df, ["batch"], lambda df: df.distinct()
            )
        days = {date.fromisoformat(day) for (day,) in affected_partitions if day}
        start_days = [*days | {day - timedelta(1) for day in days}]
        failures_df = self._failures.read(
            [*start_days, *(day + timedelta(1) for day in days)]
        )
        windows_df = find_windows_above_threshold(
            failures_df, self._limit, self._minutes
        )
        bursts_df = windows_df.withColumn("day", utc_day(col("window_start")))
        self.table.replace_partitions(
            bursts_df.filter(col("day").isin(start_days)), start_days
        )


def _aggregate_hourly_success(events: DataFrame) -> DataFrame:
    hour = hour_start(col("time_generated")).alias("hour_start")
    return events.groupBy("day", hour, "job_name").agg(
        count_status(SUCCEEDED).alias("succeeded"),
        count_status(FAILED).alias("failed"),
        (count_status(SUCCEEDED) * 100 / count("*")).alias("success_rate"),
    )


def _aggregate_earliest_events(events: DataFrame) -> DataFrame:
    """Return the earliest start and end for each run.

    Uses only ``min`` aggregates, so it is idempotent and unaffected by duplicate rows.
    """
    earliest_end = F.min(
        when(col("ended_at").isNotNull(), struct("ended_at", "outcome"))
    )
    return events.groupBy("run_id").agg(
        F.min("job_name").alias("job_name"),
        F.min("started_at").alias("started_at"),
        earliest_end["ended_at"].alias("ended_at"),
        coalesce(earliest_end["outcome"], lit("Open")).alias("outcome"),
        F.min("first_day").alias("first_day"),
    )
