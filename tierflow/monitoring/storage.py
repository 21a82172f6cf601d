"""Freshness and inactivity checks for bronze sources, based on the object store request log."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lag,
    lit,
    percentile,
    regexp_extract,
    unix_date,
    when,
)

from tierflow.functions.times import HOUR, elapsed, floor_units, utc_day
from tierflow.operators.silences import build_hourly_spans, detect_inactivity

# Object store operations that write data.
WRITE_OPERATIONS = ("PutBlob", "PutBlock")
# Maximum time without a write, unless the source has its own threshold.
INACTIVITY_THRESHOLD_HOURS = 6


def get_bronze_writes(storage_log: DataFrame) -> DataFrame:
    """Return the ``source`` and timestamp of each write under a bronze directory."""
    source = regexp_extract("uri", r"(?i)/bronze/([^/?]*)", 1)
    writes = storage_log.filter(col("operation_name").isin(*WRITE_OPERATIONS))
    return writes.select(source.alias("source"), "time_generated").filter(
        col("source") != ""
    )


def check_source_freshness(
    storage_log: DataFrame,
    now: datetime,
    threshold_hours: int = INACTIVITY_THRESHOLD_HOURS,
) -> DataFrame:
    """Return each source's last write, age in hour boundaries crossed and status, oldest first."""
    age_hours = floor_units(lit(now), HOUR) - floor_units(F.max("time_generated"), HOUR)
    return (
        get_bronze_writes(storage_log.filter(col("time_generated") <= now))
        .groupBy("source")
        .agg(
            F.max("time_generated").alias("last_write"),
            age_hours.alias("age_hours"),
            count("*").alias("file_count"),
            when(age_hours > threshold_hours, "STALE").otherwise("OK").alias("status"),
        )
        .orderBy("last_write", "source")
    )


def compute_inactivity_thresholds(
    storage_log: DataFrame, multiplier: float = 1.5, min_days: int = 3, days: int = 28
) -> DataFrame:
    """Compute ``limit_hours`` per source and write ``day``, for inactivity starting on that day.

    A source that only writes at night would exceed the default threshold every day. Each source's
    threshold is therefore ``multiplier`` times the median of its longest daily write gaps over the
    preceding ``days`` days, so a gap never raises its own threshold. The default acts as a lower
    bound, and applies until at least ``min_days`` of those days have a measured gap.
    """
    previous_write = lag("last").over(Window.partitionBy("source").orderBy("first"))
    baseline_window = (
        Window.partitionBy("source").orderBy(unix_date("day")).rangeBetween(-days, -1)
    )
    has_baseline = count("pause").over(baseline_window) >= min_days
    threshold = when(
        has_baseline, ceil(percentile("pause", 0.5).over(baseline_window) * multiplier)
    )
    return (
        build_hourly_spans(get_bronze_writes(storage_log), "source", "time_generated")
        .withColumn("pause", elapsed(previous_write, col("first"), HOUR))
        .groupBy("source", utc_day(col("first")).alias("day"))
        .agg(ceil(F.max("pause")).alias("pause"))
        .select(
            "source",
            "day",
            greatest(threshold, lit(INACTIVITY_THRESHOLD_HOURS)).alias("limit_hours"),
        )
    )


def get_inactivity_alerts(
    storage_log: DataFrame,
    expected_sources: DataFrame,
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Return hourly checks where an expected ``source`` was inactive too long or had never written.

    The threshold is six hours unless ``thresholds`` overrides it for the source's last write date.
    """
    sources = (
        expected_sources.select("source")
        .distinct()
        .withColumn("limit_hours", lit(INACTIVITY_THRESHOLD_HOURS))
    )
    writes = get_bronze_writes(storage_log)
    alerts = detect_inactivity(
        writes, sources, storage_log, "source", "time_generated", thresholds
    )
    return alerts.withColumnRenamed("last_seen", "last_write")
