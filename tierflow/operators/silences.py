"""Inactivity and gap detection for event data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lead,
    least,
    sequence,
    struct,
)

from tierflow.functions.times import (
    HOUR,
    ceil_units,
    elapsed,
    floor_units,
    from_units,
    utc_day,
)


def detect_inactivity(
    events_df: DataFrame,
    expected_keys_df: DataFrame,
    log_df: DataFrame,
    key: str,
    time_col: str,
    daily_limits_df: DataFrame | None = None,
) -> DataFrame:
    """Return the hourly checks at which an expected key had no event within its ``limit_hours``.

    ``expected_keys_df`` has one row per key with that limit. Checks run on the hour, from
    ``limit_hours`` after the first log row through the last. The result has ``checked_at``, the
    key, its limit and ``last_seen``. Events are aggregated per key and hour and only the gaps are
    exploded, which avoids a cross join of keys and hours. ``daily_limits_df`` overrides a key's
    ``limit_hours`` for gaps that start on a given ``day``.
    """
    log_bounds = struct(
        ceil_units(F.min(time_col), HOUR).alias("first"),
        floor_units(F.max(time_col), HOUR).alias("last"),
    )
    hourly_df = events_df.groupBy(
        key, ceil_units(col(time_col), HOUR).alias("hour")
    ).agg(F.max(time_col).alias("last_seen"))
    hourly_df = hourly_df.join(expected_keys_df, key)
    if daily_limits_df is not None:
        overrides_df = daily_limits_df.withColumnRenamed("limit_hours", "own")
        hourly_df = hourly_df.withColumn("day", utc_day(col("last_seen"))).join(
            overrides_df, [key, "day"], "left"
        )
        hourly_df = hourly_df.withColumn("limit_hours", coalesce("own", "limit_hours"))
    # Each expected key gets a sentinel row with a null hour for the time before its first event.
    timeline_df = hourly_df.unionByName(expected_keys_df, allowMissingColumns=True)
    next_hour = lead("hour").over(Window.partitionBy(key).orderBy("hour"))
    output_cols = (key, "limit_hours", "last_seen")
    gaps_df = timeline_df.withColumn("log", log_df.agg(log_bounds).scalar()).select(
        *output_cols,
        (coalesce("hour", "log.first") + col("limit_hours")).alias("first"),
        least(next_hour - 1, col("log.last")).alias("last"),
    )
    return (
        gaps_df.filter(col("first") <= col("last"))
        .withColumn("hour", explode(sequence("first", "last")))
        .select(from_units(col("hour"), HOUR).alias("checked_at"), *output_cols)
    )


def build_hourly_spans(events_df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return each key's ``first`` and ``last`` event per hour, keeping gaps of an hour or more."""
    return (
        events_df.groupBy(key, floor_units(col(time_col), HOUR))
        .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
        .select(key, "first", "last")
    )


def merge_spans(spans_df: DataFrame, key: str, max_gap_hours: int) -> DataFrame:
    """Merge each key's activity spans that are at most ``max_gap_hours`` apart."""
    window = Window.partitionBy(key).orderBy("first", "last")
    active_until = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans_df.withColumn(
            "resumes", elapsed(active_until, col("first"), HOUR) > max_gap_hours
        )
        .withColumn("stretch", count_if("resumes").over(window))
        .groupBy(key, "stretch")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("stretch")
    )


def find_gaps_between_spans(
    spans_df: DataFrame, key: str, max_gap_hours: int, now: Column
) -> DataFrame:
    """Return gaps over ``max_gap_hours`` after merged spans. The final gap ends at ``now``."""
    next_start = lead("first").over(Window.partitionBy(key).orderBy("first"))
    return spans_df.select(
        key,
        col("last").alias("silent_from"),
        next_start.alias("resumed_at"),
        elapsed(col("last"), coalesce(next_start, now), HOUR).alias("silent_hours"),
    ).filter(col("silent_hours") > max_gap_hours)
