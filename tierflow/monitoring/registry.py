"""Freshness and SLA checks for gold tables, based on registry entries."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    unix_micros,
    when,
)

from tierflow.functions.times import DAY, MINUTE, minute_text, utc_day
from tierflow.operators.latest import latest_per_key

# The daily refresh interval plus a two-hour grace period.
STALE_AFTER = timedelta(hours=26)


def get_latest_entries(writes: DataFrame, *columns: str) -> DataFrame:
    """Return the refresh time and the given columns from each table's latest write."""
    entries = writes.select("table_name", "write_id", "last_refreshed_at", *columns)
    return latest_per_key(entries, ["table_name"], ["write_id"])


def is_stale(now: datetime) -> Column:
    """Return whether an entry's refresh is overdue, or null if it has no refresh time."""
    return col("last_refreshed_at") < now - STALE_AFTER


def check_table_freshness(writes: DataFrame, now: datetime) -> DataFrame:
    """Return each table's latest entry with a STALE or OK status, sorted by table name."""
    return (
        get_latest_entries(
            writes, "owner_team", "row_count", "sla_by_utc", "description"
        )
        .select(
            "table_name",
            "owner_team",
            minute_text(col("last_refreshed_at")).alias("last_refreshed_at"),
            "row_count",
            "sla_by_utc",
            when(is_stale(now), "STALE").otherwise("OK").alias("freshness_status"),
            "description",
        )
        .orderBy("table_name")
    )


def get_latest_refreshes(writes: DataFrame) -> DataFrame:
    """Return each table's maximum refresh time across all writes, newest first."""
    return (
        writes.groupBy("table_name")
        .agg(F.max("last_refreshed_at").alias("last_refreshed"))
        .orderBy(desc("last_refreshed"), "table_name")
    )


def check_daily_sla(writes: DataFrame, end_date: date) -> DataFrame:
    """Return each table's daily SLA status from its first refresh through ``end_date``."""
    refreshes = writes.select(
        "table_name",
        utc_day(col("last_refreshed_at")).alias("day"),
        struct("last_refreshed_at", "write_id", "sla_by_utc").alias("refresh"),
    )
    first_refreshes = (
        refreshes.filter(col("day") <= end_date)
        .groupBy("table_name", "day")
        .agg(F.min("refresh").alias("refresh"))
    )
    # Fill date gaps by generating a row for each missed day until the next refresh.
    next_refresh_day = lead("day").over(Window.partitionBy("table_name").orderBy("day"))
    daily_refreshes = (
        first_refreshes.withColumn(
            "last_day", coalesce(date_sub(next_refresh_day, 1), lit(end_date))
        )
        .withColumn("offset", explode(sequence(lit(0), datediff("last_day", "day"))))
        .withColumn("refresh", when(col("offset") == 0, col("refresh")))
    )
    refreshed_at = col("refresh.last_refreshed_at")
    deadline = col("refresh.sla_by_utc")
    delay_micros = (
        pmod(unix_micros(refreshed_at), DAY) - _parse_minute_of_day(deadline) * MINUTE
    )
    status = (
        when(refreshed_at.isNull(), "missed")
        .when(delay_micros.isNull(), "no_sla")
        .when(delay_micros > 0, "late")
        .otherwise("met")
    )
    return daily_refreshes.select(
        "table_name",
        date_add("day", "offset").alias("sla_date"),
        refreshed_at.alias("first_refresh"),
        deadline.alias("sla_by_utc"),
        status.alias("sla_status"),
        when(delay_micros > 0, ceil(delay_micros / MINUTE)).alias("minutes_late"),
    )


def _parse_minute_of_day(time_str: Column) -> Column:
    hour, minute = (
        substring(time_str, start, 2).try_cast("bigint") for start in (1, 4)
    )
    return when(time_str.rlike(r"\A(?:[01]\d|2[0-3]):[0-5]\d\z"), hour * 60 + minute)
