"""Reporting calendar attributes and the date dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    date_format,
    dayofweek,
    dayofyear,
    lit,
    month,
    quarter,
    trunc,
    weekday,
    when,
    year,
)

# Inclusive date range covered by the calendar.
FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2030, 12, 31)


def calendar_columns(day: Column) -> dict[str, Column]:
    """Return the calendar attributes of a date, all null outside the calendar range.

    The result matches a left join to ``calendar_table`` but avoids the join. Week 1 contains
    1 January and weeks begin on Sunday; ``day_of_week`` runs from Monday (1) to Sunday (7).
    """
    first_week_offset = dayofweek(trunc(day, "year")) - 1
    attributes = {
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "month_name": date_format(day, "MMMM"),
        "week": ceil((dayofyear(day) + first_week_offset) / 7).cast("int"),
        "day_of_week": weekday(day) + 1,
        "is_weekend": weekday(day) >= 5,
    }
    in_range = day.between(FIRST_DAY, LAST_DAY)
    return {name: when(in_range, value) for name, value in attributes.items()}


def calendar_table(spark: SparkSession) -> DataFrame:
    """Build the date dimension with one row per calendar day."""
    offsets_df = spark.range((LAST_DAY - FIRST_DAY).days + 1, numPartitions=1)
    dates_df = offsets_df.select(
        date_add(lit(FIRST_DAY), col("id").cast("int")).alias("date")
    )
    return dates_df.withColumns(calendar_columns(col("date")))
