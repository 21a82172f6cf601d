"""Metrics per order date, computed from the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from tierflow.functions.money import to_cents, money_mean, money_sum

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def daily_revenue(facts: DataFrame) -> DataFrame:
    """Compute revenue, distinct orders and customers, and the mean row amount per order date.

    Spark computes the distinct counts by first grouping on date and ID, so the rows of a skewed
    date are still distributed across all tasks.
    """
    return (
        facts.groupBy("order_date")
        .agg(
            money_sum(col("amount")).alias("total_revenue"),
            count_distinct("order_id").alias("order_count"),
            money_mean(col("amount")).alias("avg_order_value"),
            count_distinct("customer_id").alias("distinct_customers"),
        )
        .withColumn("_date", col("order_date").cast("string"))
    )


def calendar_week_revenue(facts: DataFrame) -> DataFrame:
    """Compute revenue per order date, with its trailing sum and mean over seven calendar days."""
    daily = (
        facts.filter(col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.sum(to_cents(col("amount"))).alias("cents"))
    )
    return _aggregate_trailing_days(
        daily,
        7,
        (F.sum(_value_within_days(1, "cents")) / 100).alias("total_revenue"),
        count("cents").alias("days_present"),
        (F.sum("cents") / 100).alias("revenue_7d"),
        (avg("cents") / 100).alias("revenue_7d_avg"),
    )


def active_customers(
    facts: DataFrame, window_sizes: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct customers per order date over trailing windows, sized in days.

    One scan of the facts builds daily HyperLogLog sketches, which are merged for each window.
    """
    # Hash the IDs first because sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_BITS)
    daily = (
        facts.dropna(subset=["order_date", "customer_id"])
        .groupBy("order_date")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
    )

    def estimate_customers(days: int) -> Column:
        merged = hll_union_agg(_value_within_days(days, "sketch"))
        # Force a merge: the estimate of an unmerged sketch depends on insertion order.
        return hll_sketch_estimate(hll_union(merged, merged)).alias(
            f"customers_{days}d"
        )

    fact_rows = F.sum(_value_within_days(1, "rows")).alias("fact_rows")
    return _aggregate_trailing_days(
        daily, max(window_sizes), fact_rows, *map(estimate_customers, window_sizes)
    )


def _aggregate_trailing_days(
    daily: DataFrame, days: int, *aggregates: Column
) -> DataFrame:
    """Aggregate over a trailing window of ``days`` calendar days for each row of ``daily``."""
    return (
        daily.withColumn("_age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("order_date", "_age").alias("order_date"))
        .agg(F.min("_age").alias("_youngest"), *aggregates)
        .filter("_youngest = 0")
        .drop("_youngest")
    )


def _value_within_days(days: int, column: str) -> Column:
    return when(col("_age") < days, col(column))
