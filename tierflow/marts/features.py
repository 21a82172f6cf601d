"""Per-customer features for model training."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    date_from_unix_date,
    greatest,
    least,
    lit,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tierflow.functions.money import to_cents, money_mean, money_sum


def lifetime_features(facts_df: DataFrame, refreshed_at: datetime) -> DataFrame:
    """Aggregate the full order history into one feature row per customer."""
    return (
        facts_df.groupBy("customer_id")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            money_sum(col("amount")).alias("total_spend"),
            money_mean(col("amount")).alias("avg_order_value"),
            F.max("order_date").alias("last_order_date"),
            count_distinct("product_id").alias("distinct_products"),
        )
        .withColumn("feature_refreshed_at", lit(refreshed_at))
    )


def rolling_features(facts_df: DataFrame, days: int = 30) -> DataFrame:
    """Compute point-in-time features per customer and order date from data known before that date.

    A row is active from the day after it has been both ordered and loaded until its order is
    ``days`` old. To avoid a range join, each row emits count deltas at both ends of that interval.
    Spend is pre-aggregated by order date and known date, then summed from scratch for each window,
    so a very large amount affects only the dates on which it is active. Everything is aggregated
    before windowing, so the number of dates bounds the window size even for skewed customers.
    """
    orders_df = facts_df.dropna(subset=["customer_id", "order_date"]).withColumns(
        {
            "known_on": greatest("order_date", "_date"),
            "last_day": date_add("order_date", days),
        }
    )
    deltas_df = _compute_row_deltas(orders_df).unionByName(
        _compute_dedup_deltas(orders_df), allowMissingColumns=True
    )
    daily_df = deltas_df.groupBy(
        "customer_id", unix_date("day").alias("day"), "counts_after"
    ).agg(
        F.max(unix_date("known_order")).alias("known_order"),
        *(F.sum(name).alias(name) for name in ("orders", "products", "spend")),
    )
    daily_df = daily_df.withColumn("hash", xxhash64("customer_id"))
    customer_window = Window.partitionBy("hash", "customer_id").orderBy("day")
    history_window = customer_window.rangeBetween(Window.unboundedPreceding, -1)

    def sum_prior_deltas(name: str) -> Column:
        return coalesce(F.sum(name).over(history_window), lit(0))

    def add_if_known(acc: Column, entry: Column) -> Column:
        return acc + when(
            entry.counts_after < col("feature_date"), entry.spend
        ).otherwise(0)

    spend_entry = when(col("spend").isNotNull(), struct("counts_after", "spend"))
    min_counts_after = F.min("counts_after").over(customer_window.rangeBetween(0, 0))
    spend_col = f"spend_{days}d"
    return (
        daily_df.select(
            "customer_id",
            date_from_unix_date("day").alias("feature_date"),
            sum_prior_deltas("orders").alias(f"orders_{days}d"),
            sum_prior_deltas("products").alias(f"products_{days}d"),
            collect_list(spend_entry)
            .over(customer_window.rangeBetween(-days, -1))
            .alias(spend_col),
            (col("day") - F.max("known_order").over(history_window)).alias(
                "days_since_last_order"
            ),
            (col("counts_after") == min_counts_after).alias("ordered"),
        )
        .filter("ordered")
        .drop("ordered")
        .withColumn(spend_col, aggregate(spend_col, lit(0.0), add_if_known) / 100)
    )


def _compute_row_deltas(orders_df: DataFrame) -> DataFrame:
    """Emit each row's spend on its order date, count increments once known and decrements on expiry."""
    deltas = {
        "orders": col("order_id").isNotNull().cast("bigint"),
        "products": col("product_id").isNotNull().cast("bigint"),
        "spend": to_cents(col("amount")),
    }
    active_deltas = {
        name: when(_has_active_interval(), delta) for name, delta in deltas.items()
    }
    return orders_df.withColumns(
        {**active_deltas, "after": least("known_on", "last_day")}
    ).selectExpr(
        "customer_id",
        """stack(3,
            order_date, after, NULL,       NULL,    NULL,      spend,
            known_on,   NULL,  order_date, orders,  products,  NULL,
            last_day,   NULL,  NULL,       -orders, -products, NULL
        ) AS (day, counts_after, known_order, orders, products, spend)""",
    )


def _compute_dedup_deltas(orders_df: DataFrame) -> DataFrame:
    """Emit correction deltas so an order or product with several active rows is counted once.

    An item's rows with identical intervals count once, and only after the item's earlier intervals
    have ended. Most items have a single row and need no correction.
    """
    item_key = ["customer_id", "is_order", "item"]
    intervals_df = (
        orders_df.filter(_has_active_interval())
        .selectExpr(
            "*", "stack(2, true, order_id, false, product_id) AS (is_order, item)"
        )
        .filter(col("item").isNotNull())
        .groupBy(*item_key, "known_on", "last_day")
        .agg(count("*").alias("copies"))
    )
    max_prior_end = F.max("last_day").over(_preceding_rows(item_key, "known_on"))
    delta = col("step")
    return (
        intervals_df.withColumn(
            "new_after", least("last_day", greatest("known_on", max_prior_end))
        )
        .filter("copies > 1 OR new_after > known_on")
        .selectExpr(
            "customer_id",
            "is_order",
            "stack(3, known_on, -copies, new_after, 1L, last_day, copies - 1) AS (day, step)",
        )
        .select(
            "customer_id",
            "day",
            when(col("is_order"), delta).alias("orders"),
            when(~col("is_order"), delta).alias("products"),
        )
    )


def _has_active_interval() -> Column:
    return col("known_on") < col("last_day")


def _preceding_rows(key: Sequence[str], order: str) -> WindowSpec:
    # IDs share long prefixes, so a leading hash makes the window's sort cheap.
    window = Window.partitionBy(xxhash64(*key), *key).orderBy(order)
    return window.rowsBetween(Window.unboundedPreceding, -1)
