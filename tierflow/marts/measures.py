"""Semantic model for reports: shared measures that can be evaluated for any slice and role."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    isnull,
    lit,
    row_number,
    substring_index,
    try_divide,
    when,
)

from tierflow.functions.calendar import calendar_columns, calendar_table
from tierflow.functions.money import to_cents, money_sum

FULL_ACCESS_ROLE = "DataReader"

# Row-level security predicate applied to orders for each report role.
ROLE_FILTERS = {
    FULL_ACCESS_ROLE: "true",
    "RegionalAnalyst": "lower(status) IS DISTINCT FROM 'cancelled'",
}


def measures() -> dict[str, Column]:
    """Return the report aggregates by name. All rows with a null order ID count as one order."""
    revenue = money_sum(col("amount"))
    order_count = count_distinct("order_id") + (count_if(isnull("order_id")) > 0).cast(
        "int"
    )
    return {
        "total_revenue": revenue,
        "order_count": order_count,
        "avg_order_value": try_divide(revenue, order_count),
        "units_sold": F.sum("quantity"),
    }


def filter_orders_by_role(orders: DataFrame, role: str) -> DataFrame:
    """Return the orders visible to a role, or no rows if the role is unknown."""
    return orders.filter(ROLE_FILTERS.get(role, "false"))


def report_rows(orders: DataFrame, role: str) -> DataFrame:
    """Filter orders by role, drop null order dates and add the calendar columns."""
    dated_orders = filter_orders_by_role(orders, role).filter(
        col("order_date").isNotNull()
    )
    return dated_orders.withColumns(calendar_columns(col("order_date")))


def evaluate(
    orders: DataFrame,
    role: str,
    group_by: Sequence[str] = (),
    where: Column | str = "true",
) -> DataFrame:
    """Evaluate all measures for a role, grouped by the given order, product or calendar columns."""
    return (
        report_rows(orders, role)
        .filter(where)
        .groupBy(*group_by)
        .agg(*_named_measures())
    )


def evaluate_levels(
    orders: DataFrame,
    role: str,
    levels: Mapping[str, Sequence[str]],
    where: Column | str = "true",
) -> DataFrame:
    """Evaluate all measures like ``evaluate``, for several named grouping sets in one scan.

    Every level is computed from the orders, since distinct counts and ratios are non-additive.
    """
    columns = list(dict.fromkeys(name for level in levels.values() for name in level))
    label = lit(None)
    for name, level in levels.items():
        grouping_id = sum(
            2**bit
            for bit, column in enumerate(reversed(columns))
            if column not in level
        )
        label = when(F.grouping_id() == grouping_id, name).otherwise(label)
    return (
        report_rows(orders, role)
        .filter(where)
        .groupingSets([list(level) for level in levels.values()], *columns)
        .agg(label.alias("level"), *_named_measures())
        .select("level", *columns, *measures())
    )


def evaluate_calendar(orders: DataFrame, role: str) -> DataFrame:
    """Join daily measures onto the date dimension. Measures are null on days without orders."""
    daily = evaluate(orders, role, ["order_date"]).withColumnRenamed(
        "order_date", "date"
    )
    return calendar_table(orders.sparkSession).join(daily, "date", "left")


def smoothed_revenue(trend: DataFrame) -> DataFrame:
    """Compute the mean moving average per month (``none`` for null dates) and overall (``all``)."""
    month = substring_index(col("order_date").cast("string"), "-", 2)
    periods = array(coalesce(month, lit("none")), lit("all"))
    return (
        trend.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            count("*").alias("day_count"), avg("revenue_7d_avg").alias("revenue_7d_avg")
        )
    )


def top_products(
    facts: DataFrame, products: DataFrame, role: str, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue in each category, with their share of its revenue.

    The category subtotal is included as rank 0. Spark applies the window group limit before the
    shuffle, so a large category never ends up in a single task and needs no second scan.
    """
    product_sales = (
        report_rows(facts, role)
        .dropna(subset=["product_id", "amount"])
        .groupBy("product_id")
        .agg(
            F.sum(to_cents(col("amount"))).alias("cents"),
            F.sum("quantity").alias("units_sold"),
        )
        .join(products, "product_id", "left")
    )
    product_cols = ["category", "product_id", "name"]
    with_totals = product_sales.groupingSets(
        [product_cols, ["category"]], *product_cols
    ).agg(F.sum("cents").alias("cents"), F.sum("units_sold").alias("units_sold"))
    rank_window = Window.partitionBy("category").orderBy(
        col("product_id").isNotNull(), desc("cents"), "product_id"
    )
    return (
        with_totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n + 1)
        .select(
            col("category").alias("product_category"),
            (col("place") - 1).alias("revenue_rank"),
            "product_id",
            col("name").alias("product_name"),
            (col("cents") / 100).alias("total_revenue"),
            "units_sold",
            try_divide("cents", first("cents").over(rank_window)).alias(
                "revenue_share"
            ),
        )
        .filter("revenue_rank > 0")
    )


def _named_measures() -> list[Column]:
    return [measure.alias(name) for name, measure in measures().items()]
