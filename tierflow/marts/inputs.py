"""Transformations that prepare silver data for the gold tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierflow.functions.times import utc_day
from tierflow.marts.tables import DIM_PRODUCT, FACT_ORDERS
from tierflow.operators.latest import latest_per_key

PRODUCT_KEY = ("product_id",)
PRODUCT_ATTRIBUTES = ("sku", "name", "category", "unit_cost")
CUSTOMER_KEY = ("customer_id",)
CUSTOMER_ATTRIBUTES = ("last_known_status",)


def build_order_facts(sales: DataFrame) -> DataFrame:
    """Project silver sales onto the fact schema, truncating the order timestamp to a UTC date."""
    dated_sales = sales.withColumn("order_date", utc_day(col("order_date")))
    return dated_sales.select(*FACT_ORDERS.schema.names)


def latest_products(inventory: DataFrame) -> DataFrame:
    """Return each product's attributes from its latest inventory snapshot."""
    columns = DIM_PRODUCT.schema.names
    snapshots = inventory.select(*columns, "_date", "ingested_at")
    return latest_per_key(
        snapshots, PRODUCT_KEY, ["_date", "ingested_at", "sku"]
    ).select(*columns)


def daily_customer_statuses(sales: DataFrame) -> DataFrame:
    """Return the latest order status per customer and load date."""
    return _get_latest_status(sales, [*CUSTOMER_KEY, "_date"])


def latest_customer_statuses(sales: DataFrame) -> DataFrame:
    """Return the latest order status per customer across all load dates."""
    return _get_latest_status(sales, [*CUSTOMER_KEY])


def _get_latest_status(sales: DataFrame, key: list[str]) -> DataFrame:
    order_by = ["_date", "ingested_at", "order_id"]
    statuses = sales.filter(col("customer_id").isNotNull()).select(
        "customer_id", col("status").alias("last_known_status"), *order_by
    )
    return latest_per_key(statuses, key, order_by).select(*key, *CUSTOMER_ATTRIBUTES)
