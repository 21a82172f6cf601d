"""Business views over the gold tables. The catalog and the DataFrame API share the same SQL."""

import re

from pyspark.sql import DataFrame

from tierflow.marts.measures import ROLE_FILTERS

# Placeholders in braces are a view's input relations. Views are listed in dependency order.
VIEWS = {
    "v_fact_orders": """
        SELECT order_id, customer_id, product_id,
               sku AS product_sku, name AS product_name, category AS product_category,
               quantity, unit_price, amount, status, order_date, _date
        FROM {fact_orders} LEFT JOIN {dim_product} USING (product_id)
        WHERE order_date IS NOT NULL
    """,
    "v_dim_customer_current": """
        SELECT customer_id, last_known_status, valid_from FROM {dim_customer} WHERE is_current
    """,
    "v_customer_features": """
        SELECT customer_id, last_known_status, total_orders, total_spend, avg_order_value,
               last_order_date, distinct_products, feature_refreshed_at
        FROM {customer_features} LEFT JOIN {v_dim_customer_current} USING (customer_id)
    """,
    # The window is unpartitioned, but its input is one row per day regardless of fact table size.
    "v_daily_revenue_summary": """
        SELECT order_date, total_revenue, order_count, avg_order_value, distinct_customers,
               avg(total_revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS revenue_7d_avg
        FROM {daily_revenue_summary}
    """,
}


def role_view(role: str) -> tuple[str, str]:
    """Return the name (e.g. ``v_fact_orders_data_reader``) and SQL of a role's orders view."""
    suffix = "_".join(re.findall("[A-Z]?[a-z0-9]+|[A-Z]+", role)).lower()
    return (
        f"v_fact_orders_{suffix}",
        f"SELECT * FROM {{v_fact_orders}} WHERE {ROLE_FILTERS[role]}",
    )


def join_orders_with_products(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich orders with the product SKU, name and category, dropping null order dates."""
    return _query_view("v_fact_orders", fact_orders=facts, dim_product=products)


def get_current_customers(customers: DataFrame) -> DataFrame:
    """Return the current SCD2 version of each customer."""
    return _query_view("v_dim_customer_current", dim_customer=customers)


def join_features_with_status(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich customer features with each customer's current status."""
    current = get_current_customers(customers)
    return _query_view(
        "v_customer_features",
        customer_features=features,
        v_dim_customer_current=current,
    )


def compute_revenue_trend(daily_revenue: DataFrame) -> DataFrame:
    """Return daily revenue with a seven-row moving average, which skips days without orders."""
    return _query_view("v_daily_revenue_summary", daily_revenue_summary=daily_revenue)


def _query_view(name: str, **relations: DataFrame) -> DataFrame:
    spark = next(iter(relations.values())).sparkSession
    return spark.sql(VIEWS[name], **relations)
