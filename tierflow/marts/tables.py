"""Definitions of the five gold tables: schema, layout, constraints and ownership."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from tierflow.operators.validation import Rule, build_check_constraint


@dataclass(frozen=True)
class GoldTable:
    """A gold table definition. ``sla_by_utc`` is its daily SLA deadline.

    The layout attributes match those of ``sources.table.Table``.
    """

    name: str
    description: str
    columns: str
    constraints: tuple[Rule, ...]
    partition_by: tuple[str, ...] = ()
    tiny_partitions: bool = False
    sort_by: tuple[str, ...] = ()
    owner_team: str = "data-engineering"
    sla_by_utc: str = "06:00"

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


DIM_PRODUCT = GoldTable(
    name="dim_product",
    description="The latest attributes of every product.",
    columns="product_id string, sku string, name string, category string, unit_cost double",
    constraints=(
        build_check_constraint("dim_product_id_not_null", "product_id IS NOT NULL"),
        build_check_constraint(
            "dim_product_sku_not_null", "sku IS NOT NULL AND trim(sku) != ''"
        ),
        build_check_constraint("dim_product_unit_cost_non_negative", "unit_cost >= 0"),
    ),
)

DIM_CUSTOMER = GoldTable(
    name="dim_customer",
    description="Each customer's order status over time, one row per version.",
    columns="""customer_id string, last_known_status string, valid_from date, valid_to date,
        is_current boolean""",
    constraints=(
        build_check_constraint("dim_customer_id_not_null", "customer_id IS NOT NULL"),
        build_check_constraint(
            "dim_customer_valid_to_after_from", "valid_to >= valid_from"
        ),
    ),
    partition_by=("valid_to", "is_current"),
)

FACT_ORDERS = GoldTable(
    name="fact_orders",
    description="Orders, one row for each day on which one was delivered.",
    columns="""order_id string, customer_id string, product_id string, quantity bigint,
        unit_price double, amount double, status string, order_date date, _date date""",
    constraints=(
        build_check_constraint("fact_orders_order_id_not_null", "order_id IS NOT NULL"),
        build_check_constraint("fact_orders_amount_non_negative", "amount >= 0"),
        build_check_constraint("fact_orders_quantity_positive", "quantity >= 1"),
        build_check_constraint(
            "fact_orders_order_date_not_null", "order_date IS NOT NULL"
        ),
    ),
    partition_by=("_date",),
    # Data is written by load date, but reports and the revenue refresh filter by order date.
    sort_by=("order_date",),
)

DAILY_REVENUE_SUMMARY = GoldTable(
    name="daily_revenue_summary",
    description="Revenue, orders and customers per order day.",
    columns="""order_date date, total_revenue double, order_count bigint, avg_order_value double,
        distinct_customers bigint, _date string""",
    constraints=(
        build_check_constraint(
            "daily_revenue_total_non_negative", "total_revenue >= 0"
        ),
        build_check_constraint(
            "daily_revenue_order_count_positive", "order_count >= 0"
        ),
    ),
    partition_by=("_date",),
    tiny_partitions=True,
    owner_team="analytics",
    sla_by_utc="07:00",
)

CUSTOMER_FEATURES = GoldTable(
    name="customer_features",
    description="Each customer's whole order history, summed up for model training.",
    columns="""customer_id string, total_orders bigint, total_spend double, avg_order_value double,
        last_order_date date, distinct_products bigint, feature_refreshed_at timestamp""",
    constraints=(
        build_check_constraint(
            "customer_features_id_not_null", "customer_id IS NOT NULL"
        ),
        build_check_constraint(
            "customer_features_total_orders_non_negative", "total_orders >= 0"
        ),
    ),
    owner_team="ml-platform",
    sla_by_utc="08:00",
)

GOLD_TABLES = (
    DIM_PRODUCT,
    DIM_CUSTOMER,
    FACT_ORDERS,
    DAILY_REVENUE_SUMMARY,
    CUSTOMER_FEATURES,
)
