"""Views, report measures and models over the stored gold tables."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tierflow.functions.money import money_sum
from tierflow.lake import Lake
from tierflow.marts import measures, metrics, views
from tierflow.marts.features import lifetime_features
from tierflow.marts.measures import FULL_ACCESS_ROLE
from tierflow.marts.tables import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS
from tierflow.models import repeat_purchase
from tierflow.models.segments import SegmentModel, fit_segments
from tierflow.plans.catalog import publish_catalog
from tierflow.plans.gold import load_gold
from tierflow.plans.metrics import refresh_metrics
from tierflow.plans.run import RunContext
from tierflow.queries.dataset import (
    LOAD_DAY,
    seed_gold_tables,
    create_pre_load_lake,
    read_gold_table,
)
from tierflow.session import materialize
from tierflow.sources.table import Table

log = logging.getLogger(__name__)


def gold_catalog_publish(
    spark: SparkSession, data_dir: str, database: str = "gold"
) -> DataFrame:
    """Publish the gold tables and views to the catalog and return their columns and row counts."""
    lake = Lake.scratch(spark)
    seed_gold_tables(lake, data_dir, DIM_PRODUCT, DIM_CUSTOMER, FACT_ORDERS)
    refresh_metrics(lake, RunContext())

    def describe_relation(name: str, kind: str) -> DataFrame:
        relation = spark.table(f"{database}.{name}")
        return relation.agg(
            lit(name).alias("relation_name"),
            lit(kind).alias("kind"),
            lit(sorted(relation.columns)).alias("column_names"),
            count("*").alias("row_count"),
        )

    published = publish_catalog(lake, database, roles=False).items()
    # Materialize now, because the relations may be republished at any time.
    return materialize(
        reduce(
            DataFrame.union, (describe_relation(name, kind) for name, kind in published)
        )
    )


def role_views_follow_load(
    spark: SparkSession,
    data_dir: str,
    day: date = LOAD_DAY,
    database: str = "gold_by_role",
) -> DataFrame:
    """Aggregate each role's SQL view by product category, before and after a gold load."""
    lake = create_pre_load_lake(spark, data_dir, day)
    refresh_metrics(lake, RunContext())
    publish_catalog(lake, database)

    def aggregate_view(phase: str, role: str) -> DataFrame:
        orders = spark.sql(f"SELECT * FROM {database}.{views.role_view(role)[0]}")
        labels = lit(phase).alias("phase"), lit(role).alias("role_name")
        return orders.groupBy(*labels, "product_category").agg(
            count("*").alias("fact_rows"),
            money_sum(col("amount")).alias("total_revenue"),
            F.max("_date").alias("last_loaded"),
        )

    def snapshot_role_views(phase: str) -> DataFrame:
        return materialize(
            reduce(
                DataFrame.union,
                (aggregate_view(phase, r) for r in measures.ROLE_FILTERS),
            )
        )

    before_load = snapshot_role_views("before")
    load_gold(lake, day)
    return before_load.union(snapshot_role_views("after"))


def v_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order facts joined with the product SKU, name and category."""
    return views.join_orders_with_products(
        read_gold_table(spark, data_dir, FACT_ORDERS),
        read_gold_table(spark, data_dir, DIM_PRODUCT),
    )


def rls_fact_orders(
    spark: SparkSession, data_dir: str, role: str = "RegionalAnalyst"
) -> DataFrame:
    """Return the order view with row-level security applied for the given role."""
    return measures.filter_orders_by_role(v_fact_orders(spark, data_dir), role)


def v_dim_customer_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current SCD Type 2 version of each customer."""
    return views.get_current_customers(read_gold_table(spark, data_dir, DIM_CUSTOMER))


def v_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer features joined with each customer's current status."""
    features = lifetime_features(
        read_gold_table(spark, data_dir, FACT_ORDERS), RunContext().started_at
    )
    return views.join_features_with_status(
        features, read_gold_table(spark, data_dir, DIM_CUSTOMER)
    )


def v_daily_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with a trailing seven-row moving average."""
    return views.compute_revenue_trend(
        metrics.daily_revenue(read_gold_table(spark, data_dir, FACT_ORDERS))
    )


def revenue_7d_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing revenue over seven calendar days, which stays correct when dates are missing."""
    return metrics.calendar_week_revenue(read_gold_table(spark, data_dir, FACT_ORDERS))


def measures_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report measures overall and by year, quarter and month."""
    levels = {
        "all": (),
        "year": ("year",),
        "quarter": ("year", "quarter"),
        "month": ("year", "quarter", "month"),
    }
    return measures.evaluate_levels(
        read_gold_table(spark, data_dir, FACT_ORDERS), FULL_ACCESS_ROLE, levels
    )


def measures_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily measures to the date dimension, so that days without orders show as gaps."""
    return measures.evaluate_calendar(
        read_gold_table(spark, data_dir, FACT_ORDERS), FULL_ACCESS_ROLE
    )


def measures_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report measures by product category and status, with all subtotals."""
    levels = {
        "category_status": ("product_category", "status"),
        "category": ("product_category",),
        "status": ("status",),
        "all": (),
    }
    return measures.evaluate_levels(
        v_fact_orders(spark, data_dir), FULL_ACCESS_ROLE, levels
    )


def measures_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly report measures under each role's row filter."""
    facts = read_gold_table(spark, data_dir, FACT_ORDERS)
    reports = (
        measures.evaluate(facts, role, ["year", "week"]).select(
            lit(role).alias("role_name"), "*"
        )
        for role in measures.ROLE_FILTERS
    )
    return reduce(DataFrame.union, reports)


def measure_revenue_7d_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of the revenue moving average by month and overall."""
    return measures.smoothed_revenue(v_daily_revenue_summary(spark, data_dir))


def measures_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    facts, products = (
        read_gold_table(spark, data_dir, table) for table in (FACT_ORDERS, DIM_PRODUCT)
    )
    return measures.top_products(facts, products, FULL_ACCESS_ROLE)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customer counts."""
    return metrics.active_customers(read_gold_table(spark, data_dir, FACT_ORDERS))


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 3, 1), seed: int = 0
) -> DataFrame:
    """Fit and save a five-segment model, then reload it to assign each customer a segment."""
    features = lifetime_features(
        read_gold_table(spark, data_dir, FACT_ORDERS), RunContext().started_at
    )
    customers = materialize(features.filter(col("customer_id").isNotNull()))
    model_table = Table(spark, Lake.scratch(spark).path("gold", "models", "segments"))
    fit_segments(customers, as_of, seed=seed).save(model_table)
    assignments = SegmentModel.load(model_table).assign(customers)
    return assignments.select("customer_id", "total_orders", "segment")


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cut_off: date = date(2024, 2, 1)
) -> DataFrame:
    """Predict each known customer's probability of ordering within 28 days of the cutoff."""
    facts = read_gold_table(spark, data_dir, FACT_ORDERS)
    model_path = Lake.scratch(spark).path("gold", "models", "repeat_purchase")
    repeat_purchase.train(facts, cut_off, model_path)
    dataset = repeat_purchase.build_training_dataset(facts, cut_off)
    scores = materialize(repeat_purchase.score(dataset, model_path))
    log.info(
        "held-out area under the ROC curve: %.4f",
        repeat_purchase.compute_area_under_roc(scores),
    )
    return scores
