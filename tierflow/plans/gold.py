"""The silver-to-gold job."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierflow.feed import Feed
from tierflow.feeds import INVENTORY, SALES, find_feed
from tierflow.functions.times import normalize_dates, trailing_window_dates
from tierflow.lake import Lake
from tierflow.marts import inputs
from tierflow.marts.tables import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS, GoldTable
from tierflow.plans.catalog import sync_catalog_locations
from tierflow.plans.checks import (
    ConstraintEnforcer,
    OnViolation,
    require_constraints,
    validate_days,
)
from tierflow.plans.merge_days import merge_customers, merge_products
from tierflow.plans.metrics import record_affected_days, refresh_metrics
from tierflow.plans.registry import register_refresh
from tierflow.plans.run import RunContext
from tierflow.plans.silver import get_load_reports, require_loaded
from tierflow.session import run_in_parallel

log = logging.getLogger(__name__)


def load_gold(
    lake: Lake,
    days: date | Sequence[date],
    window_days: int = SALES.restatement_days,
    on_violation: OnViolation = OnViolation.KEEP,
    affected_only: bool = False,
) -> dict[str, int]:
    """Load one or more days into gold and return the row counts recorded in the registry.

    Merges each day's silver rows into both dimensions, overwrites the facts for the trailing
    ``window_days`` and recomputes the metric tables. With ``affected_only``, the revenue table is
    recomputed only where its facts changed. Days may arrive out of order and may be restated,
    including those within the window. The number of Spark jobs does not grow with the day count.

    Every write is safe to retry, so an interrupted run can simply be restarted.
    """
    days, on_violation = normalize_dates(days), OnViolation(on_violation)
    window_dates = trailing_window_dates(days, window_days)
    sales_feed = find_feed(SALES.name)
    inventory_feed = find_feed(INVENTORY.name)
    require_loaded(lake, sales_feed.name, days)
    require_loaded(lake, inventory_feed.name, days)
    run = RunContext()

    sales_df, _ = run_in_parallel(
        lake.spark,
        lambda: read_validated_silver(lake, sales_feed, window_dates, run),
        lambda: read_validated_silver(lake, inventory_feed, days, run),
    )
    fact_policy = on_violation
    if on_violation is OnViolation.FAIL:
        # Fail early so the dimensions are also left unchanged. The facts need no second check.
        require_constraints(inputs.build_order_facts(sales_df), FACT_ORDERS)
        fact_policy = OnViolation.KEEP

    def load_facts_and_metrics() -> dict[GoldTable, int]:
        inserted_count = replace_facts(lake, sales_df, window_dates, fact_policy)
        return {FACT_ORDERS: inserted_count} | refresh_metrics(
            lake, run, affected_only, on_violation
        )

    product_count, customer_count, fact_and_metric_counts = run_in_parallel(
        lake.spark,
        lambda: merge_products(lake, days, on_violation, watched=window_dates),
        lambda: merge_customers(lake, days, on_violation, watched=window_dates),
        load_facts_and_metrics,
    )
    row_counts = {
        DIM_PRODUCT: product_count,
        DIM_CUSTOMER: customer_count,
    } | fact_and_metric_counts
    finalize_load(lake, run, row_counts)
    return {table.name: count for table, count in row_counts.items()}


def finalize_load(
    lake: Lake, run: RunContext, row_counts: Mapping[GoldTable, int]
) -> None:
    """Record the refreshed tables in the registry and sync their catalog locations."""
    register_refresh(lake, run, row_counts)
    sync_catalog_locations(lake)


def read_validated_silver(
    lake: Lake, feed: Feed, days: Sequence[date], run: RunContext
) -> DataFrame:
    """Return the silver rows for the given days that pass the source's gold rules."""
    silver_df = lake.silver(feed.name).read(days)
    return validate_days(
        lake, silver_df, f"gold_{feed.name}", feed.gold_rules, days, run
    )


def replace_facts(
    lake: Lake,
    sales_df: DataFrame,
    days: Sequence[date],
    on_violation: OnViolation = OnViolation.KEEP,
) -> int:
    """Overwrite fact partitions for ``days`` from silver sales. Returns the inserted row count."""
    facts_df = inputs.build_order_facts(sales_df.filter(col("_date").isin(list(days))))
    facts_df = ConstraintEnforcer(lake, FACT_ORDERS, on_violation, days).admit(facts_df)
    record_affected_days(lake, facts_df, days)
    expected_rows = sum(
        report.silver_rows
        for report in get_load_reports(lake, SALES.name)
        if report.day in days
    )
    inserted_count = lake.gold(FACT_ORDERS).replace_partitions(
        facts_df, days, expected_rows=expected_rows
    )
    log.info(
        "replaced %d days of %s with %d rows",
        len(days),
        FACT_ORDERS.name,
        inserted_count,
    )
    return inserted_count
