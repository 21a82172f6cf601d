"""Backfill, reconcile and recover each tier from its upstream tier."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from tierflow.feed import Feed
from tierflow.feeds import INVENTORY, SALES, find_feed
from tierflow.functions.times import trailing_window_dates
from tierflow.lake import Lake
from tierflow.marts.inputs import build_order_facts
from tierflow.marts.integrity import reconcile_facts
from tierflow.marts.tables import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS
from tierflow.operators.validation import get_valid_rows, apply_rules
from tierflow.plans.checks import OnViolation
from tierflow.plans.gold import (
    read_validated_silver,
    finalize_load,
    load_gold,
    replace_facts,
)
from tierflow.plans.ingest import ingest_api
from tierflow.plans.merge_days import merge_customers, merge_products
from tierflow.plans.metrics import refresh_metrics
from tierflow.plans.run import RunContext
from tierflow.plans.silver import (
    LoadedDay,
    load_records,
    load_silver,
    get_load_reports,
    require_loaded,
)
from tierflow.session import run_in_parallel, create_small_df
from tierflow.sources.bronze import list_bronze_days, read_bronze
from tierflow.sources.table import Partition, Table

log = logging.getLogger(__name__)


def backfill(
    lake: Lake,
    start_date: date = date.min,
    end_date: date = date.max,
    records: Mapping[str, DataFrame] | None = None,
    on_violation: OnViolation = OnViolation.KEEP,
) -> dict[str, int]:
    """Load an inclusive date range into silver and then gold, and return the gold row counts.

    Bronze records come from the lake, or from ``records`` keyed by source name. Only days present
    in at least one source are loaded, so a wide range adds no cost. If a source's bronze data is
    missing but its silver partition exists, that partition is kept and loaded into gold as is.
    """
    if end_date < start_date:
        raise ValueError(f"the date range {start_date} to {end_date} is reversed")
    sources = (SALES.name, INVENTORY.name)

    def get_bronze_days(source: str) -> set[date]:
        if records is None:
            return set(list_bronze_days(lake, source))
        return {day for (day,) in records[source].select("_date").distinct().collect()}

    bronze_days = {source: get_bronze_days(source) for source in sources}
    silver_days = {
        name: _parse_partition_dates(lake.silver(name).partitions()) for name in sources
    }
    available_days = set().union(*bronze_days.values(), *silver_days.values())
    days = sorted(day for day in available_days if start_date <= day <= end_date)

    def load_source(source: str) -> None:
        load_days = [
            day
            for day in days
            if day in bronze_days[source] or day not in silver_days[source]
        ]
        bronze = (
            read_bronze(lake, source, load_days) if records is None else records[source]
        )
        load_records(lake, source, bronze, load_days)

    run_in_parallel(lake.spark, *(partial(load_source, source) for source in sources))
    return load_gold(lake, days, on_violation=on_violation)


def find_missing_fact_days(lake: Lake) -> list[date]:
    """Return silver sales days whose fact partition is absent, or listed but missing its data."""
    missing_partitions = (
        lake.silver(SALES.name).partitions()
        - lake.gold(FACT_ORDERS).intact_partitions()
    )
    return sorted(_parse_partition_dates(missing_partitions))


def count_rows_per_tier(
    lake: Lake, sources: Sequence[str] = (SALES.name, INVENTORY.name)
) -> DataFrame:
    """Count the rows currently in each tier per source and loaded day. Read-only.

    The final tier is the fact table for sales and silver for other sources. ``attrition`` is the
    fraction of bronze rows missing from that tier. ``lost_rows`` compares it with the silver row
    count reported by the load, so it is 0 unless a write or a folder was lost.
    """
    reports = (
        asdict(report)
        for source in sources
        for report in get_load_reports(lake, source)
    )
    schema = "source string, day date, bronze_rows bigint, silver_rows bigint"
    reports_df = create_small_df(lake.spark, reports, schema).toDF(
        "source", "_date", "bronze_rows", "due"
    )
    quarantine_df = lake.quarantine.read().select(
        col("_source").alias("source"), "_date"
    )

    def read_tier(table: Table, source: str, tier: str) -> DataFrame:
        df = table.read(table.intact_partitions(), like=quarantine_df)
        return df.select(lit(source), "_date", lit(tier))

    tier_dfs = [quarantine_df.withColumn("tier", lit("quarantine_rows"))]
    tier_dfs += [
        read_tier(lake.silver(source), source, "silver_rows") for source in sources
    ]
    tier_dfs += [read_tier(lake.gold(FACT_ORDERS), SALES.name, "gold_rows")]
    count_columns = ["quarantine_rows", "silver_rows", "gold_rows"]
    counts = (
        reduce(DataFrame.union, tier_dfs)
        .groupBy("source", "_date")
        .pivot("tier", count_columns)
        .count()
    )
    final_rows = coalesce("gold_rows", "silver_rows")
    bronze_rows = col("bronze_rows")
    return (
        reports_df.filter(bronze_rows > 0)
        .join(counts, ["source", "_date"], "left")
        .fillna(0)
        .withColumn("gold_rows", when(col("source") == SALES.name, col("gold_rows")))
        .withColumn(
            "attrition", greatest(bronze_rows - final_rows, lit(0)) / bronze_rows
        )
        .withColumn("lost_rows", col("due") - final_rows)
        .drop("due")
    )


def reconcile_days(
    lake: Lake,
    days: Sequence[date] | None = None,
    on_violation: OnViolation = OnViolation.KEEP,
) -> DataFrame:
    """Compare the stored facts for ``days`` (default: all) with what a load would write now.

    Use ``recover_facts`` to repair days reported as MISSING or OUTDATED.
    """
    feed = find_feed(SALES.name)
    sales = get_valid_rows(
        apply_rules(lake.silver(feed.name).read(days), feed.gold_rules)
    )
    expected = build_order_facts(sales)
    if OnViolation(on_violation) is OnViolation.QUARANTINE:
        expected = get_valid_rows(apply_rules(expected, FACT_ORDERS.constraints)).drop(
            "_dq_flags"
        )
    return reconcile_facts(expected, lake.gold(FACT_ORDERS).read(days, like=expected))


def recover_facts(
    lake: Lake,
    days: Sequence[date] | None = None,
    on_violation: OnViolation = OnViolation.KEEP,
) -> list[date]:
    """Rerun the fact load for ``days``, defaulting to the days with missing partitions.

    Each day's full restatement window is overwritten, so the same window is read from silver to
    preserve the rows of adjacent days. Returns the days that were replaced.
    """
    days = find_missing_fact_days(lake) if days is None else days
    require_loaded(lake, SALES.name, days)
    window_days = trailing_window_dates(days, SALES.restatement_days)
    if window_days:
        log.info("recovering the facts of %s", ", ".join(map(str, days)))
        _reload_facts(lake, window_days, on_violation)
    return window_days


def recover_bronze(
    lake: Lake,
    source: str | Feed,
    responses: DataFrame,
    days: Sequence[date] | None = None,
    on_violation: OnViolation = OnViolation.KEEP,
) -> list[LoadedDay]:
    """Re-ingest a source's API responses and reload those days into silver and gold."""
    feed = find_feed(source)
    days = [landed.day for landed in ingest_api(lake, feed, responses, days)]
    reports = load_silver(lake, feed, days)
    if feed.name == SALES.name:
        _reload_facts(lake, days, on_violation)
    elif feed.name == INVENTORY.name and days:
        run = RunContext()
        read_validated_silver(lake, feed, days, run)
        finalize_load(
            lake, run, {DIM_PRODUCT: merge_products(lake, days, on_violation)}
        )
    return reports


def _reload_facts(lake: Lake, days: Sequence[date], on_violation: OnViolation) -> None:
    run = RunContext()
    sales = read_validated_silver(lake, find_feed(SALES.name), days, run)
    row_counts = {FACT_ORDERS: replace_facts(lake, sales, days, on_violation)}
    if lake.gold(DIM_CUSTOMER).exists():
        row_counts[DIM_CUSTOMER] = merge_customers(lake, [], on_violation, watched=days)
    finalize_load(
        lake, run, row_counts | refresh_metrics(lake, run, on_violation=on_violation)
    )


def _parse_partition_dates(partitions: Iterable[Partition]) -> set[date]:
    return {date.fromisoformat(day) for (day,) in partitions}
