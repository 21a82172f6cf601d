"""Refresh the metric tables from the published fact table."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tierflow.lake import Lake
from tierflow.marts.features import lifetime_features
from tierflow.marts.metrics import daily_revenue
from tierflow.marts.tables import (
    CUSTOMER_FEATURES,
    DAILY_REVENUE_SUMMARY,
    FACT_ORDERS,
    GoldTable,
)
from tierflow.plans.checks import ConstraintEnforcer, OnViolation
from tierflow.plans.run import RunContext
from tierflow.session import run_in_parallel, materialize
from tierflow.sources.filesystem import StateFile

log = logging.getLogger(__name__)


def write_metric(lake: Lake, table: GoldTable, df: DataFrame) -> int:
    """Overwrite a metric table, allowing schema changes, and return the number of rows written."""
    row_count = lake.gold(table).overwrite(df)
    log.info("wrote %d rows to %s", row_count, table.name)
    return row_count


def refresh_metrics(
    lake: Lake,
    run: RunContext,
    affected_only: bool = False,
    on_violation: OnViolation = OnViolation.KEEP,
) -> dict[GoldTable, int]:
    """Recompute both metric tables from the fact table and return their row counts.

    Constraint violations are recorded under the run date.
    """
    run_dates = [run.started_at.date()]

    def refresh_revenue_summary() -> int:
        enforcer = ConstraintEnforcer(
            lake, DAILY_REVENUE_SUMMARY, on_violation, run_dates
        )
        refresh_revenue(lake, affected_only, enforcer)
        return len(lake.gold(DAILY_REVENUE_SUMMARY).partitions())

    def refresh_customer_features() -> int:
        features_df = lifetime_features(lake.gold(FACT_ORDERS).read(), run.started_at)
        enforcer = ConstraintEnforcer(lake, CUSTOMER_FEATURES, on_violation, run_dates)
        return write_metric(
            lake, CUSTOMER_FEATURES, _enforce_constraints(features_df, enforcer)
        )

    tables = (DAILY_REVENUE_SUMMARY, CUSTOMER_FEATURES)
    return dict(
        zip(
            tables,
            run_in_parallel(
                lake.spark, refresh_revenue_summary, refresh_customer_features
            ),
        )
    )


def record_affected_days(
    lake: Lake, facts: DataFrame, load_days: Sequence[date]
) -> None:
    """Record the order dates affected by overwriting ``load_days`` with ``facts``.

    Call this before the write so the dates survive a restart. All dates count as affected until
    the revenue table is first computed, or if the data being replaced is missing.
    """
    state_file = _get_affected_days_metadata(lake)
    table = lake.gold(FACT_ORDERS)
    if (recorded_days := state_file.read()) is None:
        return
    if table.intact_partitions(load_days) < table.partitions() & {
        (str(day),) for day in load_days
    }:
        state_file.write(None)
        return
    changed_df = table.read(load_days, like=facts).unionByName(facts)
    order_dates = (
        changed_df.select(col("order_date").cast("string")).distinct().collect()
    )
    state_file.write([*{*recorded_days, *(day for (day,) in order_dates)}])


def refresh_revenue(
    lake: Lake, affected_only: bool = False, enforcer: ConstraintEnforcer | None = None
) -> list[str | None] | None:
    """Recompute the revenue table, or only the order dates saved by ``record_affected_days``.

    Dates with no remaining facts are removed. Returns the recomputed dates, or None for a full
    refresh.
    """
    facts = lake.gold(FACT_ORDERS).read()
    state_file = _get_affected_days_metadata(lake)
    affected_days = state_file.read() if affected_only else None
    if affected_days is None:
        write_metric(
            lake,
            DAILY_REVENUE_SUMMARY,
            _enforce_constraints(daily_revenue(facts), enforcer),
        )
    else:
        order_date = col("order_date")
        is_affected = order_date.isin(
            [lit(day).cast("date") for day in affected_days if day]
        )
        if None in affected_days:
            is_affected |= order_date.isNull()
        log.info(
            "recomputing %d days of %s", len(affected_days), DAILY_REVENUE_SUMMARY.name
        )
        revenue_df = _enforce_constraints(
            daily_revenue(facts.filter(is_affected)), enforcer
        )
        lake.gold(DAILY_REVENUE_SUMMARY).replace_partitions(revenue_df, affected_days)
    state_file.write([])
    return affected_days


def _enforce_constraints(
    df: DataFrame, enforcer: ConstraintEnforcer | None
) -> DataFrame:
    """Apply the enforcer if active, materializing ``df`` first because it is read twice."""
    return enforcer.admit(materialize(df)) if enforcer and enforcer.is_active else df


def _get_affected_days_metadata(lake: Lake) -> StateFile:
    return lake.note("gold", DAILY_REVENUE_SUMMARY.name, "_affected.json")
