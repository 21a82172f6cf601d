"""The bronze-to-silver job."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierflow.feed import Feed
from tierflow.feeds import find_feed
from tierflow.functions.times import normalize_dates
from tierflow.lake import Lake
from tierflow.operators.quarantine import build_quarantine_rows
from tierflow.operators.refine import (
    ROW_COUNT_COLUMNS,
    select_silver_rows,
    compute_load_counts,
    build_load_rule_results,
    validate_and_deduplicate,
)
from tierflow.plans.run import DailyCounts, RunContext
from tierflow.session import cached, run_in_parallel
from tierflow.sources.bronze import MissingInputError, list_bronze_days, read_bronze
from tierflow.sources.filesystem import StateFile

log = logging.getLogger(__name__)


class SilverNotLoadedError(RuntimeError):
    """Raised when a job depends on a day with no successful silver load."""


@dataclass(frozen=True)
class LoadedDay:
    """Row counts for one day's load. The four counts after ``bronze_rows`` sum to it."""

    source: str
    day: date
    bronze_rows: int
    quarantine_rows: int
    duplicate_rows: int
    silver_rejects: int
    silver_rows: int
    warning_rows: int


def load_silver(
    lake: Lake, source: str | Feed, days: date | Sequence[date]
) -> list[LoadedDay]:
    """Load one or more daily bronze folders into ``silver/<source>``.

    A day that never had a delivery loads as empty. If a day has silver rows but its bronze folder
    is missing, the load fails before any write; clearing it requires a folder with no records.
    """
    feed, days = find_feed(source), normalize_dates(days)
    missing_partitions = {
        (str(day),) for day in {*days} - {*list_bronze_days(lake, feed.name)}
    }
    if orphaned_days := sorted(
        day for (day,) in missing_partitions & lake.silver(feed.name).partitions()
    ):
        raise MissingInputError(
            f"bronze {feed.name} has no folder for {', '.join(orphaned_days)}"
        )
    return load_records(lake, feed, read_bronze(lake, feed, days), days)


def load_records(
    lake: Lake,
    source: str | Feed,
    bronze: DataFrame,
    days: Sequence[date] | None = None,
) -> list[LoadedDay]:
    """Load a bronze DataFrame into silver for ``days``, defaulting to every day it contains.

    Each day overwrites its silver and quarantine partitions, even with no rows, so reruns and
    restarts are idempotent. Silver is published last: once a day is visible there, its
    quarantined rows and rule results have been published too.
    """
    feed, run = find_feed(source), RunContext()
    if days is not None:
        days = normalize_dates(days)
        bronze = bronze.filter(col("_date").isin(days))
    silver = lake.silver(feed.name)
    quarantine = lake.quarantine
    results = lake.rule_results

    with cached(validate_and_deduplicate(bronze, feed)) as validated_df:
        counts = DailyCounts.collect(compute_load_counts(validated_df, feed), days)
        days = list(counts.rows)
        silver_count = sum(row["silver_rows"] for row in counts.rows.values())
        staged_quarantine, staged_results, staged_silver = run_in_parallel(
            lake.spark,
            lambda: quarantine.stage(build_quarantine_rows(validated_df, feed.name)),
            lambda: results.stage(
                run.stamp(build_load_rule_results(counts.frame, feed))
            ),
            lambda: silver.stage(
                select_silver_rows(validated_df, feed),
                within=days,
                expected_rows=silver_count,
            ),
        )
    quarantine.publish(staged_quarantine, replacing=[(feed.name, day) for day in days])
    results.publish(staged_results)
    silver.publish(staged_silver, replacing=days)

    counts_by_day = {
        day: {name: row[name] for name in ROW_COUNT_COLUMNS}
        for day, row in counts.rows.items()
    }
    state_file = _get_load_metadata(lake, feed.name)
    state_file.write(
        (state_file.read() or {})
        | {str(day): row for day, row in counts_by_day.items()}
    )
    reports = [LoadedDay(feed.name, day, **row) for day, row in counts_by_day.items()]
    for report in reports:
        log.info("loaded silver: %s", report)
    return reports


def get_load_reports(lake: Lake, source: str) -> list[LoadedDay]:
    """Return the latest load report for each day."""
    entries = sorted((_get_load_metadata(lake, source).read() or {}).items())
    return [
        LoadedDay(source, date.fromisoformat(day), **counts) for day, counts in entries
    ]


def require_loaded(lake: Lake, source: str, days: Sequence[date]) -> None:
    """Raise unless every day was batch-loaded (even with no rows) or streamed into silver."""
    unreported_days = {*map(str, days)} - {
        *(_get_load_metadata(lake, source).read() or ())
    }
    if missing_days := sorted(
        unreported_days - {day for (day,) in lake.silver(source).partitions()}
    ):
        raise SilverNotLoadedError(
            f"silver {source} is not loaded for {', '.join(missing_days)}"
        )


def _get_load_metadata(lake: Lake, source: str) -> StateFile:
    return lake.note("silver", source, "_loads.json")
