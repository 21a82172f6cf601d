"""Jobs that ingest API responses and uploaded files into the bronze tier."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from tierflow.feed import Feed
from tierflow.feeds import PARTNER_DROPS, find_feed
from tierflow.lake import Lake
from tierflow.operators.quarantine import build_quarantine_rows
from tierflow.plans.checks import overwrite_quarantine
from tierflow.session import cached, run_in_parallel, create_small_df
from tierflow.sources.api import parse_pages, explode_records, resolve_complete_pulls
from tierflow.sources.bronze import MissingInputError, list_bronze_days, has_format
from tierflow.sources.bronze_writer import publish_staged_days, write_json_lines
from tierflow.sources.filesystem import FileSystem
from tierflow.sources.uploads import (
    FILE_KEY,
    drop_superseded_uploads,
    escape_file_name,
    scan_files,
    get_latest_uploads,
    write_files,
)

log = logging.getLogger(__name__)

_SPARK_PART_FILE_PATTERN = r"\A\.?part-\d+-[0-9a-f-]{36}\.c\d{3}\.(txt|csv)(\.crc)?\z"


@dataclass(frozen=True)
class LandedDay:
    """Page and record counts for one day of API ingestion."""

    day: date
    page_count: int = 0
    bad_pages: int = 0
    record_count: int = 0


@dataclass(frozen=True)
class DailyPullResult:
    """The number of records landed from a day's complete pulls, or None if no pull completed."""

    source: str
    day: date
    record_count: int | None

    @property
    def failed(self) -> bool:
        return self.record_count is None


@dataclass(frozen=True)
class PullIngestionResult:
    """Daily results, the landed ``records`` and the rejected pulls (``refused``) with reasons."""

    days: list[DailyPullResult]
    records: DataFrame
    refused: DataFrame


def ingest_api(
    lake: Lake,
    source: str | Feed,
    responses_df: DataFrame,
    days: Sequence[date] | None = None,
) -> list[LandedDay]:
    """Land the records from a source's API pages as NDJSON in ``bronze/<source>/<date>/``.

    Overwrites the partitions for ``days``, which defaults to every day that has a page. Records
    keep all their keys and their arrival order. Malformed pages are quarantined under the source
    ``<source>_api``. If a day already has bronze or silver data but no parseable page, the job
    fails before writing anything.
    """
    feed = find_feed(source)
    pages_df = parse_pages(responses_df, feed)
    with cached(
        pages_df if days is None else pages_df.filter(col("_date").isin(list(days)))
    ) as selected_df:
        return land_pages(lake, feed.name, selected_df, days)


def land_pages(
    lake: Lake, source: str, pages_df: DataFrame, days: Sequence[date] | None = None
) -> list[LandedDay]:
    """Run the write step of ``ingest_api`` on the cached output of ``parse_pages``."""
    is_malformed = col("records").isNull()
    counts_df = pages_df.groupBy("_date").agg(
        F.count("*"), count_if(is_malformed), F.sum(zeroifnull(array_size("records")))
    )
    counts_by_day = {row["_date"]: LandedDay(*row) for row in counts_df.collect()}
    days = sorted(counts_by_day if days is None else set(days))
    results = [counts_by_day.get(day, LandedDay(day)) for day in days]
    _require_no_existing_data(
        lake,
        source,
        [result.day for result in results if result.bad_pages == result.page_count],
    )
    quarantine_source = f"{source}_api"
    raw_struct = struct(col("body").alias("_corrupt_record"))
    malformed_df = pages_df.filter(is_malformed).withColumn("_raw", raw_struct)
    quarantine_df = _to_quarantine_rows(
        malformed_df, quarantine_source, "response_id", lit("readable_page")
    )
    run_in_parallel(
        lake.spark,
        lambda: write_json_lines(
            lake, source, _sort_records_by_arrival(pages_df), days
        ),
        lambda: overwrite_quarantine(lake, quarantine_source, quarantine_df, days),
    )
    for result in results:
        log.info("landed %s: %s", source, result)
    return results


def ingest_pulls(
    lake: Lake, sources: Sequence[str | Feed], responses_df: DataFrame
) -> PullIngestionResult:
    """Like ``ingest_api``, but land only the pulls whose pagination completed.

    Works with any source; its ``Feed`` defines the record and link keys. A day with no complete
    pull fails and keeps its existing partition, while the other days are written. Rejected pulls
    are quarantined under the source ``<source>_pulls``, with the reason as the rule name.
    """
    feeds = list(map(find_feed, sources))
    pages_df, rejected_df = resolve_complete_pulls(responses_df, feeds)
    page_sizes_df = pages_df.select("source", "_date", size("records").alias("size"))
    daily_groups = page_sizes_df.unionByName(
        rejected_df, allowMissingColumns=True
    ).groupBy("source", "_date")
    results = [
        DailyPullResult(*row)
        for row in sorted(daily_groups.agg(F.sum("size")).collect())
    ]

    def land_source(source: str) -> None:
        source_results = [result for result in results if result.source == source]
        quarantine_source = f"{source}_pulls"
        records_df = _sort_records_by_arrival(pages_df.filter(col("source") == source))
        write_json_lines(
            lake,
            source,
            records_df,
            [result.day for result in source_results if not result.failed],
        )
        pulls_df = rejected_df.filter(col("source") == source).withColumn(
            "_raw", struct("pull_id")
        )
        quarantine_df = _to_quarantine_rows(
            pulls_df, quarantine_source, "pull_id", col("reason")
        )
        overwrite_quarantine(
            lake,
            quarantine_source,
            quarantine_df,
            [result.day for result in source_results],
        )

    run_in_parallel(lake.spark, *(partial(land_source, feed.name) for feed in feeds))
    for result in results:
        if result.failed:
            log.warning(
                "%s has no whole pull for %s; its folder is kept",
                result.source,
                result.day,
            )
        else:
            log.info(
                "landed %d records of %s for %s",
                result.record_count,
                result.source,
                result.day,
            )
    return PullIngestionResult(results, explode_records(pages_df), rejected_df)


def land_files(
    lake: Lake,
    uploads_df: DataFrame,
    unparsed_sources: Sequence[str] = (PARTNER_DROPS,),
) -> dict[date, int]:
    """Copy uploads byte for byte to ``bronze/<source>/<date>/`` and record them in the upload log.

    For each path, the upload with the highest ``file_id`` is kept, including across calls. File
    names from ``unparsed_sources`` are preserved. For other sources, characters that would hide a
    file from the silver load are escaped, and the resulting name is logged as ``stored_as``.
    Returns the number of files written per day.
    """
    root = lake.path("bronze")
    file_name = col("file_name")
    stored_as = when(col("source").isin(list(unparsed_sources)), file_name).otherwise(
        escape_file_name(file_name)
    )
    named_uploads_df = uploads_df.select(
        "file_id", *FILE_KEY, stored_as.alias("stored_as"), "content"
    )
    fs = FileSystem(lake.spark, root)
    latest_df = drop_superseded_uploads(named_uploads_df, lake.upload_log.read())
    with (
        fs.new_folder(root, "_landing-") as staging_dir,
        cached(write_files(latest_df, fs.uri(root), staging_dir.name)) as landed_df,
    ):
        file_counts = dict(sorted(landed_df.groupBy("_date").count().collect()))
        lake.upload_log.append(landed_df.hint("rebalance"))
    for day, count in file_counts.items():
        log.info("landed %d files for %s", count, day)
    return file_counts


def filter_feed_uploads(uploads_df: DataFrame, *sources: str | Feed) -> DataFrame:
    """Return the uploads that match the given sources and their supported file formats."""
    predicate = lit(False)
    for feed in map(find_feed, sources):
        for file_format in feed.file_formats:
            predicate |= (col("source") == feed.name) & has_format(file_format)
    return uploads_df.filter(predicate)


def audit_files(lake: Lake) -> DataFrame:
    """Reconcile the upload log with the files stored in all bronze date partitions.

    A file's ``status`` is OK, CHANGED, LOST, or UNLOGGED if it was not written by an upload or an
    API job. The reported size and hash are read from storage.
    """
    root = lake.path("bronze")
    join_keys = ["source", "_date", "stored_as"]
    logged_df = get_latest_uploads(lake.upload_log.read())
    fs = FileSystem(lake.spark, root)
    partitions = (
        {"source": source, "_date": day}
        for source in fs.children(root)
        for day in list_bronze_days(lake, source)
    )
    partitions_df = create_small_df(lake.spark, partitions, "source string, _date date")
    stored_files_df = scan_files(partitions_df, fs.uri(root))
    status = (
        when(col("logged_hash").isNull(), "UNLOGGED")
        .when(col("sha256").isNull(), "LOST")
        .when(col("sha256") != col("logged_hash"), "CHANGED")
        .otherwise("OK")
    )
    file_name = coalesce("file_name", "stored_as").alias("file_name")
    return (
        logged_df.select(
            *join_keys, "file_name", "file_id", col("sha256").alias("logged_hash")
        )
        .join(stored_files_df, join_keys, "full")
        .filter(
            col("file_id").isNotNull()
            | ~col("stored_as").rlike(_SPARK_PART_FILE_PATTERN)
        )
        .select(
            "source",
            "_date",
            file_name,
            "file_id",
            "size_bytes",
            "sha256",
            status.alias("status"),
        )
    )


def _sort_records_by_arrival(pages_df: DataFrame) -> DataFrame:
    records_df = explode_records(pages_df.repartitionByRange("_date", "response_id"))
    return records_df.sortWithinPartitions("_date", "response_id", "position").select(
        "_date", "record"
    )


def _require_no_existing_data(lake: Lake, source: str, days: Sequence[date]) -> None:
    """Raise if any of ``days``, which have no usable input, already has bronze or silver data."""
    publish_staged_days(lake, source)
    fs = FileSystem(lake.spark, lake.path("bronze"))
    silver_partitions = lake.silver(source).partitions()
    for day in days:
        if (str(day),) in silver_partitions or fs.children(
            lake.path("bronze", source, day)
        ):
            raise MissingInputError(
                f"{source} has no readable page for {day}, which holds data"
            )


def _to_quarantine_rows(
    df: DataFrame, source: str, id_col: str, rule_name: Column
) -> DataFrame:
    rejected_df = df.select(
        col(id_col).alias("_id"),
        "_date",
        lit("ingest").alias("stage"),
        rule_name.alias("_rule_name"),
        lit(None).cast("array<string>").alias("_dq_flags"),
        "_raw",
    )
    return build_quarantine_rows(rejected_df, source)
