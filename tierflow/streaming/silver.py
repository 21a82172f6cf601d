"""Stream new bronze files into the silver layer."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierflow.feed import Feed
from tierflow.feeds import find_feed
from tierflow.lake import Lake
from tierflow.operators.quarantine import build_quarantine_rows
from tierflow.operators.refine import (
    select_silver_rows,
    get_dedup_candidates,
    deduplicate,
    compute_load_counts,
    build_load_rule_results,
    validate_and_deduplicate,
)
from tierflow.plans.run import RunContext
from tierflow.session import (
    LISTING_PARALLELISM_KEY,
    cached,
    run_in_parallel,
    get_task_count,
)
from tierflow.sources.bronze import has_format, parse_lines
from tierflow.sources.lines import (
    extract_split_lines,
    reader_options,
    create_split_session,
)
from tierflow.sources.table import Table
from tierflow.sources.writes import merge_into
from tierflow.streaming.batches import (
    UNLIMITED_FILE_AGE_OPTIONS,
    MicroBatch,
    for_each_batch,
)


def promote_files(
    lake: Lake, source: str | Feed, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the records of each new file under ``bronze/<source>/`` into ``silver/<source>``.

    The latest version of each key is stored in a state table even if it fails a silver rule.
    This prevents an older valid version in a late-arriving file from being written to silver.

    Like any file stream, this reads each path only once. If a file is overwritten, reload its date
    partition in batch after all files for that date have arrived. Reloading earlier would let the
    stream overwrite the batch results with the versions in its state table.
    """
    feed = find_feed(source)
    num_tasks = get_task_count(lake.spark)
    stream_dir = lake.path("silver", "_streams", feed.name)
    state_table = Table(lake.spark, f"{stream_dir}/winners", ["_date"])
    merge_keys = [*feed.key, "_date"]
    dedup_fn = partial(deduplicate, feed=feed)

    def update_silver(refined_df: DataFrame) -> None:
        columns = [*feed.fields, "_date", "_arrival", "_rule_name", "_dq_flags"]
        affected_dates = merge_into(
            state_table,
            get_dedup_candidates(refined_df).select(*columns),
            merge_keys,
            dedup_fn,
        )
        lake.silver(feed.name).replace_partitions(
            select_silver_rows(state_table.read(affected_dates), feed), affected_dates
        )

    def process_batch(batch: MicroBatch) -> None:
        with cached(extract_split_lines(batch.rows).coalesce(num_tasks)) as lines_df:
            is_csv = has_format("csv")
            lines_by_format = {
                "ndjson": lines_df.filter(~is_csv),
                "csv": lines_df.filter(is_csv),
            }
            promote_records(batch, parse_lines(lake, feed, lines_by_format))

    def promote_records(batch: MicroBatch, records_df: DataFrame) -> None:
        with cached(
            validate_and_deduplicate(records_df, feed), eager=True
        ) as refined_df:
            rule_results_df = RunContext().stamp(
                build_load_rule_results(compute_load_counts(refined_df, feed), feed)
            )
            run_in_parallel(
                lake.spark,
                lambda: batch.append_once(lake.rule_results, rule_results_df),
                lambda: batch.append_once(
                    lake.quarantine, build_quarantine_rows(refined_df, feed.name)
                ),
                lambda: update_silver(refined_df),
            )

    date_dir_glob = lake.path(
        "bronze", feed.name, "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
    )
    reader = create_split_session(
        lake.spark, settings={LISTING_PARALLELISM_KEY: str(num_tasks)}
    ).readStream
    text_df = reader.options(
        **reader_options(feed.file_formats), **UNLIMITED_FILE_AGE_OPTIONS
    ).text(date_dir_glob)
    return for_each_batch(
        text_df.select("value", "_metadata"),
        process_batch,
        f"{stream_dir}/checkpoint",
        trigger_interval,
    )
