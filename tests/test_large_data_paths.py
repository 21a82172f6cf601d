"""Test that query results are unchanged when lowered thresholds force the large-data code paths."""

from tests.comparison import QUERY_CASES, Case, assert_matches_sql
from tests.samples import run_concurrently
from tierflow.queries import bronze, gold, silver, streams

THRESHOLDS = {
    "tierflow.operators.chains.WALK_LIMIT": 2,
    "tierflow.operators.lookup.ROWS_PER_PART": 1,
    "tierflow.sources.bronze.BROADCAST_FILES": 0,
    "tierflow.sources.lines.SMALL_FILE_BYTES": 2500,
    "tierflow.sources.uploads.BROADCAST_PATHS": -1,
    "tierflow.sources.writes.BROADCAST_KEYS": 0,
}
AFFECTED_QUERIES = {
    bronze.api_page_chains,
    bronze.ingest_whole_pulls,
    bronze.partner_drop_resends,
    silver.bronze_files_to_silver,
    silver.bronze_to_silver_customers,
    silver.mixed_files_to_silver,
    silver.quarantine_resolution,
    gold.dim_customer_merge,
    gold.orders_asof_customer,
    streams.stream_files_to_silver,
    streams.stream_latest_orders,
}


def test_large_data_paths_match_reference_sql(
    spark, awkward_dir, monkeypatch, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "3000",
        }
    )
    for name, value in THRESHOLDS.items():
        monkeypatch.setattr(name, value)

    def check_query(case: Case) -> None:
        actual_df = case.query(spark, awkward_dir).drop(*case.open_columns)
        assert_matches_sql(actual_df, case.sql, awkward_dir)

    cases = [case for case in QUERY_CASES if case.query in AFFECTED_QUERIES]
    assert len(run_concurrently(check_query, cases)) == len(AFFECTED_QUERIES)
