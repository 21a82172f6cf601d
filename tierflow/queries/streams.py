"""Streaming jobs run by replaying a table in several batches, restarting the job between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierflow.feeds import INVENTORY, SALES
from tierflow.lake import Lake
from tierflow.plans.ingest import filter_feed_uploads, land_files
from tierflow.plans.silver import load_silver
from tierflow.queries.dataset import read_bronze_records, read_table
from tierflow.session import cached
from tierflow.sources.uploads import get_latest_uploads
from tierflow.streaming.batches import LiveTable
from tierflow.streaming.logs import (
    FailureBursts,
    HourlySuccess,
    RunOutcomes,
    SourceSilences,
)
from tierflow.streaming.orders import CustomerHistory, DailyRevenue, LatestOrders
from tierflow.streaming.replay import DEFAULT_NUM_DELIVERIES, replay, with_delivery
from tierflow.streaming.silver import promote_files


def stream_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote inventory NDJSON files to silver as they land."""
    lake = Lake.scratch(spark)
    feed = INVENTORY.in_format("ndjson")
    uploads = filter_feed_uploads(read_table(spark, data_dir, "landed_files"), feed)
    with cached(get_latest_uploads(with_delivery(uploads, "file_id"))) as files:
        for delivery_index in range(DEFAULT_NUM_DELIVERIES):
            if land_files(lake, files.filter(col("delivery") == delivery_index)):
                promote_files(lake, feed).awaitTermination()
    silver = lake.silver(INVENTORY.name)
    if not silver.exists():
        # With no input files the stream never ran, so run an empty load to create the table.
        load_silver(lake, INVENTORY, [])
    return silver.read()


def stream_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest valid version of each order as updates and duplicates arrive."""
    return _run_streaming_job(
        LatestOrders, read_bronze_records(spark, data_dir, SALES), "_id"
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue, applying corrections within the restatement window."""
    return _run_streaming_job(
        DailyRevenue, read_bronze_records(spark, data_dir, SALES), "_id"
    )


def stream_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 customer dimension from the order stream."""
    return _run_streaming_job(
        CustomerHistory, read_bronze_records(spark, data_dir, SALES), "_id"
    )


def stream_job_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly success counts per job from the scheduler log."""
    return _run_streaming_job(
        HourlySuccess, read_table(spark, data_dir, "run_log"), "time_generated"
    )


def stream_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each run's start and end events to detect unfinished and long-running runs."""
    return _run_streaming_job(
        RunOutcomes, read_table(spark, data_dir, "run_log"), "time_generated"
    )


def stream_source_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track ingestion gaps in which a source had no writes for more than six hours."""
    return _run_streaming_job(
        SourceSilences, read_table(spark, data_dir, "storage_log"), "time_generated"
    )


def stream_function_failure_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on bursts of function failures as log events arrive out of order."""
    traces = read_table(spark, data_dir, "app_traces")
    return _run_streaming_job(FailureBursts, traces, "hash(time_generated)")


def _run_streaming_job(
    job_class: type[LiveTable], source_df: DataFrame, order: str
) -> DataFrame:
    live_table = job_class(Lake.scratch(source_df.sparkSession))
    replay(source_df, order, live_table.start)
    return live_table.read()
