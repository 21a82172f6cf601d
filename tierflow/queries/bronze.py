"""Bronze ingestion jobs, readers and delivery checks."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_distinct, lit, when

from tierflow.feeds import INVENTORY, PARTNER_DROPS, PARTNER_RESTATEMENT_DAYS, SALES
from tierflow.functions.json_text import extract_fields_as_text
from tierflow.lake import Lake
from tierflow.monitoring import deliveries
from tierflow.plans.ingest import (
    filter_feed_uploads,
    ingest_api,
    ingest_pulls,
    land_files,
    land_pages,
)
from tierflow.queries.dataset import read_bronze_records, read_table
from tierflow.session import materialize, create_small_df
from tierflow.sources.api import parse_pages, get_pull_outcomes, explode_records
from tierflow.sources.bronze import read_bronze, read_lines


def ingest_sales_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest orders API pages into daily NDJSON folders and return one row per record."""
    pages = materialize(parse_pages(read_table(spark, data_dir, "api_pages"), SALES))
    land_pages(Lake.scratch(spark), SALES.name, pages)
    order_id = extract_fields_as_text(col("record"), "order_id")["order_id"].alias(
        "order_id"
    )
    return explode_records(pages).select(
        "_date", "response_id", "position", order_id, "record"
    )


def ingest_inventory_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest inventory API pages into daily NDJSON folders and return daily ingestion counts."""
    lake = Lake.scratch(spark)
    reports = ingest_api(lake, INVENTORY, read_table(spark, data_dir, "api_pages"))
    schema = "day date, page_count bigint, bad_pages bigint, record_count bigint"
    reports_df = create_small_df(spark, map(asdict, reports), schema).withColumnRenamed(
        "day", "_date"
    )
    product_id = extract_fields_as_text(col("line"), "product_id")["product_id"]
    product_counts = (
        read_lines(lake, INVENTORY.name, "ndjson")
        .groupBy("_date")
        .agg(count_distinct(product_id).alias("distinct_products"))
    )
    return reports_df.join(product_counts, "_date", "left").fillna(0)


def ingest_whole_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow pagination for both APIs, ingest complete pulls and return one row per record."""
    responses = read_table(spark, data_dir, "api_pages")
    records_df = ingest_pulls(
        Lake.scratch(spark), [SALES, INVENTORY], responses
    ).records
    keys = col("keys")
    record_key = when(col("source") == SALES.name, keys.order_id).otherwise(
        keys.product_id
    )
    keyed_df = records_df.withColumn(
        "keys", extract_fields_as_text(col("record"), "order_id", "product_id")
    )
    return keyed_df.select(
        *records_df.columns[:-1], record_key.alias("record_key"), "record"
    )


def ingest_partner_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy partner files unchanged into daily bronze folders and list the resulting files."""
    lake = Lake.scratch(spark)
    land_files(lake, _read_partner_uploads(spark, data_dir))
    path = concat_ws("/", lit("bronze"), "source", "_date", "file_name").alias("path")
    upload_log = lake.upload_log.read()
    return upload_log.select(
        "_date", "file_name", path, "size_bytes", "sha256", "uploads"
    )


def bronze_read_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order NDJSON files and read them with the fixed schema, keeping corrupt records."""
    lake = Lake.scratch(spark)
    feed = SALES.in_format("ndjson")
    land_files(
        lake, filter_feed_uploads(read_table(spark, data_dir, "landed_files"), feed)
    )
    return read_bronze(lake, feed).drop("_arrival")


def bronze_read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order CSV files and read them with the fixed schema, keeping corrupt records."""
    lake = Lake.scratch(spark)
    feed = SALES.in_format("csv")
    land_files(
        lake, filter_feed_uploads(read_table(spark, data_dir, "landed_files"), feed)
    )
    return read_bronze(lake, feed).select(*feed.fields, "_corrupt_record", "_date")


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed JSON keys and value types to expose drift that fixed schemas would hide."""
    return deliveries.detect_schema_drift(
        read_table(spark, data_dir, "landed_files"), [SALES, INVENTORY]
    )


def bronze_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each daily source delivered files on every day."""
    expected_sources = [SALES.name, INVENTORY.name, PARTNER_DROPS]
    return deliveries.check_delivery_completeness(
        read_table(spark, data_dir, "landed_files"), expected_sources
    )


def partner_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate partner uploads and flag those within the restatement window."""
    return deliveries.find_duplicate_uploads(
        _read_partner_uploads(spark, data_dir), PARTNER_RESTATEMENT_DAYS
    )


def api_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether pagination completed for each API pull."""
    return get_pull_outcomes(read_table(spark, data_dir, "api_pages"))


def api_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retried and failed API requests, with a breakdown of errors by type."""
    return deliveries.summarize_api_health(read_table(spark, data_dir, "api_pages"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records that arrived on time, late, or after their restatement window."""
    sales, inventory = (
        deliveries.compute_arrival_profile(
            read_bronze_records(spark, data_dir, feed), feed
        )
        for feed in (SALES, INVENTORY)
    )
    return sales.union(inventory)


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of event-to-ingestion lag for sizing restatement windows."""
    sales, inventory = (
        deliveries.compute_lag_quantiles(
            read_bronze_records(spark, data_dir, feed), feed
        )
        for feed in (SALES, INVENTORY)
    )
    return sales.union(inventory)


def _read_partner_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files").filter(
        col("source") == PARTNER_DROPS
    )
