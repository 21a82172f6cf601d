"""Schemas and readers for an exported dataset's tables, stored at ``<data_dir>/<name>.parquet``."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierflow.feed import Feed
from tierflow.feeds import INVENTORY, SALES
from tierflow.functions.times import trailing_dates
from tierflow.lake import Lake
from tierflow.marts.tables import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS, GoldTable
from tierflow.plans.silver import load_records
from tierflow.session import run_in_parallel

# Default as-of time for reports and default load date for daily jobs.
REPORT_TIME = datetime(2024, 3, 21, 12, tzinfo=UTC)
LOAD_DAY = date(2024, 3, 8)
# The date loaded out of order by jobs that simulate late-arriving data.
LATE_DAY = date(2024, 3, 20)

_STORED_TABLE_NAMES = {
    FACT_ORDERS: "stored_orders",
    DIM_PRODUCT: "stored_products",
    DIM_CUSTOMER: "stored_customers",
}


def _build_bronze_schema(feed: Feed) -> str:
    fields = ", ".join(f"{name} {data_type}" for name, data_type in feed.fields.items())
    return f"_id bigint, _date date, {fields}, _corrupt_record string"


SCHEMAS = {
    "bronze_sales": _build_bronze_schema(SALES),
    "bronze_inventory": _build_bronze_schema(INVENTORY),
    **{name: table.columns for table, name in _STORED_TABLE_NAMES.items()},
    "landed_files": """file_id bigint, source string, _date date, file_name string,
        uploaded_at timestamp, content string""",
    "api_pages": """response_id bigint, pull_id bigint, source string, _date date, url string,
        is_first boolean, fetched_at timestamp, http_status int, body string""",
    "registry_writes": """write_id bigint, table_name string, owner_team string,
        last_refreshed_at timestamp, row_count bigint, sla_by_utc string, description string""",
    "run_log": """run_id string, job_name string, status string, time_generated timestamp,
        error_message string""",
    "storage_log": "time_generated timestamp, operation_name string, uri string",
    "app_traces": """time_generated timestamp, resource_type string, resource_name string,
        severity_level int, message string, properties string""",
    "dq_history": """run_id string, table_name string, rule_name string, severity string,
        passed boolean, failing_count bigint, run_timestamp string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_bronze_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's bronze records from the dataset."""
    return read_table(spark, data_dir, f"bronze_{feed.name}")


def read_gold_table(spark: SparkSession, data_dir: str, table: GoldTable) -> DataFrame:
    """Read the dataset's snapshot of a gold table, as written by earlier loads."""
    return read_table(spark, data_dir, _STORED_TABLE_NAMES[table])


def seed_gold_tables(lake: Lake, data_dir: str, *tables: GoldTable) -> None:
    """Seed a lake's gold tables from the dataset's snapshots."""

    def copy_table(table: GoldTable) -> None:
        lake.gold(table).overwrite(read_gold_table(lake.spark, data_dir, table))

    run_in_parallel(lake.spark, *(partial(copy_table, table) for table in tables))


def create_pre_load_lake(spark: SparkSession, data_dir: str, day: date) -> Lake:
    """Create a scratch lake with seeded gold tables and the silver inputs for a day's gold load."""
    lake = Lake.scratch(spark)
    window_days = trailing_dates(day, SALES.restatement_days)
    run_in_parallel(
        spark,
        lambda: seed_gold_tables(lake, data_dir, *_STORED_TABLE_NAMES),
        lambda: load_records(
            lake, SALES, read_bronze_records(spark, data_dir, SALES), window_days
        ),
        lambda: load_records(
            lake, INVENTORY, read_bronze_records(spark, data_dir, INVENTORY), [day]
        ),
    )
    return lake
