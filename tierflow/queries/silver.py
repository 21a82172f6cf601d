"""Bronze-to-silver transformations and their data quality reports."""

import logging
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit

from tierflow.feed import Feed
from tierflow.feeds import CUSTOMERS, INVENTORY, ORDER_STATUSES, SALES, STATUS_ALIASES
from tierflow.lake import Lake
from tierflow.monitoring import deliveries, quality
from tierflow.operators import refine
from tierflow.operators.quarantine import build_quarantine_rows
from tierflow.operators.validation import Rule, Severity
from tierflow.plans.ingest import filter_feed_uploads, land_files
from tierflow.plans.run import RunContext
from tierflow.plans.silver import LoadedDay, load_records, load_silver
from tierflow.queries.dataset import read_bronze_records, read_table
from tierflow.session import run_in_parallel, create_small_df
from tierflow.sources.bronze import list_bronze_days

log = logging.getLogger(__name__)

AMOUNT_RANGE_RULE = Rule(
    name="amount_positive_range",
    severity=Severity.ERROR,
    fails="amount NOT BETWEEN 0 AND 1000000",
    description="No single order is worth more than a million.",
    tags=("finance", "range"),
)


def bronze_to_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, normalize and deduplicate order records into the silver sales table."""
    return _build_silver_lake(spark, data_dir, SALES).silver(SALES.name).read()


def bronze_to_silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, normalize and deduplicate inventory snapshots into the silver inventory table."""
    return _build_silver_lake(spark, data_dir, INVENTORY).silver(INVENTORY.name).read()


def bronze_to_silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customer CSV files with the generic silver job, configured only by their ``Feed``."""
    lake = Lake.scratch(spark)
    land_files(
        lake,
        filter_feed_uploads(read_table(spark, data_dir, "landed_files"), CUSTOMERS),
    )
    _load_all_folders(lake, CUSTOMERS)
    return lake.silver(CUSTOMERS.name).read().select(*CUSTOMERS.fields, "_date")


def bronze_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales and inventory NDJSON folders in parallel and return the run summaries."""
    lake = Lake.scratch(spark)
    feeds = [feed.in_format("ndjson") for feed in (SALES, INVENTORY)]
    land_files(
        lake, filter_feed_uploads(read_table(spark, data_dir, "landed_files"), *feeds)
    )
    reports = run_in_parallel(
        spark, *(partial(_load_all_folders, lake, feed) for feed in feeds)
    )
    columns = [
        "source string",
        "day date",
        *(f"{name} bigint" for name in refine.ROW_COUNT_COLUMNS),
    ]
    summary_rows = (asdict(loaded_day) for report in reports for loaded_day in report)
    return create_small_df(spark, summary_rows, ", ".join(columns)).withColumnRenamed(
        "day", "_date"
    )


def mixed_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV and NDJSON sales files together, adding a hash of each row's business key."""
    lake = Lake.scratch(spark)
    feed = replace(SALES, row_hash=True)
    land_files(
        lake, filter_feed_uploads(read_table(spark, data_dir, "landed_files"), feed)
    )
    _load_all_folders(lake, feed)
    return lake.silver(feed.name).read()


def normalize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order records with trimmed IDs, a lowercase status and parsed timestamps."""
    return _read_normalized(spark, data_dir, SALES).drop("_date")


def normalize_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory snapshots with trimmed keys and names and parsed timestamps."""
    return _read_normalized(spark, data_dir, INVENTORY).drop("_date")


def dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per order and day, without applying validation rules."""
    return refine.deduplicate(_read_normalized(spark, data_dir, SALES), SALES)


def dedup_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot per product, SKU and day, without applying validation rules."""
    return refine.deduplicate(_read_normalized(spark, data_dir, INVENTORY), INVENTORY)


def business_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a hash of each record's business key that is stable across loads."""
    sales, inventory = (
        refine.with_row_hash(read_bronze_records(spark, data_dir, feed), feed).select(
            lit(feed.name).alias("_source"), "_id", "_row_hash"
        )
        for feed in (SALES, INVENTORY)
    )
    return sales.union(inventory)


def status_enum_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map order status aliases to canonical values; unmapped values are kept."""
    status = refine.clean_field(
        replace(SALES, spellings={"status": STATUS_ALIASES}), "status"
    )
    return (
        read_bronze_records(spark, data_dir, SALES)
        .select("_id", col("status").alias("raw_status"), status.alias("status"))
        .withColumn("is_known", col("status").isin(*ORDER_STATUSES).eqNullSafe(True))
    )


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order record's validation outcome under the bronze and silver rules."""
    return refine.classify_records(read_bronze_records(spark, data_dir, SALES), SALES)


def validate_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory snapshot's validation outcome under the bronze and silver rules."""
    return refine.classify_records(
        read_bronze_records(spark, data_dir, INVENTORY), INVENTORY
    )


def quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sales and inventory records rejected at bronze or silver to one quarantine table."""
    quarantine = Lake.scratch(spark).quarantine

    def get_rejects(feed: Feed) -> DataFrame:
        validated = refine.validate_and_deduplicate(
            read_bronze_records(spark, data_dir, feed), feed, fields=["_raw"]
        )
        return build_quarantine_rows(validated, feed.name)

    log.info(
        "quarantined %d rows",
        quarantine.append(get_rejects(SALES).union(get_rejects(INVENTORY))),
    )
    return quarantine.read().drop("_dq_flags")


def dq_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append failing row counts per day and rule to the data quality results table."""
    results = Lake.scratch(spark).rule_results

    def evaluate_rules(feed: Feed) -> DataFrame:
        validated = refine.validate_and_deduplicate(
            read_bronze_records(spark, data_dir, feed), feed, fields=()
        )
        return refine.build_load_rule_results(
            refine.compute_load_counts(validated, feed), feed
        )

    results.append(
        RunContext().stamp(evaluate_rules(SALES).union(evaluate_rules(INVENTORY)))
    )
    return results.read().drop("checked_count")


def rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's failing rows, and those with no other error in the same or an earlier tier."""
    sales, inventory = (
        quality.compute_rule_impact(read_bronze_records(spark, data_dir, feed), feed)
        for feed in (SALES, INVENTORY)
    )
    return sales.union(inventory)


def custom_range_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales with an additional custom range rule and return the orders it quarantines."""
    feed = replace(SALES, silver_rules=(*SALES.silver_rules, AMOUNT_RANGE_RULE))
    rejects = _build_silver_lake(spark, data_dir, feed).quarantine.read()
    return (
        rejects.filter(AMOUNT_RANGE_RULE.failed())
        .withColumn(
            "customer_id", from_json("payload", "customer_id string")["customer_id"]
        )
        .withColumns(
            {
                name: refine.clean_field(feed, name)
                for name in ("order_id", "customer_id")
            }
        )
        .select("_date", "order_id", "customer_id", "amount", "_dq_flags", "_rule_name")
    )


def tier_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that reach each tier, per source and day."""
    sales = quality.compute_tier_attrition(
        read_bronze_records(spark, data_dir, SALES), SALES
    )
    inventory = quality.compute_tier_attrition(
        read_bronze_records(spark, data_dir, INVENTORY), INVENTORY, "product_id"
    )
    return sales.union(inventory)


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which quarantined orders were resolved by a valid record and which remain unresolved."""
    return quality.find_reject_resolutions(
        read_bronze_records(spark, data_dir, SALES), SALES
    )


def restatement_window_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's event-to-correction delays and how many fall in its restatement window."""

    def compute_delays(feed: Feed) -> DataFrame:
        silver = refine.silver_rows(read_bronze_records(spark, data_dir, feed), feed)
        return deliveries.compute_correction_delays(silver, feed)

    return compute_delays(SALES).union(compute_delays(INVENTORY))


def _read_normalized(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    records = read_bronze_records(spark, data_dir, feed)
    return refine.normalize(records, feed).select("_id", "_date", *feed.fields)


def _build_silver_lake(spark: SparkSession, data_dir: str, feed: Feed) -> Lake:
    lake = Lake.scratch(spark)
    load_records(lake, feed, read_bronze_records(spark, data_dir, feed))
    return lake


def _load_all_folders(lake: Lake, feed: Feed) -> list[LoadedDay]:
    return load_silver(lake, feed, list_bronze_days(lake, feed.name))
