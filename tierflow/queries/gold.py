"""Queries that build and validate the gold tables."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit

from tierflow.feed import Feed
from tierflow.feeds import INVENTORY, SALES
from tierflow.functions.money import money_sum
from tierflow.functions.times import trailing_dates
from tierflow.lake import Lake
from tierflow.marts import inputs, views
from tierflow.marts.features import lifetime_features, rolling_features
from tierflow.marts.integrity import (
    audit_tables,
    find_orphan_keys,
    reconcile_facts,
    restated_revenue,
)
from tierflow.marts.metrics import daily_revenue
from tierflow.marts.tables import (
    CUSTOMER_FEATURES,
    DAILY_REVENUE_SUMMARY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDERS,
    GOLD_TABLES,
    GoldTable,
)
from tierflow.operators import dimensions
from tierflow.operators.lookup import salted_left_join
from tierflow.operators.refine import silver_rows
from tierflow.plans import checks, gold, metrics
from tierflow.plans.checks import ConstraintEnforcer, OnViolation
from tierflow.plans.dimensions import upsert_dimension, merge_scd2_dimension
from tierflow.plans.recovery import backfill, recover_bronze
from tierflow.plans.registry import ENTRY_COLUMNS, upsert_entries
from tierflow.plans.run import RunContext
from tierflow.plans.silver import load_records
from tierflow.queries.dataset import (
    LATE_DAY,
    LOAD_DAY,
    seed_gold_tables,
    create_pre_load_lake,
    read_bronze_records,
    read_gold_table,
    read_table,
)
from tierflow.session import cached, run_in_parallel, materialize, create_small_df
from tierflow.sources import writes
from tierflow.sources.table import Table
from tierflow.streaming.replay import with_delivery

_STATUS_FIELDS = ("customer_id", "status")


def silver_to_gold_daily(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Run the full gold job for one day against the stored tables and return the registry."""
    lake = create_pre_load_lake(spark, data_dir, day)
    gold.load_gold(lake, day)
    return lake.registry.read().select(*ENTRY_COLUMNS)


def bronze_to_gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver and gold from scratch, then aggregate gold revenue by day and category."""
    lake = Lake.scratch(spark)
    records = {
        feed.name: read_bronze_records(spark, data_dir, feed)
        for feed in (SALES, INVENTORY)
    }
    backfill(lake, records=records)
    facts, products = (lake.gold(table).read() for table in (FACT_ORDERS, DIM_PRODUCT))
    orders = views.join_orders_with_products(facts, products)
    return orders.groupBy("order_date", "product_category").agg(
        count("*").alias("fact_rows"),
        money_sum(col("amount")).alias("total_revenue"),
        count_distinct("order_id").alias("order_count"),
        count_distinct("customer_id").alias("distinct_customers"),
    )


def gold_late_day_load(
    spark: SparkSession, data_dir: str, day: date = LATE_DAY
) -> DataFrame:
    """Load ``day`` after all other days, then join the facts to the other four gold tables."""
    lake = Lake.scratch(spark)
    feeds = (SALES, INVENTORY)
    records = {feed.name: read_bronze_records(spark, data_dir, feed) for feed in feeds}
    on_time = {source: df.filter(col("_date") != day) for source, df in records.items()}
    backfill(lake, records=on_time)
    run_in_parallel(
        spark, *(partial(load_records, lake, *item, [day]) for item in records.items())
    )
    gold.load_gold(lake, day)

    products, customers, facts, revenue, features = (
        lake.gold(t).read() for t in GOLD_TABLES
    )
    facts = facts.select(
        "_date", "order_id", "customer_id", "product_id", "order_date", "amount"
    )
    key = inputs.CUSTOMER_KEY
    version_columns = (*inputs.CUSTOMER_ATTRIBUTES, "valid_to")
    products = products.select("product_id", "sku", "category", "unit_cost")
    features = features.select(
        "customer_id", col("total_orders").alias("customer_orders")
    )
    revenue = revenue.select("order_date", col("total_revenue").alias("day_revenue"))

    # The facts are shuffled once by customer and once by product, which adds the widest columns.
    enriched = dimensions.join_as_of(
        facts, customers, key, "_date", version_columns, features
    )
    enriched = enriched.select(*facts.columns, "version.*", "customer_orders")
    enriched = salted_left_join(
        enriched, products, ["product_id"], facts.groupBy("product_id").count()
    )
    return salted_left_join(enriched, revenue, ["order_date"], few_answers=True).select(
        *facts.columns,
        *("sku", "category", "unit_cost"),
        *("last_known_status", "valid_from", "valid_to"),
        *("customer_orders", "day_revenue"),
    )


def bronze_partition_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bronze sales partitions from API responses and load them into the fact table."""
    lake = Lake.scratch(spark)
    recover_bronze(lake, SALES, read_table(spark, data_dir, "api_pages"))
    return lake.gold(FACT_ORDERS).read()


def dim_product_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest inventory snapshots into the product dimension."""
    lake = Lake.scratch(spark)
    seed_gold_tables(lake, data_dir, DIM_PRODUCT)
    inventory = read_bronze_records(spark, data_dir, INVENTORY)
    batch = inputs.latest_products(
        silver_rows(inventory, INVENTORY, inputs.PRODUCT_ATTRIBUTES)
    )
    table = lake.gold(DIM_PRODUCT)
    upsert_dimension(table, batch, inputs.PRODUCT_KEY, inputs.PRODUCT_ATTRIBUTES)
    return table.read()


def dim_customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily customer statuses into the SCD2 customer dimension."""
    lake = Lake.scratch(spark)
    sales = silver_rows(
        read_bronze_records(spark, data_dir, SALES), SALES, _STATUS_FIELDS
    )
    _, statuses = run_in_parallel(
        spark,
        lambda: seed_gold_tables(lake, data_dir, DIM_CUSTOMER),
        lambda: materialize(inputs.daily_customer_statuses(sales)),
    )
    table = lake.gold(DIM_CUSTOMER)
    merge_scd2_dimension(
        table, statuses, inputs.CUSTOMER_KEY, inputs.CUSTOMER_ATTRIBUTES, col("_date")
    )
    return table.read()


def dim_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge, classifying each customer's latest status as new, changed or unchanged."""
    sales = silver_rows(
        read_bronze_records(spark, data_dir, SALES), SALES, _STATUS_FIELDS
    )
    return dimensions.preview_scd2_changes(
        read_gold_table(spark, data_dir, DIM_CUSTOMER),
        inputs.latest_customer_statuses(sales),
        inputs.CUSTOMER_KEY,
        inputs.CUSTOMER_ATTRIBUTES,
    ).withColumnRenamed("last_known_status", "new_status")


def product_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD2 history of each product and SKU from the daily inventory snapshots."""
    tracked_columns = ("name", "category", "unit_cost")
    snapshots = silver_rows(
        read_bronze_records(spark, data_dir, INVENTORY), INVENTORY, tracked_columns
    )
    table = Table(spark, Lake.scratch(spark).path("gold", "dim_product_history"))
    table.overwrite(
        dimensions.build_scd2_history(
            snapshots, INVENTORY.key, tracked_columns, col("_date")
        )
    )
    return table.read()


def dim_customer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose SCD2 history is inconsistent."""
    return dimensions.audit_scd2_history(
        read_gold_table(spark, data_dir, DIM_CUSTOMER), inputs.CUSTOMER_KEY
    )


def orders_asof_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the customer version that was valid on the order date."""
    columns = ("order_id", "customer_id", "order_date", "amount", "_date")
    return dimensions.join_as_of(
        read_gold_table(spark, data_dir, FACT_ORDERS),
        read_gold_table(spark, data_dir, DIM_CUSTOMER),
        inputs.CUSTOMER_KEY,
        "order_date",
        inputs.CUSTOMER_ATTRIBUTES,
    ).select(
        *columns,
        col("version.last_known_status").alias("status_at_order"),
        col("version.valid_from").alias("version_from"),
    )


def fact_orders_window_replace(
    spark: SparkSession,
    data_dir: str,
    day: date = LOAD_DAY,
    window_days: int = SALES.restatement_days,
) -> DataFrame:
    """Replace the fact partitions in the restatement window to pick up late-arriving data."""
    lake = Lake.scratch(spark)
    seed_gold_tables(lake, data_dir, FACT_ORDERS)
    gold.replace_facts(
        lake, _read_silver_sales(spark, data_dir), trailing_dates(day, window_days)
    )
    return lake.gold(FACT_ORDERS).read()


def replace_where(
    spark: SparkSession,
    data_dir: str,
    condition: str = "order_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'",
) -> DataFrame:
    """Replace the facts matching ``condition`` with those from silver, across load partitions."""
    lake = Lake.scratch(spark)
    seed_gold_tables(lake, data_dir, FACT_ORDERS)
    table = lake.gold(FACT_ORDERS)
    with cached(
        inputs.build_order_facts(_read_silver_sales(spark, data_dir)).filter(condition)
    ) as batch:
        writes.replace_where(table, batch, expr(condition))
    return table.read()


def checked_fact_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts with constraints enforced and count written and rejected rows per day."""
    lake = Lake.scratch(spark)
    with cached(inputs.build_order_facts(_read_silver_sales(spark, data_dir))) as facts:
        daily_counts = facts.groupBy("_date").agg(count("*").alias("offered_rows"))
        input_counts = [row.asDict() for row in daily_counts.collect()]
        enforcer = ConstraintEnforcer(
            lake,
            FACT_ORDERS,
            OnViolation.QUARANTINE,
            [row["_date"] for row in input_counts],
        )
        lake.gold(FACT_ORDERS).replace_partitions(enforcer.admit(facts), enforcer.days)
    written_totals = (
        lake.gold(FACT_ORDERS)
        .read()
        .groupBy("_date")
        .agg(
            count("*").alias("written_rows"),
            money_sum(col("amount")).alias("written_amount"),
        )
    )
    rejected_counts = (
        lake.quarantine.read().groupBy("_date").agg(count("*").alias("refused_rows"))
    )
    return (
        create_small_df(spark, input_counts, daily_counts.schema)
        .join(written_totals, "_date", "left")
        .join(rejected_counts, "_date", "left")
        .fillna(0)
        .select(
            "_date", "offered_rows", "written_rows", "refused_rows", "written_amount"
        )
    )


def checked_gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five gold tables with constraints enforced and count written and rejected rows."""
    lake, run = Lake.scratch(spark), RunContext()
    enforcers = [
        ConstraintEnforcer(lake, t, OnViolation.QUARANTINE, [run.started_at.date()])
        for t in GOLD_TABLES
    ]

    def write_valid_rows(enforcer: ConstraintEnforcer) -> None:
        lake.gold(enforcer.table).overwrite(
            enforcer.admit(read_gold_table(spark, data_dir, enforcer.table))
        )

    def get_outcomes(enforcer: ConstraintEnforcer) -> DataFrame:
        placeholder_rows = [
            {"outcome": "written"},
            *({"outcome": c.name} for c in enforcer.table.constraints),
        ]
        rejected = lake.quarantine.read().filter(col("_source") == enforcer.origin)
        return (
            create_small_df(spark, placeholder_rows, "outcome string, counted boolean")
            .union(lake.gold(enforcer.table).read().select(lit("written"), lit(True)))
            .union(rejected.select("_rule_name", lit(True)))
            .withColumn("table_name", lit(enforcer.table.name))
        )

    base_tables = (DIM_PRODUCT, DIM_CUSTOMER, FACT_ORDERS)
    run_in_parallel(
        spark,
        *(partial(write_valid_rows, e) for e in enforcers if e.table in base_tables),
    )
    metrics.refresh_metrics(lake, run, on_violation=OnViolation.QUARANTINE)
    outcomes = reduce(DataFrame.union, map(get_outcomes, enforcers))
    return outcomes.groupBy("table_name", "outcome").agg(
        count("counted").alias("row_count")
    )


def daily_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the daily revenue table from the full fact table."""
    lake = Lake.scratch(spark)
    facts = read_gold_table(spark, data_dir, FACT_ORDERS)
    metrics.write_metric(lake, DAILY_REVENUE_SUMMARY, daily_revenue(facts))
    return lake.gold(DAILY_REVENUE_SUMMARY).read()


def metric_recompute_affected(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Load a window of facts, then recompute revenue for the affected dates only."""
    lake = Lake.scratch(spark)
    seed_gold_tables(lake, data_dir, FACT_ORDERS)
    metrics.refresh_revenue(lake)

    with cached(_read_silver_sales(spark, data_dir)) as sales:
        gold.replace_facts(lake, sales, trailing_dates(day, SALES.restatement_days))
    affected_dates = [
        date_str or "" for date_str in metrics.refresh_revenue(lake, affected_only=True)
    ]
    recomputed = coalesce("_date", lit("")).isin(affected_dates).alias("recomputed")
    return lake.gold(DAILY_REVENUE_SUMMARY).read().select("*", recomputed).drop("_date")


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer feature table from the full order history."""
    lake = Lake.scratch(spark)
    facts = read_gold_table(spark, data_dir, FACT_ORDERS)
    metrics.write_metric(
        lake, CUSTOMER_FEATURES, lifetime_features(facts, RunContext().started_at)
    )
    return lake.gold(CUSTOMER_FEATURES).read()


def customer_features_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time customer features over the 30 days before each order date."""
    return rolling_features(read_gold_table(spark, data_dir, FACT_ORDERS))


def validate_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored facts and products against the gold rules and return one result per rule."""
    lake, run = Lake.scratch(spark), RunContext()

    def validate(table: GoldTable, feed: Feed) -> None:
        stored_df = read_gold_table(spark, data_dir, table)
        valid_df = checks.validate_table(
            lake, stored_df, table.name, feed.gold_rules, run
        )
        Table(spark, lake.path("gold", f"{table.name}_clean")).overwrite(valid_df)

    run_in_parallel(
        spark,
        partial(validate, FACT_ORDERS, SALES),
        partial(validate, DIM_PRODUCT, INVENTORY),
    )
    return lake.rule_results.read().select(
        "table_name",
        "rule_name",
        "severity",
        "checked_count",
        "failing_count",
        "passed",
    )


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each constraint on the five gold tables."""
    facts = read_gold_table(spark, data_dir, FACT_ORDERS)
    dfs_by_table = {
        DIM_PRODUCT: read_gold_table(spark, data_dir, DIM_PRODUCT),
        DIM_CUSTOMER: read_gold_table(spark, data_dir, DIM_CUSTOMER),
        FACT_ORDERS: facts,
        DAILY_REVENUE_SUMMARY: daily_revenue(facts),
        CUSTOMER_FEATURES: lifetime_features(facts, RunContext().started_at),
    }
    return audit_tables(dfs_by_table)


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product and customer keys used by orders but missing from the serving dimensions."""
    facts = read_gold_table(spark, data_dir, FACT_ORDERS)
    products = read_gold_table(spark, data_dir, DIM_PRODUCT)
    customers = views.get_current_customers(
        read_gold_table(spark, data_dir, DIM_CUSTOMER)
    )
    return find_orphan_keys(facts, products, "product_id", DIM_PRODUCT.name).union(
        find_orphan_keys(facts, customers, "customer_id", DIM_CUSTOMER.name)
    )


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table with silver, flagging missing or outdated load dates."""
    expected = inputs.build_order_facts(_read_silver_sales(spark, data_dir))
    return reconcile_facts(expected, read_gold_table(spark, data_dir, FACT_ORDERS))


def revenue_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each day's revenue is double-counted due to redelivered orders."""
    return restated_revenue(read_gold_table(spark, data_dir, FACT_ORDERS))


def registry_upsert(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Upsert the registry writes in consecutive batches, keeping one entry per table."""
    lake = Lake.scratch(spark)
    entries = with_delivery(
        read_table(spark, data_dir, "registry_writes"), "write_id", batches
    )
    for batch_id in range(batches):
        upsert_entries(lake, entries.filter(col("delivery") == batch_id))
    return lake.registry.read().drop("write_id")


def _read_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_rows(read_bronze_records(spark, data_dir, SALES), SALES)
