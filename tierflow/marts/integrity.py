"""Constraint, referential integrity and reconciliation checks for the gold tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from tierflow.functions.money import to_cents, money_sum
from tierflow.marts.tables import GoldTable
from tierflow.operators.latest import latest_per_key
from tierflow.operators.validation import audit_constraints


def audit_tables(table_dfs: Mapping[GoldTable, DataFrame]) -> DataFrame:
    """Report the violations of every constraint on the given tables, scanning each table once."""
    audits = (
        audit_constraints(df, table.name, table.constraints)
        for table, df in table_dfs.items()
    )
    return reduce(DataFrame.union, audits)


def find_orphan_keys(
    facts: DataFrame, dimension: DataFrame, key: str, dim_name: str
) -> DataFrame:
    """Return foreign keys missing from a dimension, with the affected row count and revenue.

    Facts are pre-aggregated by key so that hot keys do not skew the join.
    """
    key_totals = (
        facts.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count("*").alias("fact_rows"),
            money_sum(col("amount")).alias("total_amount"),
            F.min("_date").alias("first_loaded"),
            F.max("_date").alias("last_loaded"),
        )
    )
    orphans = key_totals.join(dimension.select(key).distinct(), key, "left_anti")
    return orphans.select(lit(dim_name).alias("dimension"), "*").withColumnRenamed(
        key, "missing_key"
    )


def reconcile_facts(expected: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile the fact table against the facts derived from current silver data, per load date.

    Each date is OK, MISSING (absent from the fact table), OUTDATED (silver has been reloaded) or
    NO_SILVER (no silver data to compare against). Row hashes from both sides are unioned and
    aggregated, which avoids join fan-out on heavily duplicated orders.
    """
    key = ["_date", "order_id"]
    value_cols = [col(name) for name in expected.columns if name not in key]
    # xxhash64 ignores nulls, so include a null indicator for each column.
    row_hash = xxhash64(*value_cols, *map(isnull, value_cols)).alias("fingerprint")
    comparison_cols = (*key, row_hash, to_cents(col("amount")).alias("cents"))
    combined = expected.select(*comparison_cols, lit(False).alias("stored")).union(
        facts.select(*comparison_cols, lit(True))
    )
    is_stored, silver_rows, fact_rows = map(col, ("stored", "silver_rows", "fact_rows"))
    orders = combined.groupBy(key).agg(
        count_if(~is_stored).alias("silver_rows"),
        count_if(is_stored).alias("fact_rows"),
        (F.min("fingerprint") != F.max("fingerprint")).alias("differs"),
        F.sum(when(is_stored, col("cents")).otherwise(-col("cents"))).alias("cents"),
    )
    status = (
        when(silver_rows == 0, "NO_SILVER")
        .when(fact_rows == 0, "MISSING")
        .when(expr("missing_orders + changed_orders + surplus_rows > 0"), "OUTDATED")
        .otherwise("OK")
    )
    is_matched = least(silver_rows, fact_rows) > 0
    return (
        orders.groupBy("_date")
        .agg(
            F.sum(silver_rows).alias("silver_rows"),
            F.sum(fact_rows).alias("fact_rows"),
            count_if(fact_rows == 0).alias("missing_orders"),
            count_if(is_matched & col("differs")).alias("changed_orders"),
            F.sum(greatest(fact_rows - silver_rows, lit(0))).alias("surplus_rows"),
            (F.sum(zeroifnull("cents")) / 100).alias("revenue_error"),
        )
        .withColumn("status", status)
    )


def restated_revenue(facts: DataFrame) -> DataFrame:
    """Compute how much reported revenue comes from superseded rows, per order date.

    The fact table has one row per order and load date, and the revenue table sums them all. This
    deduplicates orders by latest load date, breaking ties by highest amount and then latest order
    date. Superseded rows are attributed to their own order date, which differs if the date was
    corrected. Rows with a null order ID cannot be deduplicated and are all retained.
    """
    amounts = facts.select(
        "order_date", "order_id", "_date", to_cents(col("amount")).alias("cents")
    )
    has_order_id = col("order_id").isNotNull()
    latest_rows = latest_per_key(
        amounts.filter(has_order_id), ["order_id"], ["_date", "cents", "order_date"]
    )
    all_rows = amounts.withColumns({"is_row": lit(True), "stands": ~has_order_id})
    combined = all_rows.unionByName(
        latest_rows.withColumns({"is_row": lit(False), "stands": lit(True)})
    )
    reported_cents, restated_cents = (
        F.sum(zeroifnull(when(col(flag), col("cents"))))
        for flag in ("is_row", "stands")
    )
    return combined.groupBy("order_date").agg(
        count_if("is_row").alias("fact_rows"),
        (count_if("is_row") - count_if("stands")).alias("outdated_rows"),
        (reported_cents / 100).alias("reported_revenue"),
        (restated_cents / 100).alias("standing_revenue"),
        ((reported_cents - restated_cents) / 100).alias("overcount"),
    )
