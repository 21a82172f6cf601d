"""Generate sample data for the jobs at any scale. Every 20th record is deliberately invalid."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_sub,
    format_string,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from tierflow.feeds import CUSTOMERS, INVENTORY, ORDER_STATUSES, SALES
from tierflow.lake import Lake
from tierflow.sources.bronze_writer import write_records

_FAULT_INTERVAL = 20


def seed_bronze(
    lake: Lake, day: date, orders: int = 200, products: int = 150, customers: int = 100
) -> None:
    """Seed one day's bronze partitions. Orders reference the seeded products and customers.

    Values are derived from hashes of the date and row number, so the output is deterministic.
    """
    spark = lake.spark
    write_records(lake, SALES, _orders(spark, day, orders, products, customers), [day])
    write_records(lake, INVENTORY, _generate_snapshots(spark, day, products), [day])
    write_records(lake, CUSTOMERS, _generate_customers(spark, day, customers), [day])


def _orders(
    spark: SparkSession, day: date, count: int, products: int, customers: int
) -> DataFrame:
    quantity = _seeded_int("quantity", 9) + 1
    price_cents = _seeded_int("price", 30_000) + 99
    return _generate_base_rows(spark, day, count).withColumns(
        {
            "order_id": format_string(f"O{day:%Y%m%d}-%d", "id"),
            "customer_id": format_string("C%d", _seeded_int("customer", customers)),
            "product_id": format_string("P%d", _seeded_int("product", products)),
            "quantity": quantity,
            "unit_price": _inject_fault(price_cents / 100, None),
            "amount": _inject_fault(quantity * price_cents / 100, None),
            "status": _inject_fault(
                _seeded_choice("status", *ORDER_STATUSES), "mislaid"
            ),
            "order_date": _seeded_past_date(day, 10),
        }
    )


def _generate_snapshots(spark: SparkSession, day: date, count: int) -> DataFrame:
    category = _seeded_choice("category", "garden", "kitchen", "office", "toys")
    return _generate_base_rows(spark, day, count).withColumns(
        {
            "product_id": format_string("P%d", "id"),
            "sku": format_string("S%d", "id"),
            "name": format_string("Sample product %d", "id"),
            "category": _inject_fault(category, "UNKNOWN"),
            "stock_qty": _inject_fault(_seeded_int("stock", 800), -1),
            "reorder_level": _seeded_int("reorder", 40),
            "unit_cost": (_seeded_int("cost", 20_000) + 50) / 100,
            "last_updated": _seeded_past_date(day, 3),
        }
    )


def _generate_customers(spark: SparkSession, day: date, count: int) -> DataFrame:
    return _generate_base_rows(spark, day, count).withColumns(
        {
            "customer_id": _inject_fault(format_string("C%d", "id"), None),
            "first_name": lit("Sample"),
            "last_name": format_string("Customer, no. %d", "id"),
            "email": format_string("c%d@example.org", "id"),
            "tier": _seeded_choice("tier", "basic", "plus", "premium"),
            "region": _seeded_choice("region", "coast", "hills", "city"),
            "signup_date": _seeded_past_date(day, 700),
        }
    )


def _generate_base_rows(spark: SparkSession, day: date, count: int) -> DataFrame:
    metadata_cols = {"_date": lit(day), "ingested_at": lit(f"{day}T23:00:00Z")}
    return spark.range(count).withColumns(metadata_cols)


def _seeded_int(salt: str, upper_bound: int) -> Column:
    return pmod(xxhash64("id", "_date", lit(salt)), upper_bound)


def _seeded_choice(salt: str, *choices: str) -> Column:
    return get(lit(list(choices)), _seeded_int(salt, len(choices)).cast("int"))


def _seeded_past_date(day: date, lookback_days: int) -> Column:
    return date_sub(lit(day), _seeded_int("age", lookback_days).cast("int")).cast(
        "string"
    )


def _inject_fault(value: Column, invalid_value: object) -> Column:
    return when(col("id") % _FAULT_INTERVAL == 0, lit(invalid_value)).otherwise(value)
