"""Test data builders and helpers for inspecting results. All values are synthetic."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierflow.queries.dataset import SCHEMAS
from tierflow.session import create_small_df


def march(day: int) -> date:
    return date(2024, 3, day)


def at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after 2024-03-01 00:00 UTC."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def order(order_id: str | None, day: int = 1, **overrides: Any) -> dict:
    """Build a raw order ingested on the given day of March. The defaults pass validation."""
    return {
        "_date": march(day),
        "order_id": order_id,
        "customer_id": "C1",
        "product_id": "P1",
        "quantity": 1,
        "unit_price": 10.0,
        "amount": 10.0,
        "status": "pending",
        "order_date": str(march(day)),
        "ingested_at": f"{march(day)}T12:00:00Z",
    } | overrides


def stock_snapshot(product_id: str | None, day: int = 1, **overrides: Any) -> dict:
    """Build a raw stock snapshot. The defaults pass validation."""
    return {
        "_date": march(day),
        "product_id": product_id,
        "sku": "S1",
        "name": "saw",
        "category": "tools",
        "stock_qty": 5,
        "reorder_level": 1,
        "unit_cost": 2.5,
        "last_updated": str(march(day)),
        "ingested_at": f"{march(day)}T12:00:00Z",
    } | overrides


def frame(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or the name of a dataset table."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    )
    return create_small_df(spark, row_dicts, struct)


def bronze(spark: SparkSession, source: str, records: Iterable[dict]) -> DataFrame:
    """Create a bronze DataFrame, assigning sequential ``_id`` values in input order."""
    records_with_ids = (
        {"_id": record_id} | record for record_id, record in enumerate(records)
    )
    return frame(spark, f"bronze_{source}", records_with_ids)


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or the given columns as sorted tuples. Timestamps are timezone-aware."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def get_rewritten_partitions(before: dict, after: dict) -> set:
    """Return the partitions that differ between two ``Table.locations`` results."""
    return {key for key in before | after if before.get(key) != after.get(key)}


def run_concurrently(func: Callable[[Any], Any], inputs: Iterable) -> list:
    """Call ``func`` on each input concurrently, since one small job leaves most cores idle."""
    with ThreadPoolExecutor(8) as pool:
        return list(pool.map(func, inputs))
