"""Maintain the table registry, which has one entry per gold table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from tierflow.lake import Lake
from tierflow.marts.tables import GoldTable
from tierflow.operators.latest import latest_per_key
from tierflow.plans.run import RunContext
from tierflow.session import create_small_df

ENTRY_COLUMNS = {
    "table_name": "string",
    "owner_team": "string",
    "last_refreshed_at": "timestamp",
    "row_count": "bigint",
    "sla_by_utc": "string",
    "description": "string",
}


def upsert_entries(lake: Lake, updates_df: DataFrame) -> int:
    """Upsert registry entries, keeping the one with the highest ``write_id`` for each table.

    Also tracks each table's write count (``writes``) and maximum refresh time
    (``newest_refresh``), which reveals writes with out-of-order timestamps. Returns the number
    of tables in the registry.
    """
    batch = updates_df.select(
        *ENTRY_COLUMNS,
        "write_id",
        lit(1).cast("bigint").alias("writes"),
        col("last_refreshed_at").alias("newest_refresh"),
    )
    aggregations = {
        "writes": F.sum("writes"),
        "newest_refresh": F.max("newest_refresh"),
    }
    entries = lake.registry.read(like=batch).unionByName(batch)
    return lake.registry.overwrite(
        latest_per_key(entries, ["table_name"], ["write_id"], **aggregations)
    )


def register_refresh(
    lake: Lake, run: RunContext, row_counts: Mapping[GoldTable, int]
) -> None:
    """Record the tables refreshed by a run in a single registry write."""
    entries = (
        {
            "table_name": table.name,
            "owner_team": table.owner_team,
            "last_refreshed_at": run.started_at,
            "row_count": row_count,
            "sla_by_utc": table.sla_by_utc,
            "description": table.description,
        }
        for table, row_count in row_counts.items()
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in ENTRY_COLUMNS.items()
    )
    updates_df = create_small_df(lake.spark, entries, schema)
    upsert_entries(
        lake, updates_df.withColumn("write_id", unix_micros("last_refreshed_at"))
    )
