"""Deduplication: one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct, xxhash64


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **tallies: Column
) -> DataFrame:
    """Keep the row with the greatest ``order`` values (nulls lowest) per key, including null keys.

    ``tallies`` are aggregates over all rows of a key. Each adds a column or replaces one with the
    same name. Unlike a window, an aggregation lets each task shuffle only one row per key, so a
    key with millions of duplicates does not cause skew.
    """
    value_cols = [
        name for name in rows.columns if name not in key and name not in tallies
    ]
    latest_row = max_by(struct(*value_cols), struct(*order)).alias("_winner")
    # Grouping sorts by key. IDs share long prefixes, so a leading hash makes comparisons cheap.
    grouped = rows.groupBy(xxhash64(*key), *key).agg(
        latest_row, *(agg_expr.alias(name) for name, agg_expr in tallies.items())
    )
    output_cols = dict.fromkeys([*rows.columns, *tallies])
    return grouped.select(*key, "_winner.*", *tallies).select(*output_cols)
