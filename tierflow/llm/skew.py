"""Skew-resistant joins and cumulative sums for data where one key holds most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tierflow.session import materialize, get_task_count

BROADCAST_BYTES = 4 << 20


def with_row_id(df: DataFrame, name: str = "row") -> DataFrame:
    """Add a unique row ID and materialize the result so IDs stay stable if an executor is lost."""
    return materialize(df.withColumn(name, monotonically_increasing_id()))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key.

    Each task drops its duplicates before the shuffle, and a downstream join can reuse the
    partitioning.
    """
    rank = row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join ``df`` to a lookup table with one row per key, using null-safe key equality.

    The lookup is materialized and broadcast if its estimated size is at most ``BROADCAST_BYTES``.
    Otherwise ``df`` is salted on its ``spread_by`` column and each lookup row is replicated once
    per salt that occurs with its key. The salted join scans ``df`` twice.
    """
    join_key = struct(*keys).alias("_key")
    value_cols = [name for name in lookup_df.columns if name not in keys]
    lookup_df = materialize(lookup_df.select(join_key, *value_cols))
    keyed_df = df.select("*", join_key)
    lookup_bytes = lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    if (lookup_bytes or 0) <= BROADCAST_BYTES:
        return keyed_df.join(broadcast(lookup_df), "_key", "left").drop("_key")
    salt = pmod(xxhash64(spread_by), lit(get_task_count(df.sparkSession)))
    salted_df = keyed_df.withColumn("_salt", salt)
    salted_lookup_df = (
        salted_df.select("_key", "_salt").distinct().join(lookup_df, "_key")
    )
    return salted_df.join(salted_lookup_df, ["_key", "_salt"], "left").drop(
        "_key", "_salt"
    )


def running_total(
    df: DataFrame,
    name: str,
    value: Column,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value``, sorted by ``order`` per ``within`` group.

    A plain window would process a whole group in one task. Instead, rows are range-partitioned
    and each partition is offset by the total of the preceding ones. The partitioned data is
    materialized because range boundaries are sampled and would differ if recomputed.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order).withColumns(
            {"_piece": spark_partition_id(), "_value": value.cast("long")}
        )
    )
    offset_window = Window.partitionBy(*within).orderBy("_piece")
    offsets_df = (
        partitioned_df.groupBy(*within, "_piece")
        .agg(F.sum("_value").alias("_value"))
        .withColumn("_value", F.sum("_value").over(offset_window) - col("_value"))
        .withColumn("_carried", lit(True))
    )
    cumulative_window = (
        Window.partitionBy(*within, "_piece")
        .orderBy(desc_nulls_last("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumn(name, F.sum("_value").over(cumulative_window))
        .filter(col("_carried").isNull())
        .drop("_piece", "_value", "_carried")
    )
