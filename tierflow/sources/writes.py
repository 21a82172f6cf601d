"""Row-level table updates that rewrite only the affected partitions."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, lit, xxhash64

from tierflow.sources.table import Partition, Table

Transform = Callable[[DataFrame], DataFrame]

# Maximum batch size, in rows, for broadcasting its keys as 8-byte hashes.
BROADCAST_KEYS = 1_000_000


def count_rows_by_partition(table: Table, df: DataFrame) -> dict[Partition, int]:
    """Count the rows of ``df``, grouped by the table's partition columns."""
    counts_df = df.groupBy(*table.partition_by).agg(F.count("*").alias("_rows"))
    formatted_df = counts_df.select(
        *(col(name).cast("string") for name in table.partition_by), "_rows"
    )
    return {tuple(partition): count for *partition, count in formatted_df.collect()}


def replace_where(table: Table, batch: DataFrame, condition: Column) -> None:
    """Atomically replace the rows matching ``condition`` with the batch.

    The condition need not align with partitions; only those with matching or new rows are
    rewritten. If any batch row does not match, the write fails and the table is unchanged.
    """
    affected_partitions = None
    if table.partition_by:
        matching_df = table.read(like=batch).filter(condition)
        affected_partitions = count_rows_by_partition(
            table, matching_df.unionByName(batch)
        )
    is_unmatched = ~coalesce(condition, lit(False))
    output_df = batch.withColumn("_stray", is_unmatched).unionByName(
        table.read(affected_partitions, like=batch)
        .filter(is_unmatched)
        .withColumn("_stray", lit(False))
    )
    observation = Observation()
    staged = table.stage(
        output_df.observe(observation, count_if("_stray").alias("strays")).drop(
            "_stray"
        )
    )
    if staged.row_count and observation.get["strays"]:
        staged.folder.discard()
        raise ValueError(
            f"{observation.get['strays']} batch rows lie outside the replaced condition"
        )
    table.publish(staged, affected_partitions)


def filter_by_batch_keys(
    df: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    batch_size: int,
    how: str = "left_semi",
) -> DataFrame:
    """Return rows whose key hash is in the batch, or all other rows with ``left_anti``.

    Hashing makes the join null-safe. A collision only matches an extra key, with all of its rows.
    """
    key_hash = xxhash64(*key)
    keys_df = batch.select(key_hash.alias("_key"))
    keys_df = broadcast(keys_df) if batch_size <= BROADCAST_KEYS else keys_df.distinct()
    return df.join(keys_df, key_hash == col("_key"), how)


def merge_into(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    combine: Transform,
    elsewhere: Collection[Partition] = (),
) -> set[Partition]:
    """Upsert into a partitioned table; ``combine`` reduces existing and new rows to one per key.

    If keys can move between partitions, ``elsewhere`` lists the partitions that may contain the
    batch's keys. Only those and the batch's own partitions are read and rewritten, and that set is
    returned. For small batches, existing rows with other keys are copied without going through
    ``combine``. The batch is read multiple times.
    """
    row_counts = count_rows_by_partition(table, batch)
    affected_partitions = {*row_counts, *elsewhere}
    batch_size = sum(row_counts.values())
    existing_df = table.read(affected_partitions, like=batch)
    if batch_size <= BROADCAST_KEYS and affected_partitions & table.partitions():
        upserted_df = combine(
            filter_by_batch_keys(existing_df, batch, key, batch_size).unionByName(batch)
        )
        merged_df = filter_by_batch_keys(
            existing_df, batch, key, batch_size, "left_anti"
        ).unionByName(upserted_df)
    else:
        merged_df = combine(existing_df.unionByName(batch))
    table.replace_partitions(merged_df, affected_partitions)
    return affected_partitions
