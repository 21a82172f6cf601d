"""A many-to-one left join that uses salting to handle skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. If
the lookup side was just aggregated by the join key, each hot key stays in a single task.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Keys that exceed the bucket size are hot and get salted. The bucket size is the greater of
# ROWS_PER_PART and the total row count divided by the second constant, which caps hot key count.
ROWS_PER_PART = 50_000
_MIN_ROWS_PER_SALT_BUCKET = 100_000


def salted_left_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    key_counts: DataFrame | None = None,
    few_answers: bool = False,
) -> DataFrame:
    """Return the same rows as ``df.join(lookup, key, "left")``, salting hot keys to avoid skew.

    Hot keys are detected from the row ``count`` per key; pass ``key_counts`` if already computed.
    Their lookup rows are replicated to every salt bucket. Each row's salt is derived from its
    values and partition ID, so a key is distributed whether its rows are clustered or identical,
    and a retried task assigns the same salts.

    Set ``few_answers`` if the lookup stays small at any scale, to broadcast it and avoid a shuffle.
    """
    if df.select(*key).dtypes != lookup.select(*key).dtypes:
        raise TypeError(f"the key {list(key)} must have the same types on both sides")
    if few_answers:
        return df.join(broadcast(lookup), list(key), "left")
    key_hash = xxhash64(*key)
    hash_col = key_hash.alias("_busy")
    key_counts = (
        df.groupBy(hash_col).count()
        if key_counts is None
        else key_counts.select(hash_col, "count")
    )
    bucket_size = greatest(
        F.sum("count") / _MIN_ROWS_PER_SALT_BUCKET, lit(ROWS_PER_PART)
    )
    num_buckets = ceil(col("count") / key_counts.agg(bucket_size).scalar()).cast("int")
    # Hashes can collide, so reduce to one row per hash. Filter first to shuffle only hot keys.
    hot_keys = (
        key_counts.select("_busy", num_buckets.alias("_parts"))
        .filter("_parts > 1")
        .groupBy("_busy")
        .agg(F.max("_parts").alias("_parts"))
    )

    def add_bucket_counts(side: DataFrame) -> DataFrame:
        return side.join(broadcast(hot_keys), key_hash == col("_busy"), "left")

    hashable_cols = [name for name, data_type in df.dtypes if "map<" not in data_type]
    row_hash = F.hash(spark_partition_id(), *hashable_cols)
    # Null keys never match, so their rows can take any salt and do not need to be counted.
    null_key_salt = when(reduce(or_, map(isnull, key)), row_hash)
    salt = null_key_salt.when(isnull("_parts"), 0).otherwise(pmod(row_hash, "_parts"))
    all_salts = explode(sequence(lit(0), coalesce("_parts", lit(1)) - 1))
    salted = add_bucket_counts(df).select(*df.columns, salt.alias("_part"))
    replicated_lookup = add_bucket_counts(lookup).select(
        *lookup.columns, all_salts.alias("_part")
    )
    return salted.join(replicated_lookup, [*key, "_part"], "left").drop("_part")
