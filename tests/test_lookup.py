"""Test the salted join for skewed keys against a regular left join."""

import random
from functools import partial

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tests.faults import fail_first_task_attempt
from tests.samples import frame, collect_rows
from tierflow.operators.lookup import salted_left_join

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def split_above(monkeypatch):
    """Return a function that sets the row count threshold for salting a hot key."""
    return partial(monkeypatch.setattr, "tierflow.operators.lookup.ROWS_PER_PART")


@pytest.mark.parametrize("rows_per_part", [1, 40, 10_000])
def test_salted_join_matches_left_join(spark, split_above, rows_per_part):
    split_above(rows_per_part)
    rng = random.Random(5)
    keys = (
        [("busy", 1)] * 300
        + [(None, 1)] * 100
        + [(None, None), ("busy", None), ("", 1)] * 30
    )
    keys += [(f"k{rng.randrange(1500)}", 1) for _ in range(6000)]
    lookup_keys = [
        ("busy", 1),
        ("busy", 2),
        (None, 1),
        ("", 1),
        *((f"k{n}", 1) for n in range(1200)),
    ]
    df = frame(spark, "name string, part int", keys).repartition(7)
    lookup_df = frame(
        spark,
        "name string, part int, at int",
        ((*k, n) for n, k in enumerate(lookup_keys)),
    )

    join_key = ["name", "part"]
    actual_df = salted_left_join(df, lookup_df, join_key)
    expected_df = df.join(lookup_df, join_key, "left")
    assert (actual_df.columns, collect_rows(actual_df)) == (
        expected_df.columns,
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("few_answers", [False, True])
def test_hash_collisions_in_key_counts_do_not_duplicate_rows(
    spark, split_above, few_answers
):
    split_above(2)
    join_key = ["first", "second"]
    # Spark's hash functions skip nulls, so the first two keys collide.
    keys = [("a", None)] * 5 + [(None, "a")] * 9 + [("a", "a")] * 7 + [("b", "b")]
    df = frame(spark, "first string, second string", keys)
    lookup_df = frame(
        spark, "first string, second string, at int", [("a", "a", 1), ("a", None, 2)]
    )
    actual_df = salted_left_join(
        df, lookup_df, join_key, df.groupBy(join_key).count(), few_answers
    )
    assert collect_rows(actual_df) == collect_rows(df.join(lookup_df, join_key, "left"))


def test_identical_hot_key_rows_are_spread_across_partitions(
    spark, settings, split_above
):
    split_above(200)
    settings(SHUFFLE_JOIN_CONF)
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    df = spark.range(30_000, numPartitions=50).select(skewed_key)
    lookup_df = df.groupBy("key").agg(count("*").alias("copies"))

    def get_max_partition_size(joined_df) -> int:
        partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(
            count("copies")
        )
        return max(size for _, size in partition_sizes_df.collect())

    assert get_max_partition_size(df.join(lookup_df, "key", "left")) > 10_000
    assert get_max_partition_size(salted_left_join(df, lookup_df, ["key"])) < 5_500


@pytest.mark.parametrize("busy_keys", [1, 1500])
def test_all_hot_keys_are_salted_even_from_one_input_partition(
    spark, settings, split_above, busy_keys
):
    split_above(4)
    settings(SHUFFLE_JOIN_CONF)
    first_partition_df = spark.range(180_000, numPartitions=2).filter("id < 90000")
    df = first_partition_df.withColumn("key", col("id") % busy_keys)
    joined_df = salted_left_join(df, df.groupBy("key").count(), ["key"])
    key_partitions_df = joined_df.select(
        "key", "count", spark_partition_id().alias("task")
    ).distinct()
    assert (
        key_partitions_df.groupBy("key", "count")
        .agg(count("task").alias("n"))
        .filter("n = 1")
        .isEmpty()
    )


def test_task_retries_do_not_drop_rows(spark, settings, split_above):
    split_above(100)
    settings(SHUFFLE_JOIN_CONF)
    df = fail_first_task_attempt(
        spark.range(900, numPartitions=3).select((col("id") % 2).alias("id"))
    )
    actual_df = salted_left_join(
        df, spark.range(1).withColumn("known", lit(True)), ["id"]
    )
    assert collect_rows(actual_df.groupBy("id", "known").count()) == [
        (0, True, 450),
        (1, None, 450),
    ]


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        salted_left_join(
            frame(spark, "key int", []), frame(spark, "key bigint", []), ["key"]
        )
