from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    frame,
    get_executed_plan,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tierflow.llm.sharding import Shard, assign, build_uniform_layout, assign_shard

LAYOUT = build_uniform_layout(24, shards_per_rack=4, racks_per_region=2)
NUM_KEYS = 60_000


def count_shard_moves(spark, old_layout, new_layout) -> Counter:
    shard_cols = (
        assign_shard(col("id"), layout) for layout in (old_layout, new_layout)
    )
    counts_df = (
        spark.range(NUM_KEYS)
        .select(*shard_cols)
        .toDF("old", "new")
        .groupBy("old", "new")
        .count()
    )
    return Counter({(old, new): count for old, new, count in counts_df.collect()})


def test_shard_sizes_are_proportional_to_weights_regardless_of_layout_order(spark):
    layout = [replace(shard, weight=shard.number % 5) for shard in LAYOUT]
    counts = count_shard_moves(spark, layout, layout[::-1])
    for shard in layout:
        share = shard.weight / sum(other.weight for other in layout)
        assert counts[shard.number, shard.number] == pytest.approx(
            NUM_KEYS * share, rel=0.1
        )


def test_adding_shard_in_new_region_only_moves_rows_to_that_shard(spark):
    counts = count_shard_moves(
        spark, build_uniform_layout(24), build_uniform_layout(25)
    )
    assert {new for old, new in counts if old != new} == {24}
    assert sum(counts[old, 24] for old in range(24)) == pytest.approx(
        NUM_KEYS / 25, rel=0.1
    )


def test_rows_only_move_to_subtrees_with_increased_weight(spark):
    reweighted_layout = [
        replace(shard, weight=3) if shard.number == 5 else shard for shard in LAYOUT
    ]
    paths = [(shard.region, shard.rack, shard.number) for shard in LAYOUT]
    target_subtrees = {
        next(
            new_node
            for old_node, new_node in zip(paths[old], paths[new])
            if old_node != new_node
        )
        for old, new in count_shard_moves(spark, LAYOUT, reweighted_layout)
        if old != new
    }
    assert target_subtrees == set(paths[5])


def test_slots_are_contiguous_with_duplicate_and_null_keys(spark, as_on_a_cluster):
    rows = (
        [(n, "text", "a") for n in range(500)]
        + [(7, None, None)] * 300
        + [(None, "", "a")] * 3
    )
    docs_df = with_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA))
    assigned_df = assign(docs_df, build_uniform_layout(3))
    assert sorted(assigned_df.columns) == sorted(docs_df.columns)
    assert "SinglePartition" not in get_executed_plan(
        assigned_df
    ) and "Python" not in get_executed_plan(assigned_df)
    assignments = collect_sorted_rows(assigned_df.select("shard", "slot", "doc_id"))
    shard_sizes = Counter(shard for shard, *_ in assignments)
    assert {row[:2] for row in assignments} == {
        (s, slot) for s in range(3) for slot in range(shard_sizes[s])
    }
    assert (
        len(assignments) == len(rows)
        and len({(shard, key) for shard, _, key in assignments}) == 501
    )
    reassigned_df = assign(docs_df.repartition(3), build_uniform_layout(3))
    assert (
        collect_sorted_rows(reassigned_df.select("shard", "slot", "doc_id"))
        == assignments
    )


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "a", "b", -1)], [Shard(0, "a", "b")] * 2]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        assign_shard(col("id"), layout)
