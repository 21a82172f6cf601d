"""Sharding by hierarchical weighted hashing, as in CRUSH (Weil et al., 2006), in plain SQL.

A key is routed from the root to a region, a rack and a shard. At each level, every child draws an
exponential value from a hash of the key and the child's name, with its weight as the rate, and the
smallest draw is selected. The draws are independent, so when weights change, a key can only move
into a subtree that gained weight or out of one that lost weight.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    from_json,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tierflow.llm.skew import running_total
from tierflow.session import materialize


@dataclass(frozen=True)
class Shard:
    """A shard that receives rows in proportion to its weight. A weight of zero drains it."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    also moves some rows from other regions to that region's existing shards.
    """
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def assign_shard(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for a key, which is hashed as a string. Null is a valid key."""
    children = from_json(
        lit(json.dumps(_build_topology_tree(layout))),
        "array<array<struct<name string, weight double, next int>>>",
    )
    key_hash = xxhash64(lit(seed), key.cast("string"))

    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, child["name"]), 12) + 0.5
        ) / 2.0**52
        score = -log(uniform) / child["weight"]
        return struct(score.alias("wait"), child["next"].alias("next"))

    def select_child(node: Column, _level: Column) -> Column:
        return array_min(transform(children[node], score_child))["next"]

    return aggregate(lit(["region", "rack", "shard"]), lit(0), select_child)


def assign(
    df: DataFrame, layout: Sequence[Shard], key_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index per shard in pseudorandom order.

    Existing columns with those names are replaced. Rows with the same key, including null, share a
    shard and get adjacent slots. Slots are computed over sorted range partitions, so no task holds
    a whole shard. The rows are materialized and shuffled, so pass only the columns you need.
    """
    data_cols = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    key = col(key_col)
    assigned_df = df.select(
        struct(*(df[f"`{name}`"] for name in data_cols)).alias("row"),
        assign_shard(key, layout, seed).alias("shard"),
        xxhash64(key, lit(seed)).alias("shuffled"),
        key.alias("key"),
        monotonically_increasing_id().alias("tie"),
    )
    order_cols = ["shuffled", "key", "tie"]
    ranked_df = running_total(
        materialize(assigned_df), "count", lit(1), order_cols, within=["shard"]
    )
    return ranked_df.select("row.*", "shard", (col("count") - 1).alias("slot"))


def _build_topology_tree(layout: Sequence[Shard]) -> list[list[dict]]:
    """List each inner node's children. ``next`` is an index into this list or a shard number."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("two shards have the same number")
    if any(shard.weight < 0 for shard in layout) or not any(
        shard.weight for shard in layout
    ):
        raise ValueError("weights must not be negative, and one must be positive")
    weights: dict[tuple, float] = defaultdict(float)
    for shard in layout:
        for depth in range(4 if shard.weight else 0):
            weights[(shard.region, shard.rack, shard.number)[:depth]] += shard.weight
    index_by_path = {
        path: index for index, path in enumerate(p for p in weights if len(p) < 3)
    }
    children: list[list[dict]] = [[] for _ in index_by_path]
    for path, weight in weights.items():
        if path:
            child = {
                "name": json.dumps(path),
                "weight": weight,
                "next": index_by_path.get(path, path[-1]),
            }
            children[index_by_path[path[:-1]]].append(child)
    return children
