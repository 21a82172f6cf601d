"""Traversal of linked lists stored as one row per node."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    lit,
    max_by,
    posexplode_outer,
    struct,
    transform,
    when,
)

from tierflow.session import materialize

# Maximum number of nodes collected into one row, since in-row traversal takes quadratic time.
WALK_LIMIT = 512


def follow_chains(nodes: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Traverse each chain from its start node until reaching a null or dangling link, or a cycle.

    ``nodes`` has one row per ``chain`` and ``node`` with its ``link``, and is read several times.
    ``start_nodes`` has one ``node`` per ``chain``. Each chain whose start node exists yields a row:
    ``reached`` (nodes visited), the last visited ``node`` and ``loops`` (whether it has a cycle).
    """
    return find_chain_ends(nodes, get_visited_nodes(nodes, start_nodes))


def get_visited_nodes(nodes: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each reachable ``node`` per ``chain``, with its distance in ``steps`` from the start.

    Chains of up to ``WALK_LIMIT`` nodes are traversed within a single row. Larger chains stay
    distributed and are resolved by pointer doubling, so any chain length is supported.
    """
    large_chains = materialize(
        nodes.groupBy("chain").count().filter(col("count") > WALK_LIMIT)
    )
    if large_chains.isEmpty():
        return _traverse_in_row(nodes, start_nodes)
    visited_in_row = _traverse_in_row(
        nodes.join(large_chains, "chain", "left_anti"), start_nodes
    )
    return visited_in_row.unionByName(
        _traverse_by_pointer_doubling(
            nodes.join(large_chains, "chain", "left_semi"), start_nodes
        )
    )


def find_chain_ends(nodes: DataFrame, visited: DataFrame) -> DataFrame:
    """Build the ``follow_chains`` result. A final link to any existing node indicates a cycle."""
    end_nodes = visited.groupBy("chain").agg(
        count("*").alias("reached"), max_by("node", "steps").alias("node")
    )
    targets = nodes.select("chain", col("node").alias("link"), lit(True).alias("loops"))
    return (
        end_nodes.join(nodes.select("chain", "node", "link"), ["chain", "node"])
        .join(targets, ["chain", "link"], "left")
        .select("chain", "reached", "node", col("loops").isNotNull().alias("loops"))
    )


def _traverse_in_row(nodes: DataFrame, start_nodes: DataFrame) -> DataFrame:
    def find_position(node: Column) -> Column:
        return coalesce(array_position("names", node), lit(0)).cast("int")

    def advance(state: Column, _: Column) -> Column:
        next_state = struct(
            array_append(state.seen, state.at).alias("seen"),
            find_position(element_at("links", state.at)).alias("at"),
        )
        return when(
            (state.at == 0) | array_contains(state.seen, state.at), state
        ).otherwise(next_state)

    initial_state = struct(
        array().cast("array<int>").alias("seen"), find_position(col("node")).alias("at")
    )
    return (
        nodes.groupBy("chain")
        .agg(collect_list(struct("node", "link")).alias("all"))
        .select("chain", col("all.node").alias("names"), col("all.link").alias("links"))
        .join(start_nodes, "chain")
        .filter(array_contains("names", col("node")))
        .withColumn("seen", aggregate("names", initial_state, advance)["seen"])
        .withColumn("path", transform("seen", lambda pos: element_at("names", pos)))
        .select("chain", posexplode_outer("path").alias("steps", "node"))
        .select("chain", "node", col("steps").cast("bigint"))
    )


def _traverse_by_pointer_doubling(
    nodes: DataFrame, start_nodes: DataFrame
) -> DataFrame:
    """Traverse by pointer doubling: k passes visit all nodes within a stride of 2**k, exclusive."""
    node_key = ["chain", "node"]
    targets = nodes.select("chain", col("node").alias("link"))
    links = materialize(
        nodes.join(targets, ["chain", "link"], "left_semi").select(*node_key, "link")
    )
    visited = start_nodes.join(nodes, node_key, "left_semi").select(
        *node_key, lit(0).alias("steps")
    )
    pointers, stride = links, 1
    while True:
        steps = col("steps") + lit(stride).cast("bigint")
        next_nodes = visited.join(pointers, node_key).select("chain", "link", steps)
        combined = visited.union(next_nodes)
        visited = materialize(
            combined.groupBy(*node_key).agg(F.min("steps").alias("steps"))
        )
        stride *= 2
        active_chains = visited.filter(col("steps") == stride - 1).select("chain")
        if active_chains.isEmpty():
            return visited
        next_hops = pointers.select(
            "chain", col("node").alias("link"), col("link").alias("far")
        )
        doubled = pointers.join(active_chains, "chain", "left_semi").join(
            next_hops, ["chain", "link"]
        )
        pointers = materialize(doubled.select(*node_key, col("far").alias("link")))
