"""Connected components using large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from tierflow.llm.skew import join_lookup
from tierflow.session import materialize


def connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node in their component, in memory."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` for each node that is linked to another node.

    ``nodes`` has the columns ``node`` and ``first_id``; ``links`` is a two-column edge list. A
    component's id is its smallest ``first_id``. Iterates until every component is a star,
    materializing each result. The number of iterations is logarithmic in the component size.
    """
    edges = links.select(
        greatest(*links.columns).alias("node"), least(*links.columns).alias("parent")
    )
    edges = _contract_edges(edges)
    while not _is_star_forest(edges):
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        reparented = join_lookup(edges, grandparents, ["parent"], spread_by="node")
        reparented = reparented.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        edges = _contract_edges(reparented.repartition("node"))
    roots = edges.select(col("parent").alias("node"), "parent").distinct()
    members = edges.unionByName(roots)
    min_ids = members.join(nodes, "node").groupBy("parent").agg(F.min("first_id"))
    labelled = join_lookup(
        members, min_ids.toDF("parent", "component_id"), ["parent"], spread_by="node"
    )
    return labelled.drop("parent")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into a star forest with the same connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer = [np.empty((2, 0), np.int64)]
        for batch in batches:
            edge_buffer.append(
                np.stack([column.to_numpy() for column in batch.columns])
            )
            if (
                sum(chunk.shape[1] for chunk in edge_buffer)
                > 2 * edge_buffer[0].shape[1]
            ):
                edge_buffer = [_to_star_edges(np.hstack(edge_buffer))]
        yield pa.record_batch(
            list(_to_star_edges(np.hstack(edge_buffer))), ["node", "parent"]
        )

    return materialize(edges.mapInArrow(contract_partition, "node long, parent long"))


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    nodes, node_idx = np.unique(edges, return_inverse=True)
    parents = nodes[connected_components(len(nodes), *node_idx.reshape(edges.shape))]
    return np.stack([nodes, parents])[:, nodes != parents]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()
