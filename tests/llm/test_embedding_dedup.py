from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    reference_components,
    frame,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tierflow.llm.embedding_dedup import GraphIndex, find_near_duplicates
from tierflow.llm.proximity_graph import ShardGraph, robust_prune

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compare_with_all_pairs(spark, vectors, labels, index):
    """Check against brute force; return the result rows, exact link counts and exact components."""
    df = frame(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDING_SCHEMA,
    )
    results = sorted(find_near_duplicates(df, index=index).collect())
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    expected_components = reference_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    expected_links = adjacency.sum(axis=1) - 1
    component_sizes = Counter(row.component_id for row in results)
    for row in results:
        assert (
            row.n_links <= expected_links[row.vec_id]
            and expected_components[row.component_id] == expected_components[row.vec_id]
        )
        assert (row.n_links > 0) == (component_sizes[row.component_id] > 1)
    return results, expected_links, expected_components


def test_finds_near_duplicate_pairs_and_cluster_larger_than_shard(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(1200, 32)))
    noisy_copies = base_vectors[:400] + rng.normal(size=(400, 32)) * rng.uniform(
        0.01, 0.045, (400, 1)
    )
    dense_cluster = base_vectors[500] + rng.normal(size=(700, 32)) * 0.015
    vectors = np.vstack([base_vectors, noisy_copies, dense_cluster, base_vectors[:20]])
    labels = np.r_[np.arange(1600) % 4 == 3, np.zeros(720)].astype(int)
    index = GraphIndex(shard_size=200)
    results, expected_links, expected_components = compare_with_all_pairs(
        spark, vectors, labels, index
    )
    actual_links = np.array([row.n_links for row in results])
    assert actual_links[:400].sum() >= 0.9 * expected_links[:400].sum() > 100
    assert (
        actual_links.sum() >= 0.99 * expected_links.sum()
        and results[0].audited_recall >= 0.95
    )
    assert (
        np.mean(
            [row.component_id == expected_components[row.vec_id] for row in results]
        )
        > 0.99
    )


def test_audit_widens_search_when_recall_is_low(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 5))
    low_recall_index = GraphIndex(
        shard_size=100, overlap=1, max_centres=8, min_recall=0.9
    )
    results, expected_links, _ = compare_with_all_pairs(
        spark, vectors, np.zeros(1500, int), low_recall_index
    )
    assert sum(row.n_links for row in results) >= 0.9 * expected_links.sum()
    with pytest.raises(RuntimeError, match="recall stays"):
        no_retry_index = GraphIndex(shard_size=100, overlap=1, attempts=1)
        compare_with_all_pairs(spark, vectors, np.zeros(1500, int), no_retry_index)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    unlinked_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unlinked_rows += [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
        (14, [1.0, 0.0], 2),
    ]
    unlinked_rows += [(15, [1.0, 0.0, 0.0], 1)]
    linked_rows = [(20, [1.0, 0.0], 1), (21, [1e300, 1e298], 1), (22, [1e-300, 0.0], 1)]
    linked_rows += [linked_rows[-1], (None, [1.0, -0.0], 1)]
    result_df = find_near_duplicates(
        with_conflicting_columns(
            frame(spark, unlinked_rows + linked_rows, EMBEDDING_SCHEMA)
        )
    )
    expected = [(n, 0, n, True) for n in range(16)] + [
        (n, 4, 20, n == 20) for n, *_ in linked_rows
    ]
    assert collect_sorted_rows(result_df.drop("audited_recall")) == sorted(
        expected, key=repr
    )


def test_pruning_keeps_edges_between_separated_clusters():
    rng = np.random.default_rng(2)
    points = normalize_vectors(
        np.repeat(np.eye(16)[:2], 100, axis=0) + rng.normal(size=(200, 16)) * 0.01
    )
    neighbours = robust_prune(points.astype(np.float32), degree=24, alpha=1.2)
    assert (neighbours[:100] >= 100).any()
    for node, row in enumerate(neighbours):
        assert len({node, *row[row >= 0]}) == (row >= 0).sum() + 1


def test_greedy_search_from_medoid_finds_nearest_neighbours():
    rng = np.random.default_rng(3)
    points = normalize_vectors(rng.normal(size=(1000, 64))).astype(np.float32)
    queries = normalize_vectors(points + rng.normal(size=points.shape) * 0.015).astype(
        np.float32
    )
    index = GraphIndex()
    adjacency = np.zeros((1000, 1001), bool)
    np.put_along_axis(
        adjacency, robust_prune(points, index.degree, index.alpha), True, axis=1
    )
    matches = ShardGraph(points, adjacency[:, :-1]).in_range(
        queries, 0.98, index.beam, are_points=False
    )
    assert (
        matches.diagonal().mean() > 0.95 and matches.sum() == matches.diagonal().sum()
    )
