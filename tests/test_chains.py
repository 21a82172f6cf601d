"""Tests for chain traversal against a sequential reference implementation."""

import random

import pytest

from tests.samples import frame, sort_rows, collect_rows
from tierflow.operators.chains import follow_chains


def traverse_chain(links: dict[str, str | None], node: str) -> tuple:
    visited = []
    while node in links and node not in visited:
        visited.append(node)
        node = links[node]
    return len(visited), visited[-1], node in visited


@pytest.mark.parametrize("walk_limit", [0, 5, 100])
def test_all_traversal_strategies_match_reference(spark, monkeypatch, walk_limit):
    monkeypatch.setattr("tierflow.operators.chains.WALK_LIMIT", walk_limit)
    rng = random.Random(3)
    chains = []
    for size in (1, 2, 3, 4, 5, 8, 9, 17):
        linear_chain = {f"n{i}": f"n{i + 1}" for i in range(size)}
        tail = f"n{size - 1}"
        chains += [
            linear_chain | {tail: target}
            for target in (None, "lost", "n0", tail, f"n{size // 2}")
        ]
        chains.append(
            {node: rng.choice([*linear_chain, None]) for node in linear_chain}
        )
    nodes = [
        (chain_id, *link)
        for chain_id, links in enumerate(chains)
        for link in links.items()
    ]
    start_nodes = [
        (0, "absent"),
        (1, None),
        *((chain_id, "n0") for chain_id in range(2, len(chains))),
    ]

    chain_ends_df = follow_chains(
        frame(spark, "chain int, node string, link string", nodes),
        frame(spark, "chain int, node string", start_nodes),
    )
    expected = sort_rows(
        (chain_id, *traverse_chain(chains[chain_id], start))
        for chain_id, start in start_nodes[2:]
    )
    assert collect_rows(chain_ends_df, "chain", "reached", "node", "loops") == expected
