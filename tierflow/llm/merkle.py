"""Merkle tree document fingerprints: compare roots to detect changes and subtrees to locate edits.

A document is split into sections at blank lines, and a section into paragraphs at line breaks.
The leaves are sentences, so edits can also be located within a long paragraph. Every segment keeps
its trailing whitespace, so concatenating the leaves reproduces the text exactly.
"""

import re
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from tierflow.llm.batches import iter_block_slices, whole_text

# Delimiters that split a document (level 0), a section (1) and a paragraph (2) into children.
_BOUNDARY_PATTERNS = (
    re.compile(r"\n\s*\n"),
    re.compile(r"\n(?:\s*\n)?"),
    re.compile(r"[.!?。！？](?:\s+|(?<=[。！？]))"),
)
_SPAN_FIELDS = ("start", "end", "new_start", "new_end")
_EDITS_TYPE = pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int32())))
_COMPARISON_TYPE = pa.struct(
    {"root": pa.string(), "likeness": pa.float64(), "edits": _EDITS_TYPE}
)
_NODE_FIELDS = {
    "level": pa.int8(),
    "start": pa.int32(),
    "end": pa.int32(),
    "digest": pa.binary(),
}
_TREE_TYPE = pa.struct(
    {"root": pa.string(), "nodes": pa.list_(pa.struct(_NODE_FIELDS))}
)


class Node(NamedTuple):
    """A tree node covering code points ``[start, end)``, with the SHA-256 digest of its subtree."""

    level: int
    start: int
    end: int
    digest: bytes
    children: Sequence["Node"]


def build_tree(text: Column | str) -> Column:
    """Build a Merkle tree that can be stored instead of the text.

    Returns a struct of the hex ``root`` digest and the ``nodes`` in preorder. Null is treated as
    the empty text, whose tree is a root without children.
    """

    def serialize_tree(text: pa.Scalar) -> tuple:
        root = _build_node(text.as_py())
        return root.digest.hex(), list(_flatten_tree(root))

    @arrow_udf(from_arrow_type(_TREE_TYPE))
    def merkle_tree(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(map(serialize_tree, texts[block]), _TREE_TYPE)
                for block in iter_block_slices(texts)
            ]
        )

    return merkle_tree(whole_text(text))


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two trees and return the new ``root``, the ``likeness`` score and the ``edits``.

    An edit replaces the old code points ``[start, end)`` with the new ones
    ``[new_start, new_end)``. ``likeness`` is the fraction of both texts that is unchanged; it is 1
    only for identical texts. A null tree is treated as the tree of the empty text.
    """

    @arrow_udf(from_arrow_type(_COMPARISON_TYPE))
    def diff_trees(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        pairs = zip(
            map(_deserialize_tree, old_trees), map(_deserialize_tree, new_trees)
        )
        return pa.array([_compare_nodes(*pair) for pair in pairs], _COMPARISON_TYPE)

    return diff_trees(old, new)


def compare_texts(text: Column | str, **versions: Column | str) -> Column:
    """Return the text's ``root`` and one ``compare_trees`` result per named version.

    The trees are built within the task and never serialized.
    """
    result_type = pa.struct(
        {"root": pa.string(), **dict.fromkeys(versions, _COMPARISON_TYPE)}
    )

    @arrow_udf(from_arrow_type(result_type))
    def diff_texts(*columns: pa.Array) -> pa.Array:
        rows, tree_cache = [], {}
        for row in zip(*columns):
            base_text, *version_texts = texts = [text.as_py() for text in row]
            # Reuse trees: in a sorted history, one row's version is the next row's text.
            tree_cache = {
                text: tree_cache.get(text) or _build_node(text) for text in set(texts)
            }
            diffs = (
                _compare_nodes(tree_cache[base_text], tree_cache[version])
                for version in version_texts
            )
            rows.append((tree_cache[base_text].digest.hex(), *diffs))
        return pa.array(rows, result_type)

    return diff_texts(*map(whole_text, (text, *versions.values())))


def changed_documents(
    old_df: DataFrame, new_df: DataFrame, id_col: str = "doc_id", tree_col: str = "tree"
) -> DataFrame:
    """Return the id, ``root``, ``likeness`` and ``edits`` of documents changed between snapshots.

    Each snapshot must have one tree per id. Documents that appear in only one snapshot or have a
    null id are compared with the empty text. Trees with equal roots are never deserialized.
    """
    old_trees = old_df.select(col(id_col).alias("id"), col(tree_col).alias("old"))
    new_trees = new_df.select(col(id_col).alias("id"), col(tree_col).alias("new"))
    changed_df = old_trees.join(new_trees, "id", "full").where(
        "NOT old.root <=> new.root"
    )
    diff_df = changed_df.select("id", compare_trees("old", "new").alias("found"))
    return diff_df.select(col("id").alias(id_col), "found.*")


def _build_node(text: str, level: int = 0, start: int = 0) -> Node:
    """Build a subtree, prefixing each hash input with its level so leaves can't forge inner nodes."""
    if level == len(_BOUNDARY_PATTERNS):
        children, content = (), text.encode()
    else:
        boundaries = [
            0,
            *(match.end() for match in _BOUNDARY_PATTERNS[level].finditer(text)),
            len(text),
        ]
        children = [
            _build_node(text[a:b], level + 1, start + a)
            for a, b in pairwise(boundaries)
            if a < b
        ]
        content = b"".join([child.digest for child in children])
    digest = sha256(level.to_bytes() + content).digest()
    return Node(level, start, start + len(text), digest, children)


def _flatten_tree(node: Node) -> Iterator[tuple]:
    yield node[:-1]
    for child in node.children:
        yield from _flatten_tree(child)


def _deserialize_tree(stored: pa.StructScalar) -> Node:
    if not stored.is_valid:
        return _build_node("")
    path: list[Node] = []
    for fields in stored["nodes"].as_py():
        node = Node(**fields, children=[])
        path[node.level :] = [node]
        if node.level:
            path[-2].children.append(node)
    return path[0]


def _compare_nodes(old: Node, new: Node) -> tuple[str, float, list[tuple]]:
    edits = list(_iter_edits([old], [new], 0, 0))
    changed_length = sum(
        end - start + new_end - new_start for start, end, new_start, new_end in edits
    )
    return new.digest.hex(), 1 - changed_length / max(old.end + new.end, 1), edits


def _iter_edits(
    old: Sequence[Node], new: Sequence[Node], old_offset: int, new_offset: int
) -> Iterator[tuple]:
    """Yield edit spans, skipping matching subtrees and recursing into the nodes between them."""
    old_cursor = new_cursor = 0
    for old_index, new_index in [*_find_matching_nodes(old, new), (len(old), len(new))]:
        removed, added = old[old_cursor:old_index], new[new_cursor:new_index]
        if removed and added and removed[0].level < len(_BOUNDARY_PATTERNS):
            child_lists = (
                [child for node in nodes for child in node.children]
                for nodes in (removed, added)
            )
            yield from _iter_edits(*child_lists, old_offset, new_offset)
        elif removed or added:
            yield old_offset, removed[-1].end if removed else old_offset, new_offset, (
                added[-1].end if added else new_offset
            )
        if old_index < len(old):
            old_offset = old[old_index].end
            new_offset = new[new_index].end
        old_cursor = old_index + 1
        new_cursor = new_index + 1


def _find_matching_nodes(
    old: Sequence[Node], new: Sequence[Node]
) -> list[tuple[int, int]]:
    """Return (old, new) index pairs of equal nodes, increasing on both sides.

    Matches the common prefix and suffix, plus a longest increasing subsequence between them.
    """
    min_len, prefix_len, suffix_len = min(len(old), len(new)), 0, 0
    while prefix_len < min_len and old[prefix_len].digest == new[prefix_len].digest:
        prefix_len += 1
    while (
        prefix_len + suffix_len < min_len
        and old[~suffix_len].digest == new[~suffix_len].digest
    ):
        suffix_len += 1
    indices_by_digest = defaultdict(deque)
    for index in range(prefix_len, len(new) - suffix_len):
        indices_by_digest[new[index].digest].append(index)
    # Patience sorting: chains[n] is the chain of n + 1 pairs that ends earliest, as a linked list.
    tails: list[int] = []
    chains: list[tuple] = []
    for index in range(prefix_len, len(old) - suffix_len):
        if candidates := indices_by_digest.get(old[index].digest):
            new_index = candidates.popleft()
            length = bisect_left(tails, new_index)
            tails[length : length + 1] = [new_index]
            chains[length : length + 1] = [
                ((index, new_index), chains[length - 1] if length else None)
            ]
    middle_pairs = deque()
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        middle_pairs.appendleft(pair)
    suffix_pairs = [
        (len(old) - offset, len(new) - offset) for offset in range(suffix_len, 0, -1)
    ]
    return [*zip(range(prefix_len), range(prefix_len)), *middle_pairs, *suffix_pairs]
