import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    with_conflicting_columns,
)
from tierflow.llm import merkle

texts = st.lists(
    st.sampled_from(["a", "é😀", ". ", "\n", "\n\n", " ", "\r\n", "。"])
).map("".join)
TEXT = "One. Two.\nThree. Four.\n\nFive. Six.\nSeven."


def apply_edits(old: str, new: str, edits) -> str:
    for old_start, old_end, new_start, new_end in reversed(edits):
        old = old[:old_start] + new[new_start:new_end] + old[old_end:]
    return old


@given(texts, texts)
def test_applying_edits_reconstructs_new_text(old, new):
    root_hash, similarity, edits = merkle._compare_nodes(
        merkle._build_node(old), merkle._build_node(new)
    )
    assert apply_edits(old, new, edits) == new and 0 <= similarity <= 1
    assert (
        (root_hash == merkle._build_node(old).digest.hex())
        == (similarity == 1)
        == (old == new)
    )


@pytest.mark.parametrize(
    "new, expected",
    [
        (TEXT.replace("Four", "4"), [("Four.\n\n", "4.\n\n")]),
        (TEXT.replace("Five", "New.\n\nFive"), [("", "New.\n\n")]),
        (
            TEXT.replace("One. ", "").replace("Seven", "7"),
            [("One. ", ""), ("Seven.", "7.")],
        ),
    ],
)
def test_diff_reports_only_changed_subtrees(new, expected):
    _, _, edits = merkle._compare_nodes(
        merkle._build_node(TEXT), merkle._build_node(new)
    )
    assert [
        (TEXT[old_start:old_end], new[new_start:new_end])
        for old_start, old_end, new_start, new_end in edits
    ] == expected


def test_compare_trees_matches_compare_texts(spark):
    long_text = "The same line.\n" * 30_000
    pairs = [(a, b) for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS] + [
        (long_text * 2, long_text + "Other.\n" + long_text)
    ]
    result_df = with_conflicting_columns(
        frame(spark, pairs, "old string, new string")
    ).select(
        merkle.compare_texts("old", new="new"),
        merkle.compare_trees(merkle.build_tree("old"), merkle.build_tree("new")),
    )
    for (old, new), (text_diff, tree_diff) in zip(
        pairs, result_df.collect(), strict=True
    ):
        assert text_diff.new == tree_diff
        assert (text_diff.root == tree_diff.root) == ((old or "") == (new or ""))
    assert tree_diff.edits == [
        (len(long_text), len(long_text), len(long_text), len(long_text) + 7)
    ]


def test_snapshot_diff_reports_changed_added_and_removed_documents(spark):
    def build_snapshot(texts):
        return documents(spark, texts).select(
            "doc_id", merkle.build_tree("text").alias("tree")
        )

    old_df = build_snapshot(["gone", TEXT, TEXT])
    new_df = build_snapshot([None, TEXT, TEXT + " Eight.", "added"]).filter(
        "doc_id > 0"
    )
    edits_by_doc = {
        row.doc_id: row.edits
        for row in merkle.changed_documents(old_df, new_df).collect()
    }
    assert edits_by_doc == {0: [(0, 4, 0, 0)], 2: [(35, 41, 35, 48)], 3: [(0, 0, 0, 5)]}
    assert merkle.changed_documents(build_snapshot([]), build_snapshot([])).isEmpty()
