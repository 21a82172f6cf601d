"""Tests for URL filtering. All sites are fictional."""

import math
from collections import Counter
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import frame, with_conflicting_columns
from tierflow.llm import url_filter
from tierflow.llm.queries import URL_RULES

WORD_COUNTS = {
    "free": 50,
    "casino": 20,
    "bonus": 20,
    "city": 40,
    "library": 10,
    "news": 60,
    "a": 500,
}


@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", max_size=3), st.integers(1, 99)),
)
def test_viterbi_finds_most_likely_segmentation(name, counts):
    total = sum(counts.values())

    def likelihood(words):
        return math.prod(
            counts.get(word, 0.1 ** len(word)) / (total + 2) for word in words
        )

    split_masks = product([False, True], repeat=len(name) - 1)
    boundaries = (
        [0, *(i + 1 for i, is_split in enumerate(mask) if is_split), len(name)]
        for mask in split_masks
    )
    max_likelihood = max(
        likelihood([name[a:b] for a, b in pairwise(offsets)]) for offsets in boundaries
    )
    words = url_filter.segment_words(name, counts, total)
    assert "".join(words) == name and math.isclose(likelihood(words), max_likelihood)


def test_classifies_unseen_urls_using_tokens_from_labelled_urls(spark, as_on_a_cluster):
    examples = [
        ("http://freecasino.test/bonus/12", True, "free casino test /bonus /0"),
        ("http://casinobonus.test/", True, "casino bonus test"),
        ("http://citylibrary.test/news/7", False, "city library test /news /0"),
        ("http://freenews.test/", False, "free news test"),
        ("http://citynews.test/", False, "city news test"),
        (
            "http://BonusFreeCasino.test/%62onus?news",
            None,
            "bonus free casino test /bonus",
        ),
        ("http://librarynewsxyz.test/casino", None, "library news xyz test /casino"),
    ]
    rows = [(n, url, blocked) for n, (url, blocked, _) in enumerate(examples)]
    pages_df = frame(spark, rows, "page_id long, url string, spam boolean")
    word_counts_df = frame(spark, WORD_COUNTS.items(), "word string, count long")
    actual = sorted(
        url_filter.classify_urls(
            pages_df, [], word_counts_df, blocked_col="spam"
        ).collect()
    )

    counts_by_label = {
        label: Counter(
            " ".join(
                words for _, blocked, words in examples if blocked is label
            ).split()
        )
        for label in (True, False)
    }
    vocabulary = counts_by_label[True] | counts_by_label[False]
    for row, (_, _, words) in zip(actual, examples, strict=True):
        tokens = [word for word in words.split() if word in vocabulary]
        block_weight, allow_weight = (
            prior
            * math.prod(
                (counts[token] + 1) / (counts.total() + len(vocabulary))
                for token in tokens
            )
            for prior, counts in [
                (2, counts_by_label[True]),
                (3, counts_by_label[False]),
            ]
        )
        assert row.block_score == pytest.approx(
            block_weight / (block_weight + allow_weight)
        )
    assert [row.verdict for row in actual[-2:]] == ["block", "allow"]


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark):
    cases = [
        (
            "https://A.Example.NET/en/x?q=/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("x://org/fr/a://b\nc", "org", "/fr/a://b\nc", "org/fr/", "allow"),
        ("https://example.net?x=/", "example.net", "", None, None),
        ("https://É.net:80/%zz", "É.net:80", "/%zz", None, None),
        ("http://a/" + "x" * 100_000, "a", "/" + "x" * 100_000, None, None),
        ("example.net/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    rows = [(n, case[0], None) for n, case in enumerate(cases)] * 2 + [
        (None, None, "<b>A a</b>")
    ]
    pages_df = with_conflicting_columns(
        frame(spark, rows, "page_id long, url string, html string")
    )
    word_counts_df = url_filter.count_words(pages_df)
    assert word_counts_df.collect() == [("a", 2)]
    actual = url_filter.classify_urls(pages_df, URL_RULES, word_counts_df).collect()
    assert Counter(row.page_id for row in actual) == Counter(row[0] for row in rows)
    for row in actual:
        _, *expected_fields, verdict = cases[-1 if row.page_id is None else row.page_id]
        assert [row.host, row.path, row.rule] == expected_fields
        assert row.verdict == (
            verdict or ("block" if row.block_score > 0.5 else "allow")
        )
