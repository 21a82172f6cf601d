import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    frame,
    get_executed_plan,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tierflow.llm import simhash


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowercased)
    starts = range(max(1, len(words) - shingle_size + 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


@pytest.mark.parametrize("length", [1, 3, 5])
def test_chunking_does_not_change_fingerprint(monkeypatch, length):
    monkeypatch.setattr(simhash, "CHUNK_BYTES", 3)
    for text in [*EDGE_CASE_TEXTS[1:], generate_text(0, 100), "a" + " " * 30 + "b"]:
        assert simhash._simhash(text.encode(), length) == signed(
            reference_simhash(text, length)
        )


def test_components_match_brute_force_reference(spark):
    texts = [
        f"{generate_text(n % 4, 400)} {generate_text(n, n % 3)}" for n in range(60)
    ] + EDGE_CASE_TEXTS * 2
    fingerprints = [reference_simhash(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_by_id = reference_components(range(len(texts)), edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = [
        (n, signed(bits), component_by_id[n]) for n, bits in enumerate(fingerprints)
    ]
    assert (
        sorted(collect_sorted_rows(simhash.near_duplicates(documents(spark, texts))))
        == expected
    )


@pytest.mark.parametrize(
    "distance, crowded", [(0, 256), (1, 256), (4, 256), (2, 3), (3, 3)]
)
def test_pair_search_is_exact_even_in_oversized_buckets(spark, distance, crowded):
    rng = random.Random(distance)
    fingerprints = set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        bit_positions = [
            0,
            31,
            32,
            63,
            *rng.sample(range(1, 31), 5),
            *rng.sample(range(33, 63), 5),
        ]
        for _ in range(150):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(6)))
            )
    fingerprints_df = frame(
        spark, [(signed(bits),) for bits in fingerprints], "bits long"
    )
    actual = {
        frozenset(row)
        for row in simhash.find_close_pairs(
            fingerprints_df, distance, crowded
        ).collect()
    }
    expected_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    )
    assert actual == {frozenset(map(signed, pair)) for pair in expected_pairs}


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark, as_on_a_cluster):
    long_text = generate_text(0, 300_000, vocabulary=10**6)
    rows = [(n, "a hot text", None) for n in range(10, 200)] + [
        (10, "a hot text", None)
    ]
    rows += [
        (None, "a hot text", "a"),
        (2, long_text + " more", "a"),
        (3, long_text, "a"),
    ]
    rows += [(4, None, "a"), (5, "", "a"), (6, "alone", "a"), (6, "same id", "a")]
    rows += [(None, "no id", "a")] * 2
    docs_df = with_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert (
        get_executed_plan(deduped_df).partition("LocalTableScan")[0].count("Exchange")
        == 1
    )
    assert collect_sorted_rows(deduped_df.select("doc_id", "rank")) == [
        (n, "mine") for n in (10, 2, 4, 6, 6, None)
    ]


def test_duplicates_are_reduced_map_side_before_single_text_shuffle(
    spark, as_on_a_cluster
):
    docs_df = spark.range(3000, numPartitions=4).selectExpr(
        "if(id < 10, id, NULL) AS doc_id",
        "if(id < 10, sha(string(id)), 'repeated') AS text",
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    plan_nodes = re.findall(
        r"Exchange|WindowGroupLimit.*Partial|Range", get_executed_plan(deduped_df)
    )
    assert [node.split()[0] for node in plan_nodes[:3]] == [
        "Exchange",
        "WindowGroupLimit",
        "Range",
    ]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [None, *range(10)]
    )
