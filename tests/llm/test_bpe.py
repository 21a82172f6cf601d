import os
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    frame,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tierflow.llm import bpe
from tierflow.llm.pretokenize import PreTokenizer

PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRE_TOKENIZER = PreTokenizer()


def load(name: str) -> tuple[bpe.Vocabulary, tiktoken.Encoding]:
    vocabulary = bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], name))
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    reference = tiktoken.Encoding(
        name, pat_str=PRE_TOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return vocabulary, reference


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.text("' stmdrevlS1²é😀!\n\t\xa0\x1c\u0301", max_size=12)))
def test_pre_tokenizer_matches_reference_regex(texts):
    expected = [
        [piece.encode() for piece in regex.findall(PRE_TOKENIZER_PATTERN, text)]
        for text in texts
    ]
    sliced = pa.array(["it'", *texts, "s"], pa.string())[1:-1]
    assert PRE_TOKENIZER.split(sliced).to_pylist() == expected


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_with_empty_and_full_cache(name, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 500)
    vocabulary, reference = load(name)
    rng = random.Random(0)
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x110000, 37),
    ]
    texts = ["".join(f"a{chr(cp)}'s{chr(cp)} {chr(cp)}1" for cp in code_points), ""]
    for alphabet in ("a", "ab", "etaon", " ", "=-", "日本", "'' \nsrevl!"):
        texts += [
            "".join(rng.choices(alphabet, k=length)) for length in (*range(1, 70), 3000)
        ]
    encoder = bpe.Encoder(vocabulary, PRE_TOKENIZER)
    for _ in range(2):
        token_ids, _ = encoder.encode(pa.array(texts))
        assert token_ids.to_pylist() == reference.encode_ordinary_batch(texts)


def test_edge_case_texts_round_trip_with_correct_offsets(spark):
    vocabulary, reference = load("byte_bpe_50k.tiktoken")
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(0, 600_000),
        "z" * 50_000,
        "one",
    ]
    docs = with_conflicting_columns(
        frame(spark, [(None, text, None) for text in texts], DOCUMENT_SCHEMA)
    )
    encoded_df = bpe.encode(docs, vocabulary, keep=docs.columns, round_trip=True)
    assert "Exchange" not in get_executed_plan(encoded_df)
    rows = encoded_df.withColumn("again", bpe.decode("token_ids", vocabulary)).collect()
    for text, row in zip(texts, rows, strict=True):
        text_bytes = (text or "").encode()
        assert row.text == text and row.token_ids == reference.encode_ordinary(
            text or ""
        )
        assert row.decoded == row.again == text_bytes
        token_bytes = [
            text_bytes[start:end]
            for start, end in zip(row.offsets, [*row.offsets[1:], None])
        ]
        assert token_bytes == reference.decode_tokens_bytes(row.token_ids)


def test_decodes_span_by_offsets_and_returns_null_for_invalid_ids(spark):
    vocabulary, _ = load("byte_bpe_50k.tiktoken")
    encoded_df = bpe.encode(
        frame(spark, [(1, "The quick brown fox", None)], DOCUMENT_SCHEMA), vocabulary
    )
    span_ids = bpe.tokens_between(col("token_ids"), col("offsets"), lit(5), lit(15))
    assert (
        encoded_df.select(bpe.decode(span_ids, vocabulary)).first()[0]
        == b" quick brown"
    )
    ids_df = frame(
        spark, zip([None, [64, None], [-1], [10**6], [], [64]]), "ids array<int>"
    )
    decoded = ids_df.coalesce(1).select(bpe.decode("ids", vocabulary)).collect()
    assert [row[0] for row in decoded] == [None, None, None, None, b"", b"a"]
