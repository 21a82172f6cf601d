import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    frame,
    generate_text,
    with_conflicting_columns,
)
from tierflow.llm import maxent


def generate_patterned_text(seed: int) -> str:
    """Generate text where ``a`` words determine the next word and ``c`` words the word two ahead."""
    rng = random.Random(seed)
    suffixes = [
        (rng.randrange(9), rng.randrange(9), rng.randrange(3000)) for _ in range(30)
    ]
    return " ".join(f"a{x} B{x} c{y} n{noise} d{y}" for x, y, noise in suffixes)


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b"\n"]


TRAINING_TEXTS = [
    generate_patterned_text(seed) for seed in range(1500)
] + EDGE_CASE_TEXTS
TOKEN_COUNTS = Counter(token for text in TRAINING_TEXTS for token in tokens(text))


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(documents(spark, TRAINING_TEXTS)).coalesce(2)
    return maxent.train(docs, maxent.TrainingConfig(hash_bits=15, broadcast_words=0))


def test_counts_and_base_scores_are_exact_for_broadcast_and_joined_words(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_patterned_text(-1),
        "unseen " + "x" * 100_000,
        generate_text(0, 500_000),
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    rows += [(3, "one", None), (None, None, None)]
    results = model.score(
        with_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA))
    ).collect()
    assert (model.tokens, model.distinct_tokens) == (
        TOKEN_COUNTS.total(),
        len(TOKEN_COUNTS),
    )
    assert len(model.frequent) < len(TOKEN_COUNTS) and len(results) == len(rows)
    smoothed_total = TOKEN_COUNTS.total() + 0.5 * (len(TOKEN_COUNTS) + 1)
    for row in results:
        counts = [TOKEN_COUNTS[token] for token in tokens(texts[row.doc_id or 0])]
        assert (row.n_tokens, row.n_known) == (len(counts), np.count_nonzero(counts))
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in counts)
        )
        assert -math.inf < row.score < 0


def test_bigram_and_skip_gram_features_improve_held_out_score(spark, model):
    held_out = generate_patterned_text(10**6)
    texts = [held_out, held_out.replace("B1", "B2"), held_out.replace("d1", "d2")]
    original, wrong_bigram, wrong_skip_gram = sorted(
        model.score(documents(spark, texts)).collect()
    )
    assert (original.score - original.base_score) / original.n_tokens > 0.7
    assert original.score - wrong_bigram.score > held_out.count("B1") > 0
    assert original.score - wrong_skip_gram.score > held_out.count("d1") > 0


def test_next_token_probabilities_sum_to_one(model):
    words = [word.decode() for word in TOKEN_COUNTS]
    encoded = maxent._tokenize(pa.array([f"c3 n5 {word}" for word in words]))
    target_positions = np.searchsorted(encoded.texts, np.arange(len(words))) + 2
    prob_per_count = 10 ** model.softmax.run(encoded, model.weights)[target_positions]
    in_vocab_prob = prob_per_count @ (np.array(list(TOKEN_COUNTS.values())) + 0.5)
    assert 0.995 < in_vocab_prob < 1


def test_scatter_add_accumulates_updates_for_duplicate_indices():
    rng = np.random.default_rng(0)
    weights = rng.random((64, maxent.WIDTH), np.float32)
    indices = rng.zipf(1.5, (3, 200)) % 64
    updates = rng.random((3, 200, maxent.WIDTH), np.float32)
    expected = weights.copy()
    np.add.at(expected, indices, updates)
    maxent._scatter_add(
        weights, indices, weights[indices], updates, np.empty(64, np.int16)
    )
    assert weights == pytest.approx(expected, rel=1e-5)


def test_reloaded_model_scores_match_with_all_words_broadcast(spark, model, tmp_path):
    model.save(str(tmp_path))
    loaded = maxent.LanguageModel.load(spark, str(tmp_path))
    docs = documents(spark, [generate_patterned_text(7)])
    assert len(loaded.frequent) == len(TOKEN_COUNTS)
    assert tuple(loaded.score(docs).first()) == pytest.approx(
        tuple(model.score(docs).first())
    )


def test_model_trained_on_empty_corpus_can_score(spark):
    empty_model = maxent.train(
        documents(spark, []), maxent.TrainingConfig(hash_bits=8, steps=1)
    )
    (row,) = empty_model.score(documents(spark, ["two words"])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score < 0
