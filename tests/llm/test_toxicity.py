"""Tests for the toxicity classifier. All insults and group names are made-up words."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    frame,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tierflow.llm import toxicity
from tierflow.llm.batches import hash_strings

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(n, 40) + (" you Grobnak!" if n % 4 == 0 else "")
        for n in range(300)
    ]
    docs_df = with_conflicting_columns(documents(spark, texts + EDGE_CASE_TEXTS))
    labels = [(n, int(n % 4 == 0 and n < 300)) for n in range(304)]
    labels += [(0, 1), (305, None), (None, 1), (999, 1)]
    config = toxicity.TrainingConfig(max_per_class=100, steps=300)
    return toxicity.fit(
        docs_df.union(docs_df), frame(spark, labels, LABEL_SCHEMA), config
    )


def test_learns_pairwise_interactions_when_no_single_word_is_predictive(spark):
    rng = random.Random(0)
    word_indices = [(rng.randrange(2), rng.randrange(2)) for _ in range(1000)]
    texts = [
        f"{['filthy', 'greasy'][a]} {generate_text(n, 20)} {['zorbians', 'quuxites'][b]}"
        for n, (a, b) in enumerate(word_indices)
    ]
    is_toxic = np.array([a == b for a, b in word_indices])
    labels_df = frame(spark, [(n, int(is_toxic[n])) for n in range(800)], LABEL_SCHEMA)

    def compute_held_out_accuracy(rank: int) -> float:
        fitted_model = toxicity.fit(
            documents(spark, texts), labels_df, toxicity.TrainingConfig(rank=rank)
        )
        return np.mean(
            (fitted_model.predict(pa.array(texts[800:])) >= 0.5) == is_toxic[800:]
        )

    assert compute_held_out_accuracy(rank=8) > 0.97
    assert compute_held_out_accuracy(rank=0) < 0.65


def test_flags_repeated_stem_in_unseen_words_but_not_single_occurrence(spark):
    def make_text(doc_id: int) -> str:
        occurrences = 3 if doc_id % 4 == 0 else 1
        return " ".join(
            [
                generate_text(doc_id, 60),
                *(f"vrask{doc_id}x{n}" for n in range(occurrences)),
            ]
        )

    labels_df = frame(spark, [(n, int(n % 4 == 0)) for n in range(200)], LABEL_SCHEMA)
    fitted_model = toxicity.fit(documents(spark, map(make_text, range(200))), labels_df)
    held_out_ids = range(200, 300)
    scores = fitted_model.predict(pa.array(map(make_text, held_out_ids)))
    assert (scores >= 0.5).tolist() == [n % 4 == 0 for n in held_out_ids]


def test_logit_sums_term_weights_and_pairwise_interactions():
    terms = np.sort(hash_strings(pa.array(["a", "b", "c"])).view(np.int64))
    weights = np.array([0.1, -0.4, 0.2])
    factors = np.random.default_rng(0).normal(size=(3, 4))
    logit = -1 + weights.sum() + sum(a @ b for a, b in combinations(factors, 2))
    scores = toxicity.ToxicityModel(terms, -1, weights, factors).predict(
        pa.array(["C, a b-A z"])
    )
    assert scores == pytest.approx([1 / (1 + np.exp(-logit))])


def test_scores_long_texts_without_truncation_and_keeps_edge_case_rows(spark, model):
    long_text = generate_text(1, 500_000, vocabulary=50_000)
    rows = [
        (1, long_text, "a"),
        (2, long_text + " grobnak", "a"),
        (None, "fine", None),
        (None, "fine", None),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, rows + [(3, t, "a") for t in EDGE_CASE_TEXTS], DOCUMENT_SCHEMA)
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in get_executed_plan(filtered_df)
    )
    assert [row.doc_id for row in filtered_df.select("doc_id").collect()] == [
        1,
        None,
        None,
    ] + [3] * 8


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded_model = toxicity.ToxicityModel.load(spark, f"{tmp_path}/model")
    texts = pa.array(["", "grobnak", generate_text(0, 40)])
    assert loaded_model.predict(texts).tolist() == model.predict(texts).tolist()


@pytest.mark.parametrize(
    "labels, toxic", [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, toxic):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    score_col = toxicity.fit(docs_df, frame(spark, labels, LABEL_SCHEMA)).score("text")
    (constant_score,) = {row[0] for row in docs_df.select(score_col).collect()}
    assert (constant_score >= 0.5) == toxic
