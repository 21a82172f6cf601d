"""Tests for customer model quality, determinism and data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import connect
from tests.samples import frame, collect_rows, run_concurrently
from tierflow.models import repeat_purchase
from tierflow.models.segments import SegmentModel, fit_segments
from tierflow.queries.dataset import read_table
from tierflow.queries.gold import customer_features
from tierflow.queries.serving import customer_segments, repeat_purchase_scores
from tierflow.queries.serving_sql import CUSTOMER_PROFILES, KNOWN_CUSTOMERS
from tierflow.sources.table import Table

AS_OF = date(2024, 3, 1)
CUT_OFF = date(2024, 2, 1)
FEATURE_SCHEMA = "total_orders bigint, total_spend double, distinct_products bigint, last_order_date date"


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def converged_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 5, replace=False
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = None
    while not np.array_equal(labels, distances.argmin(axis=1)):
        labels = distances.argmin(axis=1)
        distances = squared_distances(points, labels)
    return distances.min(axis=1).sum()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_fit_segments_logs_non_convergence(spark, monkeypatch, caplog):
    monkeypatch.setattr("tierflow.models.segments._MAX_ITERATIONS", 1)
    customers = [
        (n % 37, n**1.5, n % 11, AS_OF - timedelta(n % 90)) for n in range(500)
    ]
    fit_segments(frame(spark, FEATURE_SCHEMA, customers), AS_OF)
    assert "still moved" in caplog.text


def test_roc_auc_is_exact_for_many_distinct_scores(spark):
    rng = np.random.default_rng(0)
    scores = pd.Series(rng.random(20_000))
    labels = scores > rng.random(20_000)
    scored_df = frame(spark, "score double, ordered_again boolean", zip(scores, labels))
    expected = area_under_roc(scores, labels)
    assert repeat_purchase.compute_area_under_roc(scored_df) == pytest.approx(
        expected, abs=1e-12
    )


def test_segment_cost_is_close_to_best_of_ten_kmeans_runs(spark, sample_dir):
    profiles = connect(sample_dir).sql(CUSTOMER_PROFILES).df().set_index("customer_id")
    assignments = dict(
        collect_rows(customer_segments(spark, sample_dir), "customer_id", "segment")
    )
    assert (set(assignments), set(assignments.values())) == (
        set(profiles.index),
        set(range(5)),
    )

    points = ((profiles - profiles.mean()) / profiles.std(ddof=0)).to_numpy()
    labels = profiles.index.map(assignments).to_numpy()
    distances = squared_distances(points, labels)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    cost = distances[np.arange(len(labels)), labels].sum()
    assert cost <= 1.05 * min(converged_cost(points, seed) for seed in range(10))


def test_segments_are_independent_of_partitioning(spark, sample_dir):
    features_df = customer_features(spark, sample_dir)
    model_a, model_b = run_concurrently(
        lambda n: fit_segments(features_df.repartition(n), AS_OF), [1, 7]
    )
    assert model_a == model_b


def test_reloaded_model_assigns_one_segment_per_profile_up_to_k(spark, tmp_path):
    profiles = [
        (0, None, 0, None),
        (1, -5.0, 1, date(2099, 1, 1)),
        (900, 1e9, 50, AS_OF),
    ]
    profiles += [(2, 10.0 + cents / 100, 1, AS_OF) for cents in range(3)]

    def count_segments(num_profiles: int) -> int:
        training_df = frame(spark, FEATURE_SCHEMA, profiles[:num_profiles] * 3)
        model_table = Table(spark, str(tmp_path / str(num_profiles)))
        fit_segments(training_df, AS_OF).save(model_table)
        inference_df = frame(spark, FEATURE_SCHEMA, profiles[:num_profiles])
        return len(
            set(
                collect_rows(
                    SegmentModel.load(model_table).assign(inference_df), "segment"
                )
            )
        )

    assert run_concurrently(count_segments, [0, 1, 3, 5, 6]) == [0, 1, 3, 5, 5]


@pytest.fixture(scope="module")
def scored(spark, sample_dir, awkward_dir, empty_dir) -> list[pd.DataFrame]:
    """Return customer scores joined to the SQL ground truth for each dataset."""

    def join_ground_truth(data_dir: str) -> pd.DataFrame:
        scores = repeat_purchase_scores(spark, data_dir).toArrow().to_pandas()
        ground_truth = connect(data_dir).sql(KNOWN_CUSTOMERS).df()
        return scores.merge(
            ground_truth, "outer", "customer_id", suffixes=("", "_true"), validate="1:1"
        )

    return run_concurrently(join_ground_truth, [sample_dir, awkward_dir, empty_dir])


def test_every_known_customer_has_valid_probability_and_correct_label(scored):
    for customers in scored:
        assert customers.score.between(0, 1).all()
        assert (customers.known_orders == customers.known_orders_true).all()
        assert (customers.ordered_again == customers.ordered_again_true).all()


def test_holdout_auc_is_comparable_to_baselines(scored):
    customers = scored[0]
    labels = scored[0].ordered_again
    baseline_aucs = (
        area_under_roc(customers[name], labels)
        for name in ("known_orders", "last_order")
    )
    assert area_under_roc(customers.score, labels) >= max(baseline_aucs) - 0.03
    assert customers.score.mean() == pytest.approx(labels.mean(), abs=0.15)


def test_rows_after_cutoff_do_not_leak_into_scores(spark, sample_dir, tmp_path, scored):
    facts_df = read_table(spark, sample_dir, "stored_orders")
    history_df = facts_df.where(
        (col("order_date") < CUT_OFF) & (col("_date") < CUT_OFF)
    )
    late_arrival_cols = {
        "order_date": lit(CUT_OFF - timedelta(days=3)),
        "_date": lit(CUT_OFF),
    }
    modified_df = history_df.unionByName(facts_df.withColumns(late_arrival_cols))

    model_path = str(tmp_path / "model")
    repeat_purchase.train(modified_df, CUT_OFF, model_path)
    scores_df = repeat_purchase.score(
        repeat_purchase.build_training_dataset(modified_df, CUT_OFF), model_path
    )
    expected = dict(zip(scored[0].customer_id, scored[0].score))
    assert dict(collect_rows(scores_df, "customer_id", "score")) == pytest.approx(
        expected, abs=1e-9
    )
