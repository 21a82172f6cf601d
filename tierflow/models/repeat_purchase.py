"""Repeat purchase prediction using logistic regression on point-in-time customer features.

A fact row is *known* as of a date if both its order date and load date are earlier. Training
features are computed one horizon before the cutoff, so features and labels both come from known
rows and later data cannot leak into the scores.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from tierflow.session import cached, create_small_df

# An order within this many days of the cutoff counts as a repeat purchase.
HORIZON_DAYS = 28

_LOOKBACK_WINDOWS_DAYS = (28, 84)
_FEATURE_COUNT = 3 + len(_LOOKBACK_WINDOWS_DAYS)


def build_training_dataset(
    facts: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build ``features`` as of the cutoff and the ``ordered_again`` label per known customer.

    Rows are pre-aggregated by order, which deduplicates updated orders and distributes the rows
    of high-volume customers across all tasks.
    """
    age_days = datediff(lit(cutoff), "order_date")
    orders = (
        facts.filter(col("customer_id").isNotNull())
        .filter(col("order_date") < cutoff + timedelta(days=horizon_days))
        .groupBy("customer_id", "order_id")
        .agg(
            F.min(when(_is_known_before(cutoff), age_days)).alias("age"),
            bool_or(age_days <= 0).alias("later"),
        )
    )
    known_orders = count_if(col("age").isNotNull() & col("order_id").isNotNull())
    recent_counts = (count_if(col("age") <= days) for days in _LOOKBACK_WINDOWS_DAYS)
    features = map(log1p, (known_orders, F.min("age"), F.max("age"), *recent_counts))
    return (
        orders.groupBy("customer_id")
        .agg(
            count("age").alias("known"),
            known_orders.alias("known_orders"),
            array(*features).alias("features"),
            bool_or("later").alias("ordered_again"),
        )
        .filter("known > 0")
        .drop("known")
    )


def train(
    facts: DataFrame, cutoff: date, model_path: str, horizon_days: int = HORIZON_DAYS
) -> None:
    """Fit the model on the facts known at the cutoff and save it to a new directory."""
    known_facts = facts.filter(_is_known_before(cutoff))
    dataset = build_training_dataset(
        known_facts, cutoff - timedelta(days=horizon_days), horizon_days
    )
    # Laplace smoothing: one all-zero example per class keeps the fit well-defined for any input.
    prior = create_small_df(
        facts.sparkSession,
        (
            {"features": [0.0] * _FEATURE_COUNT, "ordered_again": label}
            for label in (False, True)
        ),
        "features array<double>, ordered_again boolean",
    )
    examples = dataset.select(*prior.columns).union(prior.coalesce(1))
    with cached(examples):
        labelled = examples.select(
            array_to_vector("features").alias("features"),
            col("ordered_again").cast("double").alias("label"),
        )
        LogisticRegression(regParam=0.02, tol=1e-4).fit(labelled).save(model_path)


def score(dataset: DataFrame, model_path: str) -> DataFrame:
    """Replace the ``features`` from ``build_training_dataset`` with the saved model's ``score``."""
    model = LogisticRegressionModel.load(model_path)
    predictions = model.transform(
        dataset.withColumn("features", array_to_vector("features"))
    )
    probability = vector_to_array("probability")[1]
    return predictions.select(
        "customer_id", "known_orders", probability.alias("score"), "ordered_again"
    )


def compute_area_under_roc(predictions: DataFrame) -> float:
    """Compute the ROC AUC of the scores against the ``ordered_again`` label."""
    labelled = predictions.select(
        "score", col("ordered_again").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labelled
    )


def _is_known_before(cutoff: date) -> Column:
    return (col("order_date") < cutoff) & (col("_date") < cutoff)
