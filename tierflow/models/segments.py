"""Customer segmentation using k-means on the customer feature table.

MLlib's k-means samples initial centroids per partition, so its results depend on the file layout,
and it does not accept custom initial centroids. This implementation initializes centroids from a
fixed grid that summarizes all customers, and runs each Lloyd iteration as one aggregation.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    datediff,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tierflow.session import cached, create_small_df
from tierflow.sources.table import Table

log = logging.getLogger(__name__)

FEATURES = ("orders", "spend", "products", "idle_days")

_MAX_IDLE_DAYS = 365
# Grid cells are 0.5 standard deviations wide and cover +/-3, so there are at most 12**4 cells.
_CELL_WIDTH, _CELLS_PER_SIDE = 0.5, 6
_NUM_INIT_RUNS = 20
_MAX_ITERATIONS = 100
# Training converges when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.02
# Round aggregates to this many decimals to mask floating-point noise from summation order.
_DECIMALS = 9


@dataclass(frozen=True)
class SegmentModel:
    """Feature scaling parameters and segment centroids in standardized feature space."""

    as_of: date
    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest centroid, to rows of the feature table."""
        points = _standardize_features(
            customers.withColumns(_build_feature_columns(self.as_of)),
            self.means,
            self.deviations,
        )
        return points.select(
            *customers.columns,
            _find_nearest_centroid(self.centres)["segment"].alias("segment"),
        )

    def save(self, table: Table) -> None:
        """Overwrite the table with the model as a single row."""
        vector_type = "array<double>"
        schema = f"as_of date, means {vector_type}, deviations {vector_type}, centres array<{vector_type}>"
        table.overwrite(create_small_df(table.spark, [asdict(self)], schema))

    @classmethod
    def load(cls, table: Table) -> "SegmentModel":
        """Load the model last written by ``save``."""
        return cls(**table.read().first().asDict())


def fit_segments(
    customers: DataFrame, as_of: date, k: int = 5, seed: int = 0
) -> SegmentModel:
    """Fit ``k`` segments, or one per distinct feature vector if there are fewer."""
    with cached(
        customers.withColumns(_build_feature_columns(as_of)).select(*FEATURES)
    ) as unscaled:
        moments = unscaled.agg(
            _aggregate_features(avg), _aggregate_features(stddev_pop)
        ).first()
        means, stddevs = ([value or 0.0 for value in values] for values in moments)
        points = _standardize_features(unscaled, means, stddevs)
        centroids = _initialize_centroids(points, k, np.random.default_rng(seed))
        return SegmentModel(
            as_of, means, stddevs, sorted(_run_lloyd_iterations(points, centroids, k))
        )


def _build_feature_columns(as_of: date) -> dict[str, Column]:
    def log_transform(name: str) -> Column:
        return log1p(greatest(name, lit(0)))

    idle_days = least(datediff(lit(as_of), "last_order_date"), lit(_MAX_IDLE_DAYS))
    feature_cols = (
        log_transform("total_orders"),
        log_transform("total_spend"),
        log_transform("distinct_products"),
        greatest(idle_days, lit(0)).cast("double"),
    )
    return dict(zip(FEATURES, feature_cols))


def _standardize_features(
    df: DataFrame, means: Sequence[float], stddevs: Sequence[float]
) -> DataFrame:
    return df.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(FEATURES, means, stddevs)
        }
    )


def _aggregate_features(agg_func: Callable[[str], Column]) -> Column:
    return array(*(F.round(agg_func(name), _DECIMALS) for name in FEATURES))


def _find_nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct with the nearest centroid's squared ``distance`` and ``segment`` index."""
    candidates = []
    for index, centroid in enumerate(centroids):
        distance_sql = " + ".join(
            f"pow({name} - ({coord!r}D), 2)" for name, coord in zip(FEATURES, centroid)
        )
        candidates.append(
            expr(f"struct({distance_sql} AS distance, {index} AS segment)")
        )
    return array_min(array(*candidates))


def _initialize_centroids(
    points: DataFrame, k: int, rng: np.random.Generator
) -> list[list[float]]:
    """Pick the best centroids of several k-means runs on grid cells weighted by customer count."""

    def bucketize(name: str) -> Column:
        index = floor(col(name) / _CELL_WIDTH)
        return greatest(least(index, lit(_CELLS_PER_SIDE - 1)), lit(-_CELLS_PER_SIDE))

    grid = points.groupBy(*map(bucketize, FEATURES)).agg(
        _aggregate_features(avg).alias("mean"), count("*").alias("weight")
    )
    cells = sorted(grid.select("mean", "weight").collect())
    if len(cells) <= k:
        return [mean for mean, _ in cells] or [[0.0] * len(FEATURES)]
    means, weights = (np.array(values, dtype=float) for values in zip(*cells))
    _, centroids = min(
        _run_weighted_kmeans(means, weights, k, rng) for _ in range(_NUM_INIT_RUNS)
    )
    return centroids


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """Run weighted k-means once with k-means++ initialization (Arthur and Vassilvitskii, 2007)."""

    def compute_squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    centroids, sampling_weights = np.empty((0, points.shape[1])), weights
    for _ in range(k):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * compute_squared_distances(centroids).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        labels = compute_squared_distances(centroids).argmin(axis=1)
        prev_centroids = centroids.copy()
        for label in np.unique(labels):
            centroids[label] = np.average(
                points[labels == label], 0, weights[labels == label]
            )
        if np.array_equal(prev_centroids, centroids):
            break
    return (
        float(weights @ compute_squared_distances(centroids).min(axis=1)),
        centroids.tolist(),
    )


def _run_lloyd_iterations(
    points: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on all customers, seeding missing clusters from the farthest point."""
    for _ in range(_MAX_ITERATIONS):
        segments = (
            points.withColumn("nearest", _find_nearest_centroid(centroids))
            .groupBy("nearest.segment")
            .agg(
                _aggregate_features(avg).alias("mean"),
                F.max("nearest.distance").alias("reach"),
            )
            .collect()
        )
        if not segments:
            return centroids
        max_shift = max(
            np.linalg.norm(np.subtract(s.mean, centroids[s.segment])) for s in segments
        )
        can_split = max(s.reach for s in segments) > 10.0 ** (2 - 2 * _DECIMALS)
        if max_shift <= _CONVERGENCE_TOLERANCE and (
            len(segments) == k or not can_split
        ):
            return [centroids[s.segment] for s in segments]
        centroids = sorted(s.mean for s in segments)
        if len(centroids) < k and can_split:
            point = array(*FEATURES).alias("point")
            farthest = F.max(
                struct(_find_nearest_centroid(centroids)["distance"], point)
            )
            centroids.append(points.agg(farthest["point"]).first()[0])
    log.warning(
        "the segments still moved by %.2g after %d passes", max_shift, _MAX_ITERATIONS
    )
    return centroids
