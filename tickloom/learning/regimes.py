"""Cluster trading days into market regimes using k-means on daily trend and swing.

Daily moves are heavy-tailed, so k-means needs many restarts to approach the optimum. The restarts
run on a histogram whose size grows at most with the square root of the number of days. The
candidate with the lowest cost on the full dataset is then refined there with Lloyd's algorithm.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    count,
    count_if,
    hypot,
    lit,
    log,
    max_by,
    min_by,
    rint,
    stddev_pop,
    var_pop,
)

from tickloom.functions.times import to_calendar_day
from tickloom.sources.schemas import MARKET_KEYS

FEATURES = ("trend", "swing")

# Histogram bins per unit of asinh(z-score). A z-score over n days is bounded by sqrt(n), so a
# trillion days fill at most 175 bins per axis.
_CELLS_PER_UNIT = 6

# Split each bin into 16 while the within-bin variance exceeds this fraction of the k-means cost.
_MAX_HIDDEN_VARIANCE_RATIO = 0.05

# Variance up to this value is rounding error, which finer bins cannot reduce.
_VARIANCE_EPSILON = 1e-24

_NUM_RESTARTS = 32

# Stop Lloyd's algorithm once at most this fraction of days would change cluster.
_CONVERGENCE_TOLERANCE = 0.005


@dataclass(frozen=True)
class RegimeModel:
    """Scaling parameters for ``FEATURES`` and one scaled centroid per regime, ordered by swing."""

    means: np.ndarray
    deviations: np.ndarray
    centres: np.ndarray

    def scaled(self) -> list[Column]:
        """Return the features as z-scores. Constant features map to zero."""
        feature_stats = zip(FEATURES, self.means.tolist(), self.deviations.tolist())
        return [
            (col(name) - mean) / stddev if stddev > 0 else lit(0.0)
            for name, mean, stddev in feature_stats
        ]

    def regime(self) -> Column:
        """Return the index of the nearest centroid for each day."""
        trend, swing = self.scaled()
        distances = [hypot(trend - x, swing - y) for x, y in self.centres.tolist()]
        distance_array = array(*distances).cast("array<double>")
        return (array_position(distance_array, array_min(distance_array)) - 1).cast(
            "int"
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per regime and feature with its centroid value and scaling parameters."""
        rows = [
            (regime, *values)
            for regime, centroid in enumerate(self.centres.tolist())
            for values in zip(
                FEATURES, centroid, self.means.tolist(), self.deviations.tolist()
            )
        ]
        schema = (
            "regime int, feature string, centre double, mean double, deviation double"
        )
        return spark.createDataFrame(rows, schema).repartition(1)


def compute_daily_features(candles: DataFrame, min_candles: int = 5) -> DataFrame:
    """Compute ``trend`` and ``swing`` per market and day.

    ``trend`` is log(last close / first close) and ``swing`` is log(max close / min close).
    """
    return (
        candles.groupBy(*MARKET_KEYS, to_calendar_day("start").alias("day"))
        .agg(
            count("*").alias("candles"),
            log(max_by("close", "start") / min_by("close", "start")).alias("trend"),
            log(F.max("close") / F.min("close")).alias("swing"),
        )
        .filter(col("candles") >= min_candles)
        .drop("candles")
    )


def fit_regimes(daily_features: DataFrame, num_clusters: int = 4) -> RegimeModel:
    """Cluster the output of :func:`compute_daily_features`, which is scanned multiple times."""
    aggregates = [count("*"), *map(avg, FEATURES), *map(stddev_pop, FEATURES)]
    num_days, *moments = daily_features.agg(*aggregates).first()
    means, stddevs = np.array([value or 0.0 for value in moments]).reshape(2, -1)
    model = RegimeModel(means, stddevs, np.empty((0, len(FEATURES))))
    if not num_days:
        return model
    model = replace(
        model,
        centres=_select_best_centroids(
            daily_features,
            model,
            _find_initial_centroids(daily_features, model, num_clusters),
        ),
    )

    previous_model = None
    while True:
        is_reassigned = (
            lit(True)
            if previous_model is None
            else model.regime() != previous_model.regime()
        )
        cluster_stats_df = daily_features.groupBy(model.regime()).agg(
            *map(avg, model.scaled()), count_if(is_reassigned)
        )
        cluster_stats = np.array(cluster_stats_df.collect())
        if cluster_stats[:, -1].sum() <= _CONVERGENCE_TOLERANCE * num_days:
            return previous_model
        # Renumber the clusters by mean swing, then update each centroid to its cluster mean.
        cluster_stats = cluster_stats[np.lexsort(cluster_stats[:, 1:-1].T)]
        previous_model = replace(
            model, centres=model.centres[cluster_stats[:, 0].astype(int)]
        )
        model = replace(model, centres=cluster_stats[:, 1:-1])


def _select_best_centroids(
    daily_features: DataFrame, model: RegimeModel, candidates: list[np.ndarray]
) -> np.ndarray:
    """Return the candidate centroids with the lowest sum of squared distances, in a single pass."""
    trend, swing = model.scaled()

    def compute_cost(centroids: np.ndarray) -> Column:
        distances = [hypot(trend - x, swing - y) for x, y in centroids.tolist()]
        return F.sum(array_min(array(*distances)) ** 2)

    return candidates[
        np.argmin(daily_features.agg(*map(compute_cost, candidates)).first())
    ]


def _find_initial_centroids(
    daily_features: DataFrame, model: RegimeModel, num_clusters: int
) -> list[np.ndarray]:
    """Return candidate centroids by clustering a histogram fine enough to approximate the data."""
    scaled, bins_per_unit = model.scaled(), _CELLS_PER_UNIT
    aggregates = [*map(avg, scaled), count("*"), sum(map(var_pop, scaled))]
    while True:
        bins = [rint(asinh(value) * float(bins_per_unit)) for value in scaled]
        histogram = np.array(
            sorted(daily_features.groupBy(*bins).agg(*aggregates).collect())
        )
        points = histogram[:, len(bins) : -2]
        weights = histogram[:, -2]
        variances = histogram[:, -1]
        centroids_by_cost = _run_kmeans_restarts(points, weights, num_clusters)
        quantization_error = weights @ np.where(
            variances > _VARIANCE_EPSILON, variances, 0.0
        )
        if quantization_error <= _MAX_HIDDEN_VARIANCE_RATIO * min(centroids_by_cost):
            return list(centroids_by_cost.values())
        bins_per_unit *= 4


def _run_kmeans_restarts(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> dict[float, np.ndarray]:
    """Run weighted k-means++ repeatedly and return centroids keyed by sum of squared distances."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> tuple[float, np.ndarray]:
        centroids = np.empty((0, points.shape[1]))
        sampling_weights = weights
        while len(centroids) < num_clusters and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        previous_cost = np.inf
        while (
            cost := weights @ squared_distances(centroids).min(axis=1)
        ) < previous_cost:
            assignments = squared_distances(centroids).argmin(axis=1)
            cluster_weights = weights * (
                assignments == np.unique(assignments)[:, np.newaxis]
            )
            centroids = (
                cluster_weights @ points / cluster_weights.sum(axis=1, keepdims=True)
            )
            previous_cost = cost
        return cost, centroids

    return dict(run_kmeans() for _ in range(_NUM_RESTARTS))
