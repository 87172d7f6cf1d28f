"""K-means clustering of tickers by return, volatility and drawdown."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import with_rank
from tidemark.operators.summary import summarise
from tidemark.runtime import materialize

# Maps each feature to the summary metric that it ranks.
_RANK_FEATURES = {
    "return_rank": "total_return",
    "vol_rank": "annual_vol",
    "drawdown_rank": "max_drawdown",
}

# Initial centroids come from a histogram with this many bins per feature: 512 bins in total.
_HISTOGRAM_BINS = 8
_RESTARTS = 8

# Iteration stops once no centroid moves further than this. No ticker is then closer to another
# cluster's mean than to its own by more than twice this tolerance.
_CONVERGENCE_TOLERANCE = 0.004


def cluster_risk_profiles(
    prices: DataFrame, groups: int = 5, min_days: int = 60
) -> DataFrame:
    """Return three ranks and a ``cluster_id`` per ticker with ``min_days`` or more positive closes.

    A rank is the fraction of tickers with a strictly lower metric. Ranks are summed as integers
    and the initialisation is seeded, so the clusters don't depend on how the data is partitioned.
    """
    points = materialize(_compute_rank_features(prices, min_days))
    num_tickers = max(points.count(), 1)
    centroids = _initialize_centroids(points, num_tickers, groups)
    while True:
        new_centroids = _update_centroids(points, centroids)
        if (
            np.linalg.norm(new_centroids - centroids, axis=1).max()
            <= _CONVERGENCE_TOLERANCE * num_tickers
        ):
            break
        centroids = new_centroids
    ranks = [(F.col(name) / num_tickers).alias(name) for name in _RANK_FEATURES]
    return points.select(
        "ticker", *ranks, _nearest_centroid(centroids)["cluster_id"].alias("cluster_id")
    )


def _compute_rank_features(prices: DataFrame, min_days: int) -> DataFrame:
    """For each ticker and feature, count the tickers with a lower metric."""
    summary = summarise(prices.where(F.col("close_price") > 0))
    metrics = (
        summary.where(F.col("trading_days") >= min_days)
        .select(
            "ticker",
            *[F.col(metric).alias(name) for name, metric in _RANK_FEATURES.items()]
        )
        .unpivot("ticker", list(_RANK_FEATURES), "coordinate", "figure")
    )
    ranked = with_rank(metrics, "figure", ["coordinate"])
    return (
        ranked.groupBy("ticker")
        .pivot("coordinate", list(_RANK_FEATURES))
        .max("rows_below")
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster_id``."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids.tolist()):
        offsets = [F.col(name) - value for name, value in zip(_RANK_FEATURES, centroid)]
        distance = sum(offset * offset for offset in offsets)
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(cluster_id).alias("cluster_id"))
        )
    return F.array_min(F.array(*candidates))


def _centroid() -> Column:
    return F.array(*[F.avg(name) for name in _RANK_FEATURES]).alias("mean")


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one step of Lloyd's algorithm.

    The first empty cluster, if any, is reseeded at the point farthest from its assigned centroid.
    """
    clusters = (
        points.select("*", _nearest_centroid(centroids).alias("nearest"))
        .groupBy("nearest.cluster_id")
        .agg(
            _centroid(),
            F.max(F.struct("nearest.distance", *_RANK_FEATURES)).alias("farthest"),
        )
        .collect()
    )
    new_centroids = centroids.copy()
    for cluster in clusters:
        new_centroids[cluster.cluster_id] = cluster.mean
    empty_cluster_ids = set(range(len(centroids))) - {
        cluster.cluster_id for cluster in clusters
    }
    distance, *farthest_point = max(
        (cluster.farthest for cluster in clusters), default=(0,)
    )
    if empty_cluster_ids and distance > 0:
        new_centroids[min(empty_cluster_ids)] = farthest_point
    return new_centroids


def _initialize_centroids(
    points: DataFrame, num_tickers: int, num_clusters: int
) -> np.ndarray:
    """Return the centroids from the best of several k-means runs on a histogram of the points."""
    bin_keys = [
        F.floor(F.col(name) * _HISTOGRAM_BINS / num_tickers) for name in _RANK_FEATURES
    ]
    bins = sorted(
        points.groupBy(*bin_keys)
        .agg(F.count("*").alias("weight"), _centroid())
        .collect()
    )
    means = np.array([row.mean for row in bins]).reshape(-1, len(_RANK_FEATURES))
    if len(bins) <= num_clusters:
        # Extra centroids start far from every point and are reseeded later if needed.
        return np.vstack(
            [
                means,
                np.full((num_clusters - len(bins), len(_RANK_FEATURES)), -num_tickers),
            ]
        )
    weights = np.array([row.weight for row in bins])
    rng = np.random.default_rng(0)
    runs = [
        _weighted_k_means(means, weights, num_clusters, rng) for _ in range(_RESTARTS)
    ]
    return min(runs, key=lambda run: run[0])[1]


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    centroids = rng.choice(
        points, num_clusters, replace=False, p=weights / weights.sum()
    )
    cost = np.inf
    while True:
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        previous_cost = cost
        cost = weights @ distances.min(axis=1)
        if cost >= previous_cost:
            return cost, centroids
        assignments = distances.argmin(axis=1)
        for cluster_id in np.unique(assignments):
            in_cluster = assignments == cluster_id
            centroids[cluster_id] = np.average(
                points[in_cluster], axis=0, weights=weights[in_cluster]
            )
