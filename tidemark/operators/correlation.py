"""Correlation of daily returns between tickers, computed tile by tile."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import RATIO_DECIMALS
from tidemark.operators.panels import (
    SERIES_PER_PANEL,
    Panel,
    demean_rows,
    pack_non_constant_series,
    pack_returns,
)
from tidemark.operators.tiles import Tile, map_market_tiles, reduce_market_tiles

PAIR_SCHEMA = "ticker_a string, ticker_b string, correlation double"
OVERLAP_SCHEMA = (
    "ticker_a string, ticker_b string, shared_days bigint, correlation double"
)
MOMENT_SCHEMA = (
    "ticker_a string, ticker_b string, shared_days bigint, cross_moment double"
)

# Pairs with fewer shared dates have too small a sample to be ranked or linked.
MIN_SHARED_DAYS = 60

# A variance below this fraction of the raw sum of squares indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def correlation_matrix(
    returns: DataFrame, block_size: int = SERIES_PER_PANEL
) -> DataFrame:
    """Correlate every pair with a shared date, using full-history means and standard deviations.

    This is Pearson's coefficient when both tickers have the same dates. With unequal histories it
    can fall outside [-1, 1], unlike ``overlap_correlations``.
    """
    return map_market_tiles(
        pack_returns(returns), whole_history_pairs, PAIR_SCHEMA, block_size
    )


def overlap_correlations(
    returns: DataFrame, block_size: int = SERIES_PER_PANEL
) -> DataFrame:
    """Compute each pair's Pearson correlation over shared dates; null if a series is constant."""
    return map_market_tiles(
        pack_returns(returns), _overlap_pairs, OVERLAP_SCHEMA, block_size
    )


def top_peers(
    returns: DataFrame,
    peers: int = 5,
    min_days: int = MIN_SHARED_DAYS,
    block_size: int = SERIES_PER_PANEL,
) -> DataFrame:
    """Return, for each ticker, the ``peers`` other tickers with the highest overlap correlation.

    The global top k is a subset of the per-tile top k rows, so tasks emit no more than those.
    """

    def get_tile_candidates(tile: Tile) -> dict:
        day_counts, correlation = overlap_statistics(tile)
        eligible = tile.own_pairs() & (day_counts >= min_days) & ~np.isnan(correlation)
        return top_peer_rows(
            tile, eligible, peers, shared_days=day_counts, correlation=correlation
        )

    schema = "ticker string, peer string, shared_days bigint, correlation double"
    series = pack_non_constant_series(returns, min_days)
    combine = partial(_merge_top_peers, peers=peers)
    return select_top_peers(
        reduce_market_tiles(series, get_tile_candidates, combine, schema, block_size),
        peers,
    )


def select_top_peers(candidates: DataFrame, peers: int) -> DataFrame:
    """Keep each ticker's top ``peers`` candidates by correlation, ties in code point order."""
    rank_window = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    return (
        candidates.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= peers)
        .select("ticker", "place", *candidates.drop("ticker").columns)
    )


def whole_history_pairs(tile: Tile) -> dict:
    """Compute the ``correlation_matrix`` rows for one tile."""
    pair_mask, correlation = full_history_correlations(tile)
    return tile.names(*tile.ends(pair_mask)) | {
        "correlation": pa.array(correlation[pair_mask], from_pandas=True)
    }


def full_history_correlations(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the tile's cells in ``correlation_matrix``, and each cell's correlation."""
    left, right = tile.sides()
    day_counts = shared_days(left, right)
    cross_products = left.values @ right.values.T
    means = (left.means(), right.means())
    stddevs = (left.deviations(), right.deviations())
    return tile.own_pairs() & (day_counts > 0), correlation_from_moments(
        day_counts, cross_products, means, stddevs
    )


def correlation_from_moments(
    day_counts: np.ndarray,
    cross_products: np.ndarray,
    means: Sequence[np.ndarray],
    stddevs: Sequence[np.ndarray],
) -> np.ndarray:
    """Compute rounded ``correlation_matrix`` values from the moments of a tile's two panels."""
    covariance = _safe_divide(cross_products, day_counts) - np.outer(*means)
    return _round_correlation(_safe_divide(covariance, np.outer(*stddevs)))


def shared_days(left: Panel, right: Panel) -> np.ndarray:
    """Count the dates each pair of series shares. float32 is exact for any possible date count."""
    counts = left.present.astype(np.float32) @ right.present.astype(np.float32).T
    return counts.astype(np.int64)


def moment_pairs(tile: Tile) -> dict:
    """Compute the mean product of returns over shared dates for each pair in a tile."""
    left, right = tile.sides()
    day_counts = shared_days(left, right)
    cross_moment = _safe_divide(left.values @ right.values.T, day_counts)
    pair_mask = tile.own_pairs() & (day_counts > 0)
    metrics = {
        "shared_days": day_counts[pair_mask],
        "cross_moment": cross_moment[pair_mask],
    }
    return tile.names(*tile.ends(pair_mask)) | metrics


def overlap_statistics(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's shared-day counts and rounded Pearson correlations (NaN where undefined).

    Sums over each pair's shared dates come from matrix products with the other panel's presence
    mask. This formula suffers catastrophic cancellation when a series is constant or nearly
    constant on the shared dates, so those few pairs are recomputed directly from demeaned values.
    """
    left, right = tile.sides()
    day_counts = shared_days(left, right)
    left_mask = left.present.astype(float)
    right_mask = right.present.astype(float).T
    left_sum = left.values @ right_mask
    right_sum = left_mask @ right.values.T
    left_sum_sq = left.values**2 @ right_mask
    right_sum_sq = left_mask @ (right.values**2).T

    inverse_count = 1 / np.maximum(day_counts, 1)
    left_scatter = left_sum_sq - left_sum**2 * inverse_count
    right_scatter = right_sum_sq - right_sum**2 * inverse_count
    joint_scatter = left.values @ right.values.T - left_sum * right_sum * inverse_count
    has_enough_days = day_counts > 1
    correlation = _safe_divide(
        joint_scatter, np.sqrt(np.abs(left_scatter * right_scatter)) * has_enough_days
    )

    left_unstable = left_scatter < _CANCELLATION_THRESHOLD * left_sum_sq
    unstable = has_enough_days & (
        left_unstable | (right_scatter < _CANCELLATION_THRESHOLD * right_sum_sq)
    )
    for row in np.flatnonzero(unstable.any(axis=1)):
        columns = np.flatnonzero(unstable[row])
        correlation[row, columns] = _direct_correlations(left, row, right.take(columns))
    return day_counts, _round_correlation(correlation)


def overlap_rows(
    tile: Tile, pair_mask: np.ndarray, day_counts: np.ndarray, correlation: np.ndarray
) -> dict:
    """Return the tile's pairs selected by ``pair_mask`` as ``OVERLAP_SCHEMA`` columns."""
    pair_mask = pair_mask & tile.own_pairs()
    return tile.names(*tile.ends(pair_mask)) | {
        "shared_days": day_counts[pair_mask],
        "correlation": pa.array(correlation[pair_mask], from_pandas=True),
    }


def top_peer_rows(
    tile: Tile, eligible: np.ndarray, peers: int, **metrics: np.ndarray
) -> dict:
    """Return candidate rows covering each ticker's top ``peers`` among a tile's ``eligible`` pairs.

    Each of ``metrics`` becomes a column after ``ticker`` and ``peer``. Pairs are ranked by the
    ``correlation`` metric.
    """
    distance = np.where(eligible, -metrics["correlation"], np.inf)
    rows, best_columns = _smallest_k_per_row(distance, peers)
    columns, best_rows = _smallest_k_per_row(distance.T, peers)
    cells = np.concatenate([rows, best_rows]), np.concatenate([best_columns, columns])
    ticker_indices = np.concatenate([tile.left_rows[rows], tile.right_rows[columns]])
    peer_indices = np.concatenate(
        [tile.right_rows[best_columns], tile.left_rows[best_rows]]
    )
    key_columns = {
        "ticker": tile.tickers(ticker_indices),
        "peer": tile.tickers(peer_indices),
    }
    return key_columns | {name: metric[cells] for name, metric in metrics.items()}


def encode_tickers(table: pa.Table, *columns: str) -> np.ndarray:
    """Encode the tickers in ``columns`` as shared zero-based integer IDs, in code point order."""
    tickers = pc.unique(
        pa.chunked_array([chunk for name in columns for chunk in table[name].chunks])
    )
    return np.array(
        [pc.index_in(table[name], tickers.sort()).to_numpy() for name in columns]
    )


def _merge_top_peers(candidates: pa.Table, peers: int) -> pa.Table:
    ticker_ids, peer_ids = encode_tickers(candidates, "ticker", "peer")
    order = np.lexsort((peer_ids, -candidates["correlation"].to_numpy(), ticker_ids))
    ranks = np.arange(len(order)) - np.searchsorted(
        ticker_ids[order], ticker_ids[order]
    )
    return candidates.take(order[ranks < peers])


def _overlap_pairs(tile: Tile) -> dict:
    day_counts, correlation = overlap_statistics(tile)
    return overlap_rows(tile, day_counts > 0, day_counts, correlation)


def _smallest_k_per_row(distance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` smallest finite distances, leftmost first on a tie."""
    cutoff = np.sort(distance, axis=1)[:, :k].max(
        axis=1, initial=-np.inf, keepdims=True
    )
    below_cutoff = distance < cutoff
    tied = (distance == cutoff) & np.isfinite(cutoff)
    remaining_slots = k - below_cutoff.sum(axis=1, keepdims=True)
    return np.nonzero(below_cutoff | (tied & (tied.cumsum(axis=1) <= remaining_slots)))


def _direct_correlations(left: Panel, row: int, right: Panel) -> np.ndarray:
    left_mask = left.present[row]
    shared_mask = right.present[:, left_mask]
    left_demeaned = demean_rows(
        np.broadcast_to(left.values[row, left_mask], shared_mask.shape), shared_mask
    )
    right_demeaned = demean_rows(right.values[:, left_mask], shared_mask)
    norm_products = np.linalg.norm(left_demeaned, axis=1) * np.linalg.norm(
        right_demeaned, axis=1
    )
    return _safe_divide((left_demeaned * right_demeaned).sum(axis=1), norm_products)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    result = np.full(numerator.shape, np.nan)
    return np.divide(numerator, denominator, out=result, where=denominator > 0)


def _round_correlation(correlation: np.ndarray) -> np.ndarray:
    """Round to ``RATIO_DECIMALS`` decimal places, with ties away from zero."""
    scale = 10.0**RATIO_DECIMALS
    return np.trunc(correlation * scale + np.copysign(0.5, correlation)) / scale + 0.0
