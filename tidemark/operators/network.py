"""Connected components and maximum spanning forest of the ticker correlation graph.

An edge that closes a cycle of stronger edges within a tile cannot be in the maximum spanning forest
or affect connectivity. Each tile therefore emits only its local spanning forest, which has fewer
edges than the tile has tickers. Each task then reduces the edges of all its tiles the same way.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import RATIO_DECIMALS
from tidemark.operators.correlation import (
    MIN_SHARED_DAYS,
    PAIR_SCHEMA,
    overlap_statistics,
    encode_tickers,
)
from tidemark.operators.forest import (
    find_component_roots,
    boruvka_forest,
    maximum_spanning_forest,
)
from tidemark.operators.panels import SERIES_PER_PANEL, pack_non_constant_series
from tidemark.operators.skew import with_group_aggregates
from tidemark.operators.tiles import Tile, reduce_market_tiles
from tidemark.runtime import materialize


def correlation_backbone(
    returns: DataFrame,
    min_days: int = MIN_SHARED_DAYS,
    block_size: int = SERIES_PER_PANEL,
) -> DataFrame:
    """Return the maximum spanning forest of the ticker correlation graph."""
    return maximum_spanning_forest(
        _spanning_forest_edges(returns, -1.0, min_days, block_size)
    )


def correlation_clusters(
    returns: DataFrame,
    threshold: float = 0.7,
    min_days: int = MIN_SHARED_DAYS,
    block_size: int = SERIES_PER_PANEL,
) -> DataFrame:
    """Group tickers into connected components, using correlations >= ``threshold`` as edges.

    Each cluster is labelled with its first ticker in sort order. A ticker with no edges forms a
    singleton cluster.
    """
    roots = find_component_roots(
        _spanning_forest_edges(returns, threshold, min_days, block_size)
    )
    assignments = materialize(
        returns.select("ticker")
        .distinct()
        .join(roots, "ticker", "left")
        .withColumn("root", F.coalesce("root", "ticker"))
    )
    aggregates = [
        F.min("ticker").alias("cluster_ticker"),
        F.count("*").alias("cluster_size"),
    ]
    return with_group_aggregates(
        assignments, ["root"], aggregates, salt_by=["ticker"]
    ).drop("root")


def _spanning_forest_edges(
    returns: DataFrame, threshold: float, min_days: int, block_size: int
) -> DataFrame:
    tile_forest = partial(_tile_forest, threshold=threshold, min_days=min_days)
    series = pack_non_constant_series(returns, min_days)
    return reduce_market_tiles(
        series, tile_forest, _merge_forests, PAIR_SCHEMA, block_size
    )


def _tile_forest(tile: Tile, threshold: float, min_days: int) -> dict:
    shared_days, correlation = overlap_statistics(tile)
    edge_mask = (
        tile.own_pairs() & (shared_days >= min_days) & (correlation >= threshold)
    )
    (src, dst), weights = tile.ends(edge_mask), correlation[edge_mask]
    forest_indices = _forest_edge_indices(src, dst, weights, len(tile.series))
    return tile.names(src[forest_indices], dst[forest_indices]) | {
        "correlation": weights[forest_indices]
    }


def _merge_forests(links: pa.Table) -> pa.Table:
    endpoints = encode_tickers(links, "ticker_a", "ticker_b")
    return links.take(
        _forest_edge_indices(
            *endpoints, links["correlation"].to_numpy(), endpoints.max() + 1
        )
    )


def _forest_edge_indices(
    src: np.ndarray, dst: np.ndarray, weights: np.ndarray, num_nodes: int
) -> np.ndarray:
    # NumPy uses radix sort for 16-bit keys, which is several times faster.
    sort_key = np.rint(-weights * 10**RATIO_DECIMALS).astype(np.int16)
    order = np.lexsort((*np.array([dst, src], np.min_scalar_type(num_nodes)), sort_key))
    _, edge_indices = boruvka_forest(src[order], dst[order], num_nodes)
    return order[edge_indices[edge_indices >= 0]]
