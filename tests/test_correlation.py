import itertools

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import to_return_matrix, make_returns_df, to_sorted_tuples
from tests.comparison import run_sql
from tidemark.operators import correlation, forest
from tidemark.operators.series import unpack
from tidemark.queries.returns import daily_returns
from tidemark.runtime import materialize


def kruskal(edges: list[tuple]) -> tuple[list[tuple], set[frozenset]]:
    """Return the maximum spanning forest and connected components using Kruskal's algorithm."""
    components = {ticker: frozenset([ticker]) for edge in edges for ticker in edge[:2]}
    forest_edges = []
    for src, dst, weight in sorted(edges, key=lambda edge: (-edge[2], edge)):
        if components[src] != components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
            forest_edges.append((src, dst, weight))
    return sorted(forest_edges), set(components.values())


def test_only_full_history_correlation_can_exceed_one_for_uneven_histories(spark):
    returns = make_returns_df(spark, X=[0, 0, 0.1, -0.1], Y=[..., ..., 0.1, -0.1])
    assert to_sorted_tuples(correlation.correlation_matrix(returns)) == [
        ("X", "Y", 1.4142)
    ]
    assert to_sorted_tuples(correlation.overlap_correlations(returns)) == [
        ("X", "Y", 2, 1.0)
    ]


def test_omits_pairs_without_overlapping_dates(spark):
    returns = make_returns_df(spark, EARLY=[0.1, 0.2], LATE=[..., None, 0.1, 0.3])
    assert correlation.correlation_matrix(returns).count() == 0


def test_distinguishes_constant_from_nearly_constant_overlaps(spark):
    returns = make_returns_df(
        spark,
        A=[..., 0.01, 0.02, 0.03],
        NEARLY=[5, 1000.000001, 1000.000002, 1000.000003],
        STILL=[99, 0.1, 0.1, 0.1],
    )
    pairs = correlation.overlap_correlations(returns).where("ticker_a = 'A'")
    assert to_sorted_tuples(pairs, "ticker_b", "correlation") == [
        ("NEARLY", 1.0),
        ("STILL", None),
    ]


@pytest.mark.parametrize("links_per_task", [0, 40])
def test_distributed_forest_and_components_match_kruskal(spark, links_per_task):
    rng = np.random.default_rng(4)
    pairs = itertools.combinations([f"T{i:02d}" for i in range(30)], 2)
    sampled_pairs = [pair for pair in pairs if rng.random() < 0.15]
    edges = [(*pair, float(rng.choice([-0.5, 0.2, 0.7]))) for pair in sampled_pairs]
    # A path with increasing edge weights produces one long chain of merges.
    edges += [(f"C{i:02d}", f"C{i + 1:02d}", i / 100) for i in range(12)]
    edges_df = spark.createDataFrame(edges, correlation.PAIR_SCHEMA)
    expected_forest, expected_components = kruskal(edges)

    assert (
        to_sorted_tuples(forest.maximum_spanning_forest(edges_df, links_per_task))
        == expected_forest
    )
    components = {}
    for ticker, root in forest.find_component_roots(edges_df, links_per_task).collect():
        components.setdefault(root, {root}).add(ticker)
    assert set(map(frozenset, components.values())) == expected_components


def find_qualifying_pairs(returns) -> set[tuple]:
    matrix = to_return_matrix(returns)
    present = matrix.notna().to_numpy(dtype=float)
    overlap = present.T @ present
    day_counts = present.sum(axis=0)
    corr = matrix.corr(min_periods=250).round(4).to_numpy()
    qualifies = np.triu(
        (corr >= 0.8) & (5 * overlap >= 4 * np.maximum.outer(day_counts, day_counts)), 1
    )
    tickers = matrix.columns
    return {
        (tickers[a], tickers[b], overlap[a, b], corr[a, b])
        for a, b in np.argwhere(qualifies)
    }


@pytest.fixture(scope="module")
def grouped_market(spark):
    """Returns for groups of four tickers with near-threshold correlations and staggered starts."""
    rng = np.random.default_rng(5)
    market, series = rng.normal(size=330), {}
    for group in range(150):
        group_factor = 0.55 * market + 0.72 * rng.normal(size=330)
        for member in range(4):
            returns = (0.01 * (group_factor + 0.42 * rng.normal(size=330))).round(6)
            start = rng.integers(50)
            series[f"G{group}-{member}"] = [...] * start + list(returns[start:])
    edge_cases = {
        "FLAT": [0] * 330,
        "EMPTY": [None] * 330,
        "SHORT": returns[:9],
        "COPY": returns,
    }
    outliers = {f"SPIKE{i}": [99, *rng.normal(0, 0.01, 329)] for i in range(2)}
    return make_returns_df(spark, **series, **edge_cases, **outliers)


def make_packed_series_df(spark, return_matrix: np.ndarray):
    """Convert a ticker-by-day matrix to packed series, treating NaN as a missing return."""
    present = ~np.isnan(return_matrix)
    offsets = np.append(0, present.sum(axis=1).cumsum()).astype(np.int32)
    columns = {
        "ticker": [f"T{i:05}" for i in range(len(return_matrix))],
        "days": pa.ListArray.from_arrays(
            offsets, np.nonzero(present)[1].astype(np.int32)
        ),
        "returns": pa.ListArray.from_arrays(offsets, return_matrix[present].round(6)),
    }
    return materialize(spark.createDataFrame(pa.table(columns)).repartition(8))
