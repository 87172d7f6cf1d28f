"""All-pairs operators that return a few rows per ticker do not shuffle copies of the series."""

import pytest

from tests.builders import make_prices_df, generate_random_walks
from tests.work import recorded_work
from tidemark.operators import correlation, network, tiles
from tidemark.operators.returns import daily_returns
from tidemark.runtime import materialize

TICKERS, DAYS = 24, 3_000


@pytest.fixture(scope="module")
def returns(spark):
    prices = make_prices_df(spark, **generate_random_walks(TICKERS, DAYS))
    return materialize(daily_returns(prices)).coalesce(1)


@pytest.fixture
def shuffled_once(spark, returns, monkeypatch):
    """Return a function that runs an operator over four bundles and checks the shuffle size.

    A compressed return takes two to three bytes, so the limit allows one copy of each series.
    """
    monkeypatch.setattr(tiles, "_BLOCKS_PER_BUNDLE", 2)

    def run(operator) -> list:
        with recorded_work(spark) as metrics:
            rows = operator(returns, block_size=3).collect()
            assert metrics.bytes_shuffled < 4 * TICKERS * DAYS
        return rows

    return run


def test_backbone_shuffles_each_series_once(shuffled_once):
    assert len(shuffled_once(network.correlation_backbone)) == TICKERS - 1


def test_top_peers_shuffle_each_series_once(shuffled_once):
    assert len(shuffled_once(correlation.top_peers)) == 5 * TICKERS


def test_clusters_shuffle_each_series_once(shuffled_once):
    sizes = [row.cluster_size for row in shuffled_once(network.correlation_clusters)]
    assert sizes == [1] * TICKERS
