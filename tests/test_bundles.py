"""Even with many blocks, each series is shuffled only a few times and in compressed form."""

import pytest

from tests.builders import make_prices_df, generate_random_walks
from tests.comparison import assert_same_rows
from tests.work import recorded_work
from tidemark.operators import correlation, network
from tidemark.operators.returns import daily_returns
from tidemark.sources.parquet import stage

TICKERS, BLOCK_SIZE = 192, 4

OPERATORS = [
    correlation.overlap_correlations,
    correlation.correlation_matrix,
    network.correlation_backbone,
    correlation.top_peers,
    network.correlation_clusters,
]


@pytest.fixture(scope="module")
def returns(spark):
    walks = generate_random_walks(TICKERS // 2, 70)
    duplicate_walks = {f"{ticker}.B": closes for ticker, closes in walks.items()}
    return stage(daily_returns(make_prices_df(spark, **walks, **duplicate_walks)))


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda operator: operator.__name__)
def test_series_are_not_replicated_per_block(spark, returns, operator):
    with recorded_work(spark) as metrics:
        actual = operator(returns, block_size=BLOCK_SIZE).toArrow()
        assert metrics.rows_shuffled < TICKERS * TICKERS / BLOCK_SIZE
    assert_same_rows(actual, operator(returns))
