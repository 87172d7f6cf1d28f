import pytest
from pyspark.sql import functions as F

from tests.builders import (
    day,
    make_portfolios_df,
    make_prices_df,
    make_returns_df,
    to_sorted_tuples,
    values,
)
from tests.comparison import run_sql
from tidemark.operators import membership, portfolios
from tidemark.operators.returns import with_daily_return
from tidemark.quality.portfolios import check_portfolio_readiness
from tidemark.queries.portfolios import (
    EQUAL_WEIGHT_GROWTH_SQL,
    PORTFOLIO_CORRELATIONS_SQL,
)
from tidemark.queries.returns import daily_returns
from tidemark.reports import findings


def test_members_are_distinct_non_null_and_matched_exactly(spark):
    portfolios_df = make_portfolios_df(
        spark, (["B", None, "b", "B", " B"], None, None), (None, None, None)
    )
    assert to_sorted_tuples(membership.members(portfolios_df), "ticker") == [
        (" B",),
        ("B",),
        ("b",),
    ]


def test_hot_ticker_does_not_skew_partitions(spark):
    portfolios_df = make_portfolios_df(spark, *[(["HOT"], None, None)] * 3000)
    member_prices = membership.slice_by_portfolio(
        make_prices_df(spark, HOT=range(20)), portfolios_df
    )
    counts_df = (
        member_prices.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    partition_sizes = values(counts_df, "count", "task")
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_drawdown_peak_resets_at_period_start(spark):
    prices = make_prices_df(spark, A=[200, 100, 90, 120, 10])
    summaries = portfolios.member_summaries(
        prices, make_portfolios_df(spark, (["A"], day(1), day(4)))
    )
    assert to_sorted_tuples(
        summaries, "total_return", "max_drawdown", "trading_days"
    ) == [(0.2, -0.1, 3)]


def test_equal_weight_growth_excludes_members_without_valid_return(spark):
    returns = make_returns_df(spark, A=[-0.5, 0.5, 1.0], B=[0.0, -1.0, None])
    portfolios_df = make_portfolios_df(spark, (["A", "B"], None, None))
    growth = portfolios.equal_weight_growth(returns, portfolios_df)
    assert to_sorted_tuples(growth) == [
        (1, day(0), 2, 0.75, 0.75, 1),
        (1, day(1), 1, 1.5, 1.125, 1.125),
        (1, day(2), 1, 2, 2.25, 2.25),
    ]


def test_anticorrelated_members_give_zero_portfolio_volatility(spark):
    prices = make_prices_df(
        spark, A=[100, 110, 143, 243.1], B=[100, 130, 143], IDLE=[None]
    )
    portfolios_df = make_portfolios_df(
        spark, (["A", "B", "IDLE"], None, None), (["A"], day(3), None)
    )
    volatilities = portfolios.diversification(with_daily_return(prices), portfolios_df)
    assert to_sorted_tuples(volatilities) == [
        (1, 2, 2, 0, pytest.approx(0.1 * 252**0.5))
    ]


def test_holder_counts_include_start_date_and_exclude_end_date(spark):
    periods = [
        (None, None),
        (day(1), day(3)),
        (None, day(1)),
        (day(3), day(0)),
        (day(2), None),
    ]
    portfolios_df = make_portfolios_df(
        spark, *[(["A", "A"], *period) for period in periods]
    )
    counts_df = membership.with_holder_counts(
        make_prices_df(spark, A=[1] * 4, B=[1]), portfolios_df
    )
    assert values(counts_df, "portfolios") == [2, 2, 3, 2, 0]


def test_key_findings_break_ties_alphabetically_by_ticker(spark):
    prices = make_prices_df(spark, B=[1, 2], A=[2, 4], C=[0, 1])
    findings_df = findings.key_findings(
        prices, make_portfolios_df(spark, (["C", "B", "A"], None, None))
    )
    assert to_sorted_tuples(findings_df) == [(1, 3, "A", 1, "A", None, "A")]


def test_readiness_distinguishes_unknown_from_unpriced_tickers(spark):
    prices = make_prices_df(spark, A=[1, 1], OLD=[1, None])
    portfolios_df = make_portfolios_df(
        spark,
        (["A", "A", None], None, None),
        (["a", "OLD", "A"], day(1), None),
        (None, None, None),
    )
    assert to_sorted_tuples(check_portfolio_readiness(portfolios_df, prices)) == [
        (1, 3, 1, [], [], True),
        (2, 3, 3, ["a"], ["OLD"], False),
        (3, 0, 0, [], [], False),
    ]
