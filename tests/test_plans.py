"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from tidemark.queries import checks, feed, portfolios, reports, returns, risk
from tidemark.sources.deliveries import validate_lines, find_rejected_lines
from tidemark.sources.layouts import PRICES
from tidemark.sources.parquet import stage
from tidemark.sources.text_lines import read_delivery

SINGLE_SHUFFLE_OPERATORS = [
    returns.daily_returns,
    returns.cumulative_returns,
    returns.monthly_returns,
    returns.annual_returns,
    returns.best_worst_days,
    returns.linked_periods,
    returns.trailing_returns,
    returns.ticker_summaries,
    risk.rolling_volatility,
    risk.ewma_volatility,
    risk.value_at_risk,
    risk.drawdown,
    risk.drawdown_episodes,
    checks.stale_prices,
    checks.return_outliers,
    checks.monthly_reconciliation,
    reports.headline_returns,
    reports.risk_lines,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


@pytest.mark.parametrize(
    "query", SINGLE_SHUFFLE_OPERATORS, ids=lambda query: query.__name__
)
def test_analytics_use_one_scan_one_shuffle_and_no_python_udfs(
    spark, market_dir, plan_of, query
):
    operators = parse_plan_operators(plan_of(query(spark, market_dir)))
    assert operators.count("Scan") == operators.count("Exchange") == 1
    assert not any(
        "Python" in operator or "Arrow" in operator for operator in operators
    )


def test_ticker_filter_is_pushed_down_through_windows(spark, market_dir, plan_of):
    filtered_df = returns.cumulative_returns(spark, market_dir).where("ticker = 'AAA'")
    assert re.search(r"PushedFilters: .*EqualTo\(ticker,AAA\)", plan_of(filtered_df))


def test_feed_closes_use_column_pruning_and_partial_aggregation(
    spark, market_dir, plan_of
):
    plan = plan_of(feed.feed_closes(spark, market_dir))
    assert "adj_open" not in plan and "volume" not in plan
    assert "partial_max" in plan


@pytest.mark.parametrize("query", [reports.key_findings, portfolios.diversification])
def test_portfolio_metrics_avoid_python_udfs_and_matrices(
    spark, market_dir, plan_of, query
):
    plan = plan_of(query(spark, market_dir))
    assert not any(
        "Python" in operator or "Arrow" in operator
        for operator in parse_plan_operators(plan)
    )
    assert "page" not in plan


def test_cross_moments_are_partitioned_by_portfolio_and_tile(
    spark, market_dir, plan_of
):
    plan = plan_of(portfolios.cross_moments(spark, market_dir))
    assert re.search(r"hashpartitioning\(portfolio_id#\w+, tile#", plan)


def test_find_rejected_lines_does_not_shuffle_line_text(spark, market_dir, plan_of):
    lines = read_delivery(spark, market_dir, PRICES)
    validated_df = stage(validate_lines(lines, PRICES))
    sections = plan_of(find_rejected_lines(lines, validated_df, PRICES)).split("\n\n")
    shuffles = [
        section
        for section in sections
        if re.match(r"\(\d+\) \w*Exchange", section.strip())
    ]
    assert shuffles and not any("line_text" in section for section in shuffles)
