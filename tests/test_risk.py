import math

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    day,
    make_prices_df,
    make_returns_df,
    to_sorted_tuples,
    values,
)
from tidemark.operators import benchmark, drawdowns, summary, volatility


def test_rolling_volatility_starts_at_zero_and_uses_partial_windows(spark):
    returns = make_returns_df(spark, A=[None, 0.1, -0.1, None, 0.111111, -0.1, 0.1])
    rolling = values(volatility.rolling_volatility(returns), "rolling_vol_30d")
    assert rolling == [0, 1.587451, 1.539921, 1.632738, 1.585489]


@pytest.mark.parametrize("spike", [0.5, 123456.789012, 1e15])
def test_rolling_volatility_is_unaffected_by_spike_outside_window(spark, spike):
    returns = make_returns_df(spark, A=[spike] + [0.000001] * 30 + [0.000031])
    rolling = values(volatility.rolling_volatility(returns), "rolling_vol_30d")
    assert rolling[29] == pytest.approx(
        np.std([spike] + [1e-6] * 29) * 252**0.5, rel=1e-6
    )
    assert rolling[30:] == [0, 0.000085]


@pytest.mark.parametrize("steady", [0.1, 1 / 3, 98.765433, 1e-9])
def test_constant_returns_have_zero_volatility_at_any_magnitude_or_precision(
    spark, steady
):
    rolling = volatility.rolling_volatility(make_returns_df(spark, A=[steady] * 35))
    assert values(rolling, "rolling_vol_30d") == [0] * 35


def test_window_and_annualization_periods_are_configurable(spark):
    returns = make_returns_df(spark, A=[0.5, 0.1, 0.3])
    rolling = volatility.rolling_volatility(returns, window=2, periods=100)
    assert values(rolling, "rolling_vol_2d") == [0, 2, 1]


@pytest.mark.parametrize("decay", [0.94, 0.01])
def test_ewma_matches_recursive_formula_on_long_history(spark, decay):
    returns = np.random.default_rng(1).normal(0, 0.02, 9000).round(6)
    returns[4000:4100] = 0
    variance = pd.Series(returns**2).ewm(alpha=1 - decay, adjust=False).mean()
    result = volatility.ewma_volatility(make_returns_df(spark, A=returns), decay)
    assert values(result, "ewma_vol") == pytest.approx(
        np.sqrt(252 * variance), rel=1e-9, abs=0
    )


def test_value_at_risk_rounds_tail_size_up(spark):
    returns = make_returns_df(spark, A=[-0.5, None, None, -0.3, -0.1, *[0.01] * 19])
    assert to_sorted_tuples(volatility.value_at_risk(returns)) == [
        ("2022", "A", 1, -0.5, -0.5),
        ("2023", "A", 21, -0.1, -0.2),
    ]


def test_backtest_counts_losses_exceeding_prior_year_var_as_breaches(spark):
    returns = make_returns_df(spark, A=[-0.1, 0.0, 0.2, -0.1, -0.2, 0.3])
    backtest = volatility.value_at_risk_backtest(returns)
    assert to_sorted_tuples(backtest, "year", "prior_var", "days", "breaches") == [
        (2023, -0.1, 3, 1)
    ]


def test_sharpe_and_sortino_are_null_when_denominator_is_zero(spark):
    ratios = volatility.sharpe_sortino_ratios(
        make_returns_df(spark, FLAT=[0.1, 0.1], UP=[0.1, 0.3])
    )
    assert to_sorted_tuples(ratios) == [
        ("FLAT", 2, None, None),
        ("UP", 2, pytest.approx(2 * 252**0.5), None),
    ]


def test_missing_price_keeps_peak_and_has_null_drawdown(spark):
    result = drawdowns.with_drawdown(
        make_prices_df(spark, GAP=[None, 20, 22, math.nan, 18, 27])
    )
    assert values(result, "peak_price") == [None, 20, 22, 22, 22, 27]
    assert values(result, "drawdown") == [None, 0, 0, None, -0.181818, 0]


def test_worst_drawdown_picks_latest_trough_on_tie_and_sorts_worst_first(spark):
    prices = make_prices_df(
        spark, FLAT=[10, 10], TIED=[110, 99, 110, 99, 100], ZERO=[0, 0]
    )
    worst = [tuple(row) for row in drawdowns.worst_drawdown(prices).collect()]
    assert worst == [("TIED", -0.1, day(3)), ("FLAT", 0, day(1))]


def test_drawdown_episode_ends_when_price_recovers_to_peak(spark):
    episodes = drawdowns.drawdown_episodes(
        make_prices_df(spark, A=[10, 10, 8, None, 8, 9, 10, 5])
    )
    assert to_sorted_tuples(episodes) == [
        ("A", day(1), day(4), day(6), 3, -0.2),
        ("A", day(6), day(7), None, 1, -0.5),
    ]


def test_summary_skips_null_prices_and_uses_sample_stddev(spark):
    prices = make_prices_df(
        spark, GAP=[20, 22, None, 18, None, 27], ONE=[None, 7], NONE=[None]
    )
    assert to_sorted_tuples(summary.summarise(prices)) == [
        ("GAP", day(0), day(5), 20, 27, 0.35, 5.4388, -0.1818, 4),
        ("ONE", day(1), day(1), 7, 7, 0, None, 0, 1),
    ]


def test_tied_ratios_share_a_rank_and_skip_the_next(spark):
    prices = make_prices_df(
        spark, A=[100, 90, 130], B=[100, 70, 190], C=[100, 50], RISES=[1, 2]
    )
    ranked = summary.rank_by_return_per_drawdown(summary.summarise(prices))
    assert to_sorted_tuples(ranked, "ticker", "ranking") == [
        ("A", 1),
        ("B", 1),
        ("C", 3),
    ]


def test_market_beta_recovers_known_regression_coefficients(spark):
    market = np.random.default_rng(2).normal(0, 0.01, 60).round(4)
    ticker_returns = {"A": 0.001 + 2 * market, "FLAT": [0.1] * 60, "SHORT": market[:59]}
    returns = make_returns_df(spark, IDX=market, **ticker_returns)
    linear_fit, flat_fit = to_sorted_tuples(benchmark.market_beta(returns, "IDX"))
    assert linear_fit == (
        "A",
        60,
        pytest.approx(2),
        pytest.approx(0.001),
        pytest.approx(1),
    )
    assert flat_fit == ("FLAT", 60, 0, pytest.approx(0.1), None)


def test_rolling_correlation_is_null_when_a_series_is_constant(spark):
    returns = make_returns_df(
        spark, IDX=[0.1, 0.2, 0.3, 0.1, 0.3], A=[0.5, 0.5, 0.5, 1e12, 0.5]
    )
    rolling = benchmark.rolling_index_correlation(returns, "IDX", window=3)
    assert values(rolling, "correlation_3d") == [None, -0.866, -1]
    assert benchmark.rolling_index_correlation(returns, "ABSENT").count() == 0
