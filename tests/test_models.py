import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    day,
    make_portfolios_df,
    make_prices_df,
    to_return_matrix,
    make_returns_df,
    to_sorted_tuples,
    values,
)
from tests.comparison import assert_same_rows, run_sql
from tests.work import recorded_work
from tidemark.models import (
    allocation,
    factor,
    outlook,
    profiles,
    regimes,
)
from tidemark.queries.returns import daily_returns

RANK_COLUMNS = ["return_rank", "vol_rank", "drawdown_rank"]


@pytest.fixture(params=["market_dir", "odd_market_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_minimum_variance(
    weights_pdf: pd.DataFrame, complete_returns: pd.DataFrame
) -> None:
    """Assert optimality: no member's covariance with the portfolio is below portfolio variance."""
    weights = (
        weights_pdf.set_index("ticker").weight[complete_returns.columns].to_numpy()
    )
    covariance = complete_returns.cov(ddof=0).to_numpy() + 1e-6 * np.eye(len(weights))
    variance = weights @ covariance @ weights
    assert (
        len(weights_pdf) == len(weights)
        and (weights_pdf.complete_days == len(complete_returns)).all()
    )
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
    assert (covariance @ weights).min() >= variance * (1 - 1e-5)
    assert weights_pdf.annual_vol.to_numpy() == pytest.approx(np.sqrt(252 * variance))


@pytest.mark.parametrize("members_per_task", [1000, 10], ids=["in_task", "on_cluster"])
def test_minimum_variance_with_more_members_than_days(spark, members_per_task):
    rng = np.random.default_rng(6)
    samples = (rng.normal(0, 0.01, 60) + rng.normal(0, 0.01, (90, 60))).round(6)
    samples[0, 7], samples[1] = 99, samples[2]
    series = {f"T{i}": row for i, row in enumerate(samples)}
    returns = make_returns_df(spark, **series)
    portfolios = make_portfolios_df(spark, (list(series), None, None))
    weights = allocation.minimum_variance_weights(
        returns, portfolios, members_per_task=members_per_task
    )
    assert_minimum_variance(weights.toPandas(), to_return_matrix(returns))


def test_solver_iterations_are_batched_across_large_portfolios(spark):
    rng = np.random.default_rng(11)
    samples = (rng.normal(0, 0.01, 90) + rng.normal(0, 0.01, (24, 90))).round(6)
    series = {f"T{i}": row for i, row in enumerate(samples)}
    returns = make_returns_df(spark, **series)
    tickers = list(series)
    specs = [
        (tickers, None, None),
        (tickers[:12], day(20), None),
        (tickers[9:], None, day(70)),
    ]
    specs += [(tickers, day(50), None)]

    def solve(num_copies: int) -> tuple[pd.DataFrame, int]:
        portfolios = make_portfolios_df(spark, *specs * num_copies)
        with recorded_work(spark) as metrics:
            weights = allocation.minimum_variance_weights(
                returns, portfolios, members_per_task=10
            )
            return weights.toPandas(), metrics.jobs

    (_, baseline_jobs), (weights, scaled_jobs), matrix = (
        solve(1),
        solve(5),
        to_return_matrix(returns),
    )
    assert scaled_jobs <= 1.1 * baseline_jobs and weights.portfolio_id.nunique() == 15
    for portfolio_id, complete_returns in enumerate(
        [matrix, matrix[tickers[:12]][20:], matrix[tickers[9:]][:70]], 1
    ):
        assert_minimum_variance(
            weights[weights.portfolio_id == portfolio_id], complete_returns
        )


def garch_losses(
    returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the GARCH(1,1) loss and next-day variance for each (alpha, beta) pair iteratively."""
    residuals = returns - returns.mean()
    target_variance = returns.var()
    variance = np.full(len(alpha), target_variance)
    loss = 0
    for residual in residuals:
        loss = loss + np.log(variance / target_variance) + residual**2 / variance
        variance = (
            target_variance * (1 - alpha - beta) + alpha * residual**2 + beta * variance
        )
    return loss / len(residuals), variance


def test_recovers_simulated_regimes_despite_outlier_and_gaps(spark):
    is_high_vol = np.repeat([False, True, False, True, False], [200, 60, 250, 90, 150])
    samples = (
        np.random.default_rng(8).normal(0, np.where(is_high_vol, 0.03, 0.01)).round(6)
    )
    samples[100], samples[300:320] = 99, 0
    other_series = {
        "FLAT": [0] * 50,
        "SHORT": [None, 0.1],
        "LONGER": [0.01, -0.01] * 450,
    }
    other_series |= {"QUIET": [0.002, -0.003] * 5, "WILD": [0.2, -0.3] * 5}
    returns = make_returns_df(spark, A=samples, **other_series)
    regimes_df = regimes.volatility_regimes(returns)
    ticker_pdf = regimes_df.where("ticker = 'A'").toPandas().sort_values("trade_date")

    assert ((ticker_pdf.regime == "rough") == is_high_vol).mean() > 0.95
    low_vol, high_vol = ticker_pdf.groupby("regime").regime_vol.first()
    assert 2 < high_vol / low_vol < 4
    assert set(values(regimes_df.where("ticker IN ('FLAT', 'QUIET')"), "regime")) == {
        "calm"
    }
    assert set(values(regimes_df.where("ticker IN ('SHORT', 'WILD')"), "regime")) == {
        "rough"
    }
    assert regimes_df.count() == returns.dropna().count()
    single_ticker_df = regimes.volatility_regimes(returns.where("ticker = 'A'"))
    assert_same_rows(single_ticker_df, regimes_df.where("ticker = 'A'"))


def test_forecasts_separate_low_and_high_volatility_despite_bad_prices(spark):
    rng = np.random.default_rng(10)
    split_date = dt.date(2023, 10, 1)
    daily_vols = {f"QUIET{n}": 0.005 for n in range(10)} | {
        f"WILD{n}": 0.04 for n in range(10)
    }
    closes = {
        ticker: np.exp(rng.normal(0, vol, 260).cumsum())
        for ticker, vol in daily_vols.items()
    }
    for series in closes.values():
        series[rng.choice(150, 3, replace=False)] *= [100, 0, np.nan]
    prices = make_prices_df(spark, **closes, FLAT=[5] * 260, NEW=[...] * 197 + [5, 4])

    volatility = outlook.forecast_volatility(prices, split_date).toPandas()
    ratio = volatility.predicted_vol / (volatility.ticker.map(daily_vols) * 252**0.5)
    assert ratio.dropna().between(0.6, 1.5).all()
    probabilities = (
        outlook.forecast_downside_risk(prices, split_date)
        .toPandas()
        .set_index("ticker")
        .probability
    )
    assert (
        probabilities.filter(like="QUIET").max()
        < probabilities.filter(like="WILD").min()
    )
    assert 0 < probabilities["NEW"] < 1


def assert_clusters_converged(assignments: pd.DataFrame) -> None:
    points = assignments[RANK_COLUMNS].to_numpy()
    centroids = assignments.groupby("cluster_id")[RANK_COLUMNS].mean()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assigned_distances = distances[np.arange(len(points)), assignments.cluster_id]
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.01
    assert (assigned_distances**2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_no_empty_clusters_when_most_tickers_are_identical(spark):
    identical = {f"FLAT{i}": [1, 1, 1] for i in range(2000)}
    distinct = {f"T{i}": [100, 100, 101 + i] for i in range(30)}
    assignments = profiles.cluster_risk_profiles(
        make_prices_df(spark, **identical, **distinct), min_days=3
    )
    assert_clusters_converged(assignments.toPandas())
