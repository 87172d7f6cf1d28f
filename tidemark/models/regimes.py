"""Volatility regimes per ticker, from a two-state hidden Markov model (Hamilton, 1989).

Returns follow a Student t distribution whose scale depends on the state. Its heavy tails absorb
isolated jumps, so the states represent persistent regimes. Each ticker gets its own model, fitted
by expectation maximisation; within a task, the fit is vectorised over a panel of tickers.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import annualise
from tidemark.operators.panels import Panel, map_panels, pack_returns

_ITERATIONS = 20
_DEGREES_OF_FREEDOM = 6.0
# Prior probability of staying in the same state for another day, and the prior's weight as a
# pseudo-count of observed days.
_PRIOR_SELF_TRANSITION = 0.97
_PRIOR_DAYS = 20.0
# Prior median absolute return. It lets a short history be labelled rough relative to the market.
_PRIOR_RETURN_SIZE = 0.01
# Prior squared scales of the calm and rough states, in units of the median squared return.
_PRIOR_SCALES = np.array([[1.3], [6.0]])
_PRIOR_SCALE_DAYS = 5.0
# Split panels to limit memory use, as a fit holds about thirty panel-sized matrices at once.
_PANEL_SPLITS = 4


def volatility_regimes(returns: DataFrame) -> DataFrame:
    """Label each return's ``regime`` as ``calm`` (low volatility) or ``rough`` (high volatility).

    ``rough_probability`` is smoothed over the ticker's whole history, including later days.
    ``regime_vol`` is the model's annualised volatility for the day's regime. A ticker whose returns
    are all zero is labelled calm.
    """
    schema = (
        "trade_date date, ticker string, daily_return double, "
        "rough_probability double, regime_deviation double"
    )
    scored_returns = map_panels(
        pack_returns(returns), _label_panel, schema, pieces=_PANEL_SPLITS
    )
    return scored_returns.select(
        "trade_date",
        "ticker",
        "daily_return",
        F.when(F.col("rough_probability") > 0.5, "rough")
        .otherwise("calm")
        .alias("regime"),
        "rough_probability",
        annualise("regime_deviation").alias("regime_vol"),
    )


def _label_panel(panel: Panel) -> dict:
    ticker_idx, day_idx = np.nonzero(panel.present)
    step_idx = panel.present.cumsum(axis=1)[ticker_idx, day_idx] - 1
    squares = np.zeros((step_idx.max() + 1, len(panel.tickers)))
    squares[step_idx, ticker_idx] = panel.values[ticker_idx, day_idx] ** 2

    p_rough = np.zeros_like(squares)
    stddevs = np.tile(panel.deviations(), (2, 1))
    can_fit = squares.any(axis=0)
    if can_fit.any():
        observations = np.ascontiguousarray(squares[:, can_fit])
        p_rough[:, can_fit], stddevs[:, can_fit] = _fit_hmm(
            observations, panel.counts()[can_fit]
        )

    probability = p_rough[step_idx, ticker_idx].clip(0, 1).round(6)
    return {
        "trade_date": pa.array(panel.days[day_idx], pa.date32()),
        "ticker": panel.tickers.take(ticker_idx),
        "daily_return": panel.values[ticker_idx, day_idx],
        "rough_probability": probability,
        "regime_deviation": stddevs[(probability > 0.5).astype(int), ticker_idx].round(
            9
        ),
    }


def _fit_hmm(squares: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return P(rough) by step and series, and each series' standard deviation in both states.

    A return of exactly zero is a padded gap or a stale price. It is treated as missing; otherwise
    the calm state's variance would collapse to zero.
    """
    observed = squares > 0
    has_next = np.arange(1, len(squares))[:, None] < lengths
    sample_weight = observed.sum(axis=0) / (observed.sum(axis=0) + _PRIOR_DAYS)
    sample_median = np.nanmedian(np.where(observed, squares, np.nan), axis=0)
    scales = prior_scales = (
        _PRIOR_SCALES
        * sample_median**sample_weight
        * _PRIOR_RETURN_SIZE ** (2 - 2 * sample_weight)
    )
    p_self_transition = np.full_like(scales, _PRIOR_SELF_TRANSITION)
    for _ in range(_ITERATIONS):
        t_weights = 1 / (1 + squares / (_DEGREES_OF_FREEDOM * scales[:, None]))
        kernel_ratio = (t_weights[1] / t_weights[0]) ** ((_DEGREES_OF_FREEDOM + 1) / 2)
        likelihood_ratios = np.sqrt(scales[0] / scales[1]) * kernel_ratio
        p_rough, p_both_rough = _forward_backward(
            np.where(observed, likelihood_ratios, 1.0), p_self_transition
        )

        posteriors = np.stack([1 - p_rough, p_rough])
        self_transitions = np.stack(
            [1 - p_rough[:-1] - p_rough[1:] + p_both_rough, p_both_rough]
        )
        p_self_transition = (
            (self_transitions * has_next).sum(axis=1)
            + _PRIOR_DAYS * _PRIOR_SELF_TRANSITION
        ) / ((posteriors[:, :-1] * has_next).sum(axis=1) + _PRIOR_DAYS)
        scatter = (
            (posteriors * t_weights * squares).sum(axis=1)
            * (_DEGREES_OF_FREEDOM + 1)
            / _DEGREES_OF_FREEDOM
        )
        effective_days = (posteriors * observed).sum(axis=1) + _PRIOR_SCALE_DAYS
        scales = np.sort(
            (scatter + _PRIOR_SCALE_DAYS * prior_scales) / effective_days, axis=0
        )
    return p_rough, np.sqrt(scales * _DEGREES_OF_FREEDOM / (_DEGREES_OF_FREEDOM - 2))


def _forward_backward(
    likelihood_ratios: np.ndarray, p_self_transition: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed probability of the rough state at each step, and jointly with the next.

    ``likelihood_ratios`` is each return's likelihood in the rough state over that in the calm one.
    """
    p_calm_to_rough = 1 - p_self_transition[0]
    p_rough_to_rough = p_self_transition[1]
    persistence = p_rough_to_rough - p_calm_to_rough
    predicted = np.empty_like(likelihood_ratios)
    filtered = np.empty_like(likelihood_ratios)
    prior = p_calm_to_rough / (1 - persistence)
    for step, likelihood_ratio in enumerate(likelihood_ratios):
        predicted[step] = prior
        unnormalized = prior * likelihood_ratio
        filtered[step] = unnormalized / (unnormalized + 1 - prior)
        prior = p_calm_to_rough + persistence * filtered[step]

    p_given_next_rough = filtered[:-1] * p_rough_to_rough / predicted[1:]
    p_given_next_calm = filtered[:-1] * (1 - p_rough_to_rough) / (1 - predicted[1:])
    smoother_gain = p_given_next_rough - p_given_next_calm
    smoothed = filtered.copy()
    for step in reversed(range(len(likelihood_ratios) - 1)):
        smoothed[step] = (
            p_given_next_calm[step] + smoother_gain[step] * smoothed[step + 1]
        )
    return smoothed, p_given_next_rough * smoothed[1:]
