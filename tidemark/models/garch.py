"""A GARCH(1,1) volatility model per ticker (Bollerslev, 1986), with variance targeting.

In units of a ticker's sample variance, the conditional variance is ``1 + alpha * shock_sum``, where
``shock_sum`` is the sum of past shocks ``z ** 2 - 1``, each decayed by ``beta`` per day. The sums
for one ``beta`` can be reused for every ``alpha``, which makes a grid search of the whole feasible
region cheap. The likelihood often has several local maxima, so a local search is not sufficient.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import TRADING_DAYS_PER_YEAR
from tidemark.operators.panels import Panel, map_panels, pack_non_constant_series
from tidemark.runtime import spread

MAX_PERSISTENCE = 0.999

_GRID_STEP = 0.02
# Step sizes of the finer grids searched around the current best point after the coarse search.
_REFINEMENT_STEPS = (0.005, 0.00125)
_REFINEMENT_OFFSETS = np.arange(-4, 5)


def fit_garch(returns: DataFrame, min_days: int = 250) -> DataFrame:
    """Return the fitted ``alpha``, ``beta`` and ``loss``, and the annualised next-day volatility.

    The loss is the mean of ``ln(h) + z ** 2 / h`` over a ticker's standardised returns ``z`` and
    conditional variances ``h``. Tickers with fewer than ``min_days`` returns, or constant returns,
    are excluded.
    """
    schema = "ticker string, days bigint, alpha double, beta double, loss double, next_vol double"
    series = spread(pack_non_constant_series(returns, min_days), F.xxhash64("ticker"))
    return map_panels(series, _fit_panel, schema)


def _fit_panel(panel: Panel) -> dict:
    squared_returns = panel.standardised() ** 2
    fits = [
        _fit_series(row[present])
        for row, present in zip(squared_returns, panel.present)
    ]
    alpha, beta, loss, next_variance = np.array(fits).T
    return {
        "ticker": panel.tickers,
        "days": panel.counts(),
        "alpha": alpha,
        "beta": beta,
        "loss": loss,
        "next_vol": panel.deviations() * np.sqrt(TRADING_DAYS_PER_YEAR * next_variance),
    }


def _fit_series(squared_returns: np.ndarray) -> tuple[float, float, float, float]:
    # Single precision is enough to distinguish the local optima, and several times faster.
    grid = np.arange(0, 1, _GRID_STEP)
    _, alpha, beta = _grid_search(squared_returns.astype(np.float32), grid, grid)
    for step in _REFINEMENT_STEPS:
        alphas = alpha + step * _REFINEMENT_OFFSETS
        betas = beta + step * _REFINEMENT_OFFSETS
        loss, alpha, beta = _grid_search(
            squared_returns, alphas[alphas >= 0], betas[betas >= 0]
        )
    return (
        alpha,
        beta,
        loss,
        1 + alpha * _decayed_shock_sums(squared_returns, np.array([beta]))[0, -1],
    )


def _grid_search(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[float, float, float]:
    """Return ``(loss, alpha, beta)`` for the feasible pair with the lowest loss."""
    best = (np.inf, 0.0, 0.0)
    for beta, shock_sums in zip(betas, _decayed_shock_sums(squared_returns, betas)):
        feasible_alphas = alphas[alphas + beta <= MAX_PERSISTENCE]
        if len(feasible_alphas):
            variances = (
                feasible_alphas.astype(squared_returns.dtype)[:, None] * shock_sums[:-1]
            )
            variances += 1
            total_losses = np.reciprocal(variances) @ squared_returns + np.log(
                variances
            ).sum(axis=1)
            best_idx = total_losses.argmin()
            best = min(
                best,
                (
                    total_losses[best_idx] / len(squared_returns),
                    feasible_alphas[best_idx],
                    beta,
                ),
            )
    return best


def _decayed_shock_sums(squared_returns: np.ndarray, betas: np.ndarray) -> np.ndarray:
    """Return, per beta, the decayed sum of past shocks for each day and the day after the last.

    Uses a prefix scan in which each pass doubles the lookback.
    """
    shock_sums = np.zeros(
        (len(betas), len(squared_returns) + 1), dtype=squared_returns.dtype
    )
    shock_sums[:, 1:] = squared_returns - 1
    lag = 1
    while lag < len(squared_returns):
        # Round tiny weights to 0, since arithmetic on subnormal numbers is very slow.
        decay = (np.minimum(betas, 1) ** lag).round(30).astype(squared_returns.dtype)
        shock_sums[:, lag:] += decay[:, None] * shock_sums[:, :-lag]
        lag *= 2
    return shock_sums
