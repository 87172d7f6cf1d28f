"""The common factor of all tickers' returns, computed as the first principal component.

With Z the ticker-by-day matrix of standardised returns, the loadings are the top eigenvector of
the ticker-by-ticker matrix Z Z'. That matrix is never materialised. The day-by-day Gram matrix
Z' Z has the same eigenvalue, is a sum over tickers, and is bounded in size by the calendar. Its top
eigenvector is the factor's return series, and a ticker's loading is its projection on that series.
"""

import numpy as np
from pyspark.sql import DataFrame

from tidemark.operators.panels import (
    Panel,
    map_panels,
    pack_non_constant_series,
    packed_calendar,
    sum_over_panels,
)
from tidemark.runtime import materialize

_LOADINGS_SCHEMA = "ticker string, loading double, explained_share double"
_VECTORS_PER_PASS = 64
_TOLERANCE = 1e-12


def principal_factor(returns: DataFrame, min_days: int = 60) -> DataFrame:
    """Compute each ticker's ``loading`` on the common factor and the explained variance ratio.

    The loading vector has unit norm and a non-negative sum. Missing returns are imputed with the
    ticker's mean. Tickers with fewer than ``min_days`` returns, or constant returns, are excluded.
    """
    series = materialize(pack_non_constant_series(returns, min_days))
    calendar, returns_per_day = packed_calendar(series)
    if not len(calendar):
        return returns.sparkSession.createDataFrame([], _LOADINGS_SCHEMA)

    eigenvalue, factor = _top_eigenpair(series, calendar)
    # Every standardised series has a sum of squares equal to its length.
    explained_share = eigenvalue / returns_per_day.sum()

    def compute_loadings(panel: Panel) -> dict:
        loading = panel.standardised() @ factor / np.sqrt(eigenvalue)
        explained_shares = np.full_like(loading, explained_share)
        return {
            "ticker": panel.tickers,
            "loading": loading,
            "explained_share": explained_shares,
        }

    return map_panels(series, compute_loadings, _LOADINGS_SCHEMA, calendar)


def _multiply_gram_matrix(
    series: DataFrame, calendar: np.ndarray, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``Z' Z block`` and the sum of Z's rows."""

    def compute_partial_products(panel: Panel) -> np.ndarray:
        standardised = panel.standardised()
        return np.vstack(
            [(standardised @ block).T @ standardised, standardised.sum(axis=0)]
        )

    summed = sum_over_panels(series, compute_partial_products, calendar)
    return summed[:-1].T, summed[-1]


def _top_eigenpair(series: DataFrame, calendar: np.ndarray) -> tuple[float, np.ndarray]:
    """Run block Lanczos iteration, which needs only a few calendar-length vectors per pass."""
    basis = gram_products = np.empty((len(calendar), 0))
    next_block = np.random.default_rng(0).standard_normal(
        (len(calendar), _VECTORS_PER_PASS)
    )
    while True:
        block = np.linalg.qr(np.hstack([basis, next_block])).Q[:, basis.shape[1] :]
        next_block, market_returns = _multiply_gram_matrix(series, calendar, block)
        basis = np.hstack([basis, block])
        gram_products = np.hstack([gram_products, next_block])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_products)
        factor = basis @ eigenvectors[:, -1]
        residual = np.linalg.norm(
            gram_products @ eigenvectors[:, -1] - eigenvalues[-1] * factor
        )
        if residual <= _TOLERANCE * eigenvalues[-1] or basis.shape[1] == len(calendar):
            return eigenvalues[-1], _align_sign(factor, market_returns)


def _align_sign(vector: np.ndarray, direction: np.ndarray) -> np.ndarray:
    return vector if vector @ direction >= 0 else -vector
