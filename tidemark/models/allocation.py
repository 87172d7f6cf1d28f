"""Long-only minimum-variance portfolio weights.

Minimising ``w'Cw`` over weights that are non-negative and sum to 1 is equivalent to minimising
``x'Cx / 2 - sum(x)`` over non-negative raw weights ``x`` and normalising them to sum to 1. Both
solvers here work on raw weights and converge to the exact optimum.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import TRADING_DAYS_PER_YEAR
from tidemark.operators.membership import partition_by_portfolio, member_list
from tidemark.operators.panels import (
    Panel,
    matrix_to_list_column,
    list_column_to_matrix,
    sum_arrays,
)
from tidemark.operators.portfolios import member_returns, filter_complete_dates
from tidemark.operators.series import stack
from tidemark.runtime import spread
from tidemark.sources.parquet import stage

# Added to the covariance diagonal to keep the optimum unique with constant or duplicate series.
RIDGE = 1e-6

# Portfolios up to this size are solved in a single task; larger ones use the distributed solver.
MEMBERS_PER_TASK = 2048

_WEIGHTS_SCHEMA = "portfolio_id bigint, ticker string, complete_days bigint, weight double, annual_vol double"
_TOLERANCE = 1e-9
_STEP_SIZES = np.concatenate(
    [np.linspace(1, 0.1, 10), 0.1 * 0.7 ** np.arange(1, 80), [0.0]]
)


def minimum_variance_weights(
    returns: DataFrame,
    portfolios: DataFrame,
    min_days: int = 60,
    members_per_task: int = MEMBERS_PER_TASK,
) -> DataFrame:
    """Compute each member's minimum-variance weight and the portfolio's annualised volatility.

    Only members with a return in the period are included. Covariances use the complete dates, on
    which all those members have a return. Portfolios with fewer than ``min_days`` complete dates
    are excluded.
    """

    def solve(series: pa.Table) -> pa.Table:
        return pa.table(_solve_in_task(series, min_days))

    is_large = F.size(member_list()) > members_per_task
    small_returns = spread(
        member_returns(returns, portfolios.where(~is_large)), "portfolio_id"
    )
    results = [
        small_returns.groupBy("portfolio_id").applyInArrow(solve, _WEIGHTS_SCHEMA)
    ]
    large_portfolios = portfolios.where(is_large)
    if not large_portfolios.isEmpty():
        series = filter_complete_dates(
            member_returns(returns, large_portfolios), min_days
        )
        results.append(_solve_distributed(series))
    return stack(results)


def _build_result(
    portfolio_id: int,
    tickers: pa.Array,
    num_days: int,
    weights: np.ndarray,
    variance: float,
) -> dict:
    return {
        "portfolio_id": np.full(len(tickers), portfolio_id),
        "ticker": tickers,
        "complete_days": np.full(len(tickers), num_days),
        "weight": weights,
        "annual_vol": np.full(len(tickers), np.sqrt(TRADING_DAYS_PER_YEAR * variance)),
    }


def _scale_returns(values: np.ndarray) -> np.ndarray:
    """Centre and scale complete-date returns so the dot product of two rows is their covariance."""
    return (values - values.mean(axis=1, keepdims=True)) / np.sqrt(values.shape[1])


def _solve_in_task(series: pa.Table, min_days: int) -> dict:
    portfolio_id = series["portfolio_id"][0].as_py()
    panel = Panel.of(series.sort_by("ticker"))
    is_complete = panel.present.all(axis=0)
    if is_complete.sum() < min_days:
        return _build_result(portfolio_id, panel.tickers[:0], 0, np.empty(0), 0.0)
    scaled_returns = _scale_returns(panel.values[:, is_complete])
    covariance = scaled_returns @ scaled_returns.T + RIDGE * np.eye(len(scaled_returns))
    raw_weights = _solve_active_set(covariance)
    weights = raw_weights / raw_weights.sum()
    variance = weights @ covariance @ weights
    return _build_result(
        portfolio_id, panel.tickers, is_complete.sum(), weights, variance
    )


def _solve_active_set(covariance: np.ndarray) -> np.ndarray:
    """Run the Lawson-Hanson active set method, adding all improving members at once."""
    raw_weights = np.zeros(len(covariance))
    while True:
        can_improve = (raw_weights == 0) & (covariance @ raw_weights < 1 - _TOLERANCE)
        if not can_improve.any():
            return raw_weights
        new_weights = _solve_active_subproblem(
            covariance, raw_weights, (raw_weights > 0) | can_improve
        )
        # At a subproblem's optimum, the objective is minus half the sum of the raw weights.
        if new_weights.sum() <= raw_weights.sum():
            return raw_weights
        raw_weights = new_weights


def _solve_active_subproblem(
    covariance: np.ndarray, raw_weights: np.ndarray, active: np.ndarray
) -> np.ndarray:
    """Step toward the optimum over the ``active`` members, dropping those that reach zero."""
    while True:
        target = np.zeros_like(raw_weights)
        target[active] = np.linalg.solve(
            covariance[np.ix_(active, active)], np.ones(active.sum())
        )
        negative_idx = np.flatnonzero(target < 0)
        if not len(negative_idx):
            return target
        max_steps = raw_weights[negative_idx] / (
            raw_weights[negative_idx] - target[negative_idx]
        )
        raw_weights = np.maximum(
            raw_weights + max_steps.min() * (target - raw_weights), 0
        )
        active[negative_idx[max_steps == max_steps.min()]] = False


def _solve_distributed(series: DataFrame) -> DataFrame:
    """Run Newton's method on each portfolio's return series, whose length the calendar bounds.

    Given that series (``mix``), each member's raw weight depends only on its own returns, so every
    step is a sum over members (Keerthi and DeCoste, 2005). All portfolios iterate together, and
    each is removed from the loop once it has converged.
    """
    members = F.sort_array(F.collect_list(F.struct("ticker", "returns"))).alias(
        "members"
    )
    partitions = stage(
        partition_by_portfolio(series)
        .groupBy("portfolio_id", "part", "complete_days")
        .agg(members)
    )
    pending = partitions.groupBy("portfolio_id").agg(
        F.max("part").alias("last_part"),
        F.array_repeat(F.lit(0.0), F.max("complete_days").cast("int")).alias("mix"),
    )
    converged = []
    while not (converged and pending.isEmpty()):
        with_target = _update_states(
            pending, partitions, _hessian_terms, _newton_target, "target array<double>"
        )
        updated = _update_states(
            with_target,
            partitions,
            _sum_squared_weights,
            _select_best_step,
            "mix array<double>, gain double",
        )
        converged.append(updated.where(F.col("gain") <= _TOLERANCE))
        pending = updated.where(F.col("gain") > _TOLERANCE)
    with_totals = _update_states(
        stack(converged),
        partitions,
        _normalization_sums,
        _total_and_variance,
        "total double, variance double",
    )
    return _map_parts(with_totals, partitions, _normalize_weights, _WEIGHTS_SCHEMA)


def _map_parts(
    states: DataFrame,
    partitions: DataFrame,
    map_fn: Callable[[dict, pa.Array, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to the state, tickers and scaled returns of each portfolio partition."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for state, members in zip(
                batch.drop_columns("members").to_pylist(), batch["members"]
            ):
                tickers, returns = members.values.flatten()
                yield pa.record_batch(
                    map_fn(
                        state, tickers, _scale_returns(list_column_to_matrix(returns))
                    )
                )

    replicated_states = states.withColumn(
        "part", F.explode(F.sequence(F.lit(0), "last_part"))
    )
    join_keys = ["portfolio_id", "part"]
    return (
        spread(partitions, *join_keys)
        .join(replicated_states, join_keys)
        .mapInArrow(map_batches, schema)
    )


def _update_states(
    states: DataFrame,
    partitions: DataFrame,
    partial_fn: Callable[[dict, np.ndarray], np.ndarray],
    finalize_fn: Callable[[dict, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Sum ``partial_fn`` over each state's partitions and add the columns from ``finalize_fn``."""

    def compute_partial_rows(state: dict, _: pa.Array, risks: np.ndarray) -> dict:
        matrix = np.atleast_2d(partial_fn(state, risks))
        portfolio_ids = np.full(len(matrix), state["portfolio_id"])
        return {
            "portfolio_id": portfolio_ids,
            "row": np.arange(len(matrix)),
            "cells": matrix_to_list_column(matrix),
        }

    def finalize_group(state: pa.Table, rows: pa.Table) -> pa.Table:
        [state_row] = state.to_pylist()
        updates = finalize_fn(
            state_row, list_column_to_matrix(rows.sort_by("row")["cells"])
        )
        return pa.Table.from_pylist(
            [{"portfolio_id": state_row["portfolio_id"]} | updates]
        )

    row_schema = "portfolio_id bigint, row bigint, cells array<double>"
    rows = _map_parts(states, partitions, compute_partial_rows, row_schema)
    sums = rows.groupBy("portfolio_id", "row").agg(sum_arrays("cells").alias("cells"))
    cogrouped = states.groupBy("portfolio_id").cogroup(sums.groupBy("portfolio_id"))
    updates = cogrouped.applyInArrow(finalize_group, f"portfolio_id bigint, {schema}")
    return stage(states.drop(*updates.columns[1:]).join(updates, "portfolio_id"))


def _unnormalized_weights(
    risks: np.ndarray, portfolio_returns: np.ndarray
) -> np.ndarray:
    """Return the raw weights, multiplied by ``RIDGE``, for each column of ``portfolio_returns``."""
    return np.maximum(1 - risks @ portfolio_returns, 0)


def _hessian_terms(state: dict, risks: np.ndarray) -> np.ndarray:
    active_returns = risks[_unnormalized_weights(risks, state["mix"]) > 0]
    return np.vstack([active_returns.T @ active_returns, active_returns.sum(axis=0)])


def _newton_target(_: dict, summed: np.ndarray) -> dict:
    return {
        "target": np.linalg.solve(
            summed[:-1] + RIDGE * np.eye(summed.shape[1]), summed[-1]
        )
    }


def _line_search_candidates(state: dict) -> np.ndarray:
    """Return one column per step size from ``mix`` towards ``target``; the last is a zero step."""
    portfolio_returns = np.array(state["mix"])
    return portfolio_returns[:, None] + np.outer(
        state["target"] - portfolio_returns, _STEP_SIZES
    )


def _sum_squared_weights(state: dict, risks: np.ndarray) -> np.ndarray:
    return (_unnormalized_weights(risks, _line_search_candidates(state)) ** 2).sum(
        axis=0
    )


def _select_best_step(state: dict, summed: np.ndarray) -> dict:
    """Return the best line search candidate and its relative reduction of the objective."""
    candidates = _line_search_candidates(state)
    objective = summed[0] + RIDGE * (candidates**2).sum(axis=0)
    return {
        "mix": candidates[:, objective.argmin()],
        "gain": 1 - objective.min() / objective[-1],
    }


def _normalization_sums(state: dict, risks: np.ndarray) -> np.ndarray:
    raw_weights = _unnormalized_weights(risks, state["mix"])
    return np.array(
        [raw_weights.sum(), raw_weights @ raw_weights, *(raw_weights @ risks)]
    )


def _total_and_variance(_: dict, summed: np.ndarray) -> dict:
    total, sum_squares, *weighted_returns = summed[0]
    return {
        "total": total,
        "variance": (np.dot(weighted_returns, weighted_returns) + RIDGE * sum_squares)
        / total**2,
    }


def _normalize_weights(state: dict, tickers: pa.Array, risks: np.ndarray) -> dict:
    weights = _unnormalized_weights(risks, state["mix"]) / state["total"]
    return _build_result(
        state["portfolio_id"], tickers, risks.shape[1], weights, state["variance"]
    )
