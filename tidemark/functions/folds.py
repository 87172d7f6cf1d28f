"""Price series metrics computed as folds that update a state with each close.

A fold runs over an array of days within one row, so it needs no shuffle and no Python UDF, and it
can be resumed later from a stored state. A day is a struct of ``trade_date`` and a finite
``close_price``.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.numeric import (
    drawdown_from_peak,
    unrounded_return,
    relative_change,
    simple_return,
)


class Fold(ABC):
    """Base class for folds. The state has SQL type ``state_type`` and starts out null."""

    state_type: str

    @abstractmethod
    def step(self, state: Column, date: Column, close: Column) -> list[Column]:
        """Return the state fields after processing one close."""

    def over(self, days: Column, state: Column | None = None) -> Column:
        """Fold a date-ordered array of ``days``, resuming from ``state`` if given."""

        def merge(acc: Column, day: Column) -> Column:
            fields = self.step(acc, day["trade_date"], day["close_price"])
            return F.struct(*fields).cast(self.state_type)

        return F.aggregate(days, F.lit(state).cast(self.state_type), merge)


class SummaryFold(Fold):
    """Track the first and last close, maximum drawdown and running moments of unrounded returns."""

    state_type = (
        "struct<days: bigint, first_date: date, first_close: double, last_date: date, "
        "last_close: double, peak: double, deepest_fall: double, "
        "moves: bigint, mean: double, scatter: double>"
    )

    def step(self, state: Column, date: Column, close: Column) -> list[Column]:
        peak = F.greatest(state["peak"], close)
        daily_return = unrounded_return(close, state["last_close"])
        return_count = F.coalesce(
            state["moves"] + daily_return.isNotNull().cast("bigint"), F.lit(0)
        )
        # Welford's update. A null return makes it null, which leaves the moments unchanged.
        delta = daily_return - state["mean"]
        mean_step = F.try_divide(delta, return_count)
        return [
            F.coalesce(state["days"] + 1, F.lit(1)),
            F.coalesce(state["first_date"], date),
            F.coalesce(state["first_close"], close),
            date,
            close,
            peak,
            F.least(state["deepest_fall"], relative_change(close, peak)),
            return_count,
            F.coalesce(state["mean"] + mean_step, state["mean"], F.lit(0.0)),
            F.coalesce(
                state["scatter"] + delta * (delta - mean_step),
                state["scatter"],
                F.lit(0),
            ),
        ]


@dataclass(frozen=True)
class RecentReturnsFold(Fold):
    """Track the last ``count`` daily returns and the date of the latest one."""

    count: int
    state_type = "struct<last_close: double, as_of: date, returns: array<double>>"

    def step(self, state: Column, date: Column, close: Column) -> list[Column]:
        daily_return = simple_return(close, state["last_close"])
        returns = state["returns"]
        slice_start = F.when(F.size(returns) < self.count, 1).otherwise(2)
        updated_returns = F.array_append(
            F.slice(returns, slice_start, self.count), daily_return
        )
        return [
            close,
            F.when(daily_return.isNotNull(), date).otherwise(state["as_of"]),
            F.coalesce(
                F.when(daily_return.isNotNull(), updated_returns), returns, F.array()
            ),
        ]


@dataclass(frozen=True)
class DrawdownCrossingsFold(Fold):
    """Collect the days on which the drawdown crosses from above ``threshold`` to at or below it."""

    threshold: float
    state_type = (
        "struct<peak: double, is_deep: boolean, "
        "crossings: array<struct<trade_date: date, drawdown: double>>>"
    )

    def step(self, state: Column, date: Column, close: Column) -> list[Column]:
        peak = F.greatest(state["peak"], close)
        crossings = state["crossings"]
        drawdown = drawdown_from_peak(close, peak)
        is_breached = F.coalesce(drawdown <= self.threshold, F.lit(False))
        crossing = F.array(
            F.struct(date.alias("trade_date"), drawdown.alias("drawdown"))
        )
        updated_crossings = F.when(
            is_breached & ~state["is_deep"], F.concat(crossings, crossing)
        )
        return [peak, is_breached, F.coalesce(updated_crossings, crossings, F.array())]
