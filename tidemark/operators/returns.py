"""Daily and cumulative returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.aggregates import growth, growth_to_return
from tidemark.functions.numeric import forward_filled_return, simple_return
from tidemark.functions.windows import (
    TICKER_KEY,
    date_ordered_window,
    previous_close,
    expanding_window,
    full_series_window,
)
from tidemark.operators.calendar import with_day_numbers
from tidemark.operators.series import drop_null_returns, with_clean_closes


def with_daily_return(prices: DataFrame, by: Sequence[str] = TICKER_KEY) -> DataFrame:
    """Add ``daily_return`` to every price row, forward-filling missing closes.

    A day with a missing close has a return of 0, and the next priced day reflects the full change.
    The return is null up to and including a series' first close, and after a close of zero.
    """
    return (
        with_clean_closes(prices)
        .withColumn("previous_close", previous_close(by))
        .withColumn(
            "daily_return", forward_filled_return("close_price", "previous_close")
        )
        .drop("previous_close")
    )


def daily_returns(prices: DataFrame) -> DataFrame:
    """Convert a price table to a return table, row for row, forward-filling missing closes."""
    return with_daily_return(prices).select("trade_date", "ticker", "daily_return")


def unpadded_returns(prices: DataFrame) -> DataFrame:
    """Compute one-day returns on the shared calendar without forward-filling.

    The return is null on a day with a missing close and on the following day.
    """
    is_consecutive_day = (
        F.lag("day_no").over(date_ordered_window()) == F.col("day_no") - 1
    )
    prior_close = F.when(
        is_consecutive_day, F.lag("close_price").over(date_ordered_window())
    )
    daily_return = simple_return("close_price", "previous_close")
    return (
        with_day_numbers(with_clean_closes(prices))
        .withColumn("previous_close", prior_close)
        .select("trade_date", "ticker", daily_return.alias("daily_return"))
    )


def cumulative_returns(returns: DataFrame) -> DataFrame:
    """Compute each ticker's compounded return since its first price, on every day with a return."""
    return (
        drop_null_returns(returns)
        .withColumn("growth", growth("daily_return").over(expanding_window()))
        .withColumn("cumulative_return", growth_to_return("growth"))
        .select("trade_date", "ticker", "daily_return", "cumulative_return")
    )


def best_worst_days(returns: DataFrame) -> DataFrame:
    """Find each ticker's highest (``Best``) and lowest (``Worst``) return days, including ties."""
    extremes = drop_null_returns(returns).withColumns(
        {
            "Best": F.max("daily_return").over(full_series_window()),
            "Worst": F.min("daily_return").over(full_series_window()),
        }
    )
    id_cols = ["ticker", "trade_date", "daily_return"]
    return (
        extremes.unpivot(id_cols, ["Best", "Worst"], "type", "extreme")
        .where(F.col("daily_return") == F.col("extreme"))
        .select("ticker", "type", "trade_date", "daily_return")
    )
