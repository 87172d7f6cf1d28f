"""Drawdowns from the running peak of a price series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import (
    TRADING_DAYS_PER_YEAR,
    drawdown_from_peak,
    is_positive,
    forward_filled_return,
)
from tidemark.functions.windows import (
    date_ordered_window,
    previous_close,
    running_peak,
    expanding_window,
)
from tidemark.operators.rolling import in_blocks
from tidemark.operators.series import priced_days, with_clean_closes
from tidemark.runtime import repartition_by_size

# The drawdown at which a ticker is considered to be in a bear market.
DEEP_DRAWDOWN_THRESHOLD = -0.2


def with_drawdown(prices: DataFrame) -> DataFrame:
    """Add ``peak_price``, the running maximum close, and ``drawdown``, the decline from it.

    A row with a missing close carries the peak forward and has a null drawdown.
    """
    return (
        with_clean_closes(prices)
        .withColumn("peak_price", running_peak())
        .withColumn("drawdown", drawdown_from_peak("close_price", "peak_price"))
    )


def with_return_and_drawdown(prices: DataFrame) -> DataFrame:
    """Add ``daily_return``, ``peak_price`` and ``drawdown`` in a single pass over each series."""
    window_cols = {"previous_close": previous_close(), "peak_price": running_peak()}
    metrics = {
        "daily_return": forward_filled_return("close_price", "previous_close"),
        "drawdown": drawdown_from_peak("close_price", "peak_price"),
    }
    windowed = with_clean_closes(prices).withColumns(window_cols)
    return windowed.withColumns(metrics).drop("previous_close")


def worst_drawdown(prices: DataFrame) -> DataFrame:
    """Return each ticker's maximum drawdown and the latest date it occurred, worst first."""
    trough = F.max(F.struct(-F.col("drawdown"), "trade_date"))
    return (
        with_drawdown(priced_days(prices))
        .groupBy("ticker")
        .agg(
            F.min("drawdown").alias("max_drawdown"),
            trough["trade_date"].alias("trough_date"),
        )
        .where(F.col("max_drawdown").isNotNull())
        .orderBy("max_drawdown", "ticker")
    )


def trailing_drawdowns(
    prices: DataFrame, window: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Compute the rolling ``high``, ``low`` and drawdowns over the last ``window`` positive closes.

    ``drawdown`` is the decline from that high, and ``max_drawdown`` is the largest peak-to-trough
    decline within the window's ``days``. Rows without a positive close are dropped, and each series
    starts with partial windows.

    The cost is independent of the window size because each window is split into the tail of one
    block and the head of the next. The maximum drawdown either lies within one of them or runs from
    the tail's high to the head's low.
    """
    close = F.col("close_price")
    block_keys = ["ticker", "block"]
    head_window = expanding_window(block_keys)
    reverse_window = Window.partitionBy(*block_keys).orderBy(F.desc("trade_date"))
    tail_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    forward_drawdown = drawdown_from_peak(F.least("tail_low", close), close)
    tail_high, tail_low, tail_drawdown = (
        F.lag(f"tail_{name}", window).over(date_ordered_window())
        for name in ("high", "low", "fall")
    )
    metrics = {
        "high": F.greatest("head_high", tail_high),
        "low": F.least("head_low", tail_low),
        "drawdown": drawdown_from_peak(close, F.greatest("head_high", tail_high)),
        "max_drawdown": F.least(
            "head_fall", tail_drawdown, drawdown_from_peak("head_low", tail_high)
        ),
    }
    return (
        in_blocks(
            repartition_by_size(prices, "ticker").where(is_positive(close)), window
        )
        .withColumns(
            {
                "head_high": F.max(close).over(head_window),
                "head_low": F.min(close).over(head_window),
            }
        )
        .withColumn(
            "head_fall", F.min(drawdown_from_peak(close, "head_high")).over(head_window)
        )
        .withColumns(
            {
                "tail_high": F.max(close).over(tail_window),
                "tail_low": F.min(close).over(tail_window),
            }
        )
        .withColumn("tail_fall", F.min(forward_drawdown).over(tail_window))
        .withColumns(metrics)
        .select("trade_date", "ticker", "close_price", "days", *metrics)
    )


def drawdown_episodes(prices: DataFrame) -> DataFrame:
    """Return each run of closes below the prior peak, with its trough, length and recovery date."""
    is_below_peak = F.col("close_price") < F.col("peak_price")
    last_peak_date = F.max(F.when(~is_below_peak, F.col("trade_date"))).over(
        expanding_window()
    )
    trough = F.max(F.struct(-F.col("close_price"), "trade_date"))
    peaks = (
        with_drawdown(priced_days(prices))
        .withColumn("peak_date", last_peak_date)
        .groupBy("ticker", "peak_date")
        .agg(
            trough["trade_date"].alias("trough_date"),
            F.count_if(is_below_peak).alias("days_under"),
            drawdown_from_peak(F.min("close_price"), F.max("close_price")).alias(
                "depth"
            ),
        )
    )
    next_peak_date = F.lead("peak_date").over(
        Window.partitionBy("ticker").orderBy("peak_date")
    )
    return (
        peaks.withColumn("recovery_date", next_peak_date)
        .where(F.col("days_under") > 0)
        .select(
            "ticker", "peak_date", "trough_date", "recovery_date", "days_under", "depth"
        )
    )
