"""Summary statistics per series, and a ranking based on them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.aggregates import earliest_value, latest
from tidemark.functions.folds import SummaryFold
from tidemark.functions.numeric import (
    RATIO_DECIMALS,
    TRADING_DAYS_PER_YEAR,
    annualise,
    unrounded_return,
    relative_change,
    round_half_even,
    to_fixed_point,
)
from tidemark.functions.windows import date_ordered_window, running_peak
from tidemark.operators.ordering import with_rank
from tidemark.operators.series import priced_days

CENT_PLACES = 2


def summarise(prices: DataFrame, periods: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Compute first and last close, total return, volatility, max drawdown and days per ticker.

    Missing closes are skipped rather than forward-filled, and volatility is the sample standard
    deviation of unrounded returns. It therefore differs from metrics based on stored daily returns.
    """
    valid_prices = priced_days(prices).withColumns(
        {
            "previous_close": F.lag("close_price").over(date_ordered_window()),
            "peak_price": running_peak(),
        }
    )
    aggregates = _summary_columns(
        dates=(F.min("trade_date"), F.max("trade_date")),
        closes=(earliest_value("close_price"), latest("close_price")),
        volatility=annualise(
            F.stddev_samp(unrounded_return("close_price", "previous_close")), periods
        ),
        deepest_fall=F.min(relative_change("close_price", "peak_price")),
        days=F.count("*"),
    )
    return valid_prices.groupBy("ticker").agg(*aggregates)


def summarise_arrays(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like ``summarise``, for packed series with arrays of ``days`` and finite ``closes``."""

    def to_price_struct(epoch_day: Column, close: Column) -> Column:
        date = F.date_from_unix_date(epoch_day)
        return F.struct(date.alias("trade_date"), close.alias("close_price"))

    states = series.withColumn(
        "state", SummaryFold().over(F.zip_with("days", "closes", to_price_struct))
    )
    return states.select(*by, *summary_columns_from_state(F.col("state")))


def summary_columns_from_state(state: Column) -> list[Column]:
    """Build the summary columns from a ``SummaryFold`` state."""
    variance = F.when(state["moves"] > 1, state["scatter"] / (state["moves"] - 1))
    return _summary_columns(
        dates=(state["first_date"], state["last_date"]),
        closes=(state["first_close"], state["last_close"]),
        volatility=annualise(F.sqrt(variance)),
        deepest_fall=state["deepest_fall"],
        days=state["days"],
    )


def rank_by_return_per_drawdown(summary: DataFrame) -> DataFrame:
    """Rank tickers that had a drawdown by total return per unit of maximum drawdown.

    Ties share a rank. The ratio uses fixed-point integers so that equal fractions tie exactly.
    """
    ratio = to_fixed_point("total_return", RATIO_DECIMALS) / -to_fixed_point(
        "max_drawdown", RATIO_DECIMALS
    )
    scored = summary.where(
        F.col("total_return").isNotNull() & (F.col("max_drawdown") < 0)
    ).select(
        "ticker",
        "total_return",
        "max_drawdown",
        ratio.alias("return_per_drawdown"),
        (-ratio).alias("best_first"),
    )
    ranked = with_rank(scored, "best_first").withColumn(
        "ranking", F.col("rows_below") + 1
    )
    return ranked.select(
        "ticker", "total_return", "max_drawdown", "return_per_drawdown", "ranking"
    )


def _summary_columns(
    dates: tuple[Column, Column],
    closes: tuple[Column, Column],
    volatility: Column,
    deepest_fall: Column,
    days: Column,
) -> list[Column]:
    """Round and alias the summary columns. ``dates`` and ``closes`` are (first, last) pairs."""
    first_close, last_close = closes
    return [
        dates[0].alias("start_date"),
        dates[1].alias("end_date"),
        round_half_even(first_close, CENT_PLACES).alias("start_price"),
        round_half_even(last_close, CENT_PLACES).alias("end_price"),
        round_half_even(relative_change(last_close, first_close), RATIO_DECIMALS).alias(
            "total_return"
        ),
        round_half_even(volatility, RATIO_DECIMALS).alias("annual_vol"),
        round_half_even(deepest_fall, RATIO_DECIMALS).alias("max_drawdown"),
        days.alias("trading_days"),
    ]
