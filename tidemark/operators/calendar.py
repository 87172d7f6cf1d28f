"""The shared trading calendar: every date on which any ticker has a row.

The calendar grows by at most 366 rows a year regardless of the number of tickers, so it is safe
to broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import forward_filled_return
from tidemark.functions.windows import (
    before,
    date_ordered_window,
    previous_close,
    expanding_window,
)
from tidemark.operators.series import with_clean_closes


def trading_calendar(prices: DataFrame) -> DataFrame:
    """Return each distinct ``trade_date`` with its zero-based index ``day_no``."""
    dates = prices.select("trade_date").distinct().coalesce(1)
    sorted_dates = dates.agg(F.sort_array(F.collect_list("trade_date")).alias("dates"))
    return sorted_dates.select(F.posexplode("dates").alias("day_no", "trade_date"))


def with_day_numbers(prices: DataFrame) -> DataFrame:
    """Add ``day_no`` from the trading calendar derived from ``prices``."""
    return prices.join(F.broadcast(trading_calendar(prices)), "trade_date")


def forward_fill(prices: DataFrame) -> DataFrame:
    """Add ``filled_price``: the ticker's latest finite close up to and including each row."""
    filled_price = F.last("close_price", ignorenulls=True).over(expanding_window())
    return with_clean_closes(prices).withColumn("filled_price", filled_price)


def align_to_calendar(
    prices: DataFrame,
    tickers: DataFrame | None = None,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Return one row per ``calendar`` date and ticker in ``tickers``, by default from ``prices``.

    ``was_stored`` is true for input rows and false for generated ones, whose ``close_price`` is
    null. ``previous_close`` is the ticker's latest finite close before the date, ``previous_date``
    the date of that close, and ``daily_return`` the return since then, which is 0 on a gap day.

    Each input row is exploded into the dates up to the ticker's next input row, and the first row
    also into all earlier dates. Only input rows are shuffled and sorted, never generated ones.
    """
    if calendar is None:
        calendar = trading_calendar(prices)
    indexed_prices = with_clean_closes(prices).join(F.broadcast(calendar), "trade_date")
    if tickers is not None:
        indexed_prices = indexed_prices.join(tickers, "ticker", "right")

    close = F.col("close_price")
    day_no = F.col("day_no")
    priced_date = F.when(close.isNotNull(), F.col("trade_date"))
    day_ranges = indexed_prices.select(
        "ticker",
        "close_price",
        priced_date.alias("priced_date"),
        previous_close().alias("earlier_close"),
        F.max(priced_date).over(before()).alias("earlier_date"),
        day_no.alias("stored_no"),
        F.when(F.lag(day_no).over(date_ordered_window()).isNull(), 0)
        .otherwise(day_no)
        .alias("from_no"),
        F.lead(day_no).over(date_ordered_window()).alias("next_no"),
    )
    end_day_no = F.coalesce(
        F.col("next_no") - 1, calendar.agg(F.max("day_no")).scalar()
    )
    exploded = day_ranges.withColumn(
        "day_no", F.explode(F.sequence("from_no", end_day_no))
    )

    was_stored = day_no.eqNullSafe(F.col("stored_no"))
    is_after_stored = day_no > F.col("stored_no")
    aligned = exploded.join(F.broadcast(calendar), "day_no").select(
        "trade_date",
        "ticker",
        F.when(was_stored, close).alias("close_price"),
        was_stored.alias("was_stored"),
        F.coalesce(F.when(is_after_stored, close), "earlier_close").alias(
            "previous_close"
        ),
        F.coalesce(F.when(is_after_stored, F.col("priced_date")), "earlier_date").alias(
            "previous_date"
        ),
    )
    return aligned.withColumn(
        "daily_return", forward_filled_return(close, "previous_close")
    )


def align_and_fill(prices: DataFrame) -> DataFrame:
    """Align every ticker to the calendar and forward-fill its price and that price's date."""
    priced_date = F.when(F.col("close_price").isNotNull(), F.col("trade_date"))
    return align_to_calendar(prices).select(
        "trade_date",
        "ticker",
        "close_price",
        F.coalesce("close_price", "previous_close").alias("filled_price"),
        F.coalesce(priced_date, "previous_date").alias("price_date"),
        "was_stored",
    )
