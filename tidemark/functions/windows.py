"""Window specifications for daily series.

A series has at most one row per date, so its window partition is bounded by the calendar (about
25,000 rows a century) however large the table grows. Inputs without that guarantee, such as raw
quotes and ingested lines, are reduced to one row per date before these windows are applied.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

TICKER_KEY = ("ticker",)


def date_ordered_window(by: Sequence[str] = TICKER_KEY) -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending ``trade_date``."""
    return Window.partitionBy(*by).orderBy("trade_date")


def expanding_window(by: Sequence[str] = TICKER_KEY) -> WindowSpec:
    """Return a window over the current row and all preceding rows."""
    return date_ordered_window(by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def before(by: Sequence[str] = TICKER_KEY) -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    return date_ordered_window(by).rowsBetween(Window.unboundedPreceding, -1)


def full_series_window(by: Sequence[str] = TICKER_KEY) -> WindowSpec:
    """Return an unordered window over every row of the series."""
    return Window.partitionBy(*by)


def previous_close(by: Sequence[str] = TICKER_KEY) -> Column:
    """Return the latest non-null ``close_price`` before the current row."""
    return F.last("close_price", ignorenulls=True).over(before(by))


def running_peak() -> Column:
    """Return the maximum ``close_price`` up to and including the current row."""
    return F.max("close_price").over(expanding_window())
