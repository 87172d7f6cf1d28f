"""Date and timestamp expressions. All results are independent of the session time zone."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.numeric import as_column


def date_literals(dates: Iterable[dt.date | None]) -> list[Column]:
    """Build date literals from ISO strings.

    Very old dates fail or are rebased to another calendar when passed to Spark directly.
    """
    return [F.lit(day and day.isoformat()).cast("date") for day in dates]


def month_start(day: Column | str = "trade_date") -> Column:
    """Return the first day of the month, a cheaper grouping key than a formatted string."""
    return F.trunc(day, "month")


def year_start(day: Column | str = "trade_date") -> Column:
    """Return the first day of the year."""
    return F.trunc(day, "year")


def format_date(day: Column | str = "trade_date") -> Column:
    """Format a date as an ISO string, e.g. ``2026-03-13``."""
    return as_column(day).cast("string")


def format_month(day: Column | str = "trade_date") -> Column:
    """Format a date as its year and month, e.g. ``2026-03``."""
    return F.date_format(day, "yyyy-MM")


def format_year(day: Column | str = "trade_date") -> Column:
    """Format a date as its year, e.g. ``2026``."""
    return F.date_format(day, "yyyy")


def long_date_text(day: Column | str) -> Column:
    """Format a date in long form, e.g. ``March 13, 2026``."""
    return F.date_format(day, "MMMM dd, yyyy")


def timestamp_at(day: Column | str, time: dt.time) -> Column:
    """Combine ``day`` and ``time`` into a ``timestamp_ntz``."""
    since_midnight = dt.timedelta(
        hours=time.hour, minutes=time.minute, seconds=time.second
    )
    return as_column(day).cast("timestamp_ntz") + F.lit(since_midnight)


def hour_start(moment: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert via the session time zone and shift hours that fall in a DST gap.
    """
    midnight = F.to_date(moment).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(moment))


def in_date_range(day: Column | str, start: Column, end: Column) -> Column:
    """Check whether ``start <= day < end``, treating a null bound as unbounded."""
    value = as_column(day)
    return (start.isNull() | (value >= start)) & (end.isNull() | (value < end))
