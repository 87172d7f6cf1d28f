"""Aggregate expressions over prices and returns. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.numeric import (
    RETURN_DECIMALS,
    as_column,
    round_half_away,
    to_fixed_point,
)

# Decimal places of guaranteed precision for a double with magnitude below 1.
_DOUBLE_PRECISION_DIGITS = 15


def growth(daily_return: Column | str) -> Column:
    """Return the product of ``1 + return``, skipping returns <= -100%; null if none remain."""
    value = as_column(daily_return)
    return F.product(F.when(value > -1, 1 + value))


def growth_to_return(factor: Column | str) -> Column:
    """Convert a growth factor to a return rounded to six decimal places."""
    return round_half_away(as_column(factor) - 1, RETURN_DECIMALS)


def compound_return(daily_return: Column | str) -> Column:
    """Compound the daily returns in each group, rounding to six decimal places."""
    return growth_to_return(growth(daily_return))


def decimal_mean(value: Column | str, places: int = RETURN_DECIMALS) -> Column:
    """Return the mean rounded half away from zero to ``places``, independent of row order.

    The mean of six-decimal returns often falls exactly on a rounding tie, where floating-point
    summation error would decide the last digit. To avoid that error, the fixed-point values and
    their remainders are summed separately as whole numbers.
    """
    scaled = to_fixed_point(value, places)
    remainder = to_fixed_point(
        as_column(value) - scaled / 10.0**places, _DOUBLE_PRECISION_DIGITS
    )
    total = F.sum(scaled) + F.sum(remainder) / 10.0 ** (
        _DOUBLE_PRECISION_DIGITS - places
    )
    return round_half_away(F.try_divide(total, F.count(value)), 0) / 10.0**places


def has_distinct_values(value: Column | str) -> Column:
    """Check whether any values differ. This is exact, unlike comparing the variance with zero."""
    return F.min(value) < F.max(value)


def deviation(value: Column | str) -> Column:
    """Return the population standard deviation, which is exactly 0 if all values are equal."""
    return F.stddev_pop(value) * has_distinct_values(value).cast("double")


def earliest_value(value: Column | str) -> Column:
    """Return the non-null value with the earliest ``trade_date``."""
    return F.min_by(value, _date_if_not_null(value))


def latest(value: Column | str) -> Column:
    """Return the non-null value with the latest ``trade_date``."""
    return F.max_by(value, _date_if_not_null(value))


def ticker_with_min(metric: Column | str) -> Column:
    """Return the ticker with the lowest non-null metric; ties go to the first by code point."""
    value = as_column(metric)
    return F.min(F.when(value.isNotNull(), F.struct(value, "ticker")))["ticker"]


def ticker_with_max(metric: Column | str) -> Column:
    """Return the ticker with the highest non-null metric; ties go to the first by code point."""
    return ticker_with_min(-as_column(metric))


def _date_if_not_null(value: Column | str) -> Column:
    return F.when(as_column(value).isNotNull(), F.col("trade_date"))
