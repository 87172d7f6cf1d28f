"""Arithmetic on prices and returns: missing values, ratios and the two rounding modes.

Rounding is part of the definition of every published metric. Both modes scale the double by a power
of ten, round it to an integer and scale it back. Spark's built-in ``round`` and ``bround`` go
through a decimal string instead, which is slower and breaks some ties differently.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADING_DAYS_PER_YEAR = 252

# Decimal places for stored closes, daily metrics and summary ratios.
PRICE_DECIMALS = 4
RETURN_DECIMALS = 6
RATIO_DECIMALS = 4


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing a Column through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Return true for a finite number above zero. Excludes NaN, which Spark orders highest."""
    return (as_column(value) > 0) & (as_column(value) < math.inf)


def finite(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), as_column(value))


def clip(value: Column | str, limit: float) -> Column:
    """Clip the value to the range ``[-limit, limit]``, preserving nulls."""
    return F.signum(value) * F.least(F.abs(value), F.lit(limit))


def median_of_sorted(values: Column | str) -> Column:
    """Return a sorted array's median: the mean of the middle two if even-sized, null if empty."""
    low, high = (
        F.get(values, F.shiftright(F.size(values) - offset, 1)) for offset in (1, 0)
    )
    return (low + high) / 2


def to_fixed_point(value: Column | str, places: int) -> Column:
    """Scale by ``10 ** places`` and round to an integral double, so that sums are exact."""
    return F.rint(as_column(value) * 10.0**places)


def round_half_even(value: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties to even. Never returns negative zero."""
    return to_fixed_point(value, places) / 10.0**places + 0.0


def round_half_away(value: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties away from zero. Never returns negative zero."""
    scaled = as_column(value) * 10.0**places
    nearest = F.rint(scaled)
    is_tie = F.abs(scaled - nearest) == 0.5
    return (
        F.when(is_tie, scaled + F.signum(scaled) / 2).otherwise(nearest) / 10.0**places
        + 0.0
    )


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return ``(value - base) / base``, or null if the base is zero."""
    return F.try_divide(as_column(value) - as_column(base), base)


def unrounded_return(price: Column | str, previous_price: Column | str) -> Column:
    """Return ``price / previous_price - 1`` unrounded, or null if the previous price is zero."""
    return F.try_divide(price, previous_price) - 1


def simple_return(price: Column | str, previous_price: Column | str) -> Column:
    """Compute the daily return as stored: rounded to six decimals, never NaN or infinite."""
    return finite(
        round_half_even(unrounded_return(price, previous_price), RETURN_DECIMALS)
    )


def forward_filled_return(price: Column | str, previous_price: Column | str) -> Column:
    """Compute ``simple_return``, forward-filling a missing price so that its return is 0."""
    return simple_return(F.coalesce(price, previous_price), previous_price)


def drawdown_from_peak(price: Column | str, peak: Column | str) -> Column:
    """Compute the drawdown as stored: rounded to six decimals, null if the peak is zero."""
    return round_half_away(relative_change(price, peak), RETURN_DECIMALS)


def annualise(stddev: Column | str, periods: int = TRADING_DAYS_PER_YEAR) -> Column:
    """Annualise a one-period standard deviation, given the number of ``periods`` per year."""
    return as_column(stddev) * math.sqrt(periods)
