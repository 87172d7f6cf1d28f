"""Variance and covariance of returns over trailing windows, computed from raw sums.

Raw sums can be merged from partial aggregates of a window. They are normally prone to catastrophic
cancellation, which is avoided by scaling to millionths: six-decimal returns become integers, and
every sum and product here is exact for a month of returns of up to 300%.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.numeric import RETURN_DECIMALS, as_column, to_fixed_point

UNITS_PER_RETURN = 10.0**RETURN_DECIMALS


def to_return_units(daily_return: Column | str) -> Column:
    """Scale a return to millionths. The result is integral if it has at most six decimals."""
    value = as_column(daily_return)
    fixed_point = to_fixed_point(daily_return, RETURN_DECIMALS)
    return F.when(fixed_point / UNITS_PER_RETURN == value, fixed_point).otherwise(
        value * UNITS_PER_RETURN
    )


def covariance_from_sums(
    count_col: str, sum_x_col: str, sum_y_col: str, sum_xy_col: str
) -> Column:
    """Compute the population covariance from a count, two sums and a sum of products."""
    n = F.col(count_col)
    return F.try_divide(
        n * F.col(sum_xy_col) - F.col(sum_x_col) * F.col(sum_y_col), n * n
    )


def stddev_from_sums(count_col: str, sum_col: str, sum_sq_col: str) -> Column:
    """Compute the population standard deviation; 0 for constant values, even with inexact sums."""
    variance = covariance_from_sums(count_col, sum_col, sum_col, sum_sq_col)
    tolerance = 2 * sys.float_info.epsilon * F.col(sum_sq_col)
    return F.when(variance <= tolerance, 0.0).otherwise(F.sqrt(variance))
