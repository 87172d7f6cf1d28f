import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions import aggregates, dates, numeric


def evaluate(spark, function, inputs, data_type="double"):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


def test_rounding_modes_differ_only_on_ties(spark):
    inputs = [0.5, 1.5, 2.5, -2.5, 0.49999999999999994, 1e300, None]
    half_even = evaluate(spark, lambda x: numeric.round_half_even(x, 0), inputs)
    half_away = evaluate(spark, lambda x: numeric.round_half_away(x, 0), inputs)
    assert half_even == [0, 2, 2, -2, 0, 1e300, None]
    assert half_away == [1, 2, 3, -3, 0, 1e300, None]


def test_half_even_matches_numpy_on_decimal_ties(spark):
    ties = np.arange(2000) / 1e4 + 100.00005
    rounded = evaluate(spark, lambda x: numeric.round_half_even(x, 4), ties.tolist())
    assert rounded == ties.round(4).tolist()


@pytest.mark.parametrize("rule", [numeric.round_half_even, numeric.round_half_away])
def test_rounding_never_returns_negative_zero(spark, rule):
    (zero,) = evaluate(spark, lambda x: rule(x, 4), [-1e-9])
    assert math.copysign(1, zero) == 1


def test_finite_converts_nan_and_infinities_to_null(spark):
    inputs = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numeric.finite, inputs) == [1.5, None, None, None, None]


def test_simple_return_is_null_after_zero_or_subnormal_price(spark):
    returns = evaluate(
        spark, lambda x: numeric.simple_return(F.lit(11.0), x), [10.0, 0.0, 1e-320]
    )
    assert returns == [0.1, None, None]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.integers(-(10**7), 10**7).map(lambda n: n * 5), min_size=1, max_size=4)
)
def test_decimal_mean_is_exact(spark, unscaled_values):
    decimals = [Decimal(unscaled).scaleb(-7) for unscaled in unscaled_values]
    expected = (sum(decimals) / len(decimals)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
    assert evaluate(spark, aggregates.decimal_mean, map(float, decimals)) == [
        float(expected)
    ]


def test_compound_return_skips_total_losses(spark):
    assert evaluate(spark, aggregates.compound_return, [0.1, -1.0, -2.5, 0.1]) == [0.21]
    assert evaluate(spark, aggregates.compound_return, [-1.0]) == [None]


def test_stddev_of_constant_values_is_exactly_zero(spark):
    assert evaluate(spark, aggregates.deviation, [0.1] * 49) == [0.0]


def test_hour_start_preserves_hour_in_session_time_zone_dst_gap(spark):
    dst_gap_timestamps = [dt.datetime(2025, 3, 9, 2, 30)]
    hours = evaluate(spark, dates.hour_start, dst_gap_timestamps, "timestamp_ntz")
    assert hours == [dt.datetime(2025, 3, 9, 2)]


def test_long_date_text(spark):
    formatted = evaluate(spark, dates.long_date_text, [dt.date(2026, 3, 3)], "date")
    assert formatted == ["March 03, 2026"]
