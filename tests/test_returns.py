import datetime as dt
import math

import pytest

from tests.builders import (
    day,
    make_prices_df,
    make_returns_df,
    to_sorted_tuples,
    values,
)
from tests.comparison import assert_same_rows
from tidemark.operators import calendar, periods, reshape, returns, series


def test_daily_returns_forward_fill_missing_prices(spark):
    prices = make_prices_df(spark, GAP=[None, 20, 22, math.nan, 18, ..., 27])
    daily = returns.daily_returns(prices)
    assert values(daily, "daily_return") == [None, None, 0.1, 0, -0.181818, 0.5]


def test_return_is_null_after_zero_close(spark):
    daily = returns.daily_returns(make_prices_df(spark, WIPED=[10, 11, 0, 5]))
    assert values(daily, "daily_return") == [None, 0.1, -1, None]
    assert values(returns.cumulative_returns(daily), "cumulative_return") == [0.1, 0.1]


def test_unpadded_returns_are_null_around_null_prices_and_missing_days(spark):
    prices = make_prices_df(spark, A=[10, 11, None, 11, ..., 12, 6], B=[1] * 7)
    unpadded = returns.unpadded_returns(prices).where("ticker = 'A'")
    assert values(unpadded, "daily_return") == [None, 0.1, None, None, None, -0.5]


def test_cumulative_returns_match_price_change_since_start(spark):
    daily = returns.daily_returns(
        make_prices_df(spark, A=[100, 110, 99, 110, 99, 108.9])
    )
    cumulative = returns.cumulative_returns(daily)
    assert values(cumulative, "cumulative_return") == [0.1, -0.01, 0.1, -0.01, 0.089]


def test_best_and_worst_days_keep_ties(spark):
    days = returns.best_worst_days(
        make_returns_df(spark, A=[-0.1, 0.2, -0.1], FLAT=[0], NONE=[None])
    )
    assert to_sorted_tuples(days, "ticker", "type", "trade_date") == [
        ("A", "Best", day(1)),
        ("A", "Worst", day(0)),
        ("A", "Worst", day(2)),
        ("FLAT", "Best", day(0)),
        ("FLAT", "Worst", day(0)),
    ]


def test_monthly_return_metrics(spark):
    daily = make_returns_df(spark, A=[None, 0.1, -0.1, 0.111111, -0.1, 0.1])
    assert to_sorted_tuples(periods.monthly_returns(daily)) == [
        ("2022-12", "A", 2, 0, -0.01, 1.587451),
        ("2023-01", "A", 3, 0.037037, 0.1, 1.539921),
    ]


def test_annual_return_uses_first_row_of_year_as_base(spark):
    prices = make_prices_df(
        spark, B=[50, 51, 49, 52, 50, 55], GAP=[20, 22, None, 18, None, 27]
    )
    annual = periods.annual_returns(prices)
    assert values(annual, "annual_return", "ticker", "yr") == [-0.02, 0.0577, None, 0.5]


def test_chain_linked_returns_compound_to_total_return(spark):
    prices = make_prices_df(spark, A=[100 + (i * 7) % 23 for i in range(90)])
    linked = periods.chain_linked_returns(prices).toArrow().to_pandas()
    growth = (1 + linked.period_return).groupby(linked.period_kind).prod()
    assert growth[["week", "quarter", "year"]].to_numpy() == pytest.approx(
        1.02, abs=1e-5
    )


def test_chain_linked_returns_reject_unknown_period_kind(spark):
    with pytest.raises(ValueError, match="fortnight"):
        periods.chain_linked_returns(make_prices_df(spark, A=[1]), ["fortnight"])


def test_trailing_return_uses_last_close_before_horizon_as_base(spark):
    prices = make_prices_df(spark, A=[80, 100, *[...] * 65, 120])
    assert to_sorted_tuples(periods.trailing_returns(prices).drop("ticker")) == [
        (1, dt.date(2023, 3, 31), day(1), 0.2),
        (3, dt.date(2023, 3, 31), day(1), 0.2),
    ]


def test_alignment_covers_leading_interior_and_trailing_gaps(spark):
    prices = make_prices_df(spark, A=[..., 5, ..., None, 0, ...], B=[1] * 6)
    aligned = calendar.align_and_fill(prices).where("ticker = 'A'").drop("ticker")
    assert to_sorted_tuples(aligned) == [
        (day(0), None, None, None, False),
        (day(1), 5, 5, day(1), True),
        (day(2), None, 5, day(1), False),
        (day(3), None, 5, day(1), True),
        (day(4), 0, 0, day(4), True),
        (day(5), None, 0, day(4), False),
    ]


def test_pivot_unpivot_round_trip_matches_calendar_alignment(spark):
    prices = make_prices_df(spark, **{"A.B": [1, ..., 3], "C`D": [..., 2, None]})
    wide = reshape.to_wide(prices, "close_price", ["A.B", "C`D"])
    aligned = calendar.align_to_calendar(prices).select(*prices.columns)
    assert wide.columns == ["trade_date", "A.B", "C`D"]
    assert_same_rows(reshape.to_long(wide, "close_price"), aligned)


def test_filter_history_includes_start_date_and_excludes_end_date(spark):
    prices = make_prices_df(spark, A=[1, 2, 3, 4], B=[5, 6, 7, 8])
    assert values(
        series.filter_history(prices, ["A"], day(1), day(3)), "close_price"
    ) == [2, 3]
    assert series.filter_history(prices).count() == 8
    assert series.filter_history(prices, tickers=[]).count() == 0
