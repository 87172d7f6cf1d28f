import pytest

from tests.builders import (
    day,
    line_table,
    make_prices_df,
    make_returns_df,
    to_sorted_tuples,
)
from tidemark.operators.returns import daily_returns
from tidemark.operators.summary import summarise
from tidemark.quality import deliveries, prices
from tidemark.sources.layouts import PRICES, SUMMARY
from tidemark.sources.tables import read_prices


def test_calendar_gaps_exclude_leading_and_trailing_missing_prices(spark):
    prices_df = make_prices_df(spark, A=[None, 1, None, ..., ..., 1, ...], B=[1] * 7)
    assert to_sorted_tuples(prices.find_calendar_gaps(prices_df)) == [
        ("A", day(2), day(4), 3, 2)
    ]


def test_stale_run_continues_across_null_price(spark):
    prices_df = make_prices_df(spark, A=[3, 3, None, 3, 3, 3, 4, 4, 4, 4, *[3] * 6])
    assert to_sorted_tuples(prices.find_stale_runs(prices_df)) == [
        ("A", day(0), day(5), 5, 3, False),
        ("A", day(10), day(15), 6, 3, True),
    ]


def test_outlier_requires_thirty_prior_returns_with_nonzero_variance(spark):
    baseline = [0.01, -0.01] * 15
    returns = make_returns_df(
        spark,
        A=[*baseline, 0.07],
        MILD=[*baseline, 0.05],
        FLAT=[0.01] * 30 + [1],
        NEW=[*baseline[1:], 1],
    )
    assert to_sorted_tuples(prices.find_return_outliers(returns)) == [
        (day(30), "A", 0.07, pytest.approx(7))
    ]


def test_spike_detection_flags_isolated_spikes_but_not_level_shifts(spark):
    prices_df = make_prices_df(
        spark, HIGH=[10, 1000, None, 11], LOW=[10, 0.1, 9], JUMP=[10, 1000, 990]
    )
    spikes = prices.find_price_spikes(prices_df)
    assert to_sorted_tuples(spikes, "ticker", "close_price") == [
        ("HIGH", 1000),
        ("LOW", 0.1),
    ]


def test_only_corrupted_summary_has_inconsistencies(spark, market_dir):
    summary = summarise(read_prices(spark, market_dir))
    assert deliveries.find_summary_inconsistencies(summary).count() == 0
    corrupted_rows = [("A", day(1), day(0), 10.0, 5.0, -0.4, -0.1, -0.3, 3)]
    inconsistencies = deliveries.find_summary_inconsistencies(
        spark.createDataFrame(corrupted_rows, SUMMARY.schema)
    )
    assert inconsistencies.distinct().count() == 5


def test_reconciliation_reports_padded_days_and_total_losses(spark):
    prices_df = make_prices_df(
        spark, CLEAN=[4, 5, 6, 7, 8], PADDED=[4, None, 8], WIPED=[4, 0, 1, 2]
    )
    reconciled_df = prices.reconcile_monthly_returns(prices_df)
    assert to_sorted_tuples(reconciled_df, "ticker", "extra_days", "agrees") == [
        ("CLEAN", 0, True),
        ("PADDED", 1, True),
        ("WIPED", -1, False),
    ]


def test_complete_returns_have_no_missing_rows_or_mismatches(spark):
    prices_df = make_prices_df(spark, A=[1, 2, 3])
    assert to_sorted_tuples(
        deliveries.missing_returns(prices_df, daily_returns(prices_df))
    ) == [("A", 3, 3, -1, 0)]
    assert (
        deliveries.find_return_mismatches(prices_df, daily_returns(prices_df)).count()
        == 0
    )


def test_mismatches_flag_differences_beyond_tolerance_and_one_sided_nulls(spark):
    prices_df = make_prices_df(spark, A=[100, 110, 121, 121])
    delivered_returns = make_returns_df(spark, A=[None, 0.100001, 0.100002, None, 0.5])
    assert to_sorted_tuples(
        deliveries.find_return_mismatches(prices_df, delivered_returns)
    ) == [
        (day(2), "A", 0.100002, 0.1),
        (day(3), "A", None, 0),
    ]


def test_parseable_line_can_violate_multiple_constraints(spark):
    # Synthetic lines, intentionally invalid.
    lines = [f"2024-01-02,ELEVEN_CHAR,{price}" for price in ("", "1e6", "x")] + [",,"]
    violations = deliveries.count_constraint_violations(
        line_table(spark, PRICES, lines), PRICES
    )
    assert dict(to_sorted_tuples(violations, "rule", "violations")) == {
        "unreadable": 1,
        "null_key": 1,
        "null_price": 2,
        "ticker_too_long": 2,
        "out_of_range": 1,
        "repeated_key": 1,
    }


def test_duplicate_key_error_identifies_the_key(spark):
    prices_df = make_prices_df(spark, A=[1])
    deliveries.require_unique(prices_df, PRICES.key)
    with pytest.raises(deliveries.DuplicateKeyError, match="2 rows have ticker=A"):
        deliveries.require_unique(prices_df.union(prices_df), PRICES.key)
