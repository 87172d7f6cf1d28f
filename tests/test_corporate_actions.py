import pytest

from tests.builders import (
    day,
    make_df_with_ids,
    make_prices_df,
    to_sorted_tuples,
    values,
)
from tidemark.operators.corporate_actions import adjust_closes, detect_unadjusted_splits


def make_actions_df(spark, *actions):
    return make_df_with_ids(spark, "corporate_actions", *actions)


def test_detects_only_persistent_jumps_matching_a_split_ratio(spark):
    prices = make_prices_df(
        spark,
        HALT=[60, None, ..., 10],
        QUIET=[1, 1, 10, 10],
        SPIKE=[5, 5, 5, 10, 5, 5, 5],
        OTHER=[8, 4],
    )
    actions = [
        ("HALT", day(1), 2, None),
        ("HALT", day(3), 3, None),
        ("OTHER", day(1), 3, None),
    ]
    assert to_sorted_tuples(
        detect_unadjusted_splits(prices, make_actions_df(spark, *actions))
    ) == [
        ("HALT", day(3), 6, True, 6, 6),
        ("QUIET", day(2), 0.1, False, 0.1, 0.1),
    ]


def test_dividend_adjustment_uses_split_adjusted_close(spark):
    actions = [
        ("A", day(1), None, 7),
        ("A", day(1), None, None),
        ("A", day(2), 2, 5),
        ("A", day(3), None, 50),
        ("A", day(4), None, 1),
    ]
    prices = make_prices_df(spark, A=[100, 100, 50, 50, None])
    adjusted = adjust_closes(prices, make_actions_df(spark, *actions))
    assert values(adjusted, "split_factor") == [0.5, 0.5, 1, 1, 1]
    assert values(adjusted, "close_price") == pytest.approx([45, 45, 50, 50, None])
