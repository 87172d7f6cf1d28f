import datetime as dt
import math

import pytest

from tests.builders import day, make_quote, make_quotes_df, to_sorted_tuples, values
from tests.comparison import run_sql
from tidemark.operators import quotes
from tidemark.queries.checks import CLOSE_REVISIONS_SQL
from tidemark.queries.streams import SESSION_DRAWDOWNS_SQL


def test_latest_feed_closes_keeps_latest_finite_quote(spark):
    feed = [
        make_quote(9, "A", day(0), 10, hours=21),
        make_quote(2, "A", day(0), 11, hours=22),
        make_quote(3, "A", day(0), 12.00004, hours=22),
        make_quote(4, "A", day(0), math.nan, hours=23),
        make_quote(5, None, day(0), 13),
    ]
    closes = quotes.latest_feed_closes(make_quotes_df(spark, feed * 2))
    assert to_sorted_tuples(closes, "ticker", "close_price", "quote_id") == [
        ("A", 12, 3)
    ]


def test_prices_as_of_uses_only_quotes_fetched_before_run_date(spark):
    feed = [
        make_quote(1, "A", day(0), 10),
        make_quote(2, "A", day(0), 10.5, hours=24 * 20),
        make_quote(3, "A", day(1), 11, hours=24 * 40),
    ]
    as_of_df = quotes.prices_as_of(
        make_quotes_df(spark, feed), dt.date(2022, 12, 1), dt.date(2023, 4, 1)
    )
    assert [(row[0].month, *row[2:]) for row in to_sorted_tuples(as_of_df)] == [
        (1, day(0), 10, 10.5),
        (2, day(0), 10.5, 10.5),
        (3, day(1), 11, 11),
        (4, day(1), 11, 11),
    ]


def test_run_dates_must_be_first_of_month(spark):
    with pytest.raises(ValueError, match="first day"):
        quotes.prices_as_of(
            make_quotes_df(spark, []), dt.date(2023, 1, 2), dt.date(2023, 2, 1)
        )
