"""The correlation matrices before and after a correction are compared tile by tile."""

from tests.builders import (
    day,
    make_quote,
    generate_random_walks,
    make_series_rows,
    write_table,
)
from tests.comparison import assert_same_rows, run_sql
from tests.work import recorded_work
from tidemark.queries import upkeep


def test_corrected_correlations_do_not_shuffle_pair_rows(spark, tmp_path):
    write_table(
        tmp_path, "stock_prices", make_series_rows(generate_random_walks(60, 8))
    )
    quotes = [("T1", 3, 51), ("NEW", 2, 10), ("NEW", 3, 11), ("NEW", 4, 10.5)]
    feed = [
        make_quote(n, ticker, day(offset), close)
        for n, (ticker, offset, close) in enumerate(quotes)
    ]
    write_table(tmp_path, "quote_feed", feed)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pairs = upkeep.corrected_correlations(session, str(tmp_path))
    with recorded_work(session) as metrics:
        actual = pairs.toArrow()
        assert metrics.rows_shuffled < len(actual) / 10
    assert_same_rows(actual, run_sql(str(tmp_path), upkeep.CORRECTED_CORRELATIONS_SQL))
