import pytest
from pyspark.sql import functions as F

from tests.builders import (
    day,
    line_table,
    make_portfolios_df,
    make_prices_df,
    make_quote,
    make_quotes_df,
    to_sorted_tuples,
    write_table,
)
from tests.comparison import assert_same_rows, run_sql
from tests.work import recorded_work
from tidemark.operators.summary import summarise
from tidemark.sources.layouts import PRICES, RETURNS
from tidemark.streaming.closes import (
    MAX_MUTABLE_CLOSES,
    DailyCloses,
    DrawdownAlerts,
    LiveSummary,
    LiveVolatility,
)
from tidemark.streaming.deliveries import MatchedDeliveries, MonthlyPerformance
from tidemark.streaming.feed import FeedHealth


def test_restarted_stream_ingests_only_new_files(spark, tmp_path):
    def run_stream() -> list[tuple]:
        live_table = FeedHealth(spark, str(tmp_path / "work"))
        live_table.follow(str(tmp_path)).awaitTermination()
        return to_sorted_tuples(live_table.read(), "deliveries", "quotes")

    write_table(tmp_path, "quote_feed", [make_quote(1, "A", day(0), 10)], part="first")
    assert run_stream() == [(1, 1)]
    second_batch = [make_quote(1, "A", day(0), 10), make_quote(2, "B", day(0), 5)]
    write_table(tmp_path, "quote_feed", second_batch, part="second")
    assert run_stream() == [(3, 2)]


def test_multi_file_table_is_replayed_in_place(spark, tmp_path):
    for i in range(6):
        write_table(
            tmp_path, "quote_feed", [make_quote(i, "A", day(i), 1)], part=f"p{i}"
        )
    live_table = DailyCloses(spark, str(tmp_path / "work"))
    assert live_table.replay(str(tmp_path)).count() == 6
    assert len(list((tmp_path / "work/closes").iterdir())) == 3
    assert not (tmp_path / "work/landing").exists()


def test_files_per_batch_splits_backlog_into_micro_batches(spark, tmp_path):
    for i in range(3):
        write_table(
            tmp_path, "quote_feed", [make_quote(i, "A", day(i), 1)], part=f"p{i}"
        )
    live_table = DailyCloses(spark, str(tmp_path / "work"))
    query = live_table.follow(str(tmp_path), files_per_batch=2)
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [2, 1]
    assert live_table.read().count() == 3


def test_late_arriving_older_quote_is_ignored(spark, tmp_path):
    live_table = DailyCloses(spark, str(tmp_path))
    live_table.apply(
        make_quotes_df(spark, [make_quote(1, "A", day(0), 10, hours=23)]), 1
    )
    live_table.apply(
        make_quotes_df(
            spark,
            [make_quote(2, "A", day(0), 99), make_quote(3, "A", day(0), None, 30)],
        ),
        2,
    )
    assert to_sorted_tuples(live_table.read(), "close_price", "quote_id") == [(10, 1)]


@pytest.mark.parametrize("kind", [LiveSummary, LiveVolatility, DrawdownAlerts])
def test_rows_read_for_new_day_do_not_grow_with_history(spark, tmp_path, kind):
    def count_rows_read(num_days: int) -> int:
        extra_args = (
            (make_prices_df(spark), make_portfolios_df(spark))
            if kind is DrawdownAlerts
            else ()
        )
        live_table = kind(spark, str(tmp_path / str(num_days)), *extra_args)
        history = [
            make_quote(n, f"T{n % 5}", day(n // 5), 9 + n % 7)
            for n in range(5 * num_days)
        ]
        live_table.apply(make_quotes_df(spark, history), 1)
        new_quotes = [make_quote(-n, f"T{n}", day(num_days), 5) for n in range(5)]
        with recorded_work(spark) as metrics:
            live_table.apply(
                make_quotes_df(
                    spark, [*new_quotes, make_quote(-9, "T0", day(num_days - 2), 8, 99)]
                ),
                2,
            )
            return metrics.rows_read

    assert 0 < count_rows_read(400) <= count_rows_read(40) < 100


def test_summary_matches_batch_after_corrections_inside_and_outside_mutable_window(
    spark, tmp_path
):
    closes = {
        ticker: [50 + n % 9 for n in range(30)]
        for ticker in ("OLD", "EDGE", "OPEN", "STALE")
    }
    history = [
        make_quote(n, ticker, day(n), c)
        for ticker in closes
        for n, c in enumerate(closes[ticker])
    ]
    offsets = {
        "OLD": 0,
        "EDGE": 29 - MAX_MUTABLE_CLOSES,
        "OPEN": 30 - MAX_MUTABLE_CLOSES,
    }
    corrections = [
        make_quote(99, ticker, day(offset), 200, 99)
        for ticker, offset in offsets.items()
    ]
    live_table = LiveSummary(spark, str(tmp_path))
    live_table.apply(make_quotes_df(spark, history), 1)
    live_table.apply(
        make_quotes_df(
            spark, [*corrections, make_quote(98, "STALE", day(3), 1, hours=15)]
        ),
        2,
    )
    live_table.apply(
        make_quotes_df(
            spark, [make_quote(97, ticker, day(30), 40) for ticker in closes]
        ),
        3,
    )

    for ticker, offset in offsets.items():
        closes[ticker][offset] = 200
    final_prices = make_prices_df(
        spark, **{ticker: [*series, 40] for ticker, series in closes.items()}
    )
    assert_same_rows(live_table.read(), summarise(final_prices))


def test_correction_retracts_alert(spark, tmp_path):
    prices = make_prices_df(spark, A=[100, 70], B=[10, 8, 7])
    portfolios = make_portfolios_df(spark, (["B"], None, None))
    live_table = DrawdownAlerts(spark, str(tmp_path), prices, portfolios)
    live_table.seed()
    assert to_sorted_tuples(live_table.read()) == [
        (day(1), "A", -0.3, 0),
        (day(1), "B", -0.2, 1),
    ]
    live_table.apply(make_quotes_df(spark, [make_quote(1, "A", day(1), 95)]), 1)
    assert to_sorted_tuples(live_table.read()) == [(day(1), "B", -0.2, 1)]


def test_ticker_is_removed_when_correction_invalidates_its_only_return(spark, tmp_path):
    live_table = LiveVolatility(spark, str(tmp_path))
    live_table.apply(
        make_quotes_df(
            spark, [make_quote(1, "A", day(0), 10), make_quote(2, "A", day(1), 11)]
        ),
        1,
    )
    assert to_sorted_tuples(live_table.read()) == [("A", day(1), 1, 0)]
    live_table.apply(make_quotes_df(spark, [make_quote(3, "A", day(0), 0)]), 2)
    assert live_table.read().count() == 0


def test_late_null_return_with_lower_line_id_removes_monthly_row(spark, tmp_path):
    lines = line_table(spark, RETURNS, ["2024-01-02,A,", "2024-01-02,A,0.5"])
    lines = lines.withColumn("source", F.lit("return_csv"))
    live_table = MonthlyPerformance(spark, str(tmp_path))
    live_table.apply(lines.where("line_id = 3"), 1)
    assert to_sorted_tuples(live_table.read()) == [("2024-01", "A", 1, 0.5, 0.5)]
    live_table.apply(lines.where("line_id = 2"), 2)
    assert live_table.read().count() == 0


def test_return_is_not_emitted_until_matching_price_arrives(spark, tmp_path):
    live_table = MatchedDeliveries(spark, str(tmp_path))
    # The second line is synthetic and deliberately invalid.
    returns = line_table(spark, RETURNS, ["2022-12-28,A,0.1", "2022-12-29,A,inf"])
    live_table.apply(returns.withColumn("source", F.lit("return_csv")), 1)
    assert live_table.read().count() == 0
    prices = line_table(spark, PRICES, ["2022-12-28,A,5", "2022-12-29,A,"])
    live_table.apply(prices.withColumn("source", F.lit("price_csv")), 2)
    assert to_sorted_tuples(live_table.read()) == [
        (day(0), "A", 5, True, 0.1),
        (day(1), "A", None, False, None),
    ]
    rejected = to_sorted_tuples(live_table.rejected(), "source", "line_id", "reason")
    assert rejected == [("return_csv", 3, "bad_number")]
