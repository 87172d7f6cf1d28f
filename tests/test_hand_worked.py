"""Check the built-in queries against hand-computed results on a minimal dataset.

The data covers four days: 28 to 30 December 2022 and 2 January 2023. The daily returns are 1, -0.5
and 0.5 for A, and -0.25, 0 and -0.2 for B, whose third close is missing.
"""

from math import log, nan, sqrt

import pytest

from tests.builders import (
    day,
    make_line_rows,
    make_quote,
    make_series_rows,
    to_sorted_tuples,
    write_table,
)
from tidemark.queries import daily_lookups as daily
from tidemark.queries import downloads, feed, loads, portfolios, reports
from tidemark.queries import grouped_lookups as grouped
from tidemark.sources.layouts import PRICES, RETURNS

# Each case is (query, column, expected values ordered by ticker and date).
DAILY_CASES = [
    (daily.closes, "close_price", [10, 20, 10, 15, 40, 30, 24]),
    (daily.clean_prices, "close_price", [10, 20, 10, 15, 40, 30, None, 24]),
    (daily.filled_prices, "filled_price", [10, 20, 10, 15, 40, 30, 30, 24]),
    (daily.price_changes, "change", [None, 10, -10, 5, None, -10, -6]),
    (daily.running_peaks, "peak_price", [10, 20, 20, 20, 40, 40, 40, 40]),
    (daily.record_highs, "close_price", [20, 40]),
    (daily.record_lows, "close_price", [10, 10, 24]),
    (daily.drawdown_against_worst, "max_drawdown", [-0.5] * 4 + [-0.4] * 4),
    (daily.year_to_date, "year_to_date", [0, 1, 0, 0, 0, -0.25, None, 0]),
    (daily.rest_of_year, "rest_of_year", [0, -0.5, 0, 0, None, None, None, 0]),
    (
        daily.labelled_returns,
        "label",
        [None, "gain", "loss", "gain", None, "loss", "gain", "loss"],
    ),
    (daily.log_returns, "log_return", [*map(log, [2, 0.5, 1.5, 0.75, 1, 0.8])]),
    (daily.log_growth, "log_growth", [*map(log, [2, 1, 1.5, 0.75, 0.75, 0.6])]),
    (
        daily.moving_mean_return,
        "mean_return_30d",
        [1, 0.25, 1 / 3, -0.25, -0.125, -0.15],
    ),
    (
        daily.standardised_returns,
        "z_score",
        [n / sqrt(14) for n in (4, -5, 1)] + [n * sqrt(3 / 14) for n in (-2, 3, -1)],
    ),
]

FULL_RESULT_CASES = {
    grouped.monthly_trading_days: [
        ("2022-12", "A", 3),
        ("2022-12", "B", 2),
        ("2023-01", "A", 1),
        ("2023-01", "B", 1),
    ],
    grouped.market_size_by_month: [("2022-12", 2), ("2023-01", 2)],
    grouped.yearly_price_range: [
        ("2022", "A", 10, 20),
        ("2022", "B", 30, 40),
        ("2023", "A", 15, 15),
        ("2023", "B", 24, 24),
    ],
    grouped.monthly_first_and_last: [
        ("2022-12", "A", day(0), 10, day(2), 10),
        ("2022-12", "B", day(0), 40, day(1), 30),
        ("2023-01", "A", day(3), 15, day(3), 15),
        ("2023-01", "B", day(3), 24, day(3), 24),
    ],
    grouped.date_dimension: [
        *[(n, day(n), "2022-12", "2022") for n in range(3)],
        (3, day(3), "2023-01", "2023"),
    ],
    loads.delivered_date_spans: [(1, day(0), day(1), 2), (2, None, None, 1)],
    loads.load_counts: [
        ("portfolio_summary", 0),
        ("stock_prices", 2),
        ("stock_returns", 1),
    ],
    grouped.yearly_swing: [
        ("2022", "A", 1),
        ("2022", "B", 0.3333),
        ("2023", "A", 0),
        ("2023", "B", 0),
    ],
    grouped.yearly_compound_returns: [
        ("2022", "A", 0),
        ("2022", "B", -0.25),
        ("2023", "A", 0.5),
        ("2023", "B", -0.2),
    ],
    grouped.yearly_deviation: [
        ("2022", "A", 0.75),
        ("2022", "B", 0.125),
        ("2023", "A", 0),
        ("2023", "B", 0),
    ],
    grouped.market_mean_return: [(day(1), 0.375), (day(2), -0.25), (day(3), 0.15)],
    grouped.market_dispersion: [
        (day(1), 1.25 / sqrt(2)),
        (day(2), 0.5 / sqrt(2)),
        (day(3), 0.7 / sqrt(2)),
    ],
    grouped.up_and_down_days: [
        ("A", 2, 1, 0.75, -0.5, day(2)),
        ("B", 0, 2, None, -0.225, day(3)),
    ],
    grouped.annual_growth_rate: [("A", 1.5**84 - 1), ("B", 0.6**84 - 1)],
    grouped.last_priced: [
        (ticker, "2023-01-02", "January 02, 2023") for ticker in "AB"
    ],
    reports.market_breadth: [
        (day(0), 0, 0, 2, 2, 0),
        (day(1), 1, 1, 2, 1, 1),
        (day(2), 1, 1, 1, 0, 1),
        (day(3), 1, 1, 2, 0, 2),
    ],
    reports.market_years: [("2022", 1, 0, 0, "A", "A"), ("2023", 2, 0, 0, "A", "A")],
    reports.annual_heat_map: [
        ("A", 0, "gain", 0, "gain", *[None] * 6),
        ("B", None, None, 0, "gain", *[None] * 6),
    ],
    reports.headline_returns: [("A", day(3), 50), ("B", day(3), -40)],
    reports.risk_lines: [
        (day(0), "A", None, 0),
        (day(0), "B", None, 0),
        (day(1), "A", 0, 0),
        (day(1), "B", 0, -0.25),
        (day(2), "A", 0.75 * sqrt(252), -0.5),
        (day(2), "B", 0.125 * sqrt(252), None),
        (day(3), "A", sqrt(98), -0.25),
        (day(3), "B", sqrt(2.94), -0.4),
    ],
    reports.price_matrix: [
        (day(0), 10, 40),
        (day(1), 20, 30),
        (day(2), 10, None),
        (day(3), 15, 24),
    ],
    portfolios.cross_moments: [(1, "A", "B", 3, -0.35 / 3), (2, "A", "B", 2, -0.05)],
    feed.hot_tickers: [("A", 997, 1000), ("B", 2, 1000)],
    downloads.download_bars: [
        (1, day(0), "A", 1, None, None, 2, None),
        (1, day(1), "A", None, None, None, 4, None),
        (1, day(1), "B", None, None, None, 5, None),
        (1, day(2), "A", None, None, None, None, None),
        (1, day(2), "B", None, None, None, 6, None),
    ],
    downloads.complete_download_days: [
        (1, day(2), "A", None, 0),
        (1, day(2), "B", 6, 0.2),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    cells = [
        [("Open", "A", 1.0), ("Close", "A", 2.0)],
        [("Close", "A", 4.0), ("Close", "B", 5.0)],
        [("Close", "A", nan), ("Close", "B", 6.0)],
    ]
    tables = {
        "stock_prices": make_series_rows(
            {"B": [40, 30, nan, 24], "A": [10, 20, 10, 15]}
        ),
        "portfolios": [
            (1, "", ["B", "A"], None, None),
            (2, "", ["A", "B", "C"], day(2), None),
        ],
        "quote_feed": [
            make_quote(n, ticker, day(0), 1)
            for n, ticker in enumerate("A" * 997 + "BBC")
        ],
        # Synthetic deliveries with a duplicate key and invalid dates.
        "price_csv": make_line_rows(
            PRICES,
            [
                "2022-12-28,D,7",
                "2022-12-28,D,8",
                "2022-12-29,D,",
                "2022-02-30,D,1",
                "28.12.22,D,1",
            ],
            ["2022-12-30,D"],
        ),
        "return_csv": make_line_rows(RETURNS, ["2022-12-29,D,0.5", "2022-12-30,D,inf"]),
        "summary_csv": [],
        "wide_downloads": [(1, day(n), ["A", "B"], row) for n, row in enumerate(cells)],
    }
    base_dir = tmp_path_factory.mktemp("by-hand")
    for name, rows in tables.items():
        write_table(base_dir, name, rows)
    return str(base_dir)


@pytest.mark.parametrize(("query", "column", "expected"), DAILY_CASES)
def test_daily_metrics_match_expected(spark, data_dir, query, column, expected):
    rows = to_sorted_tuples(query(spark, data_dir), "ticker", "trade_date", column)
    assert [value for *_, value in rows] == pytest.approx(expected)


@pytest.mark.parametrize("query", FULL_RESULT_CASES, ids=lambda query: query.__name__)
def test_full_results_match_expected(spark, data_dir, query):
    assert to_sorted_tuples(query(spark, data_dir)) == list(
        map(pytest.approx, FULL_RESULT_CASES[query])
    )


def test_closes_by_source_includes_all_sources(spark, data_dir):
    closes_df = daily.closes_by_source(spark, data_dir)
    assert sorted(
        row["count"] for row in closes_df.groupBy("source").count().collect()
    ) == [1, 3, 7]
    assert to_sorted_tuples(
        closes_df.where(f"ticker = 'A' AND trade_date = '{day(0)}'"), "close_price"
    ) == [(1,), (10,)]


def test_performance_lines_are_filtered_by_date_without_rebasing(spark, data_dir):
    performance_df = reports.performance_lines(spark, data_dir)
    rows = to_sorted_tuples(
        performance_df, "portfolio_id", "ticker", "trade_date", "cumulative_return"
    )
    assert [row[-1] for row in rows] == [
        1,
        0,
        0.5,
        -0.25,
        -0.25,
        -0.4,
        0,
        0.5,
        -0.25,
        -0.4,
    ]


def test_distinct_quotes_deduplicates_and_quoted_prices_keeps_duplicates(
    spark, tmp_path
):
    unique = make_quote(1, None, day(0), None)
    duplicate = make_quote(2, "A", day(0), 1.5)
    write_table(tmp_path, "quote_feed", [duplicate, unique, duplicate])
    assert to_sorted_tuples(feed.distinct_quotes(spark, str(tmp_path))) == [
        unique,
        duplicate,
    ]
    quoted = to_sorted_tuples(
        feed.quoted_prices(spark, str(tmp_path)), "quote_id", "ticker", "close_price"
    )
    assert quoted == [(1, None, None), (2, "A", 1.5), (2, "A", 1.5)]
