"""A small edge-case market dataset. All data, including the malformed lines, is synthetic."""

import datetime as dt
import math

import numpy as np

from tests.builders import day, write_table

START = dt.date(2024, 11, 1)
DAYS = 110

# The last two tickers sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TICKERS = [
    " AAA ",
    "aaa",
    "",
    "NULL",
    'Q"T,\\',
    "A.B",
    "A\nB",
    "ELEVEN_CHAR",
    "Ａ",
    "𝐀",
]


def _date_at(offset: int) -> dt.date:
    return day(offset, START)


def _make_holdings() -> list[tuple]:
    lots = [
        (1, "AAA", 10, None, None),
        (1, "AAA", 10, None, None),
        (1, "AAA", None, 0.25, _date_at(30) + dt.timedelta(days=1)),
        (1, "SHORT", 3, 0.9, None),
        (1, "LATE", math.nan, 0.5, _date_at(2)),
        (1, "TWIN", -1, 0.5, None),
        (1, "TWIN", 0, None, None),
        (1, "TWIN", None, None, None),
        (1, "TWIN", math.inf, math.inf, None),
        (1, "TWIN", 5, None, _date_at(DAYS)),
        (1, None, 5, None, None),
        (2, "GAPS", 7.5, None, _date_at(0)),
        (2, "WIPED", None, 0.1, _date_at(50)),
        (4, "SPIKE", 1, None, _date_at(35)),
        (4, "HUGE", 0.5, None, None),
        (5, "SHORT", 2, None, None),
        (5, "LATE", 2, None, None),
        (6, "NEGATIVE", 1, None, None),
        (6, "BELOW", 1, None, None),
        (10, "AAA", 1, None, None),
        (99, "AAA", 1, None, None),
        *[
            (9, ticker, None, 0.1, _date_at(offset))
            for offset, ticker in enumerate(EDGE_CASE_TICKERS)
        ],
    ]
    rows = [(lot_id, *lot) for lot_id, lot in enumerate(lots, start=1)]
    return rows + rows[2:4]


def _make_vendor_series(series: dict[str, list]) -> dict[str, list]:
    def undo_split_adjustment(ticker: str, split_index: int, ratio: float) -> list:
        pre_split = [
            c if c in (None, ...) else c * ratio for c in series[ticker][:split_index]
        ]
        return pre_split + series[ticker][split_index:]

    splits = {
        "AAA": (30, 2),
        "GAPS": (42, 6),
        "TWIN": (60, 0.1),
        "FLAT": (109, 1.5),
        "": (1, 3),
    }
    return series | {
        ticker: undo_split_adjustment(ticker, *split)
        for ticker, split in splits.items()
    }


def _make_corporate_actions() -> list[tuple]:
    actions = [
        ("AAA", _date_at(30), 3, None),
        ("AAA", _date_at(30), 2, 1.5),
        ("AAA", _date_at(10) + dt.timedelta(days=1), 1, 0.5),
        ("AAA", _date_at(50), None, 4),
        ("AAA", _date_at(50), None, None),
        ("AAA", _date_at(0), math.nan, 1),
        ("AAA", _date_at(DAYS), 2, 1),
        ("GAPS", _date_at(41), 2, 0.1),
        ("GAPS", _date_at(43), 3, 0.2),
        ("GAPS", _date_at(DAYS - 1), None, 0.2),
        ("FLAT", _date_at(109), 1.5, 10),
        ("FLAT", _date_at(20), 1.05, math.nan),
        ("WIPED", _date_at(52), 0, 1),
        ("TWIN", _date_at(62), 0.1, -1),
        (None, _date_at(5), 2, 1),
    ]
    rows = [(action_id, *action) for action_id, action in enumerate(actions, start=1)]
    return rows + rows[1:3]


def _make_downloads() -> list[tuple]:
    def make_two_ticker_row(
        offset: int, x_close: float | None, y_close: float | None
    ) -> tuple:
        cells = [("Open", "X", 1.0), ("Close", "X", x_close), ("Close", "Y", y_close)]
        return (
            1,
            _date_at(offset),
            ["X", "Y"],
            [*cells, ("Close", "X", 99.0), ("Close", None, 5.0)],
        )

    return [
        make_two_ticker_row(0, 10.00005, 20.0),
        make_two_ticker_row(1, None, 0.0),
        make_two_ticker_row(1, None, 0.0),
        make_two_ticker_row(2, 11.0, math.nan),
        make_two_ticker_row(3, math.inf, 22.0),
        (2, _date_at(0), ["X"], [("Close", None, 50.0), ("close", None, 1.0), None]),
        (
            2,
            _date_at(1),
            ["X"],
            [("Close", None, 55.0), ("Close", "X", 56.0), (None, "X", 1.0)],
        ),
        (3, _date_at(0), [None], [("Close", None, 1.0)]),
        (4, _date_at(0), [], []),
    ]


_PRICE_LINES = [
    "2024-12-30,DESK,100",
    "2024-12-31,DESK,1.1e2",
    '"2025-01-02","DESK",""',
    "2025-01-02,DESK,120",
    "2025-01-03,DESK,99.",
    "2025-01-06,DESK,0",
    "2025-01-07,DESK,+5",
    '2024-12-30,"A,""B""",.5',
    '2024-12-31,"A,""B""",-0.25',
    "2024-12-30, PADDED ,1",
    '2024-12-30,IN"SIDE,1',
    "2024-12-30,NULL,1",
    "2024-12-30,ÅÅÅÅÅÅÅÅÅ𝐀,999999.9999",
    "2024-12-30,ELEVEN_CHAR,1",
    "2024-12-30,BIG,1000000",
    "2024-12-30,BIG,12",
    "2024-11-01,GAPS,19",
    "2024-11-01,GAPS,19",
]

_RETURN_LINES = [
    "2024-12-30,DESK,",
    "2024-12-31,DESK,0.1",
    "2025-01-02,DESK,0.000001",
    "2025-01-03,DESK,-1.00002e-01",
    "2025-01-06,DESK,-1",
    "2025-01-07,DESK,inf",
    "2025-01-07,DESK,0.0000035",
    "2025-02-03,DESK,",
    "2025-02-03,DESK,0.5",
    '2024-12-30,"A,""B""",0.3',
    '2024-12-31,"A,""B""",-1.5',
    "2025-01-02,UNPRICED,0.000001",
    "2025-01-03,UNPRICED,0.000002",
    "2025-01-02,BIG,1e6",
]

_MALFORMED_LINES = [
    "",
    ",,",
    "Date,Ticker,Close_Price",
    "2025-01-08,DESK",
    "2025-01-08,DESK,1,checked",
    '2025-01-08,"DESK,1',
    '2025-01-08,"DESK"X,1',
    '2025-01-08,DESK,"1,204.50"',
    "2025-02-30,DESK,1",
    "0000-01-01,DESK,1",
    "2025-1-8,DESK,1",
    "01/08/2025,DESK,1",
    "2025-01-08 00:00:00,DESK,1",
    ",DESK,1",
    '2025-01-08,"",1',
    *[
        f"2025-01-08,DESK,{text}"
        for text in ("NaN", "N/A", "12.5d", " 1", "1e999", "-", "0x1p3")
    ],
    "2025-01-08,DESK,\N{ARABIC-INDIC DIGIT ONE}",
    "<p>" + "try again, " * 1500,
    '"' + "x" * 17_000,
]

_SUMMARY_LINES = [
    "DESK,2020-01-02,2021-06-30,10.5,12.25,0.1667,0.3,-0.2,378",
    "DESK,2020-01-02,2021-06-30,1,1,1,1,1,1",
    '" A,""B"" ",,,,,,,,',
    "LARGE,2020-01-02,2021-06-30,1e-7,1234567.891,15000.123456789,,0,-3",
    "ELEVEN_CHAR,2020-01-02,2021-06-30,1,1,0,0,0,2",
    ",2020-01-02,2021-06-30,1,1,0,0,0,2",
    "FRACTION,2020-01-02,2021-06-30,1,1,0,0,0,2.0",
    "OVERFLOW,2020-01-02,2021-06-30,1,1,1e999,0,0,2",
    "BADDATE,2020-13-02,2021-06-30,1,1,0,0,0,2",
    "SHORT,2020-01-02",
]
