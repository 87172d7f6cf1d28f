"""Tests for job outputs, failure recovery and idempotent reruns."""

import csv
import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import (
    day,
    line_table,
    make_prices_df,
    make_quote,
    to_sorted_tuples,
    write_table,
)
from tests.stops import stop, stopped_at
from tidemark.plans import analyse
from tidemark.plans.price_store import open_store
from tidemark.quality.deliveries import DuplicateKeyError
from tidemark.sources.layouts import PRICES

QUOTE_FEED = [
    make_quote(1, "B", day(0), 10),
    make_quote(2, "B", day(2), 12),
    make_quote(3, " A", day(1), 5),
    make_quote(4, " A", day(2), 4),
    make_quote(5, "C", day(3), 1),
]


def read_csv_parts(path: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header and rows of a CSV output directory, in part-file order."""
    contents = [part.read_text() for part in sorted(path.glob("part-*"))]
    parts = [list(csv.reader(text.splitlines(keepends=True))) for text in contents]
    assert len({tuple(part[0]) for part in parts}) == 1
    return parts[0][0], [row for part in parts for row in part[1:]]


@pytest.mark.usefixtures("many_slices")
def test_exports_are_sorted_across_part_files(spark, market_dir, tmp_path):
    _, exports = analyse.refresh_from_delivery(spark, market_dir, str(tmp_path))
    sort_columns = [
        "ticker",
        "ticker_a",
        "ticker_b",
        "type",
        "trade_date",
        "year_month",
        "yr",
    ]
    assert len(exports) == 7
    for name in exports:
        header, rows = read_csv_parts(tmp_path / "exports" / f"{name}.csv")
        sort_indices = [
            header.index(column) for column in sort_columns if column in header
        ]
        assert rows and rows == sorted(
            rows, key=lambda row: [row[i] for i in sort_indices]
        )


@pytest.mark.parametrize(
    ("stop_at", "still_to_load"),
    [
        ((DataFrameWriter, "parquet", 1), 1),
        ((DataFrameWriter, "parquet", 3), 1),
        ((DataFrameWriter, "insertInto", 0), 0),
        ((DataFrameWriter, "insertInto", 2), 0),
        (None, 1),
    ],
)
def test_append_is_idempotent(spark, tmp_path, stop_at, still_to_load):
    store = open_store(spark, str(tmp_path))
    quarantine_dir = str(tmp_path / "quarantine")
    store.start(make_prices_df(spark, A=[None]))
    csv_lines = [
        "2022-12-28,A,1",
        "2022-12-29,A,",
        "2022-12-29,A,2",
        "2022-12-29,A,3",
        "",
    ]
    lines_df = line_table(spark, PRICES, csv_lines, ["no date at all"])
    if stop_at:
        with stopped_at(*stop_at):
            store.append(lines_df)

    for expected_loaded in (still_to_load, 0):
        assert (
            store.append(lines_df).where("outcome = 'loaded'").count()
            == expected_loaded
        )
        assert to_sorted_tuples(store.read()) == [(day(0), "A", None), (day(1), "A", 2)]
        assert to_sorted_tuples(
            spark.read.parquet(quarantine_dir), "line_text", "reason"
        ) == [
            ("", "bad_shape"),
            ("2022-12-28,A,1", "already_stored"),
            ("2022-12-29,A,", "no_price"),
            ("2022-12-29,A,3", "repeated"),
            ("no date at all", "bad_shape"),
        ]
