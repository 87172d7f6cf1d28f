"""Tests for restating date ranges of stored history and repartitioning whole tables."""

import datetime as dt
import math
import random
import shutil

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    day,
    line_table,
    make_prices_df,
    make_quote,
    make_quotes_df,
    make_series_rows,
    to_sorted_tuples,
    values,
)
from tests.comparison import assert_same_rows
from tests.stops import stopped_at
from tests.test_price_store import (
    list_part_files,
    make_market_prices,
    create_store,
    get_physical_plan,
)
from tidemark.operators.returns import daily_returns
from tidemark.plans.price_store import open_store
from tidemark.quality.deliveries import DuplicateKeyError
from tidemark.sources.dated_tables import DatePartitionedTable, Partitioning
from tidemark.sources.layouts import PRICES, RETURNS
from tidemark.sources.tables import read_prices
from tidemark.sources.warehouse import UnfinishedTableError

FETCHED_AT = dt.datetime(2025, 1, 1)


def test_restate_overwrites_only_the_downloaded_date_range(spark, tmp_path):
    store = create_store(
        spark, tmp_path, make_prices_df(spark, A=[1, 2, 3, 4, 5, 10], B=[1, 2])
    )
    download_df = make_prices_df(spark, A=[..., 2, ..., math.nan, 8], C=[None, 7])
    null_ticker_df = make_prices_df(spark, D=[1]).withColumn("ticker", F.lit(None))
    assert values(
        store.restate(download_df.union(null_ticker_df), FETCHED_AT), "outcome"
    ) == [
        *["confirmed", "withdrawn", "withdrawn", "updated"],
        *["inserted", "inserted"],
    ]
    stored_df = store.by_tickers("ABC")
    files = list_part_files(tmp_path)
    assert values(stored_df, "close_price") == [1, 2, None, None, 8, 10, 1, 2, None, 7]
    assert values(stored_df, "daily_return") == [
        None,
        1,
        0,
        0,
        3,
        0.25,
        None,
        1,
        None,
        None,
    ]

    assert set(values(store.restate(download_df, FETCHED_AT), "outcome")) == {
        "confirmed"
    }
    assert store.restate(download_df.limit(0), FETCHED_AT).isEmpty()
    with pytest.raises(DuplicateKeyError):
        store.restate(download_df.union(download_df), FETCHED_AT)
    assert list_part_files(tmp_path) == files


def test_prices_and_returns_match_full_rebuild_after_each_restatement(spark, tmp_path):
    rng = random.Random(8)

    def make_random_closes(start_offset: int, num_days: int) -> list:
        closes = rng.choices([None, 0, 1, 2, 5, ...], [5, 1, 1, 1, 1, 50], k=num_days)
        return [...] * start_offset + closes

    series = {f"T{n}": make_random_closes(25, 100) for n in range(150)}
    store = create_store(spark, tmp_path, make_prices_df(spark, **series))
    expected = {row[:2]: row[2] for row in make_series_rows(series)}
    for batch_index in range(3):
        series = {
            f"T{n}": make_random_closes(*rng.sample(range(90), 2))
            for n in range(20, 160)
        }
        downloaded = {row[:2]: row[2] for row in make_series_rows(series)}
        for date, ticker in expected:
            dates = [key[0] for key in downloaded if key[1] == ticker]
            if dates and min(dates) <= date <= max(dates):
                expected[date, ticker] = None
        expected |= downloaded

        store.restate(
            make_prices_df(spark, **series), FETCHED_AT + dt.timedelta(batch_index)
        )
        assert {row[:2]: row[2] for row in to_sorted_tuples(store.read())} == expected
        assert_same_rows(
            store.warehouse.read(RETURNS.table), daily_returns(store.read())
        )


def test_latest_fetch_wins_between_quotes_and_downloads(spark, tmp_path):
    store = open_store(spark, str(tmp_path))
    store.start(make_prices_df(spark, A=[1], B=[1]))
    store.merge(make_quotes_df(spark, [make_quote(1, "A", day(0), 22, hours=22)]))
    fetched_at_20_utc = dt.datetime.fromisoformat(f"{day(0)}T23:00+03:00")
    restated = store.restate(
        make_prices_df(spark, A=[None], B=[None]), fetched_at_20_utc
    )
    assert values(restated, "outcome") == ["stale", "withdrawn"]
    store.merge(make_quotes_df(spark, [make_quote(2, "B", day(0), 15, hours=15)]))
    assert values(store.read(), "close_price") == [22, None]


def test_full_restatement_rewrites_only_changed_partition(spark, tmp_path):
    prices = make_market_prices(spark, 100)
    store = create_store(spark, tmp_path, prices)
    files = list_part_files(tmp_path)
    store.restate(
        prices.where("ticker != 'T1' OR trade_date != '2024-10-15'"), FETCHED_AT
    )
    rewritten_partitions = {
        name.rpartition("/")[0] for name in files - list_part_files(tmp_path)
    }
    assert rewritten_partitions == {
        "stock_prices/period=2024-10-01",
        "stock_returns/period=2024-10-01",
    }


def test_repartitioning_preserves_rows_and_ingestion_state(spark, tmp_path):
    store = create_store(
        spark, tmp_path, make_prices_df(spark, A=[..., ..., ..., 1]), "year", 1
    )
    lines = line_table(spark, PRICES, [f"{day(30)},A,2", "broken"])
    store.append(lines)
    store.merge(make_quotes_df(spark, [make_quote(2, "A", day(90), 8)]))
    store.recut(Partitioning("month", 3))

    store = open_store(spark, str(tmp_path))
    assert "SelectedBucketsCount: 1 out of 3" in get_physical_plan(
        daily_returns(store.read()).where("ticker = 'A'")
    )
    store.append(lines)
    store.merge(
        make_quotes_df(
            spark, [make_quote(1, "A", day(90), 7), make_quote(3, "A", day(60), 4)]
        )
    )
    assert values(store.by_tickers(["A"]), "daily_return") == [None, 1, 1, 1]
    assert to_sorted_tuples(store.warehouse.read("quarantine"), "line_text") == [
        ("broken",)
    ]


def test_interrupted_repartitioning_recovers_without_data_loss(spark, tmp_path):
    store = create_store(
        spark, tmp_path / "store", make_prices_df(spark, A=[1, 2, 4, 2])
    )
    with stopped_at(DatePartitionedTable, "replace", after_calls=1):
        store.recut(Partitioning("year", 3))
    # Simulate a crash after Spark has cleared the table directories but before it rewrites them.
    ignore_deleted = shutil.ignore_patterns("period=*", "_PARTITIONED-month-*")
    folder = str(
        shutil.copytree(tmp_path / "store", tmp_path / "killed", ignore=ignore_deleted)
    )
    with pytest.raises(UnfinishedTableError):
        read_prices(spark, folder)

    store = open_store(spark.newSession(), folder)
    assert store.is_started() and store.warehouse.partitioning == Partitioning(
        "year", 3
    )
    assert values(store.by_tickers(["A"]), "daily_return") == [None, 1, 1, -0.5]


def test_repartitioning_rejects_externally_written_table(spark, tmp_path):
    make_prices_df(spark, A=[1]).write.parquet(str(tmp_path / PRICES.table))
    with pytest.raises(FileExistsError, match="not written by tidemark"):
        open_store(spark, str(tmp_path)).recut(Partitioning("year", 3))
    assert values(read_prices(spark, str(tmp_path)), "close_price") == [1]
