"""Tests for auditing stored returns against stored prices and repairing discrepancies."""

import pytest
from pyspark.sql import functions as F

from tests.builders import make_prices_df, make_returns_df, values
from tests.comparison import assert_same_rows
from tests.stops import stopped_at
from tests.test_price_store import (
    LAST_DAY,
    list_part_files,
    make_market_prices,
    create_store,
)
from tests.work import recorded_work
from tidemark.cli import main
from tidemark.operators.returns import daily_returns
from tidemark.plans.price_store import PriceStore, open_store
from tidemark.sources.dated_tables import DatePartitionedTable
from tidemark.sources.layouts import RETURNS


@pytest.fixture
def spoilt(spark, tmp_path) -> PriceStore:
    """Build a three-month store where T1 has no October returns and an incorrect last return."""
    prices = make_market_prices(spark, 70)
    is_target = F.col("ticker") == "T1"
    date = F.col("trade_date")
    corrupted_return = F.when(is_target & (date == LAST_DAY), 9.0).otherwise(
        F.col("daily_return")
    )
    returns = daily_returns(prices).where(~is_target | (F.month(date) > 10))
    store = create_store(spark, tmp_path, prices)
    store.warehouse.replace(
        RETURNS.table, returns.withColumn("daily_return", corrupted_return)
    )
    return store


def test_audit_and_repair_handle_each_finding_type(spark, tmp_path, capsys):
    store = create_store(
        spark, tmp_path, make_prices_df(spark, A=[1, 2, None, 3, 6, 3], B=[5])
    )
    returns = make_returns_df(spark, A=[0, 1.000001, ..., None, 2, -0.5, 0.25])
    store.warehouse.replace(RETURNS.table, returns)
    assert values(store.audit_returns(), "finding") == [
        *["wrong", "missing", "wrong", "wrong", "orphaned"],
        "missing",
    ]
    main(["audit", str(tmp_path), "--repair"])
    assert "orphaned" in capsys.readouterr().out
    repaired_returns = values(store.warehouse.read(RETURNS.table), "daily_return")
    assert repaired_returns == [None, 1.000001, 0, 0.5, 1, -0.5, 0.25, None]


def test_repair_rewrites_only_partition_with_incorrect_return(spark, tmp_path, spoilt):
    with recorded_work(spark) as metrics:
        spoilt.audit_returns()
        assert metrics.rows_read and not metrics.rows_shuffled

    files_before = list_part_files(tmp_path)
    spoilt.repair_returns()
    files_after = list_part_files(tmp_path)
    assert {file.rsplit("/", 1)[0] for file in files_before - files_after} == {
        "stock_returns/period=2024-12-01"
    }
    assert not any("2024-11" in file for file in files_after - files_before)
    assert (
        spoilt.repair_returns().isEmpty() and list_part_files(tmp_path) == files_after
    )


def test_interrupted_repair_completes_on_next_run(spark, tmp_path, spoilt):
    with stopped_at(DatePartitionedTable, "append"):
        spoilt.repair_returns()
    store = open_store(spark, str(tmp_path))
    assert store.repair_returns().isEmpty()
    assert_same_rows(store.warehouse.read(RETURNS.table), daily_returns(store.read()))
