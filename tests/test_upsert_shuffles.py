"""Check that upserts compare stored rows only with updates, not with inserts, to limit shuffles."""

import pytest
from pyspark.sql import functions as F

from tests.builders import make_prices_df, generate_random_walks
from tests.work import recorded_work
from tidemark.operators.corrections import affected_returns
from tidemark.plans.price_store import open_store
from tidemark.sources.layouts import PRICES

NEW_TICKERS, DAYS = 100, 10


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def closes(session):
    prices = make_prices_df(
        session, A=[..., 3], **generate_random_walks(NEW_TICKERS, DAYS)
    )
    return prices.withColumn("replaces", F.col("ticker") == "A")


def test_partition_rewrite_does_not_shuffle_inserted_rows(session, tmp_path, closes):
    store = open_store(session, str(tmp_path))
    store.start(make_prices_df(session, A=[1, 2]))
    merged_df = store.warehouse.dated(PRICES.table).planned(closes)
    with recorded_work(session) as metrics:
        rows = merged_df.collect()
        assert metrics.rows_shuffled < 10
    assert len(rows) == NEW_TICKERS * DAYS + 2
    assert sorted(row.close_price for row in rows if row.ticker == "A") == [1, 3]


def test_affected_returns_shuffles_new_closes_once(session, closes):
    schema = "ticker string, period date, close_price double, is_changed boolean"
    stored_df = make_prices_df(session, A=[1, 2])
    openings_df = session.createDataFrame([], schema)
    with recorded_work(session) as metrics:
        rows = affected_returns(stored_df, closes, openings_df, "year").collect()
        assert metrics.rows_shuffled < NEW_TICKERS * DAYS + 10
    assert [row.daily_return for row in rows if row.ticker == "A"] == [2]
