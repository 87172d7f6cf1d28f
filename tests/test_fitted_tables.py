"""On a cluster, a new store is partitioned by row count, not by the shuffle partition setting."""

import pytest

from tests.builders import make_prices_df, generate_random_walks
from tidemark.plans.price_store import PriceStore
from tidemark.sources import dated_tables
from tidemark.sources.dated_tables import Partitioning
from tidemark.sources.warehouse import Warehouse


@pytest.fixture(autouse=True)
def on_a_cluster(monkeypatch):
    monkeypatch.setattr(dated_tables, "is_single_machine", lambda _: False)


def test_large_input_gets_more_buckets_and_monthly_partitions(spark, monkeypatch):
    monkeypatch.setattr(dated_tables, "ROWS_PER_BUCKET", 20)
    monkeypatch.setattr(dated_tables, "MIN_ROWS_PER_FILE", 2)
    cores = spark.sparkContext.defaultParallelism
    prices = make_prices_df(spark, **generate_random_walks(cores, 60))
    assert Partitioning.fitted_to(prices) == Partitioning("month", 3 * cores)


def test_explicit_partitioning_is_preserved(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), partitioning=Partitioning("year", 3))
    PriceStore(warehouse).start(make_prices_df(spark, A=[1]))
    assert Warehouse(spark, str(tmp_path)).partitioning == Partitioning("year", 3)
