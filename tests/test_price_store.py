"""Tests for partitioned, bucketed tables: query plans, incremental updates and crash recovery."""

import datetime as dt
import random
import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    day,
    line_table,
    make_prices_df,
    make_quote,
    make_quotes_df,
    to_sorted_tuples,
    values,
)
from tests.comparison import assert_same_rows
from tests.stops import stopped_at
from tests.work import recorded_work
from tidemark.operators.returns import daily_returns
from tidemark.plans.price_store import PriceStore, open_store
from tidemark.plans.views import load_tables
from tidemark.quality.deliveries import missing_returns, prices_with_returns
from tidemark.queries import returns, risk
from tidemark.sources import dated_tables
from tidemark.sources.dated_tables import (
    DatePartitionedTable,
    Partitioning,
    bucketed_joins,
)
from tidemark.sources.files import MarkerLog
from tidemark.sources.layouts import PRICES, RETURNS
from tidemark.sources.parquet import save
from tidemark.sources.tables import read_prices
from tidemark.sources.warehouse import UnfinishedTableError, Warehouse

NUM_TICKERS = 40
LAST_DAY = dt.date(2024, 12, 20)


def make_market_prices(spark, num_days: int):
    """Build one close per ticker per day for ``num_days`` days ending on ``LAST_DAY``."""
    return spark.range(NUM_TICKERS * num_days).select(
        F.date_sub(F.lit(LAST_DAY), (F.col("id") / NUM_TICKERS).cast("int")).alias(
            "trade_date"
        ),
        F.concat(F.lit("T"), F.col("id") % NUM_TICKERS).alias("ticker"),
        (100.0 + F.col("id") % 7).alias("close_price"),
    )


def create_store(
    spark, folder: Path, prices, period: str = "month", num_buckets: int = 2
) -> PriceStore:
    store = PriceStore(
        Warehouse(spark, str(folder), partitioning=Partitioning(period, num_buckets))
    )
    store.replace(prices)
    return store


def list_part_files(folder: Path) -> set[str]:
    return {str(path.relative_to(folder)) for path in folder.glob("*/period=*/part-*")}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows_read(spark, df) -> int:
    with recorded_work(spark) as metrics:
        df.collect()
        return metrics.rows_read


@pytest.fixture(scope="module")
def year_dir(spark, tmp_path_factory) -> str:
    """Return a directory holding a year of prices that is not registered in the catalog."""
    folder = tmp_path_factory.mktemp("year")
    create_store(
        spark, folder / "written", make_market_prices(spark, 350), "quarter", 8
    )
    return str(shutil.copytree(folder / "written", folder / "copied"))


@pytest.mark.parametrize(
    "query", [risk.drawdown, risk.rolling_volatility, returns.daily_returns]
)
def test_queries_on_bucketed_table_avoid_shuffle_and_prune_buckets(
    spark, year_dir, query
):
    df = query(spark, year_dir)
    assert "Exchange" not in get_physical_plan(df) and df.count() >= NUM_TICKERS * 349
    assert "SelectedBucketsCount: 1 out of 8" in get_physical_plan(
        df.where("ticker = 'T1'")
    )


@pytest.mark.parametrize("join", [prices_with_returns, missing_returns])
def test_stored_prices_and_returns_join_without_a_shuffle(spark, year_dir, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = load_tables(session, year_dir)
    prices = make_market_prices(spark, 350)
    with bucketed_joins(session):
        joined = join(tables[PRICES], tables[RETURNS])
        assert "SortMergeJoin" in get_physical_plan(
            joined
        ) and "Exchange" not in get_physical_plan(joined)
        assert_same_rows(joined, join(prices, daily_returns(prices)))


def test_lookups_prune_most_stored_rows(spark, year_dir):
    store = open_store(spark.newSession(), year_dir)
    total_rows = 2 * NUM_TICKERS * 350
    history = store.by_tickers(["T1", None, "T1", "t1", "T1' OR 'a' = 'a"])
    snapshot = store.by_dates([dt.date(2024, 7, 1), None, dt.date(1999, 1, 1)])
    assert history.count() == 350 and rows_read(spark, history) < total_rows / 4
    assert (
        snapshot.dropna().count() == NUM_TICKERS
        and rows_read(spark, snapshot) < total_rows / 3
    )
    assert store.by_tickers([]).isEmpty() and store.by_dates([None]).isEmpty()


def test_lookup_finds_tickers_above_in_list_limit(spark, year_dir, monkeypatch):
    monkeypatch.setattr(dated_tables, "MAX_NAMED_TICKERS", 1)
    assert open_store(spark, year_dir).by_tickers(["T1", "T2", "NONE"]).count() == 700


def test_daily_update_cost_is_independent_of_history_length(spark, tmp_path):
    lines = [f"2024-12-23,T{i},5" for i in range(NUM_TICKERS + 1)] + ["broken"]
    quotes = [make_quote(i, f"T{i}", LAST_DAY, 7) for i in range(NUM_TICKERS + 2)]

    def measure_cost(num_days: int) -> tuple[int, int]:
        store = create_store(
            spark,
            tmp_path / str(num_days),
            make_market_prices(spark, num_days),
            "quarter",
        )
        with recorded_work(spark) as metrics:
            store.append(line_table(spark, PRICES, lines))
            store.merge(make_quotes_df(spark, quotes))
            return metrics.rows_read, metrics.rows_shuffled

    assert measure_cost(1_000) == pytest.approx(measure_cost(200), rel=0.02)


def test_single_ticker_backfill_cost_is_independent_of_prior_loads(spark, tmp_path):
    def make_history_files(*tickers: str) -> list[list[str]]:
        return [
            [f"{day(n)},{ticker},{n or 'N/A'}" for n in range(100)]
            for ticker in tickers
        ]

    def measure_cost(num_prior_files: int) -> tuple[int, int]:
        store = open_store(spark, str(tmp_path / str(num_prior_files)))
        store.start(make_prices_df(spark))
        store.append(
            line_table(
                spark, PRICES, *make_history_files(*map(str, range(num_prior_files)))
            )
        )
        with recorded_work(spark) as metrics:
            store.append(line_table(spark, PRICES, *make_history_files("1NEW")))
            return metrics.rows_read, metrics.rows_shuffled

    assert measure_cost(200) == pytest.approx(measure_cost(10), rel=0.02)


@pytest.mark.parametrize("named_tickers", [1, 1_000], ids=["sifted", "named"])
def test_sparse_append_across_history_shuffles_only_matching_keys(
    spark, tmp_path, monkeypatch, named_tickers
):
    monkeypatch.setattr(dated_tables, "MAX_NAMED_TICKERS", named_tickers)
    store = PriceStore(
        Warehouse(spark, str(tmp_path), partitioning=Partitioning("year", 2))
    )
    store.start(make_market_prices(spark, 1_000))
    existing_key_lines = [
        f"{LAST_DAY - dt.timedelta(25 * n)},T{n},5" for n in range(NUM_TICKERS)
    ]
    with recorded_work(spark) as metrics:
        outcomes = store.append(
            line_table(spark, PRICES, [*existing_key_lines, "2024-12-23,T1,5"])
        )
        assert metrics.rows_shuffled < NUM_TICKERS * 1_000 / 20
    assert to_sorted_tuples(outcomes.groupBy("outcome").count()) == [
        ("already_stored", 40),
        ("loaded", 1),
    ]


def test_backfilling_many_new_tickers_does_not_shuffle_existing_tickers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dated_tables, "MAX_NAMED_TICKERS", 1)
    store = create_store(spark, tmp_path, make_market_prices(spark, 1_000), "year")
    lines = [f"{LAST_DAY - dt.timedelta(50 * n)},NEW{n % 2},{1 + n}" for n in range(20)]
    with recorded_work(spark) as metrics:
        store.append(line_table(spark, PRICES, lines))
        assert metrics.rows_shuffled < NUM_TICKERS * 1_000 / 20
    assert_same_rows(store.warehouse.read(RETURNS.table), daily_returns(store.read()))


def test_compaction_merges_appended_files_and_preserves_rows(spark, tmp_path):
    store = create_store(spark, tmp_path, make_prices_df(spark, A=[1, 2, 3, 4]))
    store.merge(make_quotes_df(spark, [make_quote(1, "A", day(4), 5)]))
    rows = to_sorted_tuples(store.by_tickers(["A"]))
    files = list_part_files(tmp_path)
    assert store.warehouse.compact() == {"stock_prices": 1, "stock_returns": 1}
    assert (
        to_sorted_tuples(store.by_tickers(["A"])) == rows
        and len(list_part_files(tmp_path)) == len(files) - 2
    )
    assert store.warehouse.compact() == {}


def test_later_updates_register_new_partitions_in_named_database(spark, tmp_path):
    PriceStore(Warehouse(spark, str(tmp_path), "named_desk")).start(
        make_prices_df(spark, A=[1])
    )
    open_store(spark, str(tmp_path)).merge(
        make_quotes_df(spark, [make_quote(1, "A", day(300), 5)])
    )
    assert values(
        spark.newSession().table("named_desk.stock_prices"), "close_price"
    ) == [1, 5]


def test_correction_rewrites_only_affected_partition(spark, tmp_path):
    store = create_store(spark, tmp_path, make_market_prices(spark, 100))
    files = list_part_files(tmp_path)
    store.merge(make_quotes_df(spark, [make_quote(1, "T1", dt.date(2024, 10, 15), 1)]))
    rewritten_partitions = {
        name.rpartition("/")[0] for name in files - list_part_files(tmp_path)
    }
    assert rewritten_partitions == {
        "stock_prices/period=2024-10-01",
        "stock_returns/period=2024-10-01",
    }
    assert_same_rows(store.warehouse.read(RETURNS.table), daily_returns(store.read()))


def test_returns_match_full_rebuild_after_each_merge(spark, tmp_path):
    rng = random.Random(3)
    closes = [None, 0, 1, 2, 4, 5]
    series = {
        f"T{n}": rng.choices([*closes, ...], [1] * 6 + [40], k=130) for n in range(60)
    }
    for history in series.values():
        history[:25], history[70:95] = [...] * 25, [...] * 25
    store = create_store(spark, tmp_path, make_prices_df(spark, **series))
    for batch_index, day_offsets in enumerate(
        [range(40, 45), range(160), range(125, 175)]
    ):
        keys = [
            (f"T{rng.randrange(70)}", day(rng.choice(day_offsets))) for _ in range(80)
        ]
        quotes = [
            make_quote(100 * batch_index + n, *key, rng.choice(closes))
            for n, key in enumerate(keys)
        ]
        store.merge(make_quotes_df(spark, quotes))
        assert_same_rows(
            store.warehouse.read(RETURNS.table), daily_returns(store.read())
        )


def test_append_handles_calendar_boundary_dates(spark, tmp_path):
    store = create_store(spark, tmp_path, make_prices_df(spark, A=[2]))
    store.append(
        line_table(
            spark, PRICES, ["0001-01-01,A,1", "9999-12-31,A,6", "1582-10-10,B,1"]
        )
    )
    assert values(store.by_tickers(["A"]), "daily_return") == [None, 1, 2]
    outcomes = store.append(line_table(spark, PRICES, ["1582-10-10,B,2"]))
    assert to_sorted_tuples(outcomes, "outcome") == [("already_stored",)]


def test_journal_records_outcomes_of_each_delivery_exactly_once(spark, tmp_path):
    store = open_store(spark, str(tmp_path))
    store.start(make_prices_df(spark, A=[100, 50]))
    eod_quotes_df = make_quotes_df(
        spark, [make_quote(2, "A", day(0), 110), make_quote(4, "A", day(1), 50)]
    )
    intraday_quotes = [
        make_quote(quote_id, "A", day(quote_id // 2), 101, hours=15)
        for quote_id in (1, 3, 5)
    ]
    for delivery in (
        eod_quotes_df,
        make_quotes_df(spark, intraday_quotes),
        eod_quotes_df,
    ):
        store.merge(delivery)
    assert values(store.read(), "close_price") == [110, 50, 101]
    assert to_sorted_tuples(
        store.journal(), "delivery", "outcome", "old_price", "close_price", "quote_id"
    ) == [
        (0, "confirmed", 50, 50, 4),
        (0, "updated", 100, 110, 2),
        (1, "inserted", None, 101, 5),
        (1, "stale", 50, 50, 4),
        (1, "stale", 110, 110, 2),
    ]

    store.replace(make_prices_df(spark, A=[100]))
    assert store.journal().isEmpty()
    assert to_sorted_tuples(
        store.merge(make_quotes_df(spark, intraday_quotes[:1])), "outcome"
    ) == [("updated",)]


class TestStops:
    QUOTES = (make_quote(1, "A", day(1), 5), make_quote(2, "A", day(30), 20))

    @pytest.fixture
    def store(self, spark, tmp_path) -> PriceStore:
        return create_store(
            spark, tmp_path / "store", make_prices_df(spark, A=[10, 20], B=[1, 1, 1, 2])
        )

    def assert_restart_completes(self, spark, folder: str) -> None:
        store = open_store(spark.newSession(), folder)
        store.start(make_prices_df(spark, NEVER=[1]))
        store.merge(make_quotes_df(store.warehouse.spark, self.QUOTES))
        stored_df = store.by_tickers(["A", "B"])
        assert values(stored_df, "close_price") == [10, 5, 20, 1, 1, 1, 2]
        assert values(stored_df, "daily_return") == [None, -0.5, 3, None, 0, 0, 1]
        assert values(store.journal(), "outcome") == ["updated", "inserted"]

    @pytest.mark.parametrize(
        "entries", [0, 1], ids=["before_any_write", "after_all_writes"]
    )
    def test_prices_and_journal_are_consistent_after_restart(
        self, spark, store, entries
    ):
        with stopped_at(MarkerLog, "append", after_calls=entries):
            store.merge(make_quotes_df(spark, self.QUOTES))
        self.assert_restart_completes(spark, store.warehouse.folder)

    def test_restart_recovers_partition_lost_during_rewrite(
        self, spark, tmp_path, store
    ):
        with stopped_at(DatePartitionedTable, "rewrite"):
            store.merge(make_quotes_df(spark, self.QUOTES))
        # Simulate a crash after Spark has deleted the old partition but before it moves the new one in.
        ignore_deleted = shutil.ignore_patterns("period=2022-12-01")
        folder = str(
            shutil.copytree(
                tmp_path / "store", tmp_path / "killed", ignore=ignore_deleted
            )
        )
        with pytest.raises(UnfinishedTableError, match="stock_prices"):
            read_prices(spark, folder)
        self.assert_restart_completes(spark, folder)

    def test_interrupted_replace_never_serves_new_prices_with_stale_returns(
        self, spark, store
    ):
        with stopped_at(Warehouse, "replace", after_calls=1):
            store.replace(make_prices_df(spark, A=[1, 4]))
        with pytest.raises(UnfinishedTableError, match="stock_returns"):
            store.by_tickers(["A"])
        store.replace(make_prices_df(spark, A=[1, 4]))
        assert values(store.by_tickers(["A", "B"]), "daily_return") == [None, 3]

    def test_temporary_files_from_killed_append_are_never_committed(
        self, spark, tmp_path, store
    ):
        table_dir = tmp_path / "store" / PRICES.table
        uncommitted_dir = (
            table_dir / "_temporary/0/task_1_0001_m_000000/period=2023-02-01"
        )
        shutil.copytree(table_dir / "period=2023-01-01", uncommitted_dir)
        self.assert_restart_completes(spark, store.warehouse.folder)


def test_externally_written_unpartitioned_table_is_append_only(spark, tmp_path):
    make_prices_df(spark, A=[1]).write.parquet(str(tmp_path / PRICES.table))
    store = open_store(spark, str(tmp_path))
    store.merge(make_quotes_df(spark, [make_quote(1, "A", day(1), 2)]))
    with pytest.raises(FileExistsError, match="not written by tidemark"):
        store.merge(make_quotes_df(spark, [make_quote(2, "A", day(0), 3)]))
    assert_same_rows(read_prices(spark, str(tmp_path)), make_prices_df(spark, A=[1, 2]))


def test_first_correction_partitions_unpartitioned_tidemark_table(spark, tmp_path):
    save(make_prices_df(spark, A=[1, 2, 3, 4]), str(tmp_path), PRICES.table)
    open_store(spark, str(tmp_path)).merge(
        make_quotes_df(spark, [make_quote(1, "A", day(0), 5)])
    )
    prices = read_prices(spark, str(tmp_path))
    assert_same_rows(prices, make_prices_df(spark, A=[5, 2, 3, 4]))
    assert all(
        re.search(r"/period=202\d-(10|01)-01/", name) for name in prices.inputFiles()
    )


@pytest.mark.parametrize("period", ["month", "quarter", "year"])
def test_partition_bounds_match_spark_date_truncation(spark, period):
    by_period = make_market_prices(spark, 400).groupBy(
        F.trunc("trade_date", period).alias("start")
    )
    spans = to_sorted_tuples(by_period.agg(F.max("trade_date").alias("end")))[:-1]
    assert spans == [Partitioning(period, 1).span_of(end) for _, end in spans]
    assert Partitioning(period, 1).span_of(dt.date.max)[1] == dt.date.max
