"""Maintenance jobs that keep stored tables, exports and correlations up to date across runs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import month_start
from tidemark.operators.reshape import extract_download_closes
from tidemark.operators.series import TICKER_DATE_KEY, stack
from tidemark.operators.skew import with_group_aggregates
from tidemark.plans.correlation_store import CorrelationStore
from tidemark.plans.export_generations import (
    current_exports,
    export_changes,
    publish_exports,
)
from tidemark.plans.load import load_tables
from tidemark.plans.price_store import PriceStore, open_store
from tidemark.plans.updates import merge_quotes
from tidemark.quality.deliveries import RETURN_TOLERANCE, prices_with_returns
from tidemark.queries import sql_parts as sql
from tidemark.queries.downloads import DOWNLOAD_CLOSES_SQL
from tidemark.queries.refreshes import MERGED_PRICES_SQL, export_report_sql
from tidemark.queries.settings import RUN_DATE
from tidemark.queries.warehouses import APPENDED_AND_MERGED
from tidemark.runtime import new_run_folder, map_concurrently
from tidemark.sources.dated_tables import Partitioning, bucketed_joins
from tidemark.sources.layouts import PRICES, RETURNS
from tidemark.sources.parquet import stage
from tidemark.sources.tables import (
    read_downloads,
    read_portfolios,
    read_prices,
    read_quotes,
)
from tidemark.sources.text_lines import read_delivery
from tidemark.sources.warehouse import Warehouse

NUM_DELIVERIES = 3
NUM_NEW_DAYS = 3

_STORED_AND_MERGED_CTES = f"""
    {sql.STORED_CTES},
    merged AS (SELECT trade_date, ticker, close_price FROM ({MERGED_PRICES_SQL})),
    merged_moves AS (FROM ({sql.padded_returns("merged")}) WHERE daily_return NOTNULL)
"""
_VALUES_UNCHANGED = "old.figures IS NOT DISTINCT FROM new.figures"


def price_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store prices and returns, then look them up by portfolio ticker and by month-end date."""
    prices = read_prices(spark, data_dir)
    run_dir = new_run_folder(spark, "store")
    open_store(spark, run_dir).replace(prices)
    store = open_store(spark, run_dir)
    month_ends = (
        prices.groupBy(month_start().alias("month"))
        .agg(F.max("trade_date"))
        .drop("month")
    )
    lookups = {
        "ticker": store.by_tickers(
            read_portfolios(spark, data_dir).select(F.explode("tickers"))
        ),
        "date": store.by_dates(month_ends),
    }
    return stack(
        df.select(F.lit(name).alias("lookup"), "*") for name, df in lookups.items()
    )


PRICE_LOOKUPS_SQL = f"""
    WITH {sql.STORED_CTES}, stored AS (SELECT ticker, trade_date, close_price, daily_return FROM daily)
    SELECT 'ticker' AS lookup, * FROM stored
    WHERE ticker IN (SELECT unnest(tickers) FROM portfolios)
    UNION ALL
    SELECT 'date', * FROM stored
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY {sql.MONTH})
"""


def maintained_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a delivery and merge the feed, then join the stored prices to their returns."""
    store = open_store(spark, new_run_folder(spark, "store"))
    store.replace(read_prices(spark, data_dir))
    store.append(read_delivery(spark, data_dir, PRICES))
    store.merge(read_quotes(spark, data_dir))
    return _read_prices_with_returns(store)


def _read_prices_with_returns(store: PriceStore) -> DataFrame:
    with bucketed_joins(store.warehouse.spark):
        return stage(
            prices_with_returns(store.read(), store.warehouse.read(RETURNS.table))
        )


MAINTAINED_RETURNS_SQL = f"""
    WITH {APPENDED_AND_MERGED}
    SELECT trade_date, ticker, close_price, true AS has_return, daily_return
    FROM ({sql.padded_returns("merged")})
"""


def repaired_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery, repair its returns from its prices, and list them with any discrepancies."""
    warehouse = Warehouse(spark, new_run_folder(spark, "store"))
    load_tables(warehouse, data_dir)
    discrepancies = PriceStore(warehouse).repair_returns().drop("expected_return")
    return warehouse.read(RETURNS.table).join(
        discrepancies, list(TICKER_DATE_KEY), "left"
    )


REPAIRED_RETURNS_SQL = f"""
    WITH {sql.DELIVERED_CTES},
    compared AS (
        SELECT ticker, trade_date, r.daily_return AS stored, p.daily_return AS due,
               CASE WHEN r.ticker ISNULL THEN 'missing'
                    WHEN p.ticker ISNULL THEN 'orphaned'
                    WHEN (stored ISNULL) != (due ISNULL) OR abs(stored - due) > {RETURN_TOLERANCE}
                    THEN 'wrong'
               END AS finding
        FROM ({sql.padded_returns("loaded_prices")}) p
        FULL JOIN loaded_returns r USING (ticker, trade_date)
    )
    SELECT ticker, trade_date, if(finding IN ('missing', 'wrong'), due, stored) AS daily_return,
           finding, if(finding NOTNULL, stored, NULL) AS stored_return
    FROM compared
"""


def restated_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each ticker's earlier downloads, then overwrite its latest download's date range."""
    closes = extract_download_closes(read_downloads(spark, data_dir))
    agg_exprs = [F.max("download_id").alias("newest")]
    closes = stage(
        with_group_aggregates(
            stage(closes), ["ticker"], agg_exprs, salt_by=["download_id"]
        )
    )
    is_latest = F.col("download_id") == F.col("newest")
    close_col = "close_price"
    earlier_by_key = closes.where(~is_latest).groupBy(*TICKER_DATE_KEY)
    store = open_store(spark, new_run_folder(spark, "store"))
    store.replace(
        earlier_by_key.agg(F.max_by(close_col, "download_id").alias(close_col))
    )
    outcomes = store.restate(
        closes.where(is_latest), dt.datetime.combine(RUN_DATE, dt.time())
    )
    return _read_prices_with_returns(store).join(
        outcomes.select(*TICKER_DATE_KEY, "outcome"), list(TICKER_DATE_KEY), "left"
    )


RESTATED_HISTORIES_SQL = f"""
    WITH closes AS (
        SELECT *, download_id = max(download_id) OVER (PARTITION BY ticker) AS is_newest
        FROM ({DOWNLOAD_CLOSES_SQL})
    ),
    earlier AS (
        SELECT DISTINCT ON (ticker, trade_date) * FROM closes WHERE NOT is_newest
        ORDER BY download_id DESC
    ),
    newest AS (FROM closes WHERE is_newest),
    stretches AS (
        SELECT ticker, min(trade_date) AS first_day, max(trade_date) AS last_day
        FROM newest GROUP BY ticker
    ),
    restated AS (
        SELECT trade_date, ticker,
               CASE WHEN trade_date NOT BETWEEN first_day AND last_day THEN NULL
                    WHEN e.download_id ISNULL THEN 'inserted'
                    WHEN n.close_price IS NOT DISTINCT FROM e.close_price THEN 'confirmed'
                    WHEN n.close_price ISNULL THEN 'withdrawn'
                    ELSE 'updated'
               END AS outcome,
               if(outcome ISNULL, e.close_price, n.close_price) AS close_price
        FROM earlier e FULL JOIN newest n USING (ticker, trade_date) JOIN stretches USING (ticker)
    )
    SELECT ticker, trade_date, close_price, true AS has_return, daily_return, outcome
    FROM ({sql.padded_returns("restated")})
"""


def repartitioned_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition yearly price and return tables more finely, merge the feed, and read both."""
    target_partitioning = Partitioning.suited_to(spark)
    run_dir = new_run_folder(spark, "store")
    yearly_partitioning = Partitioning("year", (target_partitioning.buckets + 1) // 2)
    PriceStore(Warehouse(spark, run_dir, partitioning=yearly_partitioning)).replace(
        read_prices(spark, data_dir)
    )
    store = open_store(spark, run_dir)
    store.recut(target_partitioning)
    store.merge(read_quotes(spark, data_dir))
    return _read_prices_with_returns(store)


REPARTITIONED_TABLES_SQL = f"""
    SELECT trade_date, ticker, close_price, true AS has_return, daily_return
    FROM ({sql.padded_returns(f"({MERGED_PRICES_SQL})")})
"""


def merge_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed in three overlapping batches and return the journal of upsert outcomes."""
    quotes = read_quotes(spark, data_dir)
    run_dir = new_run_folder(spark, "store")
    open_store(spark, run_dir).start(read_prices(spark, data_dir))
    for batch_id in range(NUM_DELIVERIES):
        batch = quotes.where(F.pmod("quote_id", NUM_DELIVERIES) == batch_id)
        open_store(spark, run_dir).merge(batch, batch_id)
    return (
        open_store(spark, run_dir)
        .journal()
        .drop("fetched_at", "offer_id", "offered_price")
    )


MERGE_JOURNAL_SQL = f"""
    WITH {sql.STORED_CTES}, {sql.FEED_CTES},
    offers AS (
        SELECT (quote_id % {NUM_DELIVERIES} + {NUM_DELIVERIES})::INT % {NUM_DELIVERIES} AS delivery, ticker,
               trade_date,
               max(struct_pack(fetched_at, quote_id, price := {sql.even("adj_close", 4)})) AS offer
        FROM usable GROUP BY ALL
    ),
    runs AS (
        SELECT *, max(offer) OVER (history ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS stood,
               max(offer) OVER history AS stands
        FROM offers WINDOW history AS (PARTITION BY ticker, trade_date ORDER BY delivery)
    )
    SELECT delivery, ticker, trade_date,
           CASE WHEN stood > offer THEN 'stale'
                WHEN stood ISNULL AND p.ticker ISNULL THEN 'inserted'
                WHEN offer.price = coalesce(stood.price, p.close_price) THEN 'confirmed'
                ELSE 'updated'
           END AS outcome,
           coalesce(stood.price, p.close_price) AS old_price, stands.price AS close_price,
           stands.quote_id
    FROM runs LEFT JOIN prices p USING (ticker, trade_date)
"""


def export_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exports visible to readers before, during and after an interrupted refresh."""
    prices = read_prices(spark, data_dir)
    run_dir = new_run_folder(spark, "generations")
    exports_dir = f"{run_dir}/exports"
    tables_dir = f"{run_dir}/tables"

    def snapshot_report(phase: str) -> DataFrame:
        exports = current_exports(spark, exports_dir)
        labels = {"moment": F.lit(phase), "generation": F.lit(exports.generation)}
        columns = "moment", "name", "generation", "row_count", "lowest", "highest"
        return stage(exports.report().withColumns(labels).select(*columns))

    publish_exports(prices, exports_dir)
    initial_report = snapshot_report("before")
    merge_quotes(prices, read_quotes(spark, data_dir), tables_dir)
    publish_exports(
        read_prices(spark, tables_dir), exports_dir, ["drawdown", "annual_returns"]
    )
    interrupted_report = snapshot_report("stopped")
    publish_exports(read_prices(spark, tables_dir), exports_dir)
    return stack([initial_report, interrupted_report, snapshot_report("after")])


EXPORT_GENERATIONS_SQL = f"""
    WITH {_STORED_AND_MERGED_CTES}
    SELECT unnest(['before', 'stopped']) AS moment, name, 1 AS generation, * EXCLUDE (name)
    FROM ({export_report_sql("prices", "moves")})
    UNION ALL
    SELECT 'after', name, 2, * EXCLUDE (name) FROM ({export_report_sql("merged", "merged_moves")})
"""


def changed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exports before and after a merge, then count the changed rows per ticker."""
    prices = read_prices(spark, data_dir)
    run_dir = new_run_folder(spark, "generations")
    exports_dir = f"{run_dir}/exports"
    tables_dir = f"{run_dir}/tables"
    publish_exports(prices, exports_dir)
    merge_quotes(prices, read_quotes(spark, data_dir), tables_dir)
    publish_exports(read_prices(spark, tables_dir), exports_dir)
    return export_changes(spark, exports_dir)


def _export_rows_sql(prices: str, returns: str) -> str:
    """Build a query that unions all exported rows into a common schema.

    The columns are ``name``, ``ticker``, ``rest`` (the remaining key) and ``figures`` (the values).
    """
    extremes = f"""
        SELECT ticker, unnest(['best', 'worst']) AS kind,
               unnest([max(daily_return), min(daily_return)]) AS daily_return
        FROM {returns} GROUP BY ticker
    """
    exports = {
        "cumulative_returns": f"ticker, trade_date, [{sql.compound_return(sql.TICKER_WINDOW)}] FROM {returns}",
        "rolling_volatility_30d": f"ticker, trade_date, [{sql.ROLLING_VOL}] FROM {returns}",
        "drawdown": "ticker, trade_date, [close_price, peak_price, drawdown] "
        f"FROM ({sql.drawdowns(prices)})",
        "monthly_returns": "ticker, year_month, "
        f"[trading_days, avg_daily_return, compound_monthly_return] FROM ({sql.months(returns)})",
        "correlation_matrix": "ticker_a, ticker_b, [correlation] "
        f"FROM ({sql.whole_history_correlations(returns)})",
        "annual_returns": f"ticker, yr, [annual_return] FROM ({sql.years(prices)})",
        "best_worst_days": "ticker, kind || trade_date, [daily_return] "
        f"FROM ({extremes}) JOIN {returns} USING (ticker, daily_return)",
    }
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS name, ticker, rest::VARCHAR AS rest, figures
        FROM (SELECT {select_body}) AS export(ticker, rest, figures)
        """ for name, select_body in exports.items())


CHANGED_EXPORTS_SQL = f"""
    WITH {_STORED_AND_MERGED_CTES}
    SELECT name, ticker, count(*) FILTER (old.figures ISNULL) AS added,
           count(*) FILTER (new.figures ISNULL) AS removed,
           count(old.figures) - removed - count(*) FILTER ({_VALUES_UNCHANGED}) AS changed,
           count(*) FILTER ({_VALUES_UNCHANGED}) AS kept,
           max(abs(new.figures[-1] - old.figures[-1])) AS largest_move
    FROM ({_export_rows_sql("prices", "moves")}) old
    FULL JOIN ({_export_rows_sql("merged", "merged_moves")}) new USING (name, ticker, rest)
    GROUP BY name, ticker
"""


def updated_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored correlations before and after incrementally adding the latest three days."""
    prices = read_prices(spark, data_dir)
    run_dir = new_run_folder(spark, "correlations")
    date_rows = (
        prices.select("trade_date")
        .distinct()
        .orderBy(F.desc("trade_date"))
        .take(NUM_NEW_DAYS)
    )
    new_days = sorted(row.trade_date for row in date_rows)
    store = CorrelationStore(spark, run_dir)
    store.build(prices.where(~F.col("trade_date").isin(new_days)))
    baseline = store.snapshot()
    for day in new_days:
        CorrelationStore(spark, run_dir).add(prices.where(F.col("trade_date") == day))
    return store.read(since=baseline)


def _old_and_new_correlations_sql(old_returns: str, new_returns: str) -> str:
    join_keys = "ticker_a, ticker_b"
    return f"""
        SELECT shared.*, old.correlation AS old_correlation, new.correlation
        FROM (
            SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_days
            FROM {new_returns} a JOIN {new_returns} b USING (trade_date) WHERE a.ticker < b.ticker GROUP BY ALL
        ) shared
        JOIN ({sql.whole_history_correlations(new_returns)}) new USING ({join_keys})
        LEFT JOIN ({sql.whole_history_correlations(old_returns)}) old USING ({join_keys})
    """


UPDATED_CORRELATIONS_SQL = f"""
    WITH {sql.STORED_CTES},
    new_days AS (SELECT DISTINCT trade_date FROM prices ORDER BY 1 DESC LIMIT {NUM_NEW_DAYS}),
    old_moves AS (FROM moves ANTI JOIN new_days USING (trade_date))
    {_old_and_new_correlations_sql("old_moves", "moves")}
"""


def corrected_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored correlations before and after applying the changes from a full feed merge."""
    prices = read_prices(spark, data_dir)
    run_dir = new_run_folder(spark, "store")
    price_store = open_store(spark, run_dir)
    corr_store = CorrelationStore(spark, f"{run_dir}/correlations")
    map_concurrently(
        spark, lambda load_fn: load_fn(prices), [price_store.replace, corr_store.build]
    )
    baseline = corr_store.snapshot()
    corr_store.correct(price_store, price_store.merge(read_quotes(spark, data_dir)))
    return corr_store.read(since=baseline)


CORRECTED_CORRELATIONS_SQL = f"""
    WITH {_STORED_AND_MERGED_CTES} {_old_and_new_correlations_sql("moves", "merged_moves")}
"""
