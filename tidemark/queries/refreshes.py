"""Full refresh and incremental update jobs for stored prices and results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.aggregates import latest
from tidemark.operators.series import TICKER_DATE_KEY
from tidemark.plans import analyse, prepare, updates
from tidemark.plans.refresh import FullRefresh
from tidemark.queries import sql_parts as sql
from tidemark.queries.settings import HISTORY_START, RUN_DATE
from tidemark.runtime import new_run_folder
from tidemark.sources.csv_files import read_table_csv
from tidemark.sources.layouts import LAYOUTS
from tidemark.sources.tables import read_prices, read_quotes
from tidemark.sources.warehouse import Warehouse

# chosen: feed closes in the run's date range; prepared: aligned to a shared calendar, with returns.
_PREPARED_CTES = f"""
    {sql.FEED_CTES},
    chosen AS (FROM closes WHERE trade_date >= '{HISTORY_START}' AND trade_date < '{RUN_DATE}'),
    slots AS (
        SELECT ticker, unnest((SELECT list(DISTINCT trade_date) FROM chosen)) AS trade_date
        FROM (SELECT DISTINCT ticker FROM chosen)
    ),
    aligned AS (
        SELECT trade_date, ticker, close_price
        FROM slots LEFT JOIN chosen USING (ticker, trade_date)
    ),
    prepared AS ({sql.padded_returns("aligned")})
"""


def prepared_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write price, return and summary CSV files from the quote feed, then read and join them."""
    run_dir = new_run_folder(spark, "prepare")
    prepare.prepare_files(
        read_quotes(spark, data_dir), run_dir, start=HISTORY_START, end=RUN_DATE
    )
    prices, returns, summary = (
        read_table_csv(spark, layout, run_dir) for layout in LAYOUTS
    )
    joined = prices.join(returns, list(TICKER_DATE_KEY)).join(summary, "ticker")
    return joined.select(
        *prices.columns, "daily_return", "trading_days", "total_return"
    )


PREPARED_FILES_SQL = f"""
    WITH {_PREPARED_CTES}
    SELECT prepared.*, trading_days, total_return
    FROM prepared JOIN ({sql.summaries("chosen")}) USING (ticker)
"""


def analytics_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the three tables and seven exports from delivered files; return export statistics."""
    _, exports = analyse.refresh_from_delivery(
        spark, data_dir, new_run_folder(spark, "analytics")
    )
    return analyse.build_export_report(exports)


def export_report_sql(prices_table: str, returns_table: str) -> str:
    """Build SQL for each export's row count and value range, given prices and non-null returns."""
    extremes_expr = "unnest([max(daily_return), min(daily_return)]) AS figure"
    metric_queries = {
        "cumulative_returns": f"SELECT {sql.compound_return(sql.TICKER_WINDOW)} FROM {returns_table}",
        "rolling_volatility_30d": f"SELECT {sql.ROLLING_VOL} FROM {returns_table}",
        "drawdown": f"SELECT drawdown FROM ({sql.drawdowns(prices_table)})",
        "monthly_returns": f"SELECT compound_monthly_return FROM ({sql.months(returns_table)})",
        "correlation_matrix": f"SELECT correlation FROM ({sql.whole_history_correlations(returns_table)})",
        "annual_returns": f"SELECT annual_return FROM ({sql.years(prices_table)})",
        "best_worst_days": f"""
            SELECT figure FROM (SELECT ticker, {extremes_expr} FROM {returns_table} GROUP BY ticker)
            JOIN {returns_table} USING (ticker) WHERE daily_return = figure
        """,
    }
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS name, count(*) AS row_count, min(x) AS lowest, max(x) AS highest
        FROM ({query}) AS export(x)
        """ for name, query in metric_queries.items())


ANALYTICS_EXPORTS_SQL = (
    f"WITH {sql.DELIVERED_CTES} {export_report_sql('loaded_prices', 'loaded_moves')}"
)


def sql_warehouse_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables, validations, analyses and views from scratch; summarize them per ticker."""
    warehouse = Warehouse(spark, new_run_folder(spark, "sql-side"))
    analyse.build_sql_warehouse(warehouse, data_dir)
    overview = warehouse.read("series_coverage").drop("priced_days")
    agg_exprs = {
        "missing_returns": F.min("missing").alias("missing"),
        "vw_drawdown": F.min("drawdown").alias("max_drawdown"),
        "vw_cumulative_returns": latest("cumulative_return").alias("final_return"),
        "vw_monthly_performance": F.count("*").alias("months"),
    }
    for table, agg_expr in agg_exprs.items():
        per_ticker = warehouse.read(table).groupBy("ticker").agg(agg_expr)
        overview = overview.join(per_ticker, "ticker", "left")
    return overview.fillna({"months": 0})


SQL_WAREHOUSE_OVERVIEW_SQL = f"""
    WITH {sql.DELIVERED_CTES},
    from_prices AS (
        SELECT ticker, count(*) AS trading_days, min(trade_date) AS first_date,
               max(trade_date) AS last_date, count(*) - 1 - count(r.ticker) AS missing,
               min(drawdown) AS max_drawdown
        FROM ({sql.drawdowns("loaded_prices")}) p
        LEFT JOIN loaded_returns r USING (ticker, trade_date) GROUP BY ALL
    ),
    from_returns AS (
        SELECT ticker, {sql.compound_return()} AS final_return, count(DISTINCT {sql.MONTH}) AS months
        FROM loaded_moves GROUP BY ticker
    )
    SELECT from_prices.*, final_return, coalesce(months, 0) AS months
    FROM from_prices LEFT JOIN from_returns USING (ticker)
"""


def refreshed_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from raw quotes to the seven exports and read back the monthly returns."""
    refresh = FullRefresh(spark, new_run_folder(spark, "refresh"))
    exports = refresh.run(
        read_quotes(spark, data_dir), start=HISTORY_START, end=RUN_DATE
    )
    return exports["monthly_returns"].rows


REFRESHED_MONTHLY_RETURNS_SQL = f"""
    WITH {_PREPARED_CTES}, moves AS (FROM prepared WHERE daily_return NOTNULL)
    SELECT * EXCLUDE (monthly_vol_annualised) FROM ({sql.months("moves")})
"""


def merged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected feed prices into a copy of the price table and read it back."""
    run_dir = new_run_folder(spark, "prices")
    prices = read_prices(spark, data_dir)
    quotes = read_quotes(spark, data_dir)
    merge_outcomes = updates.merge_quotes(prices, quotes, run_dir)
    has_quote = F.col("outcome").isNotNull()
    updated_prices = read_prices(spark, run_dir)
    return updated_prices.join(
        merge_outcomes.drop("close_price"), list(TICKER_DATE_KEY), "left"
    ).select(
        *updated_prices.columns,
        F.when(has_quote, F.col("old_price"))
        .otherwise(F.col("close_price"))
        .alias("old_price"),
        F.coalesce("outcome", F.lit("kept")).alias("outcome"),
    )


MERGED_PRICES_SQL = f"""
    WITH {sql.STORED_CTES}, {sql.FEED_CTES}
    SELECT trade_date, ticker, coalesce(c.close_price, p.close_price) AS close_price,
           p.close_price AS old_price,
           CASE WHEN p.ticker ISNULL THEN 'inserted' WHEN c.ticker ISNULL THEN 'kept'
                WHEN c.close_price = p.close_price THEN 'confirmed' ELSE 'updated'
           END AS outcome
    FROM prices p FULL JOIN closes c USING (trade_date, ticker)
"""


def changed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored returns and drawdowns from the feed and return the new or changed rows."""
    prices = read_prices(spark, data_dir)
    quotes = read_quotes(spark, data_dir)
    changes = updates.update_results(prices, quotes, new_run_folder(spark, "results"))
    return changes.where(F.col("change") != "price").select(
        "trade_date",
        "ticker",
        "daily_return",
        "drawdown",
        (F.col("change") == "new").alias("is_new"),
    )


CHANGED_RESULTS_SQL = f"""
    WITH {sql.STORED_CTES},
    merged AS ({MERGED_PRICES_SQL}),
    merged_daily AS ({sql.padded_returns("merged")})
    SELECT trade_date, ticker, n.daily_return, n.drawdown, o.ticker ISNULL AS is_new
    FROM ({sql.drawdowns("merged_daily")}) n
    LEFT JOIN ({sql.drawdowns("daily")}) o USING (trade_date, ticker)
    WHERE is_new OR n.daily_return IS DISTINCT FROM o.daily_return
       OR n.drawdown IS DISTINCT FROM o.drawdown
"""
