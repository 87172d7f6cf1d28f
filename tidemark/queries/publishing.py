"""Jobs that publish views, datasets, exports and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.membership import most_held_tickers
from tidemark.operators.series import stack
from tidemark.plans import publish
from tidemark.plans.named_queries import export_named_queries, run_query
from tidemark.plans.views import load_tables
from tidemark.queries import reports, returns, risk
from tidemark.queries import sql_parts as sql
from tidemark.queries.settings import RUN_DATE, SHEET_TICKERS
from tidemark.runtime import new_run_folder
from tidemark.sources.csv_files import read_sheet, restore_empty_tickers
from tidemark.sources.tables import read_portfolios, read_prices
from tidemark.sources.warehouse import Warehouse

# Example Spark SQL user queries against the published tables and views.
_JOINED_VIEWS_QUERY = """
    SELECT trade_date, ticker, year_month, drawdown, cumulative_return, compound_monthly_return
    FROM (SELECT *, date_format(trade_date, 'yyyy-MM') AS year_month FROM vw_drawdown)
    LEFT JOIN vw_monthly_performance USING (ticker, year_month)
    LEFT JOIN vw_cumulative_returns USING (ticker, trade_date)
"""
MOVING_AVERAGE_QUERY = """
    SELECT trade_date, ticker, close_price, daily_return,
           avg(close_price) OVER recent AS avg_close_30
    FROM stock_prices JOIN stock_returns USING (ticker, trade_date)
    WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 29 PRECEDING)
"""
_WINDOWED_VOLATILITY_QUERY = """
    SELECT :window_rows AS window_rows, ticker, trade_date, days, volatility,
           round_half_even(daily_return, 4) AS return_even,
           round_half_away(daily_return, 4) AS return_away
    FROM rolling_volatility(:window_rows)
"""


def run_sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL query against the tables, views and functions built on the stored prices."""
    return run_query(load_tables(spark, data_dir), query, {})


def joined_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three chart views and join them with Spark SQL."""
    return run_sql(spark, data_dir, _JOINED_VIEWS_QUERY)


JOINED_VIEWS_SQL = f"""
    SELECT trade_date, ticker, year_month, drawdown, cumulative_return, compound_monthly_return
    FROM (SELECT *, {sql.MONTH} AS year_month FROM ({risk.DRAWDOWN_SQL}))
    LEFT JOIN ({returns.CUMULATIVE_RETURNS_SQL}) USING (trade_date, ticker)
    LEFT JOIN ({returns.MONTHLY_RETURNS_SQL}) USING (year_month, ticker)
"""


def cumulative_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cumulative returns view used by the performance line chart."""
    return run_sql(spark, data_dir, "TABLE vw_cumulative_returns")


CUMULATIVE_VIEW_SQL = (
    f"SELECT * EXCLUDE (daily_return) FROM ({returns.CUMULATIVE_RETURNS_SQL})"
)


def monthly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the view used by the monthly performance bar chart."""
    return run_sql(spark, data_dir, "TABLE vw_monthly_performance")


MONTHLY_VIEW_SQL = f"""
    SELECT year_month, ticker, compound_monthly_return FROM ({returns.MONTHLY_RETURNS_SQL})
"""


def drawdown_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the view used by the drawdown chart."""
    return run_sql(spark, data_dir, "TABLE vw_drawdown")


DRAWDOWN_VIEW_SQL = f"SELECT trade_date, ticker, drawdown FROM ({risk.DRAWDOWN_SQL})"


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an example SQL query that joins prices to returns and adds a 30-day moving average."""
    return run_sql(spark, data_dir, MOVING_AVERAGE_QUERY)


def moving_average_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the moving average as a named query and read the export back."""
    queries = {"moving_average": MOVING_AVERAGE_QUERY}
    run_dir = new_run_folder(spark, "named-queries")
    exports = export_named_queries(load_tables(spark, data_dir), queries, run_dir)
    return restore_empty_tickers(exports["moving_average"].rows)


MOVING_AVERAGE_SQL = f"""
    WITH {sql.STORED_CTES} SELECT *, avg(close_price) OVER ({sql.ROLLING_30_WINDOW}) AS avg_close_30 FROM daily
"""


def windowed_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query rolling volatility via the library's SQL functions for 30- and 252-row windows."""
    tables = load_tables(spark, data_dir)
    return stack(
        run_query(tables, _WINDOWED_VOLATILITY_QUERY, {"window_rows": n})
        for n in (30, 252)
    )


def _windowed_volatility_sql(window_rows: int) -> str:
    return f"""
        SELECT {window_rows} AS window_rows, ticker, trade_date, count(*) OVER recent AS days,
               stddev_pop(daily_return) OVER recent * sqrt(252) AS volatility,
               {sql.even("daily_return", 4)} AS return_even,
               {sql.round_half_up("daily_return", 4)} AS return_away
        FROM moves WINDOW recent AS ({sql.TICKER_WINDOW} ROWS {window_rows - 1} PRECEDING)
    """


WINDOWED_VOLATILITY_SQL = f"WITH {sql.STORED_CTES} ({_windowed_volatility_sql(30)}) UNION ALL ({_windowed_volatility_sql(252)})"


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the datasets for the three dashboard pages and return per-dataset statistics."""
    warehouse = Warehouse(spark, new_run_folder(spark, "dashboard"))
    return publish.publish_dashboard(read_prices(spark, data_dir), warehouse)


def _dataset_stats_sql(name: str, page: int, query: str, period_col: str) -> str:
    return f"""
        SELECT '{name}' AS name, {page} AS page, count(*) AS row_count,
               count(DISTINCT ticker) AS tickers, max({period_col})::VARCHAR AS latest
        FROM ({query})
    """


DASHBOARD_DATASETS_SQL = f"""
    {_dataset_stats_sql("cumulative_returns", 1, returns.CUMULATIVE_RETURNS_SQL, "trade_date")}
    UNION ALL {_dataset_stats_sql("report_kpi", 1, reports.HEADLINE_RETURNS_SQL, "as_of")}
    UNION ALL {_dataset_stats_sql("rolling_volatility_30d", 2, risk.ROLLING_VOLATILITY_SQL, "trade_date")}
    UNION ALL {_dataset_stats_sql("drawdown", 2, risk.DRAWDOWN_SQL, "trade_date")}
    UNION ALL {_dataset_stats_sql("monthly_returns", 3, returns.MONTHLY_RETURNS_SQL, "year_month")}
    UNION ALL {_dataset_stats_sql("annual_returns", 3, returns.ANNUAL_RETURNS_SQL, "yr")}
"""


def portfolio_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare prices, returns and summaries for all portfolios in one run; return the summaries."""
    prices = read_prices(spark, data_dir)
    portfolios = read_portfolios(spark, data_dir)
    return publish.prepare_portfolios(
        prices, portfolios, new_run_folder(spark, "portfolios")
    )


PORTFOLIO_SUMMARIES_SQL = f"""
    WITH {reports.PORTFOLIO_GRID_CTES} {sql.summaries("held", "portfolio_id, ticker")}
"""


def report_sheet_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each portfolio's three-sheet report and return row and column counts per sheet."""
    prices = read_prices(spark, data_dir)
    portfolios = read_portfolios(spark, data_dir)
    run_dir = new_run_folder(spark, "report")
    return publish.write_report_sheets(prices, portfolios, RUN_DATE, run_dir)


REPORT_SHEET_SIZES_SQL = f"""
    WITH lines AS (
        SELECT portfolio_id, 'Summary' AS sheet FROM ({PORTFOLIO_SUMMARIES_SQL})
        UNION ALL SELECT portfolio_id, 'Daily Prices' FROM ({reports.PRICE_SHEET_SQL})
        UNION ALL SELECT portfolio_id, 'Daily Returns' FROM ({reports.RETURN_SHEET_SQL})
    ),
    sheets AS (
        SELECT portfolio_id, coalesce(list_unique(tickers), 0)::BIGINT AS members,
               unnest(['Summary', 'Daily Prices', 'Daily Returns']) AS sheet
        FROM portfolios
    )
    SELECT portfolio_id, sheet, count(lines.sheet) AS row_count,
           if(sheet = 'Summary', 9, members + 1) AS column_count,
           strftime(DATE '{RUN_DATE}', '%B %d, %Y') AS stamp
    FROM sheets LEFT JOIN lines USING (portfolio_id, sheet) GROUP BY ALL
"""


def ticker_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price and return sheets for the most widely held tickers and read them back."""
    prices = read_prices(spark, data_dir)
    tickers = most_held_tickers(prices, read_portfolios(spark, data_dir), SHEET_TICKERS)
    paths = publish.write_ticker_sheets(
        prices, tickers, new_run_folder(spark, "sheets")
    )
    value_cols = [f"value_{i}" for i in range(1, SHEET_TICKERS + 1)]
    schema = ", ".join(
        ["trade_date date", *[f"{c} double" for c in value_cols[: len(tickers)]]]
    )
    null_cols = dict.fromkeys(value_cols[len(tickers) :], F.lit(None).cast("double"))

    def read_ticker_sheet(sheet: str) -> DataFrame:
        (_, *headers), df = read_sheet(spark, paths[sheet], schema)
        metadata_cols = {
            "sheet": F.lit(sheet),
            "tickers": F.lit(headers).cast("array<string>"),
        }
        return df.withColumns(metadata_cols | null_cols).select(
            "sheet", "trade_date", "tickers", *value_cols
        )

    return stack(map(read_ticker_sheet, paths))


TICKER_SHEETS_SQL = f"""
    WITH {sql.STORED_CTES}, {sql.MEMBERS_CTE},
    chosen AS (
        SELECT ticker FROM members SEMI JOIN prices USING (ticker)
        GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT {SHEET_TICKERS}
    ),
    shown AS (
        SELECT trade_date, ticker, {sql.even("close_price", 4)} AS close_price
        FROM (
            SELECT trade_date, unnest((SELECT list(ticker) FROM chosen)) AS ticker
            FROM (SELECT DISTINCT trade_date FROM prices JOIN chosen USING (ticker))
        )
        LEFT JOIN prices USING (trade_date, ticker)
    ),
    lines AS (
        SELECT trade_date, list(ticker ORDER BY ticker) AS tickers,
               unnest(['Daily Prices', 'Daily Returns']) AS sheet,
               unnest([list(close_price ORDER BY ticker), list(daily_return ORDER BY ticker)])
                   AS cells
        FROM ({sql.padded_returns("shown")}) GROUP BY trade_date
    )
    SELECT sheet, trade_date, tickers,
           {", ".join(f"cells[{n}] AS value_{n}" for n in range(1, SHEET_TICKERS + 1))}
    FROM lines WHERE sheet = 'Daily Prices' OR list_count(cells) = len(cells)
"""
