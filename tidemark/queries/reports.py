"""Queries that build the datasets for report sheets and dashboard pages."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.membership import most_held_tickers, slice_by_portfolio
from tidemark.operators.reshape import to_wide
from tidemark.operators.series import with_clean_closes
from tidemark.queries import returns
from tidemark.queries import sql_parts as sql
from tidemark.queries.settings import REPORT_YEARS, SHEET_TICKERS
from tidemark.reports import dashboard, findings, sheets
from tidemark.sources.tables import read_portfolios, read_prices

# held: member prices in the portfolio's date range; grid: one row per member and portfolio date.
PORTFOLIO_GRID_CTES = f"""
    {sql.STORED_CTES}, {sql.MEMBERS_CTE},
    held AS (FROM members JOIN prices USING (ticker) WHERE {sql.IN_PERIOD}),
    grid AS (
        SELECT portfolio_id, trade_date, ticker, close_price
        FROM (SELECT DISTINCT portfolio_id, trade_date FROM held)
        JOIN members USING (portfolio_id) LEFT JOIN prices USING (ticker, trade_date)
    )
"""


def _top_ticker_sql(metric_col: str, direction: str) -> str:
    return f"first(ticker ORDER BY {metric_col} {direction}, ticker) FILTER ({metric_col} NOTNULL)"


def summary_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary sheet, formatting each ticker's metrics as currency and percent strings."""
    return sheets.summary_sheet(returns.ticker_summaries(spark, data_dir))


SUMMARY_SHEET_SQL = f"""
    SELECT ticker, start_date::VARCHAR AS start_date, end_date::VARCHAR AS end_date,
           {sql.format_currency("start_price", 2)} AS start_price,
           {sql.format_currency("end_price", 2)} AS end_price,
           {sql.format_percent("total_return", 2)} AS total_return,
           {sql.format_percent("annual_vol", 2)} AS annual_vol,
           {sql.format_percent("max_drawdown", 2)} AS max_drawdown, trading_days
    FROM ({returns.TICKER_SUMMARIES_SQL})
"""


def price_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each portfolio's price sheet as a date-by-ticker matrix."""
    return sheets.price_sheet(
        read_prices(spark, data_dir), read_portfolios(spark, data_dir)
    )


PRICE_SHEET_SQL = f"""
    WITH {PORTFOLIO_GRID_CTES}
    SELECT portfolio_id, trade_date, list(ticker ORDER BY ticker) AS tickers,
           list(shown ORDER BY ticker) AS closes,
           list({sql.format_currency("shown", 4)} ORDER BY ticker) AS cells
    FROM (SELECT *, {sql.even("close_price", 4)} AS shown FROM grid) GROUP BY ALL
"""


def price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the close prices of the most widely held tickers into one column per ticker."""
    prices = with_clean_closes(read_prices(spark, data_dir))
    tickers = most_held_tickers(prices, read_portfolios(spark, data_dir), SHEET_TICKERS)
    return to_wide(prices, "close_price", tickers)


def return_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each portfolio's return sheet with gain/loss labels, dropping incomplete dates."""
    return sheets.return_sheet(
        read_prices(spark, data_dir), read_portfolios(spark, data_dir)
    )


RETURN_SHEET_SQL = f"""
    WITH {PORTFOLIO_GRID_CTES}
    SELECT portfolio_id, trade_date, list(daily_return ORDER BY ticker) AS daily_returns,
           list({sql.format_percent("daily_return", 4)} ORDER BY ticker) AS cells,
           list({sql.label("daily_return")} ORDER BY ticker) AS labels
    FROM ({sql.padded_returns("grid", "portfolio_id, ticker")})
    GROUP BY portfolio_id, trade_date HAVING count(daily_return) = count(*)
"""


def headline_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest cumulative return as a percentage for its KPI card."""
    return dashboard.headline_returns(returns.daily_returns(spark, data_dir))


HEADLINE_RETURNS_SQL = f"""
    SELECT DISTINCT ON (ticker) ticker, trade_date AS as_of, cumulative_return * 100 AS return_pct
    FROM ({returns.CUMULATIVE_RETURNS_SQL}) ORDER BY trade_date DESC
"""


def performance_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative return series filtered to each portfolio's tickers and date range."""
    cumulative_returns = returns.cumulative_returns(spark, data_dir)
    series = cumulative_returns.select("ticker", "trade_date", "cumulative_return")
    return slice_by_portfolio(series, read_portfolios(spark, data_dir))


PERFORMANCE_LINES_SQL = f"""
    WITH {sql.MEMBERS_CTE}
    SELECT portfolio_id, ticker, trade_date, cumulative_return
    FROM members JOIN ({returns.CUMULATIVE_RETURNS_SQL}) USING (ticker) WHERE {sql.IN_PERIOD}
"""


def risk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling volatility and drawdown by ticker and date for the risk page."""
    return dashboard.risk_lines(read_prices(spark, data_dir))


RISK_LINES_SQL = f"""
    WITH {sql.STORED_CTES},
    rolling AS (SELECT trade_date, ticker, {sql.ROLLING_VOL} AS rolling_vol_30d FROM moves)
    SELECT trade_date, ticker, rolling_vol_30d, drawdown
    FROM ({sql.drawdowns("prices")}) LEFT JOIN rolling USING (trade_date, ticker)
"""


def annual_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot annual returns into a ticker-by-year heat map with gain/loss labels."""
    return dashboard.annual_heat_map(read_prices(spark, data_dir), REPORT_YEARS)


def _year_columns_sql(year: int) -> str:
    return_expr = f"max(annual_return) FILTER (yr = '{year}')"
    return f"{return_expr} AS return_{year}, {sql.label(return_expr)} AS label_{year}"


ANNUAL_HEAT_MAP_SQL = f"""
    SELECT ticker, {", ".join(map(_year_columns_sql, REPORT_YEARS))}
    FROM ({returns.ANNUAL_RETURNS_SQL}) WHERE yr::INT IN {list(REPORT_YEARS)} GROUP BY ticker
"""


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each portfolio's best, worst, most volatile and largest-drawdown tickers."""
    return findings.key_findings(
        read_prices(spark, data_dir), read_portfolios(spark, data_dir)
    )


KEY_FINDINGS_SQL = f"""
    WITH {PORTFOLIO_GRID_CTES}
    SELECT portfolio_id, count(*) AS priced_members,
           {_top_ticker_sql("total_return", "DESC")} AS best_ticker, max(total_return) AS best_return,
           {_top_ticker_sql("total_return", "ASC")} AS worst_ticker,
           {_top_ticker_sql("annual_vol", "DESC")} AS most_volatile,
           {_top_ticker_sql("max_drawdown", "ASC")} AS deepest_fall
    FROM ({sql.summaries("held", "portfolio_id, ticker")}) GROUP BY portfolio_id
"""


def market_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's gainer and loser counts, median return, and best and worst tickers."""
    return findings.summarize_market_by_year(read_prices(spark, data_dir))


MARKET_YEARS_SQL = f"""
    SELECT yr, count(*) FILTER (annual_return >= 0) AS gainers,
           count(*) FILTER (annual_return < 0) AS losers, median(annual_return) AS median_return,
           {_top_ticker_sql("annual_return", "DESC")} AS best_ticker,
           {_top_ticker_sql("annual_return", "ASC")} AS worst_ticker
    FROM ({returns.ANNUAL_RETURNS_SQL}) WHERE annual_return NOTNULL GROUP BY yr
"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily gainers, losers, tickers at their peak and tickers in a drawdown of 20%+."""
    return findings.compute_market_breadth(read_prices(spark, data_dir))


MARKET_BREADTH_SQL = f"""
    WITH {sql.STORED_CTES}
    SELECT trade_date, count(*) FILTER (daily_return >= 0) AS gainers,
           count(*) FILTER (daily_return < 0) AS losers, count(close_price) AS priced,
           count(*) FILTER (close_price = peak_price) AS at_peak,
           count(*) FILTER (drawdown <= -0.2) AS deep_drawdown
    FROM ({sql.drawdowns("daily")}) GROUP BY trade_date
"""
