"""Streaming queries that build live tables by replaying the stored feed and deliveries.

Each live table converges to the batch result over the same input, regardless of arrival order and
micro-batch boundaries, so the SQL statements here read the full tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tidemark.queries import sql_parts as sql
from tidemark.runtime import new_run_folder
from tidemark.sources.tables import read_portfolios, read_prices
from tidemark.streaming.closes import (
    DailyCloses,
    DrawdownAlerts,
    LiveSummary,
    LiveVolatility,
)
from tidemark.streaming.deliveries import MatchedDeliveries, MonthlyPerformance
from tidemark.streaming.feed import FeedHealth, SessionDrawdowns


def live_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest close per ticker and day from the quote stream."""
    return DailyCloses(spark, new_run_folder(spark, "live-closes")).replay(data_dir)


def live_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each ticker's summary as quotes and corrections arrive."""
    return LiveSummary(spark, new_run_folder(spark, "live-summary")).replay(data_dir)


LIVE_SUMMARY_SQL = f"WITH {sql.FEED_CTES} {sql.summaries('closes')}"


def live_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each ticker's latest 30-day volatility from the quote stream."""
    return LiveVolatility(spark, new_run_folder(spark, "live-volatility")).replay(
        data_dir
    )


LIVE_VOLATILITY_SQL = f"""
    WITH {sql.FEED_CTES}
    SELECT ticker, trade_date AS as_of, count(*) OVER ({sql.ROLLING_30_WINDOW}) AS days,
           {sql.ROLLING_VOL} AS rolling_vol_30d
    FROM ({sql.padded_returns("closes")}) WHERE daily_return NOTNULL
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
"""


def drawdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a ticker's drawdown reaches 20%, with a count of affected portfolios."""
    prices = read_prices(spark, data_dir)
    portfolios = read_portfolios(spark, data_dir)
    run_dir = new_run_folder(spark, "live-alerts")
    return DrawdownAlerts(spark, run_dir, prices, portfolios).replay(data_dir)


DRAWDOWN_ALERTS_SQL = f"""
    WITH {sql.STORED_CTES}, {sql.FEED_CTES}, {sql.MEMBERS_CTE},
    merged AS (
        SELECT trade_date, ticker, coalesce(c.close_price, p.close_price) AS close_price
        FROM priced p FULL JOIN closes c USING (trade_date, ticker)
    ),
    alerts AS (
        SELECT trade_date, ticker, drawdown FROM ({sql.drawdowns("merged")})
        QUALIFY drawdown <= -0.2 AND coalesce(lag(drawdown) OVER ({sql.TICKER_WINDOW}), 0) > -0.2
    )
    SELECT a.*, count(portfolio_id) AS portfolios
    FROM alerts a LEFT JOIN members m ON m.ticker = a.ticker AND {sql.IN_PERIOD} GROUP BY ALL
"""


def session_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the maximum intraday drawdown per ticker and trading session from polled quotes."""
    return SessionDrawdowns(spark, new_run_folder(spark, "live-sessions")).replay(
        data_dir
    )


SESSION_DRAWDOWNS_SQL = f"""
    WITH {sql.FEED_CTES},
    polled AS (
        SELECT *, max(adj_close) OVER (
            PARTITION BY ticker, trade_date ORDER BY fetched_at, quote_id
        ) AS peak
        FROM usable
        WHERE adj_close > 0 AND fetched_at >= trade_date + TIME '14:30'
          AND fetched_at < trade_date + TIME '21:00'
    )
    SELECT trade_date, ticker, count(*) AS polls,
           first(adj_close ORDER BY fetched_at, quote_id) AS first_price,
           last(adj_close ORDER BY fetched_at, quote_id) AS last_price,
           min({sql.change("adj_close", "peak")}) AS session_drawdown
    FROM polled GROUP BY ALL
"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly feed metrics: volume, tickers, and empty, late and duplicate quotes."""
    return FeedHealth(spark, new_run_folder(spark, "live-health")).replay(data_dir)


FEED_HEALTH_SQL = """
    SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS deliveries,
           count(DISTINCT quote_id) AS quotes,
           count(DISTINCT quote_id) FILTER (isfinite(adj_close) IS NOT true) AS empty_quotes,
           count(DISTINCT quote_id) FILTER (fetched_at::DATE > trade_date) AS late_quotes,
           count(DISTINCT ticker) AS tickers
    FROM quote_feed GROUP BY ALL
"""


def live_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest price and return files as they arrive and join each price to its return."""
    return MatchedDeliveries(spark, new_run_folder(spark, "live-deliveries")).replay(
        data_dir
    )


def live_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly performance as return files arrive."""
    return MonthlyPerformance(spark, new_run_folder(spark, "live-months")).replay(
        data_dir
    )


LIVE_MONTHS_SQL = f"""
    WITH {sql.DELIVERED_CTES}
    SELECT * EXCLUDE (monthly_vol_annualised) FROM ({sql.months("loaded_moves")})
"""
