"""Return queries over the stored prices, from daily to full-history horizons."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import calendar, periods, returns, sketches, summary
from tidemark.queries import sql_parts as sql
from tidemark.runtime import repartition_by_size
from tidemark.sources.tables import read_prices


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple daily returns per ticker, forward-filling missing prices."""
    return returns.daily_returns(
        repartition_by_size(read_prices(spark, data_dir), "ticker")
    )


DAILY_RETURNS_SQL = (
    f"WITH {sql.STORED_CTES} SELECT trade_date, ticker, daily_return FROM daily"
)


def unpadded_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day returns on the shared calendar, null where either price is missing."""
    return returns.unpadded_returns(read_prices(spark, data_dir))


UNPADDED_RETURNS_SQL = f"""
    WITH {sql.STORED_CTES},
    calendar AS (
        SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS day_before
        FROM prices GROUP BY trade_date
    )
    SELECT p.trade_date, p.ticker,
           {sql.even("p.close_price / nullif(b.close_price, 0) - 1", 6)} AS daily_return
    FROM prices p JOIN calendar c USING (trade_date)
    LEFT JOIN prices b ON b.ticker = p.ticker AND b.trade_date = c.day_before
"""


def align_and_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all tickers to a shared calendar and forward-fill missing prices."""
    return calendar.align_and_fill(read_prices(spark, data_dir))


ALIGN_AND_FILL_SQL = f"""
    WITH {sql.STORED_CTES},
    grid AS (
        SELECT ticker, unnest((SELECT list(DISTINCT trade_date) FROM prices)) AS trade_date
        FROM (SELECT DISTINCT ticker FROM prices)
    )
    SELECT g.trade_date, g.ticker, p.close_price, f.close_price AS filled_price,
           f.trade_date AS price_date, p.ticker NOTNULL AS was_stored
    FROM grid g
    LEFT JOIN prices p ON p.ticker = g.ticker AND p.trade_date = g.trade_date
    ASOF LEFT JOIN priced f ON f.ticker = g.ticker AND g.trade_date >= f.trade_date
"""


def cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's cumulative return since its first price, for every day."""
    return returns.cumulative_returns(daily_returns(spark, data_dir))


CUMULATIVE_RETURNS_SQL = f"""
    WITH {sql.STORED_CTES} SELECT *, {sql.compound_return(sql.TICKER_WINDOW)} AS cumulative_return FROM moves
"""


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trading days, mean and compound return, and volatility per ticker and month."""
    return periods.monthly_returns(daily_returns(spark, data_dir))


MONTHLY_RETURNS_SQL = f"WITH {sql.STORED_CTES} {sql.months('moves')}"


def annual_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's return from the first to the last close of every calendar year."""
    return periods.annual_returns(read_prices(spark, data_dir))


ANNUAL_RETURNS_SQL = f"WITH {sql.STORED_CTES} {sql.years('prices')}"


def best_worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days with each ticker's highest and lowest daily return, including ties."""
    return returns.best_worst_days(daily_returns(spark, data_dir))


BEST_WORST_DAYS_SQL = f"""
    WITH {sql.STORED_CTES}
    SELECT ticker, type, trade_date, daily_return
    FROM (SELECT *, unnest(['Best', 'Worst']) AS type FROM moves)
    QUALIFY rank() OVER (
        PARTITION BY ticker, type ORDER BY if(type = 'Best', -daily_return, daily_return)
    ) = 1
"""


def linked_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly, quarterly and yearly returns from the previous period's last close."""
    return periods.chain_linked_returns(read_prices(spark, data_dir))


LINKED_PERIODS_SQL = f"""
    WITH {sql.STORED_CTES},
    ends AS (
        SELECT ticker, period_kind, date_trunc(period_kind, trade_date)::DATE AS period_start,
               count(*) AS trading_days, arg_min(close_price, trade_date) AS opening,
               arg_max(close_price, trade_date) AS closing
        FROM (SELECT *, unnest(['week', 'quarter', 'year']) AS period_kind FROM priced)
        GROUP BY ALL
    ),
    based AS (
        SELECT *, coalesce(lag(closing) OVER linked, opening) AS base FROM ends
        WINDOW linked AS (PARTITION BY ticker, period_kind ORDER BY period_start)
    )
    SELECT ticker, period_kind, period_start, trading_days,
           {sql.even(sql.change("closing", "base"), 6)} AS period_return
    FROM based
"""


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's trailing 1-, 3-, 6-, 12- and 36-month returns."""
    return periods.trailing_returns(read_prices(spark, data_dir))


TRAILING_RETURNS_SQL = f"""
    WITH {sql.STORED_CTES},
    ends AS (
        SELECT ticker, max(trade_date) AS as_of, arg_max(close_price, trade_date) AS closing
        FROM priced GROUP BY ticker
    ),
    targets AS (
        SELECT *, (as_of - to_months(months))::DATE AS target
        FROM (SELECT *, unnest([1, 3, 6, 12, 36]) AS months FROM ends)
    )
    SELECT t.ticker, months, as_of, p.trade_date AS base_date,
           {sql.even(sql.change("closing", "close_price"), 4)} AS trailing_return
    FROM targets t ASOF JOIN priced p ON p.ticker = t.ticker AND t.target >= p.trade_date
"""


def ticker_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ticker: start/end price, total return, volatility, drawdown, trading days."""
    return summary.summarise(read_prices(spark, data_dir))


TICKER_SUMMARIES_SQL = f"WITH {sql.STORED_CTES} {sql.summaries('prices')}"


def total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's total return from its first to its last price."""
    return ticker_summaries(spark, data_dir).select("ticker", "total_return")


TOTAL_RETURNS_SQL = f"SELECT ticker, total_return FROM ({TICKER_SUMMARIES_SQL})"


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily returns per month, across all tickers."""
    return sketches.return_quantiles(daily_returns(spark, data_dir))
