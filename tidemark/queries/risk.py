"""Volatility, drawdown and market risk queries over the stored prices."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import benchmark, drawdowns, summary, volatility
from tidemark.queries import sql_parts as sql
from tidemark.queries.returns import (
    TICKER_SUMMARIES_SQL,
    daily_returns,
    ticker_summaries,
)
from tidemark.queries.settings import MARKET_INDEX
from tidemark.sources.tables import read_prices


def annual_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's annualised volatility over its full history."""
    return ticker_summaries(spark, data_dir).select("ticker", "annual_vol")


ANNUAL_VOLATILITY_SQL = f"SELECT ticker, annual_vol FROM ({TICKER_SUMMARIES_SQL})"


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's annualised volatility over a rolling window of 30 daily returns."""
    return volatility.rolling_volatility(daily_returns(spark, data_dir))


ROLLING_VOLATILITY_SQL = f"""
    WITH {sql.STORED_CTES} SELECT trade_date, ticker, {sql.ROLLING_VOL} AS rolling_vol_30d FROM moves
"""


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted volatility, which reacts faster than the 30-day window."""
    return volatility.ewma_volatility(daily_returns(spark, data_dir))


EWMA_VOLATILITY_SQL = f"""
    WITH RECURSIVE {sql.STORED_CTES},
    steps AS MATERIALIZED (SELECT *, row_number() OVER ({sql.TICKER_WINDOW}) AS step FROM moves),
    variances AS (
        SELECT trade_date, ticker, step, daily_return ** 2 AS variance FROM steps WHERE step = 1
        UNION ALL
        SELECT s.trade_date, s.ticker, s.step, 0.94 * v.variance + 0.06 * s.daily_return ** 2
        FROM variances v JOIN steps s ON s.ticker = v.ticker AND s.step = v.step + 1
    )
    SELECT trade_date, ticker, sqrt(252 * variance) AS ewma_vol FROM variances
"""


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical one-day 95% value at risk and expected shortfall per ticker and year."""
    return volatility.value_at_risk(daily_returns(spark, data_dir))


VALUE_AT_RISK_SQL = f"""
    WITH {sql.STORED_CTES},
    tails AS (
        SELECT {sql.YEAR} AS yr, ticker, count(*) AS days,
               list(daily_return ORDER BY daily_return)[:ceil(count(*) / 20)::INT] AS tail
        FROM moves GROUP BY 1, 2
    )
    SELECT yr, ticker, days, tail[-1] AS var_95, list_avg(tail) AS shortfall_95 FROM tails
"""


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breaches of the previous year's value at risk per ticker and year."""
    return volatility.value_at_risk_backtest(daily_returns(spark, data_dir))


VALUE_AT_RISK_BACKTEST_SQL = f"""
    WITH {sql.STORED_CTES}
    SELECT year(trade_date)::INT AS year, m.ticker, var_95 AS prior_var, count(*) AS days,
           count(*) FILTER (daily_return < var_95) AS breaches,
           (breaches - count(*) / 20) / sqrt(count(*) * 19 / 400) AS excess_z
    FROM moves m JOIN ({VALUE_AT_RISK_SQL}) v
        ON v.ticker = m.ticker AND v.yr::INT = year(trade_date) - 1
    GROUP BY 1, 2, 3
"""


def risk_adjusted_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's Sharpe and Sortino ratios, assuming a risk-free rate of zero."""
    return volatility.sharpe_sortino_ratios(daily_returns(spark, data_dir))


RISK_ADJUSTED_RATIOS_SQL = f"""
    WITH {sql.STORED_CTES}
    SELECT ticker, count(*) AS days,
           sqrt(252) * avg(daily_return) / nullif(stddev_pop(daily_return), 0) AS sharpe,
           sqrt(252) * avg(daily_return) / nullif(sqrt(avg(least(daily_return, 0) ** 2)), 0)
               AS sortino
    FROM moves GROUP BY ticker
"""


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running peak price and drawdown per ticker and day."""
    return drawdowns.with_drawdown(read_prices(spark, data_dir))


DRAWDOWN_SQL = f"WITH {sql.STORED_CTES} {sql.drawdowns('prices')}"


def trailing_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 52-week high, low, drawdown and maximum drawdown per ticker and day."""
    return drawdowns.trailing_drawdowns(read_prices(spark, data_dir))


TRAILING_DRAWDOWNS_SQL = f"""
    WITH closes AS (
        SELECT trade_date, ticker, close_price,
               list(close_price) OVER ({sql.TICKER_WINDOW} ROWS 251 PRECEDING) AS frame
        FROM stock_prices WHERE {sql.is_positive("close_price")}
    ),
    members AS (
        SELECT *, max(member) OVER (PARTITION BY ticker, trade_date ORDER BY step) AS peak
        FROM (
            SELECT * EXCLUDE (frame), unnest(frame) AS member, unnest(range(len(frame))) AS step
            FROM closes
        )
    )
    SELECT trade_date, ticker, close_price, count(*) AS days, max(member) AS high,
           min(member) AS low, {sql.round_half_up(sql.change("close_price", "max(member)"), 6)} AS drawdown,
           {sql.round_half_up(f"min({sql.change('member', 'peak')})", 6)} AS max_drawdown
    FROM members GROUP BY trade_date, ticker, close_price
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum drawdown from each ticker's summary, as a ratio."""
    return ticker_summaries(spark, data_dir).select("ticker", "max_drawdown")


MAX_DRAWDOWN_SQL = f"SELECT ticker, max_drawdown FROM ({TICKER_SUMMARIES_SQL})"


def worst_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's maximum drawdown and trough date, worst first."""
    return drawdowns.worst_drawdown(read_prices(spark, data_dir))


WORST_DRAWDOWN_SQL = f"""
    SELECT DISTINCT ON (ticker) ticker, drawdown AS max_drawdown, trade_date AS trough_date
    FROM ({DRAWDOWN_SQL}) WHERE drawdown NOTNULL ORDER BY drawdown, trade_date DESC
"""


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ticker's drawdown episodes with their depth, duration and recovery date."""
    return drawdowns.drawdown_episodes(read_prices(spark, data_dir))


DRAWDOWN_EPISODES_SQL = f"""
    WITH days AS (
        SELECT *, lag(trade_date) OVER series AS day_before,
               lead(trade_date) OVER series AS day_after,
               count(*) FILTER (close_price = peak_price) OVER series AS episode
        FROM ({DRAWDOWN_SQL}) WHERE close_price NOTNULL WINDOW series AS ({sql.TICKER_WINDOW})
    )
    SELECT ticker, min(day_before) AS peak_date,
           first(trade_date ORDER BY close_price, trade_date DESC) AS trough_date,
           arg_max_null(day_after, trade_date) AS recovery_date, count(*) AS days_under,
           arg_min_null(drawdown, close_price) AS depth
    FROM days WHERE close_price < peak_price GROUP BY ticker, episode
"""


def risk_adjusted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by total return relative to maximum drawdown."""
    return summary.rank_by_return_per_drawdown(ticker_summaries(spark, data_dir))


RISK_ADJUSTED_RANKING_SQL = f"""
    SELECT ticker, total_return, max_drawdown,
           round(total_return * 1e4) / round(-max_drawdown * 1e4) AS return_per_drawdown,
           rank() OVER (ORDER BY return_per_drawdown DESC) AS ranking
    FROM ({TICKER_SUMMARIES_SQL}) WHERE total_return NOTNULL AND max_drawdown < 0
"""


def index_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticker's daily returns to the market index returns on trade date."""
    return benchmark.join_index_returns(daily_returns(spark, data_dir), MARKET_INDEX)


INDEX_PAIRS_SQL = f"""
    WITH {sql.STORED_CTES}
    SELECT t.*, i.daily_return AS index_return FROM moves t JOIN moves i USING (trade_date)
    WHERE i.ticker = '{MARKET_INDEX}' AND t.ticker <> i.ticker
"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each ticker's daily returns on the index returns for beta, alpha and R-squared."""
    return benchmark.market_beta(daily_returns(spark, data_dir), MARKET_INDEX)


MARKET_BETA_SQL = f"""
    SELECT ticker, count(*) AS shared_days, regr_slope(daily_return, index_return) AS beta,
           regr_intercept(daily_return, index_return) AS alpha,
           if(min(daily_return) < max(daily_return), corr(daily_return, index_return) ** 2, NULL)
               AS r_squared
    FROM ({INDEX_PAIRS_SQL})
    GROUP BY ticker HAVING count(*) >= 60 AND min(index_return) < max(index_return)
"""


def rolling_index_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's rolling correlation with the index over 30 shared trading days."""
    return benchmark.rolling_index_correlation(
        daily_returns(spark, data_dir), MARKET_INDEX
    )


ROLLING_INDEX_CORRELATION_SQL = f"""
    SELECT trade_date, ticker,
           if(min(daily_return) OVER recent < max(daily_return) OVER recent
                  AND min(index_return) OVER recent < max(index_return) OVER recent,
              {sql.round_half_up("corr(daily_return, index_return) OVER recent", 4)},
              NULL) AS correlation_30d
    FROM ({INDEX_PAIRS_SQL}) WINDOW recent AS ({sql.ROLLING_30_WINDOW}) QUALIFY count(*) OVER recent = 30
"""
