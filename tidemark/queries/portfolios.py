"""Per-portfolio analytics, restricted to each portfolio's tickers and date range."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import portfolios
from tidemark.operators.membership import slice_by_portfolio
from tidemark.operators.quotes import latest_feed_closes
from tidemark.queries import sql_parts as sql
from tidemark.queries.returns import daily_returns
from tidemark.sources.tables import read_portfolios, read_quotes

_MEMBER_RETURNS_CTES = f"""
    {sql.STORED_CTES}, {sql.MEMBERS_CTE},
    held AS (FROM members JOIN moves USING (ticker) WHERE {sql.IN_PERIOD})
"""


def portfolio_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjusted closes from the raw quotes for each portfolio's tickers and date range."""
    closes = latest_feed_closes(read_quotes(spark, data_dir))
    series = closes.select("ticker", "trade_date", "close_price", "quote_id")
    return slice_by_portfolio(series, read_portfolios(spark, data_dir))


PORTFOLIO_PRICE_HISTORY_SQL = f"""
    WITH {sql.FEED_CTES}, {sql.MEMBERS_CTE}
    SELECT portfolio_id, ticker, trade_date, close_price, quote_id
    FROM members JOIN closes USING (ticker) WHERE {sql.IN_PERIOD}
"""


def portfolio_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's correlation matrix and flag its most correlated pair."""
    returns = daily_returns(spark, data_dir)
    return portfolios.portfolio_correlations(returns, read_portfolios(spark, data_dir))


PORTFOLIO_CORRELATIONS_SQL = f"""
    WITH {_MEMBER_RETURNS_CTES}
    SELECT grp AS portfolio_id, ticker_a, ticker_b, correlation,
           coalesce(correlation = max(correlation) OVER (PARTITION BY grp), false) AS closest
    FROM ({sql.whole_history_correlations("held", "portfolio_id")})
"""


def cross_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean product of same-day returns for each ticker pair in a portfolio."""
    returns = daily_returns(spark, data_dir)
    return portfolios.portfolio_cross_moments(returns, read_portfolios(spark, data_dir))


CROSS_MOMENTS_SQL = f"""
    WITH {_MEMBER_RETURNS_CTES}
    SELECT portfolio_id, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_days,
           avg(a.daily_return * b.daily_return) AS cross_moment
    FROM held a JOIN held b USING (portfolio_id, trade_date) WHERE a.ticker < b.ticker GROUP BY ALL
"""


def equal_weight_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's growth and running peak under daily equal-weight rebalancing."""
    returns = daily_returns(spark, data_dir)
    return portfolios.equal_weight_growth(returns, read_portfolios(spark, data_dir))


EQUAL_WEIGHT_GROWTH_SQL = f"""
    WITH {_MEMBER_RETURNS_CTES},
    days AS (
        SELECT portfolio_id, trade_date, count(*) AS members, 1 + avg(daily_return) AS day_factor
        FROM held WHERE daily_return > -1 GROUP BY ALL
    ),
    grown AS (
        SELECT *, product(day_factor) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS growth
        FROM days
    )
    SELECT *, greatest(1, max(growth) OVER (PARTITION BY portfolio_id ORDER BY trade_date)) AS peak
    FROM grown
"""


def diversification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each portfolio's equal-weight volatility with the mean volatility of its tickers."""
    returns = daily_returns(spark, data_dir)
    return portfolios.diversification(returns, read_portfolios(spark, data_dir))


DIVERSIFICATION_SQL = f"""
    WITH {_MEMBER_RETURNS_CTES},
    complete AS (
        FROM held QUALIFY count(*) OVER (PARTITION BY portfolio_id, trade_date)
            = count(DISTINCT ticker) OVER (PARTITION BY portfolio_id)
    ),
    mixes AS (
        SELECT portfolio_id, count(*) AS complete_days, stddev_pop(mix) * sqrt(252) AS portfolio_vol
        FROM (SELECT portfolio_id, trade_date, avg(daily_return) AS mix FROM complete GROUP BY ALL)
        GROUP BY ALL
    ),
    singles AS (
        SELECT portfolio_id, count(*) AS active_members, avg(own) * sqrt(252) AS mean_member_vol
        FROM (
            SELECT portfolio_id, ticker, stddev_pop(daily_return) AS own FROM complete GROUP BY ALL
        )
        GROUP BY ALL
    )
    SELECT portfolio_id, active_members, complete_days, portfolio_vol, mean_member_vol
    FROM mixes JOIN singles USING (portfolio_id) WHERE complete_days >= 2
"""
