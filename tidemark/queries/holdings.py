"""Valuation, return and risk queries for buy-and-hold and rebalanced portfolios."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import held_risk, holdings
from tidemark.plans.backtest import backtest_rebalancing
from tidemark.queries import sql_parts as sql
from tidemark.queries.returns import daily_returns
from tidemark.queries.settings import MARKET_INDEX
from tidemark.runtime import new_run_folder
from tidemark.sources.tables import read_holdings, read_portfolios, read_prices

_POSITION_WINDOW = "PARTITION BY portfolio_id, ticker ORDER BY trade_date"

# lot_days has one row per purchased lot and portfolio date; valued aggregates it per portfolio-day.
_VALUATION_CTES = f"""
    usable AS (FROM stock_prices WHERE {sql.is_positive("close_price")}),
    lots AS (
        SELECT holding_id, portfolio_id, ticker, end_date, min(trade_date) AS bought,
               arg_min(close_price, trade_date) AS paid,
               if(isfinite(shares), shares, weight * 10000 / paid) AS units
        FROM holdings JOIN portfolios USING (portfolio_id) JOIN usable USING (ticker)
        WHERE coalesce(trade_date >= start_date, true) AND coalesce(trade_date < end_date, true)
          AND coalesce(trade_date >= valid_from, true)
        GROUP BY holding_id, portfolio_id, ticker, end_date, shares, weight
        HAVING {sql.is_positive("units")}
    ),
    dates AS (
        SELECT DISTINCT portfolio_id, trade_date FROM lots JOIN usable USING (ticker)
        WHERE trade_date >= bought AND coalesce(trade_date < end_date, true)
    ),
    lot_days AS (
        SELECT held.*, units * close_price AS worth,
               worth - lag(units * close_price) OVER history AS gain
        FROM (FROM lots JOIN dates USING (portfolio_id) WHERE trade_date >= bought) held
        ASOF JOIN usable USING (ticker, trade_date)
        WINDOW history AS (PARTITION BY holding_id ORDER BY held.trade_date)
    ),
    valued AS (
        SELECT portfolio_id, trade_date, count(*) AS lots, sum(units * paid) AS invested,
               sum(worth) AS market_value, lag(sum(worth)) OVER history AS previous_value,
               coalesce(sum(worth) FILTER (bought < trade_date) / previous_value, 1) AS day_factor
        FROM lot_days GROUP BY portfolio_id, trade_date
        WINDOW history AS (PARTITION BY portfolio_id ORDER BY trade_date)
    )
"""


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read(spark, data_dir) for read in (read_holdings, read_portfolios, read_prices)
    ]


def holdings_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily market value and return of each buy-and-hold portfolio."""
    return holdings.holdings_value(*_read_inputs(spark, data_dir))


HOLDINGS_VALUE_SQL = f"""
    WITH {_VALUATION_CTES}
    SELECT * EXCLUDE (previous_value),
           product(day_factor) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS growth
    FROM valued
"""


def monthly_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's month-end value, weight and contribution to portfolio return."""
    return holdings.monthly_attribution(*_read_inputs(spark, data_dir))


MONTHLY_ATTRIBUTION_SQL = f"""
    WITH {_VALUATION_CTES},
    linked AS (
        SELECT *, {sql.MONTH} AS year_month, coalesce(product(day_factor) OVER (
            PARTITION BY portfolio_id, {sql.MONTH} ORDER BY trade_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 1) AS growth_before
        FROM valued
    ),
    positions AS (
        SELECT portfolio_id, ticker, trade_date, sum(worth) AS worth, sum(gain) AS gain
        FROM lot_days GROUP BY ALL
    )
    SELECT portfolio_id, year_month, ticker, arg_max(worth, trade_date) AS closing_value,
           closing_value / arg_max(market_value, trade_date) AS weight,
           {sql.round_half_up("coalesce(sum(gain / previous_value * growth_before), 0)", 6)} AS contribution
    FROM positions JOIN linked USING (portfolio_id, trade_date) GROUP BY 1, 2, 3
"""


def benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's monthly return, tracking error and beta against the market index."""
    valuations = holdings_value(spark, data_dir)
    return held_risk.compare_to_index(
        valuations, read_prices(spark, data_dir), MARKET_INDEX
    )


BENCHMARK_COMPARISON_SQL = f"""
    WITH {_VALUATION_CTES},
    paired AS (
        SELECT portfolio_id, {sql.MONTH} AS year_month, day_factor,
               close_price / lag(close_price) OVER history AS move
        FROM valued ASOF LEFT JOIN (FROM usable WHERE ticker = '{MARKET_INDEX}') USING (trade_date)
        WINDOW history AS (PARTITION BY portfolio_id ORDER BY trade_date)
        QUALIFY row_number() OVER history > 1
    )
    SELECT portfolio_id, year_month, count(*) AS days, product(day_factor) AS portfolio_factor,
           if(count(move) = days, product(move), NULL) AS index_factor,
           if(count(move) = days, {sql.round_half_up("stddev_pop(day_factor - move) * sqrt(252)", 6)}, NULL)
               AS tracking_error,
           if(count(move) = days AND max(move) - min(move) > 1e-9,
              {sql.round_half_up("regr_slope(day_factor, move)", 6)}, NULL) AS beta
    FROM paired GROUP BY portfolio_id, year_month
"""


def tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's historical 95% VaR, expected shortfall and holding contributions."""
    weights = holdings.current_weights(*_read_inputs(spark, data_dir))
    return held_risk.tail_risk(weights, daily_returns(spark, data_dir))


TAIL_RISK_SQL = f"""
    WITH {sql.STORED_CTES},
    weights AS (
        SELECT portfolio_id, ticker, weight FROM ({MONTHLY_ATTRIBUTION_SQL})
        QUALIFY year_month = max(year_month) OVER (PARTITION BY portfolio_id)
    ),
    tails AS (
        SELECT portfolio_id, trade_date, sum(weight * daily_return ORDER BY ticker) AS outcome,
               count(*) OVER (PARTITION BY portfolio_id) AS scenarios
        FROM weights JOIN moves USING (ticker) GROUP BY portfolio_id, trade_date
        QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY outcome, trade_date)
                <= ceil(scenarios / 20)
    )
    SELECT portfolio_id, ticker, weight, scenarios,
           weight * avg(coalesce(daily_return, 0)::DECIMAL(38, 6)) AS contribution,
           max(outcome) AS var_95, avg(outcome) AS shortfall_95
    FROM weights JOIN tails USING (portfolio_id) LEFT JOIN moves USING (ticker, trade_date)
    GROUP BY portfolio_id, ticker, weight, scenarios
"""


def rebalancing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly equal-weight rebalancing and return turnover and realised gains."""
    portfolios = read_portfolios(spark, data_dir)
    prices = read_prices(spark, data_dir)
    return backtest_rebalancing(portfolios, prices, new_run_folder(spark, "backtest"))


REBALANCING_BACKTEST_SQL = f"""
    WITH {sql.MEMBERS_CTE},
    complete AS (
        SELECT portfolio_id, ticker, trade_date, close_price,
               count(DISTINCT ticker) OVER (PARTITION BY portfolio_id) AS parts
        FROM members JOIN stock_prices USING (ticker)
        WHERE {sql.is_positive("close_price")} AND {sql.IN_PERIOD}
        QUALIFY count(*) OVER (PARTITION BY portfolio_id, trade_date) = parts
    ),
    moved AS (
        SELECT *, close_price / lag(close_price) OVER ({_POSITION_WINDOW}) AS move
        FROM (
            FROM complete
            QUALIFY trade_date = min(trade_date) OVER (PARTITION BY portfolio_id, {sql.MONTH})
        )
    ),
    positions AS (
        SELECT *, product(coalesce(growth, 10000)) OVER ({_POSITION_WINDOW}) AS market_value,
               market_value / parts / close_price AS held
        FROM (SELECT *, avg(move) OVER (PARTITION BY portfolio_id, trade_date) AS growth FROM moved)
    ),
    trades AS (
        SELECT *, sum(greatest(units, 0)) OVER ({_POSITION_WINDOW}) AS bought,
               sum(greatest(-units, 0)) OVER ({_POSITION_WINDOW}) AS sold
        FROM (SELECT *, held - lag(held, 1, 0) OVER ({_POSITION_WINDOW}) AS units FROM positions)
    ),
    gains AS (
        SELECT portfolio_id, s.trade_date, sum((s.close_price - b.close_price) * greatest(
                   least(s.sold, b.bought) - greatest(s.sold + s.units, b.bought - b.units), 0
               )) AS gain
        FROM trades s JOIN trades b USING (portfolio_id, ticker) GROUP BY ALL
    )
    SELECT portfolio_id, trade_date, max(market_value) AS market_value,
           {sql.round_half_up("sum(greatest(-units, 0) * close_price) / max(market_value)", 6)} AS turnover,
           {sql.round_half_up("gain", 4)} AS realised_gain,
           10000 + sum(gain) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS cost_basis
    FROM trades JOIN gains USING (portfolio_id, trade_date) GROUP BY portfolio_id, trade_date, gain
"""
