"""Common lookup queries aggregated by ticker, by period, or both."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import aggregates, dates, numeric
from tidemark.operators.calendar import trading_calendar
from tidemark.operators.series import drop_null_returns
from tidemark.queries import sql_parts as sql
from tidemark.queries.daily_lookups import (
    CLOSES_SQL,
    LOG_RETURNS_SQL,
    closes,
    log_returns,
)
from tidemark.queries.returns import (
    TICKER_SUMMARIES_SQL,
    daily_returns,
    ticker_summaries,
)
from tidemark.sources.tables import read_prices


def _non_null_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_null_returns(daily_returns(spark, data_dir))


def _group_by_year(df: DataFrame) -> GroupedData:
    return df.groupBy(dates.format_year().alias("yr"), "ticker")


def _group_by_month(df: DataFrame) -> GroupedData:
    return df.groupBy(dates.format_month().alias("year_month"), "ticker")


def monthly_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with a close price per ticker and month."""
    return _group_by_month(closes(spark, data_dir)).agg(
        F.count("*").alias("trading_days")
    )


MONTHLY_TRADING_DAYS_SQL = f"""
    SELECT {sql.MONTH} AS year_month, ticker, count(*) AS trading_days
    FROM ({CLOSES_SQL}) GROUP BY ALL
"""


def market_size_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct tickers with a close price in each month."""
    grouped_by_month = closes(spark, data_dir).groupBy(
        dates.format_month().alias("year_month")
    )
    return grouped_by_month.agg(F.count_distinct("ticker").alias("tickers"))


MARKET_SIZE_BY_MONTH_SQL = f"""
    SELECT {sql.MONTH} AS year_month, count(DISTINCT ticker) AS tickers
    FROM ({CLOSES_SQL}) GROUP BY ALL
"""


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension from the shared trading calendar, with day index, month and year."""
    period_columns = {"year_month": dates.format_month(), "yr": dates.format_year()}
    return trading_calendar(read_prices(spark, data_dir)).withColumns(period_columns)


DATE_DIMENSION_SQL = f"""
    SELECT (rank() OVER (ORDER BY trade_date) - 1)::INT AS day_no, trade_date,
           {sql.MONTH} AS year_month, {sql.YEAR} AS yr
    FROM stock_prices GROUP BY trade_date
"""


def monthly_first_and_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last close per ticker and month, with their dates."""
    return _group_by_month(closes(spark, data_dir)).agg(
        F.min("trade_date").alias("first_date"),
        aggregates.earliest_value("close_price").alias("first_close"),
        F.max("trade_date").alias("last_date"),
        aggregates.latest("close_price").alias("last_close"),
    )


MONTHLY_FIRST_AND_LAST_SQL = f"""
    SELECT {sql.MONTH} AS year_month, ticker,
           min(trade_date) AS first_date, arg_min(close_price, trade_date) AS first_close,
           max(trade_date) AS last_date, arg_max(close_price, trade_date) AS last_close
    FROM ({CLOSES_SQL}) GROUP BY ALL
"""


def yearly_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum close per ticker and year."""
    return _group_by_year(closes(spark, data_dir)).agg(
        F.min("close_price").alias("low"), F.max("close_price").alias("high")
    )


YEARLY_PRICE_RANGE_SQL = f"""
    SELECT {sql.YEAR} AS yr, ticker, min(close_price) AS low, max(close_price) AS high
    FROM ({CLOSES_SQL}) GROUP BY ALL
"""


def yearly_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative change from each year's lowest to highest close, to four decimals."""
    swing = numeric.round_half_away(
        numeric.relative_change("high", "low"), numeric.RATIO_DECIMALS
    )
    return yearly_price_range(spark, data_dir).select(
        "yr", "ticker", swing.alias("swing")
    )


YEARLY_SWING_SQL = f"""
    SELECT yr, ticker, {sql.round_half_up(sql.change("high", "low"), 4)} AS swing
    FROM ({YEARLY_PRICE_RANGE_SQL})
"""


def yearly_compound_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound daily returns per ticker and year.

    Unlike the annual return, this includes the return on the year's first trading day.
    """
    compound_return = aggregates.compound_return("daily_return").alias(
        "compound_return"
    )
    return _group_by_year(_non_null_returns(spark, data_dir)).agg(compound_return)


YEARLY_COMPOUND_RETURNS_SQL = f"""
    WITH {sql.STORED_CTES}
    SELECT {sql.YEAR} AS yr, ticker, {sql.compound_return()} AS compound_return FROM moves GROUP BY ALL
"""


def yearly_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population standard deviation of daily returns per ticker and year."""
    daily_stddev = aggregates.deviation("daily_return").alias("daily_deviation")
    return _group_by_year(_non_null_returns(spark, data_dir)).agg(daily_stddev)


YEARLY_DEVIATION_SQL = f"""
    WITH {sql.STORED_CTES}
    SELECT {sql.YEAR} AS yr, ticker, stddev_pop(daily_return) AS daily_deviation
    FROM moves GROUP BY ALL
"""


def yearly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility per ticker and year."""
    volatility = numeric.annualise("daily_deviation").alias("annual_vol")
    return yearly_deviation(spark, data_dir).select("yr", "ticker", volatility)


YEARLY_VOLATILITY_SQL = f"""
    SELECT yr, ticker, daily_deviation * sqrt(252) AS annual_vol FROM ({YEARLY_DEVIATION_SQL})
"""


def market_mean_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-weighted daily market return as the mean across all tickers."""
    mean_return = aggregates.decimal_mean("daily_return").alias("mean_return")
    return _non_null_returns(spark, data_dir).groupBy("trade_date").agg(mean_return)


MARKET_MEAN_RETURN_SQL = f"""
    WITH {sql.STORED_CTES} SELECT trade_date, {sql.MEAN_RETURN} AS mean_return FROM moves GROUP BY ALL
"""


def market_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of returns across tickers for each trade date."""
    dispersion = F.stddev_samp("daily_return").alias("dispersion")
    return _non_null_returns(spark, data_dir).groupBy("trade_date").agg(dispersion)


MARKET_DISPERSION_SQL = f"""
    WITH {sql.STORED_CTES}
    SELECT trade_date, stddev_samp(daily_return) AS dispersion FROM moves GROUP BY ALL
"""


def up_and_down_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's up and down day counts, mean gain and loss, and last down date."""
    daily_return = F.col("daily_return")
    return (
        _non_null_returns(spark, data_dir)
        .groupBy("ticker")
        .agg(
            F.count_if(daily_return > 0).alias("up_days"),
            F.count_if(daily_return < 0).alias("down_days"),
            F.avg(F.when(daily_return > 0, daily_return)).alias("mean_gain"),
            F.avg(F.when(daily_return < 0, daily_return)).alias("mean_loss"),
            F.max(F.when(daily_return < 0, F.col("trade_date"))).alias(
                "last_down_date"
            ),
        )
    )


UP_AND_DOWN_DAYS_SQL = f"""
    WITH {sql.STORED_CTES}
    SELECT ticker, count(*) FILTER (daily_return > 0) AS up_days,
           count(*) FILTER (daily_return < 0) AS down_days,
           avg(daily_return) FILTER (daily_return > 0) AS mean_gain,
           avg(daily_return) FILTER (daily_return < 0) AS mean_loss,
           max(trade_date) FILTER (daily_return < 0) AS last_down_date
    FROM moves GROUP BY ticker
"""


def annual_growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's compound annual growth rate (CAGR)."""
    growth_rate = numeric.finite(
        F.expm1(F.avg("log_return") * numeric.TRADING_DAYS_PER_YEAR)
    )
    return (
        log_returns(spark, data_dir)
        .groupBy("ticker")
        .agg(growth_rate.alias("growth_rate"))
    )


ANNUAL_GROWTH_RATE_SQL = f"""
    SELECT ticker, nullif(exp(avg(log_return) * 252) - 1, 'inf') AS growth_rate
    FROM ({LOG_RETURNS_SQL}) GROUP BY ticker
"""


def last_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest price date in ISO format and in the long report format."""
    last_date = F.max("trade_date")
    formatted_dates = [
        dates.format_date(last_date).alias("as_of"),
        dates.long_date_text(last_date).alias("stamp"),
    ]
    return closes(spark, data_dir).groupBy("ticker").agg(*formatted_dates)


LAST_PRICED_SQL = f"""
    SELECT ticker, max(trade_date)::VARCHAR AS as_of,
           strftime(max(trade_date), '%B %d, %Y') AS stamp
    FROM ({CLOSES_SQL}) GROUP BY ticker
"""


def summaries_by_total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort ticker summaries by total return in ascending order, with nulls last."""
    return ticker_summaries(spark, data_dir).orderBy(
        F.asc_nulls_last("total_return"), "ticker"
    )


SUMMARIES_BY_TOTAL_RETURN_SQL = (
    f"FROM ({TICKER_SUMMARIES_SQL}) ORDER BY total_return NULLS LAST, ticker"
)
