"""Common lookup queries at ticker and trade date granularity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import dates, formats, numeric, windows
from tidemark.functions.aggregates import deviation
from tidemark.operators import calendar
from tidemark.operators.quotes import feed_prices
from tidemark.operators.rolling import with_moving_average
from tidemark.operators.series import (
    TICKER_DATE_KEY,
    priced_days,
    drop_null_returns,
    stack,
    with_clean_closes,
)
from tidemark.queries import sql_parts as sql
from tidemark.queries.loads import delivered_prices
from tidemark.queries.returns import ALIGN_AND_FILL_SQL, daily_returns
from tidemark.queries.risk import DRAWDOWN_SQL, drawdown
from tidemark.sources.tables import read_prices, read_quotes

_FULL_YEAR_WINDOW_SQL = f"""
    PARTITION BY ticker, year(trade_date) ORDER BY trade_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
"""


def closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that have a close price."""
    return priced_days(read_prices(spark, data_dir))


CLOSES_SQL = f"WITH {sql.STORED_CTES} FROM priced"


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored rows with missing prices normalised to null."""
    return with_clean_closes(read_prices(spark, data_dir))


def price_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored rows sorted by ticker and date, matching the price file's order."""
    return clean_prices(spark, data_dir).orderBy(*TICKER_DATE_KEY)


CLEAN_PRICES_SQL = f"WITH {sql.STORED_CTES} FROM prices"


def closes_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored, quoted and delivered close prices, adding a ``source`` column."""
    sources = {
        "stored": read_prices(spark, data_dir),
        "quoted": feed_prices(read_quotes(spark, data_dir)),
        "delivered": delivered_prices(spark, data_dir),
    }
    labelled_dfs = (
        df.withColumn("source", F.lit(name)) for name, df in sources.items()
    )
    return priced_days(stack(labelled_dfs))


CLOSES_BY_SOURCE_SQL = f"""
    WITH {sql.STORED_CTES}, {sql.FEED_CTES}, {sql.DELIVERED_CTES}
    SELECT *, 'stored' AS source FROM priced
    UNION ALL SELECT trade_date, ticker, close_price, 'quoted' FROM closes
    UNION ALL SELECT *, 'delivered' FROM loaded_prices WHERE close_price NOTNULL
"""


def filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored rows with a forward-filled price."""
    return calendar.forward_fill(read_prices(spark, data_dir))


FILLED_PRICES_SQL = f"""
    SELECT trade_date, ticker, close_price, filled_price
    FROM ({ALIGN_AND_FILL_SQL}) WHERE was_stored
"""


def aligned_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each ticker to the shared trading calendar, leaving missing prices null."""
    aligned_df = calendar.align_to_calendar(read_prices(spark, data_dir))
    return aligned_df.select("trade_date", "ticker", "close_price")


ALIGNED_PRICES_SQL = (
    f"SELECT trade_date, ticker, close_price FROM ({ALIGN_AND_FILL_SQL})"
)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with the previous close and the price difference."""
    previous_close = F.lag("close_price").over(windows.date_ordered_window())
    closes_df = closes(spark, data_dir).withColumn("previous_close", previous_close)
    return closes_df.withColumn(
        "change", F.col("close_price") - F.col("previous_close")
    )


PRICE_CHANGES_SQL = f"""
    SELECT *, lag(close_price) OVER ({sql.TICKER_WINDOW}) AS previous_close,
           close_price - previous_close AS change
    FROM ({CLOSES_SQL})
"""


def running_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running maximum close price for each ticker."""
    return drawdown(spark, data_dir).select("trade_date", "ticker", "peak_price")


RUNNING_PEAKS_SQL = f"SELECT trade_date, ticker, peak_price FROM ({DRAWDOWN_SQL})"


def record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows where a ticker closed at its all-time high."""
    closes_df = closes(spark, data_dir)
    highs_df = closes_df.groupBy("ticker").agg(
        F.max("close_price").alias("close_price")
    )
    return closes_df.join(highs_df, highs_df.columns, "left_semi").select(
        *closes_df.columns
    )


RECORD_HIGHS_SQL = f"""
    FROM ({CLOSES_SQL}) QUALIFY close_price = max(close_price) OVER (PARTITION BY ticker)
"""


def record_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows where a ticker closed at its all-time low."""
    price_rank = F.rank().over(windows.full_series_window().orderBy("close_price"))
    return (
        closes(spark, data_dir)
        .withColumn("place", price_rank)
        .where("place = 1")
        .drop("place")
    )


RECORD_LOWS_SQL = f"""
    FROM ({CLOSES_SQL}) QUALIFY close_price = min(close_price) OVER (PARTITION BY ticker)
"""


def drawdown_against_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily drawdown with the ticker's all-time maximum drawdown."""
    max_drawdown = (
        F.min("drawdown").over(windows.full_series_window()).alias("max_drawdown")
    )
    return drawdown(spark, data_dir).select(
        "trade_date", "ticker", "drawdown", max_drawdown
    )


DRAWDOWN_AGAINST_WORST_SQL = f"""
    SELECT trade_date, ticker, drawdown, min(drawdown) OVER (PARTITION BY ticker) AS max_drawdown
    FROM ({DRAWDOWN_SQL})
"""


def _with_year_open_and_close(prices_df: DataFrame) -> DataFrame:
    year_window = Window.partitionBy("ticker", F.year("trade_date")).orderBy(
        "trade_date"
    )
    full_year_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return prices_df.withColumns(
        {
            "opening": F.first("close_price").over(full_year_window),
            "closing": F.last("close_price").over(full_year_window),
        }
    )


def year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's year-to-date return relative to the ticker's first row of the year."""
    ytd_return = numeric.relative_change("close_price", "opening").alias("year_to_date")
    return _with_year_open_and_close(clean_prices(spark, data_dir)).select(
        "trade_date", "ticker", ytd_return
    )


YEAR_TO_DATE_SQL = f"""
    SELECT trade_date, ticker,
           {sql.change("close_price", "first_value(close_price) OVER whole")} AS year_to_date
    FROM ({CLEAN_PRICES_SQL}) WINDOW whole AS ({_FULL_YEAR_WINDOW_SQL})
"""


def rest_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forward return from each day to the ticker's last row of the year."""
    forward_return = numeric.relative_change("closing", "close_price").alias(
        "rest_of_year"
    )
    return _with_year_open_and_close(clean_prices(spark, data_dir)).select(
        "trade_date", "ticker", forward_return
    )


REST_OF_YEAR_SQL = f"""
    SELECT trade_date, ticker,
           {sql.change("last_value(close_price) OVER whole", "close_price")} AS rest_of_year
    FROM ({CLEAN_PRICES_SQL}) WINDOW whole AS ({_FULL_YEAR_WINDOW_SQL})
"""


def labelled_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each daily return as a gain or a loss."""
    return daily_returns(spark, data_dir).withColumn(
        "label", formats.gain_or_loss("daily_return")
    )


LABELLED_RETURNS_SQL = f"""
    WITH {sql.STORED_CTES}
    SELECT trade_date, ticker, daily_return, {sql.label("daily_return")} AS label FROM daily
"""


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute continuously compounded daily returns; null for a loss of 100% or more."""
    log_return = F.log1p("daily_return").alias("log_return")
    return drop_null_returns(daily_returns(spark, data_dir)).select(
        "trade_date", "ticker", log_return
    )


LOG_RETURNS_SQL = f"""
    WITH {sql.STORED_CTES}
    SELECT trade_date, ticker, ln(if(daily_return > -1, 1 + daily_return, NULL)) AS log_return
    FROM moves
"""


def log_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative sum of log returns, which gives growth on a log scale."""
    cumulative_log_return = F.sum("log_return").over(windows.expanding_window())
    return log_returns(spark, data_dir).withColumn("log_growth", cumulative_log_return)


LOG_GROWTH_SQL = f"""
    SELECT *, sum(log_return) OVER ({sql.TICKER_WINDOW}) AS log_growth FROM ({LOG_RETURNS_SQL})
"""


def moving_mean_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average of each ticker's last 30 daily returns."""
    returns_df = drop_null_returns(daily_returns(spark, data_dir))
    return with_moving_average(returns_df, "daily_return", 30, "mean_return_30d")


MOVING_MEAN_RETURN_SQL = f"""
    WITH {sql.STORED_CTES} SELECT *, avg(daily_return) OVER ({sql.ROLLING_30_WINDOW}) AS mean_return_30d FROM moves
"""


def standardised_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-ticker z-score of each daily return; null for a zero-variance series."""
    returns_df = drop_null_returns(daily_returns(spark, data_dir))
    stats_df = returns_df.groupBy("ticker").agg(
        F.avg("daily_return").alias("mean"),
        deviation("daily_return").alias("deviation"),
    )
    z_score = F.try_divide(F.col("daily_return") - F.col("mean"), "deviation").alias(
        "z_score"
    )
    return returns_df.join(stats_df, "ticker").select("trade_date", "ticker", z_score)


STANDARDISED_RETURNS_SQL = f"""
    WITH {sql.STORED_CTES}
    SELECT trade_date, ticker,
           (daily_return - avg(daily_return) OVER own)
               / nullif(stddev_pop(daily_return) OVER own, 0)
               AS z_score
    FROM moves WINDOW own AS (PARTITION BY ticker)
"""


def formatted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format close prices and drawdowns as strings for reports."""
    return drawdown(spark, data_dir).select(
        dates.format_date().alias("trade_date"),
        "ticker",
        formats.currency_text("close_price", 4).alias("close_price"),
        formats.percent_text("drawdown", 4).alias("drawdown"),
    )


FORMATTED_PRICES_SQL = f"""
    SELECT trade_date::VARCHAR AS trade_date, ticker,
           {sql.format_currency(sql.even("close_price", 4), 4)} AS close_price,
           {sql.format_percent("drawdown", 4)} AS drawdown
    FROM ({DRAWDOWN_SQL})
"""
