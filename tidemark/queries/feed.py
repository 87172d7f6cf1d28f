"""Current and point-in-time queries over the raw quote feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import finite, relative_change
from tidemark.operators import quotes, sketches
from tidemark.queries import sql_parts as sql
from tidemark.queries.settings import FIRST_MONTHLY_RUN, LAST_MONTHLY_RUN
from tidemark.sources.tables import read_quotes


def distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate quotes that were delivered more than once."""
    return read_quotes(spark, data_dir).distinct()


DISTINCT_QUOTES_SQL = "SELECT DISTINCT * FROM quote_feed"


def quoted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the quote ID, price table columns and source label for every feed row."""
    close_price = finite("adj_close").alias("close_price")
    source = F.lit("quoted").alias("source")
    return read_quotes(spark, data_dir).select(
        "quote_id", "trade_date", "ticker", close_price, source
    )


QUOTED_PRICES_SQL = """
    SELECT quote_id, trade_date, ticker, if(isfinite(adj_close), adj_close, NULL) AS close_price,
           'quoted' AS source
    FROM quote_feed
"""


def open_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open-to-close return for each quote."""
    intraday_return = relative_change(finite("adj_close"), finite("adj_open")).alias(
        "open_to_close"
    )
    return (
        read_quotes(spark, data_dir)
        .select("quote_id", "ticker", "trade_date", intraday_return)
        .distinct()
    )


OPEN_TO_CLOSE_SQL = f"""
    SELECT DISTINCT quote_id, ticker, trade_date,
           if(isfinite(adj_close) AND isfinite(adj_open),
              {sql.change("adj_close", "adj_open")}, NULL)
               AS open_to_close
    FROM quote_feed
"""


def feed_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close for each ticker and trade date, rounded to storage precision."""
    return quotes.latest_feed_closes(read_quotes(spark, data_dir))


FEED_CLOSES_SQL = f"WITH {sql.FEED_CTES} FROM closes"


def prices_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price known as of each month-start run, with its final restated value."""
    return quotes.prices_as_of(
        read_quotes(spark, data_dir), FIRST_MONTHLY_RUN, LAST_MONTHLY_RUN
    )


PRICES_AS_OF_SQL = f"""
    WITH {sql.FEED_CTES},
    runs AS (
        SELECT unnest(generate_series(
            DATE '{FIRST_MONTHLY_RUN}', DATE '{LAST_MONTHLY_RUN}', INTERVAL 1 MONTH
        ))::DATE AS run_date
    ),
    seen AS (
        SELECT DISTINCT ON (run_date, ticker)
               run_date, ticker, trade_date, {sql.even("adj_close", 4)} AS seen_price
        FROM runs JOIN usable ON trade_date < run_date AND fetched_at < run_date::TIMESTAMP
        ORDER BY trade_date DESC, fetched_at DESC, quote_id DESC
    )
    SELECT seen.*, close_price AS final_price FROM seen JOIN closes USING (ticker, trade_date)
"""


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct ticker and ticker-day counts by month, by year and overall."""
    return sketches.feed_coverage(read_quotes(spark, data_dir))


EXACT_COVERAGE_SQL = f"""
    SELECT period, count(*) AS deliveries, count(DISTINCT ticker) AS tickers,
           count(DISTINCT (ticker, trade_date)) AS ticker_days
    FROM (
        SELECT *, unnest([{sql.MONTH}, {sql.YEAR}, 'all']) AS period
        FROM quote_feed WHERE ticker NOTNULL AND isfinite(adj_close)
    )
    GROUP BY period
"""


def hot_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's most frequent tickers (hot keys) with their estimated row counts."""
    return sketches.find_hot_tickers(read_quotes(spark, data_dir))


HOT_TICKERS_SQL = """
    SELECT ticker, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM quote_feed WHERE ticker NOTNULL GROUP BY ticker QUALIFY estimated_rows * 500 >= total_rows
"""
