"""Queries that reshape wide-format downloads for analysis."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import reshape
from tidemark.operators.returns import with_daily_return
from tidemark.plans.prepare import convert_downloads
from tidemark.queries import sql_parts as sql
from tidemark.runtime import new_run_folder
from tidemark.sources.tables import read_downloads


def download_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide downloads to one row per cell, including empty cells."""
    return reshape.unpivot_downloads(read_downloads(spark, data_dir))


DOWNLOAD_CELLS_SQL = """
    SELECT DISTINCT ON (download_id, trade_date, ticker, field_name)
           download_id, trade_date,
           coalesce(cell.ticker, if(len(requested) = 1, requested[1], NULL)) AS ticker,
           cell.field_name AS field_name, if(isfinite(cell.amount), cell.amount, NULL) AS amount
    FROM (
        SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM wide_downloads
    )
    WHERE ticker NOTNULL ORDER BY place
"""


def download_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one daily bar per download, date and ticker, with a column per field."""
    return reshape.extract_download_bars(read_downloads(spark, data_dir))


DOWNLOAD_BARS_SQL = f"""
    PIVOT ({DOWNLOAD_CELLS_SQL}) ON field_name IN {reshape.BAR_FIELDS} USING max(amount)
"""


def download_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each download's close prices, inferring the ticker for single-ticker downloads."""
    return reshape.extract_download_closes(read_downloads(spark, data_dir))


DOWNLOAD_CLOSES_SQL = f"""
    SELECT download_id, trade_date, ticker, {sql.even("amount", 4)} AS close_price
    FROM ({DOWNLOAD_CELLS_SQL}) WHERE field_name = 'Close'
"""


def converted_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert wide downloads to long-format price and return files.

    Handles both multi-ticker downloads and single-ticker downloads with no ticker label.
    """
    return convert_downloads(
        read_downloads(spark, data_dir), new_run_folder(spark, "downloads")
    )


CONVERTED_DOWNLOADS_SQL = sql.padded_returns(
    f"({DOWNLOAD_CLOSES_SQL})", "download_id, ticker"
)


def complete_download_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each download's prices and returns to dates where all its tickers have a return."""
    returns_df = with_daily_return(
        download_closes(spark, data_dir), reshape.DOWNLOAD_SERIES_KEY
    )
    return reshape.filter_complete_dates(returns_df, "download_id")


COMPLETE_DOWNLOAD_DAYS_SQL = f"""
    FROM ({CONVERTED_DOWNLOADS_SQL})
    QUALIFY count(daily_return) OVER (PARTITION BY download_id, trade_date)
        = count(DISTINCT ticker) OVER (PARTITION BY download_id)
"""
