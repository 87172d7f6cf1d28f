"""Convert between wide format (a cell or column per ticker) and long format (a row per ticker)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import finite
from tidemark.operators.quotes import to_stored_price
from tidemark.operators.series import drop_null_returns

DOWNLOAD_SERIES_KEY = ("download_id", "ticker")
BAR_FIELDS = ("Open", "High", "Low", "Close", "Volume")


def unpivot_downloads(downloads: DataFrame) -> DataFrame:
    """Unpivot wide downloads to one ``amount`` per download, date, ticker and field.

    Cells in a single-ticker download have no ticker and default to the requested one. Other cells
    without a ticker are dropped. Duplicates for a ticker and field are resolved to the first cell.
    """
    default_ticker = F.when(F.array_size("requested") == 1, F.get("requested", 0))
    cells = downloads.select(
        "download_id",
        "trade_date",
        default_ticker.alias("only_requested"),
        F.posexplode("cells").alias("position", "cell"),
    )
    return (
        cells.withColumn("ticker", F.coalesce("cell.ticker", "only_requested"))
        .where(F.col("ticker").isNotNull())
        .groupBy("download_id", "trade_date", "ticker", "cell.field_name")
        .agg(F.min_by(finite("cell.amount"), "position").alias("amount"))
    )


def extract_download_bars(downloads: DataFrame) -> DataFrame:
    """Return one row per download, date and ticker, with a column for each of ``BAR_FIELDS``."""
    grouped = unpivot_downloads(downloads).groupBy(
        "download_id", "trade_date", "ticker"
    )
    return grouped.pivot("field_name", list(BAR_FIELDS)).max("amount")


def extract_download_closes(downloads: DataFrame) -> DataFrame:
    """Extract the ``Close`` cells of wide downloads as a price table keyed by download."""
    closes = unpivot_downloads(downloads).where(F.col("field_name") == "Close")
    return closes.select(
        "download_id",
        "trade_date",
        "ticker",
        to_stored_price("amount").alias("close_price"),
    )


def to_wide(df: DataFrame, value_col: str, tickers: Sequence[str]) -> DataFrame:
    """Pivot to one row per date, sorted, and one column per ticker. Meant for a short list."""
    # Pivot on the ticker's position and rename last, as Spark column names are case-insensitive.
    position = F.array_position(
        F.lit(list(tickers)).cast("array<string>"), F.col("ticker")
    )
    selected = df.where(F.col("ticker").isin(list(tickers))).withColumn(
        "place", position
    )
    pivoted = selected.groupBy("trade_date").pivot(
        "place", list(range(1, len(tickers) + 1))
    )
    return (
        pivoted.agg(F.max(value_col)).orderBy("trade_date").toDF("trade_date", *tickers)
    )


def to_long(wide_df: DataFrame, value_col: str) -> DataFrame:
    """Unpivot the output of ``to_wide``. Empty cells are kept as rows with a null value."""
    ticker_cols = [
        _quoted_column(name) for name in wide_df.columns if name != "trade_date"
    ]
    return wide_df.unpivot("trade_date", ticker_cols, "ticker", value_col)


def filter_complete_dates(returns: DataFrame, by: str) -> DataFrame:
    """Keep only the dates on which every ticker in the ``by`` group has a return."""
    expected_counts = returns.groupBy(by).agg(
        F.count_distinct("ticker").alias("tickers")
    )
    actual_counts = (
        drop_null_returns(returns)
        .groupBy(by, "trade_date")
        .agg(F.count("*").alias("tickers"))
    )
    complete_dates = actual_counts.join(expected_counts, [by, "tickers"], "left_semi")
    return returns.join(complete_dates, [by, "trade_date"], "left_semi")


def _quoted_column(name: str) -> Column:
    """Reference a column by its backtick-quoted name, since tickers may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")
