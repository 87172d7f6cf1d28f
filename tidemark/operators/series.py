"""Common transformations on long-format price and return tables.

A price table has ``trade_date``, ``ticker`` and ``close_price``; a return table has
``daily_return`` instead of the close. Both are unique on ticker and date.
"""

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import in_date_range
from tidemark.functions.numeric import finite, is_finite
from tidemark.functions.windows import TICKER_KEY
from tidemark.runtime import spread_in_order

TICKER_DATE_KEY = ("ticker", "trade_date")


def with_clean_closes(prices: DataFrame) -> DataFrame:
    """Replace NaN and infinite closes with null, keeping all rows."""
    return prices.withColumn("close_price", finite("close_price"))


def priced_days(prices: DataFrame) -> DataFrame:
    """Keep only the rows with a finite close."""
    return prices.where(is_finite("close_price"))


def drop_null_returns(returns: DataFrame) -> DataFrame:
    """Drop rows whose ``daily_return`` is null."""
    return returns.where(F.col("daily_return").isNotNull())


def checksum(columns: Sequence[str]) -> Column:
    """Build an order-independent checksum aggregate. Rows must be distinct on ``columns``."""
    return F.bit_xor(F.xxhash64(*columns))


def filter_history(
    df: DataFrame,
    tickers: Sequence[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Filter to ``tickers`` and dates in ``[start, end)``. ``None`` disables that filter."""
    in_range_df = df.where(in_date_range("trade_date", F.lit(start), F.lit(end)))
    return (
        in_range_df
        if tickers is None
        else in_range_df.where(F.col("ticker").isin(list(tickers)))
    )


def partition_and_sort_by_ticker(df: DataFrame) -> DataFrame:
    """Range-partition by ticker and sort each partition by ticker and date.

    Downstream windows, aggregations and sorts by ticker then need no further shuffle.
    """
    return spread_in_order(df, "ticker").sortWithinPartitions(*TICKER_DATE_KEY)


def pack(
    df: DataFrame, value_cols: dict[str, str], by: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Collect each series into one row with sorted epoch ``days`` and an array per value column.

    ``value_cols`` maps array names to source columns. Array length is bounded by the calendar.
    """
    fields = [F.col(column).alias(name) for name, column in value_cols.items()]
    point = F.struct(F.unix_date("trade_date").alias("days"), *fields)
    packed = df.groupBy(*by).agg(F.sort_array(F.collect_list(point)).alias("points"))
    return packed.select(*by, *[f"points.{name}" for name in ("days", *value_cols)])


def unpack(packed: DataFrame, value_cols: dict[str, str]) -> DataFrame:
    """Explode the output of ``pack`` to a row per day with ``trade_date`` and the value columns."""
    points = F.inline(F.arrays_zip("days", *value_cols)).alias(
        "day", *value_cols.values()
    )
    exploded = packed.select("*", points).withColumn(
        "trade_date", F.date_from_unix_date("day")
    )
    return exploded.drop("day", "days", *value_cols)


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, tables)
