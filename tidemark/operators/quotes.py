"""Derive prices from raw quotes.

The feed can contain any number of quotes per ticker and day, and is heavily skewed towards the
market index. These operators therefore aggregate on the map side, or range-partition a day's
quotes, before sorting by ticker.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import timestamp_at, hour_start, month_start
from tidemark.functions.numeric import (
    PRICE_DECIMALS,
    finite,
    is_finite,
    relative_change,
    round_half_even,
)
from tidemark.operators.ordering import with_range_partition_id
from tidemark.operators.series import TICKER_DATE_KEY

# Trading session hours in the feed's time zone (UTC).
SESSION_OPEN = dt.time(14, 30)
SESSION_CLOSE = dt.time(21, 0)

# Deduplication order: the last quote for a ticker and day takes precedence.
FETCH_ORDER = ("fetched_at", "quote_id")


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a non-null ticker and a finite close."""
    return quotes.where(F.col("ticker").isNotNull() & is_finite("adj_close"))


def to_stored_price(adj_close: Column | str) -> Column:
    """Round a quoted close to the precision of the price table."""
    return round_half_even(adj_close, PRICE_DECIMALS)


def latest_feed_closes(quotes: DataFrame) -> DataFrame:
    """Return the latest valid close per ticker and day, with its quote ID and fetch time."""
    latest_quote = F.max(F.struct(*FETCH_ORDER, "adj_close")).alias("newest")
    deduplicated = (
        filter_valid_quotes(quotes).groupBy("trade_date", "ticker").agg(latest_quote)
    )
    return deduplicated.select(
        "trade_date",
        "ticker",
        to_stored_price("newest.adj_close").alias("close_price"),
        "newest.quote_id",
        "newest.fetched_at",
    )


def feed_prices(quotes: DataFrame) -> DataFrame:
    """Return the feed's latest closes in the price table schema."""
    return latest_feed_closes(quotes).drop(*FETCH_ORDER)


def prices_as_of(quotes: DataFrame, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """Return each ticker's point-in-time price for every monthly run, and its final restatement.

    Runs take place on the first of the month. A quote is visible to every run after the month by
    which it was both traded and fetched. Quotes are therefore aggregated by the first run that can
    see them, and the latest is forward-filled across subsequent runs.
    """
    if first_run.day != 1 or last_run.day != 1:
        raise ValueError("runs take place on the first day of a month")
    end_exclusive = F.add_months(F.lit(last_run), 1)
    next_run = F.add_months(
        month_start(F.greatest("trade_date", F.to_date("fetched_at"))), 1
    )
    seen_from = F.least(F.greatest(next_run, F.lit(first_run)), end_exclusive)
    updates = (
        filter_valid_quotes(quotes)
        .groupBy("trade_date", "ticker", seen_from.alias("seen_from"))
        .agg(F.max(F.struct(*FETCH_ORDER, "adj_close")).alias("seen"))
        .repartition("ticker")
        .withColumn("final", F.max("seen").over(Window.partitionBy(*TICKER_DATE_KEY)))
        .where(F.col("seen_from") < end_exclusive)
        .groupBy("ticker", "seen_from")
        .agg(F.max(F.struct("trade_date", "seen", "final")).alias("day"))
    )
    run_window = Window.partitionBy("ticker").orderBy("seen_from")
    validity_intervals = updates.withColumns(
        {
            "day": F.max("day").over(run_window),
            "seen_until": F.add_months(
                F.coalesce(F.lead("seen_from").over(run_window), end_exclusive), -1
            ),
        }
    )
    run_dates = F.sequence("seen_from", "seen_until", F.expr("INTERVAL 1 MONTH"))
    return validity_intervals.select(
        F.explode(run_dates).alias("run_date"),
        "ticker",
        "day.trade_date",
        to_stored_price("day.seen.adj_close").alias("seen_price"),
        to_stored_price("day.final.adj_close").alias("final_price"),
    )


def filter_session_quotes(quotes: DataFrame) -> DataFrame:
    """Return deduplicated quotes with a positive price fetched during their trade date's session."""
    fetched_at = F.col("fetched_at")
    opens_at = timestamp_at("trade_date", SESSION_OPEN)
    closes_at = timestamp_at("trade_date", SESSION_CLOSE)
    return (
        filter_valid_quotes(quotes)
        .where(
            (F.col("adj_close") > 0)
            & (fetched_at >= opens_at)
            & (fetched_at < closes_at)
        )
        .select(*TICKER_DATE_KEY, *FETCH_ORDER, "adj_close")
        .distinct()
    )


def session_drawdowns(session_quotes: DataFrame) -> DataFrame:
    """Compute the first price, last price and maximum drawdown per ticker and day.

    Expects the output of ``filter_session_quotes``, which is range-partitioned into slices. The
    maximum drawdown either lies within one slice, or runs from the high of the preceding slices to
    the low of a later one.
    """
    slice_window = Window.partitionBy(*TICKER_DATE_KEY, "slice").orderBy(*FETCH_ORDER)
    slice_stats = (
        with_range_partition_id(session_quotes, [*TICKER_DATE_KEY, *FETCH_ORDER])
        .withColumns(
            {
                "peak": F.max("adj_close").over(slice_window),
                "step": F.row_number().over(slice_window),
            }
        )
        .groupBy(*TICKER_DATE_KEY, "slice")
        .agg(
            F.count("*").alias("polls"),
            F.min_by("adj_close", "step").alias("first_price"),
            F.max_by("adj_close", "step").alias("last_price"),
            F.max("adj_close").alias("high"),
            F.min("adj_close").alias("low"),
            F.min(relative_change("adj_close", "peak")).alias("inner_fall"),
        )
    )
    session_window = Window.partitionBy(*TICKER_DATE_KEY).orderBy("slice")
    earlier_high = F.max("high").over(
        session_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    drawdown = F.least("inner_fall", relative_change("low", "earlier_high"))
    return (
        slice_stats.withColumn("earlier_high", earlier_high)
        .groupBy("trade_date", "ticker")
        .agg(
            F.sum("polls").alias("polls"),
            F.min_by("first_price", "slice").alias("first_price"),
            F.max_by("last_price", "slice").alias("last_price"),
            F.min(drawdown).alias("session_drawdown"),
        )
    )


def summarize_quote_deliveries(quotes: DataFrame) -> DataFrame:
    """Return one row per quote with its fetch hour, data quality flags and delivery count."""
    return quotes.groupBy(
        hour_start("fetched_at").alias("hour_start"),
        "quote_id",
        "ticker",
        finite("adj_close").isNull().alias("is_empty"),
        (F.to_date("fetched_at") > F.col("trade_date")).alias("is_late"),
    ).agg(F.count("*").alias("copies"))


def hourly_load_metrics(delivery_summaries: DataFrame) -> DataFrame:
    """Compute hourly load counts from any number of ``summarize_quote_deliveries`` batches.

    Rows are partitioned by quote rather than by hour to avoid skew, since one hour may contain much
    of the feed.
    """
    quotes = (
        delivery_summaries.repartition("quote_id")
        .groupBy("quote_id", "hour_start", "ticker", "is_empty", "is_late")
        .agg(F.sum("copies").alias("copies"))
    )
    return quotes.groupBy("hour_start").agg(
        F.sum("copies").alias("deliveries"),
        F.count("*").alias("quotes"),
        F.count_if("is_empty").alias("empty_quotes"),
        F.count_if("is_late").alias("late_quotes"),
        F.count_distinct("ticker").alias("tickers"),
    )
