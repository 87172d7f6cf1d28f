"""Market-wide statistics from fixed-size sketches, which keep shuffles small at any data volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import month_start, format_month, format_year
from tidemark.operators.quotes import filter_valid_quotes
from tidemark.operators.series import drop_null_returns

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

_NUM_HASH_BUCKETS = 2**15


def return_quantiles(
    returns: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate ``percentiles`` of daily returns per month, across all tickers."""
    probabilities = [percentile / 100 for percentile in percentiles]
    monthly_quantiles = (
        drop_null_returns(returns)
        .groupBy(month_start().alias("month"))
        .agg(
            F.count("*").alias("observations"),
            F.percentile_approx(
                "daily_return", probabilities, _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return monthly_quantiles.select(
        "*", F.explode(by_percentile).alias("percentile", "daily_return")
    ).select(
        format_month("month").alias("year_month"),
        "percentile",
        "observations",
        "daily_return",
    )


def feed_coverage(quotes: DataFrame) -> DataFrame:
    """Count valid quotes and estimate distinct tickers and ticker-days per period.

    The periods are each month, each year and ``all``. The feed is scanned once to build monthly
    HyperLogLog sketches, which are merged for the longer periods.
    """
    monthly_sketches = (
        filter_valid_quotes(quotes)
        .groupBy(month_start().alias("month"))
        .agg(
            F.count("*").alias("deliveries"),
            F.hll_sketch_agg(F.xxhash64("ticker"), _HLL_BITS).alias("tickers"),
            F.hll_sketch_agg(F.xxhash64("ticker", "trade_date"), _HLL_BITS).alias(
                "ticker_days"
            ),
        )
    )
    periods = F.array(format_month("month"), format_year("month"), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("tickers"),
            F.hll_sketch_estimate(F.hll_union_agg("ticker_days")).alias("ticker_days"),
        )
    )


def find_hot_tickers(quotes: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find tickers that account for at least ``min_share`` of the feed's rows, with exact counts.

    The first pass counts rows in a fixed number of hash buckets. A hot ticker must be in a hot
    bucket, and at most ``1 / min_share`` buckets can be hot, so the second pass counts only the
    tickers in those buckets.
    """
    bucket = F.pmod(F.hash("ticker"), _NUM_HASH_BUCKETS)
    quotes_with_ticker = quotes.where(F.isnotnull("ticker"))
    bucket_counts = quotes_with_ticker.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("rows")
    )
    bucket_summary = bucket_counts.agg(
        F.sum("rows").alias("total"),
        F.collect_list(F.struct("bucket", "rows")).alias("counters"),
    )
    hot_counters = F.filter(
        "counters", lambda counter: counter["rows"] / F.col("total") >= min_share
    )
    total_rows, hot_buckets = bucket_summary.select(
        "total", hot_counters["bucket"]
    ).first()
    return (
        quotes_with_ticker.where(bucket.isin(hot_buckets))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("estimated_rows"),
            F.lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .where(F.try_divide("estimated_rows", "total_rows") >= min_share)
    )
