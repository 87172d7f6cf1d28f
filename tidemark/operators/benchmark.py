"""Beta and correlation of each ticker relative to the market index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.aggregates import has_distinct_values
from tidemark.functions.moments import (
    covariance_from_sums,
    stddev_from_sums,
    to_return_units,
)
from tidemark.functions.numeric import RATIO_DECIMALS, round_half_away
from tidemark.operators.rolling import with_trailing_sums
from tidemark.operators.series import drop_null_returns


def join_index_returns(returns: DataFrame, index: str) -> DataFrame:
    """Join ``index_return`` to the other tickers' returns on the dates where both are non-null.

    The index is a single series, at most one row per date, so it is broadcast.
    """
    non_null_returns = drop_null_returns(returns)
    index_returns = non_null_returns.where(F.col("ticker") == index).select(
        "trade_date", F.col("daily_return").alias("index_return")
    )
    return non_null_returns.where(F.col("ticker") != index).join(
        F.broadcast(index_returns), "trade_date"
    )


def market_beta(returns: DataFrame, index: str, min_days: int = 60) -> DataFrame:
    """Regress each ticker's returns on the index's by OLS, returning beta, alpha and R squared."""
    moments = (
        join_index_returns(returns, index)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("shared_days"),
            F.avg("daily_return").alias("mean"),
            F.avg("index_return").alias("index_mean"),
            F.when(
                has_distinct_values("daily_return"), F.var_pop("daily_return")
            ).alias("variance"),
            F.when(
                has_distinct_values("index_return"), F.var_pop("index_return")
            ).alias("index_variance"),
            F.covar_pop("daily_return", "index_return").alias("covariance"),
        )
        .where((F.col("shared_days") >= min_days) & F.col("index_variance").isNotNull())
    )
    slope = F.try_divide("covariance", "index_variance")
    beta = F.when(F.col("variance").isNull(), 0.0).otherwise(slope)
    return moments.select(
        "ticker",
        "shared_days",
        beta.alias("beta"),
        (F.col("mean") - beta * F.col("index_mean")).alias("alpha"),
        (slope * F.try_divide("covariance", "variance")).alias("r_squared"),
    )


def rolling_index_correlation(
    returns: DataFrame, index: str, window: int = 30
) -> DataFrame:
    """Compute the Pearson correlation with the index over each full ``window`` of shared dates.

    The correlation is null where either series has zero variance.
    """
    ticker_return = to_return_units("daily_return")
    index_return = to_return_units("index_return")
    terms = {
        "x": ticker_return,
        "y": index_return,
        "xx": ticker_return * ticker_return,
        "yy": index_return * index_return,
        "xy": ticker_return * index_return,
    }
    stddev_product = stddev_from_sums("days", "x", "xx") * stddev_from_sums(
        "days", "y", "yy"
    )
    return (
        with_trailing_sums(join_index_returns(returns, index), terms, window)
        .where(F.col("days") == window)
        .withColumn(
            "pearson",
            F.try_divide(covariance_from_sums("days", "x", "y", "xy"), stddev_product),
        )
        .withColumn(
            f"correlation_{window}d", round_half_away("pearson", RATIO_DECIMALS)
        )
        .select("trade_date", "ticker", f"correlation_{window}d")
    )
