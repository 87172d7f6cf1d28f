"""Key findings per portfolio, yearly market summaries and daily market breadth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.aggregates import ticker_with_max, ticker_with_min
from tidemark.operators.drawdowns import (
    DEEP_DRAWDOWN_THRESHOLD,
    with_return_and_drawdown,
)
from tidemark.operators.ordering import exact_median
from tidemark.operators.periods import annual_returns
from tidemark.operators.portfolios import member_summaries
from tidemark.runtime import materialize


def key_findings(prices: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Find the best, worst, most volatile and max-drawdown tickers over each portfolio's period."""
    return (
        member_summaries(prices, portfolios)
        .groupBy("portfolio_id")
        .agg(
            F.count("*").alias("priced_members"),
            ticker_with_max("total_return").alias("best_ticker"),
            F.max("total_return").alias("best_return"),
            ticker_with_min("total_return").alias("worst_ticker"),
            ticker_with_max("annual_vol").alias("most_volatile"),
            ticker_with_min("max_drawdown").alias("deepest_fall"),
        )
    )


def summarize_market_by_year(prices: DataFrame) -> DataFrame:
    """Compute gainer and loser counts, median return, and best and worst tickers per year."""
    annual_return = F.col("annual_return")
    ticker_returns = materialize(
        annual_returns(prices).where(annual_return.isNotNull())
    )
    yearly_stats = ticker_returns.groupBy("yr").agg(
        F.count_if(annual_return >= 0).alias("gainers"),
        F.count_if(annual_return < 0).alias("losers"),
        ticker_with_max(annual_return).alias("best_ticker"),
        ticker_with_min(annual_return).alias("worst_ticker"),
    )
    medians = exact_median(ticker_returns, "annual_return", ["yr"]).toDF(
        "yr", "median_return"
    )
    return yearly_stats.join(medians, "yr").select(
        "yr", "gainers", "losers", "median_return", "best_ticker", "worst_ticker"
    )


def compute_market_breadth(prices: DataFrame) -> DataFrame:
    """Count gainers, losers, and tickers at their peak or in deep drawdown for each day."""
    return (
        with_return_and_drawdown(prices)
        .groupBy("trade_date")
        .agg(
            F.count_if(F.col("daily_return") >= 0).alias("gainers"),
            F.count_if(F.col("daily_return") < 0).alias("losers"),
            F.count("close_price").alias("priced"),
            F.count_if(F.col("close_price") == F.col("peak_price")).alias("at_peak"),
            F.count_if(F.col("drawdown") <= DEEP_DRAWDOWN_THRESHOLD).alias(
                "deep_drawdown"
            ),
        )
    )
