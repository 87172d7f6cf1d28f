"""Validate portfolio settings against the stored prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import is_finite
from tidemark.operators.membership import in_period, join_members, member_list, members


def check_portfolio_readiness(portfolios: DataFrame, prices: DataFrame) -> DataFrame:
    """List each portfolio's members that are unknown or have no price in its date range.

    A portfolio is ``ready`` if it has at least one member and all its members are priced.
    """
    priced_date = F.when(is_finite("close_price"), F.col("trade_date"))
    dates_by_ticker = prices.groupBy("ticker").agg(
        F.collect_list(priced_date).alias("priced_dates")
    )
    is_unpriced = ~F.exists("priced_dates", in_period)
    # The collected lists are bounded by the portfolio's ticker list, which already fits in one row.
    matched_members = (
        join_members(dates_by_ticker, members(portfolios))
        .select(
            "portfolio_id",
            "ticker",
            F.when(is_unpriced, F.col("ticker")).alias("unpriced"),
        )
        .groupBy("portfolio_id")
        .agg(
            F.collect_list("ticker").alias("known"),
            F.collect_list("unpriced").alias("unpriced"),
        )
    )
    report = portfolios.join(matched_members, "portfolio_id", "left").select(
        "portfolio_id",
        F.size(_coalesce_empty_array("tickers")).cast("bigint").alias("entries"),
        F.size(member_list()).cast("bigint").alias("members"),
        F.array_except(member_list(), _coalesce_empty_array("known")).alias(
            "unknown_tickers"
        ),
        F.sort_array(_coalesce_empty_array("unpriced")).alias("unpriced_tickers"),
    )
    issue_count = F.size("unknown_tickers") + F.size("unpriced_tickers")
    return report.withColumn("ready", (F.col("members") > 0) & (issue_count == 0))


def _coalesce_empty_array(column: str) -> Column:
    return F.coalesce(column, F.array())
