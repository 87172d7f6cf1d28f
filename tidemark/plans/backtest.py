"""Backtest every portfolio with monthly equal-weight rebalancing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.rebalancing import backtest_report, rebalanced_positions
from tidemark.runtime import run_concurrently
from tidemark.sources.parquet import save, stage


def backtest_rebalancing(
    portfolios: DataFrame, prices: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the ``trades`` and ``report`` tables and return the report read back from storage.

    ``trades`` lists every buy and sell with its ``side``, units and close, sorted by portfolio.
    """
    positions = stage(rebalanced_positions(portfolios, prices))
    units = F.col("units")
    trades = positions.where(units != 0).select(
        "portfolio_id",
        "trade_date",
        "ticker",
        F.when(units > 0, "buy").otherwise("sell").alias("side"),
        F.abs(units).alias("units"),
        "close_price",
    )
    report, _ = run_concurrently(
        prices.sparkSession,
        lambda: save(backtest_report(positions), output_dir, "report"),
        lambda: save(
            trades.orderBy("portfolio_id", "trade_date", "ticker"), output_dir, "trades"
        ),
    )
    return report
