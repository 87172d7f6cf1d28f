"""Benchmark comparison and historical tail risk for buy-and-hold portfolios."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.aggregates import deviation
from tidemark.functions.dates import format_month
from tidemark.functions.moments import UNITS_PER_RETURN, to_return_units
from tidemark.functions.numeric import (
    RETURN_DECIMALS,
    annualise,
    is_positive,
    round_half_away,
)
from tidemark.functions.windows import date_ordered_window
from tidemark.operators.calendar import align_and_fill
from tidemark.operators.membership import (
    partition_by_portfolio,
    join_members,
    series_task_count,
    value_on,
)
from tidemark.operators.panels import pack_returns
from tidemark.operators.series import unpack
from tidemark.operators.skew import join_salted
from tidemark.sources.parquet import stage

# Beta is undefined unless the range of the index's daily moves exceeds this.
_MIN_DISPERSION = 1e-9

_PORTFOLIO_KEY = ["portfolio_id"]


def compare_to_index(
    portfolio_values: DataFrame, prices: DataFrame, index_ticker: str
) -> DataFrame:
    """Compute monthly portfolio and index growth factors, tracking error and beta.

    ``portfolio_values`` is the output of ``holdings_value``. Index moves are measured between the
    portfolio's own dates, using the latest positive index close as of each date. If any move in a
    month lacks such a close, only ``days`` and ``portfolio_factor`` are populated. The index has
    one row per date, so it is broadcast.
    """
    index_levels = align_and_fill(prices.where(is_positive("close_price"))).where(
        F.col("ticker") == index_ticker
    )
    index_level = F.col("filled_price")
    day_factor = F.col("day_factor")
    index_move = F.col("index_move")
    date_window = date_ordered_window(_PORTFOLIO_KEY)
    has_full_coverage = F.count(index_move) == F.count("*")
    slope = F.try_divide(F.covar_pop(day_factor, index_move), F.var_pop(index_move))
    beta = F.when(F.max(index_move) - F.min(index_move) > _MIN_DISPERSION, slope)
    metrics = {
        "index_factor": F.product(index_move),
        "tracking_error": round_half_away(
            annualise(deviation(day_factor - index_move)), RETURN_DECIMALS
        ),
        "beta": round_half_away(beta, RETURN_DECIMALS),
    }
    return (
        portfolio_values.join(
            F.broadcast(index_levels.select("trade_date", index_level)),
            "trade_date",
            "left",
        )
        .withColumn("index_move", index_level / F.lag(index_level).over(date_window))
        .withColumn("previous_date", F.lag("trade_date").over(date_window))
        .where(F.isnotnull("previous_date"))
        .groupBy(*_PORTFOLIO_KEY, format_month().alias("year_month"))
        .agg(
            F.count("*").alias("days"),
            F.product(day_factor).alias("portfolio_factor"),
            *[
                F.when(has_full_coverage, metric).alias(name)
                for name, metric in metrics.items()
            ],
        )
    )


def tail_risk(weights: DataFrame, returns: DataFrame, level: int = 95) -> DataFrame:
    """Compute historical VaR and expected shortfall for ``current_weights``, attributed by ticker.

    A portfolio's ``scenarios`` are the dates on which any of its tickers has a return; missing
    returns count as 0. The tail is the worst ``100 - level`` percent of scenarios, rounded up to
    whole days, with ties going to the earlier date. ``var_<level>`` is the highest return in the
    tail. ``shortfall_<level>`` is the tail's mean return, which equals the sum of the tickers'
    ``contribution`` values. Losses are negative.
    """
    if not 0 < level < 100:
        raise ValueError(f"level must lie strictly between 0 and 100, not {level}")
    weights = stage(weights)
    series = stage(
        weights.select("ticker")
        .distinct()
        .join(pack_returns(returns), "ticker", "left")
    )
    num_partitions = series_task_count(weights)
    tails = stage(
        _tail_scenarios(
            join_members(series, weights, num_partitions), level, num_partitions
        )
    )

    def add_daily_return(acc: Column, day: Column) -> Column:
        return acc + F.zeroifnull(to_return_units(value_on(day, "returns")))

    mean_tail_return = (
        F.aggregate("tail_dates", F.lit(0.0), add_daily_return)
        / F.size("tail_dates")
        / UNITS_PER_RETURN
    )
    weights_with_tails = join_salted(
        weights, tails, _PORTFOLIO_KEY, salt_by=["ticker"], how="inner"
    )
    return join_members(series, stage(weights_with_tails), num_partitions).select(
        "portfolio_id",
        "ticker",
        "weight",
        "scenarios",
        (F.col("weight") * mean_tail_return).alias("contribution"),
        F.col("highest").alias(f"var_{level}"),
        F.least("mean", "highest").alias(f"shortfall_{level}"),
    )


def _tail_scenarios(positions: DataFrame, level: int, num_partitions: int) -> DataFrame:
    """Summarise the tail scenarios in one row per portfolio.

    Each date's weighted returns are summed in ticker order, so identical days tie exactly.
    """
    sorted_positions = partition_by_portfolio(
        positions, num_partitions
    ).sortWithinPartitions(*_PORTFOLIO_KEY, "part", "ticker")
    rank_window = Window.partitionBy(*_PORTFOLIO_KEY).orderBy("outcome", "trade_date")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        unpack(sorted_positions, {"returns": "daily_return"})
        .groupBy(*_PORTFOLIO_KEY, "part", "trade_date")
        .agg(F.sum(F.col("weight") * F.col("daily_return")).alias("outcome"))
        .repartition(num_partitions, *_PORTFOLIO_KEY)
        .sortWithinPartitions(*_PORTFOLIO_KEY, "part")
        .groupBy(*_PORTFOLIO_KEY, "trade_date")
        .agg(F.sum("outcome").alias("outcome"))
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn("scenarios", F.count("*").over(full_window))
        .where((F.col("place") - 1) * 100 < F.col("scenarios") * (100 - level))
        .groupBy(*_PORTFOLIO_KEY, "scenarios")
        .agg(
            F.collect_list("trade_date").alias("tail_dates"),
            F.max("outcome").alias("highest"),
            F.avg("outcome").alias("mean"),
        )
    )
