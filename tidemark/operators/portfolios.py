"""Batch analytics for all portfolios, each over its own members and period.

Returns are summed in fixed-point units (millionths), so that sums do not depend on member order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.aggregates import deviation
from tidemark.functions.moments import UNITS_PER_RETURN, to_return_units
from tidemark.functions.numeric import annualise
from tidemark.functions.windows import date_ordered_window, expanding_window
from tidemark.operators.correlation import (
    MOMENT_SCHEMA,
    PAIR_SCHEMA,
    moment_pairs,
    whole_history_pairs,
)
from tidemark.operators.membership import (
    partition_by_portfolio,
    join_portfolio_parts,
    members,
    series_task_count,
    slice_packed,
)
from tidemark.operators.panels import SERIES_PER_PANEL, pack_returns
from tidemark.operators.series import pack, priced_days, unpack
from tidemark.operators.skew import with_group_aggregates
from tidemark.operators.summary import summarise_arrays
from tidemark.operators.tiles import map_group_tiles
from tidemark.runtime import materialize, spread

_PORTFOLIO_KEY = ["portfolio_id"]


def member_summaries(prices: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Compute each member's summary statistics, using only prices in its portfolio's period.

    They are computed directly on the packed arrays, so the replicated series are never sorted or
    shuffled.
    """
    packed = pack(priced_days(prices), {"closes": "close_price"})
    series = slice_packed(packed, portfolios, ["closes"])
    return summarise_arrays(series, ["portfolio_id", "ticker"])


def member_returns(returns: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Return each member's packed returns within the period, omitting members that have none."""
    return slice_packed(pack_returns(returns), portfolios, ["returns"])


def portfolio_correlations(
    returns: DataFrame, portfolios: DataFrame, block_size: int = SERIES_PER_PANEL
) -> DataFrame:
    """Compute each portfolio's pairwise correlations over its period.

    ``closest`` flags the pairs with the highest correlation in their portfolio.
    """
    series = member_returns(returns, portfolios).withColumnRenamed(
        "member_count", "group_size"
    )
    group_cols = ["portfolio_id"]
    schema = f"portfolio_id bigint, {PAIR_SCHEMA}"
    pairs = materialize(
        map_group_tiles(series, group_cols, whole_history_pairs, schema, block_size)
    )
    max_correlation = F.max("correlation").alias("highest")
    is_closest = F.coalesce(F.col("correlation") == F.col("highest"), F.lit(False))
    pairs_with_max = with_group_aggregates(
        pairs, group_cols, [max_correlation], salt_by=["ticker_a", "ticker_b"]
    )
    return pairs_with_max.withColumn("closest", is_closest).drop("highest")


def portfolio_cross_moments(returns: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Compute the mean product of returns for each pair of members over the portfolio's period."""
    series = member_returns(returns, portfolios).withColumnRenamed(
        "member_count", "group_size"
    )
    schema = f"portfolio_id bigint, {MOMENT_SCHEMA}"
    return map_group_tiles(series, _PORTFOLIO_KEY, moment_pairs, schema)


def equal_weight_growth(returns: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Compute each portfolio's growth and running peak, equal-weighted and rebalanced daily.

    A member has zero weight on days when its return is missing or is -100% or less.
    """
    series = member_returns(returns.where(F.col("daily_return") > -1), portfolios)
    mean_return = F.col("mean_return")
    cumulative_window = expanding_window(_PORTFOLIO_KEY)
    return (
        _aggregate_daily_returns(series, series_task_count(members(portfolios)))
        .select(
            "portfolio_id",
            "trade_date",
            "members",
            (1 + mean_return).alias("day_factor"),
        )
        .withColumn("growth", F.product("day_factor").over(cumulative_window))
        .withColumn(
            "peak", F.greatest(F.max("growth").over(cumulative_window), F.lit(1.0))
        )
    )


def diversification(returns: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Compute each equal-weight portfolio's volatility and the mean volatility of its members.

    Both use only complete dates (see ``filter_complete_dates``). Portfolios with fewer than two
    are omitted.
    """
    tasks = series_task_count(members(portfolios))
    series = filter_complete_dates(
        member_returns(returns, portfolios), min_days=2, tasks=tasks
    )
    portfolio_cols = ["portfolio_id", "complete_days", "mix_deviation"]
    member_stddevs = (
        series.select(
            *portfolio_cols, "ticker", F.explode("returns").alias("daily_return")
        )
        .groupBy(*portfolio_cols, "ticker")
        .agg(deviation("daily_return").alias("own"))
    )
    mean_member_stddev = F.avg("own")
    return member_stddevs.groupBy("portfolio_id").agg(
        F.count("*").alias("active_members"),
        F.min("complete_days").alias("complete_days"),
        annualise(F.least(F.min("mix_deviation"), mean_member_stddev)).alias(
            "portfolio_vol"
        ),
        annualise(mean_member_stddev).alias("mean_member_vol"),
    )


def filter_complete_dates(
    series: DataFrame, min_days: int, tasks: int | None = None
) -> DataFrame:
    """Filter the output of ``member_returns`` to dates on which every active member has a return.

    Portfolios with fewer than ``min_days`` such ``complete_days`` are dropped. ``mix_deviation`` is
    the standard deviation of the members' mean return over those dates.
    """
    series = materialize(series)
    epoch_day = F.unix_date("trade_date")
    date_window = date_ordered_window(_PORTFOLIO_KEY)
    # Store one flag per day, starting at the first complete date, for constant-time lookups.
    gap_flags = F.array_repeat(
        F.lit(False),
        F.coalesce(epoch_day - F.lag(epoch_day).over(date_window) - 1, F.lit(0)),
    )
    calendars = (
        _aggregate_daily_returns(series, tasks)
        .withColumn(
            "active", F.sum("joiners").over(Window.partitionBy(*_PORTFOLIO_KEY))
        )
        .where(F.col("members") == F.col("active"))
        .withColumn(
            "stretch",
            F.struct(epoch_day, F.array_append(gap_flags, True).alias("flags")),
        )
        .groupBy(*_PORTFOLIO_KEY)
        .agg(
            F.count("*").alias("complete_days"),
            deviation("mean_return").alias("mix_deviation"),
            F.min(epoch_day).alias("first_day"),
            F.max("last_part").alias("last_part"),
            F.flatten(F.sort_array(F.collect_list("stretch"))["flags"]).alias("flags"),
        )
        .where(F.col("complete_days") >= min_days)
    )

    def is_complete(_: Column, index: Column) -> Column:
        return F.get("flags", F.get("days", index) - F.col("first_day")).eqNullSafe(
            True
        )

    return join_portfolio_parts(
        partition_by_portfolio(series, tasks), calendars, tasks
    ).select(
        "portfolio_id",
        "member_count",
        "ticker",
        "complete_days",
        "mix_deviation",
        F.filter("returns", is_complete).alias("returns"),
    )


def _aggregate_daily_returns(series: DataFrame, tasks: int | None) -> DataFrame:
    """Compute the mean return and member counts per portfolio and date.

    ``members`` counts the members with a return, and ``joiners`` those with their first return.
    Returns stay packed during the shuffle and are unpacked only for aggregation.
    """
    first_date = F.date_from_unix_date(F.get("days", 0))
    partitioned = partition_by_portfolio(series, tasks).withColumn(
        "first_date", first_date
    )
    partial_sums = (
        unpack(partitioned, {"returns": "daily_return"})
        .groupBy("portfolio_id", "part", "trade_date")
        .agg(
            F.count("*").alias("members"),
            F.sum(to_return_units("daily_return")).alias("units"),
            F.count_if(F.col("trade_date") == F.col("first_date")).alias("joiners"),
        )
    )
    by_date = spread(partial_sums, *_PORTFOLIO_KEY, tasks=tasks).groupBy(
        "portfolio_id", "trade_date"
    )
    return by_date.agg(
        F.sum("members").alias("members"),
        F.sum("joiners").alias("joiners"),
        F.max("part").alias("last_part"),
        (F.sum("units") / F.sum("members") / UNITS_PER_RETURN).alias("mean_return"),
    )
