"""Backtest equal-weight portfolios with monthly rebalancing and no transaction costs.

The computation does not iterate over months. Between two rebalances, a portfolio grows by the mean
price ratio of its members, so each member's units are a cumulative product and every
(portfolio, ticker) series can be processed independently. FIFO matching of sales to purchases
takes a single sort of that series.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.aggregates import has_distinct_values
from tidemark.functions.dates import month_start
from tidemark.functions.numeric import (
    PRICE_DECIMALS,
    RETURN_DECIMALS,
    is_positive,
    round_half_away,
)
from tidemark.functions.windows import (
    date_ordered_window,
    expanding_window,
    full_series_window,
)
from tidemark.operators.holdings import STARTING_CAPITAL
from tidemark.operators.membership import (
    partition_by_portfolio,
    join_members,
    members,
    series_task_count,
    slice_packed,
    value_on,
)
from tidemark.operators.series import pack
from tidemark.operators.skew import join_salted, with_group_aggregates
from tidemark.sources.parquet import stage

_PORTFOLIO_KEY = ["portfolio_id"]
_POSITION_KEY = ["portfolio_id", "ticker"]
_PORTFOLIO_DATE_KEY = ["portfolio_id", "trade_date"]


def rebalanced_positions(
    portfolios: DataFrame, prices: DataFrame, capital: float = STARTING_CAPITAL
) -> DataFrame:
    """Return the ``units`` bought (negative if sold) per portfolio, member and rebalance date.

    Members are the listed tickers with a positive close in the portfolio's period. A portfolio is
    rebalanced on the first date of each month on which all members have one. Each row also includes
    that ``close_price``, the units ``held`` after the trade and the portfolio's ``market_value``.
    """
    price_ratio = F.col("move")
    # Skip averaging when all ratios are equal, so rounding error cannot create a spurious trade.
    growth = (
        F.when(has_distinct_values(price_ratio), F.avg(price_ratio))
        .otherwise(F.min(price_ratio))
        .alias("growth")
    )
    initial_units = capital / F.col("members") / F.col("close_price")
    cumulative_window = expanding_window(_POSITION_KEY)
    units_held = F.col("held")
    return (
        with_group_aggregates(
            stage(_rebalance_closes(portfolios, prices)),
            _PORTFOLIO_DATE_KEY,
            [growth],
            ["ticker"],
        )
        .withColumn(
            "held",
            F.product(F.coalesce(F.col("growth") / price_ratio, initial_units)).over(
                cumulative_window
            ),
        )
        .withColumn(
            "market_value",
            F.product(F.nvl("growth", F.lit(capital))).over(cumulative_window),
        )
        .withColumn(
            "units",
            units_held
            - F.lag(units_held, 1, 0.0).over(date_ordered_window(_POSITION_KEY)),
        )
        .select(
            *_POSITION_KEY, "trade_date", "units", "close_price", "held", "market_value"
        )
    )


def realised_gains(trades: DataFrame) -> DataFrame:
    """Compute the realised ``gain`` of each sale in ``trades`` using FIFO lot matching.

    Cumulative units bought and cumulative units sold define interval boundaries on a shared axis.
    Each interval between adjacent boundaries belongs to exactly one purchase and one sale: the
    first of each whose cumulative total reaches the end of the interval.
    """
    units = F.col("units")
    is_sale = F.col("units") < 0
    total_sold, total_bought = (
        F.sum(F.greatest(n, F.lit(0))).over(expanding_window(_POSITION_KEY))
        for n in (-units, units)
    )
    descending_window = Window.partitionBy(*_POSITION_KEY).orderBy(
        F.desc("end"), F.desc("trade_date")
    )

    def find_next_trade(condition: Column) -> Column:
        trade = F.when(condition, F.struct("trade_date", "close_price"))
        frame = descending_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.last(trade, ignorenulls=True).over(frame)

    matched_units = F.col("end") - F.lead("end", 1, 0.0).over(descending_window)
    gain_per_unit = F.col("sale.close_price") - F.col("purchase.close_price")
    return (
        trades.withColumn("end", F.when(is_sale, total_sold).otherwise(total_bought))
        .withColumns(
            {
                "stretch": matched_units,
                "sale": find_next_trade(is_sale),
                "purchase": find_next_trade(~is_sale),
            }
        )
        .where(F.isnotnull("sale"))
        .groupBy(*_POSITION_KEY, "sale.trade_date")
        .agg(F.sum(F.col("stretch") * gain_per_unit).alias("gain"))
    )


def backtest_report(positions: DataFrame) -> DataFrame:
    """Report market value, turnover, realised gain and cost basis per portfolio and rebalance date.

    ``positions`` is the materialized output of ``rebalanced_positions``.
    """
    proceeds = F.greatest(-F.col("units"), F.lit(0)) * F.col("close_price")
    cumulative_window = expanding_window(_PORTFOLIO_KEY)
    return (
        positions.unionByName(realised_gains(positions), allowMissingColumns=True)
        .groupBy(*_PORTFOLIO_DATE_KEY)
        .agg(
            F.max("market_value").alias("market_value"),
            F.try_divide(F.sum(proceeds), F.max("market_value")).alias("turnover"),
            F.zeroifnull(F.sum("gain")).alias("gain"),
        )
        .select(
            *_PORTFOLIO_DATE_KEY,
            "market_value",
            round_half_away("turnover", RETURN_DECIMALS).alias("turnover"),
            round_half_away("gain", PRICE_DECIMALS).alias("realised_gain"),
            (
                F.first("market_value").over(cumulative_window)
                + F.sum("gain").over(cumulative_window)
            ).alias("cost_basis"),
        )
    )


def _rebalance_closes(portfolios: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each member's close per rebalance date and its ratio to the prior one (``move``)."""
    memberships = members(portfolios)
    packed_closes = pack(
        prices.where(is_positive("close_price")), {"closes": "close_price"}
    )
    packed_closes = stage(
        packed_closes.join(memberships.select("ticker").distinct(), "ticker")
    )
    num_tasks = series_task_count(memberships)
    schedules = _rebalance_schedules(
        slice_packed(packed_closes.drop("closes"), portfolios, []), num_tasks
    )
    member_schedules = stage(
        join_salted(memberships, schedules, _PORTFOLIO_KEY, ["ticker"], how="inner")
    )
    price_ratio = F.col("close_price") / F.get("closes", F.col("number") - 1)
    return (
        join_members(packed_closes, member_schedules, num_tasks)
        .withColumn("closes", F.transform("dates", lambda day: value_on(day, "closes")))
        .select("*", F.posexplode("closes").alias("number", "close_price"))
        .where(F.isnotnull("close_price"))
        .withColumns({"trade_date": F.get("dates", "number"), "move": price_ratio})
        .select(*_POSITION_KEY, "members", "trade_date", "close_price", "move")
    )


def _rebalance_schedules(member_series: DataFrame, num_tasks: int) -> DataFrame:
    """Return each portfolio's member count (``members``) and rebalance ``dates``."""
    # Append a null sentinel day to every member, so the count for that day is the member count.
    day = F.explode(F.array_append("days", F.lit(None).cast("int")))
    return (
        partition_by_portfolio(member_series, num_tasks)
        .withColumn("day", day)
        .groupBy(*_PORTFOLIO_KEY, "part", "day")
        .count()
        .repartition(num_tasks, *_PORTFOLIO_KEY)
        .groupBy(*_PORTFOLIO_KEY, F.date_from_unix_date("day").alias("trade_date"))
        .agg(F.sum("count").alias("priced"))
        .withColumn("members", F.max("priced").over(full_series_window(_PORTFOLIO_KEY)))
        .where(F.isnotnull("trade_date") & (F.col("priced") == F.col("members")))
        .groupBy(*_PORTFOLIO_KEY, "members", month_start())
        .agg(F.min("trade_date").alias("trade_date"))
        .groupBy(*_PORTFOLIO_KEY, "members")
        .agg(F.sort_array(F.collect_list("trade_date")).alias("dates"))
    )
