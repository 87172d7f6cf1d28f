"""Valuation and returns of buy-and-hold portfolios.

Each held ticker is aligned to the trading calendar once, with missing closes forward-filled. A
portfolio's value on a date is then the sum of its lots' values and does not depend on earlier
dates, so an outlier close cannot propagate rounding error to later ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import month_start, format_month
from tidemark.functions.numeric import (
    RETURN_DECIMALS,
    finite,
    is_positive,
    round_half_away,
)
from tidemark.functions.windows import before, date_ordered_window, expanding_window
from tidemark.operators.calendar import align_to_calendar, trading_calendar
from tidemark.operators.membership import (
    trim_to_period,
    partition_by_portfolio,
    join_members,
    join_portfolio_parts,
    series_task_count,
)
from tidemark.operators.series import pack
from tidemark.operators.skew import join_salted, with_group_aggregates
from tidemark.runtime import repartition_by_size
from tidemark.sources.parquet import stage

# A lot specified by weight gets that fraction of this amount as its budget.
STARTING_CAPITAL = 10_000.0

_PORTFOLIO_KEY = ["portfolio_id"]
_PORTFOLIO_DATE_KEY = ["portfolio_id", "trade_date"]
_ATTRIBUTION_COLUMNS = ("first_day", "slots", "month_ends", "gain_weights")


def holdings_value(
    holdings: DataFrame, portfolios: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute each portfolio's size, value and cumulative growth on dates when a lot has a close.

    A lot is bought at its ticker's first positive close on or after ``valid_from``, within the
    portfolio's period. Lots without such a close or without a positive amount are ignored.
    ``day_factor`` is 1 plus the return of previously held lots, so purchases do not affect it.
    """
    filled_orders, num_partitions = _fill_orders(holdings, portfolios, prices)
    return _daily_values(
        _explode_lot_days(partition_by_portfolio(filled_orders, num_partitions)),
        num_partitions,
    ).drop("last_part")


def monthly_attribution(
    holdings: DataFrame, portfolios: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute closing value, weight and return contribution per portfolio, month and held ticker.

    Each day's gain is scaled by the month-to-date growth before that day, so the contributions sum
    to the portfolio's compounded monthly return.
    """
    filled_orders, num_partitions = _fill_orders(holdings, portfolios, prices)
    partitioned_orders = partition_by_portfolio(filled_orders, num_partitions)
    portfolio_inputs = _attribution_inputs(
        _daily_values(_explode_lot_days(partitioned_orders), num_partitions)
    )
    # Join the portfolio-level inputs as arrays, so the exploded daily lot rows are never shuffled.
    lot_days = _explode_lot_days(
        join_portfolio_parts(partitioned_orders, portfolio_inputs, num_partitions),
        *_ATTRIBUTION_COLUMNS,
    )
    date_index = F.get("slots", F.unix_date("trade_date") - F.col("first_day"))
    month_end_value = F.get("month_ends", date_index)
    attribution_cols = {
        "month": month_start(),
        "closing_value": F.when(month_end_value.isNotNull(), F.col("value")),
        "market_value": month_end_value,
        "earned": F.col("gain") * F.get("gain_weights", date_index),
    }
    return (
        lot_days.withColumns(attribution_cols)
        .groupBy(*_PORTFOLIO_KEY, "part", "month", "ticker")
        .agg(
            F.sum("closing_value").alias("closing_value"),
            F.max("market_value").alias("market_value"),
            F.zeroifnull(F.sum("earned")).alias("earned"),
        )
        .where(F.isnotnull("market_value"))
        .select(
            "portfolio_id",
            format_month("month").alias("year_month"),
            "ticker",
            "closing_value",
            F.try_divide("closing_value", "market_value").alias("weight"),
            round_half_away("earned", RETURN_DECIMALS).alias("contribution"),
        )
    )


def current_weights(
    holdings: DataFrame, portfolios: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return each ticker's ``weight`` on its portfolio's last date, with the ``member_count``."""
    last_value = F.sum(F.col("units") * F.element_at("closes", -1)).alias("value")
    filled_orders, _ = _fill_orders(holdings, portfolios, prices)
    positions = filled_orders.groupBy(*_PORTFOLIO_KEY, "ticker").agg(last_value)
    totals = [F.sum("value").alias("total"), F.count("*").alias("member_count")]
    return with_group_aggregates(
        stage(positions), _PORTFOLIO_KEY, totals, salt_by=["ticker"]
    ).select(
        *_PORTFOLIO_KEY,
        "ticker",
        "member_count",
        F.try_divide("value", "total").alias("weight"),
    )


def _build_orders(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Aggregate lots by portfolio, ticker and ``valid_from`` into ``shares`` and a ``budget``."""
    shares = finite("shares")
    budget = F.when(shares.isNull(), F.col("weight") * STARTING_CAPITAL)
    orders = (
        holdings.where(F.isnotnull("ticker") & is_positive(F.coalesce(shares, budget)))
        .distinct()
        .groupBy("portfolio_id", "ticker", "valid_from")
        .agg(
            F.count("*").alias("lots"),
            F.zeroifnull(F.sum(shares)).alias("shares"),
            F.zeroifnull(F.sum(budget)).alias("budget"),
        )
    )
    periods = portfolios.select("portfolio_id", "start_date", "end_date")
    member_count = F.count("*").alias("member_count")
    orders_with_counts = with_group_aggregates(
        stage(orders), _PORTFOLIO_KEY, [member_count], salt_by=["ticker"]
    )
    orders_with_periods = join_salted(
        orders_with_counts, periods, _PORTFOLIO_KEY, ["ticker"], "inner"
    )
    return stage(
        orders_with_periods.withColumn(
            "start_date", F.greatest("start_date", "valid_from")
        )
    )


def _fill_orders(
    holdings: DataFrame, portfolios: DataFrame, prices: DataFrame
) -> tuple[DataFrame, int]:
    """Return the filled orders and a suitable number of partitions for processing them.

    Each order has its ``units``, a ``closes`` array and ``first``, the index of the purchase close.
    ``is_fresh`` is true for each observed close and false for each forward-filled one.
    """
    orders = _build_orders(holdings, portfolios)
    num_partitions = series_task_count(orders)
    tickers = orders.select("ticker").distinct()
    valid_prices = prices.where(is_positive("close_price"))
    # Co-partition both sides, or the join reshuffles the prices into partitions of arbitrary size.
    copartitioned = [
        repartition_by_size(df, "ticker", like=prices) for df in (valid_prices, tickers)
    ]
    aligned_prices = align_to_calendar(
        *copartitioned, trading_calendar(valid_prices)
    ).select(
        "trade_date",
        "ticker",
        F.coalesce("close_price", "previous_close").alias("closes"),
        F.isnotnull("close_price").alias("is_fresh"),
    )
    series = pack(aligned_prices.dropna(), {"closes": "closes", "is_fresh": "is_fresh"})
    filled_orders = (
        trim_to_period(
            join_members(series, orders, num_partitions), ["closes", "is_fresh"]
        )
        .withColumn("first", F.array_position("is_fresh", True).cast("int") - 1)
        .withColumn(
            "units", F.col("shares") + F.col("budget") / F.get("closes", "first")
        )
        .where(is_positive("units"))
    )
    return filled_orders, num_partitions


def _explode_lot_days(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each order into daily ``cost``, ``value`` and ``gain`` rows from its purchase onward.

    ``gain`` is null on the purchase date.
    """
    units, pos, close, purchase_pos = map(F.col, ("units", "place", "close", "first"))
    return (
        orders.select("*", F.posexplode("closes").alias("place", "close"))
        .where(pos >= purchase_pos)
        .select(
            "portfolio_id",
            "part",
            "ticker",
            F.date_from_unix_date(F.get("days", pos)).alias("trade_date"),
            F.get("is_fresh", pos).alias("is_fresh"),
            "lots",
            (units * F.get("closes", purchase_pos)).alias("cost"),
            (units * close).alias("value"),
            F.when(pos > purchase_pos, units * close).alias("older_value"),
            F.when(
                pos > purchase_pos, units * (close - F.get("closes", pos - 1))
            ).alias("gain"),
            *extra_cols,
        )
    )


def _attribution_inputs(portfolio_values: DataFrame) -> DataFrame:
    """Collect each portfolio's daily gain weights and month-end market values into arrays.

    ``slots`` maps each calendar day's offset from ``first_day`` to its index in those two arrays.
    """
    epoch_day = F.unix_date("trade_date")
    date_window = date_ordered_window(_PORTFOLIO_KEY)
    month = F.col("month")
    prior_growth = F.nvl(
        F.product("day_factor").over(before([*_PORTFOLIO_KEY, "month"])), F.lit(1.0)
    )
    gap_days = F.coalesce(epoch_day - F.lag(epoch_day).over(date_window) - 1, F.lit(0))
    null_padding = F.array_repeat(F.lit(None).cast("int"), gap_days)
    daily_cols = {
        "slots": F.array_append(null_padding, F.row_number().over(date_window) - 1),
        "month_ends": F.when(
            ~month.eqNullSafe(F.lead(month).over(date_window)), F.col("market_value")
        ),
        "gain_weights": F.try_divide(
            prior_growth, F.lag("market_value").over(date_window)
        ),
    }
    return (
        portfolio_values.withColumn("month", month_start())
        .withColumns(daily_cols)
        .groupBy(*_PORTFOLIO_KEY)
        .agg(
            F.max("last_part").alias("last_part"),
            F.min(epoch_day).alias("first_day"),
            F.sort_array(F.collect_list(F.struct("trade_date", *daily_cols))).alias(
                "dates"
            ),
        )
        .withColumns({name: F.col("dates")[name] for name in daily_cols})
        .withColumn("slots", F.flatten("slots"))
        .drop("dates")
    )


def _daily_values(lot_days: DataFrame, num_partitions: int) -> DataFrame:
    aggregates = [
        F.sum(name).alias(name) for name in ("lots", "cost", "value", "older_value")
    ]
    aggregates.append(F.bool_or("is_fresh").alias("is_fresh"))
    day_factor = F.try_divide(
        "older_value", F.lag("value").over(date_ordered_window(_PORTFOLIO_KEY))
    )
    return (
        lot_days.groupBy(*_PORTFOLIO_DATE_KEY, "part")
        .agg(*aggregates)
        .repartition(num_partitions, *_PORTFOLIO_KEY)
        .groupBy(*_PORTFOLIO_DATE_KEY)
        .agg(*aggregates, F.max("part").alias("last_part"))
        .where("is_fresh")
        .withColumn("day_factor", F.nvl(day_factor, F.lit(1.0)))
        .withColumn(
            "growth", F.product("day_factor").over(expanding_window(_PORTFOLIO_KEY))
        )
        .withColumnsRenamed({"cost": "invested", "value": "market_value"})
        .drop("older_value", "is_fresh")
    )
