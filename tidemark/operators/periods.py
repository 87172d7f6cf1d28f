"""Returns over weeks, months, quarters, years and trailing horizons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.aggregates import (
    compound_return,
    decimal_mean,
    earliest_value,
    latest,
)
from tidemark.functions.dates import month_start, format_month, year_start, format_year
from tidemark.functions.numeric import (
    RATIO_DECIMALS,
    RETURN_DECIMALS,
    annualise,
    relative_change,
    round_half_away,
    round_half_even,
)
from tidemark.functions.windows import date_ordered_window, full_series_window
from tidemark.operators.series import priced_days, drop_null_returns, with_clean_closes


def monthly_returns(returns: DataFrame) -> DataFrame:
    """Compute trading days, mean return, compound return and volatility per ticker and month.

    Months with no non-null returns are omitted.
    """
    return monthly_return_stats(drop_null_returns(returns))


def monthly_return_stats(returns: DataFrame) -> DataFrame:
    """Like ``monthly_returns``, but keep months with only null returns, with 0 trading days."""
    volatility = round_half_away(
        annualise(F.stddev_pop("daily_return")), RETURN_DECIMALS
    )
    monthly_stats = returns.groupBy(month_start().alias("year_month"), "ticker").agg(
        F.count("daily_return").alias("trading_days"),
        decimal_mean("daily_return").alias("avg_daily_return"),
        compound_return("daily_return").alias("compound_monthly_return"),
        volatility.alias("monthly_vol_annualised"),
    )
    return monthly_stats.withColumn("year_month", format_month("year_month"))


def annual_returns(prices: DataFrame) -> DataFrame:
    """Compute each ticker's return from its first to its last row of every calendar year.

    The base is the year's first close, so the first day's return is excluded and monthly returns
    may not compound to the annual return. The result is null if either close is missing.
    """
    first_close = F.min_by("close_price", "trade_date")
    last_close = F.max_by("close_price", "trade_date")
    annual_return = round_half_away(
        relative_change(last_close, first_close), RATIO_DECIMALS
    )
    by_year = with_clean_closes(prices).groupBy(year_start().alias("yr"), "ticker")
    return by_year.agg(annual_return.alias("annual_return")).withColumn(
        "yr", format_year("yr")
    )


def chain_linked_returns(
    prices: DataFrame, period_kinds: Sequence[str] = ("week", "quarter", "year")
) -> DataFrame:
    """Compute period returns from the last close before each period, so that they compound.

    ``period_kinds`` may contain ``week``, ``month``, ``quarter`` and ``year``.
    """
    unknown_kinds = set(period_kinds) - {"week", "month", "quarter", "year"}
    if unknown_kinds:
        raise ValueError(f"unknown kinds of period: {sorted(unknown_kinds)}")
    periods = F.array(
        *[F.struct(F.lit(kind), F.trunc("trade_date", kind)) for kind in period_kinds]
    )
    base_close = F.coalesce(
        F.lag("close_price").over(date_ordered_window()), "close_price"
    )
    period_return = relative_change(latest("close_price"), earliest_value("base"))
    return (
        priced_days(prices)
        .withColumn("base", base_close)
        .select("*", F.inline(periods).alias("period_kind", "period_start"))
        .groupBy("ticker", "period_kind", "period_start")
        .agg(
            F.count("*").alias("trading_days"),
            round_half_even(period_return, RETURN_DECIMALS).alias("period_return"),
        )
    )


def trailing_returns(
    prices: DataFrame, horizons: Sequence[int] = (1, 3, 6, 12, 36)
) -> DataFrame:
    """Compute each ticker's trailing returns over ``horizons`` (in months) as of its last close.

    The base is the latest close on or before the horizon's start. Horizons that start before the
    ticker's first close are omitted.
    """
    endpoints = (
        priced_days(prices)
        .withColumn("as_of", F.max("trade_date").over(full_series_window()))
        .groupBy("ticker", "as_of")
        .agg(
            latest("close_price").alias("last_close"),
            F.array(*[_horizon_base(months) for months in horizons]).alias("bases"),
        )
    )
    trailing_return = round_half_even(
        relative_change("last_close", "base_close"), RATIO_DECIMALS
    )
    return (
        endpoints.select("*", F.inline("bases"))
        .where(F.col("base_date").isNotNull())
        .select(
            "ticker",
            "months",
            "as_of",
            "base_date",
            trailing_return.alias("trailing_return"),
        )
    )


def _horizon_base(months: int) -> Column:
    trade_date = F.col("trade_date")
    candidate_date = F.when(trade_date <= F.add_months("as_of", -months), trade_date)
    return F.struct(
        F.lit(months).alias("months"),
        F.max(candidate_date).alias("base_date"),
        F.max_by("close_price", candidate_date).alias("base_close"),
    )
