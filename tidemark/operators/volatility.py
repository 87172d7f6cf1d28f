"""Risk metrics on daily returns: rolling and EWMA volatility, tail risk, Sharpe and Sortino."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.aggregates import deviation
from tidemark.functions.dates import year_start, format_year
from tidemark.functions.moments import (
    UNITS_PER_RETURN,
    stddev_from_sums,
    to_return_units,
)
from tidemark.functions.numeric import (
    RETURN_DECIMALS,
    TRADING_DAYS_PER_YEAR,
    annualise,
    round_half_away,
)
from tidemark.functions.windows import (
    TICKER_KEY,
    before,
    date_ordered_window,
    expanding_window,
)
from tidemark.operators.rolling import with_trailing_sums
from tidemark.operators.series import drop_null_returns

ROLLING_WINDOW_DAYS = 30

# Upper bound on the weight applied to a squared return in the EWMA running sum.
_MAX_WEIGHT = 1e100


def with_trailing_moments(
    returns: DataFrame, window: int, by: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Add ``days``, ``mean`` and ``deviation`` over each series' last ``window`` returns.

    The cost is independent of window size, and an outlier leaves no rounding error in later rows.
    """
    units = to_return_units("daily_return")
    moments = {
        "mean": F.col("units") / F.col("days") / UNITS_PER_RETURN,
        "deviation": stddev_from_sums("days", "units", "squares") / UNITS_PER_RETURN,
    }
    sums = with_trailing_sums(
        returns, {"units": units, "squares": units * units}, window, by
    )
    return sums.withColumns(moments).drop("units", "squares")


def with_rolling_volatility(
    returns: DataFrame,
    window: int = ROLLING_WINDOW_DAYS,
    periods: int = TRADING_DAYS_PER_YEAR,
    by: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add ``rolling_vol_<window>d``, the annualised population stddev over ``window`` rows."""
    volatility = round_half_away(annualise("deviation", periods), RETURN_DECIMALS)
    moments = with_trailing_moments(returns, window, by)
    return moments.select(*returns.columns, volatility.alias(f"rolling_vol_{window}d"))


def rolling_volatility(
    returns: DataFrame,
    window: int = ROLLING_WINDOW_DAYS,
    periods: int = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Compute volatility over the last ``window`` non-null returns, allowing partial windows."""
    return with_rolling_volatility(drop_null_returns(returns), window, periods).drop(
        "daily_return"
    )


def ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute annualised exponentially weighted moving average (EWMA) volatility.

    The recurrence ``variance = decay * previous + (1 - decay) * return ** 2`` unrolls into a
    running sum of squared returns weighted by ``decay ** -step``. Those weights would overflow on a
    long history, so the sum restarts in fixed-length segments, and each row adds the decayed final
    variance of every earlier segment.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie strictly between 0 and 1, not {decay}")
    segment_length = max(1, int(math.log(_MAX_WEIGHT) / -math.log(decay)))
    step = F.col("step")
    decay_factor = F.pow(decay, step % segment_length)
    shock = F.when(step == 0, 1.0).otherwise(1 - decay) * F.col("daily_return") ** 2
    segment_end = F.when(
        (step + 1) % segment_length == 0, F.struct("step", "own_variance")
    )
    variance = F.aggregate(
        "stretch_ends",
        "own_variance",
        lambda acc, segment: acc
        + segment["own_variance"] * F.pow(decay, step - segment["step"]),
    )
    return (
        drop_null_returns(returns)
        .withColumn("step", F.row_number().over(date_ordered_window()) - 1)
        .withColumns({"stretch": F.floor(step / segment_length), "fade": decay_factor})
        .withColumn(
            "weighted",
            F.sum(shock / F.col("fade")).over(expanding_window(["ticker", "stretch"])),
        )
        .withColumn("own_variance", F.col("weighted") * F.col("fade"))
        .withColumn("stretch_ends", F.collect_list(segment_end).over(before()))
        .select("trade_date", "ticker", annualise(F.sqrt(variance)).alias("ewma_vol"))
    )


def value_at_risk(returns: DataFrame, level: int = 95) -> DataFrame:
    """Compute historical one-day value at risk and expected shortfall per ticker and year.

    The tail is the lowest ``100 - level`` percent of the year's returns, rounded up to whole days.
    ``var_<level>`` is its highest return and ``shortfall_<level>`` its mean; losses are negative.
    """
    if not 0 < level < 100:
        raise ValueError(f"level must lie strictly between 0 and 100, not {level}")
    rank_window = Window.partitionBy("ticker", "year").orderBy("daily_return")
    full_year_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tail_returns = (
        drop_null_returns(returns)
        .withColumn("year", year_start())
        .withColumns(
            {
                "place": F.row_number().over(rank_window),
                "days": F.count("*").over(full_year_window),
            }
        )
        .where((F.col("place") - 1) * 100 < F.col("days") * (100 - level))
    )
    threshold = F.max("daily_return")
    metrics = tail_returns.groupBy("year", "ticker", "days").agg(
        threshold.alias(f"var_{level}"),
        F.least(F.avg("daily_return"), threshold).alias(f"shortfall_{level}"),
    )
    return metrics.withColumn("year", format_year("year")).withColumnRenamed(
        "year", "yr"
    )


def value_at_risk_backtest(returns: DataFrame, level: int = 95) -> DataFrame:
    """Count the days in each year on which the return fell below the prior year's value at risk.

    ``excess_z`` is the z-score of the breach count relative to the expected count.
    """
    tail_probability = (100 - level) / 100
    prior_year_var = value_at_risk(returns, level).select(
        "ticker",
        (F.col("yr").cast("int") + 1).alias("year"),
        F.col(f"var_{level}").alias("prior_var"),
    )
    num_days = F.count("*")
    num_breaches = F.count_if(F.col("daily_return") < F.col("prior_var"))
    z_score = (num_breaches - num_days * tail_probability) / F.sqrt(
        num_days * tail_probability * (1 - tail_probability)
    )
    return (
        drop_null_returns(returns)
        .withColumn("year", F.year("trade_date"))
        .join(prior_year_var, ["ticker", "year"])
        .groupBy("year", "ticker", "prior_var")
        .agg(
            num_days.alias("days"),
            num_breaches.alias("breaches"),
            z_score.alias("excess_z"),
        )
    )


def sharpe_sortino_ratios(returns: DataFrame, risk_free_rate: float = 0.0) -> DataFrame:
    """Compute annualised Sharpe and Sortino ratios per ticker, given an annual ``risk_free_rate``.

    A ratio is null when its risk measure is zero.
    """
    excess_return = F.col("daily_return") - risk_free_rate / TRADING_DAYS_PER_YEAR
    shortfall = F.least(excess_return, F.lit(0.0))
    downside_deviation = F.sqrt(F.avg(shortfall * shortfall))
    return (
        drop_null_returns(returns)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("days"),
            annualise(
                F.try_divide(F.avg(excess_return), deviation(excess_return))
            ).alias("sharpe"),
            annualise(F.try_divide(F.avg(excess_return), downside_deviation)).alias(
                "sortino"
            ),
        )
    )
