"""One-month-ahead forecasts of each ticker's volatility and downside risk.

Both models pool all tickers and use mean absolute returns over four horizons, as in Corsi's
heterogeneous autoregression (2009). They are trained on the months before ``test_from`` and score
the remaining months. Features use only data from earlier months, so there is no look-ahead bias.
"""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.aggregates import deviation, latest
from tidemark.functions.dates import month_start, format_month
from tidemark.functions.numeric import annualise, as_column, clip
from tidemark.models.linear import LinearModel, fit_least_squares, fit_logistic
from tidemark.operators.returns import with_daily_return
from tidemark.runtime import materialize

MIN_RETURNS_PER_MONTH = 15

# Returns are clipped to this magnitude so that a single jump does not make a month look volatile.
_MAX_ABS_RETURN = 0.15
# Returns beyond this magnitude are treated as bad prices and excluded from the features.
_BAD_PRICE_THRESHOLD = 0.5
# Exponential decay factor applied to a return's weight for each day before the month's end.
_DAILY_DECAY = 0.9
# Added before taking logarithms, to avoid log(0) for constant series.
_VOLATILITY_FLOOR = 0.02
# Default for a ticker with no return history.
_TYPICAL_VOLATILITY = 0.3

# Heuristic priors that initialise the fits, which shrink towards them when history is short.
_FEATURES = ("log_vol_days", "log_vol_month", "log_vol_quarter", "log_vol_history")
_VOLATILITY_PRIOR = LinearModel(0.0, dict(zip(_FEATURES, (0.0, 0.5, 0.0, 0.5))))
_DOWNSIDE_PRIOR = LinearModel(0.5, dict(zip(_FEATURES, (0.0, 0.8, 0.0, 0.8))))


def forecast_volatility(prices: DataFrame, test_from: dt.date) -> DataFrame:
    """Return the predicted, actual and previous volatility for each ticker and held-out month."""
    examples = materialize(
        build_monthly_examples(prices)
        .dropna(subset=["previous_vol", "actual_vol"])
        .withColumn("target", _log_volatility("actual_vol"))
    )
    # Exclude months whose volatility stems from a bad price, as they do not predict normal months.
    is_plausible = F.col("actual_vol") <= annualise(F.lit(_MAX_ABS_RETURN))
    training = examples.where((F.col("month") < test_from) & is_plausible)
    model = fit_least_squares(training, "target", _VOLATILITY_PRIOR)
    predicted = F.greatest(F.exp(model.score()) - _VOLATILITY_FLOOR, F.lit(0.0))
    return examples.where(F.col("month") >= test_from).select(
        format_month("month").alias("year_month"),
        "ticker",
        "previous_vol",
        "actual_vol",
        predicted.alias("predicted_vol"),
    )


def forecast_downside_risk(
    prices: DataFrame, test_from: dt.date, floor: float = 0.9
) -> DataFrame:
    """Predict the probability of a close below ``floor`` times the previous month's last close.

    The observed outcome is returned as ``fell``.
    """
    examples = materialize(
        build_monthly_examples(prices)
        .where((F.col("base_price") > 0) & F.col("low").isNotNull())
        .withColumn("fell", F.try_divide("low", "base_price") < floor)
    )
    training = examples.where(F.col("month") < test_from)
    model = fit_logistic(training, "fell", _DOWNSIDE_PRIOR)
    return examples.where(F.col("month") >= test_from).select(
        format_month("month").alias("year_month"),
        "ticker",
        "base_price",
        "fell",
        model.probability().alias("probability"),
    )


def build_monthly_examples(prices: DataFrame) -> DataFrame:
    """Build outcomes and lagged features for each ticker and month whose prior month has rows."""
    daily_return = F.col("daily_return")
    clipped_return = F.when(
        F.abs(daily_return) <= _BAD_PRICE_THRESHOLD, clip(daily_return, _MAX_ABS_RETURN)
    )
    weight = F.when(
        clipped_return.isNotNull(), F.pow(_DAILY_DECAY, -F.dayofmonth("trade_date"))
    )
    has_min_returns = F.count(daily_return) >= MIN_RETURNS_PER_MONTH
    monthly_stats = (
        with_daily_return(prices)
        .groupBy("ticker", month_start().alias("month"))
        .agg(
            F.when(has_min_returns, annualise(deviation(daily_return))).alias(
                "actual_vol"
            ),
            F.min("close_price").alias("low"),
            latest("close_price").alias("last_close"),
            F.avg(F.abs(clipped_return)).alias("move_size"),
            F.try_divide(F.sum(weight * F.abs(clipped_return)), F.sum(weight)).alias(
                "late_move_size"
            ),
        )
    )
    month_window = Window.partitionBy("ticker").orderBy("month")
    quarter_window = month_window.rowsBetween(-3, -1)
    history_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    examples = monthly_stats.select(
        "ticker",
        "month",
        "actual_vol",
        "low",
        (F.lag("month").over(month_window) == F.add_months("month", -1)).alias(
            "follows"
        ),
        F.lag("actual_vol").over(month_window).alias("previous_vol"),
        F.lag("last_close").over(month_window).alias("base_price"),
        _log_volatility_from_abs_return(
            F.lag("late_move_size").over(month_window)
        ).alias("log_vol_days"),
        _log_volatility_from_abs_return(F.lag("move_size").over(month_window)).alias(
            "log_vol_month"
        ),
        _log_volatility_from_abs_return(F.avg("move_size").over(quarter_window)).alias(
            "log_vol_quarter"
        ),
        _log_volatility_from_abs_return(F.avg("move_size").over(history_window)).alias(
            "log_vol_history"
        ),
    )
    return examples.where("follows").drop("follows")


def _log_volatility_from_abs_return(mean_abs_return: Column) -> Column:
    """Convert a mean absolute return to log volatility, assuming normally distributed returns."""
    volatility = annualise(mean_abs_return * math.sqrt(math.pi / 2))
    return _log_volatility(F.coalesce(volatility, F.lit(_TYPICAL_VOLATILITY)))


def _log_volatility(volatility: Column | str) -> Column:
    return F.log(as_column(volatility) + _VOLATILITY_FLOOR)
