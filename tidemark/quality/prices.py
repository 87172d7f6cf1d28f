"""Data quality checks for the stored price table and the returns derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.aggregates import compound_return, earliest_value, latest
from tidemark.functions.dates import month_start
from tidemark.functions.numeric import is_finite, relative_change
from tidemark.functions.windows import date_ordered_window, expanding_window
from tidemark.operators.calendar import trading_calendar, with_day_numbers
from tidemark.operators.returns import with_daily_return
from tidemark.operators.series import priced_days, drop_null_returns
from tidemark.operators.volatility import with_trailing_moments


def series_coverage(prices: DataFrame) -> DataFrame:
    """Return the row count, number of priced days and date range for each ticker."""
    return prices.groupBy("ticker").agg(
        F.count("*").alias("trading_days"),
        F.count_if(is_finite("close_price")).alias("priced_days"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def find_calendar_gaps(prices: DataFrame) -> DataFrame:
    """Find gaps between each ticker's consecutive prices, based on the shared trading calendar.

    ``missing_days`` is the gap length; ``absent_days`` counts the days in it with no row at all.
    """
    day_no, row_no = F.col("day_no"), F.col("row_no")
    numbered = with_day_numbers(prices).withColumn(
        "row_no", F.row_number().over(date_ordered_window())
    )
    day_delta = day_no - F.lag(day_no).over(date_ordered_window())
    row_delta = row_no - F.lag(row_no).over(date_ordered_window())
    gaps = (
        priced_days(numbered)
        .withColumns(
            {"missing_days": day_delta - 1, "absent_days": day_delta - row_delta}
        )
        .where(F.col("missing_days") > 0)
        .withColumns({"start_no": day_no - F.col("missing_days"), "end_no": day_no - 1})
    )
    calendar = trading_calendar(prices)
    return (
        gaps.join(F.broadcast(calendar.toDF("start_no", "gap_start")), "start_no")
        .join(F.broadcast(calendar.toDF("end_no", "gap_end")), "end_no")
        .select(
            "ticker",
            "gap_start",
            "gap_end",
            F.col("missing_days").cast("bigint"),
            F.col("absent_days").cast("bigint"),
        )
    )


def find_stale_runs(prices: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least ``min_days`` identical closes. Gaps neither extend nor break a run."""
    close = F.col("close_price")
    closes = priced_days(prices).withColumns(
        {
            "row_no": F.row_number().over(date_ordered_window()),
            "previous_close": F.lag(close).over(date_ordered_window()),
            "next_close": F.lead(close).over(date_ordered_window()),
        }
    )
    equals_previous = close.eqNullSafe(F.col("previous_close"))
    equals_next = close.eqNullSafe(F.col("next_close"))
    run_rows = closes.where(equals_previous | equals_next) if min_days > 1 else closes
    return (
        run_rows.withColumn(
            "run",
            F.max(F.when(~equals_previous, F.col("row_no"))).over(expanding_window()),
        )
        .groupBy("ticker", "run")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.count("*").alias("days"),
            F.max(close).alias("close_price"),
            F.bool_or(F.col("next_close").isNull()).alias("ongoing"),
        )
        .where(F.col("days") >= min_days)
        .drop("run")
    )


def find_return_outliers(
    returns: DataFrame, window_size: int = 30, z_threshold: float = 6.0
) -> DataFrame:
    """Find returns whose absolute z-score exceeds ``z_threshold``.

    The mean and standard deviation are computed over the preceding ``window_size`` returns.
    """
    lagged_stats = {
        name: F.lag(name).over(date_ordered_window())
        for name in ("days", "mean", "deviation")
    }
    returns_with_stats = with_trailing_moments(
        drop_null_returns(returns), window_size
    ).withColumns(lagged_stats)
    z_score = F.try_divide(F.col("daily_return") - F.col("mean"), "deviation")
    return (
        returns_with_stats.withColumn("z_score", z_score)
        .where((F.col("days") == window_size) & (F.abs("z_score") > z_threshold))
        .select("trade_date", "ticker", "daily_return", "z_score")
    )


def find_price_spikes(prices: DataFrame, factor: float = 5.0) -> DataFrame:
    """Find closes more than ``factor`` times higher, or lower, than both adjacent closes.

    These are typically prices quoted in the wrong unit for a day. Unlike ``find_return_outliers``,
    this flags the bad price itself rather than the surrounding returns, and needs no lookback
    window. Only positive closes are considered.
    """
    close = F.col("close_price")
    previous_close = F.col("close_before")
    next_close = F.col("close_after")
    adjacent_closes = {
        "close_before": F.lag(close).over(date_ordered_window()),
        "close_after": F.lead(close).over(date_ordered_window()),
    }
    is_high = (close > previous_close * factor) & (close > next_close * factor)
    is_low = (close * factor < previous_close) & (close * factor < next_close)
    return (
        priced_days(prices)
        .where(close > 0)
        .withColumns(adjacent_closes)
        .where(is_high | is_low)
    )


def reconcile_monthly_returns(
    prices: DataFrame, tolerance: float = 0.0002
) -> DataFrame:
    """Reconcile each ticker's monthly day counts and returns against its summary totals.

    ``extra_days`` is 0 for a clean series. ``agrees`` is true if the compounded monthly returns are
    within ``tolerance * (1 + abs(total_return))`` of the total return, which allows for the
    rounding of daily returns.
    """
    priced_date = F.when(F.col("close_price").isNotNull(), F.col("trade_date"))
    monthly_stats = (
        with_daily_return(prices)
        .groupBy("ticker", month_start())
        .agg(
            F.count("daily_return").alias("returns"),
            F.count("close_price").alias("closes"),
            compound_return("daily_return").alias("month_return"),
            earliest_value("close_price").alias("first_close"),
            latest("close_price").alias("last_close"),
            F.min(priced_date).alias("trade_date"),
        )
    )
    totals = monthly_stats.groupBy("ticker").agg(
        F.sum("returns").alias("monthly_days"),
        F.sum("closes").alias("summary_days"),
        (F.sum("returns") - (F.sum("closes") - 1)).alias("extra_days"),
        (F.product(1 + F.coalesce("month_return", F.lit(0.0))) - 1).alias(
            "compounded_return"
        ),
        relative_change(latest("last_close"), earliest_value("first_close")).alias(
            "total_return"
        ),
    )
    difference = F.abs(F.col("compounded_return") - F.col("total_return"))
    within_tolerance = F.coalesce(
        difference <= tolerance * (1 + F.abs("total_return")), F.lit(False)
    )
    return totals.where(F.col("monthly_days") > 0).withColumn(
        "agrees", within_tolerance
    )
