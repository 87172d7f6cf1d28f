"""Splits that a price source failed to adjust for, and closes adjusted for those and for dividends.

Notices are reduced to one per ticker and date, and then sorted in among the ticker's closes, ahead
of the close of their own date. So each step is a window over one series, without a range join.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.numeric import is_positive, median_of_sorted
from tidemark.functions.windows import date_ordered_window
from tidemark.operators.series import TICKER_DATE_KEY, with_clean_closes
from tidemark.runtime import repartition_by_size

# The ratios that a jump is compared with when no split was announced, and their reciprocals.
COMMON_SPLIT_RATIOS = (2, 3, 4, 5, 10, 20)

# A ratio strictly between these cannot be told from an ordinary move.
_IGNORED_RATIO_RANGE = (0.8, 1.25)
# How far the jump, and the shift between the medians on its two sides, may be off a ratio.
_JUMP_RANGE = (0.9, 1.1)
_LEVEL_RANGE = (0.8, 1.2)
_LEVEL_WINDOW = 5


def get_latest_actions(actions: DataFrame) -> DataFrame:
    """Per ticker and ex-date, as ``trade_date``: the split and the dividend of the last notice."""
    figures = [
        F.max_by(name, "action_id").alias(name) for name in ("split_ratio", "dividend")
    ]
    named = actions.where(F.isnotnull("ticker"))
    return named.groupBy("ticker", F.col("ex_date").alias("trade_date")).agg(*figures)


def detect_unadjusted_splits(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """The closes at which the price jumps, and stays, by what looks like a ``split_ratio``.

    If splits were ``announced`` since the previous close, only their product is considered, and
    otherwise the ``USUAL_SPLITS``. ``jump`` is the previous close over this one; ``level_shift``
    is the median of the five closes before it over the median of it and the next four.
    """
    close = F.col("close_price")
    ratio = F.col("split_ratio")
    order = date_ordered_window()
    earlier = _median_close(order.rowsBetween(-_LEVEL_WINDOW, -1))
    later = _median_close(order.rowsBetween(0, _LEVEL_WINDOW - 1))
    figures = {
        "announced": F.col("announced_ratio") != 1,
        "jump": F.lag(close).over(order) / close,
        "level_shift": earlier / later,
    }
    usual = F.lit(
        [
            factor
            for split in COMMON_SPLIT_RATIOS
            for factor in (float(split), 1 / split)
        ]
    )
    candidates = F.when(F.col("announced"), F.array("announced_ratio")).otherwise(usual)
    return (
        _with_announced_ratio(prices.where(is_positive(close)), actions)
        .withColumns(figures)
        .withColumn("split_ratio", F.explode(candidates))
        .where((ratio <= _IGNORED_RATIO_RANGE[0]) | (ratio >= _IGNORED_RATIO_RANGE[1]))
        .where(F.try_divide("jump", ratio).between(*_JUMP_RANGE))
        .where(F.try_divide("level_shift", ratio).between(*_LEVEL_RANGE))
        .select(*TICKER_DATE_KEY, "split_ratio", *figures)
    )


def adjust_closes(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Every price row, its close multiplied by its ``split_factor`` and its ``dividend_factor``.

    The first repairs the later announced splits that the source missed. The second takes out each
    later dividend as a share of the last close before its ex-date, unless it would take all of that
    close or the ticker has not traded since. A ticker's last close therefore never changes.
    """
    missed = (
        detect_unadjusted_splits(prices, actions)
        .where("announced")
        .select(*TICKER_DATE_KEY, "split_ratio")
    )
    dividends = (
        get_latest_actions(actions).where(is_positive("dividend")).drop("split_ratio")
    )
    usable = F.when(is_positive("close_price"), F.col("close_price"))
    base = F.last(usable * F.col("split_factor"), ignorenulls=True).over(
        _preceding_events_window()
    )
    applies = (F.col("dividend") < base) & (
        F.count(usable).over(_following_events_window()) > 0
    )
    return (
        _combine_closes_and_actions(with_clean_closes(prices), missed, dividends)
        .withColumn("split_factor", _product_of_following(1 / F.col("split_ratio")))
        .withColumn("kept_share", F.when(applies, 1 - F.col("dividend") / base))
        .withColumn("dividend_factor", _product_of_following(F.col("kept_share")))
        .where("is_close")
        .withColumn(
            "close_price", F.expr("close_price * split_factor * dividend_factor")
        )
        .select(
            "trade_date", "ticker", "close_price", "split_factor", "dividend_factor"
        )
    )


def _combine_closes_and_actions(prices: DataFrame, *notices: DataFrame) -> DataFrame:
    events = prices.withColumn("is_close", F.lit(True))
    for rows in notices:
        events = events.unionByName(rows.withColumn("is_close", F.lit(False)), True)
    return repartition_by_size(events, "ticker", like=prices)


def _preceding_events_window() -> WindowSpec:
    oldest_first = Window.partitionBy("ticker").orderBy("trade_date", "is_close")
    return oldest_first.rowsBetween(Window.unboundedPreceding, -1)


def _following_events_window() -> WindowSpec:
    """Walked backwards, as a frame that grows is kept up row by row and one that shrinks is not."""
    newest_first = Window.partitionBy("ticker").orderBy(
        F.desc("trade_date"), F.desc("is_close")
    )
    return newest_first.rowsBetween(Window.unboundedPreceding, -1)


def _product_of_following(factor: Column) -> Column:
    return F.coalesce(F.product(factor).over(_following_events_window()), F.lit(1.0))


def _with_announced_ratio(closes: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the product of the splits after the previous close, up to and including the own date."""
    splits = (
        get_latest_actions(actions).where(is_positive("split_ratio")).drop("dividend")
    )
    since_previous = Window.partitionBy("ticker", "closes_before").orderBy(
        "trade_date", "is_close"
    )
    announced = F.coalesce(F.product("split_ratio").over(since_previous), F.lit(1.0))
    return (
        _combine_closes_and_actions(closes, splits)
        .withColumn(
            "closes_before", F.count("close_price").over(_preceding_events_window())
        )
        .withColumn("announced_ratio", announced)
        .where("is_close")
    )


def _median_close(frame: WindowSpec) -> Column:
    return median_of_sorted(F.sort_array(F.collect_list("close_price").over(frame)))
