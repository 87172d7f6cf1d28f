"""Resolve each portfolio's tickers and date range, and join ticker series to portfolios.

A portfolio's members are its distinct non-null tickers. Its period runs from ``start_date``
(inclusive) to ``end_date`` (exclusive), where null means unbounded.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import in_date_range
from tidemark.operators.skew import with_group_aggregates
from tidemark.runtime import spread, get_task_count

# Target number of portfolios joined to each replica of a ticker's series.
HOLDERS_PER_SHARD = 64

MEMBERS_PER_PART = 256

# Target number of packed series copies per task.
MEMBER_SERIES_PER_TASK = 3_000


def member_list() -> Column:
    """Return a portfolio's members in code point order, as an empty array if there are none."""
    return F.sort_array(
        F.array_except(F.coalesce("tickers", F.array()), F.array(F.lit(None)))
    )


def members(portfolios: DataFrame) -> DataFrame:
    """Return one row per portfolio and member ``ticker``, with the period and ``member_count``."""
    with_counts = portfolios.withColumn("member_count", F.size(member_list()))
    ticker = F.explode(member_list()).alias("ticker")
    return with_counts.select(
        "portfolio_id", "start_date", "end_date", "member_count", ticker
    )


def series_task_count(holdings: DataFrame) -> int:
    """Return the task count for a stage that copies a series to each row of ``holdings``."""
    return max(
        get_task_count(holdings.sparkSession),
        math.ceil(holdings.count() / MEMBER_SERIES_PER_TASK),
    )


def most_held_tickers(
    prices: DataFrame, portfolios: DataFrame, count: int
) -> list[str]:
    """Return a sorted list of the ``count`` tickers in ``prices`` held by the most portfolios.

    Ties are broken by code point order.
    """
    holder_counts = members(portfolios).groupBy("ticker").count()
    matched = holder_counts.join(
        prices.select("ticker").distinct(), "ticker", "left_semi"
    )
    return sorted(
        row.ticker for row in matched.orderBy(F.desc("count"), "ticker").take(count)
    )


def in_period(day: Column | str = "trade_date") -> Column:
    """Return whether ``day`` is within the row's portfolio period."""
    return in_date_range(day, F.col("start_date"), F.col("end_date"))


def join_members(
    series: DataFrame, holdings: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Join ``series`` to ``holdings`` on ticker, salting the join key to handle skew.

    A popular ticker appears in a large share of all portfolios, and a plain join would produce all
    those rows in one task. Its holdings are therefore hashed into shards, and its series is
    replicated to each shard.
    """
    shard_count = F.ceil(F.count("*") / HOLDERS_PER_SHARD).alias("shards")
    shard_id = F.pmod(F.xxhash64("portfolio_id"), F.col("shards"))
    all_shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))

    def partition_by_shard(df: DataFrame, shard: Column) -> DataFrame:
        sharded = df.withColumn("shard", shard).drop("shards")
        return spread(sharded, "ticker", "shard", tasks=tasks)

    salted = partition_by_shard(
        with_group_aggregates(holdings, ["ticker"], [shard_count], ["portfolio_id"]),
        shard_id,
    )
    replicated = partition_by_shard(
        series.join(holdings.groupBy("ticker").agg(shard_count), "ticker"),
        all_shard_ids,
    )
    return salted.join(replicated.hint("merge"), ["ticker", "shard"]).drop("shard")


def slice_by_portfolio(series: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Return the rows of a daily table that match each portfolio's members and period."""
    member_rows = join_members(series, members(portfolios)).where(in_period())
    return member_rows.select("portfolio_id", *series.columns)


def slice_packed(
    packed: DataFrame, portfolios: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Like ``slice_by_portfolio`` for packed series: trim ``days`` and ``values`` to the period."""
    holdings = members(portfolios)
    trimmed = trim_to_period(
        join_members(packed, holdings, series_task_count(holdings)), values
    )
    return trimmed.select("portfolio_id", "member_count", *packed.columns)


def trim_to_period(member_series: DataFrame, values: Sequence[str]) -> DataFrame:
    """Trim each row's packed ``days`` and ``values`` to its period, dropping rows left empty."""
    length = _count_days_before("end_date", if_open=F.size("days")) - F.col("skipped")
    sliced_cols = {
        name: F.slice(name, F.col("skipped") + 1, "length")
        for name in ("days", *values)
    }
    return (
        member_series.withColumn(
            "skipped", _count_days_before("start_date", if_open=F.lit(0))
        )
        .withColumn("length", F.greatest(length, F.lit(0)))
        .where(F.col("length") > 0)
        .withColumns(sliced_cols)
        .drop("skipped", "length")
    )


def value_on(day: Column, values: str) -> Column:
    """Look up ``day`` in a packed series and return its ``values`` element, or null if absent."""
    index = _count_days_before(day, if_open=F.lit(0))
    return F.when(F.get("days", index) == F.unix_date(day), F.get(values, index))


def partition_by_portfolio(series: DataFrame, tasks: int | None = None) -> DataFrame:
    """Repartition packed series by portfolio, hashing large portfolios into several ``part``s.

    The unpacked rows can then be aggregated by portfolio, part and date without another shuffle.
    """
    part_id = F.pmod(F.hash("ticker"), F.ceil(F.col("member_count") / MEMBERS_PER_PART))
    partition_cols = ["portfolio_id", "part"]
    partitioned = spread(
        series.withColumn("part", part_id), *partition_cols, tasks=tasks
    )
    return partitioned.sortWithinPartitions(*partition_cols)


def join_portfolio_parts(
    partitioned: DataFrame, portfolio_stats: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Join the output of ``partition_by_portfolio`` to one ``portfolio_stats`` row per portfolio.

    That row is replicated to every part up to its ``last_part``, which avoids reshuffling
    ``partitioned``.
    """
    join_keys = ["portfolio_id", "part"]
    all_part_ids = F.explode(F.sequence(F.lit(0), "last_part"))
    replicated = spread(
        portfolio_stats.withColumn("part", all_part_ids).drop("last_part"),
        *join_keys,
        tasks=tasks,
    )
    return partitioned.join(replicated.hint("merge"), join_keys)


def with_holder_counts(days: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Add a ``portfolios`` column counting the portfolios that hold each row's ticker on its date.

    Each holding emits +1 at the start of its period and -1 at the end. The deltas are summed per
    ticker and date before taking a running total, so popular tickers do not cause skew.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    boundary_events = F.stack(
        F.lit(2), start, F.lit(1), end, F.when(end.isNotNull(), -1)
    )
    deltas = (
        members(portfolios)
        .where(start.isNull() | end.isNull() | (start < end))
        .select("ticker", boundary_events.alias("trade_date", "change"))
        .groupBy("ticker", "trade_date")
        .agg(F.sum("change").alias("change"))
    )
    # The default range frame includes same-date deltas, and unbounded (null) starts sort first.
    holder_count = F.sum("change").over(
        Window.partitionBy("ticker").orderBy("trade_date")
    )
    return (
        days.withColumn("is_day", F.lit(True))
        .unionByName(deltas, allowMissingColumns=True)
        .withColumn("portfolios", F.coalesce(holder_count, F.lit(0)))
        .where("is_day")
        .drop("is_day", "change")
    )


def _count_days_before(bound: Column | str, if_open: Column) -> Column:
    """Count the packed days before ``bound`` by binary search; there are under 2 ** 22 dates."""
    day = F.unix_date(bound)

    def search_step(count: Column, stride: Column) -> Column:
        return F.when(
            F.get("days", count + stride - 1) < day, count + stride
        ).otherwise(count)

    strides = F.expr("transform(sequence(21, 0), power -> shiftleft(1, power))")
    return F.when(day.isNull(), if_open).otherwise(
        F.aggregate(strides, F.lit(0), search_step)
    )
