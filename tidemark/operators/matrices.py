"""Build a date-by-member matrix of daily values for each portfolio.

A portfolio's calendar is the set of dates in its period on which any member has a row. Tickers are
aligned to the market calendar once and joined to their portfolios as quarterly array chunks. Each
value is therefore computed once per ticker rather than once per holding, and shuffles move one row
per member and quarter rather than one per cell. A portfolio's chunks that cover the same dates form
a *page*, which a single task transposes into rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.calendar import align_to_calendar, trading_calendar
from tidemark.operators.membership import (
    in_period,
    join_members,
    members,
    series_task_count,
)
from tidemark.runtime import repartition_by_size, spread, spread_in_order

# Target page size. Portfolios with many members get fewer dates per page, down to a minimum of one.
CELLS_PER_PAGE = 100_000


def member_matrix(
    prices: DataFrame,
    portfolios: DataFrame,
    level_exprs: dict[str, Column] | None = None,
    return_exprs: dict[str, Column] | None = None,
    sort_output: bool = False,
) -> DataFrame:
    """Return one row per portfolio and calendar date, with ``tickers`` and an array per value.

    The arrays have one element per member, in code point order. ``level_exprs`` and
    ``return_exprs`` are evaluated on the output of ``align_to_calendar``; a return is null unless
    its base close is within the portfolio's period. ``sort_output`` sorts by portfolio and date.
    """
    level_exprs, return_exprs = level_exprs or {}, return_exprs or {}
    value_cols = [*level_exprs, *return_exprs]
    holdings = members(portfolios)
    tasks = series_task_count(holdings)
    tickers = holdings.select("ticker").distinct()
    aligned = align_to_calendar(
        repartition_by_size(prices, "ticker"), tickers, trading_calendar(prices)
    )
    member_chunks = (
        join_members(
            _pack_by_quarter(aligned, level_exprs | return_exprs), holdings, tasks
        )
        .where(F.isnull("start_date") | (F.array_max("dates") >= F.col("start_date")))
        .where(F.isnull("end_date") | (F.array_min("dates") < F.col("end_date")))
        .withColumns({name: _mask_pre_period_returns(name) for name in return_exprs})
    )
    partition_fn = spread_in_order if sort_output else spread
    pages = partition_fn(
        _split_into_pages(member_chunks, value_cols),
        "portfolio_id",
        "page",
        tasks=tasks,
    )
    return _transpose(pages, value_cols)


def _pack_by_quarter(aligned: DataFrame, value_exprs: dict[str, Column]) -> DataFrame:
    """Collect ``dates``, ``stored``, ``previous_dates`` and value arrays per ticker and quarter."""
    columns = value_exprs | {
        "stored": F.col("was_stored"),
        "previous_dates": F.col("previous_date"),
    }
    day_struct = F.struct(
        "trade_date", *[expr.alias(name) for name, expr in columns.items()]
    )
    by_quarter = aligned.groupBy("ticker", F.trunc("trade_date", "quarter"))
    return by_quarter.agg(
        F.sort_array(F.collect_list(day_struct)).alias("days")
    ).select(
        "ticker",
        F.col("days.trade_date").alias("dates"),
        *[f"days.{name}" for name in columns],
    )


def _mask_pre_period_returns(returns_col: str) -> Column:
    masked = F.zip_with(
        "previous_dates", returns_col, lambda day, value: F.when(in_period(day), value)
    )
    starts_before_period = F.array_min("previous_dates") < F.col("start_date")
    return F.when(starts_before_period, masked).otherwise(F.col(returns_col))


def _split_into_pages(chunks: DataFrame, value_cols: list[str]) -> DataFrame:
    """Split chunks to fit their portfolio's page size, with each one's first date as ``page``."""
    page_length = F.ceil(CELLS_PER_PAGE / F.col("member_count")).cast("int")
    fits_in_page = page_length >= F.size("dates")
    sliced_cols = {
        name: F.when(fits_in_page, F.col(name)).otherwise(
            F.slice(name, "start", page_length)
        )
        for name in ("dates", "stored", *value_cols)
    }
    page_starts = F.explode(F.sequence(F.lit(1), F.size("dates"), page_length))
    sliced = chunks.withColumn("start", page_starts).withColumns(sliced_cols)
    return sliced.withColumn("page", F.get("dates", 0))


def _transpose(chunks: DataFrame, value_cols: list[str]) -> DataFrame:
    """Transpose each page from one row per member to one row per date."""
    member_struct = F.struct("ticker", "stored", *value_cols)
    pages = chunks.groupBy("portfolio_id", "page", "start_date", "end_date").agg(
        F.any_value("dates").alias("dates"),
        F.sort_array(F.collect_list(member_struct)).alias("members"),
    )

    def is_on_calendar(index: Column) -> Column:
        has_row = F.exists("members", lambda member: member["stored"][index])
        return in_period(F.col("dates")[index]) & has_row

    def get_member_values(name: str, index: Column) -> Column:
        return F.transform("members", lambda member: member[name][index]).alias(name)

    def build_row(index: Column) -> Column:
        value_arrays = [get_member_values(name, index) for name in value_cols]
        return F.struct(F.col("dates")[index].alias("trade_date"), *value_arrays)

    date_indices = F.filter(F.sequence(F.lit(0), F.size("dates") - 1), is_on_calendar)
    return (
        pages.sortWithinPartitions("portfolio_id", "page")
        .withColumn("tickers", F.col("members.ticker"))
        .select(
            "portfolio_id", "tickers", F.inline(F.transform(date_indices, build_row))
        )
        .select("portfolio_id", "trade_date", "tickers", *value_cols)
    )
