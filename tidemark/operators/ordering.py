"""Distributed ranks, medians and prefix scans for groups too large for one task.

A window over a whole table, or over a group holding a third of it, runs in a single task. These
operators range-partition the rows into slices of similar size instead. Each slice is processed
independently, and only one summary row per slice is combined afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.skew import join_salted
from tidemark.runtime import materialize


def with_range_partition_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition evenly by ``order_by`` and add the non-decreasing partition ID as ``slice``.

    Partition boundaries are sampled. They are stable within one execution, including task retries,
    but may differ in the next, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())


def rank_distinct_values(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the ``rows_equal`` to and ``rows_below`` each distinct non-null value in its group."""
    non_null = df.where(F.col(value_col).isNotNull())
    counts = non_null.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("rows_equal")
    )
    partitioned = materialize(with_range_partition_id(counts, [*group_cols, value_col]))

    slice_key = [*group_cols, "slice"]
    cumulative_slice_rows = F.sum("slice_rows").over(
        Window.partitionBy(*group_cols).orderBy("slice")
    )
    offsets = (
        partitioned.groupBy(*slice_key)
        .agg(F.sum("rows_equal").alias("slice_rows"))
        .select(
            *slice_key, (cumulative_slice_rows - F.col("slice_rows")).alias("offset")
        )
    )
    running_count = F.sum("rows_equal").over(
        Window.partitionBy(*slice_key).orderBy(value_col)
    )
    rows_below = F.col("offset") + running_count - F.col("rows_equal")
    return partitioned.join(offsets, slice_key).select(
        *group_cols, value_col, "rows_equal", rows_below.alias("rows_below")
    )


def with_rank(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``rows_below``, the number of rows in the same group with a smaller ``value_col``.

    Rows where ``value_col`` is null are dropped.
    """
    df = materialize(df)
    ranks = rank_distinct_values(df, value_col, group_cols).drop("rows_equal")
    return join_salted(
        df, ranks, [*group_cols, value_col], salt_by=df.columns, how="inner"
    )


def exact_median(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's ``median``, averaging the two middle values when the count is even."""
    ranks = rank_distinct_values(df, value_col, group_cols)
    totals = ranks.groupBy(*group_cols).agg(F.sum("rows_equal").alias("total"))
    midpoint = F.col("total") / 2
    rows_below = F.col("rows_below")
    return (
        ranks.join(totals, list(group_cols))
        .where(midpoint.between(rows_below, rows_below + F.col("rows_equal")))
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias("median"))
    )
