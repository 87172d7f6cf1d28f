"""A sort-merge range join of keys to all their matching prefixes, in pure Spark SQL.

In byte order, the keys that start with a prefix form one interval, and any two such intervals are
either nested or disjoint. Keys and interval bounds are sorted together and swept with a stack: a
prefix is pushed at its lower bound and popped at its upper bound, so at each key the stack holds
exactly the matching prefixes. Neither side is broadcast, so both can scale with the cluster.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordering import with_range_partition_id
from tidemark.sources.parquet import stage

# Change in stack depth per event type. Events at the same position sort by descending step.
_PUSH, _READ, _POP = 1, 0, -1
# This byte never occurs in UTF-8, so appending it to a prefix bounds all matching keys from above.
_MAX_KEY_SUFFIX = b"\xff"


def with_matching_prefixes(
    df: DataFrame, key: Column, prefixes: DataFrame
) -> DataFrame:
    """Return each row of ``df`` as the struct ``row``, with a unique ``row_id`` and a ``stack``.

    ``prefixes`` must have one row per distinct, non-null string ``prefix`` and may have other
    columns. ``stack`` lists the rows of ``prefixes`` that match the string ``key``, shortest first.
    """
    events = _range_partition_events(df, key, prefixes)
    bounds = _interval_bounds_by_partition(events)
    sweep_window = (
        Window.partitionBy("slice")
        .orderBy("position", F.desc("step"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depth = F.sum("step").over(sweep_window).cast("int").alias("height")
    max_depth = bounds.select(depth).agg(F.max("height")).first()[0] or 1

    # Each stack level holds the entry most recently pushed at that depth.
    push_depth = F.when(F.col("step") == _PUSH, F.col("height"))
    levels = [
        F.last(F.when(push_depth == level, F.col("entry")), ignorenulls=True).over(
            sweep_window
        )
        for level in range(1, max_depth + 1)
    ]
    return (
        events.where(F.col("step") == _READ)
        .unionByName(bounds, allowMissingColumns=True)
        .select("*", depth)
        .withColumn("stack", F.slice(F.array(*levels), 1, F.col("height")))
        .where(F.col("step") == _READ)
        .select("row", "row_id", "stack")
    )


def _range_partition_events(
    df: DataFrame, key: Column, prefixes: DataFrame
) -> DataFrame:
    """Range-partition keys and interval bounds evenly, salting hot keys across partitions.

    The salt includes the input partition ID to separate identical rows while staying deterministic
    across task retries.
    """
    lower_bound = F.col("prefix").cast("binary")
    bounds = F.stack(
        F.lit(2),
        lower_bound,
        F.lit(_PUSH),
        F.concat(lower_bound, F.lit(_MAX_KEY_SUFFIX)),
        F.lit(_POP),
    )
    bound_events = prefixes.select(
        bounds.alias("position", "step"), F.struct("*").alias("entry")
    )
    key_events = df.select(
        key.cast("binary").alias("position"),
        F.lit(_READ).alias("step"),
        F.struct("*").alias("row"),
    )
    salt = F.xxhash64(F.col("row").cast("string"), F.spark_partition_id())
    events = key_events.unionByName(bound_events, allowMissingColumns=True)
    events = events.withColumns({"turn": -F.col("step"), "salt": salt})
    partitioned = with_range_partition_id(events, ["position", "turn", "salt"]).drop(
        "turn", "salt"
    )
    return stage(partitioned.withColumn("row_id", F.monotonically_increasing_id()))


def _interval_bounds_by_partition(events: DataFrame) -> DataFrame:
    """Return push and pop events, replicating each push to later partitions its interval spans."""
    bounds = events.where(F.col("step") != _READ).select(
        "slice", "position", "step", "entry"
    )
    partition_spans = bounds.groupBy("entry").agg(
        F.min("position").alias("position"),
        F.min("slice").alias("opens"),
        F.max("slice").alias("closes"),
    )
    replicated_pushes = partition_spans.where(F.col("opens") < F.col("closes")).select(
        F.explode(F.sequence(F.col("opens") + 1, "closes")).alias("slice"),
        "position",
        F.lit(_PUSH).alias("step"),
        "entry",
    )
    return bounds.unionByName(replicated_pushes)
