"""Spark runtime utilities: session setup, shared storage, caching and parallelism."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import partial
from operator import methodcaller
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from tidemark.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

# A task buffers its rows once per sort or aggregation, using many times their shuffle size.
ROWS_PER_TASK = 400_000

Item = TypeVar("Item")
Result = TypeVar("Result")


def start_session(
    app_name: str = "tidemark", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster config."""
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every column makes building a plan several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder, which is
    removed when the application ends.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_folder = Folder(spark, f"file:{tempfile.mkdtemp(prefix='tidemark-')}")
    temp_folder.remove_at_exit()
    spark.sparkContext.setCheckpointDir(temp_folder.path)
    return spark.sparkContext.getCheckpointDir()


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder for one run's files."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


@contextmanager
def cached(
    *tables: DataFrame, fill: Callable[[DataFrame], object] = methodcaller("count")
) -> Iterator[list[DataFrame]]:
    """Cache DataFrames within a ``with`` block, preserving their partitioning and sort order.

    The caches are populated concurrently by the ``fill`` action, which must read every row.
    Unlike ``materialize``, this keeps the lineage, so Spark can recompute lost partitions.
    """
    cached_dfs = [df.persist() for df in tables]
    try:
        map_concurrently(cached_dfs[0].sparkSession, fill, cached_dfs)
        yield cached_dfs
    finally:
        for df in cached_dfs:
            df.unpersist()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override SQL settings for actions in a ``with`` block, restoring the originals on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def releasing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Clean up shuffle files as soon as each action in a ``with`` block completes.

    Otherwise they use disk space until the plan is garbage collected.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {setting: "true"})


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks per stage needed to fully utilize the cluster."""
    cores = spark.sparkContext.defaultParallelism
    setting = "spark.sql.shuffle.partitions"
    if is_single_machine(spark) and spark.conf.get(setting, None) is None:
        # Spark's default of 200 is meant for a cluster.
        return 2 * cores
    return max(int(spark.conf.get(setting)), cores)


def sized_shuffles(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Bound the shuffle partition size within a ``with`` block, given the row count ``rows``."""
    if rows <= ROWS_PER_TASK:
        return nullcontext()
    num_partitions = max(get_task_count(spark), math.ceil(rows / ROWS_PER_TASK))
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return session_settings(spark, settings)


def repartition_by_size(
    rows: DataFrame, *keys: Column | str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys`` to bound the rows per task before applying window functions.

    Daily rows take only a few shuffle bytes each, so AQE would assign millions to a single task.
    Triggers a count of ``rows`` or, if given, of ``like``, a cheaper DataFrame of similar size.
    """
    num_partitions = math.ceil((rows if like is None else like).count() / ROWS_PER_TASK)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(max(num_partitions, cores), *keys)
        if num_partitions > 1
        else rows
    )


def spread(rows: DataFrame, *keys: Column | str, tasks: int | None = None) -> DataFrame:
    """Repartition by ``keys`` before a step that is expensive relative to its input size.

    AQE coalesces shuffle partitions by byte size, which would leave only a few tasks for a fan-out
    join or a model fit. An explicit partition count prevents coalescing.
    """
    return rows.repartition(tasks or get_task_count(rows.sparkSession), *keys)


def spread_in_order(
    rows: DataFrame, *keys: Column | str, tasks: int | None = None
) -> DataFrame:
    """Like ``spread``, but range-partition by ``keys`` for output written in key order."""
    return rows.repartitionByRange(tasks or get_task_count(rows.sparkSession), *keys)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item using ``run_concurrently``."""
    return run_concurrently(spark, *[partial(action, item) for item in items])


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")
