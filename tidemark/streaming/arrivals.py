"""Streaming sources backed by folders of Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import Folder
from tidemark.sources.tables import LINE_SCHEMA, table_path

# The columns that live tables read from each streaming source.
STREAM_SCHEMAS = {
    "quote_feed": (
        "quote_id bigint, ticker string, trade_date date, adj_close double, "
        "fetched_at timestamp_ntz"
    ),
    "price_csv": LINE_SCHEMA,
    "return_csv": LINE_SCHEMA,
}

_SPLIT_DONE_MARKER = "_SPLIT"


def watch_folder(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that land in ``path``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips a file that is a week older than the newest one that it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, work_dir: str, num_batches: int = 3
) -> DataFrame:
    """Stream a stored table in about ``num_batches`` micro-batches to backfill a live table.

    A table with enough files is streamed in place. Otherwise it is first split into files under
    ``work_dir``. The split happens only once, so a restarted stream sees the same files.
    """
    path = table_path(data_dir, table)
    reader = spark.read.schema(STREAM_SCHEMAS[table])
    df = reader.parquet(path)
    min_files = 2 * num_batches - 1
    if len(df.inputFiles()) < min_files:
        path = _split_into_files(
            df, Folder(spark, f"{work_dir}/landing/{table}"), min_files
        )
        df = reader.parquet(path)
    return watch_folder(
        spark, path, table, math.ceil(len(df.inputFiles()) / num_batches)
    )


def _split_into_files(df: DataFrame, landing_folder: Folder, num_files: int) -> str:
    if not landing_folder.has(_SPLIT_DONE_MARKER):
        writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files))
        writer.parquet(landing_folder.path, mode="overwrite")
        landing_folder.mark(_SPLIT_DONE_MARKER)
    return landing_folder.path
