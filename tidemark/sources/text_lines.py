"""Read delivered CSV text as line tables, from either existing line tables or plain files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.ordering import rank_distinct_values
from tidemark.runtime import materialize
from tidemark.sources.files import Folder
from tidemark.sources.layouts import Layout
from tidemark.sources.tables import read_table

# ``line_no`` is a 32-bit integer, so reserving this many IDs per file prevents collisions.
_IDS_PER_FILE = 2**31


def read_delivery(spark: SparkSession, input_dir: str, layout: Layout) -> DataFrame:
    """Read delivered lines from a table's CSV file or folder, falling back to its line table."""
    folder = Folder(spark, input_dir)
    if folder.has(layout.file_name):
        return read_text_lines(spark, folder.child(layout.file_name))
    return read_table(spark, input_dir, layout.line_table)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a text file or folder, using file name order as delivery order.

    A large file is read in splits by many tasks. Generated IDs are consecutive within a split,
    so line numbers can be derived from the line counts of the file's earlier splits.
    """
    lines = materialize(
        spark.read.text(path).select(
            F.col("value").alias("line_text"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split")
    )
    splits = (
        lines.groupBy("file", "split")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn("shift", cumulative_line_count - F.col("last_serial"))
    )
    ranked_files = rank_distinct_values(splits.select("file").distinct(), "file")
    file_id = F.col("rows_below") + 1
    line_no = F.col("serial") + F.col("shift")
    return lines.join(splits.join(ranked_files, "file"), ["file", "split"]).select(
        (file_id * _IDS_PER_FILE + line_no).alias("line_id"),
        file_id.alias("file_id"),
        line_no.cast("int").alias("line_no"),
        "line_text",
    )
