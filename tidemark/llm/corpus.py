"""Readers for the text tables in a data directory, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with one row per document."""
    return _read_table(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (each 0, 1 or null) for a subset of documents."""
    return _read_table(spark, data_dir, "labels")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items, which must not appear in the training data."""
    return _read_table(spark, data_dir, "benchmark")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages."""
    return _read_table(spark, data_dir, "pages")


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
