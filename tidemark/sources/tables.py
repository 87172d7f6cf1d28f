"""Readers for the Parquet input tables in a data folder, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.dated_tables import read_partitioning
from tidemark.sources.files import Folder
from tidemark.sources.layouts import PRICES, Layout
from tidemark.sources.warehouse import (
    UnfinishedTableError,
    Warehouse,
    has_finished_table,
)

PRICE_SCHEMA = "trade_date date, ticker string, close_price double"
QUOTE_SCHEMA = (
    "quote_id bigint, ticker string, trade_date date, adj_open double, adj_high double, "
    "adj_low double, adj_close double, volume bigint, fetched_at timestamp_ntz"
)
DOWNLOAD_SCHEMA = (
    "download_id bigint, trade_date date, requested array<string>, "
    "cells array<struct<field_name: string, ticker: string, amount: double>>"
)
PORTFOLIO_SCHEMA = "portfolio_id bigint, title string, tickers array<string>, start_date date, end_date date"
HOLDING_SCHEMA = (
    "holding_id bigint, portfolio_id bigint, ticker string, shares double, weight double, "
    "valid_from date"
)
ACTION_SCHEMA = (
    "action_id bigint, ticker string, ex_date date, split_ratio double, dividend double"
)
LINE_SCHEMA = "line_id bigint, file_id bigint, line_no int, line_text string"

SCHEMAS = {
    "stock_prices": PRICE_SCHEMA,
    "quote_feed": QUOTE_SCHEMA,
    "wide_downloads": DOWNLOAD_SCHEMA,
    "portfolios": PORTFOLIO_SCHEMA,
    "holdings": HOLDING_SCHEMA,
    "vendor_prices": PRICE_SCHEMA,
    "corporate_actions": ACTION_SCHEMA,
    "price_csv": LINE_SCHEMA,
    "return_csv": LINE_SCHEMA,
    "summary_csv": LINE_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a folder of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def resolve_tables_folder(
    spark: SparkSession, folder: str, table_name: str = PRICES.table
) -> str:
    """Return a table's parent folder in a job's output; a refresh nests it under ``tables``."""
    output_folder = Folder(spark, folder)
    is_nested = not output_folder.has(table_name) and output_folder.has(
        f"tables/{table_name}"
    )
    return output_folder.child("tables") if is_nested else output_folder.path


def find_table(spark: SparkSession, data_dir: str, table_name: str) -> str | None:
    """Return a table's input path, falling back to its job output path, or None if not found."""
    if Folder(spark, data_dir).has(f"{table_name}.parquet"):
        return table_path(data_dir, table_name)
    folder = Folder(spark, resolve_tables_folder(spark, data_dir, table_name))
    if folder.has(table_name) and not has_finished_table(
        spark, folder.path, table_name
    ):
        raise UnfinishedTableError(
            f"{folder.child(table_name)} was not written to its end"
        )
    return folder.child(table_name) if folder.has(table_name) else None


def read_stored_table(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a table located by ``find_table``, using the catalog if the table is bucketed."""
    folder, _, table_name = path.rpartition("/")
    if table_name != layout.table or not read_partitioning(Folder(spark, path)):
        return spark.read.schema(layout.schema).parquet(path).select(*layout.columns)
    warehouse = Warehouse(spark, folder)
    warehouse.declare_stored([layout])
    return warehouse.read(table_name)


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored closes, one row per ticker and date. Missing prices may be null or NaN.

    ``data_dir`` may also be the output folder of any job that loads, adjusts or merges prices.
    """
    path = find_table(spark, data_dir, PRICES.table) or table_path(
        data_dir, PRICES.table
    )
    return read_stored_table(spark, path, PRICES)


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw daily bars: any number of quotes per ticker and date, including duplicates."""
    return read_table(spark, data_dir, "quote_feed")


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read wide downloads: one row per download and date, one cell per field and ticker."""
    return read_table(spark, data_dir, "wide_downloads")


def read_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read portfolios, each with a list of tickers and a date range."""
    return read_table(spark, data_dir, "portfolios")


def read_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read portfolio holdings: one row per lot, in shares or as a weight, including duplicates."""
    return read_table(spark, data_dir, "holdings")


def read_vendor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a second vendor's closes, which miss some splits and are not dividend-adjusted."""
    return read_table(spark, data_dir, "vendor_prices")


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read split and dividend notices; the latest per ticker and ex-date supersedes the rest."""
    return read_table(spark, data_dir, "corporate_actions")
