"""Helpers for building small input tables from inline test data."""

import datetime as dt
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.layouts import PRICES, RETURNS, Layout
from tidemark.sources.tables import LINE_SCHEMA, PORTFOLIO_SCHEMA, QUOTE_SCHEMA, SCHEMAS

DEFAULT_START_DATE = dt.date(2022, 12, 28)

_LINE_COLUMNS = {
    "line_id": "int64",
    "file_id": "int64",
    "line_no": "int32",
    "line_text": "string",
}
_CELL_TYPE = pa.struct(
    {"field_name": pa.string(), "ticker": pa.string(), "amount": pa.float64()}
)
_ARROW_SCHEMAS = {
    "stock_prices": {
        "trade_date": "date32",
        "ticker": "string",
        "close_price": "double",
    },
    "quote_feed": {"quote_id": "int64", "ticker": "string", "trade_date": "date32"}
    | dict.fromkeys(["adj_open", "adj_high", "adj_low", "adj_close"], "double")
    | {"volume": "int64", "fetched_at": "timestamp[us]"},
    "wide_downloads": {
        "download_id": "int64",
        "trade_date": "date32",
        "requested": pa.list_(pa.string()),
        "cells": pa.list_(_CELL_TYPE),
    },
    "portfolios": {
        "portfolio_id": "int64",
        "title": "string",
        "tickers": pa.list_(pa.string()),
        "start_date": "date32",
        "end_date": "date32",
    },
    "vendor_prices": {
        "trade_date": "date32",
        "ticker": "string",
        "close_price": "double",
    },
    "holdings": {"holding_id": "int64", "portfolio_id": "int64", "ticker": "string"}
    | {"shares": "double", "weight": "double", "valid_from": "date32"},
    "corporate_actions": {"action_id": "int64", "ticker": "string", "ex_date": "date32"}
    | {"split_ratio": "double", "dividend": "double"},
    "price_csv": _LINE_COLUMNS,
    "return_csv": _LINE_COLUMNS,
    "summary_csv": _LINE_COLUMNS,
}


def day(offset: int, start_date: dt.date = DEFAULT_START_DATE) -> dt.date:
    """Return the date ``offset`` business days after ``start_date``."""
    return np.busday_offset(start_date, offset).item()


def make_series_rows(
    series: dict[str, Sequence], start_date: dt.date = DEFAULT_START_DATE
) -> list[tuple]:
    """Build one row per ticker and business day. A value of ``...`` omits that day's row."""
    return [
        (day(offset, start_date), ticker, None if value is None else float(value))
        for ticker, values in series.items()
        for offset, value in enumerate(values)
        if value is not ...
    ]


def make_quote(
    quote_id: int,
    ticker: str | None,
    trade_date: dt.date,
    close: float | None,
    hours: float = 22,
    high: float | None = None,
    low: float | None = None,
) -> tuple:
    """Build a quote row fetched ``hours`` after midnight on its trade date."""
    fetched_at = dt.datetime.combine(trade_date, dt.time()) + dt.timedelta(hours=hours)
    ohlc = [
        None if price is None else float(price) for price in (close, high, low, close)
    ]
    return (quote_id, ticker, trade_date, *ohlc, 100, fetched_at)


def make_line_rows(layout: Layout, *files: Sequence[str]) -> list[tuple]:
    """Build one row per CSV line, prepending a valid header to each file."""
    rows = []
    for file_id, lines in enumerate(files, start=1):
        for line_no, text in enumerate([",".join(layout.headers), *lines], start=1):
            rows.append((len(rows) + 1, file_id, line_no, text))
    return rows


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(_ARROW_SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_table(
    folder: Path, table_name: str, rows: Iterable[tuple], part: str = "part"
) -> None:
    """Write ``rows`` as a Parquet part file of the given table under ``folder``."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / f"{part}.parquet")


def make_prices_df(spark: SparkSession, **series: Sequence) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table("stock_prices", make_series_rows(series)), PRICES.schema
    )


def make_returns_df(spark: SparkSession, **series: Sequence) -> DataFrame:
    return make_prices_df(spark, **series).toDF(*RETURNS.columns)


def make_quotes_df(spark: SparkSession, quotes: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table("quote_feed", quotes), QUOTE_SCHEMA)


def line_table(spark: SparkSession, layout: Layout, *files: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table("price_csv", make_line_rows(layout, *files)), LINE_SCHEMA
    )


def make_portfolios_df(spark: SparkSession, *portfolios: tuple) -> DataFrame:
    """Build portfolios from (tickers, start date, end date) tuples, assigning ids from 1."""
    rows = [
        (portfolio_id, None, *portfolio)
        for portfolio_id, portfolio in enumerate(portfolios, start=1)
    ]
    return spark.createDataFrame(make_arrow_table("portfolios", rows), PORTFOLIO_SCHEMA)


def make_df_with_ids(spark: SparkSession, table_name: str, *rows: tuple) -> DataFrame:
    """Build a holdings or corporate actions DataFrame, prepending sequential ids from 1."""
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows, start=1)]
    return spark.createDataFrame(
        make_arrow_table(table_name, rows_with_ids), SCHEMAS[table_name]
    )


def values(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` (default: ticker and trade date)."""
    sort_keys = order_by or ("ticker", "trade_date")
    return [
        row[column]
        for row in sorted(df.collect(), key=lambda row: [row[k] for k in sort_keys])
    ]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_return_matrix(returns_df: DataFrame) -> pd.DataFrame:
    """Pivot returns into a date-by-ticker pandas DataFrame for brute-force result checks."""
    returns_pdf = returns_df.dropna().toArrow().to_pandas()
    return returns_pdf.pivot(
        index="trade_date", columns="ticker", values="daily_return"
    )


def generate_random_walks(num_tickers: int, num_days: int) -> dict[str, list]:
    """Generate synthetic close prices per ticker, for use with ``make_prices_df``."""
    log_returns = np.random.default_rng(num_days).normal(
        0, 0.02, (num_tickers, num_days)
    )
    closes = (50 * np.exp(log_returns.cumsum(axis=1))).round(4)
    return {f"T{i}": list(row) for i, row in enumerate(closes)}
