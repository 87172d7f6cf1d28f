"""Queries that parse delivered CSV files and load them into tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.series import stack
from tidemark.plans import load
from tidemark.plans.price_store import open_store
from tidemark.queries import sql_parts as sql
from tidemark.runtime import new_run_folder, map_concurrently
from tidemark.sources.csv_files import read_table_csv, write_table_csv
from tidemark.sources.deliveries import load_rows, parse_lines
from tidemark.sources.layouts import LAYOUTS, PRICES, RETURNS, SUMMARY
from tidemark.sources.tables import read_prices
from tidemark.sources.text_lines import read_delivery
from tidemark.sources.warehouse import Warehouse

_SERIES_LAYOUTS = {"prices": PRICES, "returns": RETURNS}


def delivered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the delivered price and return files into typed rows."""
    run_dir = new_run_folder(spark, "scan")

    def scan_series(kind: str) -> DataFrame:
        layout = _SERIES_LAYOUTS[kind]
        valid_df = load.scan_delivery(
            read_delivery(spark, data_dir, layout), layout, run_dir
        )
        amount = F.col(layout.columns[-1]).alias("amount")
        return valid_df.select(
            F.lit(kind).alias("kind"), "line_id", "trade_date", "ticker", amount
        )

    return stack(map_concurrently(spark, scan_series, _SERIES_LAYOUTS))


DELIVERED_SERIES_SQL = f"""
    SELECT 'prices' AS kind, * FROM ({sql.valid_series_lines("price_csv", "amount")})
    UNION ALL SELECT 'returns', * FROM ({sql.valid_series_lines("return_csv", "amount")})
"""


def delivered_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered price files into the price table schema."""
    return load_rows(read_delivery(spark, data_dir, PRICES), PRICES)


DELIVERED_PRICES_SQL = f"WITH {sql.DELIVERED_CTES} FROM loaded_prices"


def delivered_date_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered price file's date range and count of lines with no parseable date."""
    trade_date = F.when(~F.col("reason").eqNullSafe("bad_shape"), F.col("trade_date"))
    return (
        parse_lines(read_delivery(spark, data_dir, PRICES), PRICES)
        .groupBy("file_id")
        .agg(
            F.min(trade_date).alias("first_date"),
            F.max(trade_date).alias("last_date"),
            F.count_if(trade_date.isNull()).alias("undated_lines"),
        )
    )


DELIVERED_DATE_SPANS_SQL = f"""
    SELECT file_id, min(day) AS first_date, max(day) AS last_date,
           count(*) - count(day) AS undated_lines
    FROM (SELECT file_id, {sql.as_date("f1")} AS day FROM ({sql.split_lines("price_csv", 3)}))
    GROUP BY file_id
"""


def delivered_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered summary files into the summary table schema, one row per ticker."""
    return load_rows(read_delivery(spark, data_dir, SUMMARY), SUMMARY)


def summary_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered summaries, write them to CSV with display headers and read them back."""
    run_dir = new_run_folder(spark, "summary")
    lines = read_delivery(spark, data_dir, SUMMARY)
    write_csv = partial(write_table_csv, layout=SUMMARY, folder=run_dir)
    load.accept_delivery(lines, SUMMARY, run_dir, write_csv)
    return read_table_csv(spark, SUMMARY, run_dir)


DELIVERED_SUMMARIES_SQL = f"WITH {sql.DELIVERED_CTES} FROM loaded_summary"


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into three typed tables and return per-table load statistics."""
    warehouse = Warehouse(spark, new_run_folder(spark, "load"))
    return load.load_report(warehouse, load.load_tables(warehouse, data_dir))


LOAD_REPORT_SQL = f"""
    WITH {sql.DELIVERED_CTES},
    lines AS (
        SELECT 'stock_prices' AS name, line_no FROM price_csv
        UNION ALL SELECT 'stock_returns', line_no FROM return_csv
        UNION ALL SELECT 'portfolio_summary', line_no FROM summary_csv
    )
    SELECT *, (SELECT count(*) FROM lines WHERE name = table_name AND line_no > 1) - row_count
               AS rejected
    FROM ({sql.table_sizes("loaded_prices", "loaded_returns", "loaded_summary")})
"""


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the delivered files would load into each table (dry run)."""
    return stack(
        load_rows(read_delivery(spark, data_dir, layout), layout).agg(
            F.lit(layout.table).alias("table_name"), F.count("*").alias("row_count")
        )
        for layout in LAYOUTS
    )


LOAD_COUNTS_SQL = f"SELECT table_name, row_count FROM ({LOAD_REPORT_SQL})"


def bulk_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered price files to a copy of the price table; return each line's outcome."""
    store = open_store(spark, new_run_folder(spark, "bulk-load"))
    store.start(read_prices(spark, data_dir))
    return store.append(read_delivery(spark, data_dir, PRICES))


BULK_LOAD_OUTCOMES_SQL = f"""
    WITH typed AS (
        SELECT *, {sql.as_date("f1")} AS day, {sql.as_number("f3")} AS price
        FROM ({sql.split_lines("price_csv", 3)})
    ),
    checked AS (
        SELECT line_id, file_id, day, f2,
               CASE WHEN NOT is_whole THEN 'bad_shape'
                    WHEN day ISNULL THEN 'bad_date'
                    WHEN f2 ISNULL OR length(f2) > 10 THEN 'bad_ticker'
                    WHEN f3 ISNULL THEN 'no_price'
                    WHEN price ISNULL OR abs(price) >= 1e6 THEN 'bad_price'
                    WHEN s.ticker NOTNULL THEN 'already_stored'
               END AS refusal
        FROM typed LEFT JOIN stock_prices s ON s.ticker = f2 AND s.trade_date = day
    )
    SELECT line_id, file_id,
           coalesce(refusal, if(line_id > min(line_id) OVER same, 'repeated', 'loaded')) AS outcome
    FROM checked WINDOW same AS (PARTITION BY day, f2, refusal)
"""
