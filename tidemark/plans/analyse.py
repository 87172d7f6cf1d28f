"""Compute the standard analyses from the price and return tables and export them as CSV."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.correlation import PAIR_SCHEMA, correlation_matrix
from tidemark.operators.drawdowns import with_drawdown, worst_drawdown
from tidemark.operators.periods import annual_returns, monthly_returns
from tidemark.operators.returns import best_worst_days, cumulative_returns
from tidemark.operators.series import partition_and_sort_by_ticker, stack
from tidemark.operators.sorted_pairs import correlation_matrix_in_passes
from tidemark.operators.volatility import rolling_volatility
from tidemark.plans.load import LoadCounts, load_tables
from tidemark.plans.sql_functions import create_catalog_functions
from tidemark.plans.views import create_catalog_views
from tidemark.quality.deliveries import missing_returns
from tidemark.quality.prices import series_coverage
from tidemark.runtime import cached, releasing_shuffles, map_concurrently
from tidemark.sources.csv_files import read_csv, write_csv_in_passes
from tidemark.sources.dated_tables import bucketed_joins
from tidemark.sources.layouts import PRICES, RETURNS, Layout
from tidemark.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

_TICKER_DATE_KEY = ("ticker", "trade_date")
_PAIR_KEY = ("ticker_a", "ticker_b")
_DATE_TICKER_SCHEMA = "trade_date date, ticker string"


@dataclass(frozen=True)
class Analysis:
    """A standard analysis: its source table, transformation, and export sort order and schema.

    An analysis whose result is too large to sort also defines ``compute_sorted``, which returns
    the result as consecutive sorted batches along with an upper bound on the row count.
    """

    source: Layout
    compute: Callable[[DataFrame], DataFrame]
    order: Sequence[str]
    schema: str
    compute_sorted: Callable[[DataFrame], tuple[list[DataFrame], int]] | None = None


ANALYSES = {
    "correlation_matrix": Analysis(
        RETURNS,
        correlation_matrix,
        _PAIR_KEY,
        PAIR_SCHEMA,
        correlation_matrix_in_passes,
    ),
    "cumulative_returns": Analysis(
        RETURNS,
        cumulative_returns,
        _TICKER_DATE_KEY,
        f"{_DATE_TICKER_SCHEMA}, cumulative_return double",
    ),
    "rolling_volatility_30d": Analysis(
        RETURNS,
        rolling_volatility,
        _TICKER_DATE_KEY,
        f"{_DATE_TICKER_SCHEMA}, rolling_vol_30d double",
    ),
    "drawdown": Analysis(
        PRICES,
        with_drawdown,
        _TICKER_DATE_KEY,
        f"{PRICES.schema}, peak_price double, drawdown double",
    ),
    "monthly_returns": Analysis(
        RETURNS,
        monthly_returns,
        ("ticker", "year_month"),
        "year_month string, ticker string, trading_days bigint, avg_daily_return double, "
        "compound_monthly_return double",
    ),
    "annual_returns": Analysis(
        PRICES,
        annual_returns,
        ("ticker", "yr"),
        "yr string, ticker string, annual_return double",
    ),
    "best_worst_days": Analysis(
        RETURNS,
        best_worst_days,
        ("ticker", "type", "trade_date"),
        "ticker string, type string, trade_date date, daily_return double",
    ),
}


@dataclass(frozen=True)
class Export:
    """A completed export: the rows read back from the CSV and their count."""

    rows: DataFrame
    row_count: int


def export_result(
    name: str, df: DataFrame, output_dir: str, expected_rows: int = 0
) -> Export:
    """Write a result to ``<name>.csv``, overwriting any previous export; see ``write_csv``."""
    return _export_in_passes(name, [df], output_dir, expected_rows)


def _export_in_passes(
    name: str, batches: Sequence[DataFrame], output_dir: str, expected_rows: int
) -> Export:
    if not name.isidentifier():
        raise ValueError(f"an export's name must be a plain identifier, not {name!r}")
    row_count = write_csv_in_passes(batches, output_dir, f"{name}.csv", expected_rows)
    _log.info("%s: %d rows exported", name, row_count)
    exported_df = read_csv(
        batches[0].sparkSession, f"{output_dir}/{name}.csv", batches[0].schema
    )
    return Export(exported_df, row_count)


def describe_export(name: str, df: DataFrame) -> DataFrame:
    """Return an export's row count and the min and max of its main metric (the last column)."""
    return df.agg(
        F.lit(name).alias("name"),
        F.count("*").alias("row_count"),
        F.min(df.columns[-1]).alias("lowest"),
        F.max(df.columns[-1]).alias("highest"),
    )


def build_export_report(exports: dict[str, Export]) -> DataFrame:
    """Apply ``describe_export`` to the rows read back from each export and union the results."""
    return stack(describe_export(name, export.rows) for name, export in exports.items())


def export_analysis(
    name: str, tables: dict[Layout, DataFrame], output_dir: str
) -> Export:
    """Compute and export one standard analysis from price and return tables sorted by ticker."""
    analysis = ANALYSES[name]
    source = tables[analysis.source]
    if analysis.compute_sorted:
        batches, expected_rows = analysis.compute_sorted(source)
    else:
        columns = StructType.fromDDL(analysis.schema).names
        batches = [analysis.compute(source).select(*columns).orderBy(*analysis.order)]
        expected_rows = source.count() if analysis.order == _TICKER_DATE_KEY else 0
    return _export_in_passes(name, batches, output_dir, expected_rows)


def export_analyses(warehouse: Warehouse, output_dir: str) -> dict[str, Export]:
    """Compute and export the seven standard analyses from the warehouse tables."""
    sorted_dfs = [
        partition_and_sort_by_ticker(warehouse.read(layout.table))
        for layout in (PRICES, RETURNS)
    ]
    with releasing_shuffles(warehouse.spark), cached(*sorted_dfs) as (prices, returns):
        tables = {PRICES: prices, RETURNS: returns}
        export = partial(export_analysis, tables=tables, output_dir=output_dir)
        return dict(zip(ANALYSES, map_concurrently(warehouse.spark, export, ANALYSES)))


def refresh_from_delivery(
    spark: SparkSession, input_dir: str, output_dir: str, database: str | None = None
) -> tuple[dict[str, LoadCounts], dict[str, Export]]:
    """Rebuild the three base tables from a delivery and export the seven standard analyses.

    Writes to ``tables`` and ``exports`` under ``output_dir``. Returns the load counts per table
    and the exports by name.
    """
    warehouse = Warehouse(spark, f"{output_dir}/tables", database)
    counts = load_tables(warehouse, input_dir, reset=True)
    return counts, export_analyses(warehouse, f"{output_dir}/exports")


def build_sql_warehouse(warehouse: Warehouse, input_dir: str) -> list[str]:
    """Build the SQL warehouse from a delivery and return the names of the result tables.

    Rebuilds the three base tables, materializes two validation tables and eight analyses (each
    computed per bucket), then creates the three dashboard views and the SQL functions.
    """
    load_tables(warehouse, input_dir, reset=True)
    tables = {layout: warehouse.read(layout.table) for layout in (PRICES, RETURNS)}
    builders = {
        name: partial(spec.compute, tables[spec.source])
        for name, spec in ANALYSES.items()
    }
    builders |= {
        "worst_drawdown": partial(worst_drawdown, tables[PRICES]),
        "series_coverage": partial(series_coverage, tables[PRICES]),
        "missing_returns": partial(missing_returns, tables[PRICES], tables[RETURNS]),
    }
    with bucketed_joins(warehouse.spark):
        map_concurrently(
            warehouse.spark,
            lambda name: warehouse.replace(name, builders[name]()),
            builders,
        )
    create_catalog_views(warehouse)
    create_catalog_functions(warehouse)
    return list(builders)
