"""Tables and views for SQL users."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.drawdowns import with_drawdown
from tidemark.operators.periods import monthly_returns
from tidemark.operators.returns import cumulative_returns, daily_returns
from tidemark.operators.series import with_clean_closes
from tidemark.operators.summary import summarise
from tidemark.runtime import repartition_by_size
from tidemark.sources.layouts import LAYOUTS, PRICES, RETURNS, SUMMARY, Layout
from tidemark.sources.tables import find_table, read_prices, read_stored_table
from tidemark.sources.warehouse import UnfinishedTableError, Warehouse

# Persistent views must be defined in SQL. Tests verify that these match ``build_chart_views``.
_CATALOG_VIEW_SQL = {
    "vw_cumulative_returns": """
        SELECT trade_date, ticker, round(expm1(log_growth) * 1e6) / 1e6 AS cumulative_return
        FROM (
            SELECT *, sum(log1p(daily_return)) OVER history AS log_growth
            FROM {returns}
            WHERE isnotnull(daily_return)
            WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
        )
    """,
    "vw_monthly_performance": """
        SELECT date_format(trade_date, 'yyyy-MM') AS year_month, ticker,
               round(expm1(sum(log1p(daily_return))) * 1e6) / 1e6 AS compound_monthly_return
        FROM {returns}
        WHERE isnotnull(daily_return)
        GROUP BY ALL
    """,
    "vw_drawdown": """
        SELECT trade_date, ticker,
               round(try_divide(close_price - peak, peak) * 1e6) / 1e6 AS drawdown
        FROM (
            SELECT *, max(close_price) OVER history AS peak
            FROM {prices}
            WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
        )
    """,
}


def build_chart_views(prices: DataFrame, returns: DataFrame) -> dict[str, DataFrame]:
    """Return the three dashboard chart views, keyed by view name."""
    monthly = monthly_returns(returns)
    return {
        "vw_cumulative_returns": cumulative_returns(returns).drop("daily_return"),
        "vw_monthly_performance": monthly.select(
            "year_month", "ticker", "compound_monthly_return"
        ),
        "vw_drawdown": with_drawdown(prices).select("trade_date", "ticker", "drawdown"),
    }


def derive_tables(prices: DataFrame) -> dict[Layout, DataFrame]:
    """Derive the price, return and summary tables from stored prices."""
    return {
        PRICES: with_clean_closes(prices),
        RETURNS: daily_returns(prices),
        SUMMARY: summarise(prices),
    }


def load_tables(spark: SparkSession, folder: str) -> dict[Layout, DataFrame]:
    """Read a folder's prices, returns and summary, deriving the latter two if not stored."""
    prices = read_prices(spark, folder)
    tables = derive_tables(prices)
    for layout in (RETURNS, SUMMARY):
        if path := find_table(spark, folder, layout.table):
            tables[layout] = read_stored_table(spark, path, layout)
        elif layout is RETURNS:
            tables[layout] = daily_returns(repartition_by_size(prices, "ticker"))
    return tables


def register_temp_views(tables: dict[Layout, DataFrame]) -> list[str]:
    """Register the three tables and three chart views as temp views and return their names."""
    views = {layout.table: df for layout, df in tables.items()}
    views |= build_chart_views(tables[PRICES], tables[RETURNS])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def register_stored_tables(spark: SparkSession, folder: str) -> list[str]:
    """Call ``register_temp_views`` on the three tables currently in a folder. Writes no data."""
    if missing_tables := [
        layout.table
        for layout in LAYOUTS
        if not find_table(spark, folder, layout.table)
    ]:
        raise UnfinishedTableError(f"missing in {folder}: {missing_tables}")
    return register_temp_views(load_tables(spark, folder))


def create_catalog_views(warehouse: Warehouse) -> None:
    """Create the three persistent views over a warehouse's tables, visible to all catalog clients."""
    tables = {
        "prices": warehouse.name(PRICES.table),
        "returns": warehouse.name(RETURNS.table),
    }
    for view, query in _CATALOG_VIEW_SQL.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.name(view)} AS {query.format(**tables)}"
        )
