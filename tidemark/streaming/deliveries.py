"""Live tables of delivered price and return files.

Lines are deduplicated by ticker and date, keeping the valid line with the lowest ``line_id``
regardless of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import month_start
from tidemark.operators.periods import monthly_return_stats
from tidemark.operators.series import TICKER_DATE_KEY
from tidemark.runtime import run_concurrently
from tidemark.sources.deliveries import deduplicate_valid_lines, find_invalid_lines
from tidemark.sources.layouts import PRICES, RETURNS
from tidemark.sources.tables import LINE_SCHEMA
from tidemark.streaming.live_table import LiveTable


class _DeliveryTable(LiveTable):
    """Base class for live tables that load valid lines and quarantine invalid ones."""

    def __init__(self, spark: SparkSession, work_dir: str):
        super().__init__(spark, work_dir)
        self._lines = self._table(
            "lines",
            "ticker string, month date, trade_date date, source string, line_id bigint, "
            "amount double",
            ["ticker", "month", "trade_date", "source"],
            precedence=["-line_id"],
            partition="month",
        )
        self._rejected = self._table(
            "rejected",
            f"source string, {LINE_SCHEMA}, reason string",
            ["source", "line_id"],
        )

    def rejected(self) -> DataFrame:
        """Return all invalid lines received so far, with their rejection reasons."""
        return self._rejected.read()

    def _load(self, batch: DataFrame, version: int, *group_columns: str) -> DataFrame:
        """Upsert a batch and return all loaded lines in the affected groups."""
        # Price and return lines share the same format: date, ticker and amount.
        valid_lines = deduplicate_valid_lines(batch, PRICES, by=["source"]).withColumns(
            {"amount": F.col("close_price"), "month": month_start()}
        )
        run_concurrently(
            self.spark,
            lambda: self._lines.upsert(version, valid_lines),
            lambda: self._rejected.upsert(version, find_invalid_lines(batch, PRICES)),
        )
        return self._lines.read_touched(version, group_columns, gather=True)


class MatchedDeliveries(_DeliveryTable):
    """Every loaded price matched with its return, regardless of arrival order."""

    sources = (PRICES.line_table, RETURNS.line_table)

    def __init__(self, spark: SparkSession, work_dir: str):
        super().__init__(spark, work_dir)
        schema = f"{PRICES.schema}, has_return boolean, daily_return double"
        self._matched = self._table("matched", schema, TICKER_DATE_KEY)

    def apply(self, batch: DataFrame, version: int) -> None:
        is_price = F.col("source") == PRICES.line_table
        amount = F.col("amount")
        daily_values = (
            self._load(batch, version, "month", *TICKER_DATE_KEY)
            .groupBy("month", *TICKER_DATE_KEY)
            .agg(
                F.bool_or(is_price).alias("has_price"),
                F.max(F.when(is_price, amount)).alias("close_price"),
                F.bool_or(~is_price).alias("has_return"),
                F.max(F.when(~is_price, amount)).alias("daily_return"),
            )
        )
        self._matched.upsert(version, daily_values.where("has_price"))

    def read(self) -> DataFrame:
        return self._matched.read()


class MonthlyPerformance(_DeliveryTable):
    """Monthly metrics from delivered return lines, with no cutoff for late-arriving data."""

    sources = (RETURNS.line_table,)

    def __init__(self, spark: SparkSession, work_dir: str):
        super().__init__(spark, work_dir)
        self._months = self._table(
            "months",
            "year_month string, ticker string, trading_days bigint, avg_daily_return double, "
            "compound_monthly_return double",
            ["year_month", "ticker"],
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        lines = self._load(batch, version, "ticker", "month")
        returns = lines.withColumnRenamed("amount", "daily_return")
        self._months.upsert(version, monthly_return_stats(returns))

    def read(self) -> DataFrame:
        # A late-arriving line with an empty return can remove a month's only return.
        return self._months.read().where(F.col("trading_days") > 0)
