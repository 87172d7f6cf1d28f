"""Live tables that monitor the quote feed: intraday drawdowns and hourly load."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.quotes import (
    hourly_load_metrics,
    summarize_quote_deliveries,
    session_drawdowns,
    filter_session_quotes,
)
from tidemark.operators.series import TICKER_DATE_KEY
from tidemark.streaming.live_table import LiveTable


class SessionDrawdowns(LiveTable):
    """Maximum drawdown per ticker and trading session, from quotes polled during the session."""

    def __init__(self, spark: SparkSession, work_dir: str):
        super().__init__(spark, work_dir)
        self._polls = self._table(
            "polls",
            "ticker string, trade_date date, fetched_at timestamp_ntz, quote_id bigint, "
            "adj_close double",
            [*TICKER_DATE_KEY, "quote_id"],
            partition="trunc(trade_date, 'month')",
        )
        self._sessions = self._table(
            "sessions",
            "trade_date date, ticker string, polls bigint, first_price double, "
            "last_price double, session_drawdown double",
            TICKER_DATE_KEY,
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self._polls.upsert(version, filter_session_quotes(batch))
        affected_quotes = self._polls.read_touched(version, TICKER_DATE_KEY)
        self._sessions.upsert(version, session_drawdowns(affected_quotes))

    def read(self) -> DataFrame:
        return self._sessions.read()


class FeedHealth(LiveTable):
    """Hourly counts of deliveries, distinct quotes, empty and late quotes, and distinct tickers."""

    def __init__(self, spark: SparkSession, work_dir: str):
        super().__init__(spark, work_dir)
        self._receipts = self._table(
            "receipts",
            "hour_start timestamp_ntz, quote_id bigint, ticker string, "
            "is_empty boolean, is_late boolean, copies bigint",
            key=(),
            partition="trunc(date(hour_start), 'month')",
        )
        self._hours = self._table(
            "hours",
            "hour_start timestamp_ntz, deliveries bigint, quotes bigint, empty_quotes bigint, "
            "late_quotes bigint, tickers bigint",
            ["hour_start"],
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self._receipts.upsert(version, summarize_quote_deliveries(batch))
        affected_deliveries = self._receipts.read_touched(version, ["hour_start"])
        self._hours.upsert(version, hourly_load_metrics(affected_deliveries))

    def read(self) -> DataFrame:
        return self._hours.read()
