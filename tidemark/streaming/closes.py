"""Live tables of daily closes and the per-ticker metrics derived from them."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.folds import (
    DrawdownCrossingsFold,
    Fold,
    RecentReturnsFold,
    SummaryFold,
)
from tidemark.functions.numeric import RETURN_DECIMALS, annualise, round_half_away
from tidemark.operators.drawdowns import DEEP_DRAWDOWN_THRESHOLD
from tidemark.operators.membership import with_holder_counts
from tidemark.operators.quotes import FETCH_ORDER, latest_feed_closes
from tidemark.operators.series import TICKER_DATE_KEY, priced_days
from tidemark.operators.summary import summary_columns_from_state
from tidemark.operators.volatility import ROLLING_WINDOW_DAYS
from tidemark.runtime import materialize
from tidemark.sources.layouts import SUMMARY
from tidemark.sources.tables import PRICE_SCHEMA
from tidemark.streaming.live_table import LiveTable
from tidemark.streaming.upserts import UpsertTable

# Number of recent closes per ticker that can be corrected without rereading its stored history.
MAX_MUTABLE_CLOSES = 10

_CLOSE_SCHEMA = f"{PRICE_SCHEMA}, quote_id bigint, fetched_at timestamp_ntz"
# This field order makes the most recently fetched close sort last within each date.
_DAY_FIELDS = ("trade_date", *FETCH_ORDER, "close_price")
_DAY_STRUCT_TYPE = "struct<trade_date: date, fetched_at: timestamp_ntz, quote_id: bigint, close_price: double>"
_TICKER_BUCKET = "pmod(xxhash64(ticker), 32)"


class DailyCloses(LiveTable):
    """The latest close per ticker and day. Older quotes that arrive out of order have no effect."""

    def __init__(self, spark: SparkSession, work_dir: str):
        super().__init__(spark, work_dir)
        self._closes = self._table(
            "closes", _CLOSE_SCHEMA, TICKER_DATE_KEY, FETCH_ORDER
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self._closes.upsert(version, latest_feed_closes(batch))

    def read(self) -> DataFrame:
        return self._closes.read()


class _IncrementalCloseAggregate(LiveTable):
    """Incrementally maintains metrics over each ticker's full history without rescanning it.

    One state row per ticker holds its last ``MAX_MUTABLE_CLOSES`` closes and, in ``settled``, the
    fold state over all earlier closes. New days and recent corrections need only that row.
    Correcting an earlier close recomputes the ticker from the stored closes, which are partitioned
    for that lookup.
    """

    def __init__(self, spark: SparkSession, work_dir: str, fold: Fold):
        super().__init__(spark, work_dir)
        state_schema = (
            f"ticker string, settled_through date, settled {fold.state_type}, "
            f"open_days array<{_DAY_STRUCT_TYPE}>, state {fold.state_type}, previous_state {fold.state_type}"
        )
        self._fold = fold
        self._closes = self._table(
            "closes", _CLOSE_SCHEMA, TICKER_DATE_KEY, FETCH_ORDER, _TICKER_BUCKET
        )
        # Each trading day rewrites every state row, so compact old versions more often.
        self._carry = UpsertTable(
            spark, f"{work_dir}/carry", state_schema, ["ticker"], parts_per_merge=4
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self._take_in(latest_feed_closes(batch), version)

    @abstractmethod
    def _publish(self, states: DataFrame, version: int) -> None:
        """Write results for updated tickers, given their ``state`` and ``previous_state``."""

    def _take_in(self, closes: DataFrame, version: int) -> None:
        self._closes.upsert(version, closes)
        if not self._carry.has_version(version):
            self._carry.upsert(version, self._folded(self._unfolded_days(version)))
        self._publish(self._carry.changes(version), version)

    def _unfolded_days(self, version: int) -> DataFrame:
        """Return each affected ticker's reusable ``settled`` state and later ``days``, unsorted."""
        days = F.collect_list(F.struct(*_DAY_FIELDS)).alias("days")
        new_closes = self._closes.changes(version).groupBy("ticker").agg(days)
        affected = materialize(new_closes.join(self._carry.read(), "ticker", "left"))
        needs_recompute = (
            F.array_min("days.trade_date") <= F.col("settled_through")
        ).eqNullSafe(True)
        incremental = affected.where(~needs_recompute).withColumn(
            "days", F.concat(F.coalesce("open_days", F.array()), "days")
        )
        corrected = affected.where(needs_recompute).select("ticker", "state")
        histories = self._closes.read_groups(corrected.select("ticker"), gather=True)
        reloaded = histories.groupBy("ticker").agg(days).join(corrected, "ticker")
        return incremental.unionByName(reloaded, allowMissingColumns=True)

    def _folded(self, tickers: DataFrame) -> DataFrame:
        """Compute the updated state row for each ticker."""

        def is_latest_for_date(day: Column, index: Column) -> Column:
            return ~F.get("days", index + 1)["trade_date"].eqNullSafe(day["trade_date"])

        num_to_settle = F.greatest(F.size("days") - MAX_MUTABLE_CLOSES, F.lit(0))
        last_settled_date = F.get("days", num_to_settle - 1)["trade_date"]
        state_updates = {
            "previous_state": F.col("state"),
            "settled_through": F.coalesce(last_settled_date, "settled_through"),
            "settled": self._fold.over(
                F.slice("days", 1, num_to_settle), F.col("settled")
            ),
            "open_days": F.slice("days", num_to_settle + 1, MAX_MUTABLE_CLOSES),
        }
        return (
            tickers.withColumn("days", F.sort_array("days"))
            .withColumn("days", F.filter("days", is_latest_for_date))
            .withColumns(state_updates)
            .withColumn("state", self._fold.over(F.col("open_days"), F.col("settled")))
        )


class LiveSummary(_IncrementalCloseAggregate):
    """Each ticker's return, volatility and drawdown over all its closes."""

    def __init__(self, spark: SparkSession, work_dir: str):
        super().__init__(spark, work_dir, SummaryFold())
        self._summary = self._table("summary", SUMMARY.schema, SUMMARY.key)

    def read(self) -> DataFrame:
        return self._summary.read()

    def _publish(self, states: DataFrame, version: int) -> None:
        self._summary.upsert(
            version,
            states.select("ticker", *summary_columns_from_state(F.col("state"))),
        )


class LiveVolatility(_IncrementalCloseAggregate):
    """Each ticker's volatility over its last 30 returns."""

    def __init__(self, spark: SparkSession, work_dir: str):
        super().__init__(spark, work_dir, RecentReturnsFold(ROLLING_WINDOW_DAYS))
        schema = "ticker string, as_of date, days bigint, rolling_vol_30d double"
        self._volatility = self._table("volatility", schema, ["ticker"])

    def read(self) -> DataFrame:
        # Correcting a close to zero can remove a ticker's only return.
        return self._volatility.read().where(F.col("days") > 0)

    def _publish(self, states: DataFrame, version: int) -> None:
        returns = states.select(
            "ticker", "state.as_of", F.explode_outer("state.returns")
        )
        volatility = round_half_away(annualise(F.stddev_pop("col")), RETURN_DECIMALS)
        metrics = F.count("col").alias("days"), volatility.alias("rolling_vol_30d")
        self._volatility.upsert(
            version, returns.groupBy("ticker", "as_of").agg(*metrics)
        )


class DrawdownAlerts(_IncrementalCloseAggregate):
    """The days on which a ticker's drawdown reached ``threshold``, and how many portfolios hold it.

    The table is seeded with the history in ``prices``; any quote for the same day overrides a
    seeded close. A ticker's alerts are stored as one row, so recomputing them also retracts those
    invalidated by a correction.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        prices: DataFrame,
        portfolios: DataFrame,
        threshold: float = DEEP_DRAWDOWN_THRESHOLD,
    ):
        super().__init__(spark, work_dir, DrawdownCrossingsFold(threshold))
        alert_type = "struct<trade_date: date, drawdown: double, portfolios: bigint>"
        self._prices = prices
        self._portfolios = portfolios
        self._alerts = self._table(
            "alerts", f"ticker string, alerts array<{alert_type}>", ["ticker"]
        )

    def seed(self) -> None:
        self._take_in(priced_days(self._prices), 0)

    def read(self) -> DataFrame:
        alerts = self._alerts.read().select("ticker", F.inline("alerts"))
        return alerts.select("trade_date", "ticker", "drawdown", "portfolios")

    def _publish(self, states: DataFrame, version: int) -> None:
        changed = states.where(
            "state.crossings IS DISTINCT FROM previous_state.crossings"
        )
        crossings = changed.select("ticker", F.inline_outer("state.crossings"))
        alert = F.when(
            F.isnotnull("drawdown"), F.struct("trade_date", "drawdown", "portfolios")
        )
        by_ticker = with_holder_counts(crossings, self._portfolios).groupBy("ticker")
        self._alerts.upsert(
            version, by_ticker.agg(F.collect_list(alert).alias("alerts"))
        )
