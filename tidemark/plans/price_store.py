"""Price and return storage with incremental daily updates and lookups by ticker or date.

An update reads and writes only the date partitions (periods) that contain its closes, and a lookup
scans only the matching partitions or buckets. Computing a return requires the previous close, which
can be arbitrarily old, so the small ``period_ends`` table stores every ticker's last close as of
the end of each period.
"""

import datetime as dt
from collections.abc import Iterable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import date_literals
from tidemark.operators import corrections
from tidemark.operators.quotes import latest_feed_closes
from tidemark.operators.returns import daily_returns
from tidemark.operators.series import TICKER_DATE_KEY, with_clean_closes
from tidemark.operators.skew import join_salted
from tidemark.quality.deliveries import (
    RETURN_TOLERANCE,
    classify_load_outcomes,
    validate_price_lines,
    require_unique,
    reconcile_returns,
)
from tidemark.runtime import releasing_shuffles, run_concurrently
from tidemark.sources.dated_tables import (
    DatePartitionedTable,
    Partitioning,
    Scope,
    bucketed_joins,
)
from tidemark.sources.layouts import (
    DATE_PARTITIONED_TABLES,
    JOURNAL,
    LEDGER,
    PERIOD_ENDS,
    PRICES,
    QUARANTINE,
    RETURNS,
)
from tidemark.sources.parquet import stage
from tidemark.sources.tables import resolve_tables_folder
from tidemark.sources.warehouse import Warehouse

_PLACEHOLDER_DATE = dt.date(1970, 1, 1)


class PriceStore:
    """Read and update a warehouse's price table, whichever load, refresh or update last wrote it.

    If a return table exists, each update recomputes only the returns affected by its closes.
    Updates are atomic and idempotent: rerunning one, even after an interruption, produces the
    same state as a single run.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def is_started(self) -> bool:
        """Finish any interrupted upsert, then return whether a complete price table exists."""
        self.warehouse.finish_upsert()
        return self.warehouse.is_finished(PRICES.table)

    def start(self, prices: DataFrame) -> None:
        """Initialize the price table from ``prices`` unless it already exists."""
        if not self.is_started():
            self.warehouse.fit_to(prices)
            with self.warehouse.replacing([PRICES.table]):
                self.warehouse.replace(PRICES.table, with_clean_closes(prices))

    def replace(self, prices: DataFrame) -> None:
        """Overwrite the price and return tables with ``prices`` and their daily returns."""
        warehouse = self.warehouse
        warehouse.fit_to(prices)
        with warehouse.replacing([PRICES.table, RETURNS.table]):
            warehouse.replace(PRICES.table, with_clean_closes(prices))
            returns = daily_returns(warehouse.read(PRICES.table))
            write_returns = partial(warehouse.replace, RETURNS.table, returns)
            run_concurrently(warehouse.spark, write_returns, self.note_period_ends)

    def note_period_ends(self) -> None:
        """Rebuild ``period_ends`` from the whole price table so updates can avoid a full scan."""
        prices = self.warehouse.dated(PRICES.table)
        period_ends = corrections.period_ends(
            prices.read(), prices.partitioning.period, prices.periods()
        )
        self.warehouse.replace(PERIOD_ENDS.table, period_ends)

    def read(self) -> DataFrame:
        """Return all stored prices."""
        return self._open_prices().read()

    def journal(self) -> DataFrame:
        """Return the outcome of each update in every merge; see ``corrections.classify_updates``."""
        return _ensure_table(self.warehouse, JOURNAL.table).read()

    def last_changes(self) -> DataFrame:
        """Return the journaled changes of the highest-numbered delivery that changed a close."""
        changes = self.journal().where(
            F.col("outcome").isin(*corrections.CHANGING_OUTCOMES)
        )
        (last_delivery_id,) = changes.agg(F.max("delivery")).first()
        return changes.where(F.col("delivery") == F.lit(last_delivery_id))

    def by_tickers(self, tickers: Iterable[str | None] | DataFrame) -> DataFrame:
        """Return the full price history of the given tickers, left-joined to their stored returns.

        Accepts an iterable or a single-column DataFrame. Null, duplicate and unknown tickers are
        ignored.
        """
        return self._look_up("ticker", "string", tickers)

    def by_dates(self, dates: Iterable[dt.date | None] | DataFrame) -> DataFrame:
        """Return prices and returns for all tickers on the given dates; see ``by_tickers``."""
        return self._look_up("trade_date", "date", dates)

    def append(self, lines: DataFrame) -> DataFrame:
        """Append price lines that satisfy the table's constraints and return each line's outcome.

        Existing rows are never modified. Rejected lines go to the ``quarantine`` table with their
        raw text and rejection reason. A ledger records every line ever delivered, so a line is
        never quarantined twice, nor quarantined just because an earlier run loaded it.
        """
        prices = self._open_prices()
        validated = stage(validate_price_lines(lines))
        valid_lines = validated.where(F.isnull("fault"))
        classified = classify_load_outcomes(
            valid_lines, prices.matching(valid_lines.select(*TICKER_DATE_KEY))
        )
        all_lines = classified.unionByName(
            _assign_keys_to_invalid_lines(
                validated.where(F.isnotnull("fault")), valid_lines
            )
        )
        outcomes = stage(all_lines.withColumn("digest", F.xxhash64("line_text")))

        ledger = _ensure_table(self.warehouse, LEDGER.table).matching(
            outcomes.select(*LEDGER.key)
        )
        new_lines = outcomes.join(ledger, list(LEDGER.key), "left_anti")
        is_loaded = F.col("outcome") == "loaded"
        rejected_lines = new_lines.where(~is_loaded).withColumnRenamed(
            "outcome", "reason"
        )
        closes = outcomes.where(is_loaded).withColumn("replaces", F.lit(False))
        self._upsert(
            closes, {LEDGER.table: new_lines, QUARANTINE.table: rejected_lines}
        )
        return outcomes.select("line_id", "file_id", "outcome")

    def merge(self, quotes: DataFrame, delivery_id: int | None = None) -> DataFrame:
        """Merge one delivery of quotes and return this run's outcome for each candidate update.

        The journal tracks the source quote of each close, so the latest quote wins regardless of
        how the feed is split into deliveries or the order in which they arrive.
        """
        with releasing_shuffles(self.warehouse.spark):
            return self._accept(
                classify_quotes(
                    self.warehouse, self._open_prices(), quotes, delivery_id
                )
            )

    def restate(self, prices: DataFrame, fetched_at: dt.datetime) -> DataFrame:
        """Overwrite historical date ranges with a new download and return each day's outcome.

        Within each ticker's date range in ``prices``, a stored close is set to null if it is
        missing or null in the download. Rows with a null ticker or date are ignored, and duplicate
        keys raise ``DuplicateKeyError``. Only partitions with changes are rewritten. The download
        is journaled like a merge, so for each day the value with the latest ``fetched_at`` wins.
        """
        table = self._open_prices()
        prices = stage(
            with_clean_closes(prices.select(*PRICES.columns)).dropna(
                subset=TICKER_DATE_KEY
            )
        )
        require_unique(prices, TICKER_DATE_KEY)
        stored_prices = table.read(Scope.of(prices).bridged())
        with bucketed_joins(self.warehouse.spark):
            updates = stage(
                corrections.build_restatement_updates(prices, stored_prices, fetched_at)
            )
        return self._accept(_build_journal_rows(self.warehouse, table, updates))

    def audit_returns(self, tolerance: float = RETURN_TOLERANCE) -> DataFrame:
        """Reconcile all stored returns against the prices, per bucket; see ``reconcile_returns``."""
        prices, warehouse = self.read(), self.warehouse
        warehouse.declare_stored([RETURNS])
        with bucketed_joins(warehouse.spark):
            return stage(
                reconcile_returns(prices, warehouse.read(RETURNS.table), tolerance)
            )

    def repair_returns(self, tolerance: float = RETURN_TOLERANCE) -> DataFrame:
        """Audit the returns, fix any that are missing or incorrect, and return the audit findings.

        Missing returns are appended, and only partitions with an incorrect return are rewritten.
        Orphaned returns are kept because their prices may arrive later.
        """
        findings = self.audit_returns(tolerance)
        finding = F.col("finding")
        repairs = findings.where(finding != "orphaned").withColumns(
            {"daily_return": F.col("expected_return"), "replaces": finding == "wrong"}
        )
        if not repairs.isEmpty():
            with bucketed_joins(self.warehouse.spark):
                self.warehouse.upsert({RETURNS.table: repairs})
        return findings

    def recut(self, partitioning: Partitioning) -> None:
        """Repartition or rebucket all date-partitioned tables as they grow. Prices are unchanged."""
        prices, warehouse = self.read(), self.warehouse
        table_names = filter(warehouse.is_finished, DATE_PARTITIONED_TABLES)
        tables = {name: _ensure_table(warehouse, name).read() for name in table_names}
        if PERIOD_ENDS.table in tables:
            period = partitioning.period
            periods = partitioning.periods_of(prices)
            tables[PERIOD_ENDS.table] = corrections.period_ends(prices, period, periods)
        warehouse.overwrite(tables, partitioning)

    def _accept(self, updates: DataFrame) -> DataFrame:
        self._upsert(
            corrections.accepted(updates), {JOURNAL.table: updates.where("is_news")}
        )
        return updates.drop("is_news")

    def _open_prices(self) -> DatePartitionedTable:
        self.warehouse.finish_upsert()
        self.warehouse.declare_stored([PRICES])
        return self.warehouse.dated(PRICES.table)

    def _look_up(
        self, column: str, data_type: str, keys: Iterable | DataFrame
    ) -> DataFrame:
        self.warehouse.declare_stored([PRICES, RETURNS])
        if not isinstance(keys, DataFrame):
            values = F.lit([value and str(value) for value in keys]).cast(
                f"array<{data_type}>"
            )
            keys = self.warehouse.spark.tvf.explode(values)
        keys = keys.toDF(column).distinct()
        scope = Scope.of(keys)
        prices, returns = (
            self.warehouse.dated(layout.table)
            .read(scope)
            .join(keys, column, "left_semi")
            for layout in (PRICES, RETURNS)
        )
        return prices.join(returns, list(TICKER_DATE_KEY), "left")

    def _upsert(self, closes: DataFrame, audit_records: dict[str, DataFrame]) -> None:
        closes = closes.select(*PRICES.columns, "replaces")
        with bucketed_joins(self.warehouse.spark):
            self.warehouse.upsert(
                {PRICES.table: closes} | audit_records | self._consequences(closes)
            )

    def _consequences(self, closes: DataFrame) -> dict[str, DataFrame]:
        """Compute the period-end and return rows to upsert for new and corrected ``closes``."""
        has_returns = self.warehouse.is_finished(RETURNS.table)
        if not (has_returns or self.warehouse.is_finished(PERIOD_ENDS.table)):
            return {}
        if not (scope := Scope.of(closes)).spans:
            return {}
        prices = self.warehouse.dated(PRICES.table)
        period = prices.partitioning.period
        span_of = prices.partitioning.span_of
        stored_periods = prices.periods()
        updated_periods = {span_of(start)[0] for start, _ in scope.spans}
        prior_periods = [
            start for start in stored_periods if start < min(updated_periods)
        ]
        periods = sorted(
            {
                *prior_periods[-1:],
                *stored_periods[len(prior_periods) :],
                *updated_periods,
            }
        )

        # A new period needs period-end rows for all tickers, including those with no close in it.
        tickers = scope.tickers if updated_periods.issubset(stored_periods) else None
        old_ends = self._open_period_ends().read(
            Scope([(periods[0], periods[-1])], tickers)
        )
        update_ends = corrections.moved_period_ends
        if gap_periods := prices.partitioning.periods_of(
            closes.where(F.isnull("close_price"))
        ):
            gap_period_prices = prices.read(
                Scope(list(map(span_of, gap_periods)), scope.tickers)
            )
            update_ends = partial(
                corrections.period_ends_over_gaps, stored=gap_period_prices
            )
        new_ends = stage(update_ends(old_ends, closes, period, periods))
        is_stored_period = F.col("trade_date").isin(date_literals(stored_periods))
        changed_ends = new_ends.where(F.col("is_changed") | ~is_stored_period)
        changes = {
            PERIOD_ENDS.table: changed_ends.withColumn("replaces", is_stored_period)
        }
        if has_returns:
            changed_end_periods = {
                start
                for start, _ in Scope.of(
                    new_ends.where("is_changed").drop("ticker")
                ).spans
            }
            affected_periods = updated_periods | {
                next_start
                for start, next_start in pairwise(periods)
                if start in changed_end_periods
            }
            affected_scope = Scope(list(map(span_of, affected_periods)), scope.tickers)
            opening_closes = corrections.period_opening_closes(new_ends, periods)
            returns = corrections.affected_returns(
                prices.read(affected_scope), closes, opening_closes, period
            )
            old_returns = _ensure_table(self.warehouse, RETURNS.table).read(
                affected_scope
            )
            changes[RETURNS.table] = stage(
                corrections.get_changed_returns(returns, old_returns)
            )
        return changes

    def _open_period_ends(self) -> DatePartitionedTable:
        """Open ``period_ends``, rebuilding it if it is incomplete, empty or uses another period.

        The table is missing only if the prices were written by something other than a load.
        """
        period_ends, prices = map(
            self.warehouse.dated, (PERIOD_ENDS.table, PRICES.table)
        )
        period_ends.create()
        period_matches = period_ends.partitioning.period == prices.partitioning.period
        if not (
            self.warehouse.is_finished(PERIOD_ENDS.table)
            and period_matches
            and period_ends.periods()
        ):
            self.note_period_ends()
        return period_ends


def open_store(spark: SparkSession, folder: str) -> PriceStore:
    """Open the price store in a job's output folder, from the same session or a later one."""
    return PriceStore(Warehouse(spark, resolve_tables_folder(spark, folder)))


def classify_quotes(
    warehouse: Warehouse,
    prices: DatePartitionedTable,
    quotes: DataFrame,
    delivery_id: int | None = None,
) -> DataFrame:
    """Return a delivery's updates as journal rows; ``is_news`` flags those not yet journaled.

    If ``delivery_id`` is omitted, the number of the next upsert is used, and an update counts as
    new only if no earlier delivery contained it.
    """
    return _build_journal_rows(
        warehouse, prices, stage(latest_feed_closes(quotes)), delivery_id
    )


def _build_journal_rows(
    warehouse: Warehouse,
    prices: DatePartitionedTable,
    updates: DataFrame,
    delivery_id: int | None = None,
) -> DataFrame:
    scope = Scope.of(updates)
    journal = _ensure_table(warehouse, JOURNAL.table).read(scope)
    classified = corrections.classify_updates(
        updates, prices.read(scope), journal, delivery_id
    )
    resolved_id = warehouse.upserts() if delivery_id is None else delivery_id
    with bucketed_joins(warehouse.spark):
        return stage(classified.select(F.lit(resolved_id).alias("delivery"), "*"))


def _ensure_table(warehouse: Warehouse, name: str) -> DatePartitionedTable:
    table = warehouse.dated(name)
    table.create()
    return table


def _assign_keys_to_invalid_lines(
    invalid_lines: DataFrame, valid_lines: DataFrame
) -> DataFrame:
    """Assign each invalid line the ticker and date of its file's first valid line, if any.

    This stores them in a part of the ledger that a redelivery of the file already has to read.
    """
    first_keys = valid_lines.groupBy("file_id").agg(
        *[F.min_by(column, "line_id").alias(column) for column in TICKER_DATE_KEY]
    )
    lines = join_salted(
        invalid_lines.drop(*TICKER_DATE_KEY),
        first_keys,
        ["file_id"],
        salt_by=["line_id"],
    )
    dated_lines = lines.withColumn(
        "trade_date", F.coalesce("trade_date", F.lit(_PLACEHOLDER_DATE))
    )
    return dated_lines.fillna({"ticker": ""}).withColumnRenamed("fault", "outcome")
