"""Apply new and corrected closes to stored prices and to the results derived from them."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import date_literals
from tidemark.functions.windows import before
from tidemark.operators.drawdowns import with_return_and_drawdown
from tidemark.operators.quotes import FETCH_ORDER
from tidemark.operators.returns import with_daily_return
from tidemark.operators.series import TICKER_DATE_KEY, priced_days, with_clean_closes

CHANGING_OUTCOMES = ("inserted", "updated", "withdrawn")


def classify_updates(
    updates: DataFrame,
    stored: DataFrame,
    journal: DataFrame,
    delivery: int | None = None,
) -> DataFrame:
    """Classify a delivery's ``latest_feed_closes`` by merge outcome, given the earlier merges.

    ``outcome`` is the first of these that applies: ``stale`` if ``journal`` has a newer quote,
    ``inserted`` if no row is stored, ``confirmed`` if the close equals ``old_price``, ``withdrawn``
    if the close is null, and ``updated`` otherwise. The close and quote columns hold the post-merge
    values; the incoming ones are in ``offered_price`` and ``offer_id``. ``is_news`` is false if the
    journal already has the update from this ``delivery``, or from any delivery if that is None.
    """
    is_same_delivery = F.coalesce(F.col("delivery") == F.lit(delivery), F.lit(True))
    journal_state = journal.groupBy(*TICKER_DATE_KEY).agg(
        F.max(F.struct(*FETCH_ORDER)).alias("standing"),
        F.collect_set(F.when(is_same_delivery, F.col("offer_id"))).alias("offered"),
    )
    existing = with_clean_closes(stored).select(
        *TICKER_DATE_KEY, F.struct("close_price").alias("old")
    )
    quote = F.struct(*FETCH_ORDER)
    price = F.col("close_price")
    old_price = F.col("old.close_price")
    is_stale = F.col("standing") > quote
    latest_quote = F.greatest("standing", quote)
    outcome = (
        F.when(is_stale, "stale")
        .when(F.isnull("old"), "inserted")
        .when(price.eqNullSafe(old_price), "confirmed")
        .when(price.isNull(), "withdrawn")
        .otherwise("updated")
    )
    return (
        updates.join(existing, list(TICKER_DATE_KEY), "left")
        .join(journal_state, list(TICKER_DATE_KEY), "left")
        .select(
            *TICKER_DATE_KEY,
            outcome.alias("outcome"),
            old_price.alias("old_price"),
            F.when(is_stale, old_price).otherwise(price).alias("close_price"),
            latest_quote["quote_id"].alias("quote_id"),
            latest_quote["fetched_at"].alias("fetched_at"),
            F.col("quote_id").alias("offer_id"),
            price.alias("offered_price"),
            F.coalesce(
                ~F.array_contains("offered", F.col("quote_id")), F.lit(True)
            ).alias("is_news"),
        )
    )


def build_restatement_updates(
    prices: DataFrame, stored: DataFrame, fetched_at: dt.datetime
) -> DataFrame:
    """Build updates that overwrite each ticker's history over the date range ``prices`` covers.

    ``stored`` dates in that range that are missing from ``prices`` get a null close. A naive
    ``fetched_at`` is treated as UTC. All updates share a synthetic negative ``quote_id`` derived
    from that timestamp.
    """
    fetched_at_utc = fetched_at.replace(tzinfo=None) - (
        fetched_at.utcoffset() or dt.timedelta()
    )
    date_ranges = prices.groupBy("ticker").agg(
        F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day")
    )
    missing_days = (
        stored.select(*TICKER_DATE_KEY)
        .join(date_ranges, "ticker")
        .where(F.col("trade_date").between(F.col("first_day"), F.col("last_day")))
        .join(prices, list(TICKER_DATE_KEY), "left_anti")
    )
    quote_metadata = {
        "quote_id": F.lit(
            (dt.datetime.min - fetched_at_utc) // dt.timedelta.resolution
        ).cast("long"),
        "fetched_at": F.lit(fetched_at_utc.isoformat()).cast("timestamp_ntz"),
    }
    updates = prices.unionByName(
        missing_days.select(*TICKER_DATE_KEY), allowMissingColumns=True
    )
    return updates.withColumns(quote_metadata)


def accepted(updates: DataFrame) -> DataFrame:
    """Return the classified updates that change the table; ``replaces`` marks existing rows."""
    replaces = (F.col("outcome") != "inserted").alias("replaces")
    changes = updates.where(F.col("outcome").isin(*CHANGING_OUTCOMES))
    return changes.select("trade_date", "ticker", "close_price", replaces)


def period_ends(
    prices: DataFrame,
    period: str,
    periods: Sequence[dt.date],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each ticker's latest close and its date (``priced_on``) as of every period end.

    ``periods`` are the sorted start dates of months, quarters or years, and become the output
    ``trade_date``. Every close must fall in one of them or before the first. Ties between closes on
    the same date go to the row with the greater ``extra_cols``, which are included in the output.
    """
    period_starts = _date_array(periods)
    period_number = F.greatest(
        F.array_position(period_starts, F.trunc("trade_date", period)), F.lit(1)
    )
    close = F.struct(F.col("trade_date").alias("priced_on"), *extra_cols, "close_price")
    period_window = Window.partitionBy("ticker").orderBy("number")
    fill_length = F.lead("number", 1, len(periods) + 1).over(period_window) - F.col(
        "number"
    )
    return (
        priced_days(prices)
        .groupBy("ticker", period_number.cast("int").alias("number"))
        .agg(F.max(close).alias("close"))
        .withColumn("lasts", fill_length)
        .withColumn("trade_date", F.explode(F.slice(period_starts, "number", "lasts")))
        .select("trade_date", "ticker", "close.*")
    )


def moved_period_ends(
    ends: DataFrame, closes: DataFrame, period: str, periods: Sequence[dt.date]
) -> DataFrame:
    """Apply new and corrected ``closes`` to stored ``period_ends``, flagged by ``is_changed``."""
    existing = ends.select(
        F.col("priced_on").alias("trade_date"), "ticker", "close_price"
    )
    return period_ends(
        _union_changes(existing, closes), period, periods, ["is_changed"]
    )


def period_ends_over_gaps(
    ends: DataFrame,
    closes: DataFrame,
    period: str,
    periods: Sequence[dt.date],
    stored: DataFrame,
) -> DataFrame:
    """Compute ``moved_period_ends`` when null ``closes`` withdraw stored ones.

    A period end based on a withdrawn close falls back to the previous close, or becomes null. This
    requires ``stored`` to hold all prices of every period that contains a withdrawal.
    """
    join_keys = ["ticker", "priced_on"]
    renames = {"trade_date": "priced_on"}
    withdrawn = (
        closes.where(F.isnull("close_price"))
        .withColumnsRenamed(renames)
        .select(join_keys)
    )
    candidates = ends.drop("trade_date").unionByName(stored.withColumnsRenamed(renames))
    updated = moved_period_ends(
        candidates.join(withdrawn, join_keys, "left_anti"), closes, period, periods
    )
    invalidated = ends.join(withdrawn, join_keys, "left_semi").select(
        *TICKER_DATE_KEY, F.lit(True).alias("is_lost")
    )
    joined = updated.join(invalidated, list(TICKER_DATE_KEY), "full")
    return joined.withColumn("is_changed", F.coalesce("is_lost", "is_changed")).drop(
        "is_lost"
    )


def period_opening_closes(ends: DataFrame, periods: Sequence[dt.date]) -> DataFrame:
    """Shift ``moved_period_ends`` forward to give the opening close of each next ``period``."""
    period_starts = _date_array(periods)
    next_period = F.get(
        period_starts, F.array_position(period_starts, F.col("trade_date")).cast("int")
    )
    openings = ends.select(
        "ticker", next_period.alias("period"), "close_price", "is_changed"
    )
    return openings.where(F.isnotnull("period"))


def affected_returns(
    stored: DataFrame, closes: DataFrame, openings: DataFrame, period: str
) -> DataFrame:
    """Recompute the returns from each of ``closes`` through the ticker's next close.

    ``stored`` holds the prices of complete periods, each seeded from ``period_opening_closes``.
    The ``replaces`` column of ``closes`` marks those that overwrite a stored row.
    """
    partition_cols = ["ticker", "period"]
    replacements = closes.where("replaces")
    merged_prices = (
        _union_changes(
            stored.join(replacements, list(TICKER_DATE_KEY), "left_anti"), closes
        )
        .withColumn("period", F.trunc("trade_date", period))
        .unionByName(openings, allowMissingColumns=True)
    )
    change_flag = F.when(
        F.isnotnull("close_price") | F.col("is_changed"), F.col("is_changed")
    )
    return (
        with_daily_return(merged_prices, partition_cols)
        .withColumn(
            "follows_change",
            F.last(change_flag, ignorenulls=True).over(before(partition_cols)),
        )
        .where(
            F.isnotnull("trade_date") & (F.col("is_changed") | F.col("follows_change"))
        )
        .select("trade_date", "ticker", "daily_return")
    )


def get_replaced_closes(updates: DataFrame) -> DataFrame:
    """Return ``old_price`` and ``was_stored`` for each row changed by the classified updates."""
    old_closes = accepted(updates.withColumn("close_price", F.col("old_price")))
    return old_closes.withColumnsRenamed(
        {"close_price": "old_price", "replaces": "was_stored"}
    )


def roll_back_prices(prices: DataFrame, replaced_closes: DataFrame) -> DataFrame:
    """Restore prices to their state before an update, given its ``get_replaced_closes`` output."""
    is_unchanged = F.isnull("was_stored")
    close = F.when(is_unchanged, F.col("close_price")).otherwise(F.col("old_price"))
    preexisting = prices.join(replaced_closes, list(TICKER_DATE_KEY), "left").where(
        is_unchanged | F.col("was_stored")
    )
    return preexisting.select("trade_date", "ticker", close.alias("close_price"))


def get_changed_returns(returns: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``returns`` that are new or differ from ``stored`` (flagged by ``replaces``)."""
    existing = stored.select(*TICKER_DATE_KEY, F.struct("daily_return").alias("old"))
    compared = returns.join(existing, list(TICKER_DATE_KEY), "left")
    changed = compared.where(~F.col("old").eqNullSafe(F.struct("daily_return")))
    return changed.select(*returns.columns, F.isnotnull("old").alias("replaces"))


def with_daily_metrics(prices: DataFrame) -> DataFrame:
    """Add ``daily_return`` and ``drawdown`` to every price row."""
    return with_return_and_drawdown(prices).drop("peak_price")


def get_changed_metrics(stored_metrics: DataFrame, closes: DataFrame) -> DataFrame:
    """Return the daily metric rows that ``closes`` insert or update, with their new values.

    A corrected close can change the next return and every later drawdown, so only the tickers in
    ``closes`` are recomputed, but over their full history. ``change`` is ``new`` for an inserted
    row, ``result`` if a metric differs, or ``price`` if only the close differs.
    """
    affected = stored_metrics.join(
        closes.select("ticker").distinct(), "ticker", "left_semi"
    )
    existing = affected.select(
        *TICKER_DATE_KEY,
        F.struct("close_price", "daily_return", "drawdown").alias("old"),
    )
    merged = existing.join(closes, list(TICKER_DATE_KEY), "full").withColumn(
        "close_price", F.coalesce("close_price", "old.close_price")
    )

    def has_changed(name: str) -> Column:
        return ~F.col(name).eqNullSafe(F.col("old")[name])

    change_type = (
        F.when(F.col("old").isNull(), "new")
        .when(has_changed("daily_return") | has_changed("drawdown"), "result")
        .when(has_changed("close_price"), "price")
    )
    compared = with_daily_metrics(merged).withColumn("change", change_type).drop("old")
    return compared.where(F.col("change").isNotNull())


def _date_array(dates: Sequence[dt.date]) -> Column:
    return F.array(*date_literals(dates)).cast("array<date>")


def _union_changes(prices: DataFrame, closes: DataFrame) -> DataFrame:
    changes = closes.select(*prices.columns, F.lit(True).alias("is_changed"))
    return prices.withColumn("is_changed", F.lit(False)).unionByName(changes)
