"""Data quality checks for delivered files, before and after loading."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import RATIO_DECIMALS
from tidemark.operators.returns import daily_returns
from tidemark.operators.series import TICKER_DATE_KEY
from tidemark.operators.skew import with_group_aggregates
from tidemark.sources.deliveries import parse_lines
from tidemark.sources.layouts import MAX_TICKER_LENGTH, PRICES, Layout

# Upstream rounding can leave a return off by one in the last decimal place.
RETURN_TOLERANCE = 1.5e-6

_HALF_CENT = 0.005


class DuplicateKeyError(ValueError):
    """Raised when a table that requires unique keys contains a duplicate."""


def require_unique(df: DataFrame, key_columns: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` with an example key if ``df`` is not unique on ``key_columns``."""
    duplicates = df.groupBy(*key_columns).count().where(F.col("count") > 1)
    (example,) = duplicates.agg(F.min(F.struct(*key_columns, "count"))).first()
    if example is not None:
        formatted_key = ", ".join(f"{name}={example[name]}" for name in key_columns)
        raise DuplicateKeyError(f"{example['count']} rows have {formatted_key}")


def count_constraint_violations(lines: DataFrame, layout: Layout) -> DataFrame:
    """Count the delivered lines that violate each of a table's declared constraints.

    An unparseable line counts only as ``unreadable``; a parsed line may violate several rules.
    """
    rules = _violation_conditions(layout)
    has_key = F.col("readable") & ~rules["null_key"]
    counts_by_key = (
        parse_lines(lines, layout)
        .groupBy(*layout.key)
        .agg(
            *[
                F.count_if(is_violated).alias(rule)
                for rule, is_violated in rules.items()
            ],
            F.greatest(F.count_if(has_key) - 1, F.lit(0)).alias("repeated_key"),
        )
    )
    rule_names = [*rules, "repeated_key"]
    totals = counts_by_key.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in rule_names]
    )
    table_totals = totals.withColumn("table_name", F.lit(layout.table))
    return table_totals.unpivot("table_name", rule_names, "rule", "violations")


def prices_with_returns(prices: DataFrame, returns: DataFrame) -> DataFrame:
    """Left-join prices to returns; ``has_return`` distinguishes null returns from missing rows."""
    flagged = returns.withColumn("has_return", F.lit(True))
    joined = prices.join(flagged, list(TICKER_DATE_KEY), "left").fillna(
        {"has_return": False}
    )
    return joined.select(
        "trade_date", "ticker", "close_price", "has_return", "daily_return"
    )


def missing_returns(prices: DataFrame, returns: DataFrame) -> DataFrame:
    """Count missing returns per ticker, expecting one for each price date after the first.

    ``missing`` is based on all return rows, including the first day's null, so complete data
    gives -1. ``missing_returns`` is based on non-null returns only, so complete data gives 0.
    """
    expected_count = F.count("*") - 1
    return (
        prices_with_returns(prices, returns)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("price_rows"),
            F.count_if("has_return").alias("return_rows"),
            (expected_count - F.count_if("has_return")).alias("missing"),
            (expected_count - F.count("daily_return")).alias("missing_returns"),
        )
    )


def reconcile_returns(
    prices: DataFrame, returns: DataFrame, tolerance: float = RETURN_TOLERANCE
) -> DataFrame:
    """Return each ticker and date where the tables disagree, with stored and expected returns.

    The ``finding`` is ``missing`` for a price without a return row, ``orphaned`` for a return
    without a price row, and ``wrong`` if exactly one return is null or they differ by more than
    ``tolerance``. Identically bucketed tables are joined without a shuffle under ``bucketed_joins``.
    """
    expected = daily_returns(prices).select(
        *TICKER_DATE_KEY, F.struct("daily_return").alias("expected")
    )
    stored = returns.select(*TICKER_DATE_KEY, F.struct("daily_return").alias("stored"))
    stored_return = F.col("stored.daily_return")
    expected_return = F.col("expected.daily_return")
    finding = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("expected"), "orphaned")
        .when(
            (stored_return.isNull() != expected_return.isNull())
            | (F.abs(stored_return - expected_return) > tolerance),
            "wrong",
        )
    )
    return_columns = stored_return.alias("stored_return"), expected_return.alias(
        "expected_return"
    )
    joined = expected.join(stored, list(TICKER_DATE_KEY), "full")
    return joined.select(
        *TICKER_DATE_KEY, finding.alias("finding"), *return_columns
    ).dropna(subset="finding")


def find_return_mismatches(
    prices: DataFrame, returns: DataFrame, tolerance: float = RETURN_TOLERANCE
) -> DataFrame:
    """Find delivered returns that don't match those computed from prices within ``tolerance``."""
    delivered = F.col("delivered_return")
    expected = F.col("expected_return")
    joined = returns.withColumnRenamed("daily_return", "delivered_return").join(
        daily_returns(prices).withColumnRenamed("daily_return", "expected_return"),
        list(TICKER_DATE_KEY),
    )
    is_mismatch = (delivered.isNull() != expected.isNull()) | (
        F.abs(delivered - expected) > tolerance
    )
    return joined.where(is_mismatch).select("trade_date", "ticker", delivered, expected)


def find_summary_inconsistencies(summary: DataFrame) -> DataFrame:
    """Return one row per ticker and ``problem`` where the summary metrics are inconsistent.

    The total return is checked against the start and end prices, allowing for rounding to cents.
    """
    start_price = F.col("start_price")
    end_price = F.col("end_price")
    total_return = F.col("total_return")
    tolerance = _HALF_CENT * (
        1 + F.abs(1 + total_return)
    ) + 10.0**-RATIO_DECIMALS * F.abs(start_price)
    checks = {
        "ends_before_start": F.col("end_date") < F.col("start_date"),
        "too_many_days": F.col("trading_days")
        > F.abs(F.datediff("end_date", "start_date")) + 1,
        "return_against_prices": F.abs(start_price * (1 + total_return) - end_price)
        > tolerance,
        "negative_volatility": F.col("annual_vol") < 0,
        "drawdown_too_shallow": (start_price > 0)
        & (F.col("max_drawdown") > F.least(total_return, F.lit(0.0))),
    }
    findings = summary.withColumns(checks).unpivot(
        "ticker", list(checks), "problem", "found"
    )
    return findings.where("found").drop("found")


def validate_price_lines(lines: DataFrame) -> DataFrame:
    """Parse price lines into typed columns and record any row-level violation in ``fault``.

    ``fault`` is the first of ``bad_shape``, ``bad_date``, ``bad_ticker``, ``no_price`` and
    ``bad_price`` that applies, or null for a valid line.
    """
    price = F.col("close_price")
    ticker = F.col("ticker")
    violation = (
        F.when(F.col("reason") == "bad_shape", "bad_shape")
        .when(F.col("trade_date").isNull(), "bad_date")
        .when(ticker.isNull() | (F.length(ticker) > MAX_TICKER_LENGTH), "bad_ticker")
        .when(price.isNull() & F.col("readable"), "no_price")
        .when(price.isNull() | _is_out_of_range(PRICES), "bad_price")
    )
    return parse_lines(lines, PRICES).select(
        *lines.columns, *PRICES.columns, violation.alias("fault")
    )


def classify_load_outcomes(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Determine the outcome of appending each price line to the ``stored`` prices.

    Replaces ``fault`` with ``outcome``: the first of the line's fault, ``already_stored`` and
    ``repeated`` that applies, otherwise ``loaded``. Lines that have not been through
    ``validate_price_lines`` are validated first.
    """
    if "fault" not in lines.columns:
        lines = validate_price_lines(lines)
    # Union the stored keys as rows with a null line_id so that a single pass resolves every key.
    is_stored_row = F.col("line_id").isNull()
    line_id = F.col("line_id")
    key_aggregates = [
        F.bool_or(is_stored_row).alias("is_stored"),
        F.min(F.when(F.col("fault").isNull(), line_id)).alias("first_line"),
    ]
    combined = lines.unionByName(
        stored.select(*TICKER_DATE_KEY), allowMissingColumns=True
    )
    outcome = F.coalesce(
        "fault",
        F.when(F.col("is_stored"), "already_stored")
        .when(line_id > F.col("first_line"), "repeated")
        .otherwise("loaded"),
    )
    return (
        with_group_aggregates(
            combined, TICKER_DATE_KEY, key_aggregates, salt_by=["line_id"]
        )
        .where(~is_stored_row)
        .select(*lines.drop("fault").columns, outcome.alias("outcome"))
    )


def _is_out_of_range(layout: Layout) -> Column:
    return reduce(
        or_,
        [F.abs(field.name) >= field.limit for field in layout.fields if field.limit],
    )


def _violation_conditions(layout: Layout) -> dict[str, Column]:
    rules = {
        "null_key": reduce(or_, [F.col(name).isNull() for name in layout.key]),
        "ticker_too_long": F.length("ticker") > MAX_TICKER_LENGTH,
        "out_of_range": _is_out_of_range(layout),
    }
    if layout is PRICES:
        rules["null_price"] = F.col("close_price").isNull()
    readable = F.col("readable")
    return {"unreadable": ~readable} | {
        rule: readable & is_violated for rule, is_violated in rules.items()
    }
