"""Data quality checks for stored prices, delivered files, raw quotes and portfolio settings."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.series import stack
from tidemark.plans.load import screen_quotes
from tidemark.quality import deliveries, portfolios, prices, quotes
from tidemark.queries import sql_parts as sql
from tidemark.queries.loads import delivered_summaries
from tidemark.queries.returns import daily_returns
from tidemark.runtime import new_run_folder
from tidemark.sources.deliveries import load_rows
from tidemark.sources.layouts import LAYOUTS, PRICES, RETURNS
from tidemark.sources.tables import read_portfolios, read_prices, read_quotes
from tidemark.sources.text_lines import read_delivery


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range of each stored series."""
    return prices.series_coverage(read_prices(spark, data_dir))


SERIES_COVERAGE_SQL = f"""
    WITH {sql.STORED_CTES}
    SELECT ticker, count(*) AS trading_days, count(close_price) AS priced_days,
           min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM prices GROUP BY ALL
"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per ticker, including rows with a missing price."""
    return series_coverage(spark, data_dir).select("ticker", "trading_days")


ROW_COUNTS_SQL = f"SELECT ticker, trading_days FROM ({SERIES_COVERAGE_SQL})"


def date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last stored date for each ticker."""
    return series_coverage(spark, data_dir).select("ticker", "first_date", "last_date")


DATE_RANGES_SQL = f"SELECT ticker, first_date, last_date FROM ({SERIES_COVERAGE_SQL})"


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in the shared trading calendar where a ticker has no price."""
    return prices.find_calendar_gaps(read_prices(spark, data_dir))


CALENDAR_GAPS_SQL = f"""
    WITH {sql.STORED_CTES},
    spans AS (
        SELECT ticker, lag(trade_date) OVER ({sql.TICKER_WINDOW}) AS low, trade_date AS high FROM priced
    )
    SELECT s.ticker, min(c.trade_date) AS gap_start, max(c.trade_date) AS gap_end,
           count(*) AS missing_days, count(*) - count(p.ticker) AS absent_days
    FROM spans s
    JOIN (SELECT DISTINCT trade_date FROM prices) c ON c.trade_date > low AND c.trade_date < high
    LEFT JOIN prices p ON p.ticker = s.ticker AND p.trade_date = c.trade_date
    GROUP BY s.ticker, high
"""


def stale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged stored prices, which understate volatility."""
    return prices.find_stale_runs(read_prices(spark, data_dir))


STALE_PRICES_SQL = f"""
    WITH {sql.STORED_CTES},
    runs AS (
        SELECT *, max(trade_date) OVER (PARTITION BY ticker) AS final_date,
               row_number() OVER ({sql.TICKER_WINDOW})
                   - row_number() OVER (PARTITION BY ticker, close_price ORDER BY trade_date) AS run
        FROM priced
    )
    SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS days,
           close_price, max(trade_date) = max(final_date) AS ongoing
    FROM runs GROUP BY ticker, close_price, run HAVING count(*) >= 5
"""


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily returns far outside the ticker's recent volatility (likely price errors)."""
    return prices.find_return_outliers(daily_returns(spark, data_dir))


RETURN_OUTLIERS_SQL = f"""
    WITH {sql.STORED_CTES},
    checked AS (
        SELECT *, list(daily_return) OVER (
            {sql.TICKER_WINDOW} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
        ) AS recent
        FROM moves
    )
    SELECT trade_date, ticker, daily_return,
           (daily_return - list_avg(recent)) / list_stddev_pop(recent) AS z_score
    FROM checked WHERE len(recent) = 30 AND list_unique(recent) > 1 AND abs(z_score) > 6
"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes several times higher or lower than both adjacent closes (likely unit errors)."""
    return prices.find_price_spikes(read_prices(spark, data_dir))


PRICE_SPIKES_SQL = f"""
    WITH {sql.STORED_CTES}
    SELECT *, lag(close_price) OVER days AS close_before, lead(close_price) OVER days AS close_after
    FROM priced WHERE close_price > 0 WINDOW days AS ({sql.TICKER_WINDOW})
    QUALIFY close_before + close_after NOTNULL
        AND (close_price > 5 * greatest(close_before, close_after)
             OR 5 * close_price < least(close_before, close_after))
"""


def monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ticker's monthly day counts and returns against its summary."""
    return prices.reconcile_monthly_returns(read_prices(spark, data_dir))


MONTHLY_RECONCILIATION_SQL = f"""
    WITH {sql.STORED_CTES},
    from_months AS (
        SELECT ticker, sum(trading_days)::BIGINT AS monthly_days,
               coalesce(product(1 + compound_monthly_return), 1) - 1 AS compounded_return
        FROM ({sql.months("moves")}) GROUP BY ALL
    ),
    from_closes AS (
        SELECT ticker, count(*) AS summary_days, arg_min(close_price, trade_date) AS opening,
               {sql.change("arg_max(close_price, trade_date)", "opening")} AS total_return
        FROM priced GROUP BY ticker
    )
    SELECT ticker, monthly_days, summary_days, monthly_days - (summary_days - 1) AS extra_days,
           compounded_return, total_return,
           (abs(compounded_return - total_return) <= 0.0002 * (1 + abs(total_return))) IS true
               AS agrees
    FROM from_months JOIN from_closes USING (ticker)
"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered lines that violate each declared constraint of the three tables."""
    return stack(
        deliveries.count_constraint_violations(
            read_delivery(spark, data_dir, layout), layout
        )
        for layout in LAYOUTS
    )


def _series_rule_inputs_sql(table: str, lines: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, f2 AS ticker, f1 || f2 AS full_key, f3 ISNULL AS no_amount,
               abs({sql.as_number("f3")}) >= 1e6 AS too_large,
               is_whole AND (f1 ISNULL OR {sql.as_date("f1")} NOTNULL)
                   AND (f3 ISNULL OR {sql.as_number("f3")} NOTNULL) AS readable
        FROM ({sql.split_lines(lines, 3)})
    """


CONSTRAINT_VIOLATIONS_SQL = f"""
    WITH {sql.DELIVERED_CTES},
    lines AS (
        {_series_rule_inputs_sql("stock_prices", "price_csv")}
        UNION ALL {_series_rule_inputs_sql("stock_returns", "return_csv")}
        UNION ALL
        SELECT 'portfolio_summary', ticker, ticker, false,
               greatest(abs(start_price), abs(end_price)) >= 1e6
                   OR greatest(abs(total_return), abs(annual_vol), abs(max_drawdown)) >= 1e4,
               readable
        FROM summary_lines
    ),
    counts AS (
        SELECT table_name, count(*) FILTER (NOT readable) AS unreadable,
               count(*) FILTER (readable AND full_key ISNULL) AS null_key,
               count(*) FILTER (readable AND no_amount) AS null_price,
               count(*) FILTER (readable AND length(ticker) > 10) AS ticker_too_long,
               count(*) FILTER (readable AND too_large) AS out_of_range,
               count(full_key) FILTER (readable) - count(DISTINCT full_key) FILTER (readable)
                   AS repeated_key
        FROM unnest(['stock_prices', 'stock_returns', 'portfolio_summary']) AS tables(table_name)
        LEFT JOIN lines USING (table_name) GROUP BY table_name
    )
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME rule VALUE violations)
    WHERE rule <> 'null_price' OR table_name = 'stock_prices'
"""


def _read_delivered_series(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load_rows(read_delivery(spark, data_dir, layout), layout)
        for layout in (PRICES, RETURNS)
    ]


def prices_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join delivered prices to delivered returns on trade date and ticker."""
    return deliveries.prices_with_returns(*_read_delivered_series(spark, data_dir))


PRICES_WITH_RETURNS_SQL = f"""
    WITH {sql.DELIVERED_CTES}
    SELECT p.*, r.ticker NOTNULL AS has_return, daily_return
    FROM loaded_prices p LEFT JOIN loaded_returns r USING (trade_date, ticker)
"""


def missing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the returns missing from each ticker's delivery, based on its delivered price dates."""
    return deliveries.missing_returns(*_read_delivered_series(spark, data_dir))


MISSING_RETURNS_SQL = f"""
    SELECT ticker, count(*) AS price_rows, count(*) FILTER (has_return) AS return_rows,
           price_rows - 1 - return_rows AS missing,
           price_rows - 1 - count(daily_return) AS missing_returns
    FROM ({PRICES_WITH_RETURNS_SQL}) GROUP BY ticker
"""


def return_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered returns that differ from those recomputed from the delivered prices."""
    return deliveries.find_return_mismatches(*_read_delivered_series(spark, data_dir))


RETURN_MISMATCHES_SQL = f"""
    WITH {sql.DELIVERED_CTES}
    SELECT trade_date, ticker, r.daily_return AS delivered_return, p.daily_return AS expected_return
    FROM ({sql.padded_returns("loaded_prices")}) p JOIN loaded_returns r USING (trade_date, ticker)
    WHERE (delivered_return ISNULL) <> (expected_return ISNULL)
       OR abs(delivered_return - expected_return) > 0.0000015
"""


def summary_inconsistencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered summaries with inconsistent dates, prices or ratios."""
    return deliveries.find_summary_inconsistencies(delivered_summaries(spark, data_dir))


SUMMARY_INCONSISTENCIES_SQL = f"""
    WITH {sql.DELIVERED_CTES},
    findings AS (
        SELECT ticker, end_date < start_date AS ends_before_start,
               trading_days > abs(end_date - start_date) + 1 AS too_many_days,
               abs(start_price * (1 + total_return) - end_price)
                   > 0.005 * (1 + abs(1 + total_return)) + 0.0001 * abs(start_price)
                   AS return_against_prices,
               annual_vol < 0 AS negative_volatility,
               start_price > 0 AND max_drawdown > least(total_return, 0) AS drawdown_too_shallow
        FROM loaded_summary
    )
    SELECT ticker, problem
    FROM (UNPIVOT findings ON COLUMNS(* EXCLUDE (ticker)) INTO NAME problem VALUE found) WHERE found
"""


def quarantined_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw quotes, write the accepted and quarantined rows, and return the latter."""
    _, quarantined_df = screen_quotes(
        read_quotes(spark, data_dir), new_run_folder(spark, "quotes")
    )
    return quarantined_df.select("quote_id", "ticker", "trade_date", "reason")


QUARANTINED_QUOTES_SQL = """
    SELECT DISTINCT quote_id, ticker, trade_date,
           CASE WHEN coalesce(ticker, '') = '' THEN 'no_ticker'
                WHEN length(ticker) > 10 THEN 'ticker_too_long'
                WHEN adj_close ISNULL OR NOT isfinite(adj_close) THEN 'no_close'
                WHEN adj_close <= 0 THEN 'not_positive'
                WHEN isfinite(adj_high) AND adj_close > adj_high THEN 'outside_range'
                WHEN isfinite(adj_low) AND adj_close < adj_low THEN 'outside_range'
           END AS reason
    FROM quote_feed WHERE reason NOTNULL
"""


def close_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close prices that the source revised after the trading session ended."""
    return quotes.close_revisions(read_quotes(spark, data_dir))


CLOSE_REVISIONS_SQL = f"""
    WITH {sql.FEED_CTES},
    late AS (
        SELECT *, {sql.even("adj_close", 4)} AS price,
               price <> lag(price) OVER (
                   PARTITION BY ticker, trade_date ORDER BY fetched_at, quote_id
               ) AS revised
        FROM usable WHERE fetched_at >= trade_date + TIME '21:00'
    )
    SELECT ticker, trade_date, count(*) FILTER (revised) AS revisions,
           first(price ORDER BY fetched_at, quote_id) AS first_price,
           last(price ORDER BY fetched_at, quote_id) AS final_price,
           max(fetched_at) FILTER (revised) AS revised_at
    FROM late GROUP BY ticker, trade_date HAVING revisions > 0
"""


def portfolio_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each portfolio's tickers and date range against the stored prices."""
    prices_df = read_prices(spark, data_dir)
    return portfolios.check_portfolio_readiness(
        read_portfolios(spark, data_dir), prices_df
    )


PORTFOLIO_READINESS_SQL = f"""
    WITH {sql.STORED_CTES}, {sql.MEMBERS_CTE},
    found AS (
        SELECT portfolio_id, ticker, count(trade_date) AS stored,
               count(close_price) FILTER ({sql.IN_PERIOD}) AS usable
        FROM members LEFT JOIN prices USING (ticker) GROUP BY ALL
    )
    SELECT portfolio_id, coalesce(len(any_value(tickers)), 0) AS entries, count(ticker) AS members,
           coalesce(list(ticker ORDER BY ticker) FILTER (stored = 0), []) AS unknown_tickers,
           coalesce(list(ticker ORDER BY ticker) FILTER (stored > 0 AND usable = 0), [])
               AS unpriced_tickers,
           coalesce(min(usable) > 0, false) AS ready
    FROM portfolios LEFT JOIN found USING (portfolio_id) GROUP BY portfolio_id
"""
