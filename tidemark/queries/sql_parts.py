"""Shared SQL expressions and CTEs for the DuckDB versions of the queries."""


def even(value: str, scale: int) -> str:
    """Build SQL that rounds ``value`` to ``scale`` decimal places, ties to even."""
    return f"(round_even(({value}) * 1e{scale}, 0) / 1e{scale} + 0e0)"


def round_half_up(value: str, scale: int) -> str:
    """Build SQL that rounds ``value`` to ``scale`` decimal places, ties away from zero."""
    return f"(round(({value}) * 1e{scale}) / 1e{scale} + 0e0)"


def change(value: str, base: str) -> str:
    """Build SQL for the relative change from ``base`` to ``value``."""
    return f"(({value}) - ({base})) / nullif({base}, 0)"


def is_positive(value: str) -> str:
    """Build a predicate that checks whether ``value`` is finite and positive."""
    return f"({value} > 0 AND isfinite({value}))"


def format_currency(amount: str, scale: int) -> str:
    """Build SQL that formats ``amount`` with a dollar sign and thousands separators."""
    return f"if({amount} < 0, '-$', '$') || format('{{:,.{scale}f}}', abs({amount}))"


def format_percent(ratio: str, scale: int) -> str:
    """Build SQL that formats ``ratio`` as a percentage."""
    return f"format('{{:.{scale}f}}%', {ratio} * 100)"


def label(ratio: str) -> str:
    """Build SQL that labels ``ratio`` as a gain or a loss."""
    return f"CASE WHEN {ratio} >= 0 THEN 'gain' WHEN {ratio} < 0 THEN 'loss' END"


def padded_returns(table: str, series_key: str = "ticker") -> str:
    """Build a query that adds ``daily_return`` to a price table, using forward-filled prices."""
    window = f"PARTITION BY {series_key} ORDER BY trade_date"
    daily_return = even(f"filled / nullif(lag(filled) OVER ({window}), 0) - 1", 6)
    return f"""
        SELECT * EXCLUDE (filled), {daily_return} AS daily_return
        FROM (SELECT *, last_value(close_price IGNORE NULLS) OVER ({window}) AS filled FROM {table})
    """


def drawdowns(table: str) -> str:
    """Build a query that adds ``peak_price`` and ``drawdown`` to a price table."""
    return f"""
        SELECT *, {round_half_up(change("close_price", "peak_price"), 6)} AS drawdown
        FROM (SELECT *, max(close_price) OVER ({TICKER_WINDOW}) AS peak_price FROM {table})
    """


def summaries(table: str, series_key: str = "ticker") -> str:
    """Build a query for the summary statistics of each series in a price table."""
    first = "arg_min(close_price, trade_date)"
    last = "arg_max(close_price, trade_date)"
    volatility = "stddev_samp(close_price / nullif(previous, 0) - 1) * sqrt(252)"
    return f"""
        SELECT {series_key}, min(trade_date) AS start_date, max(trade_date) AS end_date,
               {even(first, 2)} AS start_price, {even(last, 2)} AS end_price,
               {even(change(last, first), 4)} AS total_return, {even(volatility, 4)} AS annual_vol,
               {even(f"min({change('close_price', 'peak')})", 4)} AS max_drawdown,
               count(*) AS trading_days
        FROM (
            SELECT {series_key}, trade_date, close_price,
                   lag(close_price) OVER days AS previous, max(close_price) OVER days AS peak
            FROM {table} WHERE close_price NOTNULL
            WINDOW days AS (PARTITION BY {series_key} ORDER BY trade_date)
        )
        GROUP BY {series_key}
    """


def months(table: str) -> str:
    """Build a query that aggregates a table of non-null returns by month and ticker."""
    return f"""
        SELECT {MONTH} AS year_month, ticker, count(*) AS trading_days,
               {MEAN_RETURN} AS avg_daily_return, {compound_return()} AS compound_monthly_return,
               {round_half_up("stddev_pop(daily_return) * sqrt(252)", 6)} AS monthly_vol_annualised
        FROM {table} GROUP BY 1, 2
    """


def years(table: str) -> str:
    """Build a query for the annual returns of each ticker in a price table."""
    first = "arg_min_null(close_price, trade_date)"
    last = "arg_max_null(close_price, trade_date)"
    return f"""
        SELECT {YEAR} AS yr, ticker, {round_half_up(change(last, first), 4)} AS annual_return
        FROM {table} GROUP BY 1, 2
    """


def compound_return(window: str = "") -> str:
    """Build SQL for the compound return of a group, or over ``window`` if given."""
    over_clause = f"OVER ({window})" if window else ""
    return round_half_up(
        f"exp(sum(ln(if(daily_return > -1, 1 + daily_return, NULL))) {over_clause}) - 1",
        6,
    )


def whole_history_correlations(table: str, group_key: str = "0") -> str:
    """Build a query for ``correlation`` per ``grp`` and ticker pair, from non-null returns."""
    covariance = "avg(a.daily_return * b.daily_return) - min(a.centre * b.centre)"
    return f"""
        WITH scaled AS (
            SELECT {group_key} AS grp, trade_date, ticker, daily_return,
                   avg(daily_return) OVER own AS centre,
                   if(min(daily_return) OVER own < max(daily_return) OVER own,
                      stddev_pop(daily_return) OVER own, NULL) AS spread
            FROM {table} WINDOW own AS (PARTITION BY {group_key}, ticker)
        )
        SELECT grp, a.ticker AS ticker_a, b.ticker AS ticker_b,
               {round_half_up(f"({covariance}) / min(a.spread * b.spread)", 4)} AS correlation
        FROM scaled a JOIN scaled b USING (grp, trade_date)
        WHERE a.ticker < b.ticker GROUP BY ALL
    """


def table_sizes(prices: str, returns: str, summary: str) -> str:
    """Build a query that counts rows, distinct tickers and rows with nulls in each table."""
    tables = {
        "stock_prices": prices,
        "stock_returns": returns,
        "portfolio_summary": summary,
    }
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT ticker) AS tickers,
               count(*) - (SELECT count(*) FROM {table} WHERE COLUMNS(*) NOTNULL) AS incomplete
        FROM {table}
        """ for name, table in tables.items())


def split_lines(table: str, num_fields: int) -> str:
    """Build a query that parses CSV lines into unquoted fields ``f1``, ``f2``, ...

    Headers are skipped. ``is_whole`` flags well-formed lines with exactly ``num_fields`` fields.
    """
    pattern = ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * num_fields)
    raw_fields = ", ".join(
        f"regexp_extract(line_text, '^{pattern}$', {n}) AS r{n}"
        for n in _one_to_n(num_fields)
    )
    fields = ", ".join(
        f"""nullif(if(r{n} ^@ '"', replace(r{n}[2:-2], '""', '"'), r{n}), '') AS f{n}"""
        for n in _one_to_n(num_fields)
    )
    return f"""
        SELECT line_id, file_id, regexp_full_match(line_text, '{pattern}') AS is_whole, {fields}
        FROM (SELECT *, {raw_fields} FROM {table} WHERE line_no > 1)
    """


def as_date(field: str) -> str:
    """Build SQL that casts ``field`` to a date, or null if it is not a valid YYYY-MM-DD date."""
    is_date = rf"regexp_full_match({field}, '\d{{4}}-\d\d-\d\d') AND {field} >= '0001'"
    return f"if({is_date}, try_cast({field} AS DATE), NULL)"


def as_number(field: str) -> str:
    """Build SQL that casts ``field`` to a double, or null if it is not a decimal number."""
    is_number = (
        rf"regexp_full_match({field}, '[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?')"
    )
    return f"if({is_number}, try_cast({field} AS DOUBLE), NULL)"


def as_integer(field: str) -> str:
    """Build SQL that casts ``field`` to a bigint, or null if it is not an integer literal."""
    return rf"if(regexp_full_match({field}, '[-+]?\d+'), try_cast({field} AS BIGINT), NULL)"


def valid_series_lines(table: str, value_col: str) -> str:
    """Build a query that parses delivered price or return files into valid, typed rows."""
    return f"""
        SELECT line_id, {as_date("f1")} AS trade_date, f2 AS ticker, {as_number("f3")} AS {value_col}
        FROM ({split_lines(table, 3)})
        WHERE is_whole AND trade_date NOTNULL AND ticker NOTNULL
          AND (f3 ISNULL OR isfinite({value_col}))
    """


def _one_to_n(n: int) -> range:
    return range(1, n + 1)


def _deduplicate_lines(lines_sql: str, key: str) -> str:
    return f"""
        SELECT * EXCLUDE (line_id) FROM ({lines_sql})
        QUALIFY line_id = min(line_id) OVER (PARTITION BY {key})
    """


TICKER_WINDOW = "PARTITION BY ticker ORDER BY trade_date"
ROLLING_30_WINDOW = f"{TICKER_WINDOW} ROWS 29 PRECEDING"
MONTH = "left(trade_date::VARCHAR, 7)"
YEAR = "left(trade_date::VARCHAR, 4)"
IN_PERIOD = "coalesce(trade_date >= period_start, true) AND coalesce(trade_date < period_end, true)"
MEAN_RETURN = (
    "round(sum(daily_return::DECIMAL(30, 12) * 1000000)::DOUBLE / count(*)) / 1e6 + 0e0"
)
ROLLING_VOL = round_half_up(
    f"stddev_pop(daily_return) OVER ({ROLLING_30_WINDOW}) * sqrt(252)", 6
)

# prices: all rows; priced: non-null closes; daily: prices with returns; moves: non-null returns.
STORED_CTES = f"""
    prices AS (
        SELECT trade_date, ticker, if(isfinite(close_price), close_price, NULL) AS close_price
        FROM stock_prices
    ),
    priced AS (FROM prices WHERE close_price NOTNULL),
    daily AS ({padded_returns("prices")}),
    moves AS (SELECT trade_date, ticker, daily_return FROM daily WHERE daily_return NOTNULL)
"""

# usable: deduplicated quotes with a ticker and a finite close; closes: latest per ticker and day.
FEED_CTES = f"""
    usable AS (SELECT DISTINCT * FROM quote_feed WHERE ticker NOTNULL AND isfinite(adj_close)),
    closes AS (
        SELECT DISTINCT ON (trade_date, ticker)
               trade_date, ticker, {even("adj_close", 4)} AS close_price, quote_id, fetched_at
        FROM usable ORDER BY fetched_at DESC, quote_id DESC
    )
"""

MEMBERS_CTE = """
    members AS (
        SELECT DISTINCT portfolio_id, start_date AS period_start, end_date AS period_end, ticker
        FROM (SELECT *, unnest(tickers) AS ticker FROM portfolios) WHERE ticker NOTNULL
    )
"""

# summary_lines: all parsed summary lines; loaded_*: a delivery's validated, deduplicated tables.
DELIVERED_CTES = f"""
    summary_lines AS (
        SELECT line_id, f1 AS ticker, {as_date("f2")} AS start_date, {as_date("f3")} AS end_date,
               {as_number("f4")} AS start_price, {as_number("f5")} AS end_price,
               {as_number("f6")} AS total_return, {as_number("f7")} AS annual_vol,
               {as_number("f8")} AS max_drawdown, {as_integer("f9")} AS trading_days,
               [start_price, end_price, total_return, annual_vol, max_drawdown] AS amounts,
               is_whole AND list_count([f2, f3, f4, f5, f6, f7, f8, f9])
                   = list_count([start_date, end_date]) + list_count(amounts)
                     + list_count([trading_days]) AS readable
        FROM ({split_lines("summary_csv", 9)})
    ),
    valid_summaries AS (
        SELECT * EXCLUDE (amounts, readable) FROM summary_lines
        WHERE readable AND ticker NOTNULL AND NOT list_has_any(amounts, ['inf', '-inf']::DOUBLE[])
    ),
    loaded_summary AS ({_deduplicate_lines("FROM valid_summaries", "ticker")}),
    loaded_prices AS (
        {_deduplicate_lines(valid_series_lines("price_csv", "close_price"), "trade_date, ticker")}
    ),
    loaded_returns AS (
        {_deduplicate_lines(valid_series_lines("return_csv", "daily_return"), "trade_date, ticker")}
    ),
    loaded_moves AS (FROM loaded_returns WHERE daily_return NOTNULL)
"""
