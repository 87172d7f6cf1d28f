"""Queries that detect unadjusted splits and adjust close prices for splits and dividends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import corporate_actions
from tidemark.operators.series import stack
from tidemark.plans.prepare import adjust_prices
from tidemark.queries import sql_parts as sql
from tidemark.runtime import new_run_folder
from tidemark.sources.tables import read_actions, read_table, read_vendor_prices

_PRICE_TABLES = ("stock_prices", "vendor_prices")

_CORPORATE_ACTIONS_CTE = """
    notices AS (
        FROM (SELECT DISTINCT * FROM corporate_actions)
        QUALIFY action_id = max(action_id) OVER (PARTITION BY ticker, ex_date)
    )
"""


def _splits_sql(table: str) -> str:
    return f"""
        WITH {_CORPORATE_ACTIONS_CTE},
        jumps AS (
            SELECT ticker, trade_date, lag(trade_date) OVER days AS previous_date,
                   lag(close_price) OVER days / close_price AS jump,
                   median(close_price) OVER (days ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
                       / median(close_price) OVER (days ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
                       AS level_shift
            FROM {table} WHERE {sql.is_positive("close_price")} WINDOW days AS ({sql.TICKER_WINDOW})
        ),
        announcements AS (
            SELECT j.ticker, trade_date, jump, level_shift,
                   coalesce(product(split_ratio), 1) AS total
            FROM jumps j LEFT JOIN (FROM notices WHERE {sql.is_positive("split_ratio")}) n
                ON n.ticker = j.ticker AND ex_date > previous_date AND ex_date <= trade_date
            GROUP BY ALL
        )
        FROM (
            SELECT '{table}' AS table_name, ticker, trade_date,
                   unnest(CASE WHEN total <> 1 THEN [total] ELSE
                       flatten([[n, 1 / n] FOR n IN {list(corporate_actions.COMMON_SPLIT_RATIOS)}])
                   END) AS split_ratio,
                   total <> 1 AS announced, jump, level_shift
            FROM announcements
        )
        WHERE (split_ratio <= 0.8 OR split_ratio >= 1.25)
          AND jump / split_ratio BETWEEN 0.9 AND 1.1
          AND level_shift / split_ratio BETWEEN 0.8 AND 1.2
    """


def unadjusted_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persistent price jumps that match a split the source did not adjust for."""
    actions_df = read_actions(spark, data_dir)

    def detect_splits(table: str) -> DataFrame:
        splits_df = corporate_actions.detect_unadjusted_splits(
            read_table(spark, data_dir, table), actions_df
        )
        return splits_df.select(F.lit(table).alias("table_name"), "*")

    return stack(map(detect_splits, _PRICE_TABLES))


UNADJUSTED_SPLITS_SQL = " UNION ALL ".join(
    f"({_splits_sql(table)})" for table in _PRICE_TABLES
)


def adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust vendor closes for missed splits and for dividends, then write and read them back."""
    prices_df = read_vendor_prices(spark, data_dir)
    actions_df = read_actions(spark, data_dir)
    return adjust_prices(prices_df, actions_df, new_run_folder(spark, "adjusted"))


ADJUSTED_PRICES_SQL = f"""
    WITH {_CORPORATE_ACTIONS_CTE},
    repaired AS (
        SELECT p.*, coalesce(product(1 / split_ratio), 1) AS split_factor
        FROM vendor_prices p LEFT JOIN (FROM ({_splits_sql("vendor_prices")}) WHERE announced) s
            ON s.ticker = p.ticker AND s.trade_date > p.trade_date
        GROUP BY ALL
    ),
    traded AS (
        SELECT *, max(trade_date) OVER (PARTITION BY ticker) AS last_date
        FROM repaired WHERE {sql.is_positive("close_price")}
    ),
    payments AS (
        SELECT n.ticker, ex_date, 1 - dividend / (close_price * split_factor) AS kept
        FROM notices n ASOF JOIN traded t ON n.ticker = t.ticker AND ex_date > trade_date
        WHERE dividend > 0 AND dividend < close_price * split_factor AND ex_date <= last_date
    )
    SELECT trade_date, ticker,
           if(isfinite(close_price), close_price * split_factor * dividend_factor, NULL)
               AS close_price,
           split_factor, dividend_factor
    FROM (
        SELECT r.*, coalesce(product(kept), 1) AS dividend_factor
        FROM repaired r LEFT JOIN payments d ON d.ticker = r.ticker AND ex_date > trade_date
        GROUP BY ALL
    )
"""
