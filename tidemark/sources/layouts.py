"""Table schemas and keys, plus CSV headers and value limits for delivered tables."""

from dataclasses import dataclass, replace

# Declared limits: maximum ticker length and exclusive upper bounds on absolute values.
MAX_TICKER_LENGTH = 10
PRICE_LIMIT = 1e6
RETURN_LIMIT = 1e6
RATIO_LIMIT = 1e4


@dataclass(frozen=True)
class CsvField:
    """A table column and its CSV header name."""

    name: str
    data_type: str
    header: str
    limit: float | None = None


@dataclass(frozen=True)
class Layout:
    """A table's schema and key, its CSV file name, and the raw line table for its deliveries."""

    table: str
    file_name: str
    line_table: str
    key: tuple[str, ...]
    fields: tuple[CsvField, ...]

    def fields_of(self, *data_types: str) -> list[CsvField]:
        """Return the fields with any of the given data types."""
        return [field for field in self.fields if field.data_type in data_types]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def file_schema(self) -> str:
        return ", ".join(f"`{field.header}` {field.data_type}" for field in self.fields)


PRICES = Layout(
    table="stock_prices",
    file_name="stock_prices.csv",
    line_table="price_csv",
    key=("ticker", "trade_date"),
    fields=(
        CsvField("trade_date", "date", "Date"),
        CsvField("ticker", "string", "Ticker"),
        CsvField("close_price", "double", "Close_Price", PRICE_LIMIT),
    ),
)

RETURNS = Layout(
    table="stock_returns",
    file_name="stock_returns.csv",
    line_table="return_csv",
    key=("ticker", "trade_date"),
    fields=(
        CsvField("trade_date", "date", "Date"),
        CsvField("ticker", "string", "Ticker"),
        CsvField("daily_return", "double", "Daily_Return", RETURN_LIMIT),
    ),
)

SUMMARY = Layout(
    table="portfolio_summary",
    file_name="stock_summary.csv",
    line_table="summary_csv",
    key=("ticker",),
    fields=(
        CsvField("ticker", "string", "Ticker"),
        CsvField("start_date", "date", "Start Date"),
        CsvField("end_date", "date", "End Date"),
        CsvField("start_price", "double", "Start Price ($)", PRICE_LIMIT),
        CsvField("end_price", "double", "End Price ($)", PRICE_LIMIT),
        CsvField("total_return", "double", "Total Return", RATIO_LIMIT),
        CsvField("annual_vol", "double", "Annual Volatility", RATIO_LIMIT),
        CsvField("max_drawdown", "double", "Max Drawdown", RATIO_LIMIT),
        CsvField("trading_days", "bigint", "Trading Days"),
    ),
)

LAYOUTS = (PRICES, RETURNS, SUMMARY)


def _with_download_key(layout: Layout) -> Layout:
    id_field = CsvField("download_id", "bigint", "Download")
    return replace(
        layout, key=(id_field.name, *layout.key), fields=(id_field, *layout.fields)
    )


# Converted downloads may overlap, so their files also include each row's download ID.
DOWNLOAD_PRICES = _with_download_key(PRICES)
DOWNLOAD_RETURNS = _with_download_key(RETURNS)


@dataclass(frozen=True)
class TableSpec:
    """Definition of a warehouse table that is partitioned by ``trade_date`` and supports upserts.

    If ``describes`` names another table, replacing that table invalidates this one.
    """

    table: str
    schema: str
    key: tuple[str, ...]
    is_bucketed: bool = False
    describes: str | None = None


RESULTS = TableSpec(
    "daily_results",
    f"{PRICES.schema}, daily_return double, drawdown double",
    PRICES.key,
    is_bucketed=True,
)

# ``trade_date`` is the period start date; ``priced_on`` is the date of the closing price.
PERIOD_ENDS = TableSpec(
    "period_ends",
    f"{PRICES.schema}, priced_on date",
    PRICES.key,
    describes=PRICES.table,
)

JOURNAL = TableSpec(
    "merge_journal",
    "delivery int, ticker string, trade_date date, outcome string, old_price double, "
    "close_price double, quote_id bigint, fetched_at timestamp_ntz, offer_id bigint, "
    "offered_price double",
    (*PRICES.key, "offer_id", "delivery"),
    describes=PRICES.table,
)

LEDGER = TableSpec(
    "line_ledger",
    "trade_date date, ticker string, line_id bigint, digest bigint",
    (*PRICES.key, "line_id", "digest"),
)

# ``trade_date`` is the date used for partitioning; for an invalid line it is not the line's own.
QUARANTINE = TableSpec(
    "quarantine",
    "line_id bigint, file_id bigint, line_no int, line_text string, reason string, trade_date date",
    ("line_id", "trade_date", "line_text"),
)

DATE_PARTITIONED_TABLES = {
    spec.table: spec
    for spec in (
        *[
            TableSpec(layout.table, layout.schema, layout.key, is_bucketed=True)
            for layout in (PRICES, RETURNS)
        ],
        RESULTS,
        PERIOD_ENDS,
        JOURNAL,
        LEDGER,
        QUARANTINE,
    )
}
