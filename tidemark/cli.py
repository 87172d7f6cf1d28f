"""Command-line interface: ``python -m tidemark <command> ...``."""

import argparse
import datetime as dt
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.corrections import accepted
from tidemark.plans import analyse, load, prepare, publish, updates, views
from tidemark.plans.backtest import backtest_rebalancing
from tidemark.plans.correlation_store import CorrelationStore
from tidemark.plans.export_generations import export_changes, publish_exports
from tidemark.plans.named_queries import export_named_queries, run_query
from tidemark.plans.price_store import PriceStore, open_store
from tidemark.plans.refresh import FullRefresh
from tidemark.plans.sql_functions import offer_functions
from tidemark.plans.warehouse_update import WarehouseUpdate
from tidemark.queries.directory import discover_queries
from tidemark.runtime import start_session
from tidemark.sources.dated_tables import PERIOD_MONTHS, Partitioning, bucketed_joins
from tidemark.sources.generations import GenerationStore
from tidemark.sources.layouts import PRICES, RETURNS
from tidemark.sources.parquet import write_and_count
from tidemark.sources.tables import (
    read_actions,
    read_downloads,
    read_portfolios,
    read_prices,
    read_quotes,
    read_vendor_prices,
)
from tidemark.sources.text_lines import read_delivery
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming.closes import (
    DailyCloses,
    DrawdownAlerts,
    LiveSummary,
    LiveVolatility,
)
from tidemark.streaming.deliveries import MatchedDeliveries, MonthlyPerformance
from tidemark.streaming.feed import FeedHealth, SessionDrawdowns

Options = argparse.Namespace

_LIVE_TABLES = {
    "closes": DailyCloses,
    "summary": LiveSummary,
    "volatility": LiveVolatility,
    "alerts": DrawdownAlerts,
    "sessions": SessionDrawdowns,
    "health": FeedHealth,
    "deliveries": MatchedDeliveries,
    "months": MonthlyPerformance,
}


def _prepare(spark: SparkSession, options: Options) -> None:
    """Convert the quote feed to price, return and summary CSV files."""
    quotes = read_quotes(spark, options.input)
    _print_counts(
        prepare.prepare_files(
            quotes, options.output, options.tickers, options.start, options.end
        )
    )


def _convert(spark: SparkSession, options: Options) -> None:
    """Convert wide-format downloads to long-format price and return CSV files."""
    converted_df = prepare.convert_downloads(
        read_downloads(spark, options.input), options.output
    )
    _print_counts({"converted": converted_df.count()})


def _adjust(spark: SparkSession, options: Options) -> None:
    """Adjust a vendor's closes for missed splits and for dividends."""
    prices = read_vendor_prices(spark, options.input)
    actions = read_actions(spark, options.input)
    _print_counts(
        {PRICES.table: prepare.adjust_prices(prices, actions, options.output).count()}
    )


def _load(spark: SparkSession, options: Options) -> None:
    """Load delivered CSV files into the three warehouse tables."""
    warehouse = _create_warehouse(spark, options)
    load.load_report(warehouse, load.load_tables(warehouse, options.input)).show(
        truncate=False
    )


def _store(spark: SparkSession, options: Options) -> None:
    """Store prices and their returns for daily updates and lookups."""
    PriceStore(_create_warehouse(spark, options)).replace(
        read_prices(spark, options.input)
    )


def _look_up(spark: SparkSession, options: Options) -> None:
    """Show the stored prices and returns for the given tickers or dates."""
    store = open_store(spark, options.folder)
    result_df = (
        store.by_tickers(options.tickers)
        if options.tickers
        else store.by_dates(options.dates)
    )
    _show(result_df.orderBy(*PRICES.key), options)


def _append(spark: SparkSession, options: Options) -> None:
    """Append delivered price files to the price table in the output folder."""
    lines = read_delivery(spark, options.input, PRICES)
    WarehouseUpdate(spark, options.output).append(lines).groupBy(
        "outcome"
    ).count().show()


def _screen(spark: SparkSession, options: Options) -> None:
    """Validate raw quotes and store them as accepted or quarantined."""
    _, quarantined = load.screen_quotes(
        read_quotes(spark, options.input), options.output
    )
    quarantined.groupBy("reason").count().show()


def _analyse(spark: SparkSession, options: Options) -> None:
    """Load delivered CSV files and export the seven standard results."""
    tables, exports = analyse.refresh_from_delivery(
        spark, options.input, options.output, options.database
    )
    _print_counts({name: counts.loaded for name, counts in tables.items()})
    _print_counts({name: export.row_count for name, export in exports.items()})


def _build_sql(spark: SparkSession, options: Options) -> None:
    """Create the tables, validations, analyses and views for SQL users."""
    warehouse = _create_warehouse(spark, options)
    for table in analyse.build_sql_warehouse(warehouse, options.input):
        print(warehouse.name(table))


def _refresh(spark: SparkSession, options: Options) -> None:
    """Run the pipeline from raw quotes to the seven exports, resuming an interrupted run."""
    refresh = FullRefresh(spark, options.output, options.database)
    if options.stage == "load":
        refresh.load()
    elif options.stage == "export":
        refresh.export()
    else:
        run = refresh.prepare if options.stage == "prepare" else refresh.run
        run(
            read_quotes(spark, options.input),
            options.tickers,
            options.start,
            options.end,
        )


def _merge(spark: SparkSession, options: Options) -> None:
    """Upsert the feed's closes into the output price table, seeding it from the input if needed."""
    store = open_store(spark, options.output)
    if not store.is_started():
        store.start(read_prices(spark, options.input))
    _update_downstream_stores(
        store, store.merge(read_quotes(spark, options.input), options.delivery), options
    )


def _restate(spark: SparkSession, options: Options) -> None:
    """Overwrite the output folder's price history for the date ranges covered by the input."""
    prices = read_prices(spark, options.input)
    store = open_store(spark, options.output)
    _update_downstream_stores(store, store.restate(prices, options.fetched_at), options)


def _audit(spark: SparkSession, options: Options) -> None:
    """Reconcile a folder's returns with its prices, and optionally repair them."""
    store = open_store(spark, options.folder)
    findings = store.repair_returns() if options.repair else store.audit_returns()
    findings.groupBy("finding").count().show()


def _recut(spark: SparkSession, options: Options) -> None:
    """Repartition a folder's tables with a different period or bucket count."""
    store = open_store(spark, options.folder)
    store.warehouse.finish_upsert()
    store.recut(_resolve_partitioning(store.warehouse, options))


def _maintain(spark: SparkSession, options: Options) -> None:
    """Append deliveries and merge the feed into the output folder's tables, then publish."""
    update = WarehouseUpdate(spark, options.output, options.database)
    data_dir = options.input
    stages = {
        "start": lambda: update.start(read_prices(spark, data_dir)),
        "append": lambda: update.append(read_delivery(spark, data_dir, PRICES)),
        "merge": lambda: update.merge(read_quotes(spark, data_dir)),
        "publish": lambda: update.publish(_read_named_queries(options.sql)),
    }
    for name, run in stages.items():
        if options.stage in (None, name):
            run()
    if options.stage not in (None, "publish"):
        update.derive()


def _open(spark: SparkSession, options: Options) -> None:
    """Register the tables and views of an existing folder, and run SQL statements on them."""
    print(
        "declared:",
        *views.register_stored_tables(spark, options.folder),
        *offer_functions(spark),
    )
    for statement in options.statements:
        _show(spark.sql(statement), options)


def _sql(spark: SparkSession, options: Options) -> None:
    """Run a parameterized SQL query using a folder's prices, returns and functions."""
    tables = views.load_tables(spark, options.folder)
    _show(run_query(tables, options.text, options.parameters), options)


def _publish(spark: SparkSession, options: Options) -> None:
    """Atomically publish the seven exports as the output folder's next generation."""
    tables = views.load_tables(spark, options.input)
    print(
        "generation:",
        publish_exports(tables[PRICES], options.output, returns=tables[RETURNS]),
    )


def _changes(spark: SparkSession, options: Options) -> None:
    """Count the rows of each export that the current generation added, removed and changed."""
    by_export = export_changes(spark, options.folder).groupBy("name")
    by_export.sum("added", "removed", "changed", "kept").orderBy("name").show(
        truncate=False
    )


def _withdraw(spark: SparkSession, options: Options) -> None:
    """Roll back a folder's current generation so that readers see the previous one."""
    print(
        "generation:",
        GenerationStore(spark, options.folder).withdraw(options.generation).number,
    )


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact the small files that repeated updates leave in a folder's partitions."""
    for table, num_periods in (
        open_store(spark, options.folder).warehouse.compact().items()
    ):
        print(f"{table}: {num_periods} periods")


def _correlate(spark: SparkSession, options: Options) -> None:
    """Build the correlation matrix from the input prices, or add their days to the stored one."""
    store = CorrelationStore(spark, options.output)
    prices = read_prices(spark, options.input)
    if not options.add:
        store.build(prices)
    elif not store.add(prices):
        print("no new day")


def _backtest(spark: SparkSession, options: Options) -> None:
    """Backtest monthly rebalancing of every portfolio, and write the trades and report."""
    portfolios = read_portfolios(spark, options.input)
    prices = read_prices(spark, options.input)
    _print_counts(
        {"report": backtest_rebalancing(portfolios, prices, options.output).count()}
    )


def _update(spark: SparkSession, options: Options) -> None:
    """Update stored returns and drawdowns from the quote feed."""
    prices = read_prices(spark, options.input)
    quotes = read_quotes(spark, options.input)
    updates.update_results(prices, quotes, options.output).groupBy(
        "change"
    ).count().show()


def _dashboard(spark: SparkSession, options: Options) -> None:
    """Publish the dashboard's datasets."""
    warehouse = Warehouse(spark, options.output, options.database)
    publish.publish_dashboard(read_prices(spark, options.input), warehouse).show(
        truncate=False
    )


def _portfolios(spark: SparkSession, options: Options) -> None:
    """Write prices, returns and summaries for every portfolio."""
    prices = read_prices(spark, options.input)
    portfolios = read_portfolios(spark, options.input)
    summaries = publish.prepare_portfolios(prices, portfolios, options.output)
    _print_counts({"summaries": summaries.count()})


def _report(spark: SparkSession, options: Options) -> None:
    """Write the three report sheets for every portfolio."""
    prices = read_prices(spark, options.input)
    portfolios = read_portfolios(spark, options.input)
    row_counts = publish.write_report_sheets(
        prices, portfolios, options.run_date, options.output
    )
    row_counts.groupBy("sheet").sum("row_count").show()


def _sheets(spark: SparkSession, options: Options) -> None:
    """Write price and return sheets for the given tickers, with one column per ticker."""
    prices = read_prices(spark, options.input)
    print(
        *publish.write_ticker_sheets(prices, options.tickers, options.output).values(),
        sep="\n",
    )


def _export_sql(spark: SparkSession, options: Options) -> None:
    """Run SQL files on the stored tables, and export each result under its file's name."""
    tables = views.load_tables(spark, options.input)
    queries = _read_named_queries(options.files)
    exports = export_named_queries(tables, queries, options.output)
    _print_counts({name: export.row_count for name, export in exports.items()})


def _follow(spark: SparkSession, options: Options) -> None:
    """Stream new files from the input tables' folders into a live table."""
    table_cls = _LIVE_TABLES[options.table]
    data_dir = options.input
    if table_cls is DrawdownAlerts:
        static_inputs = read_prices(spark, data_dir), read_portfolios(spark, data_dir)
        live_table = DrawdownAlerts(spark, options.output, *static_inputs)
    else:
        live_table = table_cls(spark, options.output)
    live_table.follow(
        data_dir, options.every, options.files_per_batch
    ).awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query and write its result as Parquet."""
    result_df = discover_queries()[options.name](spark, options.input)
    _print_counts(
        {options.name: write_and_count(result_df, options.output, options.name)}
    )


def _update_downstream_stores(
    store: PriceStore, changes_df: DataFrame, options: Options
) -> None:
    changes_df.groupBy("outcome").count().show()
    if options.correlations:
        # A retried update accepts no rows, but the first attempt may have failed before updating
        # the correlations, so fall back to the store's last changes.
        changes_df = (
            store.last_changes() if accepted(changes_df).isEmpty() else changes_df
        )
        CorrelationStore(changes_df.sparkSession, options.correlations).correct(
            store, changes_df
        )


def _create_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    partitioning = _resolve_partitioning(
        Warehouse(spark, options.output, options.database), options
    )
    return Warehouse(spark, options.output, options.database, partitioning)


def _resolve_partitioning(warehouse: Warehouse, options: Options) -> Partitioning:
    defaults = warehouse.partitioning
    return Partitioning(
        options.period or defaults.period, options.buckets or defaults.buckets
    )


def _show(df: DataFrame, options: Options) -> None:
    with bucketed_joins(df.sparkSession):
        df.show(options.rows, truncate=False)


def _read_named_queries(files: Sequence[Path]) -> dict[str, str]:
    return {file.stem: file.read_text() for file in files}


def _print_counts(counts: dict[str, int]) -> None:
    for name, row_count in counts.items():
        print(f"{name}: {row_count} rows")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The selected subcommand's handler is stored in ``run``."""
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Return and risk analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Options], None], *parents
    ):
        help_text = handler.__doc__
        command = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        command.add_argument(
            "input", help="folder of input tables, deliveries or a job's output"
        )
        command.add_argument(
            "output", help="folder for everything that the command writes"
        )
        command.set_defaults(run=handler)
        return command

    def add_in_place_command(
        name: str, handler: Callable[[SparkSession, Options], None], *parents
    ):
        help_text = handler.__doc__
        command = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        command.add_argument(
            "folder", help="output folder of a load, a refresh or an update"
        )
        command.set_defaults(run=handler)
        return command

    catalog_args = argparse.ArgumentParser(add_help=False)
    catalog_args.add_argument(
        "--database", help="the tables' database (default: one per folder)"
    )
    partition_args = argparse.ArgumentParser(add_help=False)
    partition_args.add_argument(
        "--period", choices=list(PERIOD_MONTHS), help="the days of one partition"
    )
    partition_args.add_argument(
        "--buckets", type=int, help="ticker buckets in each partition"
    )
    table_args = argparse.ArgumentParser(
        add_help=False, parents=[catalog_args, partition_args]
    )
    display_args = argparse.ArgumentParser(add_help=False)
    display_args.add_argument(
        "--rows", type=int, default=20, help="rows to show of each result"
    )
    downstream_args = argparse.ArgumentParser(add_help=False)
    downstream_args.add_argument(
        "--correlations", help="folder of a stored matrix to keep current"
    )
    filter_args = argparse.ArgumentParser(add_help=False)
    filter_args.add_argument(
        "--tickers", nargs="+", help="tickers to include (default: all)"
    )
    filter_args.add_argument("--start", type=dt.date.fromisoformat, help="first day")
    filter_args.add_argument(
        "--end", type=dt.date.fromisoformat, help="day after the last"
    )

    add_command("prepare", _prepare, filter_args)
    add_command("convert", _convert)
    add_command("adjust", _adjust)
    add_command("load", _load, table_args)
    add_command("store", _store, table_args)
    add_command("append", _append)
    add_command("screen", _screen)
    add_command("analyse", _analyse, catalog_args)
    add_command("build-sql", _build_sql, table_args)
    add_command("refresh", _refresh, filter_args, catalog_args).add_argument(
        "--stage", choices=["prepare", "load", "export"], help="run this stage alone"
    )
    add_command("merge", _merge, downstream_args).add_argument(
        "--delivery", type=int, help="its number in the journal"
    )
    add_command("restate", _restate, downstream_args).add_argument(
        "fetched_at",
        type=dt.datetime.fromisoformat,
        help="when the input was downloaded, in UTC",
    )
    maintain_parser = add_command("maintain", _maintain, catalog_args)
    maintain_parser.add_argument(
        "--sql", nargs="+", type=Path, default=[], help="queries to export"
    )
    maintain_parser.add_argument(
        "--stage",
        choices=["start", "append", "merge", "publish"],
        help="run this stage alone",
    )
    add_in_place_command("open", _open, display_args).add_argument(
        "statements", nargs="*", help="Spark SQL"
    )
    sql_parser = add_in_place_command("sql", _sql, display_args)
    sql_parser.add_argument("text", help="Spark SQL, with :name for each parameter")
    sql_parser.add_argument(
        "--parameters", type=json.loads, default={}, help="their values, in JSON"
    )
    lookup_group = add_in_place_command(
        "look-up", _look_up, display_args
    ).add_mutually_exclusive_group(required=True)
    lookup_group.add_argument("--tickers", nargs="+")
    lookup_group.add_argument("--dates", nargs="+", type=dt.date.fromisoformat)
    add_in_place_command("compact", _compact)
    add_in_place_command("recut", _recut, partition_args)
    add_in_place_command("audit", _audit).add_argument(
        "--repair",
        action="store_true",
        help="add missing returns and correct wrong ones",
    )
    add_command("publish", _publish)
    add_in_place_command("changes", _changes)
    add_in_place_command("withdraw", _withdraw).add_argument(
        "generation", type=int, help="its number"
    )
    add_command("correlate", _correlate).add_argument(
        "--add", action="store_true", help="only add days"
    )
    add_command("backtest", _backtest)
    add_command("update", _update)
    add_command("dashboard", _dashboard, catalog_args)
    add_command("portfolios", _portfolios)
    add_command("report", _report).add_argument(
        "--run-date",
        type=dt.date.fromisoformat,
        default=dt.date.today(),
        help="date of the stamp",
    )
    add_command("sheets", _sheets).add_argument("tickers", nargs="+")
    add_command("export-sql", _export_sql).add_argument(
        "files", nargs="+", type=Path, help="a query each"
    )
    follow_parser = add_command("follow", _follow)
    follow_parser.add_argument("table", choices=list(_LIVE_TABLES))
    follow_parser.add_argument(
        "--every", help="interval such as '1 minute' (default: catch up and stop)"
    )
    follow_parser.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    query_parser = add_command("query", _query)
    queries = discover_queries()
    query_parser.add_argument(
        "name", choices=list(queries), metavar="name", help="one of those below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    options.run(start_session(), options)
