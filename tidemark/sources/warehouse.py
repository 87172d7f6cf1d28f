"""Catalog tables backed by Parquet files in a single folder."""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.runtime import map_concurrently
from tidemark.sources.dated_tables import (
    DatePartitionedTable,
    Partitioning,
    Scope,
    bucketed_joins,
    read_partitioning,
)
from tidemark.sources.files import Folder, MarkerLog, claim_output
from tidemark.sources.layouts import (
    DATE_PARTITIONED_TABLES,
    LAYOUTS,
    PRICES,
    Layout,
    TableSpec,
)
from tidemark.sources.parquet import observe_row_count

# The last entry of each log lists the tables with pending writes.
_UPSERT_LOG = ".tidemark/logs/upserts"
_REPLACEMENT_LOG = ".tidemark/logs/replacements"


class UnfinishedTableError(RuntimeError):
    """Raised when an expected output table is missing or only partially written."""


class Warehouse:
    """A database in the session catalog whose tables are stored under ``folder``.

    ``database`` defaults to the name last used for the folder, or else one derived from its path,
    so the same folder always resolves to the same tables. The tables are external: dropping one
    does not delete its files. Tables in ``DATE_PARTITIONED_TABLES`` are written with
    ``partitioning``, which defaults to that of the stored prices. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str | None = None,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.folder = folder = Folder(spark, folder).uri
        self.database = _resolve_database_name(spark, folder, database)
        stored_partitioning = read_partitioning(
            Folder(spark, f"{folder}/{PRICES.table}")
        )
        self.partitioning = (
            partitioning or stored_partitioning or Partitioning.suited_to(spark)
        )
        self._default = (
            None if partitioning or stored_partitioning else self.partitioning
        )
        self._log = MarkerLog(spark, f"{folder}/{_UPSERT_LOG}")
        self._settling = Lock()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :folder",
            {"folder": folder},
        )

    def fit_to(self, prices: DataFrame) -> None:
        """Infer partitioning from the initial ``prices``, unless it was specified or is stored."""
        if self.partitioning is self._default and not self.is_finished(PRICES.table):
            self.partitioning = Partitioning.fitted_to(prices)

    def name(self, table: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{table}"

    def dated(self, table: str) -> DatePartitionedTable:
        """Return a handle to one of the ``DATE_PARTITIONED_TABLES`` that supports partial reads."""
        spec = DATE_PARTITIONED_TABLES[table]
        return DatePartitionedTable(
            self.spark, self.folder, self.name(table), spec, self.partitioning
        )

    def read(self, table: str) -> DataFrame:
        """Read a table or view."""
        df = self.spark.table(self.name(table))
        return df.drop("period") if table in DATE_PARTITIONED_TABLES else df

    def create_tables(self, reset: bool = False) -> None:
        """Create any missing price, return and summary tables; ``reset`` recreates them empty."""
        self.finish_upsert()
        for layout in LAYOUTS:
            if reset:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layout.table)}")
            if layout.table in DATE_PARTITIONED_TABLES:
                self.dated(layout.table).create()
            else:
                self._create(layout.table, layout.schema)
            if reset and self.read(layout.table).inputFiles():
                self.replace(layout.table, self._no_rows(layout.schema))

    def is_finished(self, table: str) -> bool:
        """Return whether the table exists in the folder and is fully written."""
        return has_finished_table(self.spark, self.folder, table)

    def declare_stored(self, layouts: Sequence[Layout | TableSpec] = LAYOUTS) -> None:
        """Register tables in the catalog as currently stored, without modifying any files."""
        if unfinished := [
            layout.table for layout in layouts if not self.is_finished(layout.table)
        ]:
            raise UnfinishedTableError(
                f"missing or unfinished in {self.folder}: {unfinished}"
            )
        for layout in layouts:
            if layout.table in DATE_PARTITIONED_TABLES:
                self.dated(layout.table).declare()
            else:
                self._declare(layout.table, layout.schema)
                self.spark.catalog.refreshTable(self.name(layout.table))

    @contextmanager
    def replacing(self, tables: Iterable[str]) -> Iterator[None]:
        """Mark tables as unfinished until the ``with`` block has replaced them all.

        This prevents readers from combining new and stale tables after an interruption.
        """
        log = MarkerLog(self.spark, f"{self.folder}/{_REPLACEMENT_LOG}")
        tables = set(tables)
        for table in tables:
            claim_output(self.spark, self.folder, table)
        other_pending = set(_pending_tables(log)) - tables
        log.append("begun", *sorted(tables | other_pending))
        yield
        log.append("done", *sorted(other_pending))

    def replace(
        self, table: str, df: DataFrame, sort_columns: Sequence[str] = ()
    ) -> int:
        """Overwrite the table with ``df``, creating it if needed, and return the row count.

        Each file is sorted by ``sort_columns`` or a date-partitioned table's key, so that filters
        on those columns benefit from data skipping. Tables that describe the old data are
        truncated first.
        """
        self.finish_upsert()
        for spec in DATE_PARTITIONED_TABLES.values():
            if spec.describes == table and Folder(self.spark, self.folder).has(
                spec.table
            ):
                self.dated(spec.table).replace(self._no_rows(spec.schema))
        if table in DATE_PARTITIONED_TABLES:
            return self.dated(table).replace(df)
        self._create(table, df.schema.toNullable().toDDL())
        df, observation = observe_row_count(
            df.sortWithinPartitions(*sort_columns) if sort_columns else df
        )
        df.select(*self.read(table).columns).write.insertInto(
            self.name(table), overwrite=True
        )
        return observation.get["rows"]

    def upsert(self, changes: dict[str, DataFrame]) -> None:
        """Atomically upsert into date-partitioned tables; see ``DatePartitionedTable.planned``.

        All rows to be written are first staged in the ``changes`` folder. The tables are then
        marked as unfinished until the staged rows are applied, which ``finish_upsert`` retries
        after an interruption. A partially written partition thus never holds a row's only copy.
        """

        def stage(table: str, path: str) -> None:
            writer = self.dated(table).planned(changes[table]).write.partitionBy("step")
            writer.option("partitionOverwriteMode", "static").parquet(
                path, mode="overwrite"
            )

        self._save_and_settle(list(changes), stage)

    def overwrite(
        self, replacements: dict[str, DataFrame], partitioning: Partitioning
    ) -> None:
        """Atomically overwrite entire date-partitioned tables using ``partitioning``.

        Rows are staged first, as in ``upsert``, so unlike in ``replace`` they may be read from the
        target tables themselves. Each staged copy is retained until its table changes again.
        """

        def stage(table: str, path: str) -> None:
            claim_output(self.spark, self.folder, table)
            replacements[table].write.parquet(path, mode="overwrite")
            Folder(self.spark, path).mark(partitioning.marker)

        self._save_and_settle(list(replacements), stage)

    def finish_upsert(self) -> None:
        """Complete any upsert or overwrite that was interrupted after its rows were staged."""
        with self._settling:
            if tables := _pending_tables(self._log):
                self._settle(tables, is_retry=True)

    def compact(self, max_writes: int = 1) -> dict[str, int]:
        """Compact periods with more than ``max_writes`` writes; return their count per table."""
        self.finish_upsert()
        changes, counts = {}, {}
        for name in filter(self.is_finished, DATE_PARTITIONED_TABLES):
            table = self.dated(name)
            if periods := table.scattered(max_writes):
                table.declare()
                df = table.read(Scope(list(map(table.partitioning.span_of, periods))))
                changes[name], counts[name] = df.withColumn(
                    "replaces", F.lit(True)
                ), len(periods)
        if changes:
            with bucketed_joins(self.spark):
                self.upsert(changes)
        return counts

    def upserts(self) -> int:
        """Return the number of completed upserts logged for the folder."""
        return len(self._log.entries()) // 2

    def _save_and_settle(
        self, tables: Sequence[str], stage: Callable[[str, str], None]
    ) -> None:
        self.finish_upsert()
        staging_dir = f"{self.folder}/changes"
        map_concurrently(
            self.spark,
            lambda table: stage(table, claim_output(self.spark, staging_dir, table)),
            tables,
        )
        self._log.append("saved", *tables)
        self._settle(tables, is_retry=False)

    def _settle(self, tables: Iterable[str], is_retry: bool) -> None:
        def apply_staged_changes(name: str) -> None:
            table = self.dated(name)
            staged = Folder(self.spark, f"{self.folder}/changes/{name}")
            read_parquet = self.spark.read.schema(table.design.schema).parquet
            if partitioning := read_partitioning(staged):
                self.partitioning = partitioning
                self.dated(name).replace(read_parquet(staged.path))
            else:
                table.create()
            if staged.has("step=rewrite"):
                table.rewrite(read_parquet(staged.child("step=rewrite")))
            if staged.has("step=append"):
                df = read_parquet(staged.child("step=append"))
                table.append(table.without_stored(df) if is_retry else df)
            Folder(self.spark, self.folder).mark_finished(name)

        map_concurrently(self.spark, apply_staged_changes, tables)
        self._log.append("settled")

    def _no_rows(self, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema).limit(0)

    def _create(self, table: str, schema: str) -> None:
        Folder(self.spark, claim_output(self.spark, self.folder, table)).create()
        self._declare(table, schema)

    def _declare(self, table: str, schema: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({schema}) "
            "USING parquet LOCATION :folder",
            {"folder": f"{self.folder}/{table}"},
        )


def has_finished_table(spark: SparkSession, folder: str, table: str) -> bool:
    """Return whether a table is fully written and has no pending changes."""
    logs = (
        MarkerLog(spark, f"{folder}/{log}") for log in (_UPSERT_LOG, _REPLACEMENT_LOG)
    )
    is_written = Folder(spark, folder).has_finished(table)
    return is_written and not any(table in _pending_tables(log) for log in logs)


def _resolve_database_name(
    spark: SparkSession, folder: str, requested_name: str | None
) -> str:
    """Resolve the database name, persisting an explicit one so updates add partitions there."""
    if requested_name and not requested_name.isidentifier():
        raise ValueError(f"not a valid database name: {requested_name!r}")
    path_hash = hashlib.sha256(folder.encode()).hexdigest()[:12]
    log = MarkerLog(spark, f"{folder}/.tidemark/logs/databases")
    current_name = dict(log.entries()).get(path_hash, f"tidemark_{path_hash}")
    if requested_name and requested_name != current_name:
        log.append(path_hash, requested_name)
    return requested_name or current_name


def _pending_tables(log: MarkerLog) -> list[str]:
    return [table for _, *tables in log.entries()[-1:] for table in tables]
