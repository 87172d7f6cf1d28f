"""Catalog tables of daily data, partitioned by period and optionally bucketed by ticker.

Date filters use partition pruning and ticker filters use bucket pruning. Windows and aggregations
by ticker need no shuffle, and neither do joins between identically bucketed tables.
"""

import datetime as dt
import math
import re
import secrets
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.dates import date_literals, month_start
from tidemark.runtime import is_single_machine, session_settings, spread, get_task_count
from tidemark.sources.bloom_filters import BloomFilter
from tidemark.sources.files import Folder, claim_output
from tidemark.sources.layouts import TableSpec
from tidemark.sources.parquet import observe_row_count

# More tickers than this would hit most buckets anyway, so a post-scan Bloom filter is used instead.
MAX_NAMED_TICKERS = 1_000

PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}

ROWS_PER_BUCKET = 1_000_000
# Below this row count, the overhead of creating, committing and opening a file dominates.
MIN_ROWS_PER_FILE = 50_000

_PARTITIONING_MARKER = "_PARTITIONED"
# Unbucketed tables are much smaller than the price table, so one file covers this many buckets.
_BUCKETS_PER_FILE = 16


@dataclass(frozen=True)
class Partitioning:
    """A table's partition granularity (``period``) and number of ticker ``buckets``.

    A correction rewrites its whole partition, so shorter periods make corrections cheaper. A
    bucketed scan runs one task per bucket, so the bucket count should match the core count. Each
    combination of period and bucket is written as one file.
    """

    period: str
    buckets: int

    def __post_init__(self):
        if self.period not in PERIOD_MONTHS or self.buckets < 1:
            raise ValueError(
                f"needs a period of {list(PERIOD_MONTHS)} and at least one bucket"
            )

    @classmethod
    def suited_to(cls, spark: SparkSession) -> "Partitioning":
        """Return the default partitioning, which is coarser in local mode to avoid small files."""
        return (
            cls("quarter", 4)
            if is_single_machine(spark)
            else cls("month", get_task_count(spark))
        )

    @classmethod
    def fitted_to(cls, rows: DataFrame) -> "Partitioning":
        """Like ``suited_to``, but on a cluster scale the file count with the size of ``rows``."""
        spark = rows.sparkSession
        if is_single_machine(spark):
            return cls.suited_to(spark)
        monthly_counts = [
            count for _, count in rows.groupBy(month_start()).count().collect()
        ]
        cores = spark.sparkContext.defaultParallelism
        buckets = cores * max(
            math.ceil(sum(monthly_counts) / (cores * ROWS_PER_BUCKET)), 1
        )
        use_monthly = sum(monthly_counts) >= MIN_ROWS_PER_FILE * buckets * len(
            monthly_counts
        )
        return cls("month" if use_monthly else "quarter", buckets)

    @property
    def marker(self) -> str:
        """The name of the empty marker file that ``read_partitioning`` parses."""
        return f"{_PARTITIONING_MARKER}-{self.period}-{self.buckets}"

    def periods_of(self, rows: DataFrame) -> list[dt.date]:
        """Return the sorted start dates of the periods containing a ``trade_date`` in ``rows``."""
        starts_df = rows.select(F.trunc("trade_date", self.period)).dropna().distinct()
        return sorted(start for (start,) in starts_df.collect())

    def span_of(self, day: dt.date) -> tuple[dt.date, dt.date]:
        """Return the first and last dates of the period containing ``day``."""
        months = PERIOD_MONTHS[self.period]
        start = dt.date(day.year, day.month - (day.month - 1) % months, 1)
        if start.month + months > 12:
            return start, dt.date(day.year, 12, 31)
        return start, start.replace(month=start.month + months) - dt.timedelta(days=1)


@dataclass(frozen=True)
class Scope:
    """Scan filters: inclusive date ranges (``spans``) and ``tickers``. None disables a filter."""

    spans: Sequence[tuple[dt.date, dt.date]] | None = None
    tickers: Collection[str] | BloomFilter | None = None

    @classmethod
    def of(cls, rows: DataFrame) -> "Scope":
        """Build a scope from the ``trade_date`` and ``ticker`` columns of ``rows``, if present."""
        spans = tickers = None
        if "trade_date" in rows.columns:
            by_month = rows.select("trade_date").dropna().groupBy(month_start())
            date_bounds = by_month.agg(
                F.min("trade_date"), F.max("trade_date")
            ).collect()
            spans = [(start, end) for _, start, end in date_bounds]
        if "ticker" in rows.columns:
            ticker_rows = (
                rows.select("ticker").dropna().distinct().take(MAX_NAMED_TICKERS + 1)
            )
            tickers = [row.ticker for row in ticker_rows]
            if len(ticker_rows) > MAX_NAMED_TICKERS:
                tickers = BloomFilter.of(rows.select("ticker"))
        return cls(spans, tickers)

    def bridged(self) -> "Scope":
        """Return this scope with its date ranges merged into one, including any gaps."""
        days = [day for span in self.spans or () for day in span]
        return Scope([(min(days), max(days))], self.tickers) if days else self


def bucketed_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Let joins on ticker and date use the ticker bucketing within a ``with`` block.

    This is off by default and must stay off elsewhere, because Spark could also ignore the salt
    when co-partitioning a salted join.
    """
    return session_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


class DatePartitionedTable:
    """A warehouse table whose partitioning is persisted across sessions in a marker file.

    A table without the marker is *flat*: plain unpartitioned Parquet, as written by other tools.
    It is read and appended to as is, and is partitioned using ``default`` on its next rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        name: str,
        design: TableSpec,
        default: Partitioning,
    ):
        self.spark = spark
        self.name = name
        self.design = design
        self._parent, self._default = parent, default
        self._folder = Folder(spark, f"{parent}/{design.table}")
        self._columns = StructType.fromDDL(design.schema).names

    @property
    def partitioning(self) -> Partitioning:
        """The table's stored partitioning, or the default if it has none yet."""
        return read_partitioning(self._folder) or self._default

    def create(self) -> None:
        """Register the table in the catalog, creating an empty one if it has no files."""
        if not self._folder.names():
            claim_output(self.spark, self._parent, self.design.table)
            self._folder.mark(self._default.marker)
        self.declare()

    def declare(self) -> None:
        """Sync the catalog metadata with the table folder without modifying any files."""
        partitioning = read_partitioning(self._folder)
        self._declare_as(partitioning)
        if partitioning:
            registered = [
                row.partition for row in self._run("SHOW PARTITIONS {}").collect()
            ]
            if sorted(registered) != self._partition_names():
                self._run("REPAIR TABLE {} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.name)

    def periods(self) -> list[dt.date]:
        """Return the start date of each non-empty period."""
        if read_partitioning(self._folder):
            return list(map(_parse_period, self._partition_names()))
        return self._default.periods_of(self.read())

    def read(self, scope: Scope = Scope()) -> DataFrame:
        """Read the rows in ``scope``. The result may include other rows from the same periods."""
        df = self.spark.table(self.name)
        if isinstance(scope.tickers, BloomFilter):
            df = scope.tickers.sift(df)
        elif scope.tickers is not None:
            df = df.where(F.col("ticker").isin(list(scope.tickers)))
        if scope.spans is not None:
            days = [day for span in scope.spans for day in span] or [None]
            # Compare epoch days: pushed-down date filters use a calendar that lacks some dates.
            start, end = map(F.unix_date, date_literals([min(days), max(days)]))
            df = df.where(F.unix_date("trade_date").between(start, end))
        if scope.spans is not None and "period" in df.columns:
            df = df.where(
                F.col("period").isin(date_literals(self._periods_within(scope.spans)))
            )
        return df.drop("period")

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df`` on all its columns, plus any false positives.

        Scans only the relevant partitions and buckets, and does not shuffle the table.
        """
        return BloomFilter.of(keys_df).sift(self.read(Scope.of(keys_df)))

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the entire table with ``rows`` and return the number of rows written."""
        claim_output(self.spark, self._parent, self.design.table)
        self._declare_as(self._default)
        rows, observation = observe_row_count(self._arranged(rows, self._default))
        self._insert(rows, overwrite="static")
        self._folder.mark(self._default.marker)
        return observation.get["rows"]

    def planned(self, rows: DataFrame) -> DataFrame:
        """Return the rows to write for an upsert, each tagged with a ``step``: rewrite or append.

        A partition is rewritten, including its unchanged rows, only if the ``replaces`` column
        flags an incoming row as updating an existing key. Unflagged rows are treated as inserts.
        """
        output_df = rows.select(*self._columns)
        step = F.lit("append")
        if "replaces" in rows.columns:
            updated_periods = (
                rows.where("replaces").select(self._period()).distinct().collect()
            )
            if periods := date_literals(row.period for row in updated_periods):
                claim_output(self.spark, self._parent, self.design.table)
                existing_df = self.spark.table(self.name)
                step = F.lit("rewrite")
                if "period" in existing_df.columns:
                    existing_df = existing_df.where(F.col("period").isin(periods)).drop(
                        "period"
                    )
                    step = F.when(self._period().isin(periods), step).otherwise(
                        "append"
                    )
                updated_keys_df = rows.where("replaces").select(*self.design.key)
                output_df = output_df.unionByName(
                    existing_df.join(
                        updated_keys_df, updated_keys_df.columns, "left_anti"
                    )
                )
        return output_df.withColumn("step", step)

    def rewrite(self, rows: DataFrame) -> None:
        """Write ``rows`` using dynamic partition overwrite. A flat table is replaced entirely."""
        if partitioning := read_partitioning(self._folder):
            self._insert(self._arranged(rows, partitioning), overwrite="dynamic")
        else:
            self.replace(rows)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table as new files."""
        partitioning = read_partitioning(self._folder)
        rows = rows.select(*self._columns)
        self._insert(self._arranged(rows, partitioning) if partitioning else rows)

    def scattered(self, max_writes: int) -> list[dt.date]:
        """Return the periods with files from more than ``max_writes`` writes, counted by job ID."""

        def get_job_ids(name: str) -> set[str]:
            files = Folder(self.spark, self._folder.child(name)).names()
            return {
                match[1]
                for file in files
                if (match := re.match(r"part-\d+-(\w+)", file))
            }

        return [
            _parse_period(name)
            for name in self._partition_names()
            if len(get_job_ids(name)) > max_writes
        ]

    def without_stored(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is not already in the table."""
        key_columns = list(self.design.key)
        return rows.join(
            self.matching(rows.select(key_columns)), key_columns, "left_anti"
        )

    def _period(self) -> Column:
        return F.trunc("trade_date", self.partitioning.period).alias("period")

    def _partition_names(self) -> list[str]:
        return [name for name in self._folder.names() if name.startswith("period=")]

    def _periods_within(
        self, spans: Sequence[tuple[dt.date, dt.date]]
    ) -> list[dt.date]:
        span_of = self.partitioning.span_of
        bounds = {(span_of(start)[0], span_of(end)[0]) for start, end in spans}
        return [
            period
            for period in self.periods()
            if any(low <= period <= high for low, high in bounds)
        ]

    def _arranged(self, rows: DataFrame, partitioning: Partitioning) -> DataFrame:
        """Repartition so that each output file's rows go to one task, avoiding small files."""
        period = F.trunc("trade_date", partitioning.period).alias("period")
        rows = rows.select(*self._columns, period)
        num_tasks = max(get_task_count(self.spark), partitioning.buckets)
        if self.design.is_bucketed:
            bucket = F.pmod(F.hash("ticker"), partitioning.buckets)
            return spread(rows, "period", bucket, tasks=num_tasks)
        file_index = F.pmod(
            F.hash(*self.design.key),
            math.ceil(partitioning.buckets / _BUCKETS_PER_FILE),
        )
        repartitioned_df = spread(rows, "period", file_index, tasks=num_tasks)
        return repartitioned_df.sortWithinPartitions("period", *self.design.key)

    def _insert(self, rows: DataFrame, overwrite: str | None = None) -> None:
        # Use a unique attempt ID so this write never commits files left behind by a killed write.
        attempt = f"'mapreduce.job.application.attempt.id' = '{secrets.randbits(31)}'"
        mode = f"'partitionOverwriteMode' = '{overwrite or 'static'}'"
        self._run(f"ALTER TABLE {{}} SET SERDEPROPERTIES ({attempt}, {mode})")
        self.spark.catalog.refreshTable(self.name)
        rows.write.insertInto(self.name, overwrite=bool(overwrite))

    def _declare_as(self, partitioning: Partitioning | None) -> None:
        catalog = self.spark.catalog
        label = str(partitioning or "Flat")
        if catalog.tableExists(self.name):
            if catalog.getTable(self.name).description == label:
                return
            self._run("DROP TABLE {}")
        clauses = "PARTITIONED BY (period date)"
        if not partitioning:
            clauses = "OPTIONS (recursiveFileLookup true)"
        elif self.design.is_bucketed:
            sort_columns = ", ".join(self.design.key)
            buckets = partitioning.buckets
            clauses += f" CLUSTERED BY (ticker) SORTED BY ({sort_columns}) INTO {buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.design.schema}) USING parquet {clauses} "
            "COMMENT :label LOCATION :folder",
            {"label": label, "folder": self._folder.path},
        )

    def _run(self, statement: str) -> DataFrame:
        return self.spark.sql(statement.format(self.name))


def read_partitioning(folder: Folder) -> Partitioning | None:
    """Read a table's partitioning from its marker file, or return None if it is flat or missing."""
    for name in folder.names():
        if name.startswith(_PARTITIONING_MARKER):
            _, period, buckets = name.split("-")
            return Partitioning(period, int(buckets))
    return None


def _parse_period(partition: str) -> dt.date:
    return dt.date.fromisoformat(partition.removeprefix("period="))
