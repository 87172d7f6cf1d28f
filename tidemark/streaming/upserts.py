"""State storage for live tables: a Parquet table with one numbered version per micro-batch."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.skew import semi_join_salted
from tidemark.sources.files import Folder

_COMMITTED = "_COMMITTED"


class _VersionRange(NamedTuple):
    """An inclusive range of versions, from ``first`` to ``last``, stored in one folder."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"versions-{self.first}-{self.last}"


_INITIAL_VERSION_RANGE = _VersionRange(0, 0)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per ``key``, stored as a base snapshot plus changes.

    An upsert writes only its own rows, into a new folder that becomes visible once it is marked as
    committed. Committed data is immutable, so an interruption loses no rows, and repeating a
    version after a restart is a no-op. Every ``parts_per_merge`` folders spanning equally many
    versions are compacted into one, which limits the folders to read without ever rewriting the
    whole table. Concurrent writers are not supported.

    Rows with the same key are deduplicated by keeping the highest ``precedence`` (SQL expressions),
    with ties going to the later version. Without a key, all rows are kept.

    ``partition`` is a low-cardinality SQL expression, such as a month or a hash bucket. Each
    version is partitioned by it, and ``read_groups`` uses it for partition pruning.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    precedence: Sequence[str] = ()
    partition: str | None = None
    parts_per_merge: int = 16

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return Folder(self.spark, self.path).has(
            f"{_VersionRange(version, version).name}/{_COMMITTED}"
        )

    def latest_version(self) -> int | None:
        """Return the highest committed version, or None if the table has never been written."""
        return max((part.last for part in self._live_parts()), default=None)

    def start_from(self, df: DataFrame) -> None:
        """Commit ``df`` as version 0, unless the table already has a committed version."""
        if self.latest_version() is None:
            self._commit(_INITIAL_VERSION_RANGE, df)

    def upsert(self, version: int, df: DataFrame) -> None:
        """Commit ``df`` as ``version``. It must contain at most one row per key."""
        self._commit(_VersionRange(version, version), df)
        self._merge_parts()

    def changes(self, version: int) -> DataFrame:
        """Return the rows that were upserted as ``version``."""
        return self._scan([_VersionRange(version, version)]).drop("version")

    def read(self) -> DataFrame:
        """Return the current rows.

        Base rows whose keys have no changes bypass deduplication, so a small change never
        shuffles a large table.
        """
        parts = self._live_parts()
        if len(parts) <= 1 or not self.key:
            return self._scan(parts).drop("version")
        if parts[0] != _INITIAL_VERSION_RANGE:
            return self._standing(self._scan(parts))
        base = self._scan(parts[:1])
        changes = self._scan(parts[1:])
        key = list(self.key)
        unchanged = base.join(changes, key, "left_anti")
        if self.precedence:
            changes = self._standing(
                changes.unionByName(base.join(changes, key, "left_semi"))
            )
        elif len(parts) > 2:
            changes = self._standing(changes)
        return unchanged.to(self._struct).unionByName(changes.to(self._struct))

    def read_groups(self, groups: DataFrame, gather: bool = False) -> DataFrame:
        """Return the current rows that match ``groups``, whose columns must be part of the key.

        With ``gather`` each group is colocated in one partition, which avoids a shuffle in a
        downstream window or aggregation. Use it only for groups of a bounded size.
        """
        partition_values = None
        if self.partition:
            partition_values = {
                value for (value,) in groups.select(self._slot).distinct().collect()
            }
        df = self._scan(self._live_parts(), partition_values)
        if gather:
            matched = df.join(groups.distinct(), groups.columns, "left_semi")
            return self._standing(matched, groups.columns)
        return self._standing(semi_join_salted(df, groups))

    def read_touched(
        self, version: int, group_columns: Sequence[str], gather: bool = False
    ) -> DataFrame:
        """Return the current rows of every group affected by ``version``; see ``read_groups``."""
        if self._live_parts() == [_VersionRange(version, version)]:
            return self.changes(version)
        return self.read_groups(self.changes(version).select(*group_columns), gather)

    @property
    def _slot(self) -> Column:
        return F.expr(self.partition).cast("string").alias("slot")

    @cached_property
    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _standing(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Deduplicate keys by precedence, then version. A key has at most one row per folder."""
        if not self.key:
            return df.to(self._struct)
        group_columns = partition_by or self.key
        remaining_key_columns = [name for name in self.key if name not in group_columns]
        precedence_window = Window.partitionBy(*group_columns).orderBy(
            *remaining_key_columns, *map(F.expr, self.precedence), "version"
        )
        row_key = F.struct(*self.key)
        is_superseded = F.lead(row_key).over(precedence_window).eqNullSafe(row_key)
        return df.withColumn("stands", ~is_superseded).where("stands").to(self._struct)

    def _scan(
        self, parts: list[_VersionRange], partition_values: set[str] | None = None
    ) -> DataFrame:
        paths = [f"{self.path}/{part.name}" for part in parts]
        if partition_values is not None:
            entries = [
                (path, name)
                for path in paths
                for name in Folder(self.spark, path).names()
            ]
            paths = [
                f"{path}/{name}"
                for path, name in entries
                if name.partition("=")[2] in partition_values
            ]
        reader = self.spark.read.schema(f"{self.schema}, version bigint")
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _commit(self, part: _VersionRange, df: DataFrame) -> None:
        folder = Folder(self.spark, f"{self.path}/{part.name}")
        if folder.has(_COMMITTED):
            return
        df = df.to(self._struct).withColumn("version", F.lit(part.last).cast("bigint"))
        writer = df.write
        if self.partition:
            rebalanced = df.select("*", self._slot).hint("rebalance", "slot")
            writer = rebalanced.sortWithinPartitions(
                "slot", *self.key
            ).write.partitionBy("slot")
        writer.option("partitionOverwriteMode", "static").parquet(
            folder.path, mode="overwrite"
        )
        folder.mark(_COMMITTED)

    def _merge_parts(self) -> None:
        recent_parts = [
            part for part in self._live_parts() if part != _INITIAL_VERSION_RANGE
        ][-self.parts_per_merge :]
        version_spans = {part.last - part.first for part in recent_parts}
        if len(recent_parts) == self.parts_per_merge and len(version_spans) == 1:
            merged = _VersionRange(recent_parts[0].first, recent_parts[-1].last)
            self._commit(merged, self._standing(self._scan(recent_parts)))
            self._merge_parts()

    def _live_parts(self) -> list[_VersionRange]:
        """Return the committed version ranges not superseded by compaction, oldest first."""
        folder = Folder(self.spark, self.path)
        matches = [
            re.fullmatch(r"versions-(\d+)-(\d+)", name) for name in folder.names()
        ]
        parts = [
            _VersionRange(int(match[1]), int(match[2])) for match in matches if match
        ]
        live_parts = []
        for part in sorted(parts, key=lambda part: (part.first, -part.last)):
            is_superseded = bool(live_parts) and part.last <= live_parts[-1].last
            if not is_superseded and folder.has(f"{part.name}/{_COMMITTED}"):
                live_parts.append(part)
        return live_parts
