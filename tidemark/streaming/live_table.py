"""Base class for starting, resuming and reading live tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.series import stack
from tidemark.runtime import map_concurrently
from tidemark.sources.tables import table_path
from tidemark.streaming.arrivals import replay_table, watch_folder
from tidemark.streaming.upserts import UpsertTable


class LiveTable(ABC):
    """A materialized result updated from a stream, with state and checkpoints under ``work_dir``.

    Restarting with the same folder resumes where the last run stopped. Use a folder for either
    ``follow`` or ``replay``, not both.
    """

    # The input tables unioned into each batch. The ``source`` column identifies each row's table.
    sources: Sequence[str] = ("quote_feed",)

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work_dir = work_dir

    def seed(self) -> None:
        """Write any initial data before the first batch. Idempotent."""

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Process a micro-batch as ``version`` (1-based). Reapplying a version has no effect."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last processed batch."""

    def follow(
        self,
        data_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Ingest the files that land in the folders of the ``sources`` under ``data_dir``.

        ``interval`` is the trigger interval, such as ``1 minute``; without one the query stops
        once it has caught up. ``files_per_batch`` limits the batch size when processing a backlog.
        """
        streams = [
            watch_folder(
                self.spark, table_path(data_dir, source), source, files_per_batch
            )
            for source in self.sources
        ]
        return self._start(streams, interval)

    def replay(self, data_dir: str, num_batches: int = 3) -> DataFrame:
        """Stream the stored ``sources`` in about ``num_batches`` batches and return the result."""

        def replay_source(source: str) -> DataFrame:
            return replay_table(
                self.spark, data_dir, source, self.work_dir, num_batches
            )

        query = self._start(map_concurrently(self.spark, replay_source, self.sources))
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def _start(
        self, streams: Sequence[DataFrame], interval: str | None = None
    ) -> StreamingQuery:
        self.seed()
        named_streams = zip(self.sources, streams)
        combined = stack(
            stream.withColumn("source", F.lit(source))
            for source, stream in named_streams
        )
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            combined.writeStream.foreachBatch(
                lambda batch, batch_id: self.apply(batch, batch_id + 1)
            )
            .option("checkpointLocation", f"{self.work_dir}/offsets")
            .trigger(**trigger)
            .start()
        )

    def _table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        partition: str | None = None,
    ) -> UpsertTable:
        path = f"{self.work_dir}/{name}"
        return UpsertTable(self.spark, path, schema, key, precedence, partition)
