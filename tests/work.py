"""Helpers for collecting Spark job and shuffle metrics for a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class JobGroupMetrics:
    """Metrics for the jobs submitted so far in one Spark job group."""

    context: SparkContext
    group: str

    @property
    def jobs(self) -> int:
        return len(self._job_ids())

    @property
    def rows_read(self) -> int:
        return sum(stage.inputRecords() for stage in self._stages())

    @property
    def rows_shuffled(self) -> int:
        return sum(stage.shuffleWriteRecords() for stage in self._stages())

    @property
    def bytes_shuffled(self) -> int:
        return sum(stage.shuffleWriteBytes() for stage in self._stages())

    @property
    def rows_per_task(self) -> float:
        """The highest per-stage average of shuffle records read per task."""
        return max(
            stage.shuffleReadRecords() / max(stage.numCompleteTasks(), 1)
            for stage in self._stages()
        )

    def _stages(self) -> list:
        tracker = self.context.statusTracker()
        store = self.context._jsc.sc().statusStore()
        stage_ids = {
            stage_id
            for job_id in self._job_ids()
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return [
            store.lastStageAttempt(stage_id)
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        ]

    def _job_ids(self) -> list[int]:
        self.context._jsc.sc().listenerBus().waitUntilEmpty()
        return self.context.statusTracker().getJobIdsForGroup(self.group)


@contextmanager
def recorded_work(spark: SparkSession) -> Iterator[JobGroupMetrics]:
    metrics = JobGroupMetrics(spark.sparkContext, uuid.uuid4().hex)
    metrics.context.setLocalProperty("spark.jobGroup.id", metrics.group)
    try:
        yield metrics
    finally:
        metrics.context.setLocalProperty("spark.jobGroup.id", None)


def get_shuffle_ids_on_disk(spark: SparkSession) -> set[int]:
    """Return the IDs of shuffles that still have files on disk in a local session."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    files = [
        file
        for local_dir in disk_manager.localDirsString()
        for file in Path(local_dir).glob("*/shuffle_*.data")
    ]
    return {int(file.name.split("_")[1]) for file in files}
