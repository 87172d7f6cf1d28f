"""Versioned sets of outputs (generations) that are published atomically."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tidemark.sources.files import Folder, MarkerLog

_STARTED, _PUBLISHED = "started", "published"


class NothingPublishedError(RuntimeError):
    """Raised when reading a folder that has no published generation."""


class NoEarlierGenerationError(RuntimeError):
    """Raised when there is no previous generation or its slot has been reused."""


@dataclass(frozen=True)
class GenerationInfo:
    """A generation's 1-based ``number``, storage ``slot`` and write ``attempt`` ID."""

    number: int
    slot: int
    attempt: int


class GenerationStore:
    """Stores numbered generations of outputs in a folder. The last one published is current.

    Each generation is written to its own slot and published by creating one empty marker file,
    which is atomic on every file system. The store rotates through ``kept`` slots, which bounds
    storage and lets a reader keep using its generation while ``kept - 1`` newer ones are written.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, kept: int = 3):
        if kept < 2:
            raise ValueError(
                "the current generation must be kept while the next is written"
            )
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._kept = kept
        self._log = MarkerLog(spark, f"{self._folder}/generations")

    def latest(self) -> GenerationInfo | None:
        """Return the most recently published generation, or None if there is none."""
        return next(reversed(self._logged(_PUBLISHED)), None)

    def current(self) -> GenerationInfo:
        """Return the generation that readers should use, or raise if none is published."""
        if generation := self.latest():
            return generation
        raise NothingPublishedError(f"no complete generation in {self._folder}")

    def previous(self) -> GenerationInfo:
        """Return the generation that the current one replaced, or raise if it is not retained."""
        current = self.current()
        published = self._logged(_PUBLISHED)
        latest_by_slot = {
            generation.slot: generation for generation in self._logged(_STARTED)
        }
        replaced = published[: published.index(current)][-1:]
        if replaced and latest_by_slot[replaced[0].slot] == replaced[0]:
            return replaced[0]
        raise NoEarlierGenerationError(
            f"{self._folder} keeps none before {current.number}"
        )

    def withdraw(self, number: int) -> GenerationInfo:
        """Roll back to the ``previous`` generation and return the new current generation.

        No data is copied. ``number`` identifies the generation to withdraw, which makes the call
        idempotent. A withdrawn number is never reused.
        """
        current = self.current()
        if number == current.number:
            self.publish(self.previous())
        elif not current.number < number < self._next_number():
            raise ValueError(f"generation {current.number} is current, not {number}")
        return self.current()

    def path(self, generation: GenerationInfo) -> str:
        """Return the path of a generation's output folder."""
        return f"{self._folder}/slot-{generation.slot}"

    def begin(self, request_id: str | None = None) -> GenerationInfo:
        """Start or resume the next generation and return it.

        If the last attempt was interrupted and had the same ``request_id``, it is resumed, and
        outputs already marked as done do not need to be rewritten.
        """
        entries = self._log.entries()
        if request_id and entries and entries[-1][:2] == [_STARTED, request_id]:
            return GenerationInfo(*map(int, entries[-1][2:]))
        last_publish_index = {
            info.slot: i for i, info in enumerate(self._logged(_PUBLISHED))
        }
        lru_slot = min(
            range(self._kept), key=lambda slot: last_publish_index.get(slot, -1)
        )
        generation = GenerationInfo(self._next_number(), lru_slot, len(entries))
        self._log.append(_STARTED, request_id, *vars(generation).values())
        return generation

    def mark_done(
        self, generation: GenerationInfo, output: str, row_count: int
    ) -> None:
        """Mark an output as complete. The marker is inside the output, so it is deleted with it."""
        self._output(generation, output).mark(f"{_done_marker(generation)}{row_count}")

    def rows_done(self, generation: GenerationInfo, output: str) -> int | None:
        """Return an output's row count, or None if this attempt has not completed it."""
        marker = _done_marker(generation)
        names = self._output(generation, output).names()
        return next(
            (
                int(name.removeprefix(marker))
                for name in names
                if name.startswith(marker)
            ),
            None,
        )

    def publish(self, generation: GenerationInfo) -> None:
        """Make a generation the current one."""
        self._log.append(_PUBLISHED, *vars(generation).values())

    def _logged(self, event: str) -> list[GenerationInfo]:
        entries = (entry for entry in self._log.entries() if entry[0] == event)
        return [GenerationInfo(*map(int, entry[-3:])) for entry in entries]

    def _next_number(self) -> int:
        return 1 + max(
            (generation.number for generation in self._logged(_PUBLISHED)), default=0
        )

    def _output(self, generation: GenerationInfo, output: str) -> Folder:
        return Folder(self._spark, f"{self.path(generation)}/{output}")


def _done_marker(generation: GenerationInfo) -> str:
    return f"_DONE-{generation.attempt}-"
