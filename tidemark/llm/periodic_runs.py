"""Detect and collapse consecutively repeated word sequences left by broken scrapers and generators."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.suffix_automaton import squares
from tidemark.llm.texts import apply_text_udf, encode_word_ids

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed binary"
)
_IS_WORD_BYTE = bytes(not bytes([code]).isspace() for code in range(256))

Run = tuple[int, int, int]


@dataclass(frozen=True)
class PeriodicRunConfig:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("a run holds its period at least twice")


def with_periodic_runs(
    docs: DataFrame, looping: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Add each text's ``runs``, and ``collapsed_text`` with every run reduced to a single period.

    A run is a maximal periodic span of words, described by its zero-based ``start``, its ``length``
    and its smallest ``period``, all in words. Runs may overlap or nest, and are sorted by start,
    then period. A word is dropped, along with its preceding whitespace, if it falls after the first
    period of any run. Words are compared exactly, including case and punctuation.

    Requires one scan and no shuffle. Each text is searched in full, in ``O(n log n)`` time and
    about twenty times its size in memory. A null or empty text has no runs and is left unchanged.
    Rows, including duplicates, are processed independently, and empty input gives empty output.
    Other columns are preserved unless their names collide with an output column.
    """
    result = apply_text_udf(partial(_find_and_collapse_runs, looping), _RESULT_SCHEMA)
    collapsed = F.coalesce(result["collapsed"].cast("string"), "text")
    return docs.withColumns({"runs": result["runs"], "collapsed_text": collapsed})


def find_runs(
    word_ids: np.ndarray, looping: PeriodicRunConfig = PeriodicRunConfig()
) -> list[Run]:
    """Return ``(start, length, period)`` for each run in an array of zero-based word ids."""
    run_lengths = {}
    for first, last in _find_candidate_spans(word_ids, looping):
        for start, end, period in squares(memoryview(word_ids[first : last + 1])):
            # A square is reported again for each word that extends it, so keep the latest end.
            if (
                end - start >= looping.min_repeats * period
                and end - start >= looping.min_words
            ):
                run_lengths[first + start, period] = end - start
    return [
        (start, length, period)
        for (start, period), length in sorted(run_lengths.items())
    ]


def _find_candidate_spans(
    word_ids: np.ndarray, looping: PeriodicRunConfig
) -> list[list[int]]:
    """Return the first and last word index of each span that could contain a run.

    This prefilter skips ordinary prose. Every bigram in a run occurs at least ``min_repeats - 1``
    times, so no run crosses a rarer bigram and splitting the text there cannot miss one.
    """
    bigrams = word_ids[:-1].astype(np.int64) << 32 | word_ids[1:]
    _, bigram_ids, counts = np.unique(bigrams, return_inverse=True, return_counts=True)
    spans = _find_true_spans((counts >= looping.min_repeats - 1)[bigram_ids])
    return spans[spans[:, 1] - spans[:, 0] + 1 >= looping.min_words].tolist()


def _find_true_spans(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end of each span of consecutive true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def _find_and_collapse_runs(
    looping: PeriodicRunConfig, text: bytes
) -> tuple[list[Run], bytes | None]:
    runs = find_runs(encode_word_ids(text), looping)
    return runs, b"".join(_iter_kept_segments(text, runs)) if runs else None


def _iter_kept_segments(text: bytes, runs: list[Run]) -> Iterator[bytes]:
    word_ends = _find_true_spans(np.frombuffer(text.translate(_IS_WORD_BYTE), bool))[
        :, 1
    ]
    segment_start = 0
    for drop_start, drop_end in sorted(
        (start + period, start + length) for start, length, period in runs
    ):
        yield text[segment_start : word_ends[drop_start - 1]]
        segment_start = max(segment_start, word_ends[drop_end - 1])
    yield text[segment_start:]
