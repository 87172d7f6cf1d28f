"""Detect exact and near-exact occurrences of benchmark items in training documents.

An item may differ from a passage by up to k word insertions, deletions or substitutions (its edit
budget). If the item is split into k + 1 pieces, at least one is unaffected by those edits, so exact
piece lookups have no false negatives. Split points avoid pieces shared by many items, such as a
boilerplate prefix. Only the window around each hit is then verified against the item, using Myers'
bit-parallel edit distance (1999). Matching ignores case, punctuation and whitespace.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.loose_words import WordTokenizer
from tidemark.llm.texts import decode_utf8, ngram_hashes, apply_text_udf, text_bytes
from tidemark.operators.series import stack
from tidemark.operators.skew import join_salted
from tidemark.sources.parquet import stage

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, edits: int, start: int, end: int, item_words: int>>"
)
_ROW_OVERHEAD_BYTES = 64
# A word counts as template text if it is in an n-gram of this length that repeats in the benchmark.
_TEMPLATE_WORDS = 3


@dataclass(frozen=True)
class MatchConfig:
    """Match tolerance and per-task benchmark size limit.

    An item's edit budget is ``error_rate`` times its word count, rounded down, even for very short
    items. The benchmark is processed in blocks of about ``block_bytes``, one corpus scan per block.
    """

    error_rate: float = 0.2
    block_bytes: int = 32 << 20

    def __post_init__(self):
        if not 0 <= self.error_rate < 1:
            raise ValueError("error_rate must be at least 0 and below 1")

    def budget(self, num_words: int) -> int:
        """Return the maximum number of edits allowed for an item of ``num_words`` words."""
        return int(self.error_rate * num_words)


def with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``benchmark_matches``, the ``benchmark`` items (``item_id``, ``text``) found in the text.

    Each match holds the ``item_id``, the minimum number of ``edits``, the ``start`` and ``end`` of
    the first passage at that distance (0-based character offsets), and ``item_words``, which lets
    callers ignore items too short to be meaningful. Texts and items that are null or have no words
    never match. Duplicate items count once.

    Each row, including duplicates, is evaluated independently on its full text, using up to about
    ten times its size in memory. Empty input gives empty output. Other columns are preserved unless
    their name collides with an output column. Documents are shuffled once if the benchmark spans
    multiple blocks, and otherwise not at all.
    """
    row = F.col("row").withField("benchmark_matches", F.sort_array("matches"))
    return _matched(docs, benchmark, config).select(row.alias("row")).select("row.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows containing no ``benchmark`` item, unchanged. Keeps null and empty texts."""
    return (
        _matched(docs, benchmark, config).where(F.size("matches") == 0).select("row.*")
    )


def find_closest_passage(item: Sequence[int], words: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end index of the first span of ``words`` closest to ``item``.

    The current column of the edit distance matrix is encoded as two bit vectors, of its positive
    and negative vertical deltas, so each word costs only a few integer operations.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(item):
        match_masks[word] |= 1 << position
    all_rows = (1 << len(item)) - 1
    last_row = 1 << (len(item) - 1)
    vert_pos, vert_neg, edits = all_rows, 0, len(item)
    closest = (edits, 0)
    for end, word in enumerate(words, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        edits += bool(horiz_pos & last_row) - bool(horiz_neg & last_row)
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & all_rows
        vert_neg = (horiz_pos << 1) & diag_zero & all_rows
        closest = min(closest, (edits, end))
    return closest


def _matched(docs: DataFrame, benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each ``row`` with its ``matches``. With multiple blocks, only matches are staged."""
    items = benchmark.select("item_id", text_bytes().alias("text")).distinct()
    total_bytes = (
        items.agg(F.sum(F.length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / config.block_bytes)

    def match_block(block: int) -> Column:
        in_block = F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        return apply_text_udf(
            _PieceIndex(items.where(in_block).collect(), config).matches,
            _MATCHES_SCHEMA,
        )

    row = F.struct("*").alias("row")
    digest = F.sha2(text_bytes(), 256).alias("digest")
    if num_blocks == 1:
        return docs.select(row, match_block(0).alias("matches"))
    block_matches = stack(
        stage(docs.select(digest, F.explode(match_block(block)).alias("match")))
        for block in range(num_blocks)
    )
    matches_by_digest = block_matches.groupBy("digest").agg(
        F.collect_set("match").alias("matches")
    )
    joined = join_salted(
        docs.select(row, digest), matches_by_digest, ["digest"], salt_by=["row.doc_id"]
    )
    return joined.select("row", F.coalesce("matches", F.array()).alias("matches"))


class _PieceIndex:
    """Lookup index of the pieces of one block of benchmark items, sorted by hash."""

    def __init__(self, items: Sequence[tuple[int, bytes]], config: MatchConfig):
        self._matching = config
        self._words = WordTokenizer()
        self._item_ids = [item_id for item_id, _ in items]
        self._items = [self._words.hashes(decode_utf8(text)) for _, text in items]
        piece_dtype = [
            ("hash", "u8"),
            ("item", "i4"),
            ("offset", "i4"),
            ("length", "i4"),
        ]
        pieces = np.fromiter(self._cut_items(), piece_dtype)
        pieces = pieces[np.argsort(pieces["hash"])]
        self._hashes = pieces["hash"].copy()
        self._places = np.column_stack([pieces["item"], pieces["offset"]])
        self._lengths = np.unique(pieces["length"]).tolist()
        # Prefilter that rejects most n-grams with one memory access, before the binary search.
        self._slot_mask = (8 << len(pieces).bit_length()) - 1
        self._slot_used = np.zeros(self._slot_mask + 1, bool)
        self._slot_used[self._hashes & self._slot_mask] = True

    def matches(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """Return the ID, edit distance, start, end and word count of each item in the text."""
        decoded = decode_utf8(text)
        words = self._words.hashes(decoded)
        verified = [
            (item_idx, *passage)
            for item_idx, starts in self._hits(words).items()
            if (passage := self._verify(self._items[item_idx].tolist(), words, starts))
        ]
        starts, ends = self._words.spans(decoded) if verified else ([], [])
        return [
            (
                self._item_ids[item_idx],
                edits,
                starts[start],
                ends[end - 1],
                len(self._items[item_idx]),
            )
            for item_idx, edits, start, end in verified
        ]

    def _cut_items(self) -> Iterator[tuple[int, int, int, int]]:
        for item_idx, (words, weights) in enumerate(
            zip(self._items, _compute_rarity_weights(self._items))
        ):
            pieces = (
                _split_into_pieces(weights, self._matching.budget(len(words)) + 1)
                if len(words)
                else []
            )
            hashes = {
                length: ngram_hashes(words, length) for length in {n for _, n in pieces}
            }
            yield from (
                (hashes[length][start], item_idx, start, length)
                for start, length in pieces
            )

    def _hits(self, words: np.ndarray) -> dict[int, set[int]]:
        """Map each item with a piece in ``words`` to its candidate starts, assuming no edits."""
        starts = defaultdict(set)
        for length in self._lengths:
            ngrams = ngram_hashes(words, length)
            positions = np.flatnonzero(self._slot_used[ngrams & self._slot_mask])
            low, high = (
                self._hashes.searchsorted(ngrams[positions], s)
                for s in ("left", "right")
            )
            for hit in np.flatnonzero(low < high):
                for item_idx, offset in self._places[low[hit] : high[hit]].tolist():
                    starts[item_idx].add(int(positions[hit]) - offset)
        return starts

    def _verify(
        self, item: list[int], words: np.ndarray, starts: set[int]
    ) -> tuple[int, int, int] | None:
        """Return the closest passage's edit distance and word span, or None if over budget."""
        max_edits = self._matching.budget(len(item))
        windows = [
            (max(0, start - max_edits), start + len(item) + max_edits)
            for start in starts
        ]
        passages = []
        for low, high in _merge_intervals(windows):
            edits, end = find_closest_passage(item, words[low:high].tolist())
            passages.append((edits, low + end))
        edits, end = min(passages)
        if edits > max_edits:
            return None
        reversed_words = words[:end][::-1][: len(item) + max_edits].tolist()
        return edits, end - find_closest_passage(item[::-1], reversed_words)[1], end


def _compute_rarity_weights(items: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield each item's word weights: 1 / count of the most frequent n-gram covering the word."""
    ngrams = [ngram_hashes(words, _TEMPLATE_WORDS) for words in items]
    distinct, counts = np.unique(np.concatenate(ngrams or [[]]), return_counts=True)
    for words, item_ngrams in zip(items, ngrams):
        ngram_counts = counts[distinct.searchsorted(item_ngrams)]
        max_counts = np.ones(len(words))
        for offset in range(_TEMPLATE_WORDS):
            covered = max_counts[offset : offset + len(ngram_counts)]
            np.maximum(covered, ngram_counts, out=covered)
        yield 1 / max_counts


def _split_into_pieces(weights: np.ndarray, num_pieces: int) -> list[tuple[int, int]]:
    """Return the start and length of ``num_pieces`` non-overlapping pieces of similar weight.

    A piece longer than an equal-length split would give is trimmed to its highest-weight span.
    This is safe because the span matches whenever the full piece does.
    """
    cum_weights = np.append(0, weights.cumsum())
    indices = np.arange(num_pieces)
    ideal_starts = (
        cum_weights.searchsorted(indices * cum_weights[-1] / num_pieces, "right") - 1
    )
    starts = (
        np.maximum.accumulate(ideal_starts - indices).clip(0, len(weights) - num_pieces)
        + indices
    )
    max_length = math.ceil(len(weights) / num_pieces)
    pieces = []
    for start, end in pairwise([*starts.tolist(), len(weights)]):
        if end - start > max_length:
            piece_cum_weights = cum_weights[start : end + 1]
            start += int(
                np.argmax(
                    piece_cum_weights[max_length:] - piece_cum_weights[:-max_length]
                )
            )
        pieces.append((start, min(end - start, max_length)))
    return pieces


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for low, high in sorted(intervals):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged
