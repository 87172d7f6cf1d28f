"""Split texts into fragments so that identical byte windows are shuffled to the same partition.

A window's anchor is its minimizer (Roberts et al., 2004): the smallest hash of its shorter
substrings. It depends only on the window's content, but adjacent windows usually share it, so a run
of them is shuffled as one fragment. To limit skew, a window with a known hot anchor falls back to
longer substrings and finally to its full content, which distributes a common phrase evenly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from zstandard import compress, decompress

from tidemark.llm.texts import byte_symbols, ngram_hashes

# ``owner`` and ``version`` identify a text; ``offset`` locates the first of the fragment's
# ``windows`` in it. ``settled`` marks a known duplicate of an earlier document, with no text kept.
_HEADER_DTYPE = np.dtype(
    [
        ("owner", "<i8"),
        ("version", "<i4"),
        ("offset", "<i4"),
        ("windows", "<u2"),
        ("part", "<u4"),
        ("settled", "?"),
    ]
)
_LENGTH_BYTES = 4
_COMPRESSION_LEVEL = 2

# A contiguous chunk of a text: (owner, version, offset, bytes).
TextChunk = tuple[int, int, int, bytes]


@dataclass(frozen=True)
class Fragmenter:
    """Builds, serializes and deserializes fragments for windows of ``window`` bytes."""

    window: int
    crowded_anchors: np.ndarray = field(default_factory=lambda: np.array([], np.uint32))

    @property
    def anchor_lengths(self) -> tuple[int, int, int]:
        """The substring lengths used to compute anchors, in order of preference."""
        return max(1, self.window // 4), max(1, self.window // 2), self.window

    @property
    def record(self) -> np.dtype:
        """The structured dtype of a fragment. Its text is padded with at least one zero byte."""
        text_field = ("text", "u1", (self._most_windows + self.window,))
        return np.dtype([*_HEADER_DTYPE.descr, ("route", "<u8"), text_field])

    @property
    def _most_windows(self) -> int:
        return self.window - self.anchor_lengths[0] + 1

    def anchor_choices(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield the anchor of every window, as one array for each of the ``anchor_lengths``."""
        symbols = byte_symbols(text)
        for length in self.anchor_lengths:
            yield _sliding_minimum(
                ngram_hashes(symbols, length), self.window - length + 1
            )

    def cut(self, chunks: Sequence[TextChunk]) -> np.ndarray:
        """Split chunks into fragments that cover each window once, with a hashed ``route`` key."""
        owners, versions, offsets, texts = zip(*chunks)
        width = self.record["text"].itemsize
        data = b"".join([*texts, bytes(width)])
        anchors = self._anchors(data)
        bounds = np.cumsum([0, *map(len, texts)])
        window_ends = bounds[1:] - self.window + 1

        is_start = np.ones(bounds[-1], bool)
        is_start[1:] = anchors[1 : bounds[-1]] != anchors[: bounds[-1] - 1]
        is_start[bounds[:-1]] = True
        starts = _split_long_runs(
            np.flatnonzero(is_start), bounds[-1], self._most_windows
        )
        chunk_idx = bounds.searchsorted(starts, "right") - 1
        num_windows = (
            np.minimum(np.append(starts[1:], bounds[-1]), window_ends[chunk_idx])
            - starts
        )
        starts, chunk_idx, num_windows = (
            values[num_windows > 0] for values in (starts, chunk_idx, num_windows)
        )

        fragments = np.zeros(len(starts), self.record)
        fragments["owner"] = np.array(owners)[chunk_idx]
        fragments["version"] = np.array(versions)[chunk_idx]
        fragments["offset"] = (np.array(offsets) - bounds[:-1])[chunk_idx] + starts
        fragments["windows"] = num_windows
        fragments["route"] = ngram_hashes(anchors[starts].astype(np.uint64), 1)
        rows = sliding_window_view(np.frombuffer(data, np.uint8), width)[starts]
        fragments["text"] = rows * self._text_flags(fragments)
        return fragments

    def pack(self, fragments: np.ndarray) -> bytes:
        """Compress fragments without routes or padding, transposing headers to compress better."""
        headers = fragments.view(np.uint8).reshape(len(fragments), -1)[
            :, : _HEADER_DTYPE.itemsize
        ]
        sections = (headers.T.copy(), fragments["text"][self._text_flags(fragments)])
        packed_headers, packed_text = (
            compress(part, _COMPRESSION_LEVEL) for part in sections
        )
        return (
            len(packed_headers).to_bytes(_LENGTH_BYTES) + packed_headers + packed_text
        )

    def unpack(self, packet: bytes) -> np.ndarray:
        """Deserialize fragments produced by ``pack``."""
        text_start = _LENGTH_BYTES + int.from_bytes(packet[:_LENGTH_BYTES])
        sections = (packet[_LENGTH_BYTES:text_start], packet[text_start:])
        headers, text = (np.frombuffer(decompress(part), np.uint8) for part in sections)
        headers = headers.reshape(_HEADER_DTYPE.itemsize, -1).T
        fragments = np.zeros(len(headers), self.record)
        fragments.view(np.uint8).reshape(len(headers), -1)[
            :, : _HEADER_DTYPE.itemsize
        ] = headers
        fragments["text"][self._text_flags(fragments)] = text
        return fragments

    def _text_flags(self, fragments: np.ndarray) -> np.ndarray:
        lengths = np.where(
            fragments["settled"], 0, fragments["windows"] + self.window - 1
        )
        return prefix_mask(lengths, self.record["text"].itemsize)

    def _anchors(self, text: bytes) -> np.ndarray:
        candidates = self.anchor_choices(text)
        anchors = next(candidates)
        for _ in self.anchor_lengths[1:]:
            is_hot = self._are_crowded(anchors)
            if not is_hot.any():
                break
            anchors = np.where(is_hot, next(candidates), anchors)
        return anchors

    def _are_crowded(self, anchors: np.ndarray) -> np.ndarray:
        """Return a mask of the hot anchors, using one lookup per run of equal anchors."""
        run_starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        low, high = (
            self.crowded_anchors.searchsorted(anchors[run_starts], s)
            for s in ("left", "right")
        )
        return np.repeat(low < high, np.diff(run_starts, append=len(anchors)))


def settle_copies(fragments: np.ndarray) -> np.ndarray:
    """Deduplicate fragments and mark as ``settled`` those whose exact text a lower owner ID has.

    Every window of such a copy is a duplicate, and it adds no information about other fragments.
    Its text is cleared and it is rerouted by owner, so any number of copies loads a bucket like one.
    """
    content_ids = _factorize_rows(
        fragments["text"], fragments["windows"], fragments["settled"]
    )
    min_owner = np.full(len(fragments), np.iinfo(np.int64).max)
    np.minimum.at(min_owner, content_ids, fragments["owner"].copy())
    copies = np.flatnonzero(fragments["owner"] > min_owner[content_ids])
    fragments["settled"][copies] = True
    fragments["text"][copies] = 0
    fragments["route"][copies] = ngram_hashes(
        fragments["owner"][copies].view(np.uint64), 1
    )

    shared = np.flatnonzero(np.bincount(content_ids)[content_ids] > 1)
    location_ids = _factorize_rows(
        *[fragments[name][shared] for name in ("owner", "version", "offset")]
    )
    duplicates = np.delete(shared, np.unique(location_ids, return_index=True)[1])
    return np.delete(fragments, duplicates) if len(duplicates) else fragments


def prefix_mask(counts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask with ``width`` columns whose row ``i`` has its first ``counts[i]`` set."""
    return np.tri(width + 1, width, -1, bool).take(counts, axis=0)


def _factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Return an integer code for each row. Byte-identical rows share a code."""
    keys = np.column_stack(
        [np.atleast_2d(column.T).T.view(np.uint8) for column in columns]
    )
    rows = pa.Array.from_buffers(
        pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
    )
    return rows.dictionary_encode().indices.to_numpy()


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _split_long_runs(starts: np.ndarray, end: int, max_length: int) -> np.ndarray:
    """Return the run ``starts`` with extra ones inserted so that no run exceeds ``max_length``."""
    counts = -(-np.diff(starts, append=end) // max_length)
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - max_length * offsets, counts) + max_length * np.arange(
        counts.sum()
    )
