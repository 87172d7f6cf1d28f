"""Two-stage suffix array construction in NumPy (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only S-type suffixes (those smaller than their successors, about half) are sorted by comparison.
The remaining L-type suffixes are placed by induced sorting: each is a byte followed by a smaller
suffix, so one ascending scan over the first-byte buckets always visits that successor first.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_ALPHABET_SIZE = 256
_WORD_BYTES = 8


class SuffixArray:
    """Selected suffixes of a byte string, sorted by their first ``depth`` bytes.

    ``order`` holds their start offsets. Each selected suffix must be at least ``depth`` bytes long.
    """

    def __init__(self, data: np.ndarray, selected: np.ndarray, depth: int):
        # The sentinel makes every suffix that starts with a zero byte S-type.
        sentinel = np.array([0] * (depth + _WORD_BYTES) + [1], np.uint8)
        self._text = np.concatenate([data, sentinel])
        self._words = np.ndarray(
            len(self._text) - _WORD_BYTES, "<u8", self._text, strides=(1,)
        )
        self._depth = depth

        selected = np.concatenate([selected, np.zeros(len(sentinel), bool)])
        is_s_type = self._smaller_than_successor()
        required = _with_successors(selected, is_s_type)
        order = self._induce(
            self._sort_directly(np.flatnonzero(required & is_s_type)),
            required & ~is_s_type,
        )
        self.order = order.compress(selected.take(order))

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP array: bytes shared with the previous suffix, capped at ``depth``."""
        lcp = np.zeros(len(self.order), np.int32)
        prefixes = self._words[self.order]
        lcp[1:] = _common_prefix_bytes(prefixes[1:], prefixes[:-1])
        matching = np.flatnonzero(lcp == _WORD_BYTES)
        for offset in range(_WORD_BYTES, self._depth, _WORD_BYTES):
            words, starts = self._words[offset:], self.order
            matched_bytes = _common_prefix_bytes(
                words[starts[matching]], words[starts[matching - 1]]
            )
            lcp[matching] += matched_bytes
            matching = matching.compress(matched_bytes == _WORD_BYTES)
        return np.minimum(lcp, self._depth)

    def _smaller_than_successor(self) -> np.ndarray:
        current_bytes = self._text[:-1]
        next_bytes = self._text[1:]
        is_s_type = np.append(
            (current_bytes < next_bytes) | (current_bytes == 0), False
        )
        # Within a run of equal bytes, the first differing byte determines the suffix type.
        ties = np.flatnonzero((current_bytes == next_bytes) & (current_bytes != 0))
        run_ends = ties[np.diff(ties, append=-1) != 1]
        is_s_type[ties] = is_s_type[run_ends[run_ends.searchsorted(ties)] + 1]
        return is_s_type

    def _sort_directly(self, starts: np.ndarray) -> np.ndarray:
        """Sort suffixes by their first eight bytes as an integer, breaking ties as strings."""
        prefixes = self._words[starts].byteswap()
        prefix_order = prefixes.argsort()
        starts = starts[prefix_order]
        prefixes = prefixes[prefix_order]
        equals_next = prefixes[1:] == prefixes[:-1]
        tied = np.flatnonzero(
            np.append(equals_next, False) | np.append(False, equals_next)
        )
        tied_starts = starts[tied]
        width = max(self._depth, _WORD_BYTES)
        strings = (
            sliding_window_view(self._text, width)[tied_starts]
            .view(f"S{width}")
            .ravel()
        )
        starts[tied] = tied_starts[strings.argsort(kind="stable")]
        return starts

    def _induce(self, s_order: np.ndarray, is_l_type: np.ndarray) -> np.ndarray:
        """Fill each bucket with its L-type suffixes in scan order, then its S-type suffixes."""
        l_sizes = np.bincount(self._text.compress(is_l_type), minlength=_ALPHABET_SIZE)
        s_sizes = np.bincount(self._text.take(s_order), minlength=_ALPHABET_SIZE)
        bucket_ends = np.cumsum(l_sizes + s_sizes)
        order = np.empty(bucket_ends[-1], np.int64)
        order[_bucket_slots(bucket_ends - s_sizes, s_sizes)] = s_order

        # The first byte of each suffix's predecessor if it is L-type, otherwise zero. This is
        # unambiguous because an L-type suffix never starts with a zero byte.
        preceding_bytes = np.roll(self._text * is_l_type, 1)
        next_free = bucket_ends - s_sizes - l_sizes
        scan_pos = 0
        for byte in np.flatnonzero(l_sizes + s_sizes):
            while scan_pos < bucket_ends[byte]:
                scan_end = (
                    next_free[byte] if next_free[byte] > scan_pos else bucket_ends[byte]
                )
                successors = order[scan_pos:scan_end]
                scan_pos = scan_end
                first_bytes = preceding_bytes.take(successors)
                sizes = np.bincount(first_bytes, minlength=_ALPHABET_SIZE)
                induced = successors[first_bytes.argsort(kind="stable")[sizes[0] :]] - 1
                sizes[0] = 0
                order[_bucket_slots(next_free, sizes)] = induced
                next_free += sizes
        return order


def _with_successors(selected: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Mark the selected suffixes and those they are induced from, up to the next S-type suffix."""
    required = selected.copy()
    frontier = np.flatnonzero(selected[:-1] & ~is_s_type[:-1] & ~selected[1:])
    while len(frontier):
        required[frontier + 1] = True
        frontier = frontier[~is_s_type[frontier + 1]] + 1
    return required


def _bucket_slots(first_slots: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return ``sizes[i]`` consecutive indices from ``first_slots[i]`` for each bucket ``i``."""
    return np.repeat(first_slots - np.cumsum(sizes) + sizes, sizes) + np.arange(
        sizes.sum()
    )


def _common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    diff_bits = left ^ right
    return np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
