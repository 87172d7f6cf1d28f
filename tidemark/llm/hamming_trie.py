"""Find pairs of 64-bit values within a given Hamming distance by self-joining binary tries.

Nodes are traversed in pairs. The number of bits in which every value under one node differs from
every value under the other can only grow with depth, so a pair is pruned as soon as that number
exceeds the maximum distance. Any pair of leaves that is not pruned is a match.
"""

from collections.abc import Iterator

import numpy as np

_PAIRS_PER_STEP = 1 << 16


class HammingTries:
    """One path-compressed trie per group of values. Node ``i`` is the leaf for value ``i``.

    Values must be distinct and sorted within each group. ``is_group_start`` flags the first value
    of each group.
    """

    def __init__(self, values: np.ndarray, is_group_start: np.ndarray):
        values, self._leaves = values.view(np.uint64), len(values)
        # The internal node (fork) between values ``i`` and ``i + 1`` has index ``leaves + i``.
        split_points = np.flatnonzero(~is_group_start[1:])
        self._forks = self._leaves + split_points
        self._height = np.zeros(2 * self._leaves, np.uint8)
        self._height[self._forks] = _bit_lengths(
            values[split_points] ^ values[split_points + 1]
        )
        self._children = np.zeros((2, 2 * self._leaves), np.int64)
        # Per-node masks of the bits that are 1, and those that are 0, in every value of its subtrie.
        self._ones = np.tile(values, 2)
        self._zeros = np.tile(~values, 2)
        self._link_forks(split_points)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, the indices of all same-group pairs within ``max_distance`` bits."""
        stack = [self._children[:, self._forks]]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_PER_STEP:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            a, b = pairs
            diff_bits = (self._ones[a] & self._zeros[b]) | (
                self._zeros[a] & self._ones[b]
            )
            a, b = pairs.compress(np.bitwise_count(diff_bits) <= max_distance, axis=1)
            higher = np.where(self._height[a] >= self._height[b], a, b)
            lower = a + b - higher
            is_leaf_pair = higher < self._leaves
            if is_leaf_pair.any():
                yield a[is_leaf_pair], b[is_leaf_pair]
            if not is_leaf_pair.all():
                children = self._children[:, higher[~is_leaf_pair]].ravel()
                stack.append(np.stack([children, np.tile(lower[~is_leaf_pair], 2)]))

    def _link_forks(self, split_points: np.ndarray) -> None:
        """Build the tries bottom-up by merging adjacent subtries."""
        # For the first and last leaf of each subtrie built so far: its root and its opposite leaf.
        root = np.arange(self._leaves)
        other_end = np.arange(self._leaves)
        heights = self._height[self._forks]
        for height in np.unique(heights):
            splits = split_points[heights == height]
            parent = self._leaves + splits
            left = root[splits]
            right = root[splits + 1]
            self._children[:, parent] = left, right
            self._ones[parent] = self._ones[left] & self._ones[right]
            self._zeros[parent] = self._zeros[left] & self._zeros[right]
            first = other_end[splits]
            last = other_end[splits + 1]
            root[first], root[last] = parent, parent
            other_end[first], other_end[last] = last, first


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> shift)
    return np.bitwise_count(values)
