"""Best-fit decreasing bin packing within one partition, and lower bounds on the bin count."""

from bisect import bisect_left, insort

import numpy as np

# The lower bound rounds lengths down to multiples of 1/k of a bin, for k from 2 up to this value.
_MAX_ROUNDING_LEVEL = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and its offset in that bin.

    Items are placed, longest first, in the fullest bin that has room. Ties between equal items, and
    between equally full bins, go to the lowest index in ``lengths``.
    """
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    open_bins = []
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_index = bisect_left(open_bins, (length,))
        free_space, bin_id = (
            open_bins.pop(best_index)
            if best_index < len(open_bins)
            else (capacity, item)
        )
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bin_ids, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``."""
    return bin_count_lower_bound_from_counts(
        *np.unique(lengths.astype(np.int64), return_counts=True), capacity
    )


def bin_count_lower_bound_from_counts(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> int:
    """Compute ``bin_count_lower_bound`` from ascending ``sizes`` and their ``counts``.

    A dual feasible function transforms lengths so that any set that fitted in a bin still fits; the
    transformed total is then a lower bound. This tries the rounding functions of Fekete and Schepers
    (2001), each after every threshold of Martello and Toth (1990): an item below the threshold
    counts as zero, and one that leaves less free space than the threshold counts as a full bin. All
    arithmetic is in integers.
    """
    thresholds = np.append(sizes[2 * sizes <= capacity], [0, (capacity + 1) // 2])
    start = sizes.searchsorted(thresholds)
    end = sizes.searchsorted(capacity - thresholds, "right")

    def compute_bound(values: np.ndarray, scaled_capacity: int) -> int:
        cum_sizes, cum_counts = (
            np.append(0, np.cumsum(arr)) for arr in (values * counts, counts)
        )
        shared_bins = -((cum_sizes[start] - cum_sizes[end]) // scaled_capacity)
        return int((cum_counts[-1] - cum_counts[end] + shared_bins).max())

    bounds = [compute_bound(sizes, capacity)]
    for level in range(2, _MAX_ROUNDING_LEVEL + 1):
        quotient, remainder = np.divmod(level * sizes, capacity)
        rounded = np.where(remainder == 0, (level - 1) * sizes, quotient * capacity)
        bounds.append(compute_bound(rounded, (level - 1) * capacity))
    return max(bounds)
