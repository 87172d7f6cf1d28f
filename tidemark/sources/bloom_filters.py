"""Bloom filter for dropping rows that cannot match a set of join keys before a shuffle.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key sets a few bits in one
64-bit word. The words form a DataFrame of bounded size, built by an aggregation and probed by a
broadcast join, so the probe side keeps its partitioning, bucketing and sort order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 21

_BITS_PER_KEY = 8
# Above this load, the false positive rate exceeds a third and the broadcast is not worth its cost.
_MAX_KEYS_PER_WORD = 16


@dataclass(frozen=True)
class BloomFilter:
    """A filter of ``size`` words. ``words`` holds the nonzero ones, or is None to pass all rows."""

    columns: Sequence[str]
    size: int
    words: DataFrame | None

    @classmethod
    def of(cls, keys_df: DataFrame) -> "BloomFilter":
        """Build a filter from a DataFrame of keys, which may contain duplicates.

        One word is allocated per key, for a false positive rate of a few in 100,000. The size is
        capped at ``MAX_WORDS``; beyond that many keys, the rate rises until every row passes.
        """
        columns = keys_df.columns
        (num_keys,) = keys_df.agg(F.approx_count_distinct(F.xxhash64(*columns))).first()
        size = min(2 ** math.ceil(math.log2(num_keys + 1)), MAX_WORDS)
        if num_keys > size * _MAX_KEYS_PER_WORD:
            return cls(columns, size, None)
        by_word = keys_df.groupBy(_word_index(columns, size).alias("filter_word"))
        return cls(
            columns,
            size,
            by_word.agg(F.bit_or(_bit_mask(columns)).alias("filter_bits")),
        )

    def sift(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that match a key, plus any false positives.

        The key columns must have the same types as those used to build the filter.
        """
        if self.words is None:
            return rows
        mask = _bit_mask(self.columns)
        word_matches = F.col("filter_word") == _word_index(self.columns, self.size)
        all_bits_set = F.bitwise_not("filter_bits").bitwiseAND(mask) == 0
        return rows.join(
            F.broadcast(self.words), word_matches & all_bits_set, "left_semi"
        )


def _word_index(columns: Sequence[str], size: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(size))


def _bit_mask(columns: Sequence[str]) -> Column:
    """Build a key's bit mask, using six-bit slices of a second hash as bit positions."""
    key_hash = F.xxhash64(F.xxhash64(*columns))
    positions = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
