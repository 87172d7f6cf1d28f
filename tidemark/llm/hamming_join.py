"""Link all fingerprints within a given Hamming distance, using tries of bounded size.

If the bits are partitioned into k + 1 blocks, two fingerprints within distance k agree on at least
one whole block (pigeonhole principle). Each fingerprint is therefore assigned to one group per
block, and each group is a subtrie that one task can traverse independently. A group that is
oversized, because the corpus is large or many fingerprints are similar, is split recursively on its
remaining bits. Splitting never loses a link.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hamming_trie import HammingTries
from tidemark.operators.forest import boruvka_forest
from tidemark.operators.series import stack
from tidemark.operators.skew import join_salted
from tidemark.runtime import spread
from tidemark.sources.parquet import stage

TRIE_SIZE = 4_096

_FINGERPRINT_BITS = 64
_GROUP_KEYS = ["mask", "prefix"]


def link_similar_fingerprints(
    nodes: DataFrame, max_distance: int, max_trie_size: int = TRIE_SIZE
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) between rows of ``node`` and distinct ``fingerprint``.

    The connected components are the same as if all pairs within ``max_distance`` bits were linked,
    but a trie of up to ``max_trie_size`` fingerprints emits at most one edge per fingerprint.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must lie between 0 and {_FINGERPRINT_BITS - 1}")
    members = stack(split_into_bounded_groups(nodes, max_distance + 1, max_trie_size))
    return (
        spread(members, *_GROUP_KEYS)
        .sortWithinPartitions(*_GROUP_KEYS, "fingerprint")
        .mapInArrow(partial(_link_groups, max_distance), "node long, neighbour long")
    )


def split_into_bounded_groups(
    nodes: DataFrame, num_blocks: int, max_trie_size: int
) -> Iterator[DataFrame]:
    """Yield the nodes in groups whose fingerprints share a ``prefix`` in the bits of ``mask``."""
    initial_masks = (
        nodes.sparkSession.range(1)
        .select(_refine_masks(F.col("id"), num_blocks))
        .first()[0]
    )
    pending = nodes.withColumn(
        "finer", F.explode(F.lit(initial_masks).cast("array<long>"))
    )
    while True:
        members = pending.select(
            "node",
            "fingerprint",
            F.col("finer").alias("mask"),
            F.col("fingerprint").bitwiseAND(F.col("finer")).alias("prefix"),
        )
        can_split = F.bit_count("mask") + num_blocks <= _FINGERPRINT_BITS
        group_sizes = members.groupBy(*_GROUP_KEYS).count()
        oversized = stage(
            group_sizes.where((F.col("count") > max_trie_size) & can_split).select(
                *_GROUP_KEYS
            )
        )
        if oversized.isEmpty():
            yield members
            return
        subgroups = oversized.withColumn(
            "finer", _refine_masks(F.col("mask"), num_blocks)
        )
        joined = stage(
            join_salted(members, subgroups, _GROUP_KEYS, salt_by=["fingerprint"])
        )
        yield joined.where(F.isnull("finer")).drop("finer")
        pending = joined.withColumn("finer", F.explode("finer"))


def _refine_masks(mask: Column, num_blocks: int) -> Column:
    """Split the unset bits of ``mask`` round-robin into blocks; return ``mask`` ORed with each."""
    bits = F.expr(
        f"transform(sequence(0, {_FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    unset_bits = F.filter(bits, lambda bit: bit.bitwiseAND(mask) == 0)

    def with_block(block: Column) -> Column:
        block_bits = F.filter(unset_bits, lambda _, i: i % num_blocks == block)
        return F.aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(num_blocks - 1)), with_block)


def _link_groups(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members in _rebatch_by_group(batches):
        nodes = members["node"].to_numpy()
        root = np.arange(len(members))
        tries = HammingTries(
            members["fingerprint"].to_numpy(), _group_start_flags(members)
        )
        for left, right in tries.close_pairs(max_distance):
            disconnected = root[left] != root[right]
            if disconnected.any():
                root = boruvka_forest(
                    root[left[disconnected]], root[right[disconnected]], len(root)
                )[0][root]
        min_node = nodes.copy()
        np.minimum.at(min_node, root, nodes)
        has_edge = min_node[root] != nodes
        yield pa.record_batch(
            {"node": nodes[has_edge], "neighbour": min_node[root][has_edge]}
        )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no group spans multiple batches."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        last_group_start = int(np.flatnonzero(_group_start_flags(rows))[-1])
        if last_group_start:
            yield rows[:last_group_start]
        carryover = [rows[last_group_start:]]
    yield from carryover


def _group_start_flags(members: pa.RecordBatch) -> np.ndarray:
    mask, prefix = (members[name].to_numpy() for name in _GROUP_KEYS)
    return np.append(True, (mask[1:] != mask[:-1]) | (prefix[1:] != prefix[:-1]))
