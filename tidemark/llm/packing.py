"""Pack tokenized documents into fixed-length sequences with little padding.

Only documents longer than a sequence are split. The pieces are hashed into partitions of bounded
size, and each partition is packed with best-fit decreasing and compared with a lower bound. A
partition that meets its bound is provably optimal and releases only its least-filled sequence; one
with an optimality gap releases every sequence that is not full. Released sequences are reshuffled
and repacked until a round no longer reduces the sequence count.

Packing operates on lengths only; the tokens stay in a staged table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.best_fit import (
    best_fit_decreasing,
    bin_count_lower_bound,
    bin_count_lower_bound_from_counts,
)
from tidemark.llm.byte_level import SegmentEncoder
from tidemark.llm.texts import limit_batch_size
from tidemark.operators.series import stack
from tidemark.runtime import spread
from tidemark.sources.parquet import stage

# Encoding a batch of texts uses about ten times its size in memory.
_BATCH_MEGABYTES = 4
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids array<int>"
_PLACEMENT_COLUMNS = ["sequence_id", "offset", "gap"]
_REPACKED_SCHEMA = (
    "item long, length long, sequence_id long, offset long, gap long, "
    "is_loose boolean, has_gained boolean"
)


@dataclass(frozen=True)
class PackingConfig:
    """Tokens per sequence, pieces per partition, and the maximum number of exchange rounds."""

    capacity: int = 1_024
    partition_pieces: int = 50_000
    exchanges: int = 6

    def __post_init__(self):
        if min(self.capacity, self.partition_pieces) < 1 or self.exchanges < 0:
            raise ValueError("sizes must be positive, and exchanges not negative")


@dataclass(frozen=True)
class PackingCertificate:
    """A packing's sequence count, the lower bound on it (``fewest``), and its padding token count."""

    sequences: int
    fewest: int
    padding: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack the corpus into rows of ``sequence_id``, ``token_ids`` and their source ``pieces``.

    See ``tokenize_into_pieces`` for tokenization and edge cases, and ``with_placements`` for
    tie-breaking.
    """
    pieces = with_placements(
        tokenize_into_pieces(docs, tokenizer_file, end_id, config.capacity), config
    )
    origin = F.struct("offset", "doc_id", "start", "length").alias("origin")
    sorted_parts = F.sort_array(F.collect_list(F.struct(origin, "token_ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_parts)
    token_ids = F.flatten("parts.token_ids").alias("token_ids")
    return sequences.select(
        "sequence_id", token_ids, F.col("parts.origin").alias("pieces")
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Return ``start``, ``length`` and ``token_ids`` per ``doc_id`` and zero-based ``piece``.

    ``tokenizer_file`` is a definition for the ``tokenizers`` library and is read only on the driver.
    ``end_id`` is appended to every document, and is the only token for a null or empty text. A
    document longer than ``capacity`` tokens is split so that every piece but the first is full.

    Texts are never truncated. Duplicate rows each produce their own pieces, null ids stay null, and
    empty input gives empty output. Other columns are ignored, regardless of their names.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SegmentEncoder(tokenizer_json)
        for batch in batches:
            token_ids, doc_ends = encoder.encode(batch["text"].to_pylist())
            doc_lengths = np.diff(doc_ends, prepend=0).astype(np.int64) + 1
            yield _build_piece_batch(
                batch["doc_id"],
                np.insert(token_ids, doc_ends, end_id),
                doc_lengths,
                capacity,
            )

    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def with_placements(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id``, ``offset`` within the sequence, and ``gap``.

    ``gap`` is the number of sequences by which the row's last partition exceeded its lower bound,
    so 0 proves that partition optimal. Ties in length are broken by row order. A row whose length
    is null, non-positive or at least the capacity gets its own sequence. Other columns are
    preserved unless their names collide with an output column.
    """
    item_id = F.monotonically_increasing_id().alias("item")
    length = F.col("length").cast("long")
    with limit_batch_size(pieces.sparkSession, _BATCH_MEGABYTES):
        rows = stage(
            pieces.drop(*_PLACEMENT_COLUMNS).select(
                item_id, length, F.struct("*").alias("row")
            )
        )
    zero = F.lit(0).cast("long")
    singletons = rows.withColumns(
        {"sequence_id": F.col("item"), "offset": zero, "gap": zero}
    )
    is_packable = F.zeroifnull(length).between(1, config.capacity - 1)
    placements = stack(
        _run_exchange_rounds(singletons.where(is_packable), config)
    ).select("item", *_PLACEMENT_COLUMNS)
    packed = rows.where(is_packable).join(placements, "item")
    return packed.unionByName(singletons.where(~is_packable)).select(
        "row.*", *_PLACEMENT_COLUMNS
    )


def certify_packing(placements: DataFrame, capacity: int) -> PackingCertificate:
    """Compare the output of ``with_placements`` with the global lower bound across all partitions.

    The bound needs only a histogram of piece lengths, so at most ``capacity`` rows are collected.
    A row that cannot share a sequence counts as a full sequence, and empty input gives all zeros.
    """
    length = F.col("length")
    starts_sequence = F.col("offset") == 0
    effective_length = (
        F.when(length.between(1, capacity), length).otherwise(capacity).cast("long")
    )
    histogram = placements.groupBy(effective_length.alias("length")).agg(
        F.count("*"), F.count_if(starts_sequence)
    )
    lengths, counts, start_counts = (
        column.to_numpy() for column in histogram.toArrow().sort_by("length")
    )
    num_sequences = int(start_counts.sum())
    num_tokens = int(lengths @ counts)
    lower_bound = bin_count_lower_bound_from_counts(lengths, counts, capacity)
    return PackingCertificate(
        num_sequences, lower_bound, num_sequences * capacity - num_tokens
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - (np.cumsum(piece_counts) - piece_counts)[doc_index]
    )
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "token_ids": pa.ListArray.from_arrays(
                np.append(0, np.cumsum(end - start)), token_ids
            ),
        }
    )


def _run_exchange_rounds(
    pending: DataFrame, config: PackingConfig
) -> Iterator[DataFrame]:
    """Yield the items finalized in each round. Hash partitioning keeps each sequence intact."""

    def repack(items: pa.Table) -> pa.Table:
        return _repack_partition(items, config.capacity)

    num_pending = pending.count()
    for round_index in range(config.exchanges + 1):
        num_partitions = max(math.ceil(num_pending / config.partition_pieces), 1)
        partition_id = F.pmod(
            F.xxhash64("sequence_id", F.lit(round_index)), num_partitions
        ).alias("partition")
        partitioned = spread(
            pending.select("item", "length", "sequence_id", "offset", partition_id),
            "partition",
        )
        packed = stage(
            partitioned.groupBy("partition").applyInArrow(repack, _REPACKED_SCHEMA)
        )
        yield packed.where("NOT is_loose")
        pending = packed.where("is_loose")
        num_pending, has_improved = packed.agg(
            F.count_if("is_loose"), F.bool_or("has_gained")
        ).first()
        if num_partitions == 1 or not has_improved:
            break
    yield pending


def _repack_partition(items: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition, keeping the existing packing unless the new one uses fewer sequences."""
    items = items.sort_by("item")
    item_ids, lengths, sequence_ids, offsets = (
        items[name].to_numpy() for name in items.column_names[:4]
    )
    first_item_indices, new_offsets = best_fit_decreasing(lengths, capacity)
    has_improved = np.count_nonzero(new_offsets == 0) < np.count_nonzero(offsets == 0)
    if has_improved:
        sequence_ids = item_ids[first_item_indices]
        offsets = new_offsets

    bin_indices = np.unique_inverse(sequence_ids).inverse_indices
    loads = np.bincount(bin_indices, lengths)
    gap = len(loads) - bin_count_lower_bound(lengths, capacity)
    needs_repacking = (loads[bin_indices] < capacity) & (
        (gap > 0) | (bin_indices == loads.argmin())
    )
    return pa.table(
        {
            "item": item_ids,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "gap": np.full(len(item_ids), gap),
            "is_loose": needs_repacking,
            "has_gained": np.full(len(item_ids), has_improved),
        }
    )
