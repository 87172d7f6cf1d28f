"""Compute exact word n-gram counts over a corpus, aggregated in hash buckets of bounded size.

A *count table* is an Arrow table of ``lang``, ``phrase`` and ``count``. Tasks pre-aggregate their
counts before the shuffle, and each n-gram is bucketed by a hash of all its words. As a result,
neither a very frequent n-gram nor a very common first word skews a bucket. Most n-grams occur once
and are smaller than the overhead of a shuffled row, so those with the same language and bucket are
packed into a single row, called a *packet*.

With too many buckets, a *slab* (the text a task counts at once) would yield one packet per n-gram.
The shuffle therefore uses a bounded number of coarse buckets, which the receiving tasks subdivide
with a local sort.

Building, hashing and aggregating n-grams takes many times the memory of their count table, and runs
in Python workers, where Spark can neither track nor spill it. So only the count table of one slab
or bucket is held in full, and that work is done one chunk at a time.
"""

import math
import re
import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.texts import CHUNK_LENGTH, limit_batch_size
from tidemark.runtime import releasing_shuffles, get_task_count
from tidemark.sources.parquet import stage

# Bytes of text a task counts at once; also the approximate amount of source text per bucket.
SLAB_BYTES = 4 << 20

# Maximum buckets a slab is partitioned into at once, unless the cluster's task count is higher.
FAN_OUT = 4_096

PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"

_SHARE_PHRASES = 1 << 15
_PACKET_SCHEMA = (
    "lang string, bucket long, phrases string, counts array<long>, is_settled boolean"
)
_NORMALISATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{PHRASE_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(PHRASE_DELIMITERS),
)


def plan_shuffle_buckets(spark: SparkSession, buckets: int) -> tuple[int, int]:
    """Return the number of shuffle buckets and the splits of each needed to reach ``buckets``."""
    coarse_buckets = min(buckets, max(FAN_OUT, get_task_count(spark)))
    return coarse_buckets, math.ceil(buckets / coarse_buckets)


def count_ngram_packets(
    texts: DataFrame, words: int, buckets: int, slab_bytes: int
) -> DataFrame:
    """Count the n-gram starting at each word of ``texts`` (``lang``, ``text``, no nulls).

    Returns packets. N-grams have length ``words``, or less at a delimiter or the end of the text.
    """
    return texts.mapInArrow(
        partial(_count_slabs, words, buckets, slab_bytes), _PACKET_SCHEMA
    )


def aggregate_packets(
    packets: DataFrame, words: int, min_count: int, buckets: int, num_splits: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Aggregate packets of n-grams up to length ``words`` and separate the frequent longest ones.

    Returns the frequent full-length n-grams as rows of ``lang``, ``phrase`` and ``count``, and the
    remainder as packets, in which each infrequent full-length n-gram has its last word dropped.
    """
    spark = packets.sparkSession
    aggregate_fn = partial(_aggregate_buckets, words, min_count, buckets)
    with limit_batch_size(spark), releasing_shuffles(spark):
        aggregated = stage(
            gather(packets, buckets, num_splits).mapInArrow(
                aggregate_fn, _PACKET_SCHEMA
            )
        )
    return from_packets(aggregated.where("is_settled")), aggregated.where(
        "NOT is_settled"
    )


def gather(packets: DataFrame, buckets: int, num_splits: int) -> DataFrame:
    """Shuffle packets once, split each bucket ``num_splits`` ways and sort locally by bucket."""
    num_partitions = min(buckets, get_task_count(packets.sparkSession))
    partitioned = packets.repartitionById(
        num_partitions, (F.col("bucket") % num_partitions).cast("int")
    )
    while (fan_out := min(num_splits, FAN_OUT)) > 1:
        buckets = buckets * fan_out
        num_splits = math.ceil(num_splits / fan_out)
        split_fn = partial(_split_buckets, buckets)
        partitioned = partitioned.sortWithinPartitions("bucket").mapInArrow(
            split_fn, _PACKET_SCHEMA
        )
    return partitioned.sortWithinPartitions("bucket")


def to_packets(rows: DataFrame, buckets: int) -> DataFrame:
    """Convert each row of ``lang``, ``phrase`` and ``count`` to a single-entry packet."""
    return rows.select(
        "lang",
        (F.crc32("phrase") % buckets).alias("bucket"),
        F.col("phrase").alias("phrases"),
        F.array("count").alias("counts"),
        F.lit(False).alias("is_settled"),
    )


def from_packets(packets: DataFrame) -> DataFrame:
    """Explode packets into rows of ``lang``, ``phrase`` and ``count``."""
    entries = F.arrays_zip(F.split("phrases", "\n"), "counts")
    return packets.select("lang", F.inline(entries).alias("phrase", "count"))


def _count_slabs(
    words: int, buckets: int, slab_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_bytes = min(slab_bytes, CHUNK_LENGTH)
    parts = (
        (lang, part, weight)
        for batch in batches
        for lang, text in zip(
            batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary())
        )
        for part, weight in _split_with_overlap(
            text.as_py().translate(_NORMALISATION_TABLE), words, chunk_bytes
        )
    )
    for slab in _batch_by_size(parts, slab_bytes):
        ngram_tables = (
            _extract_ngrams(*zip(*chunk), words)
            for chunk in _batch_by_size(slab, chunk_bytes)
        )
        yield from _partition_into_packets(_concat_counts(ngram_tables), buckets)


def _batch_by_size(parts: Iterable[tuple], size: int) -> Iterator[list[tuple]]:
    """Group (language, normalised text part, weight) tuples into lists of about ``size`` bytes."""
    batch, batch_bytes = [], 0
    for lang, part, weight in parts:
        batch.append((lang, part, weight))
        batch_bytes += len(part)
        if batch_bytes >= size:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _split_with_overlap(
    text: bytes, words: int, size: int
) -> Iterator[tuple[bytes, int]]:
    """Split a text into weighted parts that overlap enough to complete their last n-grams.

    N-grams starting in an overlap belong to the next part, so the overlap is also emitted with
    weight -1 to avoid double counting.
    """
    boundary_pattern = re.compile(rb"[^ \n]*((?: +[^ \n]+){0,%d})" % (words - 1))
    start = 0
    while start < len(text):
        boundary = boundary_pattern.match(text, start + size)
        yield text[start : boundary.end()], 1
        if overlap := boundary[1]:
            yield overlap, -1
        start = boundary.start(1)


def _extract_ngrams(langs: tuple, parts: tuple, weights: tuple, words: int) -> pa.Table:
    segments = pc.split_pattern(pa.array(parts, pa.string()), "\n")
    fields = pc.split_pattern(segments.values, " ")
    is_word = pc.not_equal(fields.values, "")
    tokens = fields.values.filter(is_word)
    segment_idx = fields.value_parent_indices().filter(is_word).to_numpy()
    segment_ends = np.bincount(segment_idx).cumsum()[segment_idx]
    positions = np.arange(len(segment_idx))

    phrases = tokens
    for offset in range(1, words):
        next_tokens = tokens.take(
            pa.array(positions + offset, mask=positions + offset >= segment_ends)
        )
        phrases = pc.binary_join_element_wise(
            phrases, next_tokens, " ", null_handling="skip"
        )
    part_idx = segments.value_parent_indices().to_numpy()[segment_idx]
    counts = np.array(weights)[part_idx]
    return pa.table(
        {"lang": pa.array(langs).take(part_idx), "phrase": phrases, "count": counts}
    )


def _concat_counts(tables: Iterable[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).combine_chunks()


def _compute_bucket_keys(table: pa.Table, buckets: int) -> np.ndarray:
    """Return a key per n-gram: its bucket in the high 32 bits and its checksum in the low 32."""
    phrase_bytes = (
        chunk["phrase"].view(pa.binary()).to_numpy(zero_copy_only=False)
        for chunk in table.to_batches(_SHARE_PHRASES)
    )
    checksums = np.fromiter(
        map(crc32, chain.from_iterable(phrase_bytes)), np.int64, len(table)
    )
    return ((checksums % buckets) << 32) | checksums


def _aggregate_in_chunks(
    table: pa.Table, buckets: int = 1
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield chunks of summed counts along with each row's bucket, in bucket order.

    Chunks are split only between checksums, so each holds the complete count of its n-grams.
    """
    keys = _compute_bucket_keys(table, buckets)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.unique(np.searchsorted(keys, keys[::_SHARE_PHRASES]))
    for start, end in pairwise([*starts, len(table)]):
        chunk = table.take(order[start:end]).append_column(
            "bucket", [keys[start:end] >> 32]
        )
        grouped = chunk.group_by(["lang", "phrase", "bucket"], use_threads=False)
        sums = grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        yield sums.drop_columns("bucket"), sums["bucket"].to_numpy()


def _partition_into_packets(
    table: pa.Table, buckets: int, is_settled: bool = False
) -> Iterator[pa.RecordBatch]:
    """Aggregate a count table and yield it as packets, one record batch per chunk."""
    for sums, bucket in _aggregate_in_chunks(table, buckets):
        yield _pack_counts(sums, bucket, buckets, is_settled)


def _pack_counts(
    table: pa.Table, bucket: np.ndarray, buckets: int, is_settled: bool
) -> pa.RecordBatch:
    langs, phrases, counts = (column.combine_chunks() for column in table.columns)
    packet_keys = (
        bucket + buckets * langs.dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    order = np.argsort(packet_keys)
    bounds = _run_bounds(packet_keys[order])
    first_rows = order[bounds[:-1]]
    return pa.record_batch(
        {
            "lang": langs.take(first_rows),
            "bucket": bucket[first_rows],
            "phrases": pc.binary_join(
                pa.ListArray.from_arrays(bounds, phrases.take(order)), "\n"
            ),
            "counts": pa.ListArray.from_arrays(bounds, counts.take(order)),
            "is_settled": np.full(len(first_rows), is_settled),
        }
    )


def _unpack_counts(packets: pa.RecordBatch) -> pa.Table:
    phrases = pc.split_pattern(packets["phrases"].cast(pa.string()), "\n")
    langs = packets["lang"].cast(pa.string()).take(phrases.value_parent_indices())
    return pa.table(
        {"lang": langs, "phrase": phrases.values, "count": packets["counts"].flatten()}
    )


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal non-negative values, then the last run's end."""
    return np.append(np.flatnonzero(np.diff(values, prepend=-1)), len(values))


def _split_buckets(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _partition_into_packets(_unpack_counts(batch), buckets)


def _group_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    slices = (
        (batch["bucket"][start].as_py(), batch[start:end])
        for batch in batches
        for start, end in pairwise(_run_bounds(batch["bucket"].to_numpy()))
    )
    for _, bucket_slices in groupby(slices, itemgetter(0)):
        yield map(itemgetter(1), bucket_slices)


def _merge_bucket_counts(batches: Iterable[pa.RecordBatch]) -> pa.Table:
    """Build a bucket's count table, re-aggregating whenever it doubles to limit duplicate rows."""
    tables = []
    for packets in batches:
        tables.append(_unpack_counts(packets))
        if sum(map(len, tables)) > max(SLAB_BYTES // 4, 2 * len(tables[0])):
            tables = [_concat_counts(tables)]
            tables = [
                _concat_counts(sums for sums, _ in _aggregate_in_chunks(tables.pop()))
            ]
    return _concat_counts(tables)


def _aggregate_buckets(
    words: int, min_count: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bucket_batches in _group_by_bucket(batches):
        yield from _aggregate_bucket(words, min_count, buckets, bucket_batches)


def _aggregate_bucket(
    words: int, min_count: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    remainder = []
    for table, _ in _aggregate_in_chunks(_merge_bucket_counts(batches)):
        is_full_length = (
            pc.count_substring(table["phrase"], " ").to_numpy() == words - 1
        )
        is_frequent = table["count"].to_numpy() >= min_count
        infrequent = table.filter(is_full_length & ~is_frequent)
        shortened = infrequent.set_column(
            1, "phrase", _drop_last_word(infrequent["phrase"], words)
        )
        remainder += [shortened, table.filter(~is_full_length)]
        yield from _partition_into_packets(
            table.filter(is_full_length & is_frequent), 1, is_settled=True
        )
    # Partition all chunks together so that the packets are as large as those from a slab.
    remainder = _concat_counts(remainder)
    yield from _partition_into_packets(remainder, buckets)


def _drop_last_word(phrases: pa.ChunkedArray, words: int) -> pa.Array | pa.ChunkedArray:
    if words == 1:
        return pa.repeat("", len(phrases))
    return pc.list_element(
        pc.split_pattern(phrases, " ", max_splits=1, reverse=True), 0
    )
