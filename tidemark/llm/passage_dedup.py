"""Deduplicate passages across documents with suffix arrays, keeping the earliest document's copy.

The corpus is split into fragments and shuffled into buckets of bounded size so that identical
windows are co-located (see ``fragments``). Within a bucket, the suffix array makes identical windows
adjacent, and the longest common prefixes of neighbours delimit each run of them. Every window in a
run is a duplicate except those from its earliest document. The result is exact and independent of
partitioning.

Fragments are shuffled in compressed packets. Each task writes to at most ``MAX_FAN_OUT``
destinations, which keeps packets full for any number of buckets. With more buckets than that, the
shuffle takes two or more hops.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tidemark.llm.fragments import Fragmenter, TextChunk, prefix_mask, settle_copies
from tidemark.llm.suffix_array import SuffixArray
from tidemark.llm.texts import corpus_bytes, limit_batch_size, text_bytes
from tidemark.runtime import releasing_shuffles, get_task_count
from tidemark.sources.parquet import stage

MIN_REPEAT_BYTES = 50
BUCKET_BYTES = 8 << 20
MAX_HOT_ANCHORS = 4_000_000
MAX_FAN_OUT = 4_096

_PARTS_PER_BUCKET = 16
_CHUNK_BATCH_BYTES = 256 << 10
_FRAGMENT_BUFFER_BYTES = 32 << 20
_PROBES_PER_BUCKET = 256
_ROW_OVERHEAD_BYTES = 64
_IDENTITY_COLUMNS = ["owner", "version"]
_PACKET_SCHEMA = "bucket int, packet binary"
_SPAN_SCHEMA = "owner long, version int, start int, end int"
_DEDUP_RESULT_SCHEMA = (
    "kept_bytes binary, removed_spans array<struct<start: int, end: int>>"
)


def with_repeats_removed(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add ``removed_spans`` (duplicate UTF-8 byte ranges) and ``kept_bytes`` (the remaining text).

    A byte is removed if it is part of a substring of ``min_bytes`` that also occurs in the original
    text of a document with a smaller ``doc_id``. Spans are maximal and sorted, with a zero-based
    ``start`` and an ``end``; they may split a multi-byte character. Rows with the same id are not
    deduplicated against each other, and a null id sorts last. A null or empty text yields no bytes
    and no spans.

    Duplicate rows get identical results, and empty input gives empty output. Other columns are
    preserved unless their names collide with an output column. Each task processes about
    ``bucket_bytes`` at a time, regardless of text length.
    """
    if not 1 <= min_bytes <= 1_024:
        raise ValueError("min_bytes must lie between 1 and 1024")
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max))
    key_columns = [owner.alias("owner"), F.hash(text_bytes()).alias("version")]
    with releasing_shuffles(docs.sparkSession), limit_batch_size(docs.sparkSession):
        texts = docs.select(*key_columns, text_bytes().alias("text"))
        spans = stage(_find_repeated_spans(texts, min_bytes, bucket_bytes))
        skewed_keys = F.broadcast(stage(_find_skewed_rows(texts, bucket_bytes)))

    spans_by_text = spans.groupBy(*_IDENTITY_COLUMNS).agg(
        F.collect_set(
            F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
        ).alias("spans")
    )
    # Salt by partition id, since duplicate rows differ only in their input partition.
    num_salts = F.coalesce("salts", F.lit(1))
    row_salt = F.spark_partition_id() % num_salts
    exploded_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    spans_by_text = spans_by_text.join(
        skewed_keys, _IDENTITY_COLUMNS, "left"
    ).withColumn("salt", exploded_salt)
    rows = docs.select(*key_columns, F.struct("*").alias("row")).join(
        skewed_keys, _IDENTITY_COLUMNS, "left"
    )
    dedup_result = _remove_spans(F.col("row.text").cast("binary"), F.col("spans"))
    row = F.col("row").withField("kept_bytes", dedup_result["kept_bytes"])
    return (
        rows.withColumn("salt", row_salt)
        .join(spans_by_text, [*_IDENTITY_COLUMNS, "salt"], "left")
        .select(
            row.withField("removed_spans", dedup_result["removed_spans"]).alias("row")
        )
        .select("row.*")
    )


def crowded_anchors(texts: DataFrame, window: int, bucket_bytes: int) -> np.ndarray:
    """Return the sorted hot anchors: those whose distinct windows would fill a quarter of a bucket.

    ``texts`` must have ``owner``, ``version`` and binary ``text`` columns. Like range partition
    bounds, the anchors are estimated from a sample: they affect only where a window is compared,
    never whether it is compared.
    """
    sample_rate = min(1.0, math.sqrt(_PROBES_PER_BUCKET / bucket_bytes))

    def sample_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _chunk_texts(batches, window):
            text = b"".join(chunk[-1] for chunk in chunks)
            *anchor_choices, window_hashes = Fragmenter(window).anchor_choices(text)
            sampled_indices = np.flatnonzero(window_hashes < sample_rate * 2**32)
            for anchors in anchor_choices:
                columns = {
                    "anchor": anchors[sampled_indices],
                    "window": window_hashes[sampled_indices],
                }
                yield pa.record_batch(
                    {name: ids.view(np.int32) for name, ids in columns.items()}
                )

    hot_anchors = (
        texts.where(F.pmod(F.xxhash64("owner", "version"), 2**30) < sample_rate * 2**30)
        .mapInArrow(sample_anchors, "anchor int, window int")
        .groupBy("anchor")
        .agg(F.count_distinct("window").alias("windows"))
        .where(F.col("windows") > sample_rate * sample_rate * bucket_bytes / 4)
        .orderBy(F.desc("windows"), "anchor")
        .limit(MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy().view(np.uint32))


def _find_skewed_rows(texts: DataFrame, bucket_bytes: int) -> DataFrame:
    """Return the keys whose duplicate rows overflow a bucket, with the number of ``salts`` for each.

    The result is limited to the task count, so any omitted key has less than one task's share of
    the table.
    """
    num_tasks = get_task_count(texts.sparkSession)
    num_buckets = F.ceil(
        F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES) / bucket_bytes
    )
    return (
        texts.groupBy(*_IDENTITY_COLUMNS)
        .agg(num_buckets.alias("buckets"), F.count("*").alias("copies"))
        .where(F.least("buckets", "copies") > 1)
        .orderBy(F.desc("buckets"), *_IDENTITY_COLUMNS)
        .limit(num_tasks)
        .select(
            *_IDENTITY_COLUMNS,
            F.least("buckets", "copies", F.lit(num_tasks)).cast("int").alias("salts"),
        )
    )


def _find_repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return possibly overlapping spans that together cover all duplicate windows."""
    num_tasks = get_task_count(texts.sparkSession)
    num_buckets = num_tasks * max(
        1, math.ceil(corpus_bytes(texts) / bucket_bytes / num_tasks)
    )
    fragmenter = Fragmenter(window, crowded_anchors(texts, window, bucket_bytes))
    hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= num_buckets)
    fan_out = math.ceil(num_buckets ** (1 / hops))
    packets = texts.mapInArrow(
        partial(_partition_texts, fragmenter, fan_out, hops), _PACKET_SCHEMA
    )
    for _ in range(hops - 1):
        # Intermediate hops need no co-location, so a bucket group may be split across tasks.
        salt = F.spark_partition_id() % math.ceil(num_tasks / fan_out)
        routed = packets.withColumn("task", F.col("bucket") + fan_out * salt)
        shuffled = routed.repartitionById(num_tasks, "task").sortWithinPartitions(
            "bucket"
        )
        packets = shuffled.mapInArrow(
            partial(_repartition_packets, fragmenter, fan_out), _PACKET_SCHEMA
        )
    return (
        packets.repartitionById(num_tasks, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_search_buckets, fragmenter, bucket_bytes), _SPAN_SCHEMA)
    )


def _chunk_texts(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[list[TextChunk]]:
    """Yield chunk lists of about ``_CHUNK_BATCH_BYTES``; a text's chunks overlap by ``window - 1``."""
    chunks, buffered_bytes = [], 0
    for batch in batches:
        keys = zip(batch["owner"].to_pylist(), batch["version"].to_pylist())
        for (owner, version), text in zip(
            keys, (text.as_py() for text in batch["text"])
        ):
            for offset in range(0, len(text) - window + 1, _CHUNK_BATCH_BYTES):
                chunk = text[offset : offset + _CHUNK_BATCH_BYTES + window - 1]
                chunks.append((owner, version, offset, chunk))
                buffered_bytes += len(chunk)
                if buffered_bytes >= _CHUNK_BATCH_BYTES:
                    yield chunks
                    chunks, buffered_bytes = [], 0
    if chunks:
        yield chunks


def _partition_texts(
    fragmenter: Fragmenter, fan_out: int, hops: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into fragments and build the packets for the first shuffle hop."""
    fragment_arrays = map(fragmenter.cut, _chunk_texts(batches, fragmenter.window))
    for fragments in map(
        settle_copies, _coalesce_arrays(fragment_arrays, _FRAGMENT_BUFFER_BYTES)
    ):
        fragments["part"] = fragments["route"] % (fan_out**hops * _PARTS_PER_BUCKET)
        yield _build_packets(fragmenter, fragments, 0, fan_out)


def _repartition_packets(
    fragmenter: Fragmenter, fan_out: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Regroup the packets from one shuffle hop into packets for the next."""
    for group, fragment_arrays in _unpack_buckets(fragmenter, batches):
        for fragments in _coalesce_arrays(fragment_arrays, _FRAGMENT_BUFFER_BYTES):
            yield _build_packets(fragmenter, fragments, group, fan_out)


def _build_packets(
    fragmenter: Fragmenter, fragments: np.ndarray, group: int, fan_out: int
) -> pa.RecordBatch:
    """Build one packet per destination bucket.

    Each hop consumes the last base-``fan_out`` digit of ``part``; the remaining value subpartitions
    the final bucket.
    """
    fragments["part"], digits = np.divmod(fragments["part"], fan_out)
    bucket_ids, bucket_indices = _group_indices(
        group * fan_out + digits.astype(np.int32)
    )
    packets = [fragmenter.pack(fragments.take(indices)) for indices in bucket_indices]
    return pa.record_batch(
        {"bucket": bucket_ids, "packet": pa.array(packets, pa.binary())}
    )


def _unpack_buckets(
    fragmenter: Fragmenter, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each bucket id with its unpacked fragments. Packets must be sorted by bucket."""
    packets = (
        row for batch in batches for row in zip(batch["bucket"], batch["packet"])
    )
    for bucket, rows in groupby(packets, itemgetter(0)):
        yield bucket.as_py(), (fragmenter.unpack(packet.as_py()) for _, packet in rows)


def _search_buckets(
    fragmenter: Fragmenter, bucket_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows from packets sorted by bucket."""
    for _, fragment_arrays in _unpack_buckets(fragmenter, batches):
        unresolved = np.zeros(0, fragmenter.record)
        for fragments in _coalesce_arrays(fragment_arrays, 8 * bucket_bytes):
            # Only duplicates from many tasks can overflow one buffer, and those need not be retained.
            if len(unresolved):
                fragments = settle_copies(_concat_records([unresolved, fragments]))
            duplicates = fragments.compress(fragments["settled"])
            yield _build_span_batch(
                duplicates, 0, duplicates["windows"].astype(int) + fragmenter.window - 1
            )
            unresolved = fragments.compress(~fragments["settled"])
        for part_indices in _group_indices(unresolved["part"])[1]:
            yield _find_duplicate_windows(
                unresolved.take(part_indices), fragmenter.window
            )


def _find_duplicate_windows(fragments: np.ndarray, window: int) -> pa.RecordBatch:
    """Return the spans of windows that also start in a fragment with a smaller ``owner``."""
    width = fragments["text"].shape[1]
    starts_window = prefix_mask(fragments["windows"], width).ravel()
    suffix_array = SuffixArray(fragments["text"].ravel(), starts_window, window)
    continues_run = suffix_array.common_prefixes() == window
    in_run = continues_run | np.append(continues_run[1:], False)
    positions = suffix_array.order[in_run]
    starts_run = ~continues_run[in_run]

    owners = fragments["owner"][positions // width]
    min_owners = np.minimum.reduceat(owners, np.flatnonzero(starts_run))
    duplicate_positions = np.sort(
        positions[owners > min_owners[np.cumsum(starts_run) - 1]]
    )
    first = duplicate_positions[np.diff(duplicate_positions, prepend=-2) != 1]
    last = duplicate_positions[np.diff(duplicate_positions, append=-1) != 1]
    return _build_span_batch(
        fragments.take(first // width), first % width, last % width + window
    )


def _build_span_batch(
    fragments: np.ndarray, start: np.ndarray | int, end: np.ndarray
) -> pa.RecordBatch:
    """Build one span per fragment, converting fragment-relative offsets to document offsets."""
    columns = {
        "owner": fragments["owner"].copy(),
        "version": fragments["version"].copy(),
        "start": (fragments["offset"] + start).astype(np.int32),
        "end": (fragments["offset"] + end).astype(np.int32),
    }
    return pa.record_batch(columns)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text`` and return a ``_DEDUP_RESULT_SCHEMA`` struct.

    Spans may be unsorted. Each is packed into a long, with its start in the upper 32 bits.
    """
    data_type = DataType.fromDDL(_DEDUP_RESULT_SCHEMA)
    arrow_type = to_arrow_type(data_type)

    def merge_and_remove_spans(
        content: bytes, packed_spans: list[int]
    ) -> tuple[bytes, list[tuple[int, int]]]:
        bounds = [0]
        for start, end in (divmod(span, 1 << 32) for span in sorted(packed_spans)):
            if len(bounds) > 1 and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], end)
            else:
                bounds += [start, end]
        bounds.append(len(content))
        kept_bytes = b"".join(
            content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return kept_bytes, list(zip(bounds[1::2], bounds[2::2]))

    @F.arrow_udf(data_type)
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts, span_lists)
        return pa.array(
            [
                merge_and_remove_spans(t.as_py() or b"", s.as_py() or [])
                for t, s in rows
            ],
            arrow_type,
        )

    return remove_spans_udf(text, spans)


def _coalesce_arrays(
    arrays: Iterable[np.ndarray], target_bytes: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into larger ones of about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= target_bytes:
            merged = _concat_records(buffer)
            buffer = []
            buffered_bytes = 0
            yield merged
    if buffer:
        merged, buffer = _concat_records(buffer), []
        yield merged


def _concat_records(records: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes to avoid NumPy's field-by-field copy."""
    return np.concatenate([array.view(np.uint8) for array in records]).view(
        records[0].dtype
    )


def _group_indices(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct keys and the indices at which each occurs."""
    distinct_keys, counts = np.unique(keys, return_counts=True)
    return distinct_keys, np.split(keys.argsort(kind="stable"), np.cumsum(counts))[:-1]
