"""Tests for per-task n-gram counting and packet aggregation, run without a SparkSession."""

import random
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from types import SimpleNamespace
from zlib import crc32

import pyarrow as pa
import pytest

from tests.llm.test_collocations import count_phrases_reference, generate_random_rows
from tidemark.llm import gram_tallies
from tidemark.llm.gram_tallies import SLAB_BYTES


def build_ngram_packets(
    rows: list[tuple], num_buckets: int, slab_bytes: int = SLAB_BYTES
):
    batch = pa.record_batch(list(map(pa.array, zip(*rows))), ["lang", "text"])
    stub_df = SimpleNamespace(mapInArrow=lambda func, schema: func([batch]))
    return gram_tallies.count_ngram_packets(stub_df, 3, num_buckets, slab_bytes)


def entries(batches) -> list[tuple]:
    return [
        (packet["is_settled"], packet["bucket"], packet["lang"], phrase, count)
        for batch in batches
        for packet in batch.to_pylist()
        for phrase, count in zip(
            packet["phrases"].split("\n"), packet["counts"], strict=True
        )
    ]


def peak_bytes(text: str) -> tuple[int, int]:
    """Return Arrow's peak memory after counting n-grams and after also aggregating the bucket."""
    pool = pa.default_memory_pool()
    packets = list(build_ngram_packets([("en", text)], 1))
    counting_peak = pool.max_memory()
    aggregated = gram_tallies._aggregate_buckets(3, 10, 1, packets)
    total_count = sum(
        batch["counts"].flatten().to_numpy().sum() for batch in aggregated
    )
    assert total_count == len(text.split())
    return counting_peak, pool.max_memory()


def test_memory_is_bounded_for_slab_of_distinct_phrases():
    # Use a synthetic vocabulary large enough that phrases rarely repeat.
    words = [f"w{i:04}" for i in range(10_000)]
    text = " ".join(random.Random(0).choices(words, k=SLAB_BYTES // 6))
    # Arrow's high-water mark cannot be reset, so measure it in a fresh process.
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        counting_peak, aggregation_peak = executor.submit(peak_bytes, text).result()
    assert counting_peak < 16 * SLAB_BYTES and aggregation_peak < 20 * SLAB_BYTES


@pytest.mark.parametrize("share_phrases", [1, 40])
def test_chunking_and_subpartitioning_preserve_counts(monkeypatch, share_phrases):
    monkeypatch.setattr(gram_tallies, "_SHARE_PHRASES", share_phrases)
    monkeypatch.setattr(gram_tallies, "CHUNK_LENGTH", 60)
    monkeypatch.setattr(gram_tallies, "SLAB_BYTES", 400)
    rows = [row for row in generate_random_rows(seed=5) if row[0] is not None]
    rows += [("en", "a b " * 300), ("en", " ." * 200)]
    packets = pa.Table.from_batches(build_ngram_packets(rows, 3, 2_000)).sort_by(
        "bucket"
    )
    actual = entries(gram_tallies._aggregate_buckets(3, 2, 3, packets.to_batches(2)))

    counts = count_phrases_reference(rows, 3)
    expected_edges = {key: n for key, n in counts.items() if len(key) == 4 and n >= 2}
    finalized_edges, prefix_counts = [], Counter()
    for is_finalized, bucket, lang, phrase, count in actual:
        words = phrase.split(" ")
        if is_finalized:
            finalized_edges.append(((lang, *words), count))
        else:
            assert len(words) < 3 and bucket == crc32(phrase.encode()) % 3
        for length in range(min(len(words), 2) + 1):
            prefix_counts[lang, *words[:length]] += count
    assert sorted(finalized_edges) == sorted(expected_edges.items())
    assert prefix_counts == Counter(
        {key: n for key, n in counts.items() if len(key) < 4}
    )
