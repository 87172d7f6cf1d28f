import random
import re
from hashlib import sha256
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import documents, generate_text, to_sorted_records, table
from tidemark.llm import passage_dedup, queries
from tidemark.llm.corpus import read_documents
from tidemark.llm.fragments import Fragmenter, settle_copies
from tidemark.llm.passage_dedup import with_repeats_removed
from tidemark.llm.suffix_array import SuffixArray
from tidemark.runtime import session_settings

BYTES_STRATEGY = st.lists(st.sampled_from(b"\x00\x01aab\xff"), max_size=120).map(bytes)


def remove_repeats_brute_force(
    rows: list[tuple[int, str]], window: int
) -> list[tuple[bytes, list]]:
    """Return the retained bytes and removed spans for each text, ordered by document ID."""
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        keep_mask = bytearray(b"\x01" * len(data))
        for start in range(len(data) - window + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + window], doc_id)
                < doc_id
            ):
                keep_mask[start : start + window] = bytes(window)
        spans = [match.span() for match in re.finditer(b"\x00+", keep_mask)]
        results.append((bytes(compress(data, keep_mask)), spans))
    return results


def extract_dedup_results(rows: list[dict]) -> list[tuple[bytes, list]]:
    return [
        (row["kept_bytes"], [tuple(s.values()) for s in row["removed_spans"]])
        for row in rows
    ]


@settings(deadline=None, max_examples=300)
@given(BYTES_STRATEGY, st.integers(1, 30), st.randoms(use_true_random=False))
def test_two_stage_suffix_sort_matches_naive_sort(data, depth, rng):
    mask = np.array(
        [n + depth <= len(data) and rng.random() < 0.7 for n in range(len(data))]
    )
    suffix_array = SuffixArray(np.frombuffer(data, np.uint8), mask.astype(bool), depth)
    prefixes = [data[start : start + depth] for start in suffix_array.order]
    assert sorted(suffix_array.order) == np.flatnonzero(
        mask
    ).tolist() and prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise([b"", *prefixes])]
    assert suffix_array.common_prefixes().tolist() == expected_lcp


@settings(deadline=None)
@given(
    st.lists(BYTES_STRATEGY.map(lambda data: data + b"a" * 12), min_size=1),
    st.booleans(),
)
def test_windows_are_emitted_once_and_equal_windows_share_a_route(
    texts, use_hot_anchors
):
    anchors = np.unique(np.concatenate(list(Fragmenter(12).anchor_choices(texts[0]))))
    fragmenter = Fragmenter(12, anchors if use_hot_anchors else anchors[:0])
    fragments = fragmenter.cut(
        [(doc_id, 0, 0, text) for doc_id, text in enumerate(texts)]
    )
    positions, route_by_window = [], {}
    for fragment, route in zip(
        fragmenter.unpack(fragmenter.pack(fragments)), fragments["route"]
    ):
        for i in range(fragment["windows"]):
            window, start = (
                fragment["text"][i : i + 12].tobytes(),
                fragment["offset"] + i,
            )
            assert window == texts[fragment["owner"]][start : start + 12]
            assert route_by_window.setdefault(window, route) == route
            positions.append((fragment["owner"], start))
    assert positions == [
        (n, start) for n, text in enumerate(texts) for start in range(len(text) - 11)
    ]


@pytest.mark.parametrize(
    ("window", "bucket_bytes", "fan_out"),
    [(50, 1 << 20, 4_096), (50, 1_500, 4_096), (7, 4_000, 4_096), (50, 1_500, 4)],
)
def test_deduplication_matches_brute_force(
    spark, monkeypatch, window, bucket_bytes, fan_out
):
    monkeypatch.setattr(passage_dedup, "MAX_FAN_OUT", fan_out)
    rng = random.Random(window)
    passages = [generate_text(rng.randint(1, 25), n) for n in range(40)] + [
        "é漢" * 30,
        "\0" * 90,
    ]
    texts = ["".join(rng.choices(passages, k=rng.randint(0, 6))) for _ in range(150)]
    rows = list(
        zip(rng.sample(range(-500, 500), 230), texts + [texts[1] + "a" * 300] * 80)
    )
    docs_df = table(spark, "doc_id long, text string", rows)
    actual = to_sorted_records(with_repeats_removed(docs_df, window, bucket_bytes))
    assert extract_dedup_results(actual) == remove_repeats_brute_force(rows, window)


def test_match_requires_fifty_bytes_within_one_earlier_document(spark):
    a, b, c = (
        generate_text(30, seed)[:size] for seed, size in [(1, 49), (2, 49), (3, 50)]
    )
    texts = [a, b, a + b, c + "#" + c, f"<{c}>"]
    actual = [
        kept_bytes
        for kept_bytes, _ in extract_dedup_results(
            to_sorted_records(with_repeats_removed(documents(spark, texts)))
        )
    ]
    assert actual == [text.encode() for text in texts[:4]] + [b"<>"]


def test_duplicates_and_common_phrase_do_not_skew_routing(spark):
    phrase = "accept all cookies to read on "
    rows = [
        (n, 0, f"{generate_text(9, n)}{phrase}{generate_text(9, -n)}".encode())
        for n in range(1500)
    ]
    rows += [(n, 0, generate_text(12, 0).encode()) for n in range(1500, 3000)]
    rows += [(-1, 0, generate_text(12, 9_999).encode())] * 1500
    texts_df = table(spark, "owner long, version int, text binary", rows)

    def max_windows_per_route(fragmenter: Fragmenter) -> int:
        fragments = settle_copies(
            fragmenter.cut([(doc_id, 0, 0, text) for doc_id, _, text in rows])
        )
        route_indices = np.unique(fragments["route"], return_inverse=True)[1]
        return np.bincount(route_indices, fragments["windows"]).max()

    hot_anchors = passage_dedup.crowded_anchors(texts_df, 50, bucket_bytes=4_000)
    assert (
        max_windows_per_route(Fragmenter(50, hot_anchors))
        < 4_000
        < 20_000
        < max_windows_per_route(Fragmenter(50))
    )


@pytest.mark.usefixtures("many_slices")
def test_heavily_duplicated_row_is_processed_consistently_across_partitions(spark):
    shared_text = generate_text(30, 1)
    duplicates_df = spark.range(0, 3_200, 1, 8).select(
        F.lit(2).alias("doc_id"), F.lit(f"<{shared_text}>")
    )
    docs_df = table(spark, "doc_id long, text string", [(1, shared_text)]).union(
        duplicates_df
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = with_repeats_removed(docs_df, bucket_bytes=50_000).where(
            "doc_id = 2"
        )
        partition_counts = (
            deduped_df.groupBy(F.spark_partition_id(), "kept_bytes").count().collect()
        )
    sizes = [row["count"] for row in partition_counts if row.kept_bytes == b"<>"]
    assert sum(sizes) == 3_200 and max(sizes) <= 1_600


def test_resolved_duplicate_does_not_match_all_zero_text():
    pieces = [(1, 0, 0, b"a" * 50), (2, 0, 0, b"a" * 50), (3, 0, 0, bytes(50))]
    fragments = settle_copies(settle_copies(Fragmenter(50).cut(pieces)))
    assert fragments["settled"].tolist() == [False, True, False]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = to_sorted_records(
        with_repeats_removed(corpora.make_edge_case_documents(spark))
    )
    corpora.assert_input_columns_preserved(rows)
    assert extract_dedup_results(rows) == remove_repeats_brute_force(
        [(n or 99, t) for n, t, *_ in corpora.EDGE_CASE_ROWS], 50
    )
    assert with_repeats_removed(corpora.make_empty_documents(spark)).collect() == []


def test_long_texts_and_texts_sharing_an_id_are_deduplicated_independently(spark):
    rows = [
        (1, corpora.LONG_TEXT),
        (2, f"<{corpora.LONG_TEXT[7:]}>"),
        (2, generate_text(50, 1)),
    ]
    result_df = with_repeats_removed(table(spark, "doc_id long, text string", rows))
    kept_bytes = corpora.column(result_df.where("doc_id = 2"), "kept_bytes")
    assert sorted(kept_bytes) == [b"<>", generate_text(50, 1).encode()]


def test_query_digests_match_brute_force(spark, corpus_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in to_sorted_records(read_documents(spark, corpus_dir))
    ]
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (kept_bytes, spans) in zip(
            docs, remove_repeats_brute_force(docs, 50)
        )
    ]
    actual = to_sorted_records(queries.repeated_passages(spark, corpus_dir))
    assert [tuple(row.values()) for row in actual] == expected
