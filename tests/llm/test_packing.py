import random
from collections import defaultdict
from functools import cache
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_empty_documents,
    make_edge_case_documents,
    to_sorted_records,
    table,
    with_conflicting_columns,
)
from tests.test_executor_loss import simulate_executor_loss
from tidemark.llm import packing, queries
from tidemark.llm.best_fit import best_fit_decreasing, bin_count_lower_bound
from tidemark.llm.byte_level import SegmentEncoder
from tidemark.llm.corpus import read_documents
from tidemark.llm.packing import PackingCertificate, PackingConfig

FRAGMENTS = [
    *"ab zéЖ漢7.,'!-\n\t\x1c\x85\xa0\u2003\u3000à",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    " the",
]
text_strategy = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)
bin_packing_strategy = st.integers(1, 30).flatmap(
    lambda capacity: st.tuples(
        st.lists(st.integers(1, capacity), max_size=9), st.just(capacity)
    )
)


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return str(tokenizer_dir / queries.PACKING_TOKENIZER_NAME)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer) -> SegmentEncoder:
    return SegmentEncoder(tokenizer.to_str())


def get_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(encoder: SegmentEncoder, batch: list[str]) -> list[list[int]]:
    ids, ends = encoder.encode([text.encode() for text in batch])
    return [part.tolist() for part in np.split(ids, ends[:-1])]


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def min_bins(num_placed: int, free_space: tuple) -> int:
        if num_placed == len(lengths):
            return len(free_space)
        candidates = [
            (space, free_space[:i] + free_space[i + 1 :])
            for i, space in enumerate((*free_space, capacity))
        ]
        feasible = [
            (space - lengths[num_placed], rest)
            for space, rest in candidates
            if space >= lengths[num_placed]
        ]
        return min(
            min_bins(num_placed + 1, tuple(sorted((remaining, *rest))))
            for remaining, rest in feasible
        )

    return min_bins(0, ())


def get_sequence_lengths(rows: list[dict], capacity: int) -> list[int]:
    """Return sorted sequence lengths, asserting pieces are contiguous from 0 and within capacity."""
    token_counts = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == token_counts[row["sequence_id"]]
        token_counts[row["sequence_id"]] += row["length"]
    assert max(token_counts.values()) <= capacity
    return sorted(token_counts.values())


@settings(max_examples=1_000, deadline=None)
@given(st.lists(text_strategy, min_size=1, max_size=4))
def test_segment_encoding_matches_full_text_encoding(tokenizer, encoder, batch):
    assert encode_to_lists(encoder, batch) == [
        get_token_ids(tokenizer, text) for text in batch
    ]


def test_segment_encoding_matches_tokenizer_on_line_ending_combinations(
    tokenizer, encoder
):
    batch = ["".join(chars) for chars in product("\n\r a.\xa0", repeat=5)]
    assert encode_to_lists(encoder, batch) == [
        get_token_ids(tokenizer, text) for text in batch
    ]


def test_unsupported_tokenizers_fall_back_to_full_text_encoding(
    tokenizer_dir, tokenizer_file
):
    variants = [Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_NAME))]
    for added_token in ("one two", "e.g", "wo", "\n\n", AddedToken("<x>", rstrip=True)):
        variants.append(Tokenizer.from_file(tokenizer_file))
        variants[-1].add_tokens([added_token])
    text = "So one two, e.g. <x> two\n\nlines"
    for variant in variants:
        assert encode_to_lists(SegmentEncoder(variant.to_str()), [text, ""]) == [
            get_token_ids(variant, text),
            [],
        ]


@settings(max_examples=400, deadline=None)
@given(bin_packing_strategy)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(instance):
    lengths, capacity = instance
    free_space = []
    for length in sorted(lengths, reverse=True):
        if not any(space >= length for space in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    bin_ids, _ = best_fit_decreasing(np.array(lengths, int), capacity)
    bin_loads = np.bincount(bin_ids, lengths)
    assert sorted(capacity - bin_loads[bin_loads > 0]) == sorted(free_space)
    lower_bound = bin_count_lower_bound(np.array(lengths, int), capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= optimal_bin_count(lengths, capacity)
        <= len(free_space)
    )


@pytest.mark.parametrize(
    ("lengths", "bins"),
    [([51] * 10, 10), ([34] * 10, 5), ([26] * 12, 4), ([70] * 6 + [35] * 6, 9)],
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert bin_count_lower_bound(np.array(lengths), 100) == bins > sum(lengths) / 100


def test_exchange_rounds_reduce_gap_caused_by_small_partitions(spark):
    rng = random.Random(1)
    lengths = [rng.randint(15, 70) for _ in range(3_000)]
    pieces_df = table(spark, "length int", zip(lengths))

    def count_sequences(num_exchanges: int) -> int:
        placed_df = packing.with_placements(
            pieces_df, PackingConfig(100, 40, num_exchanges)
        )
        simulate_executor_loss(spark)
        rows = to_sorted_records(placed_df, "length")
        assert [row["length"] for row in rows] == sorted(lengths)
        return len(get_sequence_lengths(rows, 100))

    lower_bound = bin_count_lower_bound(np.array(lengths), 100)
    assert (
        0 <= count_sequences(6) - lower_bound < 0.6 * (count_sequences(0) - lower_bound)
    )


def test_reports_gap_when_best_fit_is_suboptimal(spark):
    def get_gaps(*lengths: int) -> set[int]:
        placed_df = packing.with_placements(
            table(spark, "length int", zip(lengths)), PackingConfig(10)
        )
        return {row.gap for row in placed_df.collect()}

    assert get_gaps(4, 4, 3, 3, 3, 3) == {1} and get_gaps(6, 6, 6, 4, 10) == {0}


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ([4, 4, 3, 3, 3, 3], PackingCertificate(3, 2, 10)),
        ([6, 6, 6, None, 0, 11], PackingCertificate(6, 6, 12)),
        ([], PackingCertificate(0, 0, 0)),
    ],
)
def test_certify_packing_returns_expected_certificate(spark, lengths, expected):
    placed_df = packing.with_placements(
        table(spark, "length int", zip(lengths)), PackingConfig(10)
    )
    assert packing.certify_packing(placed_df, 10) == expected


def test_duplicate_rows_are_distributed_across_all_partitions(spark):
    pieces_df = with_conflicting_columns(
        spark.range(1_000).select(F.lit(1).alias("length"), F.lit("x").alias("gap"))
    )
    first_round = to_sorted_records(
        packing.with_placements(pieces_df, PackingConfig(1_000, 100, 0)), "offset"
    )
    assert (
        len(sequence_lengths := get_sequence_lengths(first_round, 1_000)) == 10
        and max(sequence_lengths) < 150
    )
    assert all(
        row[name] == name for row in first_round for name in CONFLICTING_COLUMN_NAMES
    )


def test_unpackable_rows_get_their_own_sequence(spark):
    pieces_df = table(spark, "length int", zip([None, 0, 10, 11, 1]))
    rows = packing.with_placements(pieces_df, PackingConfig(10)).collect()
    assert len({row.sequence_id for row in rows}) == 5 and not any(
        row.offset for row in rows
    )


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, tokenizer, tokenizer_file
):
    sequences_df = packing.pack_documents(
        make_edge_case_documents(spark), tokenizer_file, 2, PackingConfig(64)
    )
    actual = []
    for row in sequences_df.collect():
        assert len(row.token_ids) == sum(piece.length for piece in row.pieces) <= 64
        for offset, doc_id, start, length in row.pieces:
            actual.append((doc_id or 0, start, row.token_ids[offset : offset + length]))
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = [*get_token_ids(tokenizer, text), 2]
        spans = [(max(end - 64, 0), end) for end in range(len(ids), 0, -64)]
        expected += [(doc_id or 0, start, ids[start:end]) for start, end in spans]
    assert sorted(actual) == sorted(expected)
    assert packing.pack_documents(
        make_empty_documents(spark), tokenizer_file, 2
    ).isEmpty()


def test_query_packs_token_ids_with_minimal_padding(spark, corpus_dir, tokenizer):
    rows = to_sorted_records(queries.packed_pieces(spark, corpus_dir))
    expected = []
    for doc in to_sorted_records(read_documents(spark, corpus_dir)):
        ids = np.array([*get_token_ids(tokenizer, doc["text"]), 2], "<u4")
        for piece_index, end in enumerate(
            range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        ):
            start = max(end - 1024, 0)
            expected.append(
                (doc["doc_id"], piece_index, start, end - start, crc32(ids[start:end]))
            )
    assert sorted(tuple(row.values())[:5] for row in rows) == expected
    lengths = np.array([row["length"] for row in rows])
    assert len(get_sequence_lengths(rows, 1024)) <= 1.005 * bin_count_lower_bound(
        lengths, 1024
    )
