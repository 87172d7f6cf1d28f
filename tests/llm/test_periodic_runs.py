import itertools
import tracemalloc
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_input_columns_preserved,
    column,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    to_sorted_records,
)
from tidemark.llm import queries, suffix_automaton
from tidemark.llm.corpus import read_documents
from tidemark.llm.periodic_runs import PeriodicRunConfig, find_runs, with_periodic_runs

repeat_strategy = st.tuples(
    st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 6)
)
sequence_strategy = st.lists(repeat_strategy, max_size=6).map(
    lambda parts: [w for pattern, n in parts for w in pattern * n]
)


def find_runs_brute_force(
    words, config: PeriodicRunConfig = PeriodicRunConfig()
) -> list[tuple]:
    min_period_by_span = {}
    words = np.unique_inverse(np.array(words, object)).inverse_indices
    for period in range(1, len(words) // config.min_repeats + 1):
        matches = np.concatenate([[0], words[period:] == words[:-period], [0]])
        for start, end in np.flatnonzero(np.diff(matches)).reshape(-1, 2).tolist():
            if end + period - start >= max(
                config.min_words, config.min_repeats * period
            ):
                min_period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: run[::2],
    )


def digest_directly(text: str) -> tuple:
    words = text.encode().split()
    runs = find_runs_brute_force(words)
    dropped_indices = {
        i for start, n, period in runs for i in range(start + period, start + n)
    }
    collapsed = b" ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    top_run = max(runs, key=lambda run: run[1] / run[2], default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    return (
        len(runs),
        *top_run_stats,
        sha256(runs_csv.encode()).hexdigest(),
        sha256(collapsed).hexdigest(),
    )


def fibonacci_word(length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@settings(max_examples=500, deadline=None)
@given(sequence_strategy, st.integers(1, 5), st.integers(1, 8), st.integers(2, 5))
def test_find_runs_matches_brute_force(words, num_copies, min_words, min_repeats):
    words = words * num_copies
    config = PeriodicRunConfig(min_words, min_repeats)
    assert find_runs(np.array(words, np.int32), config) == find_runs_brute_force(
        words, config
    )


def test_finds_all_squares_in_short_binary_sequences():
    for words in [*itertools.product((0, 1), repeat=11), fibonacci_word(600)]:
        expected = find_runs_brute_force(words, PeriodicRunConfig(2, 2))
        assert find_runs(np.array(words, np.int32), PeriodicRunConfig(2, 2)) == expected


@pytest.mark.parametrize(
    "words", [[0] * 20_000, fibonacci_word(20_000)], ids=["flat", "nested"]
)
def test_amortized_rotations_per_word_are_logarithmic(monkeypatch, words):
    rotation_counter = itertools.count()
    original_rotate = suffix_automaton._LinkCutTree._rotate
    monkeypatch.setattr(
        suffix_automaton._LinkCutTree,
        "_rotate",
        lambda *args: (next(rotation_counter), original_rotate(*args)),
    )
    assert list(suffix_automaton.squares(words))
    assert next(rotation_counter) < 2 * len(words) * np.log2(len(words))


def test_peak_memory_is_bounded_for_long_run():
    words = np.arange(100_000, dtype=np.int32) % 50
    tracemalloc.start()
    runs, (_, peak_bytes) = find_runs(words), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert runs == [(0, len(words), 50)] and peak_bytes < 64 * len(words)


def test_collapsing_runs_preserves_whitespace_in_remaining_text(spark):
    texts = [
        " Go\tno no  no\nno no no\n\nend ",
        "no no no no no",
        "x x x x x x y " * 4 + "z",
        "a b a b a b a b b b b b b",
        "No no no no no no.",
    ]
    rows = to_sorted_records(with_periodic_runs(documents(spark, texts)))
    assert [row["collapsed_text"] for row in rows] == [
        " Go\tno\n\nend ",
        texts[1],
        "x y z",
        "a b",
        texts[4],
    ]
    assert [tuple(run.values()) for run in rows[2]["runs"][:3]] == [
        (0, 6, 1),
        (0, 28, 7),
        (7, 6, 1),
    ]


def test_summary_reports_first_run_when_repeat_counts_tie(spark):
    texts = ["s " + "a b " * 6 + "c " * 6, None, "", "\x00 " * 7 + "\N{NO-BREAK SPACE}"]
    digests = [
        tuple(row.values())[1:]
        for row in to_sorted_records(queries.summarize_runs(documents(spark, texts)))
    ]
    assert digests == [digest_directly(text or "") for text in texts]
    assert digests[0][:5] == (2, 1, 12, 2, 6000)


def test_finds_run_at_end_of_long_text(spark):
    pattern = " ".join(f"w{i}" for i in range(5_000))
    text = f"{generate_text(100_000, seed=3)} {' '.join([pattern] * 4)}"
    [runs] = column(with_periodic_runs(documents(spark, [text])), "runs")
    assert runs[-1] == {"start": 100_000, "length": 20_000, "period": 5_000}


def test_handles_edge_case_rows_and_rejects_invalid_config(spark):
    result_df = with_periodic_runs(
        make_edge_case_documents(spark).withColumn("runs", F.lit("replaced"))
    )
    rows = to_sorted_records(result_df)
    assert_input_columns_preserved(rows)
    assert all(
        row["runs"] == [] and row["collapsed_text"] == row["text"] for row in rows
    )
    assert with_periodic_runs(make_empty_documents(spark)).isEmpty()
    with pytest.raises(ValueError, match="twice"):
        PeriodicRunConfig(min_repeats=1)


def test_query_matches_brute_force_in_single_scan(spark, corpus_dir):
    digests_df = queries.looping_texts(spark, corpus_dir)
    plan = get_physical_plan(digests_df)
    assert "Exchange" not in plan and plan.count("of_each_text") == 1
    texts = column(read_documents(spark, corpus_dir), "text")
    actual = [tuple(row.values())[1:] for row in to_sorted_records(digests_df)]
    assert actual == list(map(digest_directly, texts)) and any(row[0] for row in actual)
