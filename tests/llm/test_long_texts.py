"""Tests that chunked processing of long texts bounds memory use without changing results."""

import tracemalloc
from functools import partial

import numpy as np
import pytest

from tests.llm.corpora import LONG_TEXT, make_labelled_dfs, generate_text
from tests.work import recorded_work
from tidemark.llm import (
    language_id,
    quality_classifier,
    simhash,
    text_statistics,
    texts,
)
from tidemark.llm.decontamination import MatchConfig, _PieceIndex
from tidemark.llm.training import SampleLimits, draw_stratified_sample

PASSAGE = generate_text(30, seed=9)
FEATURE_EXTRACTORS = {
    "counts": text_statistics._compute_text_counts,
    "language": lambda text: language_id._extract_features(
        language_id._normalise_text(text)
    ).tolist(),
    "quality": partial(
        quality_classifier._mean_pool_tokens, np.arange(4_096, dtype=np.float32)
    ),
    "fingerprint": partial(simhash._compute_simhash, 4),
    "matches": _PieceIndex([(1, PASSAGE.encode())], MatchConfig()).matches,
}


@pytest.mark.parametrize("name", FEATURE_EXTRACTORS)
@pytest.mark.parametrize("chunk_length", [1, 7, 100])
def test_results_are_independent_of_chunk_boundaries(monkeypatch, name, chunk_length):
    samples = [
        "",
        "a  b",
        "a b c d    ",
        f"ΟΔΟΣ İß 漢字。字 1 2 3\n\n{PASSAGE} {generate_text(50, 2)} é",
    ]
    expected = [FEATURE_EXTRACTORS[name](text.encode()) for text in samples]
    monkeypatch.setattr(texts, "CHUNK_LENGTH", chunk_length)
    assert [FEATURE_EXTRACTORS[name](text.encode()) for text in samples] == expected


@pytest.mark.parametrize("name", FEATURE_EXTRACTORS)
def test_peak_memory_is_under_ten_times_text_size(name):
    text = f"{f'{LONG_TEXT} ' * 8} {PASSAGE}".encode()
    tracemalloc.start()
    FEATURE_EXTRACTORS[name](text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 10 * len(text)


def test_texts_beyond_sample_budget_are_not_shuffled(spark):
    rng = np.random.default_rng(0)
    docs, labels = make_labelled_dfs(
        spark, [(rng.bytes(10_000).hex(), n % 2) for n in range(500)]
    )
    with recorded_work(spark) as metrics:
        assert (
            len(
                draw_stratified_sample(
                    docs, labels, SampleLimits(text_bytes=200_000)
                ).examples
            )
            == 10
        )
        assert metrics.bytes_shuffled < 2 * 200_000
