from zlib import crc32

import numpy as np
import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    column,
    documents,
    ngram_hash,
    make_labelled_dfs,
    generate_text,
    to_sorted_records,
    sliding_windows,
)
from tidemark.llm import queries
from tidemark.llm.corpus import read_labels
from tidemark.llm.quality_classifier import (
    TrainingConfig,
    fit_quality_classifier,
    with_quality_score,
)

SHORT_TRAINING = TrainingConfig(steps=2_000)


def example(seed: int) -> tuple[str, int]:
    """Return a (text, label) pair. Even seeds give deliberately corrupted text labelled 0."""
    text = generate_text(40 + seed % 30, seed)
    corrupted_texts = [
        text.upper(),
        text.replace(" ", "### "),
        f"{text.split()[0]} " * 50,
    ]
    return (text, 1) if seed % 2 else (corrupted_texts[seed % 3], 0)


@pytest.fixture(scope="module")
def training(spark):
    return make_labelled_dfs(
        spark, [*map(example, range(200)), ("neither", 7), (None, None)]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_classifier(*training, SHORT_TRAINING)


def test_classifies_unseen_texts_correctly(spark, model):
    texts, labels = zip(*map(example, range(200, 300)))
    scores = column(with_quality_score(documents(spark, texts), model), "quality_score")
    assert np.round(scores).tolist() == list(labels)


def test_score_matches_softmax_of_embedding_logits(spark, model):
    text = generate_text(9, 1) + " MIXED UP###"
    exp_logits = np.exp(model.embed(text.encode()) @ model.output + model.bias)
    scores = column(
        with_quality_score(documents(spark, [text]), model), "quality_score"
    )
    assert scores == [pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)]


def test_embedding_matches_mean_of_token_vectors(model):
    for text in ("", "é", "no no yes no", *[example(seed)[0] for seed in range(6)]):
        word_hashes, code_points = [crc32(word.encode()) for word in text.split()], [
            *map(ord, f" {text} ")
        ]
        tokens = word_hashes + [
            ngram_hash(bigram) for bigram in sliding_windows(word_hashes, 2)
        ]
        tokens += [
            ngram_hash(ngram)
            for n in (2, 3, 4)
            for ngram in sliding_windows(code_points, n)
        ]
        tokens += [
            n
            for n in (1, 2, 3)
            for ngram in sliding_windows(word_hashes, n + 1)
            if ngram[0] == ngram[-1]
        ]
        vectors = [model.vectors[token % len(model.vectors)] for token in tokens]
        assert model.embed(text.encode()) == pytest.approx(
            np.mean(vectors, axis=0, dtype=float)
        )


def test_high_quality_prefix_does_not_mask_low_quality_text(spark, model):
    docs_df = documents(
        spark, [generate_text(2_000, 1) + generate_text(40_000, 2).upper()]
    )
    assert column(with_quality_score(docs_df, model), "quality_score")[0] < 0.3


def test_training_is_deterministic_after_repartitioning(training, model):
    retrained_model = fit_quality_classifier(
        *(df.repartition(3) for df in training), SHORT_TRAINING
    )
    assert np.array_equal(retrained_model.vectors, model.vectors)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = to_sorted_records(
        with_quality_score(corpora.make_edge_case_documents(spark), model)
    )
    corpora.assert_input_columns_preserved(rows)
    assert all(0 <= row["quality_score"] <= 1 for row in rows)
    assert rows[0]["quality_score"] == rows[1]["quality_score"]
    assert (
        with_quality_score(corpora.make_empty_documents(spark), model).collect() == []
    )


def test_empty_training_set_gives_neutral_score(spark):
    model = fit_quality_classifier(*make_labelled_dfs(spark, []))
    assert column(
        with_quality_score(documents(spark, ["a"]), model), "quality_score"
    ) == [0.5]


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    scored_df = queries.quality_scores(spark, corpus_dir).where("held_out")
    rows = to_sorted_records(scored_df.join(read_labels(spark, corpus_dir), "doc_id"))
    assert (
        sum(row["predicted"] == row["quality"] for row in rows) >= 0.96 * len(rows) > 50
    )
