import math
import re

import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    column,
    documents,
    make_labelled_dfs,
    generate_text,
    to_sorted_records,
)
from tidemark.llm import queries
from tidemark.llm.corpus import read_labels
from tidemark.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    with_toxicity,
)

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["blorp", "snarglish", "snarglor", "snarglet"]


def example(seed: int) -> tuple[str, int]:
    toxic_word = "" if seed % 3 else TOXIC_WORDS[seed % 4]
    return f"{generate_text(30, seed)} {toxic_word} {generate_text(30, -seed)}", int(
        bool(toxic_word)
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    return fit_toxicity_model(
        *make_labelled_dfs(spark, [*map(example, range(240)), (None, 1)])
    )


def test_classifies_unseen_documents_correctly(spark, model):
    texts, labels = zip(*map(example, range(240, 330)))
    retained_texts = column(drop_toxic(documents(spark, texts), model), "text")
    assert retained_texts == [text for text, label in zip(texts, labels) if not label]


def test_locates_toxic_sentences_including_unseen_word_forms(spark, model):
    text = "İé kalo mi. You BLORP!  Suta unblorp ri?\nvo snarglings pe\nDuga."
    [spans] = column(with_toxicity(documents(spark, [text]), model), "toxic_sentences")
    toxic_sentences = [text[span["start"] : span["end"]] for span in spans]
    assert toxic_sentences == ["You BLORP!", "vo snarglings pe"]


def test_sentence_scores_combine_by_noisy_or(spark):
    even_odds_model = ToxicityModel({"hmm": 16.0})
    docs_df = documents(spark, ["Fine.", "Hmm. Fine.", "Hmm. Hmm. Fine. Hmm."])
    assert column(with_toxicity(docs_df, even_odds_model), "toxicity") == [
        0,
        0.5,
        0.875,
    ]


def test_scores_match_reference_noisy_or(spark):
    weights = {"ka": 7.0, "lo": 5.0, "mine": 9.0, "kalom-": 12.0, "su": 3.5}

    def compute_expected_score(text: str) -> float:
        non_toxic_prob = 1.0
        for sentence in re.split(r"[.!?\n]", text.lower()):
            words = re.findall(r"\w+", sentence)
            terms = words + [f"{word[:5]}-" for word in words if len(word) > 5]
            if total_weight := sum(weights.get(term, 0) for term in terms):
                non_toxic_prob /= 1 + math.exp(total_weight - 16)
        return 1 - non_toxic_prob

    texts = [generate_text(60, seed).title() for seed in range(200)]
    scores = column(
        with_toxicity(documents(spark, texts), ToxicityModel(weights)), "toxicity"
    )
    assert (
        scores == pytest.approx(list(map(compute_expected_score, texts)), abs=1e-9)
        and max(scores) > 0.9
    )


def test_long_text_is_dropped_only_if_it_contains_a_toxic_sentence(spark, model):
    docs_df = documents(spark, [corpora.LONG_TEXT, corpora.LONG_TEXT + " blorp"])
    assert column(drop_toxic(docs_df, model), "doc_id") == [0]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = to_sorted_records(
        with_toxicity(corpora.make_edge_case_documents(spark), model)
    )
    corpora.assert_input_columns_preserved(rows)
    assert [(row["toxicity"], row["toxic_sentences"]) for row in rows[:3]] == [
        (0, [])
    ] * 3
    corpora.assert_input_columns_preserved(
        to_sorted_records(drop_toxic(corpora.make_edge_case_documents(spark), model))
    )
    assert with_toxicity(corpora.make_empty_documents(spark), model).collect() == []


@pytest.mark.parametrize("training", [[], [("blorp", 1)], [("blorp", 0)]])
def test_toxicity_is_zero_when_training_set_is_missing_a_class(spark, training):
    model = fit_toxicity_model(*make_labelled_dfs(spark, training))
    assert column(with_toxicity(documents(spark, ["blorp"]), model), "toxicity") == [0]


def test_precision_and_recall_on_held_out_documents(spark, large_corpus_dir):
    scored_df = queries.toxicity_scores(spark, large_corpus_dir).where("held_out")
    rows = to_sorted_records(
        scored_df.join(read_labels(spark, large_corpus_dir), "doc_id")
    )
    true_positives = sum(row["predicted"] and row["toxic"] for row in rows)
    assert true_positives >= 0.9 * sum(row["predicted"] for row in rows)
    assert true_positives >= 0.8 * sum(row["toxic"] for row in rows) > 100
