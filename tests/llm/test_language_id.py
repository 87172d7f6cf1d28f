import re
from collections import Counter
from dataclasses import replace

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
from tidemark.llm.corpus import read_documents
from tidemark.llm.language_id import LanguageModel, fit_language_model, with_language

# Synthetic languages with real language codes. Languages in a family differ by one syllable.
SYLLABLES = {
    "da": "sk ta ve ny ol hu ør".split(),
    "nb": "sk ta ve ny ol hu kj".split(),
    "sv": "sk ta ve ny ol hu ör".split(),
    "es": "qu ci la do me ro ña".split(),
    "pt": "qu ci la do me ro ão".split(),
    "zz": "да не ко ми".split(),
}


def examples(seeds: range, num_words: int) -> list[tuple[str, str]]:
    return [
        (generate_text(num_words, seed, syllables), lang)
        for seed in seeds
        for lang, syllables in SYLLABLES.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        *make_labelled_dfs(spark, [*examples(range(30), 60), (None, "en")])
    )


def test_trains_one_classifier_per_language_pair_within_family(model):
    shapes = [(family.languages, len(family.machines)) for family in model.families]
    assert shapes == [(["da", "nb", "sv"], 3), (["es", "pt"], 1), (["zz"], 0)]


def test_distinguishes_similar_languages_in_unseen_texts(spark, model):
    texts, expected_langs = zip(*examples(range(100, 120), 30))
    rows = to_sorted_records(with_language(documents(spark, texts), model))
    assert [row["lang_pred"] for row in rows] == list(expected_langs)
    assert all(0.5 < row["lang_score"] <= 1 for row in rows)


def test_breaks_ties_alphabetically(model):
    families = [
        replace(family, machines=0 * family.machines) for family in model.families
    ]
    assert LanguageModel(families, 0 * model.machines).predict(b"any text") == (
        "da",
        0.25,
    )


def test_predictions_match_reference_one_vs_one_voting(model):
    for text, _ in examples(range(200, 205), 4):
        normalised = re.sub(r"[\s,.]+", " ", f" {text} ").encode()
        hashes = [
            ngram_hash(ngram) % 4096
            for n in (1, 2, 3, 4)
            for ngram in sliding_windows(normalised, n)
        ]
        features = np.sqrt(np.bincount(hashes, minlength=4096) / len(hashes))
        family = model.families[np.argmax(model.machines @ features)]
        votes = Counter()
        for (first, second), margin in zip(family.pairs, family.machines @ features):
            votes.update(
                {
                    first: (margin > 0) + margin / 1e3,
                    second: (margin < 0) - margin / 1e3,
                }
            )
        winner = max(range(len(family.languages)), key=votes.__getitem__)
        assert model.predict(text.upper().encode())[0] == family.languages[winner]


def test_prediction_uses_full_text(spark, model):
    text = generate_text(2_000, 1, SYLLABLES["es"]) + generate_text(
        40_000, 2, SYLLABLES["sv"]
    )
    assert column(with_language(documents(spark, [text]), model), "lang_pred") == ["sv"]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = to_sorted_records(
        with_language(documents(spark, [None, "", "12 ½ ?! €", "é"]), model)
    )
    assert [(row["lang_pred"], row["lang_score"]) for row in rows[:3]] == [
        ("und", 0)
    ] * 3
    assert rows[3]["lang_pred"] in SYLLABLES


def test_handles_edge_case_rows_and_empty_input(spark, model):
    corpora.assert_input_columns_preserved(
        to_sorted_records(with_language(corpora.make_edge_case_documents(spark), model))
    )
    assert with_language(corpora.make_empty_documents(spark), model).collect() == []


@pytest.mark.parametrize(
    ("training", "expected"), [([], "und"), ([("only one", "xx")], "xx")]
)
def test_handles_fewer_than_two_training_languages(spark, training, expected):
    model = fit_language_model(*make_labelled_dfs(spark, training))
    assert column(
        with_language(documents(spark, ["any text"]), model), "lang_pred"
    ) == [expected]


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    predictions_df = queries.languages(spark, corpus_dir).where("held_out")
    rows = to_sorted_records(
        predictions_df.join(read_documents(spark, corpus_dir), "doc_id")
    )
    assert (
        sum(row["lang_pred"] == row["lang"] for row in rows) >= 0.98 * len(rows) > 200
    )
