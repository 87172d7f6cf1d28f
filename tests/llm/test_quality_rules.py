from dataclasses import astuple
from itertools import pairwise

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    column,
    documents,
    make_labelled_dfs,
    generate_text,
    to_sorted_records,
)
from tidemark.llm import decision_lists, queries
from tidemark.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from tidemark.llm.quality_rules import (
    REPORTED_COUNTS,
    learn_quality_rules,
    with_quality_verdict,
)

# Text -> counts of (words, word characters, symbols, duplicate lines, words in repeated n-grams).
EXPECTED_COUNTS = {
    None: (0, 0, 0, 0, 0),
    " \n \n ": (0, 0, 0, 0, 0),
    "é\N{NO-BREAK SPACE}\N{GRINNING FACE}\x0b#<a>\x1c": (2, 8, 3, 0, 0),
    "a\na\na\r\n\n\n a": (4, 4, 0, 1, 0),
    "x x x x x": (5, 5, 0, 0, 0),
    "x x x x x x y": (7, 7, 0, 0, 6),
    "a b c d e f - - a b\nc d e f A b c d": (18, 18, 0, 0, 12),
}


def test_counts_match_hand_computed_values(spark):
    rows = to_sorted_records(
        with_quality_verdict(documents(spark, EXPECTED_COUNTS), DecisionList())
    )
    assert [tuple(row[name] for name in REPORTED_COUNTS) for row in rows] == list(
        EXPECTED_COUNTS.values()
    )


def test_builtin_checks_at_threshold_boundaries(spark):
    def make_text(num_distinct: int, num_repeated: int = 0) -> str:
        return " ".join([*map(str, range(num_distinct)), *["x"] * num_repeated])

    docs_df = documents(
        spark, [make_text(9), make_text(10), make_text(40, 10), make_text(39, 10)]
    )
    assert column(with_quality_verdict(docs_df, DecisionList()), "kept") == [
        False,
        True,
        True,
        False,
    ]


def test_counts_match_reference_sql(spark, corpus_dir):
    counts_df = queries.quality_verdicts(spark, corpus_dir).drop("kept", "rejected_by")
    assert_same_rows(counts_df, corpora.run_sql(corpus_dir, queries.TEXT_COUNTS_SQL))


@pytest.mark.parametrize("noise", [0, 0.03])
def test_recovers_ground_truth_rules_and_prunes_noise(noise):
    rng = np.random.default_rng(1)
    features = dict(zip("abcd", rng.random((4, 3000))))
    labels = (features["a"] > 0.6) & (features["b"] <= 0.5) | (features["c"] > 0.9)
    model = learn_decision_list(
        features, labels ^ (rng.random(3000) < noise), np.ones(3000)
    )

    predictions = np.any([rule.holds(features) for rule in model.rules], axis=0)
    assert (predictions == labels).mean() > 0.985
    assert {condition.statistic for condition in model.rules[0].conditions} in (
        {"a", "b"},
        {"c"},
    )
    assert sum(len(rule.conditions) for rule in model.rules) <= (12 if noise else 3)


def test_constant_feature_produces_no_rules():
    model = learn_decision_list({"a": np.ones(10)}, np.arange(10) < 5, np.ones(10))
    assert model == DecisionList()


def test_rejected_by_reports_first_matching_rule(spark):
    is_long = Condition("words", True, 12)
    is_uppercase = Condition("capital_share", True, 0.5)
    rules = DecisionList((Rule((is_long, is_uppercase)), Rule((is_uppercase,))))
    docs_df = documents(
        spark,
        [
            generate_text(20, 1).upper(),
            generate_text(11, 2).upper(),
            generate_text(20, 3),
        ],
    )
    assert column(with_quality_verdict(docs_df, rules), "rejected_by") == [
        "words > 12 and capital_share > 0.5",
        "capital_share > 0.5",
        None,
    ]


def test_learned_rules_classify_unseen_documents(spark):
    def make_examples(seeds: range) -> list[tuple[str, int]]:
        # The second and third variants deliberately corrupt the text.
        variants = [
            (str, 1),
            (str.upper, 0),
            (lambda text: text.replace(" ", " | "), 0),
            (str, 1),
        ]
        return [
            (variants[n % 4][0](generate_text(30 + n % 50, n)), variants[n % 4][1])
            for n in seeds
        ]

    rules = learn_quality_rules(*make_labelled_dfs(spark, make_examples(range(120))))
    texts, labels = zip(*make_examples(range(120, 200)))
    assert column(with_quality_verdict(documents(spark, texts), rules), "kept") == list(
        labels
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rules = learn_quality_rules(*make_labelled_dfs(spark, []))
    result_df = with_quality_verdict(corpora.make_edge_case_documents(spark), rules)
    rows = to_sorted_records(result_df)
    corpora.assert_input_columns_preserved(rows)
    assert [row["doc_id"] for row in rows if row["kept"]] == [4, 5, 5, 6, None]
    assert with_quality_verdict(result_df, rules).columns == result_df.columns
    assert (
        with_quality_verdict(corpora.make_empty_documents(spark), rules).collect() == []
    )
    assert corpora.get_physical_plan(result_df).count("of_each_text") == 1


@pytest.mark.parametrize("seed", range(20))
def test_best_splits_match_brute_force_with_ties_broken_by_lowest_threshold(seed):
    values, is_target = np.random.default_rng(seed).integers(0, [[6], [2]], (2, 12))
    examples = decision_lists._Examples({"x": values}, 1.0 * is_target, 1.0 - is_target)
    expected = []
    for above in (True, False):
        gains = {}
        for low, high in pairwise(sorted(set(values))):
            covered = is_target[(values > low) == above]
            if covered.mean() > is_target.mean():
                gains[(low + high) / 2] = covered.sum() * np.log2(
                    covered.mean() / is_target.mean()
                )
        expected += [("x", above, max(gains, key=gains.get))] if gains else []
    assert [
        astuple(split.condition)
        for split in decision_lists._find_best_splits(examples, "x")
    ] == expected
