"""An interpretable quality filter: two fixed base checks, then rules learned from labels."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.decision_lists import DecisionList, learn_decision_list
from tidemark.llm.text_statistics import text_counts, text_ratios
from tidemark.llm.training import (
    SampleLimits,
    filter_binary_labels,
    draw_stratified_sample,
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DecisionList:
    """Learn rules that identify documents with ``label`` 0 among those passing the base checks.

    Training uses a sample capped by ``limits``. No rules are learned unless both labels occur.
    """
    counts = text_counts()
    ratios = text_ratios(counts)
    example = F.struct(
        _fails_base_checks(counts).alias("failed"),
        *[ratio.alias(name) for name, ratio in ratios.items()]
    )
    sample = draw_stratified_sample(docs, filter_binary_labels(labels), limits, example)
    passed = np.array([not row.failed for row in sample.examples], bool)
    features = {
        name: np.array([row[name] for row in sample.examples])[passed]
        for name in ratios
    }
    return learn_decision_list(
        features, sample.labels[passed] == 0, sample.weights[passed]
    )


def with_quality_verdict(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``REPORTED_COUNTS``, ``base_failed``, ``rejected_by`` and ``kept`` in a single scan.

    A text fails the base checks if it has fewer than ten words (including null and empty texts) or
    if over 20% of its words are in repeated n-grams. ``rejected_by`` is the first matching learned
    rule, if any. A document is kept if it passes the base checks and matches no rule.

    Each row, including duplicates, is evaluated independently on its full text. Empty input
    produces empty output. Other columns are preserved unless they share an output column's name.
    """
    counts = text_counts()
    failed = _fails_base_checks(counts)
    rejected_by = rules.first_match(text_ratios(counts))
    return docs.withColumns(
        {name: counts[name] for name in REPORTED_COUNTS}
        | {"base_failed": failed, "kept": ~failed & rejected_by.isNull()}
        | {"rejected_by": rejected_by}
    )


def _fails_base_checks(counts: Column) -> Column:
    word_count = counts["n_words"]
    return (word_count < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * word_count
    )
