"""Language-independent text statistics: counts and ratios."""

import string
from collections import Counter
from io import BytesIO

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.texts import apply_text_udf, encode_word_ids

REPEAT_WINDOW = 5

_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_sentence_marks": b".!?",
}
_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)
# Whitespace and UTF-8 continuation bytes.
_EXCLUDED_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))


def text_counts() -> Column:
    """Return a struct of counts for the ``text`` column, all 0 for null or empty text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by a 5-gram that occurs at least twice, including its first occurrence. A long text needs about
    ten times its size in memory.
    """
    return apply_text_udf(
        _compute_text_counts, ", ".join(f"{name} long" for name in _COUNT_FIELDS)
    )


def text_ratios(counts: Column) -> dict[str, Column]:
    """Return the statistics available to quality rules, by name; ratios are 0 for empty text."""

    def at_least_one(name: str) -> Column:
        return F.greatest(counts[name], F.lit(1))

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / at_least_one(denominator)

    return {
        "words": counts["n_words"].cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "sentence_marks_per_word": ratio("n_sentence_marks", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        # Herdan's C. The plain type-token ratio would decrease with text length.
        "word_variety": F.log1p(counts["n_distinct_words"])
        / F.log1p(at_least_one("n_words")),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
    }


def _compute_text_counts(text: bytes) -> dict[str, int]:
    word_ids = encode_word_ids(text)
    line_counts = Counter(
        line.removesuffix(b"\n") for line in BytesIO(text) if not line.isspace()
    )
    return {
        "n_words": len(word_ids),
        "word_chars": len(text.translate(None, _EXCLUDED_BYTES)),
        "n_distinct_words": int(word_ids.max(initial=-1)) + 1,
        "n_repeat_words": _count_repeated_words(word_ids),
        "n_lines": line_counts.total(),
        "n_dup_lines": line_counts.total() - len(line_counts),
    } | {
        name: len(text) - len(text.translate(None, characters))
        for name, characters in _CHARACTER_CLASSES.items()
    }


def _count_repeated_words(word_ids: np.ndarray) -> int:
    num_windows = max(len(word_ids) - REPEAT_WINDOW + 1, 0)
    columns = [
        word_ids[offset : offset + num_windows] for offset in range(REPEAT_WINDOW)
    ]
    order = np.lexsort(columns)
    is_duplicate = np.logical_and.reduce(
        [np.diff(column[order]) == 0 for column in columns]
    )
    starts_repeat = np.zeros(num_windows, bool)
    is_covered = np.zeros(len(word_ids), bool)
    starts_repeat[order[1:][is_duplicate]] = starts_repeat[order[:-1][is_duplicate]] = (
        True
    )
    for offset in range(REPEAT_WINDOW):
        is_covered[offset : offset + num_windows] |= starts_repeat
    return np.count_nonzero(is_covered)
