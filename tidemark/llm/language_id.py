"""Two-stage language identification: predict the family, then the language within it.

Families differ in script and spelling, so a one-vs-rest linear SVM per family separates them.
Related languages differ in finer details that those classifiers have no need to learn, so each pair
of languages in a family gets its own one-vs-one SVM, and the language is chosen by vote.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from tidemark.llm.texts import (
    byte_symbols,
    chunked_ngram_hashes,
    chunks,
    decode_utf8,
    apply_text_udf,
)
from tidemark.llm.training import SampleLimits, draw_stratified_sample, sigmoid

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
_FAMILY_MEMBERS = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "as bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv mg ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}
FAMILIES = {
    code: family for family, codes in _FAMILY_MEMBERS.items() for code in codes.split()
}

_NUM_HASH_BUCKETS = 1 << 12
_NGRAM_LENGTHS = (1, 2, 3, 4)
_NON_LETTERS = (string.punctuation + string.digits).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_MAX_EXCERPT_WORDS = 12
_SVM_COST = 4.0
_MAX_EPOCHS = 12
_TOLERANCE = 0.05
# Chosen so that a text exactly on an SVM's margin gets a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0


@dataclass(frozen=True)
class _FamilyModel:
    """A family's one-vs-one SVMs, one per row of ``pairs``; positive favours the first language."""

    languages: list[str]
    pairs: np.ndarray
    machines: np.ndarray

    def vote(self, features: np.ndarray) -> tuple[str, float]:
        """Return the language with the most votes and its minimum margin; ties use total margin."""
        margins = self.machines @ features
        margin_matrix = np.zeros((len(self.languages),) * 2)
        margin_matrix[self.pairs[:, 0], self.pairs[:, 1]] = margins
        margin_matrix[self.pairs[:, 1], self.pairs[:, 0]] = -margins
        winner = np.lexsort(
            (-margin_matrix.sum(axis=1), -(margin_matrix > 0).sum(axis=1))
        )[0]
        return self.languages[winner], np.delete(margin_matrix[winner], winner).min(
            initial=np.inf
        )


@dataclass(frozen=True)
class LanguageModel:
    """The fitted family models, with a one-vs-rest SVM for each family."""

    families: list[_FamilyModel]
    machines: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the predicted language and the product of both stages' confidences."""
        if not self.families or not any(map(str.isalpha, decode_utf8(text))):
            return UNDETERMINED, 0.0
        features = _extract_features(_normalise_text(text))
        margins = self.machines @ features
        language, margin = self.families[margins.argmax()].vote(features)
        return (
            language,
            sigmoid(_CONFIDENCE_SLOPE * np.array([margins.max(), margin])).prod(),
        )


def fit_language_model(
    docs: DataFrame,
    labels: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    limits: SampleLimits = SampleLimits(documents=3_000),
) -> LanguageModel:
    """Fit the languages in ``labels`` (``doc_id``, ``label``) on a sample bounded by ``limits``.

    Each text is augmented with an excerpt of a few words, since short texts are hardest to classify.
    """
    sample = draw_stratified_sample(docs, labels, limits)
    rng = np.random.default_rng(0)
    features = np.empty((2 * len(sample.examples), _NUM_HASH_BUCKETS), np.float32)
    languages = []
    for text, language in zip(sample.examples, sample.labels.tolist()):
        normalised = _normalise_text(text)
        if words := normalised.split():
            excerpt = words[rng.integers(len(words)) :][
                : rng.integers(_MAX_EXCERPT_WORDS) + 1
            ]
            features[len(languages) :][:2] = _extract_features(
                normalised
            ), _extract_features(b" ".join(excerpt))
            languages += [language, language]

    family_labels = np.array(
        [families.get(language, language) for language in languages]
    )
    family_masks = [family_labels == family for family in np.unique(family_labels)]
    return LanguageModel(
        [_fit_family(features, np.array(languages), mask) for mask in family_masks],
        np.array([_fit_linear_svm(features, mask, ~mask) for mask in family_masks]),
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``lang_score`` (0 to 1) in a single scan.

    Texts that are null or have no letters get ``und`` with confidence 0, as do all texts if the
    model had no training examples. Ties go to the name that sorts first. Long texts are processed
    in chunks, using up to about five times their size in memory.

    Each row, including duplicates, is classified independently on its full text. Empty input gives
    empty output. Other columns are preserved unless their name collides with an output column.
    """
    prediction = apply_text_udf(model.predict, "language string, score double")
    return docs.withColumns(
        {"lang_pred": prediction["language"], "lang_score": prediction["score"]}
    )


def _normalise_text(text: bytes) -> bytes:
    """Lowercase the text, replace digits and punctuation with spaces, and collapse whitespace."""
    cleaned = (
        decode_utf8(raw).lower().encode().translate(_NON_LETTERS_TO_SPACES)
        for raw in chunks(text)
    )
    return b" ".join(filter(None, (b" ".join(chunk.split()) for chunk in cleaned)))


def _extract_features(text: bytes) -> np.ndarray:
    """Return the square roots of the hashed byte n-gram frequencies, a vector with unit L2 norm."""
    counts = sum(
        np.bincount(hashes & (_NUM_HASH_BUCKETS - 1), minlength=_NUM_HASH_BUCKETS)
        for hashes in chunked_ngram_hashes(b" %b " % text, byte_symbols, _NGRAM_LENGTHS)
    )
    return np.sqrt(counts.astype(np.float32) / int(counts.sum()))


def _fit_family(
    features: np.ndarray, languages: np.ndarray, family_mask: np.ndarray
) -> _FamilyModel:
    classes = np.unique(languages[family_mask])
    pairs = np.array(list(combinations(range(len(classes)), 2)), int).reshape(-1, 2)
    svms = [
        _fit_linear_svm(features, languages == a, languages == b)
        for a, b in classes[pairs]
    ]
    return _FamilyModel(
        classes.tolist(), pairs, np.array(svms).reshape(-1, _NUM_HASH_BUCKETS)
    )


def _fit_linear_svm(
    features: np.ndarray, is_positive: np.ndarray, is_negative: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM with hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    rows = np.flatnonzero(is_positive | is_negative)
    rng = np.random.default_rng(0)
    weights = np.zeros(_NUM_HASH_BUCKETS, np.float32)
    alphas = [0.0] * len(is_positive)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(rows).tolist():
            label = 1.0 if is_positive[row] else -1.0
            unclipped_alpha = alphas[row] + 1.0 - label * float(features[row] @ weights)
            if step := min(max(unclipped_alpha, 0.0), _SVM_COST) - alphas[row]:
                alphas[row] += step
                weights += label * step * features[row]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
