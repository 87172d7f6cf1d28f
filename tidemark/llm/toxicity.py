"""Document- and sentence-level toxicity scoring, trained on document-level labels.

A logistic model over words and stems estimates the probability that each sentence is toxic. A
document is toxic if any sentence is, so its score is one minus the product of the sentences'
non-toxic probabilities (the noisy-OR of multiple-instance learning). Maximising the likelihood of
the document labels therefore trains the sentence model without any sentence-level labels.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame

from tidemark.llm.texts import decode_utf8, apply_text_udf
from tidemark.llm.training import (
    TrainingSample,
    SampleLimits,
    filter_binary_labels,
    draw_stratified_sample,
    sigmoid,
)

DOCUMENT_TOXICITY_THRESHOLD = 0.7
SENTENCE_TOXICITY_THRESHOLD = 0.5

_SENTENCE_RE = re.compile(r"[^.!?。！？\s][^.!?。！？\n]*[.!?。！？]*")
_WORD_RE = re.compile(r"\w+")
_SCORE_SCHEMA = (
    "score double, sentences array<struct<start: int, end: int, score: double>>"
)
_STEM_LENGTHS = (5, 7)
_STEM_SUFFIX = "-"
_MIN_ENRICHMENT = 3.0
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.5
_WEIGHT_PENALTY = 1.5
_DROPOUT = 0.3
# Low enough that thousands of sentences with little evidence barely affect the document score.
_BASELINE_LOGIT = -16.0


@dataclass(frozen=True)
class ToxicityModel:
    """Weights that each term (a word, or a hyphen-suffixed stem) adds to its sentence's logit."""

    term_weights: dict[str, float]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``label`` 1 if toxic) on a sample within ``limits``.

    Weights are non-negative, so benign words cannot offset toxic ones. An L1 penalty, stronger for
    terms with weaker evidence, keeps the model sparse. If either class has no examples, the model
    flags nothing as toxic.
    """
    sample = draw_stratified_sample(docs, filter_binary_labels(labels), limits)
    term_scores = _candidate_terms(sample)
    if not term_scores:
        return ToxicityModel({})
    penalties = _WEIGHT_PENALTY / np.array(list(term_scores.values()))
    weights = _maximise_likelihood(
        _SentenceBags(sample, list(term_scores)), penalties
    ).tolist()
    return ToxicityModel(
        {term: weight for term, weight in zip(term_scores, weights) if weight > 0}
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_sentences`` columns in a single scan.

    Each listed sentence has zero-based ``start`` and ``end`` character offsets and a ``score``.
    Sentences scoring at least 0.5 are listed, or the highest-scoring ones if only the document as a
    whole reaches 0.5. A text with none of the model's terms, including null or empty text, scores 0.

    Each row, including duplicates, is scored independently on its full text. Empty input gives
    empty output. Other columns are preserved unless they share a name with an output column.
    """
    result = _score_toxicity(model)
    return docs.withColumns(
        {"toxicity": result["score"], "toxic_sentences": result["sentences"]}
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DOCUMENT_TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows scoring below ``threshold``, unchanged; null and empty texts are kept."""
    return docs.where(_score_toxicity(model)["score"] < threshold)


def _score_toxicity(model: ToxicityModel) -> Column:
    matcher = _TermMatcher(list(model.term_weights))
    weights = np.array(list(model.term_weights.values()))

    def score_text(text: bytes) -> tuple[float, list[tuple[int, int, float]]]:
        spans, sentence_ids, term_ids = matcher.find(text)
        logits = _BASELINE_LOGIT + np.bincount(sentence_ids, weights[term_ids])
        doc_score = 1 - np.prod(sigmoid(-logits))
        sentence_scores = sigmoid(logits)
        if doc_score < SENTENCE_TOXICITY_THRESHOLD:
            return doc_score, []
        flagged = np.flatnonzero(
            sentence_scores >= min(SENTENCE_TOXICITY_THRESHOLD, sentence_scores.max())
        )
        return doc_score, [(*spans[index], sentence_scores[index]) for index in flagged]

    return apply_text_udf(score_text, _SCORE_SCHEMA)


class _TermMatcher:
    """Finds the given terms in a text in a single pass using Aho-Corasick."""

    def __init__(self, terms: Sequence[str]):
        self._numbers = {term: term_id for term_id, term in enumerate(terms)}
        self._spellings = Automaton()
        for pattern in {term.removesuffix(_STEM_SUFFIX) for term in terms}:
            self._spellings.add_word(pattern, pattern)
        self._spellings.make_automaton()

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the spans of matching sentences, and each match's sentence id and term id."""
        lowered = _lower_preserving_offsets(text)
        match_starts = []
        term_ids = []
        for last_index, pattern in (
            self._spellings.iter(lowered) if self._numbers else ()
        ):
            start = last_index + 1 - len(pattern)
            if start == 0 or not _WORD_RE.match(lowered, start - 1, start):
                is_prefix = _WORD_RE.match(lowered, last_index + 1, last_index + 2)
                if (
                    term := pattern + _STEM_SUFFIX if is_prefix else pattern
                ) in self._numbers:
                    match_starts.append(start)
                    term_ids.append(self._numbers[term])
        sentences = _SENTENCE_RE.finditer(lowered) if term_ids else ()
        spans = np.array([sentence.span() for sentence in sentences], int).reshape(
            -1, 2
        )
        span_indices, sentence_ids = np.unique_inverse(
            spans[:, 1].searchsorted(match_starts, "right")
        )
        return spans[span_indices], sentence_ids, np.array(term_ids, int)


def _lower_preserving_offsets(text: bytes) -> str:
    """Lowercase without shifting offsets; only the dotted I would expand to two characters."""
    return decode_utf8(text).replace("İ", "i").lower()


def _distinct_terms(text: bytes) -> set[str]:
    """Return a text's words and their stems, which let the model generalise to unseen forms."""
    words = set(_WORD_RE.findall(_lower_preserving_offsets(text)))
    stems = {
        word[:length]
        for length in _STEM_LENGTHS
        for word in words
        if len(word) > length
    }
    return words | {stem + _STEM_SUFFIX for stem in stems}


def _candidate_terms(sample: TrainingSample) -> dict[str, float]:
    """Return the log-likelihood ratio of each term that is far more frequent in toxic texts."""
    toxic_counts = Counter()
    benign_counts = Counter()
    benign_total = 0
    for text in compress(sample.examples, sample.labels == 1):
        toxic_counts.update(_distinct_terms(text))
    for doc_terms in map(
        _distinct_terms, compress(sample.examples, sample.labels == 0)
    ):
        benign_counts.update(filter(toxic_counts.__contains__, doc_terms))
        benign_total += len(doc_terms)
    if not benign_total or not toxic_counts:
        return {}
    terms = sorted(toxic_counts)
    base_rate = toxic_counts.total() / (toxic_counts.total() + benign_total)
    n_toxic, n_benign = (
        np.array([counts[term] for term in terms])
        for counts in (toxic_counts, benign_counts)
    )
    log_ratios = n_toxic * np.log(n_toxic / (n_toxic + n_benign) / base_rate)
    log_ratios += n_benign * np.log(
        np.maximum(n_benign, 1) / (n_toxic + n_benign) / (1 - base_rate)
    )
    enriched = np.flatnonzero(
        n_toxic * (1 - base_rate) >= _MIN_ENRICHMENT * n_benign * base_rate
    )
    return {terms[index]: log_ratios[index] for index in enriched}


class _SentenceBags:
    """Labelled documents as bags of sentences, and sentences as lists of candidate terms."""

    def __init__(self, sample: TrainingSample, terms: list[str]):
        spans, sentence_ids, term_ids = zip(
            *map(_TermMatcher(terms).find, sample.examples)
        )
        bag_sizes = list(map(len, spans))
        offsets = np.cumsum(bag_sizes) - bag_sizes
        self._term = np.concatenate(term_ids)
        self._sentence = np.concatenate(
            [ids + offset for ids, offset in zip(sentence_ids, offsets)]
        )
        self._document = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
        self._sample = sample

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood with respect to the term weights."""
        logits = _BASELINE_LOGIT + np.bincount(self._sentence, weights[self._term])
        # Negative log-probability that a document has no toxic sentence.
        hazard = np.bincount(
            self._document, np.logaddexp(0, logits), len(self._sample.labels)
        )
        toxic_grad = -1 / np.expm1(np.clip(hazard, 1e-12, 50))
        doc_grad = self._sample.weights * np.where(
            self._sample.labels == 1, toxic_grad, 1
        )
        sentence_grad = doc_grad[self._document] * sigmoid(logits)
        return np.bincount(self._term, sentence_grad[self._sentence], len(weights))


def _maximise_likelihood(bags: _SentenceBags, penalties: np.ndarray) -> np.ndarray:
    """Fit non-negative weights using Adam (Kingma and Ba, 2015) with linear learning rate decay.

    Each step applies dropout to the terms. Otherwise a toxic term that always co-occurs with others
    would need no weight, and sentences containing only that term would be missed.
    """
    rng = np.random.default_rng(0)
    weights, first_moment, second_moment = np.zeros((3, len(penalties)))
    for learning_rate in np.linspace(_LEARNING_RATE, 0, _TRAINING_STEPS):
        keep_mask = rng.random(len(weights)) >= _DROPOUT
        grad = keep_mask * (bags.gradient(keep_mask * weights) + penalties)
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        weights = np.maximum(
            weights - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9), 0
        )
    return weights
