"""A fastText-style document quality classifier based on learned subword embeddings.

Words, word bigrams and character n-grams are hashed into an embedding table. A document is
represented by its mean embedding, which a softmax layer maps to the two class probabilities. Both
layers are trained jointly with stochastic gradient descent (Joulin et al., "Bag of Tricks for
Efficient Text Classification", 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from tidemark.llm.texts import (
    chunked_ngram_hashes,
    chunks,
    code_points,
    decode_utf8,
    ngram_hashes,
    apply_text_udf,
)
from tidemark.llm.training import (
    SampleLimits,
    filter_binary_labels,
    draw_stratified_sample,
    sigmoid,
)

_GRAM_LENGTHS = (2, 3, 4)
# A word that repeats at one of these distances emits a token for that distance. Unlike a word
# bigram, this feature generalizes to words that are never repeated in the training data.
_SKIP_GRAM_DISTANCES = (1, 2, 3)


@dataclass(frozen=True)
class TrainingConfig:
    """Embedding table size and training hyperparameters.

    If the sample has more examples than ``steps``, training runs one step per example.
    """

    buckets: int = 1 << 16
    dimensions: int = 8
    steps: int = 8_000
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """One embedding per hash bucket, plus the softmax weights and bias for labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def embed(self, text: bytes) -> np.ndarray:
        """Return the mean embedding of the text's tokens."""
        return _mean_pool_tokens(self.vectors, text)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    limits: SampleLimits = SampleLimits(),
) -> QualityClassifier:
    """Train on binary ``labels`` (``doc_id``, ``label``), using a sample capped by ``limits``.

    With no training examples, the model scores every text 0.5.
    """
    sample = draw_stratified_sample(docs, filter_binary_labels(labels), limits)
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    output_weights = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2))
    bias = np.zeros(2)
    num_steps = max(config.steps, len(sample.examples)) if sample.examples else 0
    for step in range(num_steps):
        index = step % len(sample.examples)
        tokens = np.concatenate(
            list(_hash_tokens(sample.examples[index], config.buckets))
        )
        buckets, counts = np.unique(tokens, return_counts=True)
        term_freqs = (counts / len(tokens)).astype(np.float32)
        token_embeddings = embeddings.take(buckets, axis=0)
        doc_embedding = term_freqs @ token_embeddings
        errors = (
            _softmax(doc_embedding @ output_weights + bias)
            - np.eye(2)[sample.labels[index]]
        )
        errors *= config.learning_rate * (1 - step / num_steps) * sample.weights[index]
        # Normalize so that the update to the mean embedding is independent of the token count.
        gradient = (output_weights @ errors / (term_freqs @ term_freqs)).astype(
            np.float32
        )
        embeddings[buckets] = token_embeddings - np.outer(term_freqs, gradient)
        output_weights -= np.outer(doc_embedding, errors)
        bias -= errors
    return QualityClassifier(embeddings, output_weights, bias)


def with_quality_score(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """Add ``quality_score``, the probability of label 1, in a single scan.

    A null or empty text is scored on the one token formed by its boundary padding. Long texts are
    processed in chunks, using up to about five times their size in memory.

    Each row, including duplicates, is scored independently on its full text. Empty input produces
    empty output. Other columns are preserved, but an existing ``quality_score`` is overwritten.
    """
    # A two-class softmax depends only on the difference of the logits. That difference is linear
    # in the embeddings, so it is precomputed per bucket rather than computed per document.
    log_odds = model.vectors @ (model.output[:, 1] - model.output[:, 0])
    intercept = model.bias[1] - model.bias[0]

    def score(text: bytes) -> float:
        return sigmoid(_mean_pool_tokens(log_odds, text) + intercept)

    return docs.withColumn("quality_score", apply_text_udf(score, "double"))


def _mean_pool_tokens(by_bucket: np.ndarray, text: bytes) -> np.ndarray:
    total, count = 0.0, 0
    for tokens in _hash_tokens(text, len(by_bucket)):
        total += by_bucket.take(tokens, axis=0).sum(axis=0, dtype=np.float64)
        count += len(tokens)
    return total / count


def _hash_tokens(text: bytes, num_buckets: int) -> Iterator[np.ndarray]:
    """Yield batches of bucket indices for words, bigrams, word repeats and character n-grams."""
    words = np.fromiter(
        map(crc32, chain.from_iterable(map(bytes.split, chunks(text)))), np.uint32
    )
    repeat_counts = [
        np.count_nonzero(words[lag:] == words[:-lag]) for lag in _SKIP_GRAM_DISTANCES
    ]
    word_features = (
        words,
        ngram_hashes(words, 2),
        np.repeat(np.uint32(_SKIP_GRAM_DISTANCES), repeat_counts),
    )
    char_features = chunked_ngram_hashes(
        f" {decode_utf8(text)} ", code_points, _GRAM_LENGTHS
    )
    return (hashes % num_buckets for hashes in chain(word_features, char_features))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
