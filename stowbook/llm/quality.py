"""A fastText-style quality classifier using learned subword embeddings (Joulin et al., 2017).

Words, character n-grams and word bigrams are hashed into buckets, and each bucket has an embedding.
A document's embedding is the average over its features, and a softmax layer maps it to the two
classes. The embeddings and the layer are trained jointly by stochastic gradient descent (SGD).
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from stowbook.llm.documents import collect_training_sample
from stowbook.llm.words import Words, split_words
from stowbook.llm.workers import map_texts, broadcast_per_worker

BUCKET_BITS = 18
MAX_NGRAM_LENGTH = 4
# Odd hash multipliers: the 32-bit FNV prime, and 2^32 divided by the golden ratio.
GRAM_FACTOR = np.uint32(16_777_619)
BUCKET_FACTOR = np.uint32(2_654_435_761)
# Small samples get extra epochs so that SGD runs for about this many steps.
MIN_STEPS = 2_000
ERROR_TOLERANCE = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket embeddings, and the weights and bias of the softmax layer."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality."""
        # Averaging and the output layer are linear, so tasks need only each bucket's log-odds.
        log_odds = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        log_odds_bc = broadcast_per_worker(spark, np.asarray, log_odds)
        bias = float(self.bias[1] - self.bias[0])
        return map_texts(
            text, lambda texts: _score_texts(texts, log_odds_bc.value, bias), "double"
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 4_000,
    sample_bytes: int = 12 << 20,
    dimensions: int = 16,
    epochs: int = 3,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``label`` (1 for high quality).

    Training uses at most ``sample_rows`` distinct texts, totalling at most ``sample_bytes``.
    With no labelled documents every score is 0.5, so the default threshold rejects nothing.
    """
    texts, classes = collect_training_sample(docs, labels, sample_rows, sample_bytes)
    return fit(texts, classes, dimensions, epochs, learning_rate, seed)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, replacing any existing column with that name.

    The score depends only on the text, which is not truncated. A null text or one without words is
    scored by the bias alone. Rows are scored independently with no shuffle; duplicates are kept.
    """
    return docs.withColumn("score", model.score(docs.sparkSession))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with their columns unchanged."""
    return docs.filter(model.score(docs.sparkSession) >= threshold)


def fit(
    texts: pa.BinaryArray,
    classes: np.ndarray,
    dimensions: int,
    epochs: int,
    learning_rate: float,
    seed: int,
) -> QualityModel:
    """Minimize cross-entropy by SGD, one text per step, with linear learning rate decay to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    # The bias is fixed at the class priors, which is the right score for a text with no features.
    bias = np.log1p(np.bincount(classes, minlength=2)).astype(np.float32)

    feature_bags = [_bag_of_features(texts[row : row + 1]) for row in range(len(texts))]
    n_epochs = max(epochs, MIN_STEPS // len(feature_bags)) if feature_bags else 0
    order = [row for _ in range(n_epochs) for row in rng.permutation(len(feature_bags))]
    for step, row in enumerate(order):
        lr = learning_rate * (1 - step / len(order))
        buckets, feature_weights = feature_bags[row]
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = feature_weights @ vectors
        error = _softmax(doc_vector @ weights + bias)
        error[classes[row]] -= 1
        if abs(error[0]) < ERROR_TOLERANCE:
            continue
        # Normalize so that the update to the document vector is independent of text length.
        step_sizes = (
            lr
            * feature_weights
            / max(feature_weights @ feature_weights, np.finfo(np.float32).tiny)
        )
        embeddings[buckets] = vectors - np.outer(step_sizes, weights @ error)
        weights -= lr * np.outer(doc_vector, error) / (1 + doc_vector @ doc_vector)
    return QualityModel(embeddings, weights, bias)


class _Features(NamedTuple):
    """Hashed features for a batch of texts.

    Attributes:
        buckets: Hash buckets of all distinct words and their character n-grams.
        owners: Index of the distinct word that each entry of ``buckets`` belongs to.
        shares: Weight of each entry within its word. The weights of a word sum to one.
        pairs: For every word in text order, the bucket of its bigram with the previous word.
    """

    words: Words
    buckets: np.ndarray
    owners: np.ndarray
    shares: np.ndarray
    pairs: np.ndarray


def _extract_features(texts: pa.BinaryArray) -> _Features:
    words = split_words(texts)
    word_hashes = np.fromiter(map(zlib.crc32, words.distinct), np.uint32)
    hashes = [word_hashes]
    word_ids = [np.arange(len(word_hashes))]

    # The separating spaces act as word boundary markers within n-grams.
    joined_words = b" ".join([b"", *words.distinct, b""]).decode(errors="replace")
    code_points = np.frombuffer(joined_words.encode("utf-32-le"), "<u4")
    char_to_word = np.cumsum(code_points == ord(" ")) - 1
    ngrams = code_points
    for length in range(2, MAX_NGRAM_LENGTH + 1):
        ngrams = ngrams[:-1] * GRAM_FACTOR + code_points[length - 1 :]
        is_within_word = (
            char_to_word[: len(ngrams)] == char_to_word[length - 2 :][: len(ngrams)]
        )
        hashes.append(ngrams[is_within_word])
        word_ids.append(char_to_word[: len(ngrams)][is_within_word])
    word_ids = np.concatenate(word_ids)

    # A bigram's hash is the difference of its word hashes, so all doubled words share one bucket.
    token_hashes = word_hashes[words.index]
    prev_hashes = np.roll(token_hashes, 1)
    prev_hashes[words.starts[:-1][words.counts > 0]] = 0
    subword_weights = 1 / np.bincount(word_ids)[word_ids]
    buckets = _hash_to_bucket(np.concatenate(hashes))
    return _Features(
        words,
        buckets,
        word_ids,
        subword_weights,
        _hash_to_bucket(token_hashes - prev_hashes),
    )


def _bag_of_features(text: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct buckets and their weights, split evenly across words and bigrams."""
    words, buckets, word_ids, subword_weights, bigrams = _extract_features(text)
    unique_buckets, inverse = np.unique(
        np.concatenate([buckets, bigrams]), return_inverse=True
    )
    weighted_counts = np.concatenate(
        [subword_weights * np.bincount(words.index)[word_ids], np.ones(len(bigrams))]
    )
    return unique_buckets, (
        np.bincount(inverse, weighted_counts) / max(2 * len(bigrams), 1)
    ).astype(np.float32)


def _score_texts(texts: pa.BinaryArray, log_odds: np.ndarray, bias: float) -> pa.Array:
    words, buckets, word_ids, subword_weights, bigrams = _extract_features(texts)
    word_log_odds = np.bincount(word_ids, subword_weights * log_odds[buckets])
    totals = np.bincount(
        words.text_numbers, word_log_odds[words.index] + log_odds[bigrams], len(texts)
    )
    return pa.array(
        np.exp(-np.logaddexp(0, -bias - totals / np.maximum(2 * words.counts, 1)))
    )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes * BUCKET_FACTOR) >> np.uint32(32 - BUCKET_BITS)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
