"""Toxicity scoring based on compression distance to two Zstandard dictionaries.

One dictionary is trained on toxic text and one on non-toxic text. Each window of a document is
compressed with both, and its *compression gain* is the fraction of its compressed length that the
toxic dictionary saves. A few toxic words are enough to make a document toxic, and longer windows
would dilute that signal, so each window is a single word. Calibration selects the gain threshold
at which a window counts as a hit, and how many hits make a document of a given length toxic.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, lit, log, posexplode, when

from stowbook.llm.documents import (
    exclude_by_keys,
    binary_labels,
    row_key,
    collect_training_sample,
)
from stowbook.llm.words import WordCache, split_words
from stowbook.llm.workers import iter_chunks, map_texts, broadcast_per_worker
from stowbook.plans.combine import join_aggregate
from stowbook.plans.scratch import materialize

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
LETTERS_AND_DIGITS = re.compile(r"[^\W_]+")
# Longer words, e.g. in scripts without spaces, are split into windows with 50% overlap.
WINDOW_CHARACTERS = 24
# Zstandard stores very short input uncompressed. Padding forces it to compress every window.
PADDING = bytes(24)

# Candidate compression gain thresholds for calibration.
THRESHOLDS = np.arange(4, 17) / 20
# Calibration starts from these weights, so texts default to non-toxic when there are no labels.
PRIOR_WEIGHTS = np.array([-2.0, 2.0, 2.0, -0.5])
PRIOR_STRENGTHS = np.array([0.1, 0.1, 0.1, 2.0])
TYPICAL_WINDOWS = 256

# Criteria for marking a window, or its stem (prefix), as toxic: the fraction of documents
# containing it that are toxic, and the log-likelihood ratio against the base rate.
MIN_SHARE, MIN_EVIDENCE = 0.6, 6.0
MIN_STEM_SHARE, MIN_STEM_EVIDENCE = 0.5, 8.0
STEM_BYTES = range(5, 11)
# A log-likelihood ratio too high for any word to reach by chance, even in a large vocabulary.
STRONG_EVIDENCE_THRESHOLD = 14.0
SKETCH_SIZE = 8

# Training runs on the driver alongside the Spark session, so it uses lower memory limits than tasks.
TRAINING_CHUNK_BYTES = 1 << 20
TRAINING_MEMO_ENTRIES = 100_000


@dataclass(frozen=True)
class Dictionaries:
    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class Calibration:
    """The index of the hit threshold in ``THRESHOLDS``, and the logistic regression weights."""

    threshold_no: int
    weights: tuple[float, ...]

    def score(self) -> Column:
        """Return the toxicity probability, computed from the ``profile_documents`` columns."""
        features = _logistic_features(
            F.col("hits")[self.threshold_no], F.col("n_windows")
        )
        log_odds = sum(
            weight * feature for weight, feature in zip(self.weights, features)
        )
        return 1 / (1 + exp(-log_odds))


def score_documents(
    docs: DataFrame, labels: DataFrame, dictionaries: Dictionaries | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``row_key`` and toxicity ``score`` between 0 and 1.

    ``labels`` maps a subset of ``doc_id`` values to a ``label``, where 1 means toxic. Dictionaries
    are trained on the labelled documents unless provided, and calibration uses all of them.

    The score depends only on the text, which is never truncated. A text with no hits, such as a
    null or empty one, scores the toxic rate among texts with no hits. Without labels, all scores
    are below 0.5. Duplicate rows each get a result, and other columns are ignored.
    """
    dictionaries = dictionaries or train_dictionaries(docs, labels)
    profiles = materialize(profile_documents(docs, dictionaries))
    return profiles.select(
        "doc_id", "row_key", calibrate(profiles, labels).score().alias("score")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    toxic_docs = score_documents(docs, labels).filter(F.col("score") >= threshold)
    return exclude_by_keys(docs, toxic_docs.select("row_key"))


def train_dictionaries(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 12_000,
    sample_bytes: int = 28 << 20,
    dictionary_bytes: int = 96 << 10,
) -> Dictionaries:
    """Train on a labelled sample capped at ``sample_rows`` texts and ``sample_bytes`` in total."""
    texts, sample_labels = collect_training_sample(
        docs, labels, sample_rows, sample_bytes
    )
    return fit_dictionaries(texts, sample_labels, dictionary_bytes)


def fit_dictionaries(
    texts: pa.BinaryArray, labels: np.ndarray, max_bytes: int
) -> Dictionaries:
    """Train each dictionary on the windows that distinguish its class from the other.

    Most of a toxic document is non-toxic text, so the toxic dictionary is trained only on windows
    typical of toxic documents. The non-toxic dictionary is trained on the most similar non-toxic
    windows (hard negatives), so a coincidental match compresses equally well with both.
    """
    ordinary_counts, toxic_examples = Counter(), []
    for windows, label in _deduplicate_examples(texts, labels):
        if label:
            toxic_examples.append(windows)
        else:
            ordinary_counts.update(windows)
    toxic_windows = _select_toxic_windows(toxic_examples, ordinary_counts)
    toxic_dict = _train_dictionary(sorted(toxic_windows), max_bytes)

    negatives = sorted(ordinary_counts.keys() - toxic_windows)
    bytes_saved = _compressed_lengths(
        _build_compressor(b""), negatives
    ) - _compressed_lengths(_build_compressor(toxic_dict), negatives)
    ranked_negatives = [negatives[i] for i in np.argsort(-bytes_saved, kind="stable")]
    n_selected = np.searchsorted(
        np.cumsum([len(window) for window in ranked_negatives]), max_bytes
    )
    return Dictionaries(
        toxic_dict, _train_dictionary(ranked_negatives[:n_selected], max_bytes)
    )


def profile_documents(docs: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Compute each document's ``n_windows`` and its ``hits`` at each of the ``THRESHOLDS``."""
    scorer = broadcast_per_worker(docs.sparkSession, WindowScorer, dictionaries)
    profile = map_texts(
        "text", lambda t: scorer.value.profile(t), "n_windows int, hits array<int>"
    )
    profiles = docs.select(
        "doc_id", row_key().alias("row_key"), profile.alias("profile")
    )
    return profiles.select("doc_id", "row_key", "profile.*")


def calibrate(profiles: DataFrame, labels: DataFrame) -> Calibration:
    """Select the threshold and weights that minimize the loss over all labelled profiles.

    Spark counts documents by their rounded log hit count and log length, so the number of rows
    collected to the driver is bounded regardless of corpus size.
    """
    examples = join_aggregate(profiles, binary_labels(labels), "doc_id").select(
        "label", "n_windows", posexplode("hits").alias("threshold_no", "n_hits")
    )
    features = [
        F.round(col, 1)
        for col in _logistic_features(F.col("n_hits"), F.col("n_windows"))
    ]
    histogram = examples.groupBy(
        "threshold_no", "label", array(*features).alias("terms")
    ).count()
    rows = [(idx, label, n, *values) for idx, label, values, n in histogram.collect()]
    table = np.array(sorted(rows), float).reshape(-1, 3 + len(features))

    candidates = []
    for threshold_idx in range(len(THRESHOLDS)):
        subset = table[table[:, 0] == threshold_idx]
        loss, weights = _fit_logistic(subset[:, 3:], subset[:, 1], subset[:, 2])
        # Break ties in favour of the strictest threshold, which is safest on unseen words.
        candidates.append(
            ((round(loss, 6), -threshold_idx), Calibration(threshold_idx, weights))
        )
    return min(candidates)[1]


class WindowScorer:
    """Scores text windows by how much better they compress with the toxic dictionary."""

    def __init__(self, dictionaries: Dictionaries):
        self._toxic = _build_compressor(dictionaries.toxic)
        self._ordinary = _build_compressor(dictionaries.ordinary)
        self._memo = WordCache()

    def leans(self, windows: Sequence[bytes]) -> np.ndarray:
        """Return each window's gain: the difference in compressed lengths divided by the larger."""
        toxic_len = _compressed_lengths(self._toxic, windows)
        ordinary_len = _compressed_lengths(self._ordinary, windows)
        return (ordinary_len - toxic_len) / np.maximum(
            np.maximum(ordinary_len, toxic_len), 1
        )

    def profile(self, texts: pa.BinaryArray) -> pa.StructArray:
        words = split_words(texts, SEPARATORS)
        n_levels = len(THRESHOLDS) + 1
        vocab_levels = self._memo.apply(self._thresholds_reached, words.distinct)
        levels = np.array(vocab_levels, np.int64)[words.index]
        counts = np.bincount(
            words.text_numbers * n_levels + levels, None, len(texts) * n_levels
        )
        hits = (
            words.counts[:, None] - counts.reshape(-1, n_levels).cumsum(axis=1)[:, :-1]
        )
        offsets = np.arange(0, hits.size + 1, len(THRESHOLDS), dtype=np.int32)
        hit_lists = pa.ListArray.from_arrays(offsets, hits.ravel().astype(np.int32))
        n_windows = words.counts.astype(np.int32)
        return pa.StructArray.from_arrays([n_windows, hit_lists], ["n_windows", "hits"])

    def _thresholds_reached(self, words: list[bytes]) -> list[int]:
        """Count the thresholds each word reaches, using the most toxic window of a long word."""
        word_windows = list(map(windows_of, words))
        gains = self.leans([window for windows in word_windows for window in windows])
        word_idx = np.repeat(
            np.arange(len(words)), np.fromiter(map(len, word_windows), np.int64)
        )
        levels = np.zeros(len(words), np.int64)
        np.maximum.at(
            levels, word_idx, np.searchsorted(THRESHOLDS, gains, side="right")
        )
        return levels.tolist()


def windows_of(word: bytes) -> list[bytes]:
    """Split a word into lowercase alphanumeric windows, each padded with a space on both sides."""
    step = WINDOW_CHARACTERS // 2
    return [
        f" {token[start : start + WINDOW_CHARACTERS]} ".encode()
        for token in LETTERS_AND_DIGITS.findall(word.decode(errors="replace").lower())
        for start in range(0, max(len(token) - step, 1), step)
    ]


def _deduplicate_examples(
    texts: pa.BinaryArray, labels: np.ndarray
) -> Iterator[tuple[set, int]]:
    """Yield each text's distinct windows and label, skipping near-duplicates within a class.

    Duplicates of one toxic text would otherwise make all of its rare words look toxic.
    """
    seen = (set(), set())
    cache = WordCache(TRAINING_MEMO_ENTRIES)
    for row_slice, chunk in iter_chunks(texts, TRAINING_CHUNK_BYTES):
        words = split_words(chunk, SEPARATORS)
        windows = cache.apply(
            lambda uncached: list(map(windows_of, uncached)), words.distinct
        )
        hashes = np.fromiter(map(zlib.crc32, words.distinct), np.uint32)
        for indices, label in zip(
            np.split(words.index, words.starts[1:-1]), labels[row_slice]
        ):
            trigram_hashes = (
                hashes[indices[:-2]]
                + 3 * hashes[indices[1:-1]]
                + 7 * hashes[indices[2:]]
            )
            sketch = set(np.sort(trigram_hashes)[:SKETCH_SIZE].tolist())
            if len(sketch & seen[label]) <= len(sketch) // 2:
                seen[label].update(sketch)
                yield {
                    window for i in set(indices.tolist()) for window in windows[i]
                }, label


def _select_toxic_windows(
    toxic_examples: list[set[bytes]], ordinary_counts: Counter
) -> set[bytes]:
    """Return the windows that are significantly overrepresented in toxic documents.

    A rare window can qualify through the pooled counts of all windows sharing its stem. A window
    with weak evidence is kept only if it occurs in a toxic document that has fewer than two
    high-confidence windows.
    """
    toxic_counts = Counter(window for windows in toxic_examples for window in windows)
    base_rate = (toxic_counts.total() + 1) / (
        toxic_counts.total() + ordinary_counts.total() + 2
    )

    def is_significant(
        n_toxic: int, n_ordinary: int, min_rate: float, min_llr: float
    ) -> bool:
        toxic_rate = n_toxic / (n_toxic + n_ordinary)
        if toxic_rate < max(min_rate, base_rate):
            return False
        ordinary_llr = (
            n_ordinary * math.log((1 - toxic_rate) / (1 - base_rate))
            if n_ordinary
            else 0
        )
        return n_toxic * math.log(toxic_rate / base_rate) + ordinary_llr >= min_llr

    candidates = [
        window for window, n in toxic_counts.items() if n > ordinary_counts[window]
    ]
    selected = {
        w
        for w in candidates
        if is_significant(toxic_counts[w], ordinary_counts[w], MIN_SHARE, MIN_EVIDENCE)
    }
    for length in STEM_BYTES:
        stems = {window[:length]: [0, 0] for window in candidates}
        for class_idx, counts in enumerate([toxic_counts, ordinary_counts]):
            for window, n in counts.items():
                if stem_counts := stems.get(window[:length]):
                    stem_counts[class_idx] += n
        toxic_stems = {
            s
            for s, n in stems.items()
            if is_significant(*n, MIN_STEM_SHARE, MIN_STEM_EVIDENCE)
        }
        selected.update(
            window for window in candidates if window[:length] in toxic_stems
        )
    confident = {
        w
        for w in selected
        if is_significant(
            toxic_counts[w], ordinary_counts[w], MIN_SHARE, STRONG_EVIDENCE_THRESHOLD
        )
    }
    return confident.union(
        *(
            selected & example
            for example in toxic_examples
            if len(example & confident) < 2
        )
    )


def _train_dictionary(windows: list[bytes], max_bytes: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the concatenated windows on failure.

    The trainer ignores the last few bytes, hence the padding sample, and rejects very small inputs.
    """
    samples = [*windows, b" " * 8]
    try:
        dictionary = zstandard.train_dictionary(
            max_bytes, samples, k=max_bytes, d=6, steps=1, split_point=1.0
        )
    except zstandard.ZstdError:
        return b"".join(windows)[:max_bytes]
    return dictionary.as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor from raw dictionary content, as entropy tables would favour a language."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=4,
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=5,
        write_content_size=False,
    )
    raw_dict = zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
    raw_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _compressed_lengths(
    compressor: zstandard.ZstdCompressor, windows: Sequence[bytes]
) -> np.ndarray:
    """Return each window's compressed size in bytes, minus the overhead of an empty window."""
    compress = compressor.compress
    lengths = np.array(
        [len(compress(window + PADDING)) for window in windows], np.int64
    )
    return lengths - len(compress(PADDING))


def _logistic_features(n_hits: Column, n_windows: Column) -> list[Column]:
    """Build the logistic regression features. Length is included only to correct for chance hits."""
    hit_features = [lit(1.0), log(n_hits), log(n_windows / TYPICAL_WINDOWS)]
    return [
        lit(1.0),
        *(when(n_hits > 0, feature).otherwise(0.0) for feature in hit_features),
    ]


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a logistic regression by Newton's method with line search. Return (loss, weights)."""

    def compute_loss(weights: np.ndarray) -> float:
        log_loss = counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
        return float(log_loss + PRIOR_STRENGTHS @ (weights - PRIOR_WEIGHTS) ** 2 / 2)

    weights = PRIOR_WEIGHTS
    while True:
        predicted = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (counts * (predicted - labels))
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(
            hessian + np.diag(PRIOR_STRENGTHS),
            gradient + PRIOR_STRENGTHS * (weights - PRIOR_WEIGHTS),
        )
        next_weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=compute_loss
        )
        if compute_loss(next_weights) >= compute_loss(weights) * (1 - 1e-9):
            return compute_loss(weights), tuple(weights.tolist())
        weights = next_weights
