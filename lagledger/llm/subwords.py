"""A fastText-style bag-of-subwords classifier, based on Joulin, Grave, Bojanowski and Mikolov (2017).

A text is represented by the mean embedding of its words' character n-grams, which a linear softmax layer maps to class
probabilities. An out-of-vocabulary word, such as a misspelling, still shares most of its n-grams with known words.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lagledger.llm.arrays import (
    mix_hash,
    lengths_to_offsets,
    expand_ranges,
    row_sums,
    rows_of,
)
from lagledger.llm.words import as_list, split_words

BUCKETS = 1 << 22
SHORTEST, LONGEST = 3, 8

EMBEDDING_DIM = 8
TRAINING_STEPS = 100
# An n-gram makes up about a thousandth of a text, so its embedding must grow far larger than the output layer weights.
VECTOR_RATE = 1000.0
LAYER_RATE = 0.005
BIAS_RATE = 0.2
# Shape of the curve that maps an n-gram's chi-square statistic against the labels to a confidence weight from 0 to 1.
TRUST_SCALE, TRUST_POWER = 10.0, 8
MIN_LEARNING_RATE_SCALE = 1e-4

_WORDS_PER_BATCH = 1 << 14
_CHARS_PER_BATCH = 1 << 16
_PUNCTUATION = f"{string.punctuation}«»“”„‘’¿¡…"


class Subwords:
    """Hashed character n-grams of a batch of texts, stored per distinct word. Ignores case and surrounding punctuation."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        normalized = pc.utf8_trim(
            pc.utf8_lower(words.distinct), _PUNCTUATION
        ).dictionary_encode()
        self._codes = normalized.indices.to_numpy()[words.codes]
        self._word_offsets = words.offsets

        # Pad each word with a space on either side to mark its boundaries.
        padded = "".join(f" {word} " for word in as_list(normalized.dictionary))
        self._characters = np.frombuffer(
            (padded + " " * LONGEST).encode("utf-32-le"), "<u4"
        )
        self._offsets = lengths_to_offsets(
            pc.utf8_length(normalized.dictionary).to_numpy() + 2
        )
        remaining_chars = np.repeat(
            self._offsets[1:].astype(np.int32), np.diff(self._offsets)
        )
        remaining_chars -= np.arange(len(padded), dtype=np.int32)
        self._fits = remaining_chars[:, None] >= np.arange(SHORTEST, LONGEST + 1)

    def averages(self, values: np.ndarray) -> np.ndarray:
        """Average per-bucket ``values`` over each text's n-grams, returning 0 for texts with no n-grams."""

        def sum_per_text(char_values: np.ndarray) -> np.ndarray:
            return row_sums(
                row_sums(char_values, self._offsets)[self._codes], self._word_offsets
            )

        sums = [
            values[buckets].sum(axis=1, dtype=float, where=in_bounds)
            for buckets, in_bounds in self._stretches()
        ]
        return sum_per_text(np.concatenate(sums)) / sum_per_text(
            self._fits.sum(axis=1)
        ).clip(min=1)

    def bags(self) -> "Bags":
        """Convert the texts to a bag-of-n-grams representation."""
        items = np.empty(self._fits.sum(), np.int32)
        is_present = np.zeros(BUCKETS, bool)
        chunks = []
        for buckets, in_bounds in self._stretches():
            chunks.append(items[sum(map(len, chunks)) :][: in_bounds.sum()])
            chunks[-1][:] = buckets[in_bounds]
            is_present[chunks[-1]] = True
        bucket_ranks = np.cumsum(is_present, dtype=np.int32)
        for chunk in chunks:
            chunk[:] = bucket_ranks[chunk] - 1

        ngram_counts = row_sums(self._fits.sum(axis=1), self._offsets)
        words = []
        weights = []
        for codes in rows_of(self._codes, self._word_offsets):
            unique_codes, counts = np.unique(codes, return_counts=True)
            words.append(unique_codes)
            weights.append(counts / max(counts @ ngram_counts[unique_codes], 1))
        text_arrays = (
            np.concatenate(words),
            np.concatenate(weights),
            lengths_to_offsets(list(map(len, words))),
        )
        return Bags(
            np.flatnonzero(is_present),
            items,
            lengths_to_offsets(ngram_counts),
            *text_arrays,
        )

    def _stretches(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of n-gram buckets by start position and length, with a mask of those that fit in their word."""
        for start in range(0, len(self._fits) + 1, _CHARS_PER_BATCH):
            in_bounds = self._fits[start : start + _CHARS_PER_BATCH]
            hashes = np.zeros(len(in_bounds), np.uint64)
            buckets = []
            for offset in range(start, start + LONGEST):
                hashes = mix_hash(
                    hashes + self._characters[offset : offset + len(in_bounds)]
                )
                buckets.append(hashes.astype(np.int32) & (BUCKETS - 1))
            yield np.column_stack(buckets[SHORTEST - 1 :]), in_bounds


class Bags(NamedTuple):
    """A two-level sparse bag-of-n-grams representation that stores each word's n-grams once across all texts.

    Each word is a row of ``items``, which are indices into ``buckets``. Each text is a row of ``words``, weighted by
    ``shares``: the word's count in the text divided by the text's total n-gram count.
    """

    buckets: np.ndarray
    items: np.ndarray
    word_offsets: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    text_offsets: np.ndarray

    def averages(self, values: np.ndarray) -> np.ndarray:
        """Average per-bucket ``values`` over each text's n-grams."""
        word_sums = np.concatenate(
            [
                row_sums(values[items], offsets)
                for _, items, offsets in self._some_words()
            ]
        )
        return row_sums(word_sums[self.words] * self.shares, self.text_offsets)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Sum per-text ``values`` into buckets, weighted by relative frequency (the transpose of :meth:`averages`)."""
        weighted = np.repeat(values, np.diff(self.text_offsets)) * self.shares
        word_sums = np.bincount(self.words, weighted, len(self.word_offsets) - 1)
        bucket_sums = np.zeros(len(self.buckets))
        for word_slice, items, offsets in self._some_words():
            np.add.at(
                bucket_sums, items, np.repeat(word_sums[word_slice], np.diff(offsets))
            )
        return bucket_sums

    def texts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct bucket indices and their relative frequencies."""
        ngram_counts = np.diff(self.word_offsets)
        for words, weights in zip(
            rows_of(self.words, self.text_offsets),
            rows_of(self.shares, self.text_offsets),
        ):
            items = self.items[
                expand_ranges(self.word_offsets[words], ngram_counts[words])
            ]
            unique_items, inverse = np.unique(items, return_inverse=True)
            yield unique_items, np.bincount(
                inverse, np.repeat(weights, ngram_counts[words])
            )

    def _some_words(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        for start in range(0, len(self.word_offsets), _WORDS_PER_BATCH):
            offsets = self.word_offsets[start : start + _WORDS_PER_BATCH + 1]
            yield slice(start, start + _WORDS_PER_BATCH), self.items[
                offsets[0] : offsets[-1]
            ], offsets - offsets[0]


class SubwordScorer(NamedTuple):
    """An inference model with the output layer folded into the embeddings, as both it and mean pooling are linear."""

    evidence: np.ndarray
    log_odds: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of class 1 for each text."""
        return _sigmoid(Subwords(texts).averages(self.evidence) + self.log_odds)


class SubwordModel(NamedTuple):
    """An embedding for each of the ``buckets`` seen in training, and a two-class softmax output layer."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def direction(self) -> np.ndarray:
        """The direction in embedding space that favours class 1. With two classes, only this component matters."""
        return self.weights[:, 1] - self.weights[:, 0]

    def scorer(self) -> SubwordScorer:
        """Build a fixed-size scorer that uses four bytes for each of the ``BUCKETS``."""
        bucket_logits = np.zeros(BUCKETS, np.float32)
        bucket_logits[self.buckets] = self.vectors @ self.direction
        return SubwordScorer(bucket_logits, self.bias[1] - self.bias[0])

    def gradients(
        self, bags: Bags, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the gradients of the class-balanced cross-entropy with respect to the embeddings, weights and bias.

        Each embedding's gradient is a multiple of ``direction``, so only the scalar factor is returned.
        """
        log_odds = (
            bags.averages(self.vectors @ self.direction) + self.bias[1] - self.bias[0]
        )
        errors = (_sigmoid(log_odds) - labels) / (2 * np.bincount(labels)[labels])
        factors = bags.spread(errors).astype(self.vectors.dtype)
        signs = np.array([-1, 1])
        return factors, np.outer(factors @ self.vectors, signs), errors.sum() * signs


def fit_model(bags: Bags, labels: np.ndarray, seed: int = 0) -> SubwordModel:
    """Jointly train an embedding for each observed bucket and the softmax layer, using full-batch Adam.

    The training procedure is the same for any number of examples. Both classes must be present.
    """
    weights = (
        np.random.default_rng(seed).normal(size=(EMBEDDING_DIM, 2)).astype(np.float32)
    )
    vectors = np.zeros((len(bags.buckets), EMBEDDING_DIM), np.float32, order="F")
    bias = np.zeros(2)
    model = SubwordModel(bags.buckets, vectors, weights, bias)
    optimizers = [
        _AdamOptimizer(VECTOR_RATE * _compute_learning_rate_scales(bags, labels)),
        _AdamOptimizer(LAYER_RATE),
        _AdamOptimizer(BIAS_RATE),
    ]
    for _ in range(TRAINING_STEPS):
        vectors_step, weights_step, bias_step = map(
            _AdamOptimizer.step, optimizers, model.gradients(bags, labels)
        )
        for column, coefficient in zip(
            vectors.T, model.direction / (model.direction @ model.direction)
        ):
            column -= vectors_step * coefficient
        weights -= weights_step
        bias -= bias_step
    return model


def _compute_learning_rate_scales(bags: Bags, labels: np.ndarray) -> np.ndarray:
    """Return per-bucket learning rate scales, up to 1, that grow with the strength and significance of class association.

    With a uniform learning rate, the many rare n-grams would overfit the few examples they occur in. A bucket's
    weight in a text is the square root of its relative frequency, which keeps very short texts from dominating.
    """
    class_sums = np.zeros((2, len(bags.buckets)), np.float32)
    sum_squares = np.zeros(len(bags.buckets), np.float32)
    class_counts = np.bincount(labels).astype(np.float32)
    for label, (items, frequencies) in zip(labels, bags.texts()):
        class_sums[label, items] += np.sqrt(frequencies)
        sum_squares[items] += frequencies
    total, n, (neg_mean, pos_mean) = (
        class_sums.sum(axis=0),
        len(labels),
        class_sums / class_counts[:, None],
    )
    chi_square = (pos_mean - neg_mean) ** 2 / (
        (sum_squares / n - (total / n) ** 2).clip(min=1e-18) * (1 / class_counts).sum()
    )
    smoothing = sum_squares / total / n
    squared_log_ratio = np.log((pos_mean + smoothing) / (neg_mean + smoothing)) ** 2
    scales = (
        squared_log_ratio * (chi_square / (chi_square + TRUST_SCALE)) ** TRUST_POWER
    )
    return (scales / scales.max(initial=1e-18)).clip(min=MIN_LEARNING_RATE_SCALE)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Return the two-class softmax probability of class 1, given its logit minus that of class 0."""
    return np.exp(-np.logaddexp(0, -log_odds))


class _AdamOptimizer:
    """Adam optimizer with a learning rate that decays linearly to zero over ``TRAINING_STEPS``."""

    def __init__(self, learning_rate: float | np.ndarray):
        self._rate = learning_rate
        self._steps = 0
        self._mean = 0.0
        self._square = 0.0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        scale = (
            (1 - self._steps / TRAINING_STEPS)
            * (1 - 0.99**self._steps) ** 0.5
            / (1 - 0.9**self._steps)
        )
        return scale * self._rate * self._mean / (np.sqrt(self._square) + 1e-14)
