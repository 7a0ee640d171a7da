"""A fastText-style text classifier over bags of subword embeddings, implemented in NumPy.

A word's vector is the sum of the embeddings of its character n-grams and of the word itself, so an
out-of-vocabulary spelling shares most of its vector with the standard one. A text's vector is the
average over its distinct words, and a linear softmax layer maps it to class probabilities
(Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa

from cashloom.llm.frames import CHUNK_BYTES
from cashloom.llm.ragged import (
    lengths_to_offsets,
    unpack_binary_array,
    chunk_slices,
    mix64,
    uint64_windows,
    parent_indices,
    spread,
    to_bytes_list,
)
from cashloom.llm.words import (
    NOT_ALPHANUMERIC,
    SPACE,
    split_words,
    build_translation_table,
)

_WORD_RULE = build_translation_table(NOT_ALPHANUMERIC, lower=True)
_NGRAM_SIZES = range(3, 7)
_BUCKET_BITS = 21
# Added to the word count when averaging, so a single unusual word cannot dominate a short text.
_SMOOTHING_WORDS = 50
# Pseudocount added to both classes to smooth each subword's log odds ratio.
_PRIOR_COUNT = 10
_MIN_RELATIVE_STEP = 1e-3
# The class prior assumes label 1 is rare.
_PRIOR_CLASS_COUNTS = (9, 1)


@dataclass(frozen=True)
class SubwordClassifier:
    """Binary classifier with one embedding per entry in ``buckets``; other subwords map to zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        embedding_dim: int = 8,
        epochs: int = 80,
        learning_rate: float = 1.5,
    ) -> SubwordClassifier:
        """Jointly train the embeddings and softmax with Adam on the cross-entropy of 0/1 labels.

        Only a few of a text's hundreds of words are informative. A uniform learning rate would
        overfit the rest, so each subword's rate is scaled by its association with label 1. If
        either class has no examples, nothing is learned and the model predicts a probability of
        0.1 for every text.
        """
        if len(set(labels)) < 2:
            texts, labels = texts[:0], labels[:0]
        lr_scales = _learning_rate_scales(texts, labels)
        buckets = np.flatnonzero(lr_scales >= _MIN_RELATIVE_STEP)
        text_indices, feature_ids, values = _build_design_matrix(texts, buckets)
        targets = np.eye(2)[labels]
        model = cls(
            buckets,
            np.zeros((len(buckets), embedding_dim)),
            np.random.default_rng(0).normal(0, 0.7, (embedding_dim, 2)),
            np.log(targets.sum(axis=0) + _PRIOR_CLASS_COUNTS),
        )
        optimizers = [
            _Adam(model.embeddings, learning_rate * lr_scales[buckets, None]),
            _Adam(model.weights, learning_rate / 50),
            _Adam(model.bias, learning_rate / 30),
        ]
        for _ in range(epochs):
            # Both layers are linear, so the softmax weights can be applied before averaging.
            logits = _sparse_dense_matmul(
                text_indices,
                feature_ids,
                values,
                model.embeddings @ model.weights,
                len(texts),
            )
            logit_grads = (_softmax(logits + model.bias) - targets) / max(len(texts), 1)
            subword_grads = _sparse_dense_matmul(
                feature_ids, text_indices, values, logit_grads, len(buckets)
            )
            gradients = (
                subword_grads @ model.weights.T,
                model.embeddings.T @ subword_grads,
                logit_grads.sum(0),
            )
            for optimizer, gradient in zip(optimizers, gradients):
                optimizer.descend(gradient)
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text in a binary array."""
        text_indices, feature_ids, values = _build_design_matrix(texts, self.buckets)
        text_vectors = _sparse_dense_matmul(
            text_indices, feature_ids, values, self.embeddings, len(texts)
        )
        return _softmax(text_vectors @ self.weights + self.bias)[:, 1]


class _SubwordBags:
    """Sparse mappings from texts to distinct words, and from words to subword hash buckets."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, _WORD_RULE)
        word_ids, vocabulary = words.numbered()
        pairs, _ = np.unique(
            parent_indices(words.bounds) << 32 | word_ids, return_counts=True
        )
        self.texts = pairs >> 32
        self.words = pairs & 0xFFFFFFFF
        self.vocabulary_size = len(vocabulary)

        # Leading and trailing spaces act as word boundary markers.
        vocab_bytes, offsets = unpack_binary_array(vocabulary)
        windows = uint64_windows(np.insert(vocab_bytes, 0, SPACE))
        vocab_ids = np.arange(len(vocabulary))
        parent_word_ids = [vocab_ids]
        ngrams = [~np.fromiter(map(crc32, to_bytes_list(vocabulary)), np.uint64)]
        for size in _NGRAM_SIZES:
            counts = np.maximum(np.diff(offsets) + 2 - size, 0)
            parent_word_ids.append(np.repeat(vocab_ids, counts))
            ngrams.append(
                windows[spread(offsets[:-1], counts)] & np.uint64(256**size - 1)
            )
        self.hosts = np.concatenate(parent_word_ids)
        self.buckets = (
            mix64(np.concatenate(ngrams)) >> np.uint64(64 - _BUCKET_BITS)
        ).view(np.int64)


class _Adam:
    """Adam optimizer that updates ``params`` in place."""

    def __init__(self, params: np.ndarray, learning_rate: float | np.ndarray):
        self._values, self._step = params, learning_rate
        self._mean = self._square = self._count = 0

    def descend(self, gradient: np.ndarray) -> None:
        self._count += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        scale = np.sqrt(self._square / (1 - 0.99**self._count)) + 1e-12
        self._values -= self._step * self._mean / (1 - 0.9**self._count) / scale


def _iter_subword_bags(texts: pa.Array) -> Iterator[tuple[slice, _SubwordBags]]:
    return (
        (chunk, _SubwordBags(texts[chunk]))
        for chunk in chunk_slices(texts, CHUNK_BYTES)
    )


def _learning_rate_scales(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return the fourth power of each bucket's positive label-1 log odds ratio, scaled to 0-1."""
    counts = np.zeros((2, 1 << _BUCKET_BITS))
    for chunk, bags in _iter_subword_bags(texts):
        for label, class_counts in enumerate(counts):
            doc_freqs = np.bincount(
                bags.words, labels[chunk][bags.texts] == label, bags.vocabulary_size
            )
            np.add.at(class_counts, bags.buckets, doc_freqs[bags.hosts])
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(1 << _BUCKET_BITS)
    counts *= totals.sum() / totals
    counts += _PRIOR_COUNT
    log_odds = np.maximum(np.log(counts[1] / counts[0]), 0)
    return (log_odds / (log_odds.max() or 1)) ** 4


def _build_design_matrix(texts: pa.Array, buckets: np.ndarray) -> list[np.ndarray]:
    """Build the embedding-averaging matrix in COO format: text index, ``buckets`` index, value."""
    bucket_to_feature = np.full(1 << _BUCKET_BITS, -1, np.int32)
    bucket_to_feature[buckets] = np.arange(len(buckets))
    entries = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for chunk, bags in _iter_subword_bags(texts):
        feature_ids = bucket_to_feature[bags.buckets]
        pairs = np.sort(
            bags.hosts[feature_ids >= 0] << 32 | feature_ids[feature_ids >= 0]
        )
        features_per_word = np.bincount(pairs >> 32, minlength=bags.vocabulary_size)
        counts = features_per_word[bags.words]
        feature_ids = (
            pairs[spread(lengths_to_offsets(features_per_word)[bags.words], counts)]
            & 0xFFFFFFFF
        )
        coords, frequencies = np.unique(
            np.repeat(bags.texts, counts) << 32 | feature_ids, return_counts=True
        )
        values = frequencies / (
            np.bincount(bags.texts)[coords >> 32] + _SMOOTHING_WORDS
        )
        entries.append(((coords >> 32) + chunk.start, coords & 0xFFFFFFFF, values))
    return [np.concatenate(column) for column in zip(*entries)]


def _sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse COO matrix with ``num_rows`` rows by a dense matrix."""
    return np.column_stack(
        [np.bincount(rows, values * vector[columns], num_rows) for vector in dense.T]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
