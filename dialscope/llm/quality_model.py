"""A quality classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches", 2013. L1 regularization
keeps most weights at exactly zero, so the model is compact and scoring is a sparse dot product.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dialscope.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    slice_bounds,
)
from dialscope.llm.corpus import sanitize_text
from dialscope.llm.labelled import SampleLimits, sample_labelled_texts, sigmoid
from dialscope.llm.words import hash_strings, split_words, hash_windows

FEATURE_BITS = 20

# Two extra features follow the hashed ones: the bias term and the fraction of word trigrams that are duplicates.
_BIAS = 2**FEATURE_BITS
_REPETITION = 2**FEATURE_BITS + 1
_NUM_FEATURES = 2**FEATURE_BITS + 2

# Maps each byte to its word shape class: uppercase, lowercase or digit. Other ASCII characters map to themselves.
_SHAPE_BY_BYTE = np.frombuffer(
    bytes.maketrans(
        bytes(
            [
                *range(0x41, 0x5B),
                *range(0x61, 0x7B),
                *range(0x80, 0x100),
                *range(0x30, 0x3A),
            ]
        ),
        b"A" * 26 + b"a" * (26 + 128) + b"0" * 10,
    ),
    np.uint8,
)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The learning rate is `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 2.0
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 4


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: `values[i]` is the entry at (`rows[i]`, `columns[i]`)."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class QualityModel(NamedTuple):
    """A sparse linear model, stored as non-zero `weights` and their feature indices (`columns`)."""

    columns: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability that each text is high quality."""
        weights = np.zeros(_NUM_FEATURES, np.float32)
        weights[self.columns] = self.weights
        rows, columns, values = extract_ngram_features(texts)
        return sigmoid(np.bincount(rows, weights[columns] * values, len(texts)))


def _hash_word_shapes(vocabulary: list[str]) -> np.ndarray:
    """Hash each word's shape, such as `Aa,` or `A!!`."""
    data, offsets = flatten_bytes(pa.array(vocabulary, pa.large_string()))
    char_classes = _SHAPE_BY_BYTE[data]
    keep_mask = ~np.isin(char_classes, list(b"Aa0"), kind="sort") | (
        char_classes != np.roll(char_classes, 1)
    )
    keep_mask[offsets[:-1][np.diff(offsets) > 0]] = True
    shapes = unflatten_bytes(
        char_classes[keep_mask], np.append(0, keep_mask.cumsum())[offsets]
    ).dictionary_encode()
    return hash_strings(shapes.dictionary.cast(pa.large_string()).to_pylist())[
        shapes.indices.to_numpy()
    ]


def _sqrt_term_frequencies(hashes: np.ndarray, doc_indices: np.ndarray) -> SparseRows:
    """Return the square root of each hash bucket's relative frequency, giving each text a vector of unit L2 norm."""
    keys, counts = np.unique(
        doc_indices << FEATURE_BITS | (hashes >> 64 - FEATURE_BITS).view(np.int64),
        return_counts=True,
    )
    rows = keys >> FEATURE_BITS
    return SparseRows(
        rows,
        keys & 2**FEATURE_BITS - 1,
        np.sqrt(counts / np.bincount(doc_indices)[rows]),
    )


def _repetition_ratio(
    hashes: np.ndarray, doc_indices: np.ndarray, num_docs: int
) -> np.ndarray:
    keys = np.sort(doc_indices << 36 | (hashes >> 28).view(np.int64))
    duplicate_counts = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 36, minlength=num_docs
    )
    return duplicate_counts / np.maximum(
        np.bincount(doc_indices, minlength=num_docs), 1
    )


def extract_ngram_features(texts: pa.Array) -> SparseRows:
    """Return one feature row per text: word and word shape unigrams and bigrams, repetition ratio and bias."""
    words = split_words(texts)
    lowercase_vocab = pc.utf8_lower(
        pa.array(words.vocabulary, pa.large_string())
    ).to_numpy(zero_copy_only=False)
    word_hashes = hash_strings(lowercase_vocab)[words.codes]
    shape_hashes = _hash_word_shapes(words.vocabulary)[words.codes]
    features = []
    for feature_group, (hashes, ngram_size) in enumerate(
        [(word_hashes, 1), (word_hashes, 2), (shape_hashes, 1), (shape_hashes, 2)]
    ):
        ngrams, starts = hash_windows(
            hashes, words.owners, ngram_size, seed=feature_group
        )
        features.append(_sqrt_term_frequencies(ngrams, words.owners[starts]))
    trigrams, starts = hash_windows(word_hashes, words.owners, 3)
    rows = np.arange(len(texts))
    repetition = _repetition_ratio(trigrams, words.owners[starts], len(texts))
    features.append(SparseRows(rows, np.full(len(texts), _REPETITION), repetition))
    features.append(SparseRows(rows, np.full(len(texts), _BIAS), np.ones(len(texts))))
    return SparseRows(*map(np.concatenate, zip(*features)))


def _build_examples(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature indices and their values, summing values on hash collisions."""
    examples = []
    for start, end in slice_bounds(texts):
        rows, columns, values = extract_ngram_features(texts[start:end])
        keys, inverse = np.unique(rows * _NUM_FEATURES + columns, return_inverse=True)
        columns, values = (keys % _NUM_FEATURES).astype(np.int32), np.bincount(
            inverse, values
        ).astype(np.float32)
        offsets = np.searchsorted(keys, np.arange(end - start + 1) * _NUM_FEATURES)
        examples += [
            (columns[row_start:row_end], values[row_start:row_end])
            for row_start, row_end in pairwise(offsets)
        ]
    return examples


def fit_ftrl(
    texts: pa.Array, labels: np.ndarray, config: FtrlConfig = FtrlConfig()
) -> QualityModel:
    """Fit a model with online FTRL-Proximal updates, shuffling the examples with a fixed seed."""
    z = np.zeros(_NUM_FEATURES)
    squared_grad_sums = np.zeros(_NUM_FEATURES)

    def compute_weights(columns: np.ndarray) -> np.ndarray:
        z_values = z[columns]
        return (z_values.clip(-config.l1, config.l1) - z_values) / (
            (config.beta + np.sqrt(squared_grad_sums[columns])) / config.alpha
            + config.l2
        )

    examples = _build_examples(texts)
    rng = np.random.RandomState(0)
    for _ in range(config.epochs):
        for idx in rng.permutation(len(examples)):
            columns, values = examples[idx]
            weights = compute_weights(columns)
            old_sums = squared_grad_sums[columns]
            gradient = (sigmoid((weights * values).sum()) - labels[idx]) * values
            squared_grad_sums[columns] = new_sums = old_sums + gradient**2
            z[columns] += (
                gradient
                - (np.sqrt(new_sums) - np.sqrt(old_sums)) / config.alpha * weights
            )
    active_columns = np.flatnonzero(abs(z) > config.l1)
    return QualityModel(active_columns, compute_weights(active_columns))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    config: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Fit a model to `labels.quality` on a sample capped by `limits`. With no labels, every score is 0.5."""
    return fit_ftrl(*sample_labelled_texts(docs, labels, "quality", limits), config)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and the `score` of its full text. Null or empty text uses only the bias term."""
    return map_texts(
        docs.select("doc_id", sanitize_text()),
        lambda texts: [model.scores(texts)],
        "score double",
    )
