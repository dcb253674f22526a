"""Compression-based toxicity classification using two zstandard dictionaries.

One dictionary is trained on toxic text and one on benign text. Each window of a document is compressed with
both, and the bytes saved by the toxic dictionary are compared with a series of thresholds whose weights are
calibrated on out-of-fold texts.

Toxic text is mostly benign language with a few insults, and zstandard's built-in trainer selects frequent content,
which is the same for both classes. Instead, the toxic dictionary is built from words that distinguish toxic text,
and the benign (`ordinary`) dictionary from substrings of benign words that could cause false positives.
"""

from collections import defaultdict
from string import punctuation, whitespace
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from dialscope.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    slice_bounds,
)
from dialscope.llm.corpus import sanitize_text
from dialscope.llm.labelled import SampleLimits, sample_labelled_texts, sigmoid
from dialscope.llm.shingles import half_keys, build_shingle_sets
from dialscope.llm.words import split_words

WINDOW_BYTES = 48
SAVINGS_THRESHOLDS = (2, 3, 4, 5, 6, 8)

_MIN_MATCH = 5
_STEM_BYTES = range(_MIN_MATCH, 17)
_MIN_LIFT = 8
_MIN_SURPRISE = 10
_MAX_STEMS = 8192
_CALIBRATION_FOLDS = 4

# zstandard stores a window raw unless compression shrinks it. This suffix always compresses, exposing small savings.
_DICTIONARY_SUFFIX = b" " + b"\0" * 48

_GAP = b"\1"

_SEPARATORS = (punctuation + whitespace).encode()
_SEPARATOR_TO_SPACE = np.frombuffer(
    bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)), np.uint8
)


class CompressionDictionaries(NamedTuple):
    """The raw contents of the toxic and benign dictionaries."""

    toxic: bytes
    ordinary: bytes


class ToxicityModel(NamedTuple):
    """Compression dictionaries and calibrated `weights` for the features from `extract_compression_features`."""

    dictionaries: CompressionDictionaries
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            (extract_compression_features(texts, self.dictionaries) * self.weights).sum(
                axis=1
            )
        )


def _wrap_values(prefix: bytes, values: pa.Array, suffix: bytes) -> pa.Array:
    binary = pa.large_binary()
    return pc.binary_join_element_wise(
        pa.scalar(prefix, binary), pa.scalar(suffix, binary), values.cast(binary)
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, prepend a space and replace separators with spaces. Return the bytes and text offsets."""
    data, bounds = flatten_bytes(_wrap_values(b" ", pc.utf8_lower(texts), b""))
    return _SEPARATOR_TO_SPACE[data], bounds


def _compressed_sizes(windows: list[bytes], dict_content: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_MIN_MATCH,
        window_log=20,
        hash_log=16,
        chain_log=16,
        search_log=5,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content.rjust(2**12, _GAP), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def compute_compression_savings(
    texts: pa.Array, dictionaries: CompressionDictionaries
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes saved per window by the toxic dictionary over the benign one, and each window's text index."""
    data, bounds = _normalize_texts(texts)
    window_counts = -(-np.diff(bounds) // WINDOW_BYTES)
    text_ids = np.repeat(np.arange(len(texts)), window_counts)
    starts = (
        bounds[text_ids]
        + (np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids))
        * WINDOW_BYTES
    )
    spaces = np.flatnonzero(data == ord(" "))
    last_space = spaces[np.searchsorted(spaces, starts, side="right") - 1]
    starts = np.where(starts - last_space < WINDOW_BYTES, last_space, starts)
    windows = _wrap_values(
        b"", unflatten_bytes(data, np.append(starts, len(data))), _DICTIONARY_SUFFIX
    ).to_numpy(zero_copy_only=False)
    return (
        _compressed_sizes(windows, dictionaries.ordinary)
        - _compressed_sizes(windows, dictionaries.toxic),
        text_ids,
    )


def extract_compression_features(
    texts: pa.Array, dictionaries: CompressionDictionaries
) -> np.ndarray:
    """Build per-text features from an intercept, length, and the count and fraction of windows meeting each threshold."""
    savings, text_ids = compute_compression_savings(texts, dictionaries)
    window_counts = np.bincount(text_ids, minlength=len(texts))
    hit_counts = np.array(
        [
            np.bincount(text_ids[savings >= threshold], minlength=len(texts))
            for threshold in SAVINGS_THRESHOLDS
        ]
    )
    return np.column_stack(
        [
            np.ones(len(texts)),
            np.log(window_counts),
            *np.log1p(hit_counts),
            *np.sqrt(hit_counts / window_counts),
        ]
    )


def _document_frequencies(
    texts: pa.Array, groups: np.ndarray, n_groups: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words, padded with spaces, and their document frequencies in each group."""
    tables = []
    group_cols = [f"group_{group}" for group in range(n_groups)]
    for start, end in slice_bounds(texts):
        words = split_words(
            unflatten_bytes(*_normalize_texts(texts[start:end])).cast(pa.large_string())
        )
        vocab_size = len(words.vocabulary)
        text_ids, codes = np.divmod(
            np.unique_counts(words.owners * vocab_size + words.codes).values, vocab_size
        )
        counts = np.bincount(
            groups[start + text_ids] * vocab_size + codes,
            minlength=n_groups * vocab_size,
        ).astype(np.int32)
        columns = [
            pa.array(words.vocabulary, pa.string()),
            *counts.reshape(n_groups, vocab_size),
        ]
        tables.append(pa.table(columns, ["word", *group_cols]))
    totals = (
        pa.concat_tables(tables)
        .group_by("word", use_threads=False)
        .aggregate([(name, "sum") for name in group_cols])
    )
    return _wrap_values(b" ", totals["word"].combine_chunks(), b" "), np.array(
        totals.drop_columns("word").columns
    )


def _meets_min_lift(
    toxic_counts: np.ndarray, benign_counts: np.ndarray, toxic_prior: float
) -> np.ndarray:
    return toxic_counts / toxic_prior >= _MIN_LIFT * benign_counts / (1 - toxic_prior)


def _find_toxic_stems(
    words: pa.Array,
    benign_counts: np.ndarray,
    toxic_counts: np.ndarray,
    toxic_prior: float,
) -> list[bytes]:
    """Find words and prefixes significantly overrepresented in toxic text, by descending log-likelihood ratio."""
    llr_by_stem = {}
    for length in _STEM_BYTES:
        prefixes = pc.binary_slice(words, 0, length).dictionary_encode()
        n_toxic, n_benign = (
            np.bincount(prefixes.indices.to_numpy(), counts) + 1e-9
            for counts in (toxic_counts, benign_counts)
        )
        llr = n_toxic * np.log(
            n_toxic / (n_toxic + n_benign) / toxic_prior
        ) + n_benign * np.log(n_benign / (n_toxic + n_benign) / (1 - toxic_prior))
        is_significant = _meets_min_lift(n_toxic, n_benign, toxic_prior) & (
            llr >= _MIN_SURPRISE
        )
        llr_by_stem.update(
            zip(
                prefixes.dictionary.filter(is_significant).to_pylist(),
                llr[is_significant],
            )
        )
    return sorted(llr_by_stem, key=lambda stem: (-llr_by_stem[stem], stem))[:_MAX_STEMS]


def _substrings(stem: bytes) -> set[bytes]:
    return {
        stem[start:end]
        for end in range(len(stem) + 1)
        for start in range(end - _MIN_MATCH + 1)
    }


def _find_benign_substrings(
    stems: list[bytes],
    words: pa.Array,
    benign_counts: np.ndarray,
    toxic_counts: np.ndarray,
    toxic_prior: float,
) -> list[bytes]:
    """Find substrings of toxic stems that also occur in benign words and fall below the minimum lift."""
    automaton = ahocorasick.Automaton()
    match_offsets = defaultdict(list)
    for substring in set().union(*map(_substrings, stems)):
        automaton.add_word(substring.decode("latin-1"), substring)
    automaton.make_automaton()
    data, bounds = flatten_bytes(words)
    for offset, substring in (
        automaton.iter(data.tobytes().decode("latin-1")) if stems else ()
    ):
        match_offsets[substring].append(offset)
    word_ids = {
        substring: np.searchsorted(bounds, offsets, side="right") - 1
        for substring, offsets in match_offsets.items()
    }
    return [
        substring
        for substring, ids in word_ids.items()
        if not _meets_min_lift(
            toxic_counts[ids].sum(), benign_counts[ids].sum(), toxic_prior
        )
    ]


def _build_dictionary_content(entries: list[bytes]) -> bytes:
    """Join entries into raw dictionary content, dropping any that are substrings of a longer entry."""
    proper_substrings = set().union(
        *(_substrings(entry) - {entry} for entry in entries)
    )
    return _GAP.join([*sorted(set(entries) - proper_substrings), _GAP * 8])


def _build_dictionaries(
    words: pa.Array, benign_counts: np.ndarray, toxic_counts: np.ndarray
) -> CompressionDictionaries:
    toxic_prior = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + benign_counts.sum() + 2
    )
    stems = _find_toxic_stems(words, benign_counts, toxic_counts, toxic_prior)
    return CompressionDictionaries(
        _build_dictionary_content(stems),
        _build_dictionary_content(
            _find_benign_substrings(
                stems, words, benign_counts, toxic_counts, toxic_prior
            )
        ),
    )


def _near_dedup_mask(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Flag texts with no earlier near-duplicate in their class. Duplicates would make rare words look significant."""
    keys = np.concatenate(
        [
            half_keys(build_shingle_sets(texts[start:end], 5), 16, 3)
            for start, end in slice_bounds(texts)
        ]
    )
    _, first_indices, inverse = np.unique(
        (keys + labels[:, None]).ravel(), return_index=True, return_inverse=True
    )
    return (first_indices[inverse].reshape(keys.shape) // keys.shape[1]).min(
        axis=1
    ) == np.arange(len(keys))


def _calibrate(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.05
) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + l2_penalty * weights
        )
    return weights


def fit_dictionaries(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Train the dictionaries on all deduplicated texts and calibrate the weights on out-of-fold features."""
    if not len(texts):
        return ToxicityModel(
            CompressionDictionaries(b"", b""), np.zeros(2 + 2 * len(SAVINGS_THRESHOLDS))
        )
    keep_mask = _near_dedup_mask(texts, labels)
    texts = texts.filter(keep_mask)
    labels = labels[keep_mask]
    folds = np.argsort(np.argsort(labels, kind="stable")) % _CALIBRATION_FOLDS
    words, counts = _document_frequencies(
        texts, folds * 2 + labels, _CALIBRATION_FOLDS * 2
    )
    counts = counts.reshape(_CALIBRATION_FOLDS, 2, -1)
    features = []
    for fold in range(_CALIBRATION_FOLDS):
        held_out, dictionaries = texts.filter(folds == fold), _build_dictionaries(
            words, *(counts.sum(axis=0) - counts[fold])
        )
        features += [
            extract_compression_features(held_out[start:end], dictionaries)
            for start, end in slice_bounds(held_out)
        ]
    weights = _calibrate(
        np.concatenate(features), labels[np.argsort(folds, kind="stable")]
    )
    return ToxicityModel(_build_dictionaries(words, *counts.sum(axis=0)), weights)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit a model to `labels.toxic` on a sample capped by `limits`. With no labels, every score is 0.5."""
    return fit_dictionaries(*sample_labelled_texts(docs, labels, "toxic", limits))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and full-text `score`. Null or empty text counts as one window with zero savings."""
    return map_texts(
        docs.select("doc_id", sanitize_text()),
        lambda texts: [model.scores(texts)],
        "score double",
    )
