"""Word shingle sets, their MinHash half-keys, and exact pairwise comparison for a bounded number of sets."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dialscope.llm.words import combine_hashes, split_words, hash_windows

_COLUMN_BATCH_SIZE = 1024


class ShingleSets(NamedTuple):
    """Flattened shingle sets. Set `i` is the sorted 64-bit shingle hashes `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of distinct shingles in each text."""
        return np.diff(self.bounds)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each set. Equal sets have the same hash."""
        return [
            xxhash.xxh3_128_digest(self.values[start:end])
            for start, end in pairwise(self.bounds.tolist())
        ]


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's distinct `width`-word shingles after ASCII lowercasing. Shorter texts are padded to one shingle."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(words.owners, minlength=len(texts))
    pad_text_ids = np.repeat(
        np.arange(len(texts)),
        np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0),
    )
    pad_positions = np.cumsum(word_counts)[pad_text_ids]
    text_ids = np.insert(words.owners, pad_positions, pad_text_ids)
    hashes, starts = hash_windows(
        np.insert(words.hashes(), pad_positions, 0), text_ids, width
    )
    text_ids = text_ids[starts]
    text_id_range = np.arange(len(texts) + 1)
    for start, end in pairwise(np.searchsorted(text_ids, text_id_range).tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
    return ShingleSets(
        hashes[is_first], np.searchsorted(text_ids[is_first], text_id_range)
    )


def half_keys(sets: ShingleSets, n_keys: int, minhashes_per_key: int) -> np.ndarray:
    """Compute `n_keys` keys per set, each from `minhashes_per_key` independent minhashes. Empty sets get zeros."""
    multipliers = np.random.RandomState(0).randint(
        0, 2**32, (n_keys, minhashes_per_key), np.uint32
    ) | np.uint32(1)
    hashes = sets.values.astype(np.uint32) | np.uint32(1)
    non_empty = sets.sizes() > 0
    starts = sets.bounds[:-1][non_empty]
    permuted = np.empty_like(hashes)
    keys = np.zeros((len(non_empty), n_keys), np.uint64)
    for key_index, key_multipliers in enumerate(multipliers):
        minhashes = [
            np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), starts)
            for factor in key_multipliers
        ]
        keys[non_empty, key_index] = combine_hashes(minhashes, seed=key_index << 32)
    return keys.view(np.int64)


def intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Compute the intersection size of each pair of different sets, as the Gram matrix of set-shingle incidence.

    Shingles found in only one set are skipped, and those found in exactly the same sets share one weighted column.
    """
    n_sets = len(sets.bounds) - 1
    order = np.argsort(sets.values)
    set_ids = np.repeat(np.arange(n_sets), sets.sizes())[order]
    _, starts, doc_freqs = np.unique(
        sets.values[order], return_index=True, return_counts=True
    )
    membership_hashes = np.add.reduceat(
        combine_hashes([set_ids.astype(np.uint64)] * 2, seed=1), starts
    )[doc_freqs > 1]
    _, first_indices, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )
    starts = starts[doc_freqs > 1][first_indices]
    doc_freqs = doc_freqs[doc_freqs > 1][first_indices]

    intersections = np.zeros((n_sets, n_sets))
    for batch_start in range(0, len(starts), _COLUMN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros((len(starts[batch]), n_sets))
        for column, start, length in zip(
            incidence, starts[batch].tolist(), doc_freqs[batch].tolist()
        ):
            column[set_ids[start : start + length]] = 1
        intersections += (incidence.T * weights[batch]) @ incidence
    return intersections


def find_similar_groups(sets: ShingleSets, threshold_pct: int) -> np.ndarray:
    """Label each non-empty set with the lowest index in its connected component at Jaccard >= `threshold_pct` percent."""
    sizes = sets.sizes()
    adjacency = intersection_sizes(sets) * (100 + threshold_pct) >= np.add.outer(
        sizes * threshold_pct, sizes * threshold_pct
    )
    roots = np.full(len(sizes), -1)
    for root in range(len(sizes)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
