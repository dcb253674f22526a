"""Vectorised word encoding and n-gram hashing. Python code runs once per distinct word in a batch, not per occurrence."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dialscope.llm.batches import flatten_bytes

# 2**64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Memory overhead per cache entry: two small Python objects and their dict slot.
_ENTRY_BYTES = 130


class Words(NamedTuple):
    """Flattened, dictionary-encoded words. Word `i` is `vocabulary[codes[i]]` and belongs to text `owners[i]`."""

    vocabulary: list[str]
    codes: np.ndarray
    owners: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_ids = pc.list_parent_indices(word_lists).to_numpy()
    non_empty = codes != pc.index(encoded.dictionary, "").as_py()
    return Words(
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        codes[non_empty],
        text_ids[non_empty],
    )


def hash_strings(strings: Iterable[str]) -> np.ndarray:
    """Return 64-bit hashes that are deterministic across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, strings)), np.uint64
    )


def combine_hashes(parts: Sequence[np.ndarray], seed: int = 0) -> np.ndarray:
    """Combine equal-length arrays element-wise into one hash per position. The result depends on the array order."""
    combined = np.full(len(parts[0]), seed, np.uint64)
    for part in parts:
        combined += part
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


def hash_windows(
    hashes: np.ndarray, text_ids: np.ndarray, width: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every `width`-word sliding window that does not cross a text boundary."""
    n_windows = max(len(hashes) - width + 1, 0)
    starts = np.flatnonzero(text_ids[:n_windows] == text_ids[width - 1 :])
    return (
        combine_hashes(
            [hashes[offset : offset + n_windows] for offset in range(width)], seed
        )[starts],
        starts,
    )


class CachedWordEncoder(dict):
    """Encodes words as packed binary records using `convert`, caching up to about `remembered` bytes."""

    def __init__(
        self,
        convert: Callable[[str | bytes], bytes],
        record_dtype: np.dtype,
        remembered: int = 96 * 2**20,
    ):
        self.convert = convert
        self.record = record_dtype
        self.remembered = remembered
        self.held = 0

    def __missing__(self, word: str | bytes) -> bytes:
        packed = self[word] = self.convert(word)
        self.held += len(word) + len(packed) + _ENTRY_BYTES
        return packed

    def expand(
        self, vocabulary: list, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated records for the words in `codes` and the offsets that delimit each word."""
        if self.held > self.remembered:
            self.clear()
            self.held = 0
        packed = pa.array(list(map(self.__getitem__, vocabulary)), pa.large_binary())
        data, bounds = flatten_bytes(packed.take(codes))
        return data.view(self.record), bounds // self.record.itemsize
