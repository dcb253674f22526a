"""BPE tokenization of whole texts that encodes each distinct word only once."""

import json
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from dialscope.llm.batches import unflatten_bytes, flatten_bytes
from dialscope.llm.words import CachedWordEncoder

ID_TYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in vocabulary files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# There is always a token boundary between a letter and one of these bytes.
_WORD_ENDS = b" \n.,"
_LONGEST_PLAIN_WORD = 256


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether the tokenizer only splits on `_SPLIT_PATTERN` and merges bytes in token id order."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (pre_tokenizer.get("type"), model.get("type", "BPE")) != (
        "ByteLevel",
        "BPE",
    ) or config["normalizer"]:
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(prev_id < next_id for prev_id, next_id in pairwise(merge_ids))
        and not any(
            token["rstrip"] or set(token["content"].encode()) & set(_WORD_ENDS)
            for token in added_tokens
        )
        and all("<" in token["content"] for token in added_tokens)
    )


def _merge_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    codepoint_to_byte = dict(enumerate(unprintable, 256))
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Find guaranteed token boundaries: whitespace after a visible character, or a period or comma after a letter."""
    positions = np.flatnonzero(np.isin(data[2:], list(_WORD_ENDS), kind="sort")) + 2
    prev_byte = data[positions - 1]
    prev_lower = data[positions - 1] | 0x20
    is_accented = (data[positions - 2] == 0xC3) & (prev_lower != "÷".encode()[1])
    after_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z")) | is_accented
    return positions[
        after_letter
        | (data[positions] <= ord(" ")) & (prev_byte > ord(" ")) & (prev_byte < 0x80)
    ]


class Encoder:
    """Produces the same token ids as the `tokenizers` library for each whole text, without adding special tokens.

    With a plain byte-level vocabulary, texts are split into words. Short words of one- and two-byte UTF-8 characters,
    on which both libraries agree, are encoded by `tiktoken` with the same ranks, which is four times as fast per word.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ranked = None
        self._words = CachedWordEncoder(self._encode_text, ID_TYPE, remembered=0)
        if _is_plain_byte_level(config := json.loads(tokenizer_json)):
            ranks = _merge_ranks(config["model"]["vocab"])
            self._ranked = tiktoken.Encoding(
                "ranks",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._words = CachedWordEncoder(self._encode_word, ID_TYPE)

    def _encode_text(self, text: bytes) -> bytes:
        return array(
            "I", self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        ).tobytes()

    def _encode_word(self, word: bytes) -> bytes:
        if (
            len(word) > _LONGEST_PLAIN_WORD
            or ord("<") in word
            or not (word.isascii() or max(word) < 0xE0)
        ):
            return self._encode_text(word)
        return array("I", self._ranked.encode_ordinary(word.decode())).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_bounds = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = True
        if self._ranked:
            is_boundary[_word_ends(data)] = True
        split_offsets = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, split_offsets).dictionary_encode()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, word_bounds = self._words.expand(vocabulary, words.indices.to_numpy())
        return ids, word_bounds[np.searchsorted(split_offsets, text_bounds)]
