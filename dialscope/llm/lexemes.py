"""Vectorised tokenisation and hashing. Python code runs once per distinct character, never per word.

A token is a number with its currency or percent sign, a single character of a script written without spaces, or a
run of letters. Token hashes are case-insensitive.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from dialscope.llm.words import combine_hashes, hash_strings

# Character classes. The two lowest bits encode the token type, if any, that a character has without context.
_GAP, _LETTER, _ALONE, _DIGIT = range(4)
_ROLE_BITS = 3
_CURRENCY, _JOINER, _PERCENT, _LIGATURE, _UNSEEN = (
    _GAP + 4 * step for step in range(1, 6)
)
_CAPITAL = _LETTER + 4
_SMALL = _LETTER + 8
_TEXT_END = _ALONE + 4

# Delimiter between texts. It is a lone surrogate, so it cannot occur in valid input.
_SEPARATOR = "\ud800"

_SIGNS = {
    **dict.fromkeys("$€£¥", _CURRENCY),
    **dict.fromkeys(".,:/", _JOINER),
    "%": _PERCENT,
    _SEPARATOR: _TEXT_END,
}

# Approximate chunk length, chosen so that the per-character arrays fit in the CPU cache.
_STRETCH_CHARS = 2**15
_SAFE_TOKEN_BOUNDARY = re.compile(rf"[\s\u3040-\u9fff{_SEPARATOR}]|\Z")

# Base of the polynomial token hash. Any large odd number works.
_HASH_BASE = 0xD1342543DE82EF95


class Lexemes(NamedTuple):
    """Per-token arrays for a batch of texts: hash, numeric flag, title-case flag, and index of the source text."""

    values: np.ndarray
    numeric: np.ndarray
    capitalised: np.ndarray
    owners: np.ndarray


def _classify_char(char: str) -> int:
    if char.isdecimal():
        return _DIGIT
    if "\u3040" <= char <= "\u9fff":
        return _ALONE
    if not char.isalnum():
        return _SIGNS.get(char, _GAP)
    if len(char.casefold()) > 1 and char.casefold().isalpha():
        return _LIGATURE
    return _CAPITAL if char.istitle() else _SMALL if char.islower() else _LETTER


def _iter_chunks(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        end = _SAFE_TOKEN_BOUNDARY.search(text, start + _STRETCH_CHARS).end()
        yield text[start:end]
        start = end


def _token_bounds(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return token start and end offsets. `classes` must be padded with one leading and two trailing gaps."""
    roles = classes & _ROLE_BITS
    digits = np.flatnonzero(classes == _DIGIT)
    currencies = digits[classes[digits - 1] == _CURRENCY] - 1
    joiners = (
        digits[(classes[digits + 1] == _JOINER) & (classes[digits + 2] == _DIGIT)] + 1
    )
    percents = digits[classes[digits + 1] == _PERCENT] + 1
    roles[np.concatenate([currencies, joiners, percents])] = _DIGIT

    is_boundary = roles == _ALONE
    is_boundary[1:] |= roles[1:] != roles[:-1]
    is_boundary[currencies] = is_boundary[percents + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    tokens = np.flatnonzero(roles[boundaries] != _GAP)
    return boundaries[tokens], boundaries[tokens + 1]


def _is_title_case(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute `str.istitle` per token: it has cased letters, and each run is one uppercase letter, then lowercase."""
    capitals = np.flatnonzero(classes == _CAPITAL)
    uncased = np.flatnonzero(classes == _LETTER)
    inner_capitals = capitals[
        (classes[capitals - 1] == _CAPITAL) | (classes[capitals - 1] == _SMALL)
    ]
    violations = np.append(inner_capitals, uncased[classes[uncased + 1] == _SMALL])
    is_title = np.zeros(len(starts), bool)
    is_title[np.searchsorted(starts, capitals, "right") - 1] = True
    is_title[np.searchsorted(starts, violations, "right") - 1] = False
    return is_title & (classes[starts] != _SMALL)


class Lexer:
    """Splits texts into tokens, caching each character's class and hash on first use."""

    def __init__(self):
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)
        self._hashes = np.zeros(len(self._classes), np.uint64)
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def _characters(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the class and hash of every character, expanding letters such as ß by case folding."""
        code_points = np.frombuffer(
            text.encode("utf-32-le", "surrogatepass"), "<u4"
        ).astype(np.intp)
        classes = self._classes.take(code_points)
        if classes.max() < _LIGATURE:
            return classes, self._hashes.take(code_points)
        for char in map(chr, np.unique(code_points[classes >= _LIGATURE])):
            self._classes[ord(char)] = char_class = _classify_char(char)
            if char_class == _LIGATURE:
                text = text.replace(
                    char,
                    char.casefold().capitalize() if char.istitle() else char.casefold(),
                )
            elif char_class != _TEXT_END:
                self._hashes[ord(char)] = hash_strings([char.casefold()])[0]
        return self._characters(text)

    def _token_hashes(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute polynomial token hashes as differences of a single prefix sum over all characters."""
        if len(hashes) > len(self._powers):
            bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
            self._powers, self._inverse_powers = (
                np.full(len(hashes), base, np.uint64).cumprod() for base in bases
            )
        prefix_sums = np.cumsum(hashes * self._powers[: len(hashes)])
        return combine_hashes(
            [
                (prefix_sums[ends - 1] - prefix_sums[starts - 1])
                * self._inverse_powers[starts]
            ]
        )

    def _read(self, chunk: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenise `chunk`, returning each token's hash, first character class, and title-case flag."""
        classes, hashes = self._characters(f" {chunk}  ")
        starts, ends = _token_bounds(classes)
        return (
            self._token_hashes(hashes, starts, ends),
            classes[starts],
            _is_title_case(classes, starts),
        )

    def split(self, texts: list[str]) -> Lexemes:
        """Tokenise `texts` and return their tokens concatenated in order."""
        chunks = _iter_chunks(_SEPARATOR.join(texts) + _SEPARATOR)
        values, first_classes, capitalised = map(
            np.concatenate, zip(*map(self._read, chunks))
        )
        is_token = first_classes != _TEXT_END
        numeric = (first_classes == _DIGIT) | (first_classes == _CURRENCY)
        counts = np.diff(np.flatnonzero(~is_token), prepend=-1) - 1
        text_indices = np.repeat(np.arange(len(counts)), counts)
        return Lexemes(
            values[is_token], numeric[is_token], capitalised[is_token], text_indices
        )
