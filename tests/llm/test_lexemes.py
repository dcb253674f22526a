"""Tests comparing the vectorized lexer with an equivalent regular expression."""

import re
from unittest.mock import patch

from hypothesis import example, given, settings
from hypothesis import strategies as st

from dialscope.llm import lexemes

TOKEN_PATTERN = re.compile(
    r"([$€£¥]?\d+(?:[.,:/]\d+)*%?)|([\u3040-\u9fff]|[^\W\d_\u3040-\u9fff]+)"
)
ALPHABET = "aAsSßẞﬁéÉσςΣİ²日本019٣$€.,:/%_-' \n\x00😀"


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text(ALPHABET, max_size=30), max_size=5), st.sampled_from([1, 7, 999])
)
@example(["Straße STRASSE", "", "1$2 5%6 $1,000.50% 3. 4..5 McCoy", "x" * 5000], 7)
def test_tokens_and_hash_equality_match_reference_regex(texts, chunk_chars):
    expected = [
        (text_index, *token)
        for text_index, text in enumerate(texts)
        for token in TOKEN_PATTERN.findall(text)
    ]
    with patch.object(lexemes, "_STRETCH_CHARS", chunk_chars):
        actual = lexemes.Lexer().split(texts)
    assert list(zip(actual.owners, actual.numeric, actual.capitalised)) == [
        (text_index, bool(number), word.istitle())
        for text_index, number, word in expected
    ]
    normalized_tokens = [number or word.casefold() for _, number, word in expected]
    assert (
        len(set(zip(normalized_tokens, actual.values)))
        == len(set(normalized_tokens))
        == len(set(actual.values))
    )


def test_hashes_are_independent_of_previous_input():
    reused_lexer = lexemes.Lexer()
    reused_lexer.split(["Other wörds " * 20_000])
    assert list(reused_lexer.split(["so many Wörds"]).values[1:]) == list(
        lexemes.Lexer().split(["MANY wörds"]).values
    )
