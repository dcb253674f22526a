"""Canonical templates: tokenized text with typed placeholders for numbers, units and names."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialscope.llm.lexemes import Lexer

WORD, NUMBER, UNIT, NAME = range(4)

# Numbers commonly spelled out in questions.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    half dozen"""

# Units of length, mass, volume, time, speed, money and proportion. Treated as units only directly after a number.
_UNIT_WORDS = """mm cm m km millimeter centimeter meter kilometer centimetre metre kilometre inch inches ft foot feet
    yard mile mg g kg gram kilogram ton tonne oz ounce lb pound ml l liter litre gallon cup ms s sec second min minute
    h hr hour day week month year mph kph dollar cent euro yen percent degree"""

# Words that may be capitalised at the start of a sentence but are never names.
_FUNCTION_WORDS = """a an the this that these those each every all some i he she it we you they his her their there if
    when while after before then and but or so how what which who why where in on at for from to of by with is are was
    were do does did can find calculate"""

_KIND_BY_WORD = {
    **dict.fromkeys(_FUNCTION_WORDS.split(), WORD),
    **{unit + plural: UNIT for unit in _UNIT_WORDS.split() for plural in ("", "s")},
    **dict.fromkeys(_NUMBER_WORDS.split(), NUMBER),
}


class Template(NamedTuple):
    """Parallel arrays of each token's shape, value, kind and text index. Placeholders of one kind share a shape."""

    shapes: np.ndarray
    values: np.ndarray
    kinds: np.ndarray
    owners: np.ndarray


def _build_template(
    values: np.ndarray, kinds: np.ndarray, text_ids: np.ndarray
) -> Template:
    """Build a template, merging adjacent placeholders of the same kind, such as "twenty five" or "Mary Ann"."""
    is_start = np.ones(len(kinds), bool)
    is_start[1:] = (
        (kinds[1:] == WORD)
        | (kinds[1:] != kinds[:-1])
        | (text_ids[1:] != text_ids[:-1])
    )
    continuations = np.flatnonzero(~is_start)
    merged, kinds = values[is_start], kinds[is_start]
    np.add.at(
        merged,
        continuations - np.arange(1, len(continuations) + 1),
        values[continuations],
    )
    return Template(
        np.where(kinds == WORD, merged, kinds), merged, kinds, text_ids[is_start]
    )


class Canonicaliser:
    """Converts texts to templates, normalising case, punctuation and whitespace."""

    def __init__(self):
        self._lexer = Lexer()
        self._listed_words = pa.array(self._lexer.split(list(_KIND_BY_WORD)).values)
        self._listed_kinds = pa.array(_KIND_BY_WORD.values(), pa.uint8())

    def readings(self, texts: pa.Array) -> tuple[Template, Template]:
        """Return two templates: one that treats capitalised words as names, and one that is case-insensitive."""
        values, numeric, capitalised, text_ids = self._lexer.split(texts.to_pylist())
        default_kinds = np.full(len(values), WORD, np.uint8)
        default_kinds[numeric], default_kinds[capitalised] = NUMBER, NAME
        lookup_kinds = self._listed_kinds.take(pc.index_in(values, self._listed_words))
        kinds = np.array(pc.coalesce(lookup_kinds, default_kinds))
        after_number = np.zeros(len(kinds), bool)
        after_number[1:] = (kinds[:-1] == NUMBER) & (text_ids[1:] == text_ids[:-1])
        kinds[(kinds == UNIT) & ~after_number] = WORD
        return _build_template(values, kinds, text_ids), _build_template(
            values, kinds * (kinds != NAME), text_ids
        )
