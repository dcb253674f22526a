"""Cleaning of labels, free text and telephone numbers."""

import re
import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_replace,
    rlike,
    translate,
    when,
)

from dialscope.functions.names import ColumnOrName, as_column

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Covers most real-world text. These are excluded first because the full list of non-printable ranges is long.
_COMMON_PRINTABLE_CHARS = r"\t\x20-\x7E\xA0-\xAC\xAE-\u024F"

# Matches text of only those characters, minus double quotes. JVM alternation is much faster than a multi-range class.
_CLEAN_TEXT_PATTERN = r"^(?:[\x23-\x7E]++|[\t !]++|[\xAE-\u024F]++|[\xA0-\xAC]++)*+\z"


@cache
def _build_non_printable_class() -> str:
    """Build a regex class for Unicode category C, excluding tab. The JVM's \\p{C} is several Unicode versions behind."""
    major_categories = "".join(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    )[::2]
    ranges = "".join(
        rf"\x{{{match.start():X}}}-\x{{{match.end() - 1:X}}}"
        for match in re.finditer("C+", major_categories)
    )
    return f"[[^{_COMMON_PRINTABLE_CHARS}]&&[{ranges}]]"


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace, scanning only the ends of the string."""
    return btrim(text, lit(WHITE_SPACE))


def fill_label(text: ColumnOrName, default: str) -> Column:
    """Return the trimmed label with its case preserved, or `default` if it is null or blank."""
    return coalesce(nullif(strip(text), lit("")), lit(default))


def sanitize_text(text: ColumnOrName) -> Column:
    """Make text safe for a strict CSV reader.

    Double quotes become single quotes and each CR or LF becomes a space. Control, format and other non-printable
    characters (Unicode category C) are removed, except tabs. The result is trimmed.
    """
    sanitized = regexp_replace(
        translate(text, '"\r\n', "'  "), f"{_build_non_printable_class()}+", ""
    )
    return strip(
        when(rlike(text, lit(_CLEAN_TEXT_PATTERN)), as_column(text)).otherwise(
            sanitized
        )
    )


def digits_only(text: ColumnOrName) -> Column:
    """Return the ASCII digits of a phone number, including leading zeros, or an empty string if it has none."""
    return regexp_replace(text, "[^0-9]+", "")
