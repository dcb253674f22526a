"""Strict timestamp and number parsers that return null for invalid values instead of raising.

Spark's casts alone are too lenient: they accept `2024` as a timestamp and `12d` as a number, and truncate
`12.5` to 12. Each cast is therefore guarded by a regex that defines the accepted format.
"""

import re
import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    rlike,
    when,
)

from dialscope.functions.names import ColumnOrName, as_column

DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm:ss"

NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?+\d++ *+\z"
_ZERO_PATTERN = r"^[ +\-0.]++(?:[eE]|\z)"
_ISO_TIME_PATTERN = (
    r"^ *+(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?+)?+ *+\z"
)

_FORMAT_TOKEN = re.compile("(yyyy|MM|dd|HH|mm|ss|S{1,6})")


def _matches(text: ColumnOrName, pattern: str) -> Column:
    return rlike(text, lit(pattern))


def parse_time(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO date or timestamp, falling back to the first matching format in `formats`.

    Each value is parsed independently, so a column may contain mixed formats.
    """
    text = as_column(text)
    iso_ts = when(_matches(text, _ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    return (
        coalesce(iso_ts, *(parse_formatted_time(text, fmt) for fmt in formats))
        if formats
        else iso_ts
    )


def parse_formatted_time(text: ColumnOrName, fmt: str) -> Column:
    """Parse a timestamp in a fixed-width numeric format such as `dd/MM/yyyy HH:mm:ss`.

    The format may use yyyy, MM, dd, HH, mm, ss and one to six S. The fields are rearranged into ISO
    order to avoid `try_to_timestamp`, whose result depends on the session time zone.
    """
    parts = _FORMAT_TOKEN.split(fmt)
    literals, tokens = parts[::2], parts[1::2]
    group_refs = {
        token[0]: f"${position}" for position, token in enumerate(tokens, start=1)
    }
    if (
        len(group_refs) < len(tokens)
        or not group_refs.keys() >= set("yMd")
        or re.search("[yMdHmsS]", "".join(literals))
    ):
        raise ValueError(
            f"A time format needs yyyy, MM and dd and may add HH, mm, ss and S, each once: {fmt}"
        )
    body = "".join(
        rf"{re.escape(literal)}(\d{{{len(token)}}})"
        for literal, token in zip(literals, tokens)
    )
    pattern = rf"^ *{body}{re.escape(literals[-1])} *\z"
    iso_replacement = "{y}-{M}-{d} {H}:{m}:{s}.{S}".format_map(
        dict.fromkeys("HmsS", "00") | group_refs
    )
    return when(
        _matches(text, pattern),
        parse_time(regexp_replace(text, pattern, iso_replacement)),
    )


def is_number(text: ColumnOrName) -> Column:
    """Return whether `text` is ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return _matches(text, NUMBER_PATTERN)


def is_whole_number(number: ColumnOrName) -> Column:
    """Return whether a string accepted by `is_number` has no fractional part. Exact at any precision."""
    decimal_places = length(regexp_extract(number, r"\.(\d*[1-9])", 1))
    trailing_zeros = length(regexp_extract(number, r"^[ +-]*+\d*[1-9](0*+)", 1))
    exponent = coalesce(
        regexp_substr(number, lit(r"(?<=[eE])[+-]?\d+")).cast("double"), lit(0.0)
    )
    min_exponent = when(decimal_places > 0, decimal_places).otherwise(-trailing_zeros)
    return (exponent >= min_exponent) | _matches(number, _ZERO_PATTERN)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an exact 64-bit integer, accepting decimal and scientific notation: `12.0` and `1.2e1` both give 12."""
    text = as_column(text)
    return (
        when(_matches(text, _INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~is_number(text), None)
        .when(_matches(text, _ZERO_PATTERN), 0)
        .when(is_whole_number(text), text.try_cast("decimal(38,0)").try_cast("bigint"))
    )


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN doubles with null, evaluating `number` only once."""
    return get(
        F.filter(array(number), lambda value: F.abs(value) <= sys.float_info.max), 0
    )


def parse_double(text: ColumnOrName) -> Column:
    """Parse a double, returning null if it is invalid or not finite."""
    value = as_column(text).try_cast("double")
    return when(when(is_number(text), F.abs(value)) <= sys.float_info.max, value)
