"""Tests for column functions. The malformed numbers and timestamps are synthetic."""

import math
import re
import sys
import unicodedata
from datetime import datetime, timedelta
from fractions import Fraction
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import lit

from dialscope.functions.names import normalize_column_names
from dialscope.functions.nulls import LOAD_NULL_TOKENS, filled_value
from dialscope.functions.parsing import (
    DAY_FIRST_FORMAT,
    parse_double,
    parse_formatted_time,
    parse_integer,
    parse_time,
)
from dialscope.functions.queueing import erlang_staffing
from dialscope.functions.ratios import percent_label, rounded_percent, safe_ratio
from dialscope.functions.scores import table_zscore, zscore
from dialscope.functions.text import fill_label, sanitize_text
from dialscope.functions.times import HOUR, floor_time, seconds_between
from tests.builders import (
    DST_GAP_MIDNIGHT,
    evaluate_column_function,
    table,
    collect_tuples,
)


def assert_function_outputs(spark, function, cases: dict):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, list(cases))))
        == cases
    )


def test_parse_integer_returns_exact_value_or_null(spark):
    valid = {
        "12": 12,
        " +012 ": 12,
        "12.0": 12,
        "12.": 12,
        "1.2e1": 12,
        "1200e-2": 12,
        "-0": 0,
        "0e999": 0,
        ".0": 0,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "12.5",
        "15e-1",
        "1.0000000000000000000000000000000000000001",
        "9223372036854775808",
        "1e400",
        "1e-999999999",
        "12d",
        "1,0",
        "0x10",
        "NaN",
        ".",
        "+",
        "",
        "\t1",
        "1\n",
        "１２",
        None,
    ]
    assert_function_outputs(spark, parse_integer, valid | dict.fromkeys(invalid))


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[019]{0,21}(\.[05]{0,4})?([eE][+-]?[0-2]{1,2})?", fullmatch=True
        ),
        min_size=30,
    )
)
def test_parse_integer_matches_fraction_reference(spark, texts):
    def parse_exact(text: str) -> int | None:
        if not re.match(r" ?[+-]?\.?\d", text):
            return None
        value = Fraction(text)
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    assert evaluate_column_function(spark, parse_integer, texts) == [
        parse_exact(text) for text in texts
    ]


def test_parse_double_returns_finite_value_or_null(spark):
    invalid = dict.fromkeys(["1e400", "NaN", "Infinity", "1f", "1,5"])
    assert_function_outputs(
        spark, parse_double, {" -1.5e2 ": -150.0, ".5": 0.5} | invalid
    )


def test_parse_time_requires_strict_iso_format(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-09-02T08:00:01.5 ": datetime(2024, 9, 2, 8, 0, 1, 500_000),
        "2018-11-04 00:30:00.000001": datetime(2018, 11, 4, 0, 30, 0, 1),
    }
    invalid = [
        "2024",
        "2024-9-2",
        "2023-02-29",
        "0000-01-01",
        "2024-09-02 10:00",
        "2024-09-02 24:00:00",
        "2024-09-02 10:00:00Z",
        "2024-09-02 10:00:00.1234567",
        "2024-09-02\n",
        "02/09/2024 08:00:00",
    ]
    assert_function_outputs(spark, parse_time, valid | dict.fromkeys(invalid))


def test_parse_time_tries_fallback_formats_per_value(spark):
    cases = {
        "2024-09-02": datetime(2024, 9, 2),
        " 04/11/2018 00:30:00": datetime(2018, 11, 4, 0, 30),
        "20240902T08.250": datetime(2024, 9, 2, 8, 0, 0, 250_000),
        "4/11/2018 00:30:00": None,
        "31/02/2024 00:00:00": None,
    }
    assert_function_outputs(
        spark, partial(parse_time, formats=[DAY_FIRST_FORMAT, "yyyyMMddTHH.SSS"]), cases
    )


@pytest.mark.parametrize("form", ["HH:mm", "dd/MM/yy", "yyyy-MM-dd dd", "d/MM/yyyy"])
def test_rejects_unsupported_time_formats(spark, form):
    with pytest.raises(ValueError, match="time format"):
        parse_formatted_time("text", form)


def test_null_tokens_require_exact_match(spark):
    assert_function_outputs(
        spark,
        filled_value,
        {" ": None, "#N/A N/A": None, "  ": "  ", " NULL": " NULL", "NONE": "NONE"},
    )
    assert_function_outputs(
        spark,
        partial(filled_value, words=LOAD_NULL_TOKENS),
        {"NONE": None, "<NA>": None, "Nan": "Nan"},
    )


def test_fill_label_trims_unicode_whitespace_and_preserves_case(spark):
    cases = {
        "\t\xa0a B\N{IDEOGRAPHIC SPACE}\n": "a B",
        "\xa0 ": "?",
        None: "?",
        "NULL": "NULL",
    }
    assert_function_outputs(spark, partial(fill_label, default="?"), cases)


def test_sanitize_text_removes_invisible_characters_before_trimming(spark):
    cases = {
        'a"b\r\nc\N{ZERO WIDTH SPACE}\td': "a'b  c\td",
        " \x07 x\\ 📞\xad ": "x\\ 📞",
        " a ": "a",
        None: None,
    }
    assert_function_outputs(
        spark, sanitize_text, cases | {"\N{MELTING FACE}": "\N{MELTING FACE}"}
    )


def test_time_arithmetic_ignores_daylight_saving(spark):
    start = DST_GAP_MIDNIGHT + timedelta(minutes=30)
    df = table(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(start, start + timedelta(hours=1, microseconds=1))],
    )
    assert collect_tuples(
        df.select(seconds_between("a", "b"), floor_time("a", HOUR))
    ) == [(3600.000001, DST_GAP_MIDNIGHT)]


def test_percentages_round_half_to_even_and_handle_zero_denominator(spark):
    df = table(
        spark, "part bigint, whole bigint", [(1, 32), (1, 16), (3, 20_000), (0, 0)]
    )
    columns = [
        function("part", "whole")
        for function in (safe_ratio, rounded_percent, percent_label)
    ]
    assert collect_tuples(df.select(*columns)) == [
        (0.03125, 3.12, "3.1%"),
        (0.0625, 6.25, "6.2%"),
        (0.00015, 0.02, "0.0%"),
        (None, None, "0.0%"),
    ]


@pytest.mark.parametrize(
    ("values", "scores"),
    [
        ([1.0, 3.0, None], [-1.0, 1.0, None]),
        ([0.1, 0.1, 0.1, None], [0.0] * 4),
        ([None], [0.0]),
    ],
)
def test_zscores(spark, values, scores):
    df = table(spark, "id int, x double", list(enumerate(values)))
    scored = df.select(
        "id", zscore("x", Window.partitionBy()), table_zscore(df, "x")
    ).orderBy("id")
    assert collect_tuples(scored) == [
        (position, score, score) for position, score in enumerate(scores)
    ]


@pytest.mark.parametrize("load", [0.0001, 1.0, 9.5, 400.0, 250_000.25])
def test_erlang_staffing_matches_full_recurrence(spark, load):
    agents, blocking, service_level = 0, 1.0, 0.0
    while service_level < 0.8:
        agents += 1
        blocking = load * blocking / (agents + load * blocking)
        if agents > load:
            service_level = 1 - blocking / (
                1 - load / agents * (1 - blocking)
            ) * math.exp((load - agents) * 15 / 900)

    ((staffing,),) = (
        spark.range(1).select(erlang_staffing(lit(load), lit(900.0), 15, 0.8)).collect()
    )
    assert (staffing.agents, staffing.service_level) == (
        agents,
        pytest.approx(service_level, rel=1e-9),
    )


def test_normalize_column_names_preserves_accents():
    assert normalize_column_names(["Duração (s)", "CallStartDt", "_a__b - c_"]) == [
        "DURAÇÃO_S",
        "CALLSTARTDT",
        "A__B_C",
    ]


@pytest.mark.parametrize("headers", [["a b", "A-B"], ["a", "(%)"], [""]])
def test_normalize_column_names_rejects_empty_or_colliding_names(headers):
    with pytest.raises(ValueError, match="empty or colliding"):
        normalize_column_names(headers)


def test_sanitize_text_removes_exactly_unicode_category_c(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if unicodedata.category(chr(code_point)) != "Cs"
    ]
    texts = [
        "a" + "".join(characters[start : start + 4096]) + "z"
        for start in range(0, len(characters), 4096)
    ]
    replaced = (text.translate(str.maketrans('"\r\n', "'  ")) for text in texts)
    expected = [
        "".join(c for c in text if c == "\t" or unicodedata.category(c)[0] != "C")
        for text in replaced
    ]
    assert evaluate_column_function(spark, sanitize_text, texts) == expected
