"""License detection by sentence matching (German, Manabe and Inoue, "A sentence-matching method for automatic
license identification of source code files", 2010).

Each text is split into sentences. Sentences with legal keywords are normalized and mapped to identifiers, and the
identifier sequence is matched against ordered rules. Only row-level Spark expressions are used, so there is no shuffle.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from dialscope.llm.corpus import sanitize_text
from dialscope.llm.expressions import prevent_inlining, let
from dialscope.llm.license_rules import (
    LEGAL_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
    UNKNOWN,
    LicenseRule,
)

# Split on terminal punctuation (except after "v", as in "v. 2.0") or a blank line. License notices are hard-wrapped,
# so a single line break is not a sentence boundary.
_SENTENCE_END = r"[.!?\n](?:(?<=\n)[ \t\r#*/;-]*+\n|(?<!\n|\b[vV]\.)\s)"

_NORMALIZATION_RULES = (
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)|[^a-z0-9.©]", " "),
    (r" +", " "),
    (r"licenc", "licens"),
    (r"(?: version| ver| v|(?<=gpl)v) ?(?=\d)", " v"),
    (r"(?<=\d)\.0\b", ""),
)


def _has_legal_keyword(lowercase_text: Column) -> Column:
    return reduce(or_, (lowercase_text.contains(keyword) for keyword in LEGAL_KEYWORDS))


def _normalize_sentence(lowercase_text: Column) -> Column:
    return trim(
        reduce(
            lambda text, rule: regexp_replace(text, *rule),
            _NORMALIZATION_RULES,
            lowercase_text,
        )
    )


def _match_sentence_patterns(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return matching pattern names, ordered by position. Lists and unpunctuated lines can match several patterns."""
    positions = [
        struct(
            regexp_instr(sentence, lit(pattern), 0).alias("at"), lit(name).alias("name")
        )
        for name, pattern in patterns.items()
    ]
    matched_names = sort_array(
        F.filter(array(*positions), lambda position: position["at"] > 0)
    )["name"]
    return let(
        matched_names,
        lambda names: when(size(names) > 0, names).otherwise(array(lit(UNKNOWN))),
    )


def extract_sentence_identifiers(
    text: Column, patterns: Mapping[str, str] = SENTENCE_PATTERNS
) -> Column:
    """Return the identifiers of a text's legal sentences in order, using `UNKNOWN` where no pattern matches."""

    def identify_sentences(lowercase_text: Column) -> Column:
        sentences = transform(
            F.filter(split(lowercase_text, _SENTENCE_END), _has_legal_keyword),
            _normalize_sentence,
        )
        identifiers = flatten(
            transform(
                sentences, lambda sentence: _match_sentence_patterns(sentence, patterns)
            )
        )
        return when(_has_legal_keyword(lowercase_text), identifiers).otherwise(array())

    return let(lower(text), identify_sentences)


def _build_rule_pattern(rule: LicenseRule) -> str:
    """Build a regex over angle-bracketed identifiers, allowing up to two unknown sentences between expected ones."""
    gap_pattern = f"(?:<{UNKNOWN}>){{0,2}}"
    return f"(?<!<{rule.unless_after}>)" + gap_pattern.join(
        f"<{re.escape(name)}>" for name in rule.sentences
    )


def match_licenses(identifiers: Column, rules: Sequence[LicenseRule] = RULES) -> Column:
    """Return the sorted licenses matching an identifier sequence. Each rule consumes the identifiers it matches."""

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = regexp_replace(state["rest"], rule[1], lit("<>"))
        next_state = struct(
            remaining.alias("rest"),
            array_append(state["found"], rule[0]).alias("found"),
        )
        return when(rlike(state["rest"], rule[1]), next_state).otherwise(state)

    sequence = concat(lit("<"), concat_ws("><", identifiers), lit(">"))
    initial_state = struct(
        sequence.alias("rest"), array().cast("array<string>").alias("found")
    )
    licenses = aggregate(
        lit([[rule.license, _build_rule_pattern(rule)] for rule in rules]),
        initial_state,
        apply_rule,
    )["found"]
    return when(size(identifiers) > 0, sort_array(array_distinct(licenses))).otherwise(
        array()
    )


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Return each document's `doc_id`, `licenses` (SPDX identifiers), strictest `terms` and `sentences`.

    `terms` is a key of `TERMS`, `unknown` if the legal text matches no rule, or `none` if there is no legal text
    (including null or empty text). Licenses are deduplicated within each document.
    """
    terms = [
        when(exists("licenses", lambda name: name.rlike(pattern)), label)
        for label, pattern in TERMS.items()
    ]
    fallback_terms = when(size("sentences") > 0, UNKNOWN).otherwise("none")
    return (
        docs.select(
            "doc_id",
            prevent_inlining(
                extract_sentence_identifiers(sanitize_text(), patterns)
            ).alias("sentences"),
        )
        .withColumn(
            "licenses", prevent_inlining(match_licenses(col("sentences"), rules))
        )
        .select(
            "doc_id",
            "licenses",
            coalesce(*terms, fallback_terms).alias("terms"),
            "sentences",
        )
    )
