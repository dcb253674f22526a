"""Line-first cleaning: judge every line, remove those that fail, and reject documents that lose too much.

Everything is an expression over one row, so there is no shuffle and no Python on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from dialscope.llm.corpus import replace_text, sanitize_text
from dialscope.llm.expressions import prevent_inlining, let

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]+"
_SYMBOLS_AND_REPEATED_PUNCTUATION = r"[#*$%&|<>!?](?:(?<![!?])|[!?]+)"
_UP_TO_LAST_SENTENCE_END = r"(?s)^.*[.!?:;…。！？؟।][\"'”’»)\]]*\s*"
_MENU_SEPARATOR = r"[|•·»›]"

# Whole lines that only lead elsewhere.
_MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "log ?in",
    "sign (?:in|up)",
    "skip to (?:main )?content",
    "back to top",
    "read more",
    "(?:next|previous)(?: page| post| article)?",
    "contact us",
    "about us",
    "share (?:this|on \\w+)",
)

# Phrases of the notices that sites put on every page.
_NOTICE_PHRASES = (
    "all rights reserved",
    "uses? cookies",
    "cookie (?:policy|settings)",
    "accept (?:all )?cookies",
    "privacy policy",
    "terms of (?:use|service)",
    "enable javascript",
    "subscribe to our newsletter",
    "click here",
    "lorem ipsum",
)

RULES = ("navigation", "punctuation", "boilerplate")


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the rules for lines, and of the verdict on the document."""

    max_menu_entry_chars: int = 20
    max_symbol_share: float = 0.1
    max_unfinished_share: float = 0.5
    max_notice_chars: int = 200
    min_repeated_line_chars: int = 30
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeated_word_percent: int = 50


def _count_matching_chars(text: Column, pattern: str) -> Column:
    """How many characters a pattern over ASCII characters matches."""
    return octet_length(text) - octet_length(regexp_replace(text, pattern, ""))


def first_failed_rule(line: Column, rules: LineRules = LineRules()) -> Column:
    """The first of `RULES` that a line breaks, or null. Blank lines break none.

    - navigation: a row of short entries between separators, or a lone menu entry.
    - punctuation: too many symbols and stacked marks, or mostly words after the last end of a sentence.
    - boilerplate: a short line with the wording of a site's notices.
    """
    chars = length(line)
    is_short = chars <= rules.max_notice_chars
    is_entry = line.rlike(rf"(?i)^\W*(?:{'|'.join(_MENU_ENTRIES)})\W*$")
    is_menu = let(
        regexp_count(line, lit(_MENU_SEPARATOR)),
        lambda separators: (separators >= 2)
        & (chars <= (separators + 1) * rules.max_menu_entry_chars),
    )
    is_noisy = (
        _count_matching_chars(line, _SYMBOLS_AND_REPEATED_PUNCTUATION)
        > chars * rules.max_symbol_share
    )
    is_unfinished = (
        length(regexp_replace(line, _UP_TO_LAST_SENTENCE_END, ""))
        > chars * rules.max_unfinished_share
    )
    return (
        when(~line.rlike(_WORD), None)
        .when(is_menu | is_short & is_entry, "navigation")
        .when(is_noisy | is_unfinished, "punctuation")
        .when(is_short & line.rlike(f"(?i){'|'.join(_NOTICE_PHRASES)}"), "boilerplate")
    )


def _deduplicate_lines(lines: Column, rules: LineRules) -> Column:
    """The lines without later copies. Short ones, which repeat by chance, are told apart by their position."""

    def tagged(line: Column, at: Column) -> Column:
        return concat_ws(
            "\n", line, when(length(line) < rules.min_repeated_line_chars, at)
        )

    return transform(
        array_distinct(transform(lines, tagged)),
        lambda line: substring_index(line, "\n", 1),
    )


def _words(text: Column) -> Column:
    """The matches of `_WORD`. Splitting at one plain character is twice as fast as the pattern."""
    spaced = reduce(
        lambda so_far, blank: replace(so_far, lit(blank), lit(" ")), "\t\n\v\f\r", text
    )
    return array_remove(split(spaced, " "), "")


def _find_prefix_duplicates(values: Column, head: Callable[[Column], Column]) -> Column:
    """The values that begin with the same `head` as another. Sorting puts them side by side."""

    def beside_equal(ordered: Column, heads: Column) -> Column:
        return F.filter(
            ordered,
            lambda _, at: get(heads, at).isin(get(heads, at - 1), get(heads, at + 1)),
        )

    return let(
        sort_array(values),
        lambda ordered: let(transform(ordered, head), partial(beside_equal, ordered)),
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs again.

    Windows are first compared by a hash, packed into one number with their position. Only the few with equal
    hashes are then spelt out and compared exactly.
    """

    def window(at: Column) -> list[Column]:
        return [get(words, at), get(words, at + 1), get(words, at + 2)]

    firsts = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    hashed = transform(
        firsts,
        lambda _, at: shiftleft(F.hash(*window(at)).cast("bigint"), 32).bitwiseOR(at),
    )
    suspects = _find_prefix_duplicates(hashed, lambda packed: shiftright(packed, 32))
    places = transform(
        suspects, lambda packed: packed.bitwiseAND(2**32 - 1).cast("int")
    )
    spelt = transform(places, lambda at: concat_ws(" ", *window(at), at))
    repeated = _find_prefix_duplicates(
        spelt, lambda text: substring_index(text, " ", 3)
    )
    starts = transform(
        repeated, lambda text: substring_index(text, " ", -1).cast("int")
    )
    return size(
        array_distinct(flatten(transform(starts, lambda at: array(at, at + 1, at + 2))))
    )


def _compute_text_metrics(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))

    def of(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count_matching_chars(text, _SYMBOLS),
            "n_dup_lines": let(
                lines, lambda worded: size(worded) - size(array_distinct(worded))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(_words(text), of)


def _apply_line_rules(text: Column, rules: LineRules) -> Column:
    def outcome(lines: Column) -> Column:
        def breaking(rule: str | None) -> Column:
            return F.filter(lines, lambda line: line["rule"].eqNullSafe(rule))

        counts = [
            size(breaking(rule)).cast("bigint").alias(f"n_{rule}_lines")
            for rule in RULES
        ]
        return struct(
            *counts,
            concat_ws("\n", _deduplicate_lines(breaking(None)["line"], rules)).alias(
                "clean_text"
            ),
        )

    def judged(line: Column) -> Column:
        return struct(line.alias("line"), first_failed_rule(line, rules).alias("rule"))

    return let(transform(split(text, "\n"), judged), outcome)


def _evaluate_documents(
    docs: DataFrame, carried: Column, rules: LineRules
) -> DataFrame:
    text = col("text")
    found = struct(
        _compute_text_metrics(text).alias("measures"),
        _apply_line_rules(text, rules).alias("cleaning"),
    )
    too_repetitive = (
        col("n_repeat_words") * 100 > col("n_words") * rules.max_repeated_word_percent
    )
    return (
        docs.select(carried, sanitize_text())
        .withColumn("found", prevent_inlining(found))
        .select("*", "found.measures.*", "found.cleaning.*")
        .withColumn("base_failed", (col("n_words") < rules.min_words) | too_repetitive)
        .withColumn(
            "lost_share",
            expr("(length(text) - length(clean_text)) / greatest(length(text), 1)"),
        )
        .withColumn(
            "kept", ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
        )
    )


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Per document, measures of its raw text, the verdict `kept`, what each rule removed, and the `clean_text`.

    Lines that break a rule of `failed_rule` go, and so do repeats of an earlier line. A document is rejected if
    that loses it more than `max_lost_share` of its characters, or if it is `base_failed`: too short, or made
    mostly of repeated three-word windows. A value right on a threshold passes. A null or empty text has zero
    counts and is rejected.
    """
    return _evaluate_documents(docs, col("doc_id"), rules).select(
        "doc_id",
        "found.measures.*",
        "base_failed",
        "kept",
        "lost_share",
        "found.cleaning.*",
    )


def keep_clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that `clean_lines` keeps, with all their columns and their cleaned text."""
    return replace_text(
        _evaluate_documents(docs, struct("*").alias("doc"), rules).filter("kept"),
        col("clean_text"),
    )
