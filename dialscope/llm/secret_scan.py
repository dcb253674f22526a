"""Detect credentials and distinguish live secrets from examples by their distinct owner count.

A tutorial key appears under many owners, while a leaked key is confined to one owner's repositories. Distinct
repositories and owners are therefore counted per candidate hash across the corpus. The scan runs entirely in
Spark SQL, and candidate values are only ever stored or shuffled as hashes.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    isnotnull,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from dialscope.llm.corpus import replace_text, row_key, sanitize_text, join_findings
from dialscope.llm.expressions import let
from dialscope.operators.skew import SkewAwareLookup
from dialscope.scratch import Workspace, checkpoint


class SecretKind(NamedTuple):
    """A secret detection rule. The value is capture `group`, which must end the match and have at least `min_chars`.

    A `certain` (high-confidence) kind is always reported, and its span covers the whole match. Other kinds are
    reported only when they look live, and their span covers only the value.
    """

    name: str
    pattern: str
    min_chars: int
    group: int = 0
    certain: bool = False


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

KINDS = (
    SecretKind("assign", _ASSIGNMENT, 12, group=2, certain=True),
    SecretKind("access", r"AKIA[A-Z0-9]{14,}", 18, certain=True),
    SecretKind("hex", r"[0-9a-f]{16,}", 16, certain=True),
    SecretKind("url", r"://[^\s:/@]{1,64}:([^\s/@]{1,256})(?![^@])", 8, group=1),
    SecretKind("opaque", r"(?<![\w+/-])[\w+/-]{24,}={0,2}", 24),
)

_PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|your|password|0123456|abcdefg|(.)\1{5}"

# Random strings switch frequently between digits, uppercase and lowercase; words, paths and identifiers do not.
_CHARACTER_RUN = r"[0-9]+|[A-Z][a-z]+|[A-Z]+|[a-z]+"
_MIN_RUNS_PER_CHAR = 0.3


@dataclass(frozen=True)
class OwnershipConfig:
    """The owner and repository column names, and the minimum distinct counts to classify a value as an example.

    Rows with a null owner count as one owner, and likewise for repositories, which are counted per owner.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def _extract_matches(text: Column, rank: int, kind: SecretKind) -> Column:
    """Extract every match of `kind` with its offset deltas, span and value lengths, and value digest."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = regexp_extract(match, kind.pattern, kind.group) if kind.group else match
        span = match if kind.certain else value
        is_random = (
            regexp_count(value, lit(_CHARACTER_RUN))
            >= length(value) * _MIN_RUNS_PER_CHAR
        )
        return struct(
            lit(rank).alias("rank"),
            (length(gap) + length(match)).alias("chars_passed"),
            (octet_length(gap) + octet_length(match)).alias("bytes_passed"),
            length(span).alias("chars"),
            octet_length(span).alias("bytes"),
            octet_length(value).alias("value_bytes"),
            when(length(value) >= kind.min_chars, sha2(value, 256)).alias("digest"),
            (is_random & value.rlike("[0-9]") & ~value.rlike(_PLACEHOLDER)).alias(
                "looks_live"
            ),
        )

    def annotate_matches(matches: Column) -> Column:
        gaps_expr = when(size(matches) > 0, split(text, kind.pattern))
        return let(
            gaps_expr,
            lambda gaps: transform(
                matches, lambda match, i: build_match_struct(match, gaps[i])
            ),
        )

    return let(regexp_extract_all(text, lit(kind.pattern), 0), annotate_matches)


def _find_occurrences(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    ownership_cols = [
        col(ownership.owner).alias("owner"),
        col(ownership.repository).alias("repository"),
    ]
    matches = concat(
        *(_extract_matches(col("text"), rank, kind) for rank, kind in enumerate(KINDS))
    )
    return (
        docs.select(row_key(), "doc_id", *ownership_cols, sanitize_text())
        .select(
            "row_key",
            "doc_id",
            "owner",
            "repository",
            posexplode(matches).alias("at", "match"),
        )
        .select("row_key", "doc_id", "owner", "repository", "at", "match.*")
    )


def find_secret_candidates(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return one row per candidate in each distinct document row, with corpus-wide ownership counts and a `verdict`.

    `start` and `end` are code point offsets, end exclusive. The verdict is `example` if the value meets the owner
    and repository thresholds, else `live` if it looks random and is not a placeholder, else `inert`. `reported`
    flags live candidates and all matches of `certain` kinds. Matches of one kind are leftmost and never overlap.
    An assignment's span starts at the assigned name; the secret itself runs from `value_byte` to `end_byte`.
    """
    with Workspace(docs.sparkSession, "secrets") as workspace:
        occurrences = workspace.store(_find_occurrences(docs, ownership))
        repos_per_owner = (
            occurrences.select("digest", "owner", "repository")
            .distinct()
            .groupBy("digest", "owner")
            .count()
        )
        digest_counts = repos_per_owner.groupBy("digest").agg(
            count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
        )

        offset_window = Window.partitionBy("row_key", "rank").orderBy("at")
        with_offsets = (
            occurrences.drop("owner", "repository")
            .distinct()
            .withColumns(
                {
                    "end": F.sum("chars_passed").over(offset_window),
                    "end_byte": F.sum("bytes_passed").over(offset_window),
                }
            )
        )
        meets_owner_threshold = col("n_owners") >= ownership.example_owners
        is_example = meets_owner_threshold & (
            col("n_repositories") >= ownership.example_repositories
        )
        verdict = (
            when(is_example, "example")
            .when(col("looks_live"), "live")
            .otherwise("inert")
        )
        is_certain = lit([kind.certain for kind in KINDS])[col("rank")]
        return checkpoint(
            SkewAwareLookup(workspace.store(digest_counts), "digest")
            .attach(with_offsets, "inner")
            .withColumns(
                {
                    "start": col("end") - col("chars"),
                    "start_byte": col("end_byte") - col("bytes"),
                }
            )
            .withColumn("value_byte", col("end_byte") - col("value_bytes"))
            .withColumns(
                {"verdict": verdict, "reported": is_certain | (verdict == "live")}
            )
            .withColumn("kind", lit([kind.name for kind in KINDS])[col("rank")])
            .drop(
                "at",
                "chars",
                "bytes",
                "value_bytes",
                "chars_passed",
                "bytes_passed",
                "looks_live",
            )
        )


def _with_spans(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    span = struct(
        "start",
        "rank",
        "kind",
        "end",
        "start_byte",
        "end_byte",
        "verdict",
        "value_byte",
    )
    reported = find_secret_candidates(docs, ownership).filter("reported")
    spans = checkpoint(
        reported.groupBy("row_key").agg(sort_array(collect_list(span)).alias("spans"))
    )
    return join_findings(docs, spans)


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each document's `doc_id` and reported `spans`, sorted by start offset and then by `KINDS` order.

    Spans have `kind`, `start`, `end` and `verdict` as in `find_secret_candidates`. Null or clean text has no spans.
    """
    return _with_spans(docs, ownership).select(
        "doc.doc_id", coalesce("spans", array()).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace reported values with `mask`, merging adjacent or overlapping ones. All rows and columns are kept."""

    def apply_mask(fields: Column) -> Column:
        data = fields["data"]
        starts = fields["starts"]
        ends = fields["ends"]

        def get_preceding_gap(start: Column, i: Column) -> Column:
            prev_end = when(i > 0, ends[i - 1]).otherwise(0)
            is_gap = (start > prev_end) | (i == 0) | (i == size(ends))
            return when(
                is_gap, substring(data, prev_end + 1, start - prev_end).cast("string")
            )

        return concat_ws(
            mask,
            transform(
                array_append(starts, length(data).cast("bigint")), get_preceding_gap
            ),
        )

    # With starts and ends sorted independently, text is unmasked exactly where a start exceeds the previous end.
    redaction_inputs = struct(
        sanitize_text("doc.text").cast("binary").alias("data"),
        sort_array("spans.value_byte").alias("starts"),
        sort_array("spans.end_byte").alias("ends"),
    )
    return replace_text(
        _with_spans(docs, ownership),
        when(isnotnull("spans"), let(redaction_inputs, apply_mask)),
    )
