"""Test the secret scanner against a reference built on Python's re module. All credentials are fake."""

import hashlib
import random
import re

import pytest

from dialscope.llm.corpus import read_table
from dialscope.llm.queries import secret_spans
from dialscope.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    find_secret_candidates,
)
from tests.builders import collect_tuples
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    make_documents_df,
    has_python_udf,
    with_clashing_columns,
)

REFERENCE_SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "Secret",
    " = ",
    ': "',
    "AKIA",
    "Q7ZP2M4",
    "3fa9c07e",
    "x.y",
    *"= \n📞é'",
]

COPIED = "demo_q7Xk2Pz9LmV4tR8bNc3Ws6Yd"
OWNED = "demo_H5jF1uK8aZ3xT7gB2nM9vQ4e"


def compute_reference_digest(doc_id: int, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, f"{name}:{match.start()}:{match.end()}")
        for rank, (name, pattern, group, min_length) in enumerate(
            REFERENCE_SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_high_confidence_spans_match_reference_patterns(spark, data_root, tmp_path):
    rng = random.Random(1)
    rows = (
        collect_tuples(
            read_table(spark, str(data_root / "sf0.01"), "documents"), "doc_id", "text"
        )
        + EDGE_CASE_ROWS
    )
    rows += [
        (n % 200 or None, "".join(rng.choices(TEXT_FRAGMENTS, k=80)))
        for n in range(300)
    ] * 2
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [compute_reference_digest(*row) for row in rows]
    assert all(any(row[kind] for row in expected) for kind in (1, 2, 3))
    assert_same_rows(
        [row[:5] for row in collect_tuples(secret_spans(spark, str(tmp_path)))],
        expected,
    )


def test_assignment_span_covers_full_match_but_min_length_applies_to_value(
    spark, tmp_path
):
    rows = [(1, '📞 Token = "3fa9c07e3fa9c07e"'), (2, "password    =    too_short")]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spans_by_doc = {1: "assign:2:27,hex:11:27", 2: ""}
    expected = [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in spans_by_doc.items()
    ]
    assert_same_rows(
        collect_tuples(
            secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
        ),
        expected,
    )


def test_redaction_masks_url_password_containing_an_assignment(spark):
    docs = make_documents_df(spark, [(1, "db://me:token=k9Xp2Lq7Zr4T8w@host é")])
    assert collect_tuples(redact_secrets(docs, mask="#"), "text") == [
        ("db://me:#@host é",)
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_value_shared_by_many_owners_is_classified_as_example(spark):
    rows = [(n, f"use {COPIED} here", [None, "b", "c"][n % 3]) for n in range(30)]
    rows += [(n, f"use {OWNED} and {OWNED}", "a") for n in range(30, 40)]
    rows += [
        (
            40,
            "db://me:k9Xp2Lq7Zr@host an_ordinary_long_identifier_2 demo_EXAMPLE2Pz9LmV4tR8bNc3Ws6Yd",
            "a",
        )
    ]
    candidates = find_secret_candidates(make_documents_df(spark, rows)).filter(
        "doc_id IN (0, 30, 40)"
    )
    actual = collect_tuples(
        candidates,
        "doc_id",
        "start",
        "kind",
        "n_owners",
        "n_repositories",
        "verdict",
        "reported",
    )
    assert sorted(actual) == [
        (0, 4, "opaque", 3, 30, "example", False),
        (30, 4, "opaque", 1, 10, "live", True),
        (30, 38, "opaque", 1, 10, "live", True),
        (40, 8, "url", 1, 1, "live", True),
        (40, 24, "opaque", 1, 1, "inert", False),
        (40, 54, "opaque", 1, 1, "inert", False),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    hex_secret = "3fa9c07e" * 3
    cases = {
        f'📞 token = "zz{hex_secret}zz" é {OWNED}': '📞 token = "#" é #',
        hex_secret: "#",
        f"{hex_secret} é " * 20_000: "# é " * 20_000,
    }
    docs = with_clashing_columns(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, *[(None, text) for text in cases] * 2]
        )
    )
    redacted = redact_secrets(docs, mask="#")
    assert redacted.columns == docs.columns and not has_python_udf(redacted)
    expected = [*EDGE_CASE_ROWS, *[(None, text) for text in cases.values()] * 2]
    assert_same_rows(
        collect_tuples(redacted, "doc_id", "text", "n_chars"),
        [(*row, len(row[1] or "")) for row in expected],
    )


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(make_documents_df(spark, [])).isEmpty()
