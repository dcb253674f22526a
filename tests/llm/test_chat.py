"""Tests for chat transcript formatting and lossless round trips. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from dialscope.llm.chat import format_conversations, parse_transcript
from dialscope.llm.chat_digests import compute_transcript_digests
from dialscope.llm.corpus import SCHEMAS
from tests.builders import table, collect_tuples
from tests.comparison import assert_same_rows
from tests.llm.builders import LONG_TEXT, has_python_udf, with_clashing_columns

FRAGMENTS = [
    "<",
    "\\",
    "turn>",
    "/turn>",
    "text>",
    "</turn>\n",
    "<text>",
    "\n",
    "📞",
    "$1",
    "ok",
]


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    """Compute the expected `compute_transcript_digests` output from raw rows, excluding the formatted length."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, assistant_text)
        ]
        digests.append((conv_id, len(turns), hashes[0], len(assistant_text), hashes[1]))
    return digests


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 3, "assistant", "é </turn>"),
        (1, 0, "user", r"a < b \n"),
        (1, 2, "assistant", "Hi"),
    ]
    transcripts_df = format_conversations(table(spark, SCHEMAS["conversations"], rows))
    assert not has_python_udf(transcripts_df)
    assert collect_tuples(transcripts_df, "formatted", "loss_mask") == [
        (
            "<turn>user<text>a < b \\n</turn>\n<turn>assistant<text>Hi<text>é <\\/turn></turn>\n",
            [(53, 55), (61, 71)],
        )
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(1)

    def make_random_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))] * 9]
        )

    ids = [None, *range(60)]
    turns = [None, -9, -1, *range(12)]
    rows = [
        (
            *map(rng.choice, (ids, turns, ["user", "assistant", make_random_text()])),
            make_random_text(),
        )
        for _ in range(600)
    ]
    rows += [*rows[:50], (100, 0, "assistant", LONG_TEXT)]
    conversations_df = with_clashing_columns(
        table(spark, SCHEMAS["conversations"], rows)
    )
    transcripts_df = format_conversations(conversations_df, part_turns=4)
    assert_same_rows(
        [row[:5] for row in collect_tuples(compute_transcript_digests(transcripts_df))],
        compute_expected_digests(rows),
    )


def test_splits_large_conversation_into_bounded_parts(spark):
    rows = [(1, n, "user", str(n)) for n in range(300)] + [
        (1, 7, "assistant", str(n)) for n in range(300)
    ]
    transcripts_df = format_conversations(
        table(spark, SCHEMAS["conversations"], rows), part_turns=10
    )
    assert (
        transcripts_df.agg(F.max(size(parse_transcript(col("formatted"))))).first()[0]
        == 10
    )
    assert [
        row[:5] for row in collect_tuples(compute_transcript_digests(transcripts_df))
    ] == compute_expected_digests(rows)


def test_handles_empty_input(spark):
    assert compute_transcript_digests(
        format_conversations(table(spark, SCHEMAS["conversations"], []))
    ).isEmpty()
