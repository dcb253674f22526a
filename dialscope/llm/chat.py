"""Build chat transcripts and loss masks for fine-tuning from rows of turns, using only Spark expressions.

    <turn>user<text>Hello<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

Consecutive turns with the same role share a block, each prefixed with `<text>`. A marker inside a role or text is
escaped with a backslash after its `<`, even if it already has backslashes there, so formatting is lossless.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from dialscope.llm.corpus import sanitize_text
from dialscope.llm.expressions import prevent_inlining, let
from dialscope.operators.skew import SkewAwareLookup
from dialscope.scratch import checkpoint

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"

# Width of the range of turn numbers covered by one transcript part.
MAX_TURNS_PER_PART = 512

_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"


def escape(text: Column) -> Column:
    """Escape template markers in `text`. Text with no marker-like sequences is unchanged."""
    return regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def _with_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Add a `part` key that preserves turn order and bounds the number of turns per group.

    Turns are bucketed by turn number. If duplicate turn numbers make a bucket oversized, each distinct row in it
    becomes its own part, and exact duplicates are split further by input partition.
    """
    bucketed_df = turns_df.select(
        "conv_id",
        struct(
            isnull("turn").alias("unnumbered"),
            "turn",
            sanitize_text("role"),
            sanitize_text("text"),
        ).alias("said"),
        struct(
            isnull("turn").alias("unnumbered"),
            expr(f"turn div {part_turns}").alias("number"),
        ).alias("range"),
    ).withColumn("cell", struct("conv_id", "range").cast("string"))
    oversized_df = checkpoint(
        bucketed_df.groupBy("cell").count().filter(col("count") > 2 * part_turns)
    )
    tiebreaker = when(
        isnotnull("count"), struct("said", spark_partition_id().alias("partition"))
    )
    part_key = struct("range", tiebreaker.alias("tie"))
    return (
        SkewAwareLookup(oversized_df, "cell")
        .attach(bucketed_df)
        .select("conv_id", "said", part_key.alias("part"))
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into blocks of one `role` and its consecutive `texts`, escaping both."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        role = escape(turn["role"])
        text = escape(turn["text"])
        last_block = try_element_at(blocks, lit(-1))
        merged_block = last_block.withField(
            "texts", array_append(last_block["texts"], text)
        )
        with_merged_block = array_append(
            F.slice(blocks, 1, size(blocks) - 1), merged_block
        )
        with_new_block = array_append(
            blocks, struct(role.alias("role"), array(text).alias("texts"))
        )
        return when(last_block["role"] == role, with_merged_block).otherwise(
            with_new_block
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        add_turn,
    )


def _build_segments(blocks: Column, target_role: str) -> Column:
    """Render blocks as consecutive `text` segments, with `learned` flagging those included in the loss."""

    def make_segment(text: Column, is_target: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(is_target).alias("learned"))

    def render_block(block: Column) -> Column:
        is_target = block["role"] == target_role
        body = transform(
            block["texts"],
            lambda text: array(make_segment(lit(TEXT)), make_segment(text, is_target)),
        )
        header = make_segment(concat(lit(OPEN), block["role"]))
        footer = make_segment(lit(CLOSE))
        return concat(array(header), flatten(body), array(footer))

    return flatten(transform(blocks, render_block))


def _build_loss_mask(segments: Column) -> Column:
    def add_segment(state: Column, segment: Column) -> Column:
        end = state["at"] + length(segment["text"])
        new_spans = array_append(
            state["spans"], struct(state["at"].alias("start"), end.alias("end"))
        )
        return struct(
            end.alias("at"),
            when(segment["learned"], new_spans)
            .otherwise(state["spans"])
            .alias("spans"),
        )

    initial_state = struct(
        lit(0).alias("at"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(segments, initial_state, add_segment)["spans"]


def format_conversations(
    turns_df: DataFrame,
    target_role: str = "assistant",
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, `text`) as transcripts (`conv_id`, `part`, `formatted`, `loss_mask`).

    The mask lists the `start` and exclusive `end`, in code points, of every text from `target_role`. A typical
    conversation produces one row. Longer ones are split into parts so that no task collects the whole conversation.
    Parts concatenate in `part` order, and blocks are not merged across parts.

    A null role or text is treated as empty. Null turn numbers sort last, in a separate part, and null ids form one
    conversation. Ties on turn number are broken by role and text, and duplicate rows are preserved.
    """
    parts_df = (
        _with_parts(turns_df, part_turns)
        .groupBy("conv_id", "part")
        .agg(collect_list("said").alias("turns"))
    )
    segments = _build_segments(
        _merge_consecutive_turns(sort_array("turns")), target_role
    )
    return parts_df.select(
        "conv_id", "part", prevent_inlining(segments).alias("segments")
    ).select(
        "conv_id",
        "part",
        concat_ws("", "segments.text").alias("formatted"),
        _build_loss_mask(col("segments")).alias("loss_mask"),
    )


def parse_transcript(formatted: Column) -> Column:
    """Parse a transcript back into the original `role` and `text` of each turn."""

    def parse_block(fields: Column) -> Column:
        role = unescape(substr(fields[0], lit(len(OPEN) + 1)))
        texts = F.slice(fields, 2, size(fields))
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    return flatten(
        transform(
            split(formatted, CLOSE), lambda block: let(split(block, TEXT), parse_block)
        )
    )


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def extract_spans(text: Column) -> Column:
        return transform(
            loss_mask,
            lambda span: unescape(
                substring(text, span["start"] + 1, span["end"] - span["start"])
            ),
        )

    return let(formatted, extract_spans)
