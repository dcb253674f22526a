"""Splittable reader for delimited text files of any size whose quoted fields may contain line breaks.

A quote opens a quoted field only as its first character; elsewhere in an unquoted field it is a literal. For each
line, Spark computes two flags: whether it ends inside quotes when starting outside them, and when starting inside.
Two sequential passes over each split then use these flags, never the text: one to resolve each split's start state,
and one to assign record numbers. Only the lines of multiline records are shuffled.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
    xxhash64,
)

from dialscope.scratch import checkpoint

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quoted field that stays open beyond this size is treated as an unmatched quote.
MAX_RECORD_BYTES = 16 * 2**20

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'

_SUMMARY_FIELDS = (
    "file bigint",
    "split bigint",
    "starts_inside boolean",
    "ends_inside boolean",
    "lines bigint",
    "records bigint",
    "open_bytes bigint",
    "longest bigint",
)


def file_name() -> Column:
    """Return the URL-decoded base name of each row's source file."""
    name = col("_metadata.file_name")
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded).otherwise(name).alias("file_name")


def _scan_lines_with_quote_flags(
    spark: SparkSession, path: str, separator: str, glob: str
) -> DataFrame:
    """Read lines and flag whether each ends in quotes when it starts outside (`opens`) or inside (`stays`) them."""
    # By default, split size depends on the live executors. Pin it so that every scan uses the same split boundaries.
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set(
            "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
        )
    rest_of_field = f"[^{separator}]*+{separator}"
    unclosed_quote = rf'(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!")){rest_of_field})*+"{_QUOTED_TEXT_PATTERN}\z'
    line = col("value")
    has_quote = col("value").contains('"')
    return spark.read.text(path, lineSep="\n", pathGlobFilter=glob).select(
        file_name(),
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        line.alias("line"),
        octet_length(line).alias("bytes"),
        (has_quote & line.rlike(f"^{unclosed_quote}")).alias("opens"),
        (
            ~has_quote
            | line.rlike(
                rf'^{_QUOTED_TEXT_PATTERN}(?:\z|"{rest_of_field}{unclosed_quote})'
            )
        ).alias("stays"),
    )


def _group_by_split(
    columns: list[pa.Array],
) -> Iterator[tuple[tuple[int, int], list[np.ndarray]]]:
    """Group consecutive rows by the leading `file` and `split` columns, yielding each key and its other columns."""
    files, splits, *value_columns = (
        column.to_numpy(zero_copy_only=False) for column in columns
    )
    boundaries = (
        np.flatnonzero((files[1:] != files[:-1]) | (splits[1:] != splits[:-1])) + 1
    )
    for start, end in pairwise([0, *boundaries, len(files)]):
        yield (int(files[start]), int(splits[start])), [
            column[start:end] for column in value_columns
        ]


def _compute_quote_states(
    opens: np.ndarray, stays: np.ndarray, initial_state: bool
) -> np.ndarray:
    """Return whether a quoted field is open before each line and after the last one.

    A line with equal flags resets the state to that value. Each later line with `opens` but not `stays` toggles it.
    """
    reset_states = np.append(initial_state, opens)
    toggle_counts = np.append(0, np.cumsum(opens & ~stays))
    last_reset_idx = np.maximum.accumulate(
        np.append(True, opens == stays) * np.arange(len(reset_states))
    )
    return reset_states[last_reset_idx] ^ (
        (toggle_counts - toggle_counts[last_reset_idx]) % 2 == 1
    )


def _summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the end state, line and record counts, and quoted span sizes for each split and possible start state."""
    summaries = {}
    for batch in batches:
        for split_key, (opens, stays, line_sizes) in _group_by_split(batch.columns):
            for start_state in (False, True):
                in_quotes, num_lines, num_records, open_bytes, max_span = summaries.get(
                    (*split_key, start_state), (start_state, 0, 0, 0, 0)
                )
                quote_states = _compute_quote_states(opens, stays, in_quotes)
                spans = np.bincount(
                    np.cumsum(~quote_states[:-1]), (line_sizes + 1) * quote_states[:-1]
                ).astype(np.int64)
                spans[0] += open_bytes
                stats = (
                    num_lines + len(line_sizes),
                    num_records + len(spans) - 1,
                    spans[-1],
                    max(max_span, spans.max()),
                )
                summaries[*split_key, start_state] = bool(quote_states[-1]), *map(
                    int, stats
                )
    if summaries:
        columns = zip(*((*key, *summary) for key, summary in summaries.items()))
        yield pa.record_batch(
            list(map(list, columns)),
            names=[field.split()[0] for field in _SUMMARY_FIELDS],
        )


def _resolve_split_start_states(
    lines_df: DataFrame,
) -> tuple[dict[tuple[int, int], tuple[bool, int]], bool]:
    """Return each split's initial quote state and record offset, and whether any record spans multiple lines.

    This collects only two small rows per split, and the driver already holds the list of all splits.
    """
    flags_df = lines_df.select("file", "split", "opens", "stays", "bytes")
    start_states, has_multiline = {}, False
    summaries = sorted(
        flags_df.mapInArrow(_summarise_splits, ", ".join(_SUMMARY_FIELDS)).collect()
    )
    for file, file_summaries in groupby(summaries, lambda row: row.file):
        in_quotes = False
        num_records = 0
        open_bytes = 0
        max_span = 0
        for split, split_summaries in groupby(file_summaries, lambda row: row.split):
            start_states[file, split], summary = (in_quotes, num_records), list(
                split_summaries
            )[in_quotes]
            open_bytes = summary.open_bytes + (0 if summary.records else open_bytes)
            in_quotes = summary.ends_inside
            num_records = num_records + summary.records
            max_span = max(max_span, summary.longest, open_bytes)
            has_multiline = has_multiline or summary.lines > summary.records
        if in_quotes or max_span > MAX_RECORD_BYTES:
            name = lines_df.filter(col("file") == file).first().file_name
            raise ValueError(f"A stray quote hides where records end in {name}")
    return start_states, has_multiline


def _with_record_numbers(
    lines_df: DataFrame, start_states: dict[tuple[int, int], tuple[bool, int]]
) -> DataFrame:
    """Add each line's 1-based `record` number within its file, and a `whole` flag for single-line records."""

    @arrow_udf("record bigint, whole boolean")
    def assign_record_numbers(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        split_states = {}
        for columns in batches:
            record_numbers, whole_flags = [], []
            for split_key, (opens, stays) in _group_by_split(columns):
                in_quotes, num_records = (
                    split_states.get(split_key) or start_states[split_key]
                )
                quote_states = _compute_quote_states(opens, stays, in_quotes)
                record_numbers.append(num_records + np.cumsum(~quote_states[:-1]))
                whole_flags.append(~quote_states[:-1] & ~quote_states[1:])
                split_states[split_key] = quote_states[-1], record_numbers[-1][-1]
            yield pa.StructArray.from_arrays(
                [np.concatenate(record_numbers), np.concatenate(whole_flags)],
                ["record", "whole"],
            )

    # The UDF depends on preceding lines, so mark it nondeterministic to prevent predicate pushdown.
    numbered_df = lines_df.withColumn(
        "place",
        assign_record_numbers.asNondeterministic()("file", "split", "opens", "stays"),
    )
    return numbered_df.select("file_name", "file", "split", "line", "place.*")


def _reassemble_records(fragments_df: DataFrame, separator: str) -> DataFrame:
    """Concatenate each record's lines. Fail on a mid-field closing quote, which indicates wrongly merged records."""
    field_pattern = f'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^{separator}]*+)'
    sorted_lines = sort_array(collect_list(struct("split", "position", "line")))["line"]
    has_valid_quoting = col("line").rlike(
        rf"^{field_pattern}(?:{separator}{field_pattern})*+\r?\z"
    )
    quote_error = raise_error(
        concat(lit("A stray quote hides where records end in "), "file_name")
    )
    return (
        fragments_df.withColumn("position", monotonically_increasing_id())
        .groupBy("file_name", "file", "record")
        .agg(array_join(sorted_lines, "\n").alias("line"))
        .select(
            "file_name",
            "record",
            when(has_valid_quoting, col("line")).otherwise(quote_error).alias("line"),
        )
    )


def scan_quoted_records(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    glob: str = "*",
    skipped_files: Sequence[str] = (),
) -> DataFrame:
    """Read each complete record as `line`, with its `file_name`; `opens_file` marks the first record of each file.

    Records may end with LF or CRLF; both are preserved inside quotes. Raises ValueError before reassembling
    records if a quoted field is never closed or is not closed within `MAX_RECORD_BYTES`.
    """
    lines_df = _scan_lines_with_quote_flags(spark, path, separator, glob).filter(
        ~col("file_name").isin(*skipped_files)
    )
    start_states, has_multiline = _resolve_split_start_states(lines_df)
    numbered_df = _with_record_numbers(lines_df, start_states)
    records_df = numbered_df.filter("whole").select("file_name", "record", "line")
    if has_multiline:
        records_df = records_df.unionByName(
            checkpoint(_reassemble_records(numbered_df.filter("NOT whole"), separator))
        )
    strip_cr_expr = (
        "if(endswith(line, '\r'), left(line, length(line) - 1), line) AS line"
    )
    return records_df.selectExpr("file_name", strip_cr_expr, "record = 1 AS opens_file")
