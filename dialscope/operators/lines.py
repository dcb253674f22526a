"""Parse dialer export lines into raw records, and assign rejection reasons to invalid lines.

Spark's CSV reader cannot drop lines with extra fields while padding those with too few: one mode drops
both and the other keeps both. So lines are read as text and split here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    decode,
    exists,
    explode,
    expr,
    forall,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    try_validate_utf8,
    when,
)

from dialscope.functions.names import ColumnOrName, as_column
from dialscope.functions.nulls import NULL_TOKENS
from dialscope.functions.ratios import first_matching_label
from dialscope.operators.skew import SkewAwareLookup
from dialscope.operators.treatment import normalize_nulls, drop_records_without_start
from dialscope.schema import RECORD_FIELDS
from dialscope.scratch import checkpoint

EXPORT_SUFFIX = ".csv"
SEPARATOR = ";"
RECOVERED = "RECOVERED"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches one field and its separator. The field is either quoted, with embedded quotes doubled, or unquoted.
_FIELD_PATTERN = r'"?((?<=")(?:[^"]++|"")*+(?="{0})|(?<!")[^{0}]*+)"?{0}'


def split_fields(line: ColumnOrName, separator: str = SEPARATOR) -> Column:
    """Split a line into unquoted fields. The slower regex extraction runs only on lines containing a quote."""
    line = as_column(line)
    matched = regexp_extract_all(
        concat(line, lit(separator)), lit(_FIELD_PATTERN.format(separator))
    )
    unquoted = transform(matched, lambda field: replace(field, lit('""'), lit('"')))
    return when(line.contains('"'), unquoted).otherwise(split(line, separator))


def with_fields(lines: DataFrame, fields: Column) -> DataFrame:
    """Add the `fields` array column.

    It is wrapped in a generator, as Spark would otherwise recompute it in every filter that uses it.
    """
    return lines.withColumn("fields", explode(array(fields)))


def has_extra_fields() -> Column:
    """Check whether `fields` has more entries than the record schema, even if the extra ones are empty."""
    return size("fields") > len(RECORD_FIELDS)


def is_start_missing() -> Column:
    """Check whether the start time, the first entry of `fields`, is a null token."""
    return get("fields", 0).isin(*NULL_TOKENS)


def extract_raw_records(split_lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols`, followed by the 13 string columns extracted from `fields`.

    Lines with extra fields or no start time are dropped, short lines are padded, and null tokens become null.
    """
    records = split_lines.filter(~has_extra_fields()).selectExpr(
        *passthrough_cols,
        *(
            f"get(fields, {index}) AS {name}"
            for index, name in enumerate(RECORD_FIELDS)
        ),
    )
    return normalize_nulls(drop_records_without_start(records), RECORD_FIELDS)


def rejection_reason(in_unreadable_file: Column) -> Column:
    """Return the rejection reason for a row with `fields`, or null if the row is valid."""
    all_missing = forall("fields", lambda field: field.isin(*NULL_TOKENS))
    rules = {
        "UNREADABLE_FILE": in_unreadable_file,
        "TOO_MANY_FIELDS": has_extra_fields(),
        "EMPTY_RECORD": all_missing,
        "NO_START": is_start_missing(),
    }
    return first_matching_label(rules, None)


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Return the export lines with their parsed `fields` and rejection `reason`, if any.

    File metadata is joined back onto the lines only for files that are unreadable or start with a byte-order mark.
    """
    export_lines = lines.filter(col("file_name").endswith(EXPORT_SUFFIX))
    text = col("line_bytes").cast("string")
    starts_with_bom = F.min(
        when(text.startswith(BYTE_ORDER_MARK), col("line_id"))
    ) == F.min("line_id")
    flagged_files = (
        export_lines.groupBy("file_name")
        .agg(
            bool_or(~is_valid_utf8(text)).alias("unreadable"),
            when(starts_with_bom, F.min("line_id")).alias("marked_line"),
            F.max("line_id").alias("last_line"),
        )
        .filter("unreadable OR marked_line IS NOT NULL")
    )
    annotated_lines = (
        SkewAwareLookup(checkpoint(flagged_files), "file_name")
        .attach(export_lines)
        .withColumns(
            {
                "marked": expr("line_id <=> marked_line"),
                "torn": expr("line_id <=> last_line") & ~is_valid_utf8(text),
            }
        )
    )
    split_lines = with_fields(
        annotated_lines, split_fields(_strip_bom().cast("string"))
    )
    reason = rejection_reason(col("unreadable"))
    return split_lines.select(
        *lines.columns, "marked", "torn", "fields", reason.alias("reason")
    )


def _strip_bom() -> Column:
    return expr(
        f"if(marked, substr(line_bytes, {len(BYTE_ORDER_MARK.encode()) + 1}), line_bytes)"
    )


def get_accepted_records(lines: DataFrame) -> DataFrame:
    """Return the raw records that ingestion accepts from a table of `line_id`, `file_name` and `line_bytes`."""
    return extract_raw_records(_validate_lines(lines).filter(isnull("reason")))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected export lines with their `reason`. Takes the same input as `get_accepted_records`.

    Two flags let each line be replayed independently: `marked` (first line of its file, with a byte-order
    mark) and `torn` (last line of its file, with invalid UTF-8).
    """
    return _validate_lines(lines).filter(isnotnull("reason")).drop("fields")


def repair_lines(rejected: DataFrame) -> DataFrame:
    """Add `fields` and `replay_status` to `get_rejected_lines` output, validating each line independently.

    Lines with invalid UTF-8 are decoded as ISO-8859-1, and extra fields are dropped if they are all null tokens.
    """
    line_bytes = _strip_bom()
    field_count = len(RECORD_FIELDS)
    text = coalesce(
        try_validate_utf8(line_bytes.cast("string")), decode(line_bytes, "ISO-8859-1")
    )
    has_extra_values = exists(
        F.slice("fields", field_count + 1, size("fields")),
        lambda field: ~field.isin(*NULL_TOKENS),
    )
    status = first_matching_label(
        {
            "TORN": col("torn"),
            "TOO_MANY_FIELDS": has_extra_values,
            "NO_START": is_start_missing(),
        },
        RECOVERED,
    )
    split_lines = with_fields(rejected, split_fields(text))
    return split_lines.withColumns(
        {"replay_status": status, "fields": F.slice("fields", 1, field_count)}
    )
