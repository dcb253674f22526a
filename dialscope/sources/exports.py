"""Readers for dialer exports: one headerless, `;`-delimited UTF-8 file per hour.

A file with any invalid UTF-8 is skipped entirely, since its other lines cannot be trusted either. Files
are read in splits, so one very large file does not cause a straggler task.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count_if,
    expr,
    is_valid_utf8,
    isnull,
    struct,
    to_json,
)
from pyspark.sql.streaming import DataStreamReader

from dialscope.folders import Folder
from dialscope.functions.ratios import first_matching_label
from dialscope.operators.lines import (
    EXPORT_SUFFIX,
    SEPARATOR,
    has_extra_fields,
    is_start_missing,
    extract_raw_records,
    split_fields,
    with_fields,
)
from dialscope.scratch import checkpoint
from dialscope.sources import text_files

log = logging.getLogger(__name__)

_EXPORT_GLOB = f"*{EXPORT_SUFFIX}"


class NothingToLoadError(ValueError):
    """Raised when a directory contains no readable, non-empty export file."""

    def __init__(self, folder: str):
        super().__init__(f"No readable {EXPORT_SUFFIX} file with content in {folder}")


@dataclass(frozen=True)
class Delivery:
    """Result of reading an export directory: raw `records` with their `file_name`, and the skipped files."""

    records: DataFrame
    unreadable_files: list[str]


def _is_export(name: str) -> bool:
    """Return whether `name` is an export file. Spark ignores `_` and `.` prefixes (temporary or metadata files)."""
    return name.endswith(EXPORT_SUFFIX) and not name.startswith(("_", "."))


def list_export_files(spark: SparkSession, folder: str) -> list[str]:
    """List the export files in `folder`, including empty ones."""
    return [name for name in Folder(spark, folder).file_names() if _is_export(name)]


def scan_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read every export in `folder` as `file_name` and `line` columns, in batch or streaming mode."""
    lines_df = reader.text(folder, pathGlobFilter=_EXPORT_GLOB)
    return lines_df.select(text_files.file_name(), col("value").alias("line"))


def _scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    if not Folder(spark, folder).exists():
        raise NothingToLoadError(folder)
    return scan_lines(spark.read, folder)


def _report_skipped_files(file_names: list[str]) -> list[str]:
    for name in sorted(file_names):
        log.warning("Skipping %s: it is not valid UTF-8", name)
    return sorted(file_names)


def unreadable_files(lines_df: DataFrame) -> list[str]:
    """Log and return the files with invalid UTF-8. The collect is bounded by the size of Spark's file listing."""
    invalid_df = lines_df.filter(~is_valid_utf8("line")).select("file_name").distinct()
    return _report_skipped_files([row.file_name for row in invalid_df.collect()])


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Split each `line` into a new `fields` column."""
    return with_fields(lines_df, split_fields("line"))


def extract_records_excluding_files(
    fields_df: DataFrame, skipped_files: list[str]
) -> DataFrame:
    """Extract raw records from `fields`, keeping `file_name` and excluding rows from `skipped_files`."""
    return extract_raw_records(
        fields_df.filter(~col("file_name").isin(skipped_files)), "file_name"
    )


def read_delivery(
    spark: SparkSession, folder: str, multiline: bool = False
) -> Delivery:
    """Read all exports in `folder` into one DataFrame of raw text records, including duplicates.

    With `multiline`, quoted fields may contain line breaks. Raises NothingToLoadError if no file can be loaded.
    """
    lines_df = _scan_folder(spark, folder)
    skipped_files = unreadable_files(lines_df)
    if lines_df.filter(~col("file_name").isin(skipped_files)).isEmpty():
        raise NothingToLoadError(folder)
    if multiline:
        lines_df = text_files.scan_quoted_records(
            spark, folder, SEPARATOR, _EXPORT_GLOB, skipped_files=skipped_files
        )
    return Delivery(
        extract_records_excluding_files(split_lines(lines_df), skipped_files),
        skipped_files,
    )


def store_delivery(
    spark: SparkSession, folder: str, store_fn: Callable[[DataFrame], DataFrame]
) -> Delivery:
    """Single-scan variant of `read_delivery` for callers that write and read back the records with `store_fn`.

    Unreadable files are detected during the write, and their rows are filtered out of the returned records.
    """
    if not list_export_files(spark, folder):
        raise NothingToLoadError(folder)
    observation = Observation()
    lines_df = scan_lines(spark.read, folder).withColumn("valid", is_valid_utf8("line"))
    observed_df = lines_df.observe(
        observation, to_json(collect_set(struct("file_name", "valid"))).alias("files")
    )
    stored_df = store_fn(extract_raw_records(split_lines(observed_df), "file_name"))
    files = json.loads(observation.get["files"])
    skipped_files = _report_skipped_files(
        [file["file_name"] for file in files if not file["valid"]]
    )
    if {file["file_name"] for file in files} == set(skipped_files):
        raise NothingToLoadError(folder)
    return Delivery(
        stored_df.filter(~col("file_name").isin(skipped_files)), skipped_files
    )


def ingest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's status (IGNORED, EMPTY, UNREADABLE or LOADED) and, if loaded, its line counts by outcome.

    The files are scanned once. Raises NothingToLoadError if no file can be loaded.
    """
    outcome_conditions = {
        "kept_rows": ~has_extra_fields() & ~is_start_missing(),
        "overlong_lines": has_extra_fields(),
        "no_start_lines": ~has_extra_fields() & is_start_missing(),
    }
    file_stats_df = checkpoint(
        split_lines(_scan_folder(spark, folder))
        .groupBy("file_name")
        .agg(
            bool_and(is_valid_utf8("line")).alias("readable"),
            *(
                count_if(condition).alias(name)
                for name, condition in outcome_conditions.items()
            ),
        )
    )
    if file_stats_df.filter("readable").isEmpty():
        raise NothingToLoadError(folder)

    file_names = Folder(spark, folder).file_names()
    listing_df = spark.createDataFrame(
        pa.table({"file_name": file_names, "export": list(map(_is_export, file_names))})
    )
    statuses = {
        "IGNORED": ~col("export"),
        "EMPTY": isnull("readable"),
        "UNREADABLE": ~col("readable"),
    }
    return listing_df.join(file_stats_df, "file_name", "left").select(
        "file_name",
        first_matching_label(statuses, "LOADED").alias("file_status"),
        *(expr(f"if(readable, {name}, 0) AS {name}") for name in outcome_conditions),
    )
