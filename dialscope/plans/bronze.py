"""Bronze ingestion job: fully refresh a typed table from any CSV with a header."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from dialscope.operators.column_types import (
    IDENTIFIER_TERMS,
    apply_types,
    build_schema,
    describe_columns,
    infer_types,
    normalize_columns,
    stringify,
)
from dialscope.plans.audit import SUCCESS, LoadRecord, record_load
from dialscope.sources import catalog
from dialscope.sources.csv_files import read_csv

log = logging.getLogger(__name__)

TableWriter = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class TypeInferenceRules:
    """Options for CSV parsing and column type inference.

    Columns with one of `identifier_terms` in their name remain strings. With `detect_dates`, date-only
    columns become DATE instead of DATETIME. `declared` types, keyed by warehouse column name, override inference.
    Timestamps may mix ISO and any of `time_formats`. A record with too few fields fails the load,
    unless `pad_short_records` is set to pad it with nulls.
    """

    identifier_terms: Sequence[str] = (*IDENTIFIER_TERMS, "DIALEDNUM")
    detect_dates: bool = False
    declared: Mapping[str, str] = field(default_factory=dict)
    time_formats: Sequence[str] = ()
    pad_short_records: bool = False


DEFAULT_RULES = TypeInferenceRules()


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _read_typed_rows(
    spark: SparkSession, rules: TypeInferenceRules, record: LoadRecord
) -> DataFrame:
    raw_df = normalize_columns(read_csv(spark, record.source, rules.pad_short_records))
    column_profiles = infer_types(
        raw_df, rules.identifier_terms, rules.time_formats
    ).collect()
    record.source_rows = column_profiles[0].row_count
    inferred_types = {
        c.column_name: c.type_with_dates if rules.detect_dates else c.column_type
        for c in column_profiles
    }
    column_types = inferred_types | dict(rules.declared)
    typed_df = apply_types(
        raw_df,
        column_types,
        rules.time_formats,
        inferred_types.keys() - rules.declared.keys(),
    )
    return typed_df.to(build_schema(raw_df.columns, column_types))


def _write_with_text_fallback(
    typed_df: DataFrame, write: TableWriter, record: LoadRecord
) -> None:
    try:
        write(typed_df, record.table_name)
    except Exception as error:
        log.warning(
            "The typed load of %s failed; loading it as text", record.table_name
        )
        record.text_fallback, record.fallback_reason = True, _format_error(error)
        write(stringify(typed_df), record.table_name)


def load_bronze(
    spark: SparkSession,
    csv_path: str,
    table: str,
    rules: TypeInferenceRules = DEFAULT_RULES,
    write: TableWriter = catalog.replace_table,
) -> LoadRecord:
    """Overwrite `table` with the CSV's rows, using normalized column names and types inferred from all values.

    If the typed write fails, all rows are written as sanitized strings instead. Any other error, including a
    failed fallback, leaves the existing table unchanged and is re-raised. Every load is recorded in the audit log.
    """
    record = LoadRecord(table, csv_path)
    start_time = time.monotonic()
    try:
        _write_with_text_fallback(_read_typed_rows(spark, rules, record), write, record)
        record.load_status = SUCCESS
    except Exception as error:
        record.error_text = _format_error(error)
        raise
    finally:
        if catalog.table_exists(spark, table):
            record.table_rows = catalog.read_table(spark, table).count()
            record.table_bytes = catalog.table_bytes(spark, table)
        record.duration_sec = time.monotonic() - start_time
        record_load(spark, record)
    log.info(
        "Loaded %d of %d rows into %s", record.table_rows, record.source_rows, table
    )
    return record


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """Return the warehouse type and exact row, non-null and distinct counts for each column of a loaded table."""
    return describe_columns(catalog.read_table(spark, table))
