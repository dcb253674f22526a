"""Queries on the export files and their lines."""

from pyspark.sql import DataFrame, SparkSession

from dialscope.operators import deliveries, lines
from dialscope.operators.treatment import transform_records
from dialscope.plans.incremental import get_batch_table
from dialscope.plans.replay import replay_quarantine
from dialscope.schema import GROUP_COLUMN, OUTCOME_COLUMN
from dialscope.scratch import materialize, new_scratch_path
from dialscope.sources import catalog
from dialscope.sources.datasets import read_dataset


def hourly_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the export for each operating hour is present, on time and non-empty."""
    files = read_dataset(spark, data_dir, "cdr_files")
    return deliveries.check_hourly_file_coverage(
        files, read_dataset(spark, data_dir, "cdr_lines")
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of export files in which one duplicates at least half of the other."""
    return deliveries.find_resent_files(read_dataset(spark, data_dir, "cdr_lines"))


def quarantine_rejected_lines(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Quarantine the lines rejected at ingestion with their raw bytes and reason, and return a summary of each."""
    rejected = materialize(
        lines.get_rejected_lines(read_dataset(spark, data_dir, "cdr_lines")),
        "quarantine",
        output_path,
    )
    return rejected.selectExpr(
        "line_id",
        "file_name",
        "reason",
        "CAST(length(line_bytes) AS BIGINT) AS byte_count",
    )


def replay_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the lines, replay the quarantined ones into the enriched calls table and return their replay status."""
    raw_lines = read_dataset(spark, data_dir, "cdr_lines")
    enriched_table = get_batch_table(spark, new_scratch_path(spark, "treated"))
    quarantine_table = f"{catalog.new_namespace(spark, 'replay')}.quarantine"
    enriched_table.append(
        "delivered", transform_records(lines.get_accepted_records(raw_lines))
    )
    catalog.replace_table(lines.get_rejected_lines(raw_lines), quarantine_table)
    call_columns = (
        "chave_unica",
        "callstartdt",
        "dialednum",
        OUTCOME_COLUMN,
        GROUP_COLUMN,
        "atendida",
    )
    replay_results = replay_quarantine(spark, quarantine_table, enriched_table)
    return replay_results.select(
        "line_id", "file_name", "reason", "replay_status", *call_columns
    )
