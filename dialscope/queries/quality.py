"""Data quality queries on call records."""

from pyspark.sql import DataFrame, SparkSession

from dialscope.operators import duplicates, quality
from dialscope.queries.inputs import read_enriched_calls, read_typed_calls
from dialscope.scratch import materialize
from dialscope.sources.datasets import read_dataset


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts of rows, missing values (IDs, start and wrap times) and duplicate keys, each with a severity."""
    return quality.quality_report(
        duplicates.aggregate_with_distinct_keys(read_enriched_calls(spark, data_dir))
    )


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality checks with critical or warning severity."""
    return quality.get_quality_alerts(quality_report(spark, data_dir))


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quality checks per date, alongside the previous day's severity."""
    return quality.daily_quality_report(
        duplicates.aggregate_with_distinct_keys(
            read_enriched_calls(spark, data_dir), "data"
        )
    )


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of rows, distinct keys and duplicate rows."""
    return duplicates.key_uniqueness(read_typed_calls(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and count the distinct versions of each."""
    return duplicates.duplicate_keys(read_typed_calls(spark, data_dir))


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of duplicate and superseded records on daily volume and answer rate."""
    return duplicates.duplicate_impact(read_typed_calls(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find group and outcome labels that are spelling variants of a more frequent label."""
    return quality.find_label_variants(read_enriched_calls(spark, data_dir))


def temporal_inconsistencies(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Materialize the calls with out-of-order timestamps and return their counts per duration column."""
    calls = read_typed_calls(spark, data_dir)
    materialize(
        quality.find_inconsistent_records(calls), "inconsistent-records", output_path
    )
    return quality.temporal_inconsistencies(calls)


def disposition_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate outcome codes and labels against the dialer's reference table."""
    codes = read_dataset(spark, data_dir, "disposition_codes")
    return quality.disposition_code_check(read_enriched_calls(spark, data_dir), codes)


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many days it takes for all of a date's records to arrive."""
    return quality.arrival_delays(read_typed_calls(spark, data_dir))
