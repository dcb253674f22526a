"""Shared readers that load query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dialscope.operators.cells import aggregate_calls
from dialscope.operators.treatment import enrich, drop_records_without_start
from dialscope.sources.datasets import read_dataset


def read_typed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dial attempts as stored: typed, but not cleaned."""
    return read_dataset(spark, data_dir, "cdr_calls")


def read_enriched_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and enrich the dial attempts."""
    return enrich(read_typed_calls(spark, data_dir))


def read_call_aggregates(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Read the enriched calls and aggregate them into counts and sums by `keys`."""
    return aggregate_calls(read_enriched_calls(spark, data_dir), *keys)


def read_records_with_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text records, dropping those without a start time."""
    return drop_records_without_start(read_dataset(spark, data_dir, "cdr_text"))
