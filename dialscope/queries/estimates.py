"""Approximate queries that trade a small, bounded error for memory usage independent of call volume."""

from pyspark.sql import DataFrame, SparkSession

from dialscope.operators import estimates
from dialscope.queries.inputs import read_enriched_calls, read_typed_calls
from dialscope.scratch import materialize


def approx_distinct_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of phone numbers and calls per group and date."""
    return estimates.estimate_distinct_numbers(read_enriched_calls(spark, data_dir))


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Materialize daily sketches and use them to estimate distinct numbers dialled and reached per trailing week."""
    sketches = materialize(
        estimates.build_reach_sketches(read_enriched_calls(spark, data_dir)),
        "reach-summaries",
        output_path,
    )
    return estimates.estimate_rolling_reach(sketches)


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ring time and talk time percentiles per date and hour."""
    return estimates.estimate_hourly_percentiles(read_enriched_calls(spark, data_dir))


def approx_heavy_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers that account for at least 0.2% of dial attempts. These are usually placeholders."""
    return estimates.find_heavy_hitters(read_typed_calls(spark, data_dir))
