"""Service-level and capacity planning queries."""

from pyspark.sql import DataFrame, SparkSession

from dialscope.operators import capacity, percentiles, service_level
from dialscope.queries.inputs import read_enriched_calls
from dialscope.sources.datasets import read_dataset


def sla_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's service level at ring-time thresholds from 5 to 60 seconds."""
    return service_level.sla_threshold_curve(read_enriched_calls(spark, data_dir))


def peak_hour_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact of the late-morning peak and overall load on each group's service level."""
    return service_level.peak_hour_sla(read_enriched_calls(spark, data_dir))


def sla_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's runs of consecutive hours below the service-level target."""
    return service_level.find_sla_breach_episodes(read_enriched_calls(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, tail percentiles and maximum of each duration, per group."""
    return percentiles.duration_percentiles(read_enriched_calls(spark, data_dir))


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak call concurrency and the total time at that peak, per group and clock hour."""
    return capacity.compute_peak_concurrent_calls(read_enriched_calls(spark, data_dir))


def staffing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return talk time relative to scheduled agent time, per group and clock hour."""
    shifts_df = read_dataset(spark, data_dir, "agent_shifts")
    return capacity.compute_staffing_occupancy(
        read_enriched_calls(spark, data_dir), shifts_df
    )


def agents_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum agent count required to meet the service-level target, per group and clock hour."""
    return capacity.compute_required_agents(read_enriched_calls(spark, data_dir))


def staffing_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's understaffed hours and the number of additional agents required."""
    shifts_df = read_dataset(spark, data_dir, "agent_shifts")
    return capacity.staffing_shortfall(read_enriched_calls(spark, data_dir), shifts_df)
