"""Queries that detect volume anomalies and low answer rates."""

from pyspark.sql import DataFrame, SparkSession

from dialscope.operators import anomalies, peeling
from dialscope.queries.inputs import read_call_aggregates
from dialscope.schema import GROUP_COLUMN
from dialscope.scratch import checkpoint


def hour_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs per hour of day, with volume and answer rate anomaly flags."""
    return anomalies.hour_anomalies(read_call_aggregates(spark, data_dir, "hora"))


def group_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs per resource group, with volume and answer rate anomaly flags."""
    return anomalies.group_anomalies(
        read_call_aggregates(spark, data_dir, GROUP_COLUMN)
    )


def hour_group_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's busy hours, flagging answer rates far below those of the group's other hours."""
    return anomalies.hour_group_anomalies(
        read_call_aggregates(spark, data_dir, "hora", GROUP_COLUMN)
    )


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours, groups and (hour, group) pairs that were scored and flagged."""
    return anomalies.count_anomalies(
        checkpoint(read_call_aggregates(spark, data_dir, "hora", GROUP_COLUMN))
    )


def daily_hour_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous hours within each date."""
    return anomalies.daily_hour_anomalies(
        read_call_aggregates(spark, data_dir, "data", "hora")
    )


def hourly_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: hours with an answer rate far below the same hour's baseline over the previous two weeks."""
    return anomalies.hourly_baseline_anomalies(
        read_call_aggregates(spark, data_dir, "data", "hora")
    )


def peeled_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively detect dates with anomalous volume per group and hour, including those masked by larger outliers."""
    return peeling.detect_iterative_volume_anomalies(
        read_call_aggregates(spark, data_dir, GROUP_COLUMN, "hora", "data")
    )
