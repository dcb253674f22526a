"""Queries for the KPI view, the dashboard breakdowns and the daily report's KPI tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, weekday

from dialscope.operators import kpi_view, kpis, traffic
from dialscope.operators.duplicates import aggregate_with_distinct_keys
from dialscope.operators.treatment import transform_records
from dialscope.plans.publication import publish_view
from dialscope.plans.reports import (
    build_reports,
    build_report_index,
    summarise_calls,
    write_reports,
)
from dialscope.queries.inputs import (
    read_call_aggregates,
    read_records_with_start,
    read_enriched_calls,
)
from dialscope.schema import GROUP_COLUMN, NO_OUTCOME, OUTCOME_COLUMN
from dialscope.scratch import new_scratch_path
from dialscope.sources import catalog
from dialscope.sources.datasets import read_dataset


def _read_as_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_view.as_bronze(read_enriched_calls(spark, data_dir))


def call_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, answer rate, service level and durations per date, hour, group and outcome. Writes no output."""
    return kpi_view.kpi_view(_read_as_bronze(spark, data_dir))


def publish_kpi_view(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Write the calls to a bronze table and publish `call_kpis` as a view over it."""
    namespace = namespace or catalog.new_namespace(spark, "kpis")
    catalog.replace_table(_read_as_bronze(spark, data_dir), f"{namespace}.calls")
    return publish_view(spark, f"{namespace}.calls", f"{namespace}.call_kpis")


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for every combination of date, hour, group and outcome, including the grand total."""
    return kpi_view.kpi_cube(call_kpis(spark, data_dir))


def kpi_filtered_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per hour and group for Monday to Friday, excluding calls labelled `NO_OUTCOME`."""
    predicate = (weekday("data") < 5) & ~col(OUTCOME_COLUMN).eqNullSafe(NO_OUTCOME)
    return kpi_view.kpi_rollup(
        call_kpis(spark, data_dir), by=["hora", GROUP_COLUMN], where=predicate
    )


def kpis_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, answer rate, service levels and mean durations per hour of day."""
    return kpis.compute_kpis_by_hour(read_call_aggregates(spark, data_dir, "hora"))


def kpis_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, answer rate, service levels and mean durations per resource group."""
    return kpis.compute_kpis_by_group(
        read_call_aggregates(spark, data_dir, GROUP_COLUMN)
    )


def kpis_by_hour_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and answer rate per hour of day and resource group."""
    return kpis.compute_kpis_by_hour_group(
        read_call_aggregates(spark, data_dir, "hora", GROUP_COLUMN)
    )


def disposition_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of calls by outcome."""
    return kpis.disposition_share(read_call_aggregates(spark, data_dir, OUTCOME_COLUMN))


def disposition_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of calls by outcome within each hour."""
    return kpis.disposition_share_by_hour(
        read_call_aggregates(spark, data_dir, "hora", OUTCOME_COLUMN)
    )


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of overall KPIs: calls, distinct keys, answered calls, service levels and mean durations."""
    return kpis.compute_overall_kpis(
        aggregate_with_distinct_keys(read_enriched_calls(spark, data_dir))
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the executive summary, with a pass or warning status for each metric."""
    return kpis.executive_summary(read_call_aggregates(spark, data_dir))


def write_report_tables(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the eight reports for the raw records and return an index of their rows with each row's stored position."""
    folder = output_path or new_scratch_path(spark, "reports")
    records = read_records_with_start(spark, data_dir)
    write_reports(
        spark,
        build_reports(records, *summarise_calls(transform_records(records))),
        folder,
    )
    return build_report_index(spark, folder)


def group_volume_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank groups by volume within each date, with the share of traffic handled by the top groups."""
    return traffic.group_volume_ranking(read_enriched_calls(spark, data_dir))


def daily_group_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per group, with rolling seven-day metrics and week-over-week change."""
    return traffic.daily_group_trend(read_enriched_calls(spark, data_dir))


def human_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many calls reached a person versus a machine, per date and group."""
    codes = read_dataset(spark, data_dir, "disposition_codes")
    return traffic.human_contact_rate(read_enriched_calls(spark, data_dir), codes)
