"""The publish job and the daily pipeline that runs the transform, load and publish jobs in sequence."""

from pyspark.sql import DataFrame, SparkSession

from dialscope.operators.kpi_view import kpi_view_sql
from dialscope.plans.bronze import load_bronze
from dialscope.plans.treatment import DEFAULT_OPTIONS, TransformOptions, run_transform
from dialscope.sources import catalog


def publish_view(spark: SparkSession, bronze_table: str, view: str) -> DataFrame:
    """Create or replace the KPI view and return it. The view is not materialized, so it reflects table reloads."""
    catalog.replace_view(
        spark, view, kpi_view_sql(catalog.sql_name(bronze_table)), reads=[bronze_table]
    )
    return spark.table(catalog.sql_name(view))


def run_pipeline(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    bronze_table: str,
    view: str,
    options: TransformOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Transform the hourly exports, load the bronze table, then publish and return the KPI view.

    Each job reads only the previous job's output, and a failure stops the downstream jobs. Every job
    overwrites its own output, so rerun the pipeline to recover from a failure.
    """
    transform_result = run_transform(spark, input_folder, output_folder, options)
    load_bronze(spark, transform_result.treated_csv, bronze_table)
    return publish_view(spark, bronze_table, view)
