"""The transform job: read a folder of hourly exports and write the enriched CSV, eight reports and run metrics."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct

from dialscope.operators.sampling import sample_rows
from dialscope.operators.treatment import transform_records
from dialscope.plans.figures import compute_run_metrics
from dialscope.plans.reports import build_reports, summarise_calls, write_reports
from dialscope.schema import RECORD_FIELDS
from dialscope.scratch import Workspace
from dialscope.session import run_concurrently
from dialscope.sources.csv_files import write_parquet, write_treated_csv
from dialscope.sources.exports import (
    Delivery,
    list_export_files,
    read_delivery,
    store_delivery,
)


@dataclass(frozen=True)
class TransformOptions:
    """Options for parsing the exports and generating reports.

    `time_formats` lists timestamp formats accepted in addition to ISO, and `multiline` allows line breaks in
    quoted fields. Exact distinct counts make the column profile the most expensive report; `sampled_profile`
    limits it to 10,000 records. Disable `figures` to skip run metrics and write only the enriched CSV and reports.
    """

    time_formats: Sequence[str] = ()
    multiline: bool = False
    csv_reports: bool = False
    sampled_profile: bool = False
    figures: bool = True


@dataclass(frozen=True)
class TransformResult:
    """The output paths of a run and the unreadable export files it skipped."""

    treated_csv: str
    reports_folder: str
    figures_folder: str
    unreadable_files: list[str]


DEFAULT_OPTIONS = TransformOptions()


def _stage_transformed_delivery(
    spark: SparkSession, folder: str, options: TransformOptions, workspace: Workspace
) -> Delivery:
    """Transform and stage the folder's records, keeping the original fields in a `raw` struct."""

    def stage_records(records: DataFrame) -> DataFrame:
        extra_columns = monotonically_increasing_id().alias("record_id"), struct(
            *RECORD_FIELDS
        ).alias("raw")
        return workspace.store(
            transform_records(records.select(*extra_columns, "*"), options.time_formats)
        )

    if not options.multiline:
        return store_delivery(spark, folder, stage_records)
    delivery = read_delivery(spark, folder, multiline=True)
    return Delivery(stage_records(delivery.records), delivery.unreadable_files)


def _write_run_outputs(
    calls: DataFrame,
    input_folder: str,
    result: TransformResult,
    options: TransformOptions,
) -> None:
    spark = calls.sparkSession
    summary = summarise_calls(calls)
    profile_input = (
        sample_rows(calls, "record_id") if options.sampled_profile else calls
    )
    reports = build_reports(profile_input.select("raw.*"), *summary)
    write_tasks = [
        partial(
            write_reports, spark, reports, result.reports_folder, options.csv_reports
        )
    ]
    if options.figures:
        run_metrics = compute_run_metrics(
            calls,
            *summary,
            list_export_files(spark, input_folder),
            result.unreadable_files,
        )
        write_tasks.append(partial(write_parquet, run_metrics, result.figures_folder))
    run_concurrently(spark, *write_tasks)


def run_transform(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    options: TransformOptions = DEFAULT_OPTIONS,
) -> TransformResult:
    """Write `treated`, `reports` and `figures` under `output_folder`, overwriting existing output.

    Unreadable files and data quality issues are reported without failing the run; it fails only if no file can
    be loaded. The input is parsed once into a staging table, from which each output reads the columns it needs.
    """
    with Workspace(spark, "treatment") as workspace:
        delivery = _stage_transformed_delivery(spark, input_folder, options, workspace)
        folders = (
            f"{output_folder}/{name}" for name in ("treated", "reports", "figures")
        )
        calls = delivery.records
        result = TransformResult(*folders, delivery.unreadable_files)
        write_calls = partial(write_treated_csv, calls, result.treated_csv)
        run_concurrently(
            spark,
            write_calls,
            partial(_write_run_outputs, calls, input_folder, result, options),
        )
    return result
