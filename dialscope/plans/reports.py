"""Build, write and read the eight report tables for a delivery."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from dialscope.operators import anomalies, kpis
from dialscope.operators.cells import aggregate_calls
from dialscope.operators.duplicates import aggregate_with_distinct_keys
from dialscope.operators.frames import union_all
from dialscope.operators.profiling import profile_columns
from dialscope.operators.quality import quality_report
from dialscope.schema import GROUP_COLUMN, OUTCOME_COLUMN, RECORD_FIELDS
from dialscope.scratch import checkpoint
from dialscope.session import run_concurrently
from dialscope.sources.csv_files import read_csv, write_csv, write_parquet


@dataclass(frozen=True)
class ReportLayout:
    """A report's label column, amount column and sort expressions (prefixed with `-` for descending).

    A report without sort expressions is derived from a single row and keeps its original row order.
    """

    label: str | None
    amount: str
    order: tuple[str, ...] = ()


REPORT_LAYOUTS = {
    "executive_summary": ReportLayout("metrica", "valor"),
    "quality_report": ReportLayout("metrica", "valor"),
    "column_profile": ReportLayout(
        "coluna",
        "valores_preenchidos",
        (f"find_in_set(coluna, '{','.join(RECORD_FIELDS)}')",),
    ),
    "hour_anomalies": ReportLayout(None, "total_chamadas", ("hora",)),
    "group_anomalies": ReportLayout(
        GROUP_COLUMN, "total_chamadas", ("-total_chamadas", GROUP_COLUMN)
    ),
    "hour_group_anomalies": ReportLayout(
        GROUP_COLUMN, "total_chamadas", (GROUP_COLUMN, "hora")
    ),
    "disposition_share": ReportLayout(
        OUTCOME_COLUMN, "total_chamadas", ("-total_chamadas", OUTCOME_COLUMN)
    ),
    "disposition_share_by_hour": ReportLayout(
        OUTCOME_COLUMN, "total_chamadas", ("hora", "-total_chamadas", OUTCOME_COLUMN)
    ),
}


def summarise_calls(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return checkpointed aggregates of enriched calls by hour, group and outcome, and totals with a distinct key count."""
    aggregates = checkpoint(
        aggregate_calls(calls, "hora", GROUP_COLUMN, OUTCOME_COLUMN)
    )
    return aggregates, aggregate_with_distinct_keys(calls, cells=aggregates)


def build_reports(
    records: DataFrame, aggregates: DataFrame, totals: DataFrame
) -> dict[str, DataFrame]:
    """Build all reports from raw records and the `summarise_calls` output for the corresponding enriched calls."""
    return {
        "executive_summary": kpis.executive_summary(aggregates),
        "quality_report": quality_report(totals),
        "column_profile": profile_columns(records),
        "hour_anomalies": anomalies.hour_anomalies(aggregates),
        "group_anomalies": anomalies.group_anomalies(aggregates),
        "hour_group_anomalies": anomalies.hour_group_anomalies(aggregates),
        "disposition_share": kpis.disposition_share(aggregates),
        "disposition_share_by_hour": kpis.disposition_share_by_hour(aggregates),
    }


def order_report(report: DataFrame, name: str) -> DataFrame:
    """Sort a report by its layout's sort expressions, nulls last."""
    sort_columns = [
        F.expr(expr).asc_nulls_last() for expr in REPORT_LAYOUTS[name].order
    ]
    return report.orderBy(*sort_columns) if sort_columns else report


def write_reports(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    folder: str,
    as_csv: bool = False,
) -> None:
    """Sort each report and write it to `<folder>/<name>`, overwriting existing output."""
    write = write_csv if as_csv else write_parquet
    run_concurrently(
        spark,
        *(
            partial(write, order_report(reports[name], name), f"{folder}/{name}")
            for name in reports
        ),
    )


def read_report(
    spark: SparkSession, folder: str, name: str, as_csv: bool = False
) -> DataFrame:
    """Read a report written by `write_reports`. CSV columns are all read as strings."""
    return (
        read_csv(spark, f"{folder}/{name}")
        if as_csv
        else spark.read.parquet(f"{folder}/{name}")
    )


def build_report_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored position, hour, label and amount of every row in a folder's Parquet reports."""

    def read_index_entries(name: str, layout: ReportLayout) -> DataFrame:
        report = read_report(spark, folder, name)
        return report.selectExpr(
            f"'{name}' AS report",
            "struct(_metadata.file_name, _metadata.row_index) AS stored_at",
            f"CAST({'hora' if 'hora' in report.columns else 'NULL'} AS INT) AS hora",
            f"CAST({layout.label or 'NULL'} AS STRING) AS label",
            f"CAST({layout.amount} AS DOUBLE) AS amount",
        )

    entries = union_all(
        read_index_entries(name, layout) for name, layout in REPORT_LAYOUTS.items()
    )
    ordinal = (
        row_number()
        .over(Window.partitionBy("report").orderBy("stored_at"))
        .cast("bigint")
    )
    return entries.select("report", ordinal.alias("ordinal"), "hora", "label", "amount")
