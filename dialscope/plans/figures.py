"""Summary metrics for a transform run, as a single long-format table."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, zeroifnull

from dialscope.operators.anomalies import count_anomalies
from dialscope.operators.frames import union_all
from dialscope.operators.kpis import compute_overall_kpis
from dialscope.operators.quality import get_quality_alerts, quality_report
from dialscope.schema import TIME_FIELDS


def _unpivot_metrics(section: str, df: DataFrame) -> DataFrame:
    """Unpivot every column except `subject` into metric rows labelled with `section`."""
    metrics = [
        col(metric).cast("double").alias(metric)
        for metric in df.columns
        if metric != "subject"
    ]
    wide_df = df.select(lit(section).alias("section"), "subject", *metrics)
    return wide_df.unpivot(["section", "subject"], None, "metric", "amount")


def _compute_file_metrics(
    calls: DataFrame, files: Sequence[str], skipped_files: Sequence[str]
) -> DataFrame:
    files_df = calls.sparkSession.createDataFrame(
        pa.table({"subject": pa.array(files, pa.string())})
    )
    row_counts = calls.groupBy(col("file_name").alias("subject")).count()
    return files_df.join(row_counts, "subject", "left").select(
        "subject",
        zeroifnull("count").alias("kept_rows"),
        col("subject").isin(*skipped_files).alias("skipped"),
    )


def _compute_timestamp_metrics(calls: DataFrame) -> DataFrame:
    counts = [
        struct(lit(name), count(name), count("*") - count(name)) for name in TIME_FIELDS
    ]
    return (
        calls.agg(array(*counts).alias("times"))
        .select(inline("times"))
        .toDF("subject", "validos", "nulos")
    )


def compute_run_metrics(
    calls: DataFrame,
    aggregates: DataFrame,
    totals: DataFrame,
    files: Sequence[str],
    skipped_files: Sequence[str],
) -> DataFrame:
    """Compute row counts per file, timestamp validity, anomaly counts, overall KPIs and quality alerts.

    The result has columns `section`, `subject`, `metric` and `amount`. `calls` must be enriched calls with a
    `file_name` column; `aggregates` and `totals` come from `reports.summarise_calls`.
    """
    anomaly_counts = (
        count_anomalies(aggregates)
        .filter("scope <> 'hora_grupo'")
        .selectExpr("scope AS subject", "flagged")
    )
    alerts = get_quality_alerts(quality_report(totals)).selectExpr(
        "'ALERTS' AS section",
        "severidade AS subject",
        "metrica AS metric",
        "double(valor) AS amount",
    )
    return union_all(
        [
            _unpivot_metrics(
                "FILES", _compute_file_metrics(calls, files, skipped_files)
            ),
            _unpivot_metrics("TIMES", _compute_timestamp_metrics(calls)),
            _unpivot_metrics("ANOMALIES", anomaly_counts),
            _unpivot_metrics(
                "KPIS", compute_overall_kpis(totals).withColumn("subject", lit("all"))
            ),
            alerts,
        ]
    )
