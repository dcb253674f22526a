"""Streaming jobs that maintain KPI aggregates, SLA alerts and per-file data quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, to_date

from dialscope.operators.cells import metric_column, roll_up
from dialscope.operators.quality import (
    FILE_CHECKS,
    compute_file_quality,
    merge_file_quality,
)
from dialscope.operators.service_level import is_sla_breached, aggregate_sliding_windows
from dialscope.operators.treatment import enrich
from dialscope.plans.merges import KpiTable
from dialscope.schema import GROUP_COLUMN, to_ddl
from dialscope.sources.partitioned import MergeTable
from dialscope.streaming.job import StreamJob


class KpiAggregationJob(StreamJob):
    """Maintains the dashboard's KPI aggregates. Late-arriving calls are aggregated by their start time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = KpiTable(spark, f"{folder}/cells")

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        self._table.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._table.read().drop("late_rows")


class SlaAlertJob(StreamJob):
    """Tracks each group's 15-second service level and alert flag over one-hour windows sliding every 15 minutes.

    Late-arriving calls update their windows and can either raise or clear an alert.
    """

    _SCHEMA = (
        "resourcegroupdesc string, period_start timestamp_ntz, total_chamadas bigint, atendidas bigint, "
        "sla_15_total bigint, sla_15_rate double, alert boolean, data date"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = MergeTable(spark, f"{folder}/alerts", self._SCHEMA, "data")

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        windows_df = aggregate_sliding_windows(enrich(batch_df)).withColumn(
            "data", to_date("period_start")
        )
        self._table.merge(batch_id, windows_df, self._combine)

    @staticmethod
    def _combine(windows_df: DataFrame) -> DataFrame:
        merged_df = roll_up(windows_df, "data", GROUP_COLUMN, "period_start")
        return merged_df.select(
            "*", metric_column("sla_15_rate"), is_sla_breached().alias("alert")
        )

    def result(self) -> DataFrame:
        stored_df = self._table.read().drop("data")
        return stored_df.toDF(
            GROUP_COLUMN,
            "period_start",
            "calls",
            "answered",
            "sla_15",
            "sla_rate",
            "alert",
        )


class FileQualityJob(StreamJob):
    """Tracks counts of dropped raw records and missing critical values per export file."""

    dataset = "cdr_text"
    columns = ("file_name", "callstartdt", "callid", "callenddt", "wrapenddt")

    _BUCKETS = 8
    _SCHEMA = f"file_name string, {to_ddl(dict.fromkeys(FILE_CHECKS, 'bigint'))}, severidade string, bucket int"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = MergeTable(spark, f"{folder}/quality", self._SCHEMA, "bucket")

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        bucket = pmod(F.hash("file_name"), self._BUCKETS)
        counts_df = compute_file_quality(batch_df).withColumn("bucket", bucket)
        self._table.merge(
            batch_id,
            counts_df,
            lambda df: merge_file_quality(df).withColumn("bucket", bucket),
        )

    def result(self) -> DataFrame:
        return self._table.read().drop("bucket")
