"""Streaming jobs for export ingestion, deduplication and late-record routing."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    to_date,
)

from dialscope.functions.ratios import first_matching_label, safe_ratio
from dialscope.functions.times import HOUR, floor_time, interval_literal, slot_index
from dialscope.operators.treatment import transform_records
from dialscope.schema import CALL_SCHEMA, RECORD_FIELDS, ENRICHED_SCHEMA
from dialscope.sources.exports import (
    extract_records_excluding_files,
    split_lines,
    unreadable_files,
)
from dialscope.sources.partitioned import (
    AppendTable,
    collect_distinct_values,
    is_any_of,
)
from dialscope.streaming.job import StreamJob, read_export_stream


class CallIngestionJob(StreamJob):
    """Transforms incoming hourly exports and appends them to the enriched table, skipping unreadable files."""

    columns = ("file_name", "line")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = AppendTable(
            spark, f"{folder}/treated", f"file_name string, {ENRICHED_SCHEMA}", "data"
        )

    def watch(self, input_folder: str, files_per_batch: int | None = None) -> DataFrame:
        return read_export_stream(self.spark, input_folder, files_per_batch)

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        self._table.append(
            batch_id,
            transform_records(
                extract_records_excluding_files(
                    split_lines(batch_df), unreadable_files(batch_df)
                )
            ),
        )

    def result(self) -> DataFrame:
        return self._table.read()


class CallDeduplicationJob(StreamJob):
    """Drops exact duplicates, however late they arrive. All corrected versions of a record are retained.

    A duplicate has the same dialer insert hour as its original. Records arrive roughly in insert order,
    even for old calls, so each batch is compared with only a few hours of existing data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{CALL_SCHEMA}, stamp_hour bigint, stamp_date date"
        self._table = AppendTable(spark, f"{folder}/calls", schema, "stamp_date")

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        record_ts = coalesce("callinsertdt", "callstartdt")
        incoming_df = batch_df.withColumns(
            {
                "stamp_hour": slot_index(record_ts, HOUR),
                "stamp_date": to_date(record_ts),
            }
        )
        same_dates_df = self._table.read_other_batches(
            batch_id, collect_distinct_values(incoming_df, "stamp_date")
        )
        same_hours_df = same_dates_df.filter(
            is_any_of("stamp_hour", collect_distinct_values(incoming_df, "stamp_hour"))
        )
        existing_df = same_hours_df.withColumn("seen", lit(True))
        # Unlike an anti join, groupBy collapses large numbers of duplicates map-side, before the shuffle.
        grouped = (
            incoming_df.withColumn("seen", lit(False))
            .unionByName(existing_df)
            .groupBy(*incoming_df.columns)
        )
        self._table.append(
            batch_id, grouped.agg(bool_or("seen").alias("seen")).filter("NOT seen")
        )

    def result(self) -> DataFrame:
        return self._table.read().select(*RECORD_FIELDS)


class LateRecordRoutingJob(StreamJob):
    """Closes each hourly window after a grace period and routes late records to a side table.

    Lateness is based on the dialer's insert time rather than processing time, so routing is
    deterministic on replay.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grace_period: timedelta = HOUR
    ):
        super().__init__(spark, folder)
        self.grace = grace_period
        schema = f"{CALL_SCHEMA}, hour_start timestamp_ntz, timing string, data date"
        self.main = AppendTable(spark, f"{folder}/main", schema, "data")
        self.side = AppendTable(spark, f"{folder}/side", schema, "timing")

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        is_on_time = col("callinsertdt") < col("hour_start") + interval_literal(
            HOUR + self.grace
        )
        labeled_df = batch_df.withColumn(
            "hour_start", floor_time("callstartdt", HOUR)
        ).withColumns(
            {
                "timing": first_matching_label(
                    {"on_time": is_on_time, "late": ~is_on_time}, "untimed"
                ),
                "data": to_date("callstartdt"),
            }
        )
        self.main.append(batch_id, labeled_df.filter("timing = 'on_time'"))
        self.side.append(batch_id, labeled_df.filter("timing <> 'on_time'"))

    def result(self) -> DataFrame:
        """Return hourly row counts by `timing`, with the answer rate at window close and the final answer rate."""
        is_on_time = col("timing") == "on_time"
        is_answered = isnotnull("answerdt")
        return (
            self.main.read()
            .unionByName(self.side.read())
            .groupBy("hour_start")
            .agg(
                *(
                    count_if(col("timing") == name).alias(f"{name}_rows")
                    for name in ("on_time", "late", "untimed")
                ),
                safe_ratio(
                    count_if(is_on_time & is_answered), count_if(is_on_time)
                ).alias("closed_answer_rate"),
                safe_ratio(count_if(is_answered), count("*")).alias(
                    "final_answer_rate"
                ),
            )
        )
