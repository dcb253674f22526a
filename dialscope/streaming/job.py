"""Stream sources and the base class that handles checkpointing and execution for all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from dialscope.schema import RECORD_FIELDS
from dialscope.sources.datasets import SCHEMAS
from dialscope.sources.exports import scan_lines


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def read_dataset_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` using the schema of the named input table."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(folder)
    )


def read_export_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the export files in `folder`. Each file must be added atomically."""
    return scan_lines(_create_stream_reader(spark, files_per_batch), folder)


class StreamJob(ABC):
    """Base class for jobs that incrementally apply a stream to tables under `folder`.

    The checkpoint shares that directory, so it is retained, moved or deleted together with the tables. Spark
    replays an incomplete micro-batch with the same ID, and the tables commit each ID exactly once.
    """

    # The job's input table and the columns to read from it.
    dataset = "cdr_calls"
    columns: Sequence[str] = RECORD_FIELDS

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output for all rows processed so far, independent of arrival order and batching."""

    def watch(self, input_folder: str, files_per_batch: int | None = None) -> DataFrame:
        """Return the job's file-based input stream. Any stream with the same columns can be used instead."""
        return read_dataset_stream(
            self.spark, input_folder, self.dataset, files_per_batch
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a `trigger_interval` such as `1 minute`, it stops once caught up."""
        writer = stream_df.select(*self.columns).writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(
            lambda batch_df, batch_id: self.apply(str(batch_id), batch_df)
        ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()
