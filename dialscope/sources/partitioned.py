"""Partitioned Parquet tables with exactly-once batch writes.

Tables are plain directories that any Parquet reader can open. All writes use Spark's partition
overwrite, so a batch rewrites only the affected partitions. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.types import StructType

from dialscope.folders import Folder
from dialscope.functions.names import sql_text
from dialscope.scratch import checkpoint

# Partition values are strings, as in their directory names, because Python dates do not cover Spark's date range.
PartitionValue = str | None

# Spark's placeholder for a null partition value in a directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet directory, returning an empty DataFrame if it does not exist."""
    paths = [path] if Folder(spark, path).exists() else []
    return spark.read.schema(schema).parquet(*paths)


def collect_distinct_values(df: DataFrame, name: str) -> set[PartitionValue]:
    """Collect a column's distinct values as strings. Use only on low-cardinality columns, such as dates or buckets."""
    return {
        value
        for (value,) in df.select(name)
        .distinct()
        .selectExpr(f"string({name})")
        .collect()
    }


def _to_sql_literal(value: PartitionValue) -> str:
    return "NULL" if value is None else sql_text(value)


def is_any_of(name: str, values: Collection[PartitionValue]) -> Column:
    """Build an IN predicate for values from `collect_distinct_values`. Unlike `isin`, it can match null."""
    in_predicate = expr(
        f"{name} IN ({', '.join(map(_to_sql_literal, values)) or 'NULL'})"
    )
    return in_predicate | isnull(name) if None in values else in_predicate


class CommitLog:
    """A persistent set of names, stored as one empty marker file per name."""

    _PREFIX = "entry-"

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def __contains__(self, name: str) -> bool:
        return self._folder.holds(self._PREFIX + quote(name, safe=""))

    def add(self, name: str) -> None:
        """Record a name."""
        self._folder.touch(self._PREFIX + quote(name, safe=""))

    def names(self) -> set[str]:
        """Return all recorded names."""
        files = self._folder.names()
        return {
            unquote(file.removeprefix(self._PREFIX))
            for file in files
            if file.startswith(self._PREFIX)
        }


class PartitionedTable:
    """A partitioned Parquet table with a fixed schema and a log of committed batches (`done`)."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.done = CommitLog(spark, f"{path}/_done")

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame before the first write."""
        return read_folder(self.spark, self.path, self.schema).select(
            *self.schema.names
        )

    def read_partitions(self, values: Collection[PartitionValue]) -> DataFrame:
        """Read rows whose first partition column is in `values`, without listing files in other partitions."""
        path_values = {_NULL_PARTITION if value is None else value for value in values}
        return self.read_matching(path_values.__contains__)

    def read_after(self, cutoff_date: str) -> DataFrame:
        """Read rows whose first partition column is later than `cutoff_date`."""
        return self.read_matching(
            lambda value: value != _NULL_PARTITION and value > cutoff_date
        )

    def read_matching(self, predicate: Callable[[str], bool]) -> DataFrame:
        """Read rows whose first partition column, as a string, satisfies `predicate`."""
        prefix = f"{self.partition_by[0]}="
        partition_dirs = [
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith(prefix)
        ]
        paths = [
            f"{self.path}/{name}"
            for name in partition_dirs
            if predicate(name.removeprefix(prefix))
        ]
        options = {"basePath": self.path} if paths else {}
        return (
            self.spark.read.schema(self.schema)
            .options(**options)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others unchanged.

        Rebalancing writes each small partition as one file and spreads large ones across multiple tasks.
        """
        rebalanced_df = df.to(self.schema).hint("rebalance", *self.partition_by)
        writer = rebalanced_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=self.partition_by)

    def clear_partition(self, *values: PartitionValue) -> None:
        """Truncate the partition identified by `values`."""
        view_name = f"table_{uuid.uuid4().hex}"
        spec = ", ".join(
            f"{name} = {_to_sql_literal(value)}"
            for name, value in zip(self.partition_by, values)
        )
        empty_sql = f"SELECT {', '.join('NULL' for name in self.schema.names if name not in self.partition_by)} LIMIT 0"
        reader = self.spark.read.schema(self.schema).option(
            "partitionOverwriteMode", "static"
        )
        reader.parquet(self.path).createTempView(view_name)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE {view_name} PARTITION ({spec}) {empty_sql}"
            )
        finally:
            self.spark.catalog.dropTempView(view_name)


class AppendTable(PartitionedTable):
    """An append-only table. Each batch has its own partitions, so a retry overwrites the previous attempt."""

    def __init__(self, spark: SparkSession, path: str, schema: str, *partition_by: str):
        super().__init__(
            spark, path, f"{schema}, batch string", [*partition_by, "batch"]
        )

    def read(self) -> DataFrame:
        return super().read().drop("batch")

    def read_other_batches(
        self, batch_id: str, values: Collection[PartitionValue]
    ) -> DataFrame:
        """Read the given partitions, excluding rows written by an incomplete attempt of this batch."""
        return (
            self.read_partitions(values).filter(col("batch") != batch_id).drop("batch")
        )

    def write(self, batch_id: str, df: DataFrame) -> None:
        """Write a batch without marking it as committed."""
        self.overwrite_partitions(df.withColumn("batch", lit(batch_id)))

    def append(self, batch_id: str, df: DataFrame) -> bool:
        """Write and commit a batch unless it is already committed. Return whether it was written."""
        if batch_id in self.done:
            return False
        self.write(batch_id, df)
        self.done.add(batch_id)
        return True


class CompactingLog(PartitionedTable):
    """An append log that is compacted every `span` batches.

    Batches are written to a ring buffer of `span + 1` partitions, so no step overwrites its own input
    and old partitions need no cleanup. The span must not change for an existing table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, span: int):
        super().__init__(spark, path, f"{schema}, step bigint, slot int", ["slot"])
        self.span = span

    def read(self) -> DataFrame:
        """Read the latest compaction and all batches committed since."""
        num_committed = len(self.done.names())
        steps = range(max(num_committed - 1, 0) // self.span * self.span, num_committed)
        stored_df = self.read_partitions(
            [str(step % (self.span + 1)) for step in steps]
        )
        return stored_df.filter(
            col("step").between(steps.start, num_committed - 1)
        ).drop("step", "slot")

    def append(
        self, batch_id: str, df: DataFrame, compact_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append a batch idempotently, compacting the log when due."""
        if batch_id in (committed_ids := self.done.names()):
            return
        step = len(committed_ids)
        if step and step % self.span == 0:
            df = checkpoint(compact_fn(self.read().unionByName(df)))
        self.overwrite_partitions(
            df.withColumns({"step": lit(step), "slot": lit(step % (self.span + 1))})
        )
        self.done.add(batch_id)


class MergeTable(PartitionedTable):
    """A table that rewrites partitions by merging their existing rows with each batch.

    Repeating a merge would double-count the batch, and an interrupted write would leave a mix of old and
    new partitions. The new partitions are therefore fully staged first; recovery republishes the staged
    data instead of recomputing it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_col: str):
        super().__init__(spark, path, schema, [partition_col])
        self.partition = partition_col
        self._staging = f"{path}/_staging"
        self._staged = CommitLog(spark, f"{self._staging}/_batch")
        self._vacated = CommitLog(spark, f"{self._staging}/_vacated")

    def needs(self, batch_id: str) -> bool:
        """Complete any interrupted rewrite, then return whether the batch still needs to be applied."""
        for staged_id in self._staged.names():
            if staged_id not in self.done:
                self._publish(staged_id)
        return batch_id not in self.done

    def rewrite(
        self, batch_id: str, df: DataFrame, replacing: Collection[str] = ()
    ) -> None:
        """Apply a batch by overwriting the partitions present in `df`. Call only if `needs` returned True.

        Existing partitions listed in `replacing` are truncated if `df` has no rows for them.
        """
        df.to(self.schema).write.parquet(self._staging, mode="overwrite")
        if replacing:
            stale_partitions = set(replacing) - collect_distinct_values(
                self._staged_rows(), self.partition
            )
            for value in collect_distinct_values(
                self.read_partitions(stale_partitions), self.partition
            ):
                self._vacated.add(value)
        self._staged.add(batch_id)
        self._publish(batch_id)

    def merge(
        self,
        batch_id: str,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge a batch idempotently by applying `merge_fn` to the existing and new rows of the affected partitions.

        `incoming_df` is read twice, the first time only for its partition column.
        """
        if self.needs(batch_id):
            existing_df = self.read_partitions(
                collect_distinct_values(incoming_df, self.partition)
            )
            self.rewrite(
                batch_id,
                merge_fn(
                    existing_df.select(*incoming_df.columns).unionByName(incoming_df)
                ),
            )

    def _staged_rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._staging)

    def _publish(self, batch_id: str) -> None:
        self.overwrite_partitions(self._staged_rows())
        for value in self._vacated.names():
            self.clear_partition(value)
        self.done.add(batch_id)
