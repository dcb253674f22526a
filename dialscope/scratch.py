"""Helpers that persist intermediate results to shared storage so they survive executor loss."""

import logging
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from dialscope.folders import Folder

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory: `spark.checkpoint.dir`, or else the SparkContext's checkpoint directory.

    If neither is set, use a temporary directory in local mode and raise RuntimeError otherwise.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="dialscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so that downstream consumers do not each rescan the source."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write `df` as Parquet to `path` (a new scratch path by default) and read it back.

    Overwrites a previous result at `path`. Raises FileExistsError if the path contains anything else.
    """
    path = path or new_scratch_path(df.sparkSession, label)
    Folder(df.sparkSession, path).require_replaceable(".parquet")
    df.write.parquet(path, mode="overwrite")
    log.info("Stored %s at %s", label, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Context manager for temporary Parquet tables, stored in a new directory that is deleted on exit.

    Prefer this to `checkpoint` for wide data, which benefits from compression and column pruning, and in
    loops, where checkpoints would propagate growing size estimates from one iteration to the next.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._folder = Folder(spark, new_scratch_path(spark, label))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.file_system.delete(self._folder.hadoop_path, True)

    def new_path(self) -> str:
        """Return a unique path inside the workspace."""
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` to the workspace as Parquet and read it back."""
        path = self.new_path()
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
