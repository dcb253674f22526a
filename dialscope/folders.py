"""Directory operations on any file system configured for Spark: local, HDFS or an object store."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether a directory or file exists at the path."""
        return self.file_system.exists(self.hadoop_path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self.file_system.mkdirs(self.hadoop_path)

    def _entries(self) -> Sequence:
        return self.file_system.listStatus(self.hadoop_path) if self.exists() else []

    def names(self) -> list[str]:
        """List file and subdirectory names non-recursively."""
        return [entry.getPath().getName() for entry in self._entries()]

    def file_names(self) -> list[str]:
        """List file names non-recursively, including the empty and hidden files that Spark scans skip."""
        return [
            entry.getPath().getName() for entry in self._entries() if entry.isFile()
        ]

    def require_replaceable(self, suffix: str = "") -> None:
        """Raise FileExistsError if the path contains anything but Spark output with part files ending in `suffix`.

        This prevents data loss from a mistyped output path.
        """
        entries = self._entries()
        spark_output_glob = self.hadoop_path.suffix(
            f"/{{part-*{suffix},_SUCCESS,_temporary}}"
        )
        if entries and len(entries) > len(
            self.file_system.globStatus(spark_output_glob)
        ):
            raise FileExistsError(
                f"{self.path} holds more than an earlier output, and is left alone"
            )

    def total_bytes(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry called `name`."""
        return self.file_system.exists(self.hadoop_path.suffix(f"/{name}"))

    def touch(self, name: str) -> None:
        """Write an empty file, creating the directory if needed."""
        self.file_system.create(self.hadoop_path.suffix(f"/{name}")).close()

    def write_text(self, name: str, text: str) -> None:
        """Write or overwrite a small text file, creating the directory if needed."""
        with closing(
            self.file_system.create(self.hadoop_path.suffix(f"/{name}"))
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        with closing(
            self.file_system.open(self.hadoop_path.suffix(f"/{name}"))
        ) as stream:
            return bytes(stream.readAllBytes()).decode()
