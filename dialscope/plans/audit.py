"""Audit log with one row per load, stored in the `load_audit` table of the target table's namespace."""

from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialscope.sources import catalog

AUDIT_TABLE = "load_audit"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

_SCHEMA = (
    "load_no int, table_name string, source string, started_at timestamp, load_status string, "
    "source_rows bigint, table_rows bigint, table_bytes bigint, duration_sec double, "
    "error_text string, text_fallback boolean, fallback_reason string"
)


@dataclass
class LoadRecord:
    """Audit record for one load. `table_rows` and `table_bytes` are measured after the load, even if it failed."""

    table_name: str
    source: str
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    load_status: str = FAILED
    source_rows: int | None = None
    table_rows: int = 0
    table_bytes: int = 0
    duration_sec: float = 0.0
    error_text: str | None = None
    text_fallback: bool = False
    fallback_reason: str | None = None


def read_audit_log(spark: SparkSession, namespace: str) -> DataFrame:
    """Read a namespace's audit log, creating the table if needed. `load_no` numbers the loads from 1."""
    catalog.ensure_table(spark, f"{namespace}.{AUDIT_TABLE}", _SCHEMA)
    return spark.table(catalog.sql_name(f"{namespace}.{AUDIT_TABLE}"))


def record_load(spark: SparkSession, record: LoadRecord) -> None:
    """Append a load record to the audit log in the target table's namespace."""
    namespace = catalog.namespace_of(spark, record.table_name)
    (last_load_no,) = read_audit_log(spark, namespace).agg(F.max("load_no")).first()
    row = {"load_no": (last_load_no or 0) + 1, **asdict(record)}
    catalog.append_rows(
        spark.createDataFrame(pa.Table.from_pylist([row]), _SCHEMA),
        f"{namespace}.{AUDIT_TABLE}",
    )
