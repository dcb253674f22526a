"""Tables maintained by incremental merges: the latest call versions and the KPI aggregates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    md5,
    struct,
    substring,
)

from dialscope.functions.times import HOUR, interval_literal
from dialscope.operators.cells import METRIC_EXPRS, sum_additive_columns
from dialscope.operators.duplicates import VERSION_ORDER_FIELDS, get_latest_versions
from dialscope.operators.kpi_view import VIEW_COLUMNS, VIEW_KEYS, as_bronze, kpi_cells
from dialscope.operators.skew import SkewAwareLookup
from dialscope.operators.treatment import enrich
from dialscope.schema import CALL_SCHEMA, KEY_FIELDS, RECORD_FIELDS
from dialscope.scratch import checkpoint
from dialscope.sources.partitioned import (
    AppendTable,
    MergeTable,
    collect_distinct_values,
)

# Call IDs are sequential, so a batch spans only a few ID ranges (runs). Ranges are assigned to buckets round-robin.
IDS_PER_RUN = 2**12
BUCKETS = 4096

_KPI_SCHEMA = (
    "data date, hora int, resourcegroupdesc string, disposition_desc string, "
    "total_chamadas bigint, atendidas bigint, nao_atendidas bigint, taxa_atendimento double, "
    "sla_30_total bigint, sla_15_total bigint, sla_15_rate double, sla_30_rate double, "
    "ring_total double, qtd_ring bigint, talk_total double, qtd_talk bigint, "
    "ring_medio double, talk_medio double, duracao_media double, "
    "duracao_total double, qtd_duracao bigint, late_rows bigint"
)


class CurrentCalls:
    """Stores the latest version of each dial attempt and quarantines records with an incomplete key.

    The table is partitioned by segment: the keys that one batch inserts into one bucket. Inserts are therefore
    append-only, and a segment is rewritten only when one of its keys is updated. Choose `ids_per_run` so that a
    batch spans a few dozen ID ranges; it must not change for a given folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, ids_per_run: int = IDS_PER_RUN
    ):
        self.ids_per_run = ids_per_run
        self._current = MergeTable(
            spark, f"{folder}/current", f"{CALL_SCHEMA}, segment string", "segment"
        )
        self._keyless = AppendTable(spark, f"{folder}/keyless", CALL_SCHEMA)

    def upsert(self, batch_id: str, calls: DataFrame) -> None:
        """Insert new keys and update those with a newer version. Idempotent and independent of batch order."""
        self._keyless.append(
            batch_id, calls.filter(isnull("callid") | isnull("seqnum"))
        )
        if self._current.needs(batch_id):
            changes = checkpoint(self._changes(batch_id, calls))
            affected_segments = self._current.read_partitions(
                collect_distinct_values(changes, "segment")
            )
            self._current.rewrite(
                batch_id,
                affected_segments.join(
                    changes, list(KEY_FIELDS), "left_anti"
                ).unionByName(changes),
            )

    def _changes(self, batch_id: str, calls: DataFrame) -> DataFrame:
        """Return the batch's inserts and updates, each with its target segment."""
        bucket = expr(f"pmod(callid div {self.ids_per_run}, {BUCKETS})")
        buckets = collect_distinct_values(
            calls.select(bucket.alias("bucket")), "bucket"
        )
        existing = self._current.read_matching(
            lambda segment: segment.partition("_")[0] in buckets
        )
        matched = SkewAwareLookup(
            checkpoint(calls.select("callid").distinct()), "callid"
        ).attach(existing, "inner")
        version = struct(*VERSION_ORDER_FIELDS)
        new_segment = concat_ws("_", bucket, substring(md5(lit(batch_id)), 1, 12))
        return (
            get_latest_versions(calls)
            .join(
                matched.select(*KEY_FIELDS, "segment", version.alias("stored")),
                list(KEY_FIELDS),
                "left",
            )
            .filter(isnull("stored") | (version > col("stored")))
            .select(*RECORD_FIELDS, coalesce("segment", new_segment).alias("segment"))
        )

    def read(self) -> DataFrame:
        """Return the latest typed call for each key."""
        return self._current.read().drop("segment")

    def quarantined(self) -> DataFrame:
        """Return the records quarantined for a null call ID or attempt number."""
        return self._keyless.read()


def is_on_time() -> Column:
    """Return whether the dialer inserted the call within an hour of its start; false if either timestamp is null."""
    return coalesce(
        col("callinsertdt") <= col("callstartdt") + interval_literal(HOUR), lit(False)
    )


class KpiTable:
    """Materialized KPI view. New calls are merged into the aggregates without rereading historical calls."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, _KPI_SCHEMA, "data")

    def add(self, batch_id: str, calls: DataFrame, late: bool = False) -> None:
        """Merge a batch of typed calls idempotently. If `late` is set, they also count towards `late_rows`."""
        aggregates = kpi_cells(as_bronze(enrich(calls)))
        late_rows = col("total_chamadas") if late else lit(0)
        self._table.merge(
            batch_id, aggregates.withColumn("late_rows", late_rows), self._combine
        )

    @staticmethod
    def _combine(aggregates: DataFrame) -> DataFrame:
        merged = aggregates.groupBy(*VIEW_KEYS).agg(
            *sum_additive_columns(aggregates), F.sum("late_rows").alias("late_rows")
        )
        return merged.withColumns(
            {
                name: expr(METRIC_EXPRS[name])
                for name in VIEW_COLUMNS
                if name in METRIC_EXPRS
            }
        )

    def read(self) -> DataFrame:
        """Return the KPI view's columns plus `late_rows`."""
        return self._table.read().select(*VIEW_COLUMNS, "late_rows")
