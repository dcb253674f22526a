"""Incremental loads of enriched calls, by batch or by day.

Calls are partitioned by start date, so late-arriving records land in the correct partition and each date can
be overwritten independently.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, to_date

from dialscope.functions.times import DAY, midnight_literal
from dialscope.operators.treatment import enrich
from dialscope.schema import ENRICHED_SCHEMA
from dialscope.scratch import checkpoint
from dialscope.sources.partitioned import (
    AppendTable,
    PartitionedTable,
    collect_distinct_values,
    is_any_of,
)

_UNDATED = "undated"


def get_batch_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the target table for `load_batches`."""
    return AppendTable(spark, path, ENRICHED_SCHEMA, "data")


def load_batches(table: AppendTable, batches: Mapping[str, DataFrame]) -> list[str]:
    """Enrich and append batches of typed calls, and return the IDs of the batches loaded.

    To resume after a failure, rerun with the same batches: completed batches are skipped without being read,
    and a partially written batch is overwritten.
    """
    loaded_ids = []
    for batch_id, calls in batches.items():
        if table.append(batch_id, enrich(calls)):
            loaded_ids.append(batch_id)
    return loaded_ids


def _with_delivery_date(calls: DataFrame) -> DataFrame:
    return calls.withColumn("delivery_date", to_date("callinsertdt"))


class CallHistory:
    """Enriched calls partitioned by start date and `delivery_date`.

    A delivery is the set of records the dialer inserted on one date; records with a null insert date form a
    single undated delivery. Each record maps to exactly one partition, so loading and reprocessing are
    idempotent and can run in any order without creating duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(
            spark,
            path,
            f"{ENRICHED_SCHEMA}, delivery_date date",
            ["data", "delivery_date"],
        )

    def read(self) -> DataFrame:
        """Return the stored calls."""
        return self._table.read()

    def store(self, calls: DataFrame) -> None:
        """Enrich typed calls and overwrite the matching (start date, delivery date) partitions."""
        self._table.overwrite_partitions(enrich(_with_delivery_date(calls)))

    def load_new_deliveries(self, source: DataFrame) -> list[str]:
        """Load the new deliveries from the typed calls in `source` and return their names.

        Pass only complete days, because a loaded date is skipped on later runs. The undated delivery is never
        complete, so it is compared with the stored rows on every run and included in the result if it added any.
        """
        calls = _with_delivery_date(source)
        delivery_dates = collect_distinct_values(calls, "delivery_date")
        new_dates = sorted(delivery_dates - {None} - self._table.done.names())
        if new_dates:
            # Filter on the source column so that predicate pushdown can skip historical data.
            self.store(
                calls.filter(
                    col("callinsertdt") >= midnight_literal(new_dates[0])
                ).filter(is_any_of("delivery_date", new_dates))
            )
        for day in new_dates:
            self._table.done.add(day)
        has_new_undated = None in delivery_dates and self._add_undated(
            enrich(calls.filter(isnull("callinsertdt")))
        )
        return [*new_dates, _UNDATED] if has_new_undated else new_dates

    def _add_undated(self, incoming: DataFrame) -> bool:
        """Merge undated rows into the table and return whether any were added.

        Duplicates are preserved: each row occurs as many times as the greater of its incoming and existing counts.
        """
        existing = self._table.read_partitions(
            collect_distinct_values(incoming, "data")
        ).filter(isnull("delivery_date"))
        new_rows = checkpoint(incoming.select(*existing.columns).exceptAll(existing))
        if affected_dates := collect_distinct_values(new_rows, "data"):
            self._table.overwrite_partitions(
                checkpoint(
                    existing.filter(is_any_of("data", affected_dates)).unionByName(
                        new_rows
                    )
                )
            )
        return bool(affected_dates)

    def reprocess_date(self, source: DataFrame, day: date) -> None:
        """Overwrite one start date with its typed calls from `source`, leaving other dates untouched."""
        start = col("callstartdt")
        calls = _with_delivery_date(
            source.filter(
                (start >= midnight_literal(day)) & (start < midnight_literal(day + DAY))
            )
        )
        existing_deliveries = collect_distinct_values(
            self._table.read_partitions([str(day)]), "delivery_date"
        )
        self.store(calls)
        for stale_delivery in existing_deliveries - collect_distinct_values(
            calls, "delivery_date"
        ):
            self._table.clear_partition(str(day), stale_delivery)
