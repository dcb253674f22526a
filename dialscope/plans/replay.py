"""The replay job: reprocess quarantined lines so that an hour of calls is not lost to a single corrupt byte."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from dialscope.operators.lines import RECOVERED, extract_raw_records, repair_lines
from dialscope.operators.treatment import transform_records
from dialscope.scratch import checkpoint
from dialscope.sources import catalog
from dialscope.sources.partitioned import AppendTable

_LINE_COLUMNS = ("line_id", "file_name", "reason", "replay_status")


def replay_quarantine(
    spark: SparkSession, quarantine_table: str, enriched_table: AppendTable
) -> DataFrame:
    """Move repairable lines from the quarantine table (`get_rejected_lines` output) to the enriched calls table.

    Returns each line's `replay_status`, with its enriched call if it was recovered. Unrecoverable lines stay in
    quarantine unchanged. The batch ID is derived from a checksum of the recovered lines, so rerunning an
    interrupted or completed replay does not create duplicates.
    """
    quarantined = catalog.read_table(spark, quarantine_table)
    repair_results = checkpoint(repair_lines(quarantined))
    is_recovered = col("replay_status") == RECOVERED
    recovered = repair_results.filter(is_recovered)
    unrecoverable = repair_results.filter(~is_recovered)
    calls = transform_records(extract_raw_records(recovered, *_LINE_COLUMNS))
    (checksum,) = recovered.agg(
        F.sum(xxhash64("file_name", "line_id", "line_bytes").cast("decimal(20, 0)"))
    ).first()
    if checksum is not None:
        enriched_table.append(f"replay_{checksum}", calls)
        catalog.replace_table(
            unrecoverable.select(*quarantined.columns), quarantine_table
        )
    return calls.unionByName(
        unrecoverable.select(*_LINE_COLUMNS), allowMissingColumns=True
    )
