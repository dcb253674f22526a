"""Parse and enrich raw call records in a single stage, without a shuffle.

Duplicate rows and keys are not removed; the quality reports count them instead. Columns other than
the 13 record fields, such as a file name, are passed through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    get,
    hour,
    isnotnull,
    lit,
    size,
    to_date,
    transform,
    zip_with,
)

from dialscope.functions.nulls import NULL_TOKENS, filled_value, is_populated
from dialscope.functions.parsing import parse_formatted_time, parse_integer, parse_time
from dialscope.functions.text import fill_label
from dialscope.functions.times import duration
from dialscope.schema import (
    DURATIONS,
    GROUP_COLUMN,
    KEY_FIELDS,
    NO_CALLID,
    NO_GROUP,
    NO_OUTCOME,
    NO_SEQNUM,
    OUTCOME_COLUMN,
    SLA_LIMITS_SEC,
    TEXT_FIELDS,
    TIME_FIELDS,
    ENRICHED_FIELDS,
)


def normalize_nulls(
    df: DataFrame, columns: Sequence[str], words: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace the null tokens in `words` with null in the given string columns."""
    return df.withColumns({name: filled_value(name, words) for name in columns})


def drop_records_without_start(records: DataFrame) -> DataFrame:
    """Drop raw records with no start time, including completely empty records.

    A record with an unparseable start time is still a real attempt, so it is kept with a null hour and date.
    """
    return records.filter(is_populated("callstartdt"))


def parse_timestamps(records: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Parse the seven timestamp fields as ISO, falling back to `formats`."""
    return records.withColumns(
        {name: parse_time(name, formats) for name in TIME_FIELDS}
    )


def parse_ids(records: DataFrame) -> DataFrame:
    """Parse the call id and attempt number as integers without losing precision."""
    return records.withColumns({name: parse_integer(name) for name in KEY_FIELDS})


def parse_records(records: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Parse raw string records into typed calls; unparseable values become null."""
    return normalize_nulls(
        parse_ids(parse_timestamps(drop_records_without_start(records), formats)),
        TEXT_FIELDS,
    )


def recover_timestamps(records: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Parse like `parse_timestamps` and add `recovered_fields`, the number of fields parsed by a fallback format."""

    def parse_with_fallback(text: Column, iso_timestamp: Column) -> Column:
        return coalesce(
            iso_timestamp, *(parse_formatted_time(text, fmt) for fmt in formats)
        )

    raw_timestamps = array(*TIME_FIELDS)
    return (
        records.withColumn(
            "_iso", transform(raw_timestamps, lambda text: parse_time(text))
        )
        .withColumn("_times", zip_with(raw_timestamps, "_iso", parse_with_fallback))
        .withColumns(
            {name: get("_times", index) for index, name in enumerate(TIME_FIELDS)}
        )
        .withColumn(
            "recovered_fields",
            size(array_compact("_times")) - size(array_compact("_iso")),
        )
        .drop("_iso", "_times")
    )


def unique_key() -> Column:
    """Build the composite key `<callid>_<seqnum>`, using a placeholder for a null part."""
    return concat_ws(
        "_",
        coalesce(col("callid").cast("string"), lit(NO_CALLID)),
        coalesce(col("seqnum").cast("string"), lit(NO_SEQNUM)),
    )


def fill_labels(calls: DataFrame) -> DataFrame:
    """Trim the group and outcome, and fill missing values with default labels."""
    return calls.withColumns(
        {
            GROUP_COLUMN: fill_label(GROUP_COLUMN, NO_GROUP),
            OUTCOME_COLUMN: fill_label(OUTCOME_COLUMN, NO_OUTCOME),
        }
    )


def add_durations(calls: DataFrame) -> DataFrame:
    """Add ring, talk, call and wrap time in seconds. Negative durations become null and the row is kept."""
    return calls.withColumns(
        {name: duration(start, end) for name, (start, end) in DURATIONS.items()}
    )


def add_service_flags(
    calls: DataFrame, limits_sec: Sequence[int] = SLA_LIMITS_SEC
) -> DataFrame:
    """Add 0/1 flags: `atendida` (answered) and one `sla_<limit>s` per limit.

    An answered call without a valid ring time gets 0 for every SLA flag.
    """
    conditions = {"atendida": isnotnull("answerdt")}
    for limit in limits_sec:
        conditions[f"sla_{limit}s"] = coalesce(
            col("ring_time_sec") <= limit, lit(False)
        )
    return calls.withColumns(
        {name: condition.cast("tinyint") for name, condition in conditions.items()}
    )


def add_time_buckets(calls: DataFrame) -> DataFrame:
    """Add the hour (`hora`) and date (`data`) of the call's start time."""
    return calls.withColumns(
        {"hora": hour("callstartdt"), "data": to_date("callstartdt")}
    )


def enrich(calls: DataFrame) -> DataFrame:
    """Derive the 23 columns of the enriched record from typed calls."""
    passthrough_columns = [
        name for name in calls.columns if name.lower() not in ENRICHED_FIELDS
    ]
    return (
        calls.transform(fill_labels)
        .transform(add_durations)
        .transform(add_service_flags)
        .transform(add_time_buckets)
        .withColumn("chave_unica", unique_key())
        .select(*passthrough_columns, *ENRICHED_FIELDS)
    )


def transform_records(records: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Transform raw string records into enriched calls."""
    return enrich(parse_records(records, formats))


def filter_calls_with_start(calls: DataFrame) -> DataFrame:
    """Keep calls with a non-null start time, which time series aggregations require."""
    return calls.filter(isnotnull("callstartdt"))
