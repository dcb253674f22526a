"""Record-level queries: parsing, enrichment, profiling and sampling."""

from pyspark.sql import DataFrame, SparkSession

from dialscope.functions.parsing import DAY_FIRST_FORMAT
from dialscope.operators import profiling, sampling, treatment
from dialscope.queries.inputs import read_records_with_start, read_enriched_calls
from dialscope.schema import RECORD_FIELDS, TIME_FIELDS
from dialscope.scratch import checkpoint


def parse_call_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamps and IDs of raw text records and convert missing values to null."""
    return treatment.parse_records(read_records_with_start(spark, data_dir)).select(
        "record_id", *RECORD_FIELDS
    )


def parse_mixed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's timestamps as ISO with a day-first fallback, and count how many needed the fallback."""
    raw_timestamps = read_records_with_start(spark, data_dir).select(
        "record_id", *TIME_FIELDS
    )
    return treatment.recover_timestamps(raw_timestamps, [DAY_FIRST_FORMAT])


def enrich_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every call enriched with cleaned labels, a key, durations, flags, hour and date."""
    return read_enriched_calls(spark, data_dir)


def timestamp_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, missing and unparseable values in each raw timestamp column."""
    return profiling.check_timestamp_validity(read_records_with_start(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column over all records: inferred type, distinct count, fill rate and example values."""
    return profiling.profile_columns(read_records_with_start(spark, data_dir))


def sample_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 10,000 raw records."""
    return sampling.sample_rows(read_records_with_start(spark, data_dir), "record_id")


def sampled_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of `sample_records` for a quick overview of a large delivery."""
    profile = profiling.profile_columns(checkpoint(sample_records(spark, data_dir)))
    return profile.selectExpr(
        "coluna",
        "valores_nulos + valores_preenchidos AS sample_size",
        "* EXCEPT (coluna)",
    )


def low_fill_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns with a fill rate below 50% in each export."""
    return profiling.low_fill_columns(read_records_with_start(spark, data_dir))
