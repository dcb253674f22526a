"""Shared model features and train/test split helpers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, to_date, when

from dialscope.functions.times import midnight_literal, seconds_between
from dialscope.schema import DURATIONS

TEST_DAYS = 7

MISSING_BAND = -2
NEGATIVE_BAND = -1

# Call durations that distinguish outcomes, mapped to their start and end timestamp columns.
TIMINGS = {
    **DURATIONS,
    "setup_sec": ("callstartdt", "timephonestartingringing"),
    "detection_sec": ("callstartdt", "detectiondt"),
    "recognition_sec": ("answerdt", "detectiondt"),
    "connected_sec": ("answerdt", "callenddt"),
}


def timing_band(name: str, per_doubling: int = 2) -> Column:
    """Bucket a `TIMINGS` duration into log-scale bands, with separate bands for null and negative values."""
    seconds = seconds_between(*TIMINGS[name])
    band = floor(log2(seconds + 1) * per_doubling)
    return (
        when(seconds >= 0, band)
        .when(seconds < 0, NEGATIVE_BAND)
        .otherwise(MISSING_BAND)
    )


def get_test_start_date(calls: DataFrame) -> date:
    """Return the start of the `TEST_DAYS` window ending on the latest call start date, or today if there is none."""
    (latest_date,) = calls.agg(to_date(F.max("callstartdt"))).first()
    return (latest_date or date.today()) - timedelta(days=TEST_DAYS - 1)


def starts_before(cutoff_date: date) -> Column:
    """Return whether a call starts before `cutoff_date`, or null if its start time is missing."""
    return col("callstartdt") < midnight_literal(cutoff_date)
