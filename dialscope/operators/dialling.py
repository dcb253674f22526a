"""Sessionization and unanswered-streak detection per telephone number.

A placeholder number can account for a large share of all calls. To avoid skew, windows partitioned by
number run on time-bucket aggregates, and joins on the number use `skew.SkewAwareLookup`.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from dialscope.functions.times import interval_literal, slot_index
from dialscope.operators.skew import SkewAwareLookup
from dialscope.scratch import checkpoint

SESSION_GAP = timedelta(minutes=30)
MIN_UNANSWERED_STREAK = 5


def select_valid_dials(calls: DataFrame) -> DataFrame:
    """Select the number, start time and `answered` flag of calls with a non-null number and start time."""
    return calls.filter("dialednum IS NOT NULL AND callstartdt IS NOT NULL").select(
        "dialednum", "callstartdt", isnotnull("answerdt").alias("answered")
    )


def build_partial_sessions(calls: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate calls per number and time bucket of length `gap`. Calls in a bucket always share a session."""
    return (
        select_valid_dials(calls)
        .groupBy("dialednum", slot_index("callstartdt", gap).alias("slot"))
        .agg(
            F.min("callstartdt").alias("first_start"),
            F.max("callstartdt").alias("last_start"),
            count("*").alias("calls"),
            count_if("answered").alias("answered"),
        )
        .drop("slot")
    )


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each number's partial or previously merged sessions that are at most `gap` apart."""
    time_window = Window.partitionBy("dialednum").orderBy("first_start", "last_start")
    previous_last_start = F.max("last_start").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "after_gap",
            col("first_start") > previous_last_start + interval_literal(gap),
        )
        .withColumn("session", count_if("after_gap").over(time_window))
        .groupBy("dialednum", "session")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("calls").alias("calls"),
            F.sum("answered").alias("answered"),
        )
        .drop("session")
    )


def since_last_answer(dials: DataFrame) -> DataFrame:
    """Reduce `select_valid_dials` output to each number's latest answered dial and the distinct dials after it.

    Earlier dials can never be part of the current streak, even if more data arrives.
    """
    last_answers = (
        dials.filter("answered")
        .groupBy("dialednum")
        .agg(F.max("callstartdt").alias("last_answered"))
    )
    last_answer_lookup = SkewAwareLookup(checkpoint(last_answers), "dialednum")
    unanswered = (
        last_answer_lookup.attach(dials.filter("NOT answered"))
        .filter("last_answered IS NULL OR callstartdt > last_answered")
        .select("dialednum", "callstartdt", "answered")
        .distinct()
    )
    answered = last_answer_lookup.table.selectExpr(
        "dialednum", "last_answered AS callstartdt", "true AS answered"
    )
    return unanswered.unionByName(answered)


def find_unanswered_streaks(
    recent_dials: DataFrame, min_length: int = MIN_UNANSWERED_STREAK
) -> DataFrame:
    """Find numbers in `since_last_answer` output whose latest `min_length` or more dials went unanswered."""
    unanswered_start = when(~col("answered"), col("callstartdt"))
    return (
        recent_dials.groupBy("dialednum")
        .agg(
            count(unanswered_start).alias("streak_length"),
            F.min(unanswered_start).alias("streak_start"),
            F.max(unanswered_start).alias("last_dial"),
            F.max(when(col("answered"), col("callstartdt"))).alias("last_answered"),
        )
        .filter(col("streak_length") >= min_length)
    )
