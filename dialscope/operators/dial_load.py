"""Detect over-dialled numbers. A dial's load is the rolling count of distinct dials in the period ending at it.

Regular keys are counted with a window after a single shuffle. A placeholder number can account for a
large share of all calls, so hot keys are split off and counted per time bucket to avoid skew.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, min_by, when

from dialscope.functions.times import DAY, MICROSECOND, slot_index, slot_start
from dialscope.operators.dialling import select_valid_dials
from dialscope.operators.skew import split_by_hot_keys, with_running_total

_SLOT_MICROS = timedelta(seconds=10) // MICROSECOND


def _rolling_counts_for_regular_keys(
    dial_times: DataFrame, period_micros: int
) -> DataFrame:
    """Compute load as cumulative dials minus expired dials. Unlike a sliding frame, both take linear time."""
    time_window = Window.partitionBy("dialednum").orderBy("at")
    expired_window = time_window.rangeBetween(Window.unboundedPreceding, -period_micros)
    distinct_dials = dial_times.repartition("dialednum").distinct()
    return distinct_dials.withColumn(
        "load", count("*").over(time_window) - count("*").over(expired_window)
    )


def _rolling_counts_for_hot_keys(
    dial_times: DataFrame, period_micros: int
) -> DataFrame:
    """Compute load as a running total of deltas: +1 at each dial and -1 one period later."""
    deltas = dial_times.distinct().selectExpr(
        "dialednum", f"stack(2, at, 1, at + {period_micros}, -1) AS (at, change)"
    )
    totals = with_running_total(
        deltas, "at", "change", expr(f"at div {_SLOT_MICROS}"), by=["dialednum"]
    )
    return totals.filter("change = 1").selectExpr(
        "dialednum", "at", "running_total AS load"
    )


def _find_numbers_over_limit(loads: DataFrame, limit: int) -> DataFrame:
    # Encode load (descending) and time (ascending) in one numeric key, so the aggregation needs no sort.
    peak_order_key = col("at") - col("load").cast("decimal(19,0)") * 10**18
    return (
        loads.groupBy("dialednum")
        .agg(
            count("*").alias("dials"),
            count_if(col("load") > limit).alias("excess_dials"),
            F.max("load").alias("peak_load"),
            slot_start(
                min_by("at", when(col("load") > limit, peak_order_key)), MICROSECOND
            ).alias("peak_at"),
        )
        .filter("excess_dials > 0")
    )


def find_over_dialed_numbers(
    calls: DataFrame, limit: int = 6, period: timedelta = DAY
) -> DataFrame:
    """Return numbers whose load ever exceeds `limit`, with total dials, excess dials and the earliest peak."""
    dial_times = select_valid_dials(calls).select(
        "dialednum", slot_index("callstartdt", MICROSECOND).alias("at")
    )
    hot_dials, regular_dials = split_by_hot_keys(dial_times, "dialednum")
    period_micros = period // MICROSECOND
    return _find_numbers_over_limit(
        _rolling_counts_for_regular_keys(regular_dials, period_micros), limit
    ).unionByName(
        _find_numbers_over_limit(
            _rolling_counts_for_hot_keys(hot_dials, period_micros), limit
        )
    )
