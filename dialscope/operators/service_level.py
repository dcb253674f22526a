"""Service level (SLA) metrics for enriched calls: the share of answered calls within a ring-time limit."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    inline,
    isnotnull,
    lit,
    row_number,
    sequence,
    stddev_pop,
    struct,
    when,
)

from dialscope.functions.ratios import percent, safe_ratio
from dialscope.functions.times import HOUR, slot_index, slot_start
from dialscope.operators.cells import metric_column, roll_up, aggregate_calls
from dialscope.operators.treatment import filter_calls_with_start
from dialscope.schema import GROUP_COLUMN, MIN_CALLS_TO_FLAG, SLA_TARGET_PERCENT

PEAK_HOURS = (10, 11, 12)
CURVE_LIMITS_SEC = range(5, 61, 5)
QUARTER_HOUR = timedelta(minutes=15)


def _is_below_target(target_percent: float) -> Column:
    return coalesce(percent("sla_15_total", "atendidas") < target_percent, lit(False))


def sla_threshold_curve(
    calls: DataFrame, limits_sec: Sequence[int] = CURVE_LIMITS_SEC
) -> DataFrame:
    """Compute each group's service level at each ring-time limit in a single pass over the answered calls."""
    curve_points = (
        struct(
            lit(limit).alias("limit_sec"),
            count_if(col("ring_time_sec") <= limit).alias("within_limit"),
        )
        for limit in limits_sec
    )
    return (
        calls.filter(isnotnull("answerdt"))
        .groupBy(GROUP_COLUMN)
        .agg(count("*").alias("answered"), array(*curve_points).alias("curve"))
        .select(GROUP_COLUMN, "answered", inline("curve"))
        .select(GROUP_COLUMN, "limit_sec", "answered", "within_limit")
        .withColumn("sla_rate", safe_ratio("within_limit", "answered"))
    )


def _safe_correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Both must be null on the same rows."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, safe_ratio(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def peak_hour_sla(
    calls: DataFrame, peak_hours: Sequence[int] = PEAK_HOURS
) -> DataFrame:
    """Compute each group's peak and off-peak 15-second service level, and its correlation with overall load.

    `load_correlation` correlates the group's hourly service level with the hourly call volume across all groups.
    """
    hourly_metrics = aggregate_calls(
        filter_calls_with_start(calls), GROUP_COLUMN, "data", "hora"
    ).withColumn(
        "load", F.sum("total_chamadas").over(Window.partitionBy("data", "hora"))
    )
    is_peak = col("hora").isin(*peak_hours)

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)).otherwise(0))

    peak_sla, off_peak_sla = (
        safe_ratio(
            sum_if("sla_15_total", hour_filter), sum_if("atendidas", hour_filter)
        )
        for hour_filter in (is_peak, ~is_peak)
    )
    load = when(col("atendidas") > 0, col("load"))
    return hourly_metrics.groupBy(GROUP_COLUMN).agg(
        sum_if("total_chamadas", is_peak).alias("peak_calls"),
        sum_if("total_chamadas", ~is_peak).alias("other_calls"),
        peak_sla.alias("peak_sla"),
        off_peak_sla.alias("other_sla"),
        (peak_sla - off_peak_sla).alias("sla_gap"),
        _safe_correlation(load, metric_column("sla_15_rate")).alias("load_correlation"),
    )


def find_sla_breach_episodes(
    calls: DataFrame, target_percent: float = SLA_TARGET_PERCENT
) -> DataFrame:
    """Return one row per group and run of consecutive clock hours below the 15-second SLA target."""
    breaches = aggregate_calls(
        filter_calls_with_start(calls),
        GROUP_COLUMN,
        slot_index("callstartdt", HOUR).alias("hour"),
    ).filter(_is_below_target(target_percent))
    # Gaps and islands: hour minus row number is constant across consecutive hours, so it identifies the run.
    run_id = col("hour") - row_number().over(
        Window.partitionBy(GROUP_COLUMN).orderBy("hour")
    )
    return (
        breaches.withColumn("run", run_id)
        .groupBy(GROUP_COLUMN, "run")
        .agg(
            slot_start(F.min("hour"), HOUR).alias("episode_start"),
            slot_start(F.max("hour") + 1, HOUR).alias("episode_end"),
            count("*").alias("breach_hours"),
            F.sum("atendidas").alias("answered"),
            safe_ratio(F.sum("sla_15_total"), F.sum("atendidas")).alias("sla_rate"),
        )
        .drop("run")
    )


def aggregate_sliding_windows(
    calls: DataFrame, length: timedelta = HOUR, step: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Aggregate calls per group and `period_start` over sliding windows of `length` that advance by `step`.

    Calls are pre-aggregated per step, so only the counts are replicated across overlapping windows.
    """
    if length % step:
        raise ValueError(
            f"A period of {length} is not a whole number of steps of {step}"
        )
    step_counts = aggregate_calls(
        filter_calls_with_start(calls),
        GROUP_COLUMN,
        slot_index("callstartdt", step).alias("step"),
    )
    window_start_steps = sequence(col("step") - (length // step - 1), col("step"))
    windowed_counts = step_counts.withColumn(
        "opening", explode(window_start_steps)
    ).select(
        GROUP_COLUMN,
        slot_start("opening", step).alias("period_start"),
        "total_chamadas",
        "atendidas",
        "sla_15_total",
    )
    return roll_up(windowed_counts, GROUP_COLUMN, "period_start")


def is_sla_breached(
    min_calls: int = MIN_CALLS_TO_FLAG, target_percent: float = SLA_TARGET_PERCENT
) -> Column:
    """Return whether an aggregated row has at least `min_calls` calls and a 15-second service level below target."""
    return (col("total_chamadas") >= min_calls) & _is_below_target(target_percent)
