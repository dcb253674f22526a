"""Capacity metrics per group and clock hour: line usage, scheduled agents and required agents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from dialscope.functions.queueing import erlang_staffing
from dialscope.functions.ratios import safe_ratio
from dialscope.functions.text import fill_label
from dialscope.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    slot_index,
    slot_start,
)
from dialscope.operators.treatment import filter_calls_with_start
from dialscope.schema import (
    DURATIONS,
    GROUP_COLUMN,
    NO_GROUP,
    SLA_LIMITS_SEC,
    SLA_TARGET_PERCENT,
)

# Calls and shifts longer than this are treated as stuck records and excluded.
MAX_SPAN = DAY

_HOUR_MICROS = HOUR // MICROSECOND
_MINUTE_MICROS = MINUTE // MICROSECOND


def _is_valid_duration(micros: Column) -> Column:
    return micros.between(1, MAX_SPAN // MICROSECOND)


def _total_seconds(micros: Column) -> Column:
    """Sum microseconds and convert to seconds. Doubles sum centuries of microseconds exactly and avoid overflow."""
    return zeroifnull(F.sum(micros.cast("double"))) / MICROS_PER_SECOND


def split_intervals_by_hour(
    intervals: DataFrame, start_col: str, end_col: str, *keep_cols: str
) -> DataFrame:
    """Split intervals into one row per clock `hour`, with `opens` and `closes` as microsecond offsets into it.

    Intervals with a null, non-positive or over-`MAX_SPAN` duration are dropped, so each yields at most 25 rows.
    """
    hour_start = col("hour") * _HOUR_MICROS
    hours = expr(f"sequence(opens div {_HOUR_MICROS}, (closes - 1) div {_HOUR_MICROS})")
    return (
        intervals.select(
            *keep_cols,
            slot_index(start_col, MICROSECOND).alias("opens"),
            slot_index(end_col, MICROSECOND).alias("closes"),
        )
        .withColumn(
            "hour",
            explode(when(_is_valid_duration(col("closes") - col("opens")), hours)),
        )
        .withColumns(
            {
                "opens": greatest(col("opens") - hour_start, lit(0)),
                "closes": least(col("closes") - hour_start, lit(_HOUR_MICROS)),
            }
        )
    )


def compute_peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """Compute peak concurrency and total line time per group and clock hour from cleaned calls.

    Runs a sweep line over the net starts and ends per timestamp, partitioned by minute to limit skew. Only
    per-minute aggregates are combined per hour, so even the busiest group and hour is split sixty ways.
    """
    deltas = (
        split_intervals_by_hour(calls, *DURATIONS["call_duration_sec"], GROUP_COLUMN)
        .selectExpr(
            GROUP_COLUMN, "hour", "stack(2, opens, 1, closes, -1) AS (at, change)"
        )
        .groupBy(GROUP_COLUMN, "hour", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("minute", expr(f"hour * 60 + at div {_MINUTE_MICROS}"))
    )
    # Spark sorts fastest when the leading key has high cardinality.
    minute_window = (
        Window.partitionBy("minute", "hour", GROUP_COLUMN)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    minute_stats = (
        deltas.withColumn("rise", F.sum("change").over(minute_window))
        .groupBy(GROUP_COLUMN, "hour", "minute")
        .agg(
            F.sum("change").alias("net"),
            F.max("rise").alias("rise"),
            F.sum(-col("change") * col("at").cast("double")).alias("ends_less_starts"),
        )
    )
    initial_concurrency = F.sum("net").over(
        Window.partitionBy(GROUP_COLUMN, "hour").orderBy("minute")
    ) - col("net")
    return (
        minute_stats.withColumn("peak", initial_concurrency + col("rise"))
        .groupBy(GROUP_COLUMN, "hour")
        .agg(
            F.max("peak").alias("peak_calls"),
            _total_seconds(col("ends_less_starts")).alias("line_seconds"),
        )
        .select(
            GROUP_COLUMN,
            slot_start("hour", HOUR).alias("hour_start"),
            "peak_calls",
            "line_seconds",
        )
    )


def _compute_scheduled_time(shifts: DataFrame) -> DataFrame:
    """Sum scheduled microseconds per group, hour and agent, counting duplicate and overlapping shifts once."""
    labelled = shifts.withColumn(GROUP_COLUMN, fill_label(GROUP_COLUMN, NO_GROUP))
    intervals = split_intervals_by_hour(
        labelled, "shift_start", "shift_end", GROUP_COLUMN, "agent_id"
    ).distinct()
    agent_window = Window.partitionBy(GROUP_COLUMN, "hour", "agent_id").orderBy(
        "opens", "closes"
    )
    previous_max_end = F.max("closes").over(
        agent_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    non_overlapping_micros = greatest(
        col("closes") - greatest("opens", previous_max_end), lit(0)
    )
    staffed_intervals = intervals.withColumn("staffed", non_overlapping_micros)
    return staffed_intervals.groupBy(GROUP_COLUMN, "hour", "agent_id").agg(
        F.sum("staffed").alias("staffed")
    )


def compute_staffing_occupancy(calls: DataFrame, shifts: DataFrame) -> DataFrame:
    """Compute occupancy per group and clock hour: talk time of cleaned calls divided by scheduled agent time."""
    talk_time = split_intervals_by_hour(
        calls, *DURATIONS["talk_time_sec"], GROUP_COLUMN
    ).selectExpr(GROUP_COLUMN, "hour", "closes - opens AS talk")
    return (
        _compute_scheduled_time(shifts)
        .unionByName(talk_time, allowMissingColumns=True)
        .groupBy(GROUP_COLUMN, "hour")
        .agg(
            count("staffed").alias("agents"),
            _total_seconds(col("staffed")).alias("staffed_seconds"),
            _total_seconds(col("talk")).alias("talk_seconds"),
        )
        .select(
            GROUP_COLUMN,
            slot_start("hour", HOUR).alias("hour_start"),
            "agents",
            "staffed_seconds",
            "talk_seconds",
        )
        .withColumn("occupancy", safe_ratio("talk_seconds", "staffed_seconds"))
    )


def compute_required_agents(
    calls: DataFrame,
    within_sec: float = SLA_LIMITS_SEC[0],
    target_percent: float = SLA_TARGET_PERCENT,
) -> DataFrame:
    """Compute the minimum agents that meet the SLA target under Erlang C, per group and clock hour of cleaned calls."""
    talk_micros = micros_between(*DURATIONS["talk_time_sec"])
    hourly_load = (
        filter_calls_with_start(calls)
        .filter(_is_valid_duration(talk_micros))
        .groupBy(GROUP_COLUMN, slot_index("callstartdt", HOUR).alias("hour"))
        .agg(
            count("*").alias("calls"),
            (_total_seconds(talk_micros) / count("*")).alias("mean_talk_sec"),
            (_total_seconds(talk_micros) / HOUR.total_seconds()).alias("erlangs"),
        )
    )
    staffing = erlang_staffing(
        col("erlangs"), col("mean_talk_sec"), within_sec, target_percent / 100
    )
    return hourly_load.withColumn("staffing", staffing).select(
        GROUP_COLUMN,
        slot_start("hour", HOUR).alias("hour_start"),
        "calls",
        "mean_talk_sec",
        "erlangs",
        "staffing.agents",
        "staffing.service_level",
    )


def staffing_shortfall(calls: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return the clock hours in which a group's average scheduled headcount is below `compute_required_agents`."""
    scheduled_agents = (
        _compute_scheduled_time(shifts)
        .groupBy(GROUP_COLUMN, slot_start("hour", HOUR).alias("hour_start"))
        .agg((F.sum("staffed") / _HOUR_MICROS).alias("rostered"))
    )
    return (
        compute_required_agents(calls)
        .join(scheduled_agents, [GROUP_COLUMN, "hour_start"], "left")
        .selectExpr(
            GROUP_COLUMN,
            "hour_start",
            "calls",
            "agents AS needed",
            "coalesce(rostered, 0) AS rostered",
        )
        .withColumn("shortfall", col("needed") - col("rostered"))
        .filter("shortfall > 0")
    )
