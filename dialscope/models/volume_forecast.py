"""Forecast next week's calls per group and hour as baseline weekday volume times the group's hourly share."""

from collections.abc import Sequence
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    get,
    least,
    lit,
    percentile,
    row_number,
    sqrt,
    weekday,
    zeroifnull,
)

from dialscope.functions.ratios import safe_ratio
from dialscope.models.features import TEST_DAYS
from dialscope.operators.deliveries import OPERATING_HOURS
from dialscope.operators.treatment import filter_calls_with_start
from dialscope.schema import GROUP_COLUMN
from dialscope.scratch import checkpoint

_WEEKDAYS = range(7)

# Exponential decay: a date has half the weight of the same weekday this many weeks later.
_HALF_LIFE_WEEKS = 4
_LATEST_DATE_WEIGHT = 2**40

# To limit spikes, counts are capped at this many Poisson standard deviations above the other dates' baseline.
_SURGE_DEVIATIONS = 4

# Prior strength: the call count at which a group's hourly distribution and the global one have equal weight.
_PRIOR_CALLS = 50


def _compute_weekday_volumes(history: DataFrame) -> tuple[list[float], float]:
    """Return the recency-weighted median daily volume per weekday (Monday first) and its sum over all dates."""
    recency_rank = row_number().over(
        Window.partitionBy(weekday("data")).orderBy(desc("data"))
    )
    weekday_stats = (
        history.groupBy("data")
        .agg(F.sum("calls").alias("calls"))
        .withColumn(
            "weight",
            ceil(
                _LATEST_DATE_WEIGHT * F.pow(0.5, (recency_rank - 1) / _HALF_LIFE_WEEKS)
            ),
        )
        .groupBy(weekday("data").alias("weekday"))
        .agg(
            percentile("calls", 0.5, col("weight")).alias("volume"),
            count("*").alias("dates"),
        )
        .collect()
    )
    volumes = {row.weekday: row.volume for row in weekday_stats}
    # Treat a missing weekday as a non-working day once any other has repeated; until then, impute the mean.
    default_volume = (
        fmean(volumes.values())
        if weekday_stats and all(row.dates == 1 for row in weekday_stats)
        else 0.0
    )
    return [volumes.get(day, default_volume) for day in _WEEKDAYS], sum(
        row.volume * row.dates for row in weekday_stats
    )


def _volume_on_date(volumes: list[float]) -> Column:
    return get(lit(volumes), weekday("data"))


def _sum_capped_calls(
    history: DataFrame, volumes: list[float], total_volume: float
) -> DataFrame:
    """Sum calls per group and hour across all dates, capping spikes."""
    volume = _volume_on_date(volumes)
    calls_on_other_dates = F.sum("calls").over(
        Window.partitionBy(GROUP_COLUMN, "hora")
    ) - col("calls")
    expected = volume * safe_ratio(calls_on_other_dates, total_volume - volume)
    capped_calls = least("calls", expected + _SURGE_DEVIATIONS * sqrt(expected + 1))
    return (
        history.withColumn("usual", capped_calls)
        .groupBy(GROUP_COLUMN, "hora")
        .agg(F.sum("usual").alias("usual"))
    )


def forecast_volume(
    calls: DataFrame,
    start_date: date,
    days: int = TEST_DAYS,
    hours: Sequence[int] = OPERATING_HOURS,
) -> DataFrame:
    """Return `forecast_calls` per group, date and hour from `start_date`, trained on earlier cleaned calls.

    `actual_calls` holds the observed count for the same period, for backtesting.
    """
    hourly_counts = checkpoint(
        filter_calls_with_start(calls)
        .groupBy(GROUP_COLUMN, "data", "hora")
        .agg(count("*").alias("calls"))
    )
    history = hourly_counts.filter(col("data") < start_date)
    volumes, total_volume = _compute_weekday_volumes(history)
    capped_counts = checkpoint(_sum_capped_calls(history, volumes, total_volume))
    total_calls = capped_counts.agg(F.sum("usual")).scalar()
    group_totals = capped_counts.groupBy(GROUP_COLUMN).agg(
        F.sum("usual").alias("group_calls")
    )
    hour_totals = capped_counts.groupBy("hora").agg(F.sum("usual").alias("hour_calls"))

    prior = _PRIOR_CALLS * zeroifnull("hour_calls") / total_calls
    hour_share = (zeroifnull("usual") + prior) / (col("group_calls") + _PRIOR_CALLS)
    forecast = _volume_on_date(volumes) * col("group_calls") / total_calls * hour_share
    return (
        group_totals.withColumn(
            "data", explode(lit([start_date + timedelta(days=n) for n in range(days)]))
        )
        .withColumn("hora", explode(lit(list(hours))))
        .join(hour_totals, "hora", "left")
        .join(capped_counts, [GROUP_COLUMN, "hora"], "left")
        .join(hourly_counts, [GROUP_COLUMN, "data", "hora"], "left")
        .select(
            GROUP_COLUMN,
            "data",
            "hora",
            zeroifnull("calls").alias("actual_calls"),
            forecast.alias("forecast_calls"),
        )
    )
