"""Exact duration percentiles, computed without sorting all of a group's calls in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from dialscope.schema import DURATIONS, GROUP_COLUMN


def _nearest_rank(percentile: int) -> Column:
    """Return the percentile's rank among `value_count` values in ascending order, rounded up."""
    return expr(f"(value_count * {percentile} + 99) div 100")


def duration_percentiles(
    calls: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the count, nearest-rank percentiles and maximum per group and duration of treated calls.

    Equal values are pre-aggregated before the shuffle. A histogram of one-second buckets then locates
    each percentile, and only those buckets are sorted. Each has at most a million distinct values,
    regardless of group size.
    """
    series_keys = (GROUP_COLUMN, "measure")
    # `second` is made non-nullable, or the join would add a filter to one use of `value_counts` and scan twice.
    value_counts = (
        calls.select(
            GROUP_COLUMN, posexplode(array(*DURATIONS)).alias("measure", "seconds")
        )
        .filter(isnotnull("seconds"))
        .groupBy(*series_keys, "seconds")
        .agg(count("*").alias("uses"))
        .withColumn("second", zeroifnull(floor("seconds")))
    )
    series_window = Window.partitionBy(*series_keys)
    histogram = (
        value_counts.groupBy(*series_keys, "second")
        .agg(F.sum("uses").alias("held"), F.max("seconds").alias("max_sec"))
        .withColumns(
            {
                "before": F.sum("held").over(series_window.orderBy("second"))
                - col("held"),
                "value_count": F.sum("held").over(series_window),
                "max_sec": F.max("max_sec").over(series_window),
            }
        )
    )
    contains_percentile = exists(
        array(*map(_nearest_rank, percentiles)),
        lambda rank: (rank - col("before")).between(1, col("held")),
    )
    bucket_window = Window.partitionBy(*series_keys, "second").orderBy("seconds")
    return (
        value_counts.join(
            histogram.filter(contains_percentile), [*series_keys, "second"]
        )
        .withColumn("reached", col("before") + F.sum("uses").over(bucket_window))
        .groupBy(*series_keys, "value_count")
        .agg(
            *(
                F.min(when(col("reached") >= _nearest_rank(p), col("seconds"))).alias(
                    f"p{p}"
                )
                for p in percentiles
            ),
            F.max("max_sec").alias("max_sec"),
        )
        .withColumn("measure", get(lit(list(DURATIONS)), "measure"))
    )
