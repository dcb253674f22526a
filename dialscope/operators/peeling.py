"""Iterative sigma clipping to detect volume outliers that are masked by larger outliers."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    element_at,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from dialscope.operators.cells import roll_up
from dialscope.schema import GROUP_COLUMN

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def _filter_within_stddevs(volumes: Column, max_stddevs: Fraction) -> Column:
    """Keep the volumes within `max_stddevs` standard deviations of their mean.

    Both sides of the comparison are squared and scaled to integers, so floating-point error cannot
    remove a volume that lies exactly on the threshold.
    """
    count = size(volumes).cast(_EXACT_DECIMAL_TYPE)

    def build_accumulator(total: Column, squares: Column) -> Column:
        return struct(
            total.cast(_EXACT_DECIMAL_TYPE).alias("total"),
            squares.cast(_EXACT_DECIMAL_TYPE).alias("squares"),
        )

    def accumulate(acc: Column, volume: Column) -> Column:
        return build_accumulator(
            acc["total"] + volume,
            acc["squares"] + volume.cast(_EXACT_DECIMAL_TYPE) * volume,
        )

    def remove_outliers(sums: Column) -> Column:
        squared_threshold = (
            count * sums["squares"] - sums["total"] * sums["total"]
        ) * max_stddevs.numerator**2

        def is_inlier(volume: Column) -> Column:
            scaled_deviation = (
                count * volume - sums["total"]
            ) * max_stddevs.denominator
            return scaled_deviation * scaled_deviation <= squared_threshold

        return F.filter(volumes, is_inlier)

    return aggregate(
        volumes, build_accumulator(lit(0), lit(0)), accumulate, remove_outliers
    )


def _sigma_clip_passes(volumes: Column, max_stddevs: Fraction, min_days: int) -> Column:
    """Return the initial volumes and those left after each pass, until convergence or fewer than `min_days` remain."""

    def run_pass(history: Column, _: Column) -> Column:
        latest = element_at(history, -1)
        previous = try_element_at(history, lit(-2))
        should_stop = (size(latest) < min_days) | array_size(previous).eqNullSafe(
            size(latest)
        )
        return when(should_stop, history).otherwise(
            array_append(history, _filter_within_stddevs(latest, max_stddevs))
        )

    # Every pass but the last removes a volume, so one iteration per volume is enough.
    return aggregate(volumes, array(volumes).cast("array<array<bigint>>"), run_pass)


def detect_iterative_volume_anomalies(
    cells: DataFrame, max_stddevs: float = 2.5, min_days: int = 8
) -> DataFrame:
    """Return the call count, the pass that removed it (if any) and the clipped baseline per group, hour and date.

    Each group and hour forms a daily series. Each pass removes dates more than `max_stddevs` standard deviations
    from the mean of the remaining dates, until none is removed or fewer than `min_days` remain. A series
    has one value per date, so all its passes run within a single row and need no additional shuffle.
    """
    daily_counts = roll_up(
        cells.filter(isnotnull("data")), GROUP_COLUMN, "hora", "data"
    )
    series = daily_counts.groupBy(GROUP_COLUMN, "hora").agg(
        collect_list(struct("data", "total_chamadas")).alias("days")
    )
    history = _sigma_clip_passes(
        col("days.total_chamadas"), Fraction(str(max_stddevs)), min_days
    )

    # Clipping removes only extreme values, so the min and max after a pass identify the dates it retained.
    ranges = transform(
        "history", lambda inliers: array(array_min(inliers), array_max(inliers))
    )
    final_inliers = element_at("history", -1)
    baseline = try_divide(
        aggregate(final_inliers, lit(0.0), lambda acc, volume: acc + volume),
        size(final_inliers),
    )
    in_range_count = size(
        F.filter(
            "ranges", lambda bounds: col("total_chamadas").between(bounds[0], bounds[1])
        )
    )
    return (
        series.withColumn("history", history)
        .withColumns({"ranges": ranges, "baseline_calls": baseline})
        .select(GROUP_COLUMN, "hora", "ranges", "baseline_calls", inline("days"))
        .select(
            GROUP_COLUMN,
            "hora",
            "data",
            col("total_chamadas").alias("calls"),
            when(in_range_count < size("ranges"), in_range_count).alias(
                "removed_in_round"
            ),
            "baseline_calls",
        )
    )
