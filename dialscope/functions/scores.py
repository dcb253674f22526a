"""Unweighted z-scores using the population standard deviation. The score is 0 when all values are equal.

Constant values are detected by comparing the minimum and maximum, because floating-point error can leave the
computed standard deviation slightly above zero and amplify noise into a large score.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, stddev_pop, struct, when

from dialscope.functions.names import ColumnOrName, as_column


def _standardize(value: ColumnOrName, mean: Column, stddev: Column) -> Column:
    return when(stddev > 0, (as_column(value) - mean) / stddev).otherwise(0.0)


def zscore(
    value: ColumnOrName, window: WindowSpec, baseline: ColumnOrName | None = None
) -> Column:
    """Compute the z-score of `value` over a window, relative to `baseline` (by default, `value` itself)."""
    baseline = value if baseline is None else baseline
    has_variance = F.min(baseline).over(window) < F.max(baseline).over(window)
    return _standardize(
        value,
        avg(baseline).over(window),
        when(has_variance, stddev_pop(baseline).over(window)),
    )


def table_zscore(rows: DataFrame, name: str) -> Column:
    """Compute a column's z-score over all of `rows`. The data stays distributed but is scanned twice."""
    stddev = when(F.min(name) < F.max(name), stddev_pop(name))
    stats = rows.agg(
        struct(avg(name).alias("mean"), stddev.alias("deviation"))
    ).scalar()
    return _standardize(name, stats["mean"], stats["deviation"])
