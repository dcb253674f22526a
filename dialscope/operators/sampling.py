"""Deterministic fixed-size sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    floor,
    greatest,
    lit,
    log2,
    shiftrightunsigned,
    xxhash64,
)

SAMPLE_ROWS = 10_000

_BANDS_PER_DOUBLING = 8


def head_rows(df: DataFrame, order_column: str, size: int = SAMPLE_ROWS) -> DataFrame:
    """Return the `size` rows with the lowest values in the integer `order_column`, or all rows if there are fewer.

    A plain sort and limit sends `size` rows from every partition to one task. To avoid that, a histogram of
    about 500 logarithmic bands first finds a cutoff that covers enough rows, and only those are sorted.
    """
    band = floor(log2(greatest(order_column, lit(1))) * _BANDS_PER_DOUBLING)
    histogram = df.groupBy(band).agg(
        F.max(order_column).alias("top"), F.count(order_column).alias("rows")
    )
    cumulative_count = 0
    for upper_bound, count in sorted(
        histogram.filter("rows > 0").select("top", "rows").collect()
    ):
        cumulative_count += count
        if cumulative_count >= size:
            df = df.filter(col(order_column) <= upper_bound)
            break
    return df.orderBy(asc_nulls_last(order_column)).limit(size)


def sample_rows(
    df: DataFrame, key: str, size: int = SAMPLE_ROWS, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of exactly `size` rows without replacement, or all rows if there are fewer.

    Rows are selected by a hash of their unique `key`, so the sample does not depend on row order,
    partitioning or task retries.
    """
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 1)
    return head_rows(df.withColumn("_draw", key_hash), "_draw", size).drop("_draw")
