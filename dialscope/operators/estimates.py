"""Approximate aggregations over treated calls, using sketches whose size is bounded regardless of row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from dialscope.operators.skew import estimate_frequent_values
from dialscope.operators.treatment import filter_calls_with_start
from dialscope.schema import GROUP_COLUMN

# 2^14 entries per sketch give a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def _hash_for_sketch(col_name: str, condition: Column) -> Column:
    """Hash the column where `condition` holds. Sketches would otherwise skip empty strings, which count here."""
    return when(condition, xxhash64(col_name))


def estimate_distinct_numbers(calls: DataFrame) -> DataFrame:
    """Count rows exactly and estimate the distinct numbers and call ids, per date and group.

    Theta sketches are exact for small sets and depend only on the set, so neither duplicates nor
    row order affect an estimate.
    """

    def estimate_distinct(col_name: str) -> Column:
        return theta_sketch_estimate(
            theta_sketch_agg(
                _hash_for_sketch(col_name, isnotnull(col_name)), SKETCH_BITS
            )
        )

    return calls.groupBy("data", GROUP_COLUMN).agg(
        count("*").alias("row_count"),
        estimate_distinct("dialednum").alias("numbers_estimate"),
        estimate_distinct("callid").alias("callids_estimate"),
    )


def build_reach_sketches(calls: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of the numbers dialled and those that answered, at most 16 KB each."""
    return (
        filter_calls_with_start(calls)
        .filter(isnotnull("dialednum"))
        .groupBy("data")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("dialednum"), SKETCH_BITS).alias("dialed"),
            hll_sketch_agg(
                _hash_for_sketch("dialednum", isnotnull("answerdt")), SKETCH_BITS
            ).alias("reached"),
        )
    )


def estimate_rolling_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct numbers dialled and reached over the trailing `days`, from `build_reach_sketches` output."""
    exploded = sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    return (
        exploded.groupBy(date_add("data", "age").alias("data"))
        .agg(
            F.sum("row_count").alias(f"rows_{days}d"),
            hll_sketch_estimate(hll_union_agg("dialed")).alias(f"dialed_{days}d"),
            hll_sketch_estimate(hll_union_agg("reached")).alias(f"reached_{days}d"),
            bool_or(col("age") == 0).alias("has_calls"),
        )
        .filter("has_calls")
        .drop("has_calls")
    )


def estimate_hourly_percentiles(calls: DataFrame) -> DataFrame:
    """Count valid ring and talk times exactly and estimate their p50 and p95, per date and hour."""
    quantiles = [
        percentile_approx(f"{kind}_time_sec", [0.5, 0.95], PERCENTILE_ACCURACY)[
            index
        ].alias(f"{kind}_{name}")
        for kind in ("ring", "talk")
        for index, name in enumerate(("p50", "p95"))
    ]
    return calls.groupBy("data", "hora").agg(
        count("ring_time_sec").alias("qtd_ring"),
        count("talk_time_sec").alias("qtd_talk"),
        *quantiles,
    )


def find_heavy_hitters(calls: DataFrame, share: float = 0.002) -> DataFrame:
    """Find placeholder numbers: all with at least `share` of the dials, and none with less than `share / 2`."""
    return estimate_frequent_values(
        calls, "dialednum", min_share=0.75 * share, error_share=share / 8
    )
