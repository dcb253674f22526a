"""Skew-aware joins and window functions that stay distributed when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from dialscope.functions.names import quote_identifier
from dialscope.scratch import checkpoint

BROADCAST_LIMIT_BYTES = 32 * 2**20

# Minimum share of rows for a key to count as hot. Each hot key gets salts in proportion to its share.
HOT_SHARE = 0.0005
NUM_SALTS = 1024

# Maximum number of positions of one key per block, which bounds the size of a window partition.
BLOCK_SIZE = 4096

_FIELD_OVERHEAD_BYTES = 16

# A frequent-items sketch that tracks k items has an error of at most 3.5 / k of the row count.
_SKETCH_ERROR_FACTOR = 3.5


def estimate_frequent_values(
    rows: DataFrame, name: str, min_share: float, error_share: float
) -> DataFrame:
    """Return values with an estimated frequency of at least `min_share`, with `rows_estimate` and `total_rows`.

    Uses a single-pass, fixed-size sketch instead of exact counts. Each estimate is guaranteed to be within
    `error_share` of the non-null row count, and at most `1 / (min_share - error_share)` values are returned.
    """
    if not 0 < 2 * error_share < min_share:
        raise ValueError(
            "The allowed error must be positive and less than half the share sought"
        )
    top_k = int(1 / (min_share - error_share)) + 1
    max_items_tracked = int(_SKETCH_ERROR_FACTOR / error_share)
    sketch = rows.filter(isnotnull(quote_identifier(name))).selectExpr(
        f"approx_top_k({quote_identifier(name)}, {top_k}, {max_items_tracked}) AS top",
        "count(*) AS total_rows",
    )
    estimates = sketch.select(inline("top"), "total_rows").toDF(
        name, "rows_estimate", "total_rows"
    )
    return estimates.filter(col("rows_estimate") >= col("total_rows") * min_share)


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return each hot key's `_key_hash` and a salt count (`_salts`) proportional to its row count.

    Hashing handles null keys and limits the result to a few thousand pairs of longs, small enough to broadcast.
    """
    frequent_hashes = estimate_frequent_values(
        rows.select(xxhash64(key).alias("_key_hash")),
        "_key_hash",
        HOT_SHARE,
        HOT_SHARE / 4,
    )
    salt_count = ceil(col("rows_estimate") / col("total_rows") * NUM_SALTS)
    return broadcast(
        checkpoint(frequent_hashes.select("_key_hash", salt_count.alias("_salts")))
    )


def _with_salt_count(rows: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    """Add `_salts`, which is null unless the row's key is hot."""
    return (
        rows.withColumn("_key_hash", xxhash64(key))
        .join(hot_keys, "_key_hash", "left")
        .drop("_key_hash")
    )


def split_by_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split into (hot-key rows, remaining rows). A hot key holds about `HOT_SHARE` of all rows or more."""
    flagged = _with_salt_count(rows, key, _find_hot_keys(rows, key))
    return flagged.filter("_salts IS NOT NULL").drop("_salts"), flagged.filter(
        "_salts IS NULL"
    ).drop("_salts")


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame with a flat schema."""
    length_exprs = [
        f"coalesce(octet_length({quote_identifier(name)}), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_size_expr = " + ".join(
        [f"{_FIELD_OVERHEAD_BYTES * len(rows.columns)}L", *length_exprs]
    )
    return rows.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]


class SkewAwareLookup:
    """A lookup table with one row per key, for joining to data that may be skewed on the join key.

    The table is scanned once to estimate its size, so it should be materialized or checkpointed. Small
    tables are broadcast. Larger ones use a salted join: hot-key rows are distributed across many salts,
    and only the lookup rows for those keys are replicated for each salt.
    """

    def __init__(self, table: DataFrame, key: str):
        self.table = table
        self.key = key
        self.size_bytes = _estimate_size_bytes(table)

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup table to `rows`; `how` must be `left` or `inner`."""
        if self.size_bytes <= BROADCAST_LIMIT_BYTES:
            return rows.join(broadcast(self.table), self.key, how)
        return self._attach_salted(rows, how)

    def _attach_salted(self, rows: DataFrame, how: str) -> DataFrame:
        hot_keys = _find_hot_keys(rows, self.key)

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            with_counts = _with_salt_count(df, self.key, hot_keys).fillna({"_salts": 1})
            return with_counts.withColumn("_salt", salt).drop("_salts")

        # Hashing the partition id spreads exact duplicates. Unlike a random salt, it is stable across task retries.
        hashable_columns = [
            quote_identifier(name)
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        row_salt = pmod(
            xxhash64(spark_partition_id(), *hashable_columns), col("_salts")
        )
        all_salts = explode(sequence(lit(0), col("_salts") - 1))
        joined = with_salt(rows, row_salt).join(
            with_salt(self.table, all_salts).hint("merge"), [self.key, "_salt"], how
        )
        return joined.drop("_salt")


def position_to_block(position_column: str) -> Column:
    """Return the block index of a position, with `BLOCK_SIZE` positions per block. Negative ones map to block 0."""
    return expr(f"greatest({position_column}, 0) div {BLOCK_SIZE}")


def with_next_value(
    rows: DataFrame, key: str, position_column: str, value: Column
) -> DataFrame:
    """Add `next`: the `value` of the key's next row ordered by `position_column`, or null on its last row.

    This is a skew-aware `lead` for rows that are unique by key and position. Windows are partitioned by block
    so that hot keys are split, and each block gets a copy of the next block's first row to cover the boundary.
    """
    with_blocks = rows.withColumn("_block", position_to_block(position_column))
    block_window = Window.partitionBy(key, "_block").orderBy(position_column)
    previous_block = lag("_block", default=0).over(
        Window.partitionBy(key).orderBy(position_column)
    )
    boundary_rows = (
        with_blocks.filter(col(position_column) >= BLOCK_SIZE)
        .withColumn("_borrowed", row_number().over(block_window))
        .filter("_borrowed = 1")
        .withColumn("_block", previous_block)
    )
    return (
        with_blocks.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("next", lead(value).over(block_window))
        .filter(isnull("_borrowed"))
        .drop("_block", "_borrowed")
    )


def with_running_total(
    rows: DataFrame,
    position_column: str,
    value: str,
    block: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `running_total`: the cumulative sum of `value` per non-null `by`, ordered by `block` and `position_column`.

    Rows with the same position get the same total. Sums are computed within each block, then offset using
    a window over one total per block. `rows` is read twice.
    """
    keys = ["_block", *by]
    with_blocks = rows.withColumn("_block", block)
    block_totals = with_blocks.groupBy(*keys).agg(F.sum(value).alias("total"))
    block_offset = F.sum("total").over(Window.partitionBy(*by).orderBy("_block")) - col(
        "total"
    )
    return (
        with_blocks.withColumn(
            "_in_block",
            F.sum(value).over(Window.partitionBy(*keys).orderBy(position_column)),
        )
        .join(block_totals.select(*keys, block_offset.alias("_carried")), keys)
        .select(
            *rows.columns, (col("_carried") + col("_in_block")).alias("running_total")
        )
    )
