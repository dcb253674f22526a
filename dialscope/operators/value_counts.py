"""Per-column value counts over Arrow batches, with memory use independent of table size."""

import sys
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from dialscope.functions.names import quote_identifier

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _count_batch_values(
    column: pa.Array, placeholder_patterns: Mapping[str, str]
) -> tuple[pa.Array, pa.Array]:
    """Return the values and their counts for one column of a batch."""
    known_counts, unmatched = {None: column.null_count}, column.drop_null()
    # Values in a column usually share a format, so trying the first value's pattern first leaves less to scan.
    first_value_matches = {
        value: pc.match_substring_regex(unmatched[:1], pattern).true_count
        for value, pattern in placeholder_patterns.items()
    }
    for value in sorted(first_value_matches, key=first_value_matches.get, reverse=True):
        if len(unmatched):
            matches = pc.match_substring_regex(unmatched, placeholder_patterns[value])
            known_counts[value], unmatched = matches.true_count, unmatched.filter(
                pc.invert(matches)
            )
    known_counts = {value: count for value, count in known_counts.items() if count}
    values, counts = pc.value_counts(unmatched).flatten()
    return (
        pa.concat_arrays([pa.array(list(known_counts), values.type), values]),
        pa.concat_arrays([pa.array(list(known_counts.values()), counts.type), counts]),
    )


def compute_partial_value_counts(
    df: DataFrame, placeholder_patterns: Mapping[str, str]
) -> DataFrame:
    """Return partial counts per column `position` and string `value`, including nulls. Sum `count` to get totals.

    `placeholder_patterns` maps a placeholder value to an RE2 pattern; matching strings are counted as that placeholder.
    The patterns must be mutually exclusive.
    """

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position, column in enumerate(batch.columns):
                values, counts = _count_batch_values(column, placeholder_patterns)
                positions = pa.repeat(pa.scalar(position, pa.int32()), len(values))
                yield pa.record_batch(
                    [positions, values, counts], names=["position", "value", "count"]
                )

    string_df = df.selectExpr(
        *(
            f"CAST({quote_identifier(name)} AS STRING) AS _{index}"
            for index, name in enumerate(df.columns)
        )
    )
    return string_df.mapInArrow(
        count_values, "position int, value string, count bigint"
    )


def _group_by_hash_bucket(column: pa.Array, num_buckets: int) -> list[pa.Array]:
    """Group one column of a batch by hash bucket, returning each bucket's id, distinct values and row count."""
    values, counts = pc.value_counts(column.drop_null()).flatten()
    hashable_values = (
        values if pa.types.is_primitive(values.type) else values.cast(pa.large_binary())
    )
    bucket_ids = (
        pd.util.hash_array(
            hashable_values.to_numpy(zero_copy_only=False), categorize=False
        )
        % num_buckets
    )
    non_null_counts = pa.table(
        {"bucket": bucket_ids.astype("int64"), "value": values, "count": counts}
    )
    null_counts = pa.Table.from_pylist(
        [{"count": column.null_count}], non_null_counts.schema
    )
    grouped = pa.concat_tables([non_null_counts, null_counts]).group_by(
        "bucket", use_threads=False
    )
    aggregated = grouped.aggregate([("value", "list"), ("count", "sum")])
    return [
        aggregated[name].combine_chunks()
        for name in ("bucket", "value_list", "count_sum")
    ]


def bucket_distinct_values(
    df: DataFrame, output_fields: Sequence[str], num_buckets: int
) -> DataFrame:
    """Return an array of distinct values and their row `count` per batch, column `position` and hash `bucket`.

    Equal values in a column always share a bucket, and nulls go to the null bucket. `output_fields` names the
    field that holds each input column's arrays; columns of the same type may share a field.
    """

    def bucket_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            field_types = dict(zip(output_fields, map(pa.list_, batch.schema.types)))
            for position, (target_field, column) in enumerate(
                zip(output_fields, batch.columns)
            ):
                bucket_ids, values, counts = _group_by_hash_bucket(column, num_buckets)
                value_arrays = [
                    values if field == target_field else pa.nulls(len(values), dtype)
                    for field, dtype in field_types.items()
                ]
                positions = pa.repeat(pa.scalar(position, pa.int32()), len(values))
                yield pa.record_batch(
                    [positions, bucket_ids, counts, *value_arrays],
                    ["position", "bucket", "count", *field_types],
                )

    def canonicalize(name: str, dtype: str) -> str:
        """Build SQL that normalizes zero and NaN, whose multiple bit patterns would otherwise hash differently."""
        return (
            f"nanvl({quote_identifier(name)} + 0D, double('NaN'))"
            if dtype == "double"
            else quote_identifier(name)
        )

    field_ddl = {
        field: f"{field} array<{dtype}>"
        for field, (_, dtype) in zip(output_fields, df.dtypes)
    }
    canonical_df = df.selectExpr(
        *(
            f"{canonicalize(*column)} AS _{index}"
            for index, column in enumerate(df.dtypes)
        )
    )
    return canonical_df.mapInArrow(
        bucket_values,
        ", ".join(["position int, bucket bigint, count bigint", *field_ddl.values()]),
    )
