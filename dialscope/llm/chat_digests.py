"""Per-conversation digests of parsed transcripts, for comparing formatted output across chat templates."""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
)

from dialscope.llm.chat import extract_masked_texts, parse_transcript
from dialscope.operators.skew import SkewAwareLookup
from dialscope.scratch import checkpoint

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_TEXT_COLUMNS = ("turns", "loss")


def _parse_transcripts(transcripts_df: DataFrame) -> DataFrame:
    formatted = col("formatted")
    serialized_turns = transform(
        "parsed", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return transcripts_df.select(
        "conv_id",
        "part",
        parse_transcript(formatted).alias("parsed"),
        concat_ws("", extract_masked_texts(formatted, col("loss_mask"))).alias("loss"),
        length(formatted).alias("formatted_chars"),
    ).withColumns(
        {
            "n_turns": size("parsed"),
            "turns": concat_ws("", serialized_turns),
            "loss_chars": length("loss"),
        }
    )


def _hash_single_part(parts_df: DataFrame) -> DataFrame:
    counts = [col(name).cast("bigint") for name in _COUNT_COLUMNS]
    return parts_df.select(
        "conv_id",
        *counts,
        *(sha2(name, 256).alias(f"{name}_sha256") for name in _TEXT_COLUMNS),
    )


def _hash_multipart(parts_df: DataFrame) -> DataFrame:
    """Compute counts and digests for multipart conversations, hashing the parts incrementally in order."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_rows in groupby(rows, lambda row: row["conv_id"]):
            counts, hashers = dict.fromkeys(_COUNT_COLUMNS, 0), {
                name: hashlib.sha256() for name in _TEXT_COLUMNS
            }
            for row in conv_rows:
                counts = {name: count + row[name] for name, count in counts.items()}
                for name, hasher in hashers.items():
                    hasher.update(row[name].encode())
            int_arrays = {
                name: pa.array([value], pa.int64())
                for name, value in {"conv_id": conv_id, **counts}.items()
            }
            yield pa.record_batch(
                int_arrays
                | {
                    f"{name}_sha256": [hasher.hexdigest()]
                    for name, hasher in hashers.items()
                }
            )

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.select("conv_id", *_COUNT_COLUMNS, *_TEXT_COLUMNS).mapInArrow(
        hash_partition, _hash_single_part(parts_df).schema
    )


def compute_transcript_digests(transcripts_df: DataFrame) -> DataFrame:
    """Return counts and SHA-256 digests of the turns and masked text of each conversation from `format_conversations`.

    A turn is hashed as its role and text, each followed by a line feed. Single-part conversations need no shuffle.
    SHA-256 is sequential, so one task streams each multipart conversation without loading it fully into memory.
    """
    parts_df = _parse_transcripts(transcripts_df).withColumn("key", xxhash64("conv_id"))
    multipart_keys_df = checkpoint(parts_df.groupBy("key").count().filter("count > 1"))
    digests_df = _hash_single_part(parts_df)
    if not multipart_keys_df.isEmpty():
        joined_df = SkewAwareLookup(multipart_keys_df, "key").attach(parts_df)
        digests_df = _hash_single_part(joined_df.filter("count IS NULL")).union(
            _hash_multipart(joined_df.filter("count IS NOT NULL"))
        )
    return digests_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
