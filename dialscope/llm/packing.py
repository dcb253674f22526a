"""Pack tokenized documents into training sequences using cutting-stock column generation.

Documents are split only when they exceed the sequence length. Spark builds a histogram of piece lengths, a linear
program chooses packing patterns from it, and Spark assigns pieces to slots by their rank within each size bucket.
"""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dialscope.llm.batches import unflatten_bytes, iter_batch_slices
from dialscope.llm.corpus import sanitize_text
from dialscope.llm.cutting_stock import Pattern, plan_bins
from dialscope.llm.tokens import ID_TYPE, Encoder
from dialscope.scratch import materialize

SEQUENCE_TOKENS = 2048

# Lengths are rounded up into at most this many size buckets, which bounds the linear program and its plan.
SIZES = 512

# Number of independent shards used to rank the pieces in each size bucket.
RANK_SHARDS = 1024

_SLOT_COLUMNS = ["size", "first_rank", "end_rank", "per_sequence", "first_sequence"]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split the result every `capacity` tokens.

    Each piece has `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian unsigned 32-bit integers).
    Null or empty text yields only `eos_id`. `tokenizer_file` is read on the driver and broadcast to the executors.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in iter_batch_slices(batches):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            token_ids, offsets = encoder.encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            doc_indices = np.repeat(np.arange(len(batch)), -(-token_counts // capacity))
            starts = (
                np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
            ) * capacity
            lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
            pieces = unflatten_bytes(
                np.insert(token_ids, offsets[1:], eos_id),
                np.append(0, lengths.cumsum()) * ID_TYPE.itemsize,
            )
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                token_counts[doc_indices],
                pieces.cast(pa.binary()),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text())
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def _build_slot_table(spark: SparkSession, plan: list[Pattern]) -> DataFrame:
    """Build a lookup table with the piece rank range and first sequence id for each (pattern, size) pair."""
    slots = []
    next_rank = Counter()
    next_sequence_id = 0
    for size_counts, num_bins in plan:
        for size, count in size_counts.items():
            slots.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + count * num_bins,
                    count,
                    next_sequence_id,
                )
            )
            next_rank[size] += count * num_bins
        next_sequence_id += num_bins
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_SLOT_COLUMNS))


def _ranked(piece_sizes: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each size. Only per-shard counts are combined, so skewed sizes are safe."""
    sharded = piece_sizes.withColumn(
        "shard", pmod(xxhash64("piece_id"), lit(RANK_SHARDS))
    )
    shard_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("shard")
    ) - col("count")
    offsets = (
        sharded.groupBy("size", "shard")
        .count()
        .select("size", "shard", shard_offset.alias("before"))
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("size", "shard").orderBy("piece_id")
    )
    return sharded.join(offsets, ["size", "shard"]).withColumn(
        "rank", col("before") + rank_in_shard - 1
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add or overwrite `sequence_id` and `offset` for rows with a `length` between 1 and `capacity`.

    Every row is assigned exactly once, including duplicates. Sequences are numbered from 0 and filled contiguously
    from offset 0. Pieces in the same size bucket are interchangeable, and their assignment depends on read order.
    The pieces are materialized in the shared directory, and their other columns are shuffled once.
    """
    bucket_width = -(-capacity // SIZES)
    pieces_with_id = pieces.select(
        struct("*").alias("piece"), monotonically_increasing_id().alias("piece_id")
    )
    materialized = materialize(pieces_with_id, "pieces")
    size = least(
        ceil(col("piece.length") / bucket_width), lit(capacity // bucket_width)
    )
    piece_sizes = materialized.select("piece_id", "piece.length", size.alias("size"))
    plan = plan_bins(
        dict(piece_sizes.groupBy("size").count().collect()), capacity // bucket_width
    )

    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    assignments = (
        _ranked(piece_sizes)
        .join(broadcast(_build_slot_table(pieces.sparkSession, plan)), "size")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
        .select(
            "piece_id",
            "sequence_id",
            (F.sum("length").over(sequence_window) - col("length")).alias("offset"),
        )
    )
    assigned_piece = (
        col("piece")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        materialized.join(assignments, "piece_id")
        .select(assigned_piece.alias("piece"))
        .select("piece.*")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 1,
) -> DataFrame:
    """Assign each row of `tokenize_into_pieces` a sequence and offset. Every token belongs to exactly one piece."""
    return assign_pieces_to_sequences(
        tokenize_into_pieces(docs, tokenizer_file, capacity, eos_id), capacity
    )


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, piece start `offsets` and token `ids`.

    Sequences are padded to `capacity` unless their length is a power of two, in which case they fit a shorter batch.
    """
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded_ids = rpad(
        token_ids,
        padded_length * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )
