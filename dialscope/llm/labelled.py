"""Size-limited sampling of labelled documents for classifier training, and a holdout split for evaluation."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    every,
    expr,
    octet_length,
    some,
    xxhash64,
)

from dialscope.llm.corpus import sanitize_text


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and total text bytes in a training sample. Scoring always covers every document."""

    rows: int = 8000
    text_bytes: int = 24 * 2**20


def is_held_out() -> Column:
    """Flag a deterministic 20% of ids whose labels are used only for evaluation. Null ids are not held out."""
    return expr("crc32(cast(doc_id AS string)) % 5 <=> 0")


def top_k_hash_prefilter(digest: Column, k: int, n_rows: int) -> Column:
    """Return a predicate that keeps roughly the `4 * k` smallest of `n_rows` 64-bit hashes.

    Without it, a top-k query would send `k` rows from every partition to a single node.
    """
    return digest <= min(2**64 * 4 * k // max(n_rows, 1), 2**64 - 1) - 2**63


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Return distinct, untruncated texts in hash order, up to `limits`, and a mask of those with label 1.

    Null labels and texts with conflicting labels are ignored.
    """
    texts = docs.select("doc_id", sanitize_text()).withColumn(
        "digest", xxhash64("text")
    )
    binary_labels = (
        labels.select("doc_id", (col(label_col) == 1).alias("positive"))
        .dropna()
        .distinct()
    )
    selected = (
        texts.select("doc_id", "digest", octet_length("text").alias("size"))
        .filter(col("size") <= limits.text_bytes)
        .filter(
            top_k_hash_prefilter(
                col("digest"),
                limits.rows,
                min(docs.count(), labels.dropna(subset=label_col).count()),
            )
        )
        .join(binary_labels, "doc_id")
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            every("positive").alias("positive"),
            some("positive").alias("some"),
        )
        .filter("positive = some")
        .orderBy("digest")
        .limit(limits.rows)
        .toArrow()
    )
    selected = selected.filter(
        np.cumsum(selected["size"].to_numpy(), dtype=np.int64) <= limits.text_bytes
    )
    sample = texts.join(
        broadcast(docs.sparkSession.createDataFrame(selected)), ["doc_id", "digest"]
    )
    table = (
        sample.select("digest", "positive", "text")
        .distinct()
        .toArrow()
        .sort_by("digest")
    )
    return table["text"].combine_chunks(), table["positive"].to_numpy().astype(bool)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
