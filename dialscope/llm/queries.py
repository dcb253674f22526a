"""Predefined reports that run the text operators with default parameters on the tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size, transform

from dialscope.llm.corpus import read_table
from dialscope.llm.decontamination import find_leaks
from dialscope.llm.html_extraction import extract_main_text, train_extractor
from dialscope.llm.labelled import is_held_out
from dialscope.llm.licenses import scan_licenses
from dialscope.llm.near_duplicates import find_near_duplicate_groups
from dialscope.llm.packing import assign_pieces_to_sequences, tokenize_into_pieces
from dialscope.llm.quality_model import score_quality, train_quality_model
from dialscope.llm.quality_rules import clean_lines
from dialscope.llm.secret_scan import KINDS, find_secrets
from dialscope.llm.toxicity import score_toxicity, train_toxicity_model

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE tokenizer file in `TOKENIZER_DIR`."""
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and maximum item coverage."""
    leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks.selectExpr(
        "doc_id",
        "contaminated",
        "array_join(cast(leaks.item_id AS array<string>), ',') AS item_ids",
        "coalesce(array_max(leaks.coverage), 0D) AS coverage",
        "array_contains(leaks.reparameterised, true) AS reparameterised",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the training sequences, replacing its token ids with a checksum."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), default_tokenizer()
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    ).select(*PIECE_COLUMNS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, what line-level cleaning removes, and whether it passes the filter."""
    cleaned = clean_lines(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("clean_chars", length("clean_text").cast("bigint")).drop(
        "clean_text"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with counts and a digest of the high-confidence spans."""

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    certain_kinds = [kind.name for kind in KINDS if kind.certain]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans("kind", name)).cast("bigint").alias(f"n_{name}")
            for name in certain_kinds
        ),
        sha2(format_spans(filter_spans("kind", *certain_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        *(
            size(filter_spans("verdict", name)).cast("bigint").alias(f"n_{name}")
            for name in ("live", "example")
        ),
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split and report each document's toxicity probability, classified at a 0.5 threshold."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return _select_predictions(
        score_toxicity(docs, train_toxicity_model(docs, labels.filter(~is_held_out()))),
        0.5,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split and report each document's probability of good quality, classified at a 0.3 threshold."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return _select_predictions(
        score_quality(docs, train_quality_model(docs, labels.filter(~is_held_out()))),
        0.3,
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, their most restrictive terms, and the ids of its legal sentences."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumns(
        {name: concat_ws(",", name) for name in ("licenses", "sentences")}
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's main text and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_extractor(pages)).withColumn(
        "n_chars", length("text").cast("bigint")
    )
