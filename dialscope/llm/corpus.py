"""Corpus table schemas and helpers for joining results back to their source documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from dialscope.operators.skew import SkewAwareLookup

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD in a text column."""
    return make_valid_utf8(coalesce(col(col_name), lit(""))).alias(col_name)


def row_key() -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. Only duplicate rows share a key."""
    return concat_ws(":", "doc_id", xxhash64("text")).alias("row_key")


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Wrap each document in a `doc` struct and left join it to the materialized `findings` table.

    The struct prevents column name collisions between `docs` and `findings`, which must be unique by `row_key`.
    """
    return SkewAwareLookup(findings, "row_key").attach(
        docs.select(struct("*").alias("doc"), row_key())
    )


def replace_text(df: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the `doc` struct, replacing its text and updating `n_chars` if that field exists.

    A document is unchanged if `new_text` is null or equals its current text.
    """
    updated_doc = col("doc").withField("text", col("new_text"))
    if "n_chars" in df.schema["doc"].dataType.names:
        updated_doc = updated_doc.withField(
            "n_chars", length("new_text").cast("bigint")
        )
    output_doc = when(col("new_text") != col("doc.text"), updated_doc).otherwise(
        col("doc")
    )
    return (
        df.select("doc", new_text.alias("new_text"))
        .select(output_doc.alias("doc"))
        .select("doc.*")
    )
