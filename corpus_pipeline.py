"""From raw documents to packed training sequences: clean, deduplicate, decontaminate, redact and pack.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage's result is stored as Parquet in the cluster's shared folder and read back as the next one's input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from dialscope.llm.corpus import read_table
from dialscope.llm.decontamination import drop_contaminated
from dialscope.llm.near_duplicates import drop_near_duplicates
from dialscope.llm.packing import pack_documents
from dialscope.llm.quality_rules import keep_clean_documents
from dialscope.llm.queries import PIECE_COLUMNS, default_tokenizer
from dialscope.llm.secret_scan import redact_secrets
from dialscope.scratch import materialize
from dialscope.session import build_session


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove low-quality lines and filter out short, repetitive or mostly low-quality documents."""
    return keep_clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `data_dir`."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its position, token `ids` and their checksum."""
    packed_df = pack_documents(docs, default_tokenizer())
    return packed_df.withColumn("ids_crc32", crc32("ids")).select(*PIECE_COLUMNS, "ids")


STAGES = [
    ("quality_rules", clean),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents table in `data_dir` and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for stage_name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
