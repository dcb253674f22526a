"""Test corpus builders. All prose is generated from random syllables."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dialscope.llm.corpus import SCHEMAS
from tests.builders import table

_SYLLABLES = (
    "ba",
    "ko",
    "mi",
    "ru",
    "sel",
    "tan",
    "vi",
    "zo",
    "né",
    "gul",
    "pra",
    "und",
)

# Column names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "doc",
    "row_key",
    "kept",
    "count",
    "score",
    "spans",
    "leaks",
    "leads",
    "found",
    "length",
    "a.b",
)


def make_prose(seed: int, words: int = 120, per_line: int = 30) -> str:
    """Generate lines of random sentences with negligible overlap between seeds."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=3)) + "." * (n % 10 == 9 or n == words - 1)
        for n in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + per_line])
        for start in range(0, words, per_line)
    )


LONG_TEXT = make_prose(999, words=300_000)

# Null, empty, blank and very long texts, a null ID, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, LONG_TEXT),
    (None, make_prose(5)),
    *[(6, make_prose(6))] * 2,
    (6, make_prose(7)),
]


def make_documents_df(
    spark: SparkSession, rows: list, source: str | None = "web"
) -> DataFrame:
    """Create a documents DataFrame from texts (assigned IDs from 0) or `(doc_id, text[, source])` tuples."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    records = [
        (doc_id, text, None, rest[0] if rest else source, text and len(text) or 0)
        for doc_id, text, *rest in rows_with_ids
    ]
    return table(spark, SCHEMAS["documents"], records).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))


def has_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "InArrow", "InPandas"))


def run_sql(sql: str, **tables: DataFrame | Path) -> list[tuple]:
    """Run a DuckDB query over the given DataFrames or Parquet files and return its rows."""
    with duckdb.connect() as conn:
        for name, source in tables.items():
            conn.register(
                name,
                (
                    conn.read_parquet(str(source))
                    if isinstance(source, Path)
                    else source.toArrow()
                ),
            )
        return conn.sql(sql).fetchall()
