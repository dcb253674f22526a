"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from dialscope.sources.datasets import SCHEMAS

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
}

# A z-score within rounding error of one of these thresholds may or may not be flagged.
FLAG_THRESHOLDS = (1.5, -1.5, -2.0)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return conn


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(
        sorted(map(tuple, actual), key=_sort_key),
        sorted(map(tuple, expected), key=_sort_key),
    ):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row}, expected {expected_row}"


def _mask_borderline_flags(rows: list[tuple], columns: list[str]) -> list[tuple]:
    z_indices = [index for index, name in enumerate(columns) if name.startswith("z_")]

    def mask_row(row: tuple) -> tuple:
        is_borderline = any(
            row[i] is not None and abs(row[i] - threshold) < 1e-9
            for i in z_indices
            for threshold in FLAG_THRESHOLDS
        )
        return (
            tuple(
                None if "anomal" in name else value for name, value in zip(columns, row)
            )
            if is_borderline
            else row
        )

    return [mask_row(row) for row in rows]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as conn:
        result = conn.sql(sql)
        types = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, types))
        expected_rows = result.fetchall()
    assert df.dtypes == expected_dtypes, f"{df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(
        *(
            _mask_borderline_flags(rows, df.columns)
            for rows in (df.collect(), expected_rows)
        )
    )
