"""Helpers for normalizing column names and quoting Spark SQL identifiers and literals."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote an identifier so it can contain any character, including dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Return `value` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalize_column_names(headers: Sequence[str]) -> list[str]:
    """Convert headers to upper snake case: `Duração (s)` becomes `DURAÇÃO_S`.

    Raises ValueError if a normalized name is empty or duplicated.
    """
    names = [
        "_".join(re.findall(r"\w+", header)).strip("_").upper() for header in headers
    ]
    name_counts = Counter(names)
    invalid_headers = [
        header
        for header, name in zip(headers, names)
        if not name or name_counts[name] > 1
    ]
    if invalid_headers:
        raise ValueError(
            f"These headers give empty or colliding column names: {invalid_headers}"
        )
    return names
