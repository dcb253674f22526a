"""DuckDB SQL reference implementations of some text operators, used to validate the Spark code."""

from pathlib import Path

from dialscope.queries.statements import load_statement

SQL_FOLDER = Path(__file__).parent / "sql"


def read_sql_statement(name: str) -> str:
    """Read the statement in `sql/<name>.sql`."""
    return load_statement(name, [SQL_FOLDER])
