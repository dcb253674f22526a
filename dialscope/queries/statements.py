"""Reference SQL statements, in DuckDB's dialect, for validating the Spark query results.

A statement refers to input tables by name and can include another statement as a subquery with `{{name}}`.
"""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_statement(name: str, extra_folders: Sequence[Path] = ()) -> str:
    """Load `<name>.sql` and recursively expand its subquery placeholders."""
    for folder in (*extra_folders, SQL_FOLDER):
        if (path := folder / f"{name}.sql").exists():
            template = path.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"({load_statement(match[1], extra_folders)})",
                template,
            )
    raise KeyError(f"There is no SQL statement of {name}")
