"""Null tokens that represent missing values in exports. A token must match the entire value exactly."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from dialscope.functions.names import quote_identifier, sql_text

# Null tokens for raw exports and other CSV files.
NULL_TOKENS = (
    "",
    " ",
    "NULL",
    "null",
    "None",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Null tokens for warehouse loads.
LOAD_NULL_TOKENS = (*NULL_TOKENS, "none", "NONE", "NAN", "NaT", "nat", "NAT")

# Tokens produced when a DataFrame library converts missing values to strings.
STRINGIFIED_NULL_TOKENS = ("nan", "None", "NaT", "<NA>")


def is_populated(name: str, words: Sequence[str] = NULL_TOKENS) -> Column:
    """Return whether a string column is neither null nor a null token in `words`. The result is never null."""
    return expr(
        f"{quote_identifier(name)} IS NOT NULL AND {quote_identifier(name)} NOT IN ({', '.join(map(sql_text, words))})"
    )


def filled_value(name: str, words: Sequence[str] = NULL_TOKENS) -> Column:
    """Return a string column with the null tokens in `words` replaced by null."""
    return when(is_populated(name, words), expr(quote_identifier(name)))
