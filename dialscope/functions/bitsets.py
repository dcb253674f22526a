"""Exact distinct counts of integers using 64-bit bitset words.

Group by the `bitset_word_index` of an id, aggregate with `bitset_agg`, and sum the bit counts. Sequential ids
share words, so far less data is shuffled than in a plain distinct count; for sparse ids the cost is the same.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright


def bitset_word_index(id_col: str) -> Column:
    """Return the index of the 64-bit word containing an id. Null ids map to a separate word."""
    return shiftright(id_col, 6)


def bitset_agg(id_col: str, where: str = "true") -> Column:
    """Aggregate a word's ids into a bitset, one bit per distinct id, over rows matching the SQL predicate `where`."""
    return expr(
        f"bit_or(if({where}, shiftleft(1L, CAST(coalesce({id_col}, 0) & 63 AS INT)), 0))"
    )
