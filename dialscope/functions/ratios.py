"""Ratios, percentages and their report labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, rint, try_divide, when

from dialscope.functions.names import ColumnOrName, as_column


def safe_ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `part / whole` without rounding, or null if `whole` is 0."""
    return try_divide(part, whole)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `whole`, or null if `whole` is 0."""
    return safe_ratio(as_column(part) * 100.0, whole)


def rounded_percent(part: ColumnOrName, whole: ColumnOrName, places: int = 2) -> Column:
    """Compute a percentage from two counts, rounded half to even. Scaling before dividing keeps ties exact."""
    scale = 10**places
    return rint(safe_ratio(as_column(part) * (100.0 * scale), whole)) / scale


def percent_label(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Format a percentage as a string such as `62.5%`, or `0.0%` if `whole` is 0."""
    return format_string(
        "%.1f%%", coalesce(rounded_percent(part, whole, places=1), lit(0.0))
    )


def first_matching_label(rules: Mapping[str, Column], default: str | None) -> Column:
    """Return the first label whose condition is true, or `default` if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in rules.items()), lit(default)
    )
