"""Helpers that keep expensive array expressions from being evaluated more than once."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it for every element of an array."""
    return transform(array(value), lambda x: func(x))[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` in a generator so that the optimiser does not inline it into later filters and projections."""
    return explode(array(value))
