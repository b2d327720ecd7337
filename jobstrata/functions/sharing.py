"""Helpers to evaluate an expensive expression once per row. Spark's optimizer would otherwise inline it at each use."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns, all null for a null struct. The single-row generator blocks predicate pushdown."""
    return F.inline(F.array(struct))
