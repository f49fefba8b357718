"""Small combinators for conditions and other expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, transform


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*columns: str) -> Column:
    """Check that all of the named columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def null_as_false(condition: Column) -> Column:
    """Return `condition` with null treated as false."""
    return coalesce(condition, lit(False))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), func)[0]
