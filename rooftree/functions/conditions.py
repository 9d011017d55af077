"""Predicates over multiple columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

from rooftree.schema import DOMAINS


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true. All conditions must be non-null."""
    return reduce(add, (condition.cast("int") for condition in conditions))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(isnotnull(column) for column in columns)


def all_in_range(columns: Iterable[str]) -> Column:
    """Check whether every column is within its expected range in ``DOMAINS``."""
    return all_of(DOMAINS[column].spans(col(column)) for column in columns)
