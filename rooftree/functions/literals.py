"""Literal expressions for values that ``lit`` handles poorly."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def bigint_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal in a single JVM call, regardless of its length."""
    return expr(f"array({', '.join(f'{value:d}L' for value in values)})").cast(
        "array<bigint>"
    )


def timestamp(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal, avoiding the local time zone shift that ``lit`` would apply."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")
