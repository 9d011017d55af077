"""Number parsers that are stricter than Spark's casts, and other numeric helpers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    lit,
    nullif,
    regexp_extract,
    translate,
    trim,
    when,
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_LENIENT_INTEGER_PATTERN = r"\A *\+?0*([1-9][0-9]*|0)(\.0)? *\z"
_GROUPED_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,3}(,[0-9]{3}){1,6}\z"
# Allow at most 19 decimal places and no negative exponent, so casting to decimal(38,19) never rounds.
_EXACT_DECIMAL_PATTERN = r"\A[+-]?[0-9]{1,19}(\.[0-9]{0,19})?([eE]\+?[0-9]{1,2})?\z"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign. Return null on invalid input or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def repair_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a spreadsheet-formatted integer such as `` 7``, ``7.0``, ``1,250`` or ``1.25e+03``.

    Values are never guessed or rounded: fractions, values with units and overflows return null.
    """
    trimmed = trim(text)
    numeric_text = when(trimmed.rlike(_EXACT_DECIMAL_PATTERN), trimmed).when(
        trimmed.rlike(_GROUPED_INTEGER_PATTERN), translate(trimmed, ",", "")
    )
    value = numeric_text.try_cast("decimal(38,19)")
    return when(value == floor(value), value.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing surrounding spaces. Return null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``7d`` and hexadecimal notation.
    """
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(value), value)


def plain_integer_text(text: Column) -> Column:
    """Normalize integer strings like ``007``, ``+7``, ``7.0`` and `` 7`` to ``7``. Return null otherwise."""
    return nullif(regexp_extract(text, _LENIENT_INTEGER_PATTERN, 1), lit(""))


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. Null, NaN and infinite values return false."""
    return coalesce(F.abs(value.cast("double")) < math.inf, lit(False))


def range_index(column: str, lower_bounds: Sequence[int]) -> Column:
    """Return the index of the last lower bound that is less than or equal to the column value.

    ``lower_bounds`` must be in ascending order. The binary search is unrolled into nested conditionals,
    which Spark compiles. Unlike MLlib's ``Bucketizer``, it is exact for all 64-bit integers. Values below
    the first bound return 0.
    """

    def build_search_expr(low: int, high: int) -> str:
        if high - low <= 1:
            return str(low)
        mid = (low + high) // 2
        return f"if(`{column}` < {lower_bounds[mid]:d}L, {build_search_expr(low, mid)}, {build_search_expr(mid, high)})"

    return expr(build_search_expr(0, len(lower_bounds)))
