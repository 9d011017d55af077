"""Compute a house's list price from its attributes and location ratings."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import col, try_add, when

from rooftree.schema import DOMAINS, RATING_COLUMNS

# List price coefficients: the amount added per unit of each attribute, and per year below the
# maximum expected age.
PRICE_PER_UNIT = {
    "size": 1000,
    "salary": 5000,
    "crime": 5000,
    "rooms": 1000,
    "bathrooms": 500,
}
PRICE_PER_YEAR_YOUNGER = 10000

# For sizes within this magnitude, the formula cannot overflow 64 bits for any 32-bit attribute values.
_MAX_SAFE_MAGNITUDE = 10**15


def list_price_as(data_type: str) -> Column:
    """Compute the list price in the given numeric type. Return null if any input is null."""
    terms = [
        col(name).cast(data_type) * unit_price
        for name, unit_price in PRICE_PER_UNIT.items()
    ]
    years_below_max_age = DOMAINS["year"].high - col("year").cast(data_type)
    return reduce(add, terms, years_below_max_age * PRICE_PER_YEAR_YOUNGER)


def list_price() -> Column:
    """Compute the exact list price. Return null if any input is null or the result overflows 64 bits."""
    is_overflow_safe = col("size").between(-_MAX_SAFE_MAGNITUDE, _MAX_SAFE_MAGNITUDE)
    return when(is_overflow_safe, list_price_as("bigint")).otherwise(
        list_price_as("decimal(20,0)").try_cast("bigint")
    )


def rating_adjusted_price(new_prefix: str) -> Column:
    """Adjust ``price`` for rating changes, reading new ratings from columns prefixed with ``new_prefix``.

    Return null if any input is null or the result overflows 64 bits.
    """
    price_deltas = (
        (col(new_prefix + name).cast("bigint") - col(name)) * PRICE_PER_UNIT[name]
        for name in RATING_COLUMNS
    )
    return try_add("price", reduce(add, price_deltas))
