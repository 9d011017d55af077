"""Synthetic houses and locations for demos and load tests.

Every value is derived from a hash of the seed, the column name and the row's key, so the data is
deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from rooftree.config import DEFAULT_SEED
from rooftree.functions.pricing import list_price
from rooftree.schema import (
    COLUMN_TYPES,
    DOMAINS,
    FEATURES,
    RATED_LISTING_COLUMNS,
    RATING_COLUMNS,
)


def sample_uniform(column: str, key: str, seed: int) -> Column:
    """Sample uniformly from the column's expected domain, deterministically for each key and seed."""
    domain = DOMAINS[column]
    hash_value = xxhash64(lit(f"{seed} {column}"), col(key).cast("bigint"))
    return (pmod(hash_value, domain.n_values) * domain.step + domain.low).cast(
        COLUMN_TYPES[column]
    )


def generate_location_keys(spark: SparkSession) -> DataFrame:
    """Generate every possible ``loc`` for a synthetic house, in a single partition."""
    return spark.range(
        DOMAINS["loc"].low, DOMAINS["loc"].high + 1, numPartitions=1
    ).toDF("loc")


def generate_locations(keys: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add synthetic ratings for each ``loc``."""
    return keys.withColumns(
        {rating: sample_uniform(rating, "loc", seed) for rating in RATING_COLUMNS}
    )


def generate_houses(
    keys: DataFrame, seed: int = DEFAULT_SEED, location_seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a synthetic house for each ``id``, priced with the list price formula.

    Ratings match those that ``generate_locations`` produces for its location with ``location_seed``.
    They are regenerated rather than joined to avoid a shuffle.
    """
    houses = keys.withColumns(
        {name: sample_uniform(name, "id", seed) for name in ("loc", *FEATURES)}
    )
    return (
        generate_locations(houses, location_seed)
        .withColumn("price", list_price())
        .select(*RATED_LISTING_COLUMNS)
    )
