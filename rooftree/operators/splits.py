"""Train/test splits and cross-validation fold assignment."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    rand,
    shiftrightunsigned,
    when,
    xxhash64,
)

from rooftree.config import DEFAULT_SEED
from rooftree.sources.scratch import materialize

TRAIN_TEST_FRACTIONS = {"train": 0.6, "test": 0.4}


def _assign_split(uniform_value: Column, fractions: Mapping[str, float]) -> Column:
    """Map a value in [0, 1) to a split name using the normalized cumulative fractions."""
    total = sum(fractions.values())
    if total <= 0 or min(fractions.values()) < 0:
        raise ValueError(f"shares must not be negative or all zero: {dict(fractions)}")
    *names, last = fractions
    bounds = accumulate(fractions.values())
    return coalesce(
        *(
            when(uniform_value < bound / total, name)
            for name, bound in zip(names, bounds)
        ),
        lit(last),
    )


def _hash_to_unit_interval(key: str, seed: int) -> Column:
    """Hash the key and seed to a deterministic value in [0, 1). All null keys hash to the same value."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(1 << 53)


def assign_split_by_key(
    key: str,
    fractions: Mapping[str, float] = TRAIN_TEST_FRACTIONS,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Assign each key to a split that is stable across tables and runs."""
    return _assign_split(_hash_to_unit_interval(key, seed), fractions)


def assign_fold_by_key(key: str, n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign each key a zero-based fold number that is stable across tables and runs."""
    return floor(_hash_to_unit_interval(key, seed) * n_folds).cast("int")


def with_random_split(
    df: DataFrame,
    fractions: Mapping[str, float] = TRAIN_TEST_FRACTIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``side`` column with a split sampled independently for each row, including duplicates.

    The assignment depends on row order, so the result must be evaluated only once.
    """
    return df.withColumn("side", rand(seed)).withColumn(
        "side", _assign_split(col("side"), fractions)
    )


def materialize_random_split(
    df: DataFrame,
    fractions: Mapping[str, float] = TRAIN_TEST_FRACTIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Materialize ``with_random_split`` so that repeated reads or executor loss cannot reassign rows."""
    return materialize(with_random_split(df, fractions, seed), "split").rows
