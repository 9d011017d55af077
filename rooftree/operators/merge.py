"""Upserts and related operations for merging updates into a table by key.

Both sides may contain duplicate and null keys. A null key never matches, but whole-row
comparisons are null-safe. Columns are always resolved by name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    collect_set,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
)

from rooftree.operators.joins import SALT, join_for_grouping, join_many_to_one
from rooftree.operators.ordering import nulls_last, top_n_per_group
from rooftree.operators.sizing import estimate_bytes
from rooftree.schema import require_columns

# When the updates are this many times larger than the table, most of their keys are not in it.
_PREFILTER_SIZE_RATIO = 8

# Lower than any 32-bit batch number.
_BASE_TABLE_BATCH_NO = -(2**32)


def get_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys."""
    return df.select(key).where(isnotnull(key)).distinct()


def get_batch_numbers(updates: DataFrame) -> list[int]:
    """Return the distinct batch numbers in ``updates``, oldest first."""
    return sorted(
        row.batch_no for row in updates.select("batch_no").distinct().collect()
    )


def get_rows_without_updates(
    table: DataFrame, updates: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the distinct rows of ``table`` whose key does not appear in ``updates``.

    The table is shuffled once. Only the keys of the updates are shuffled, and if the updates are
    much larger than the table, they are first filtered to keys present in the table.
    """
    update_keys = updates.select(key)
    if estimate_bytes(update_keys) > _PREFILTER_SIZE_RATIO * estimate_bytes(
        table.select(key)
    ):
        update_keys = join_many_to_one(
            update_keys, get_distinct_keys(table, key), [key], "left_semi"
        )
    return (
        join_for_grouping(
            table,
            get_distinct_keys(update_keys, key),
            [key],
            "left_anti",
            table.columns,
        )
        .distinct()
        .drop(SALT)
    )


def upsert(table: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """Upsert by key, returning the result of ``get_rows_without_updates`` plus every update row.

    All existing rows for an updated key are replaced, and new keys are inserted.
    """
    require_columns(updates, table.columns, "the update")
    return get_rows_without_updates(table, updates, key).unionByName(
        updates.select(*table.columns)
    )


def compute_row_validity_ranges(
    table: DataFrame, updates: DataFrame, key: str = "id"
) -> DataFrame:
    """Compute each row's validity range as if batches were upserted in order, shuffling the table once.

    Returns the distinct rows of the table and of every batch. ``born`` is the ``batch_no`` that adds
    a row, and ``gone`` is the next batch that updates its key, or null if there is none. The table
    after a batch consists of the rows matching ``is_retained_after_batch``, plus all rows of that batch.
    """
    require_columns(updates, [*table.columns, "batch_no"], "the update")
    versioned_updates = updates.select(
        *table.columns, col("batch_no").cast("bigint").alias("born")
    )
    combined = table.withColumn("born", lit(_BASE_TABLE_BATCH_NO)).unionByName(
        versioned_updates
    )
    # collect_set is safe even for hot keys: each set has at most one entry per batch.
    batches_per_key = (
        versioned_updates.where(isnotnull(key))
        .groupBy(key)
        .agg(collect_set("born").alias("_batches"))
    )
    valid_to = array_min(
        F.filter("_batches", lambda batch_no: batch_no > col("born"))
    ).alias("gone")
    joined = join_for_grouping(combined, batches_per_key, [key], "left", table.columns)
    return (
        joined.groupBy(*table.columns, SALT, valid_to)
        .agg(F.min("born").alias("born"))
        .drop(SALT)
    )


def is_retained_after_batch(batch_no: int) -> Column:
    """Check whether a ``compute_row_validity_ranges`` row is in the table both before and after a batch."""
    return (col("born") < batch_no) & (isnull("gone") | (col("gone") > batch_no))


def upsert_newest_batch(
    table: DataFrame, updates: DataFrame, key: str = "id", batch: str = "batch_no"
) -> DataFrame:
    """Merge and deduplicate both sides, keeping each key's latest batch and the rows with a null key.

    A null batch is treated as the oldest. Applying updates is idempotent and order-independent.
    """
    combined = table.unionByName(updates.select(*table.columns))
    versioned = combined.where(isnotnull(key) & isnotnull(batch))
    latest_batches = versioned.groupBy(key).agg(F.max(batch).alias("_newest"))
    is_current = isnull("_newest") | (col(batch) == col("_newest"))
    joined = join_for_grouping(combined, latest_batches, [key], "left", table.columns)
    return joined.where(is_current).select(*table.columns, SALT).distinct().drop(SALT)


def upsert_latest(
    table: DataFrame, feed: DataFrame, recency_cols: Sequence[str], key: str = "id"
) -> DataFrame:
    """Return one row per non-null key: the latest feed row by ``recency_cols``, else the first table row.

    Table rows are ordered by their values, nulls last, and have nulls in ``recency_cols``.
    """
    value_cols = [column for column in table.columns if column != key]
    combined = table.unionByName(
        feed.select(*table.columns, *recency_cols), allowMissingColumns=True
    )
    order_by = [*map(desc_nulls_last, recency_cols), *nulls_last(value_cols)]
    return top_n_per_group(
        combined.where(isnotnull(key)), [key], order_by, 1, "_place"
    ).drop("_place")


def subtract(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``other``.

    A single aggregation handles both comparison and deduplication. Duplicates are combined before
    the shuffle, unlike in the anti join behind ``DataFrame.subtract``.
    """
    require_columns(other, df.columns, "the subtracted table")
    combined = df.withColumn("_removed", lit(False)).unionByName(
        other.select(*df.columns, lit(True).alias("_removed"))
    )
    flagged = combined.groupBy(*df.columns).agg(bool_or("_removed").alias("_removed"))
    return flagged.where(~col("_removed")).drop("_removed")


def union_tables(
    tables: Mapping[str, DataFrame],
    required_cols: Sequence[str],
    optional_cols: Sequence[str] = (),
) -> DataFrame:
    """Union all tables, adding each table's name as a ``source`` column.

    Missing optional columns are filled with nulls. A missing required column raises
    ``MissingColumnsError``.
    """
    dfs = []
    for name, df in tables.items():
        require_columns(df, required_cols, name)
        optional_exprs = [
            column if column in df.columns else lit(None).alias(column)
            for column in optional_cols
        ]
        dfs.append(
            df.select(lit(name).alias("source"), *required_cols, *optional_exprs)
        )
    return reduce(DataFrame.unionByName, dfs)
