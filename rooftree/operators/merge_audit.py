"""Upsert auditing: per-key change logs and row count reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count_if,
    grouping,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from rooftree.functions.conditions import all_of
from rooftree.operators.joins import join_for_grouping, join_many_to_one
from rooftree.operators.merge import get_distinct_keys


def build_change_log(
    table: DataFrame, updates: DataFrame, key: str = "id"
) -> DataFrame:
    """Classify the effect of ``upsert`` on each updated key as ``insert``, ``update`` or ``unchanged``.

    ``changed`` lists the columns whose set of values differs between the two sides. The sets are
    never collected: each value is checked individually for presence on both sides.
    """
    value_cols = [column for column in table.columns if column != key]
    matched = join_many_to_one(
        table, get_distinct_keys(updates, key), [key], "left_semi"
    )
    occurrences = _count_occurrences_by_side(
        matched, updates.where(isnotnull(key)), key, value_cols
    )

    def has_difference(condition: Column) -> Column:
        return bool_or(condition & (least("n_old", "n_new") == 0))

    is_row = col("is_row")
    changed_names = (
        when(has_difference(col("only_column") == column), column)
        for column in value_cols
    )
    key_summary = occurrences.groupBy(key).agg(
        F.sum(when(is_row, col("n_old"))).alias("n_old"),
        F.sum(when(is_row, col("n_new"))).alias("n_new"),
        has_difference(is_row).alias("differs"),
        array_compact(array(*changed_names)).alias("changed"),
    )
    is_insert = col("n_old") == 0
    action = (
        when(is_insert, "insert").when(col("differs"), "update").otherwise("unchanged")
    )
    changed_cols = when(is_insert, array()).otherwise(col("changed"))
    return key_summary.select(
        key, action.alias("action"), "n_old", "n_new", changed_cols.alias("changed")
    )


def _count_occurrences_by_side(
    old_df: DataFrame, new_df: DataFrame, key: str, value_cols: list[str]
) -> DataFrame:
    """Count each whole row (``is_row``) and each column value (``only_column``) per key and side."""
    combined = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.select(*old_df.columns, lit(True).alias("is_new"))
    )
    grouping_sets = [
        [key, *value_cols],
        *([key, column] for column in value_cols if len(value_cols) > 1),
    ]

    def is_grouping_set(columns: list[str]) -> Column:
        return all_of(
            grouping(column) == int(column not in columns) for column in value_cols
        )

    return combined.groupingSets(grouping_sets, key, *value_cols).agg(
        is_grouping_set(value_cols).alias("is_row"),
        coalesce(
            *(when(is_grouping_set([column]), column) for column in value_cols)
        ).alias("only_column"),
        count_if(~col("is_new")).alias("n_old"),
        count_if("is_new").alias("n_new"),
    )


def reconcile_upsert(
    table: DataFrame, updates: DataFrame, merged: DataFrame, by: str, key: str = "id"
) -> DataFrame:
    """Reconcile the input row counts of an ``upsert`` with its ``merged`` output for each value of ``by``.

    A correct merge satisfies ``n_after = n_before - n_replaced - n_collapsed + n_added`` on every row.
    """
    replaced_keys = get_distinct_keys(updates, key).withColumn("replaced", lit(True))
    flagged = join_for_grouping(table, replaced_keys, [key], "left", table.columns)
    row_counts = flagged.groupBy(*flagged.columns).count()
    count_dfs = [
        row_counts.select(
            by,
            col("count").alias("n_before"),
            when(col("replaced"), col("count")).alias("n_replaced"),
            when(isnull("replaced"), col("count") - 1).alias("n_collapsed"),
        ),
        updates.select(by, lit(1).alias("n_added")),
        merged.select(by, lit(1).alias("n_after")),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), count_dfs
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in combined.columns[1:]
    ]
    return combined.groupBy(by).agg(*totals)
