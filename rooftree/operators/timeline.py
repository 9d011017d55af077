"""Version history (SCD Type 2) for each house, with a validity interval per version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from rooftree.operators.joins import find_hot_keys, join_many_to_one
from rooftree.operators.ordering import materialize_range_partitions


def versions(
    df: DataFrame, key: str, value_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into one row per version.

    ``version_no`` starts at 1 for each key. The first of ``order_cols`` is the timestamp: ``valid_from``
    comes from the version's first row, and ``valid_to`` is the next version's start, or null. Rows
    that tie on ``order_cols`` must be duplicates. Rows with a null key are dropped.

    Non-skewed keys need one shuffle. Hot keys are range-partitioned and sorted across tasks instead.
    """
    df = df.where(isnotnull(key)).select(key, *value_cols, *order_cols)
    hot_keys = find_hot_keys(df, [key])
    if hot_keys is None:
        return _find_version_runs(df, [key], value_cols, order_cols)
    non_skewed_df = df.join(broadcast(hot_keys), key, "left_anti")
    skewed_df = materialize_range_partitions(
        df.join(broadcast(hot_keys), key, "left_semi"), [key, *order_cols]
    )
    skewed_versions = _merge_adjacent_runs(
        _find_version_runs(skewed_df, [key, "_range"], value_cols, order_cols),
        key,
        value_cols,
    )
    return _find_version_runs(non_skewed_df, [key], value_cols, order_cols).unionByName(
        skewed_versions
    )


def _find_version_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Compute the versions within each group. Each group must fit in a single task."""
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    state = struct(*value_cols)
    time_col = order_cols[0]
    run_starts = df.withColumn("_before", lag(state).over(window)).where(
        ~state.eqNullSafe(col("_before"))
    )
    return run_starts.select(
        *group_cols,
        row_number().over(window).alias("version_no"),
        *value_cols,
        col(time_col).alias("valid_from"),
        lead(time_col).over(window).alias("valid_to"),
    )


def _merge_adjacent_runs(
    runs: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's runs across ``_range`` boundaries into a single version history.

    A range's first run ``continues`` the previous range's last run if their values are equal.
    The windows process one summary row per key and range, rather than one row per run.
    """
    state = struct(*value_cols)
    range_summaries = runs.groupBy(key, "_range").agg(
        count("*").alias("n_runs"),
        min_by(state, "version_no").alias("opening"),
        max_by(state, "version_no").alias("closing"),
        F.min("valid_from").alias("first_start"),
        F.min("valid_to").alias("second_start"),
    )
    running_window = Window.partitionBy(key).orderBy("_range")
    following_window = (
        Window.partitionBy(key)
        .orderBy(desc("_range"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = col("continues")
    n_versions = col("n_runs") - is_continuation.cast("int")
    first_change = when(is_continuation, col("second_start")).otherwise(
        col("first_start")
    )
    adjustments = range_summaries.withColumn(
        "continues", col("opening").eqNullSafe(lag("closing").over(running_window))
    ).select(
        key,
        "_range",
        "continues",
        (F.sum(n_versions).over(running_window) - col("n_runs")).alias("shift"),
        F.min(first_change).over(following_window).alias("next_change"),
    )
    run_starts = join_many_to_one(runs, adjustments, [key, "_range"]).where(
        ~is_continuation | (col("version_no") > 1)
    )
    return run_starts.select(
        key,
        (col("version_no") + col("shift")).cast("int").alias("version_no"),
        *value_cols,
        "valid_from",
        coalesce("valid_to", "next_change").alias("valid_to"),
    )
