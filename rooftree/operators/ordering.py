"""Distributed row numbers, running totals and order statistics that avoid a single-task bottleneck.

Rows are range-partitioned by sort order and materialized, so the ranges stay stable if executors
are lost. Each range is then processed independently and offset by the totals of the preceding
ranges. Only those totals, one row per range, are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from rooftree.functions.literals import bigint_array
from rooftree.sources.scratch import materialize


def nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the columns."""
    return [asc_nulls_last(column) for column in columns]


def _range_offset(range_totals: Mapping[int, int]) -> Column:
    ordered_totals = (
        range_totals.get(range_id, 0)
        for range_id in range(max(range_totals, default=0))
    )
    return get(bigint_array(accumulate(ordered_totals, initial=0)), "_range")


def _partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows in ascending order and add the partition id as ``_range``.

    The source partition id breaks ties, so even a large run of equal rows is split across ranges.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    partitioned = tagged.repartitionByRange(*nulls_last(order_by), "_origin")
    return partitioned.select(*df.columns, spark_partition_id().alias("_range"))


def materialize_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Materialize the rows with their ``_range`` partition id. Each range is small enough for one task."""
    return materialize(_partition_by_range(df, order_by), "ranges").rows


def row_index_in_partition() -> Column:
    """Return the 0-based row index within a partition: the lower 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id() % (1 << 33)


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 0-based row number in ascending order, nulls last.

    Tied rows get consecutive numbers.
    """
    sorted_df = _partition_by_range(df, order_by).sortWithinPartitions(
        *nulls_last(order_by)
    )
    materialized = materialize(
        sorted_df.withColumn(output_col, row_index_in_partition()), "ranges"
    ).rows
    range_sizes = dict(materialized.groupBy("_range").count().collect())
    return materialized.withColumn(
        output_col, col(output_col) + _range_offset(range_sizes)
    ).drop("_range")


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add cumulative sums of integer columns, up to and including the current row.

    ``sum_cols`` maps each output column to the input column it sums. Rows must be unique on
    ``order_by``, as they are after grouping by those columns.
    """
    materialized = materialize_range_partitions(df, order_by)
    sum_exprs = [F.sum(column).alias(name) for name, column in sum_cols.items()]
    range_totals = materialized.groupBy("_range").agg(*sum_exprs).collect()
    window = (
        Window.partitionBy("_range")
        .orderBy(*nulls_last(order_by))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(column).over(window)
        + _range_offset({row["_range"]: row[name] for row in range_totals})
        for name, column in sum_cols.items()
    }
    return materialized.withColumns(running_totals).drop("_range")


def exact_quantile(
    df: DataFrame, value: Column, numerator: int, denominator: int
) -> float | None:
    """Return the smallest value whose cumulative fraction is at least ``numerator / denominator``.

    Nulls are ignored. Returns ``None`` if there are no values.
    """
    value_counts = df.select(value.alias("value")).dropna().groupBy("value").count()
    ranked = with_running_totals(value_counts, ["value"], {"rank": "count"})
    n_values = ranked.agg(F.sum("count")).scalar()
    candidates = ranked.where(col("rank") * denominator >= n_values * numerator)
    return candidates.agg(F.min("value")).first()[0]


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within every input partition before the shuffle, so a hot group shuffles
    at most ``n`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)
