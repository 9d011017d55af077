"""Connected components and linked-list prefix sums on DataFrames, computed by pointer doubling.

Each iteration is materialized to shared storage to truncate the lineage, and the number of iterations is
logarithmic in the longest path. Both sides of every join are materialized, so Spark can split the skewed
partitions caused by high-degree nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    struct,
)

from rooftree.sources.scratch import materialize
from rooftree.sources.tables import Written

ROOTS_SCHEMA = "node bigint, root bigint"


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``root``. Nodes missing from ``roots`` are left unchanged."""
    joined = df.join(
        roots.select(col("node").alias(column), col("root").alias("_root")),
        column,
        "left",
    )
    return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)


def merge_components(roots: DataFrame, edges: Written) -> DataFrame:
    """Return ``roots`` updated with new edges, each from a root ``high`` to a smaller root ``low``.

    A component's root is its smallest node. Each iteration points every node at its smallest neighbour,
    compresses the paths, and passes the edges between different trees to the next iteration.
    """
    while edges.n_rows:
        new_roots = _compress_paths(
            edges.rows.groupBy(col("high").alias("node")).agg(
                F.min("low").alias("root")
            )
        )
        roots = materialize(
            map_to_roots(roots, "root", new_roots).unionByName(new_roots), "roots"
        ).rows
        cross_edges = map_to_roots(
            map_to_roots(edges.rows, "high", new_roots), "low", new_roots
        ).where(col("high") != col("low"))
        oriented_edges = cross_edges.select(
            greatest("high", "low").alias("high"), least("high", "low").alias("low")
        )
        edges = materialize(oriented_edges, "links")
    return roots


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every ``node`` of a forest at the ``root`` of its tree instead of at its parent."""
    while True:
        parents = materialize(parents, "hooks").rows
        if not parents.join(
            parents.select(col("node").alias("root")), "root", "left_semi"
        ).count():
            return parents
        parents = map_to_roots(parents, "root", parents)


def linked_list_prefix_sums(
    items: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Return the inclusive prefix sums of ``value_columns`` for each ``item``, starting at the head of its list.

    ``previous`` is the item's predecessor, or null for a head. No two items share a predecessor in any
    iteration, so the joins have no hot keys.
    """
    state = materialize(items.select("item", "previous", *value_columns), "lists").rows
    resolved = state.where(isnull("previous"))
    pending = state.where(isnotnull("previous"))
    while not pending.isEmpty():
        predecessors = resolved.unionByName(pending).select(
            col("item").alias("previous"),
            struct("previous", *value_columns).alias("earlier"),
        )
        sums = [
            (col(name) + col("earlier")[name]).alias(name) for name in value_columns
        ]
        state = materialize(
            pending.join(predecessors, "previous").select(
                "item", "earlier.previous", *sums
            ),
            "lists",
        ).rows
        resolved = resolved.unionByName(state.where(isnull("previous")))
        pending = state.where(isnotnull("previous"))
    return resolved.drop("previous")
