"""DataFrame size estimation and partition sizing. Only ``estimate_grouping_partitions`` triggers a Spark job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Approximate minimum size of a Spark file split.
SMALLEST_SPLIT_BYTES = 4 << 20

# Typical upper bound on the ratio of in-memory size to compressed file size.
COMPRESSION_MARGIN = 8

# A task that sorts and groups this many listings needs a few hundred MB at most.
ROWS_PER_TASK = 250_000


def estimate_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate, which is based on input file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcast_candidate(rows: DataFrame) -> bool:
    """Check whether the input files are far enough below the session's broadcast threshold to scan cheaply.

    This does not guarantee a small in-memory size: the rows must still be measured before broadcasting.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_bytes(rows) * COMPRESSION_MARGIN <= threshold


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum number of bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def get_cluster_parallelism(spark: SparkSession) -> int:
    """Return a partition count large enough to use the whole cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def estimate_grouping_partitions(rows: DataFrame) -> int | None:
    """Return a partition count that caps tasks at about ``ROWS_PER_TASK`` rows, or ``None`` if one per core is enough.

    This counts the rows, because Spark sizes tasks by compressed bytes, a poor predictor of hash table memory.
    """
    spark = rows.sparkSession
    n_partitions = math.ceil(rows.count() / ROWS_PER_TASK)
    return (
        max(n_partitions, get_cluster_parallelism(spark))
        if n_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def repartition_if_small(
    rows: DataFrame, bytes_per_core: int = SMALLEST_SPLIT_BYTES
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    An input with at least ``bytes_per_core`` for every core already has enough splits and is not shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if estimate_bytes(rows) >= n_cores * bytes_per_core:
        return rows
    return rows.repartition(n_cores)


def with_fixed_partitions(rows: DataFrame) -> DataFrame:
    """Pin the partitioning so it is identical on every read, without materializing the rows.

    Spark otherwise recomputes file splits for each job based on the cores available at the time.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )
