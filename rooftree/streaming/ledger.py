"""Deduplication state for feed lines, persisted in tables rather than held on the executors."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from rooftree.functions.literals import timestamp
from rooftree.operators.joins import join_many_to_one

N_BUCKETS = 16

_BLOCK_KEY = ["file_name", "block"]
_SCHEMA = "file_name string, block bigint, seen bigint, first_upload timestamp_ntz, last_upload timestamp_ntz, bucket int"


class LineLedger:
    """A bitmap index of processed lines, with one bit per (``file_name``, ``index``) in 64-bit blocks.

    Each batch writes one LSM-style run, bucketed by file name. Runs are compacted like carries in a binary
    counter, so ``n`` batches leave about ``log2(n)`` runs to read. A batch reads only the runs of earlier
    batches, so it can safely be recorded again after a restart.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def unseen(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the lines that did not appear in any earlier batch."""
        if not batch_id:
            return lines_df
        seen_df = (
            self.blocks_for(lines_df, batch_id)
            .groupBy(*_BLOCK_KEY)
            .agg(bit_or("seen").alias("seen"))
        )
        joined_df = join_many_to_one(
            lines_df.withColumn("block", _block_number()), seen_df, _BLOCK_KEY, "left"
        )
        return joined_df.where(zeroifnull("seen").bitwiseAND(_bit_mask()) == 0).select(
            *lines_df.columns
        )

    def blocks_for(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        """Return previously recorded blocks for the batch's files, plus any rare file name hash collisions.

        Other buckets are pruned. A redelivered line is an exact copy, so Parquet can also skip data outside
        the batch's upload time range. A single pass over the batch collects its files, buckets and time range.
        """
        # Unlike names, hashes are fixed-width, so the join needs no extra scan to estimate their size.
        file_hash = xxhash64("file_name").alias("file_hash")
        batch_stats = Observation()
        file_hashes_df = (
            lines_df.groupBy(file_hash, _bucket().alias("bucket"))
            .agg(
                F.min("uploaded_at").alias("first"), F.max("uploaded_at").alias("last")
            )
            .observe(batch_stats, collect_set("bucket"), F.min("first"), F.max("last"))
            .select("file_hash")
        )
        history_df = self._read(list(_runs_between(0, batch_id)))
        blocks_df = join_many_to_one(
            history_df.select("*", file_hash),
            file_hashes_df,
            ["file_hash"],
            "left_semi",
        )
        # The stats are available once the join has sized file_hashes_df. Spark still pushes this filter down to the scan.
        buckets, min_uploaded_at, max_uploaded_at = batch_stats.get.values()
        overlaps = (col("first_upload") <= timestamp(max_uploaded_at)) & (
            col("last_upload") >= timestamp(min_uploaded_at)
        )
        return blocks_df.where(col("bucket").isin(buckets) & overlaps).select(
            *history_df.columns
        )

    def record(self, lines_df: DataFrame, batch_id: int) -> None:
        """Write the batch's run, merging its lines with any earlier runs due for compaction."""
        blocks_df = lines_df.select(
            "file_name",
            _block_number().alias("block"),
            _bit_mask().alias("seen"),
            col("uploaded_at").alias("first_upload"),
            col("uploaded_at").alias("last_upload"),
        )
        if runs_to_compact := list(_runs_between(_first_batch_of(batch_id), batch_id)):
            blocks_df = blocks_df.unionByName(
                self._read(runs_to_compact).drop("bucket")
            )
        run_df = blocks_df.groupBy(*_BLOCK_KEY).agg(
            bit_or("seen").alias("seen"),
            F.min("first_upload").alias("first_upload"),
            F.max("last_upload").alias("last_upload"),
        )
        bucketed_df = run_df.withColumn("bucket", _bucket()).hint("rebalance", "bucket")
        bucketed_df.write.mode("overwrite").partitionBy("bucket").parquet(
            f"{self._root}/run={batch_id}"
        )

    def _read(self, run_ids: list[int]) -> DataFrame:
        reader = self._spark.read.schema(f"{_SCHEMA}, run bigint").option(
            "basePath", self._root
        )
        return reader.parquet(
            *(f"{self._root}/run={run_id}" for run_id in run_ids)
        ).drop("run")


def _first_batch_of(run_id: int) -> int:
    return run_id & (run_id + 1)


def _runs_between(start: int, end: int) -> Iterator[int]:
    """Yield the IDs of the runs that cover the batches in ``[start, end)``."""
    while end > start:
        yield end - 1
        end = _first_batch_of(end - 1)


def _bucket() -> Column:
    return pmod(F.hash("file_name"), lit(N_BUCKETS))


def _block_number() -> Column:
    return shiftright("index", 6)


def _bit_mask() -> Column:
    return expr("shiftleft(1L, cast(index & 63 as int))")
