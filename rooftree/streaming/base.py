"""Shared components for streaming jobs: checkpointing and tables with exactly-once batch writes."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from rooftree.operators.joins import join_many_to_one
from rooftree.operators.merge import get_distinct_keys
from rooftree.sources.filesystem import get_total_bytes
from rooftree.sources.scratch import scratch_scope
from rooftree.sources.versions import AppendOnlyTable, VersionStore

# Pending changes are compacted into a new snapshot once they reach this fraction of the latest snapshot's size.
COMPACTION_RATIO = 1.0

_INITIAL_SNAPSHOT = -1
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output under one root folder.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. ``store``
    publishes under that ID, so no data is lost or duplicated.
    """

    output_mode = "append"

    # Spark keeps one state store per shuffle partition and writes each of them for every batch.
    # Jobs with little state should set this to a small number.
    n_state_stores: int | None = None

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last published micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval`` if given, otherwise process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._with_own_settings(self.transform(stream_df))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .foreachBatch(self._store_and_tidy)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def _with_own_settings(self, stream_df: DataFrame) -> DataFrame:
        """Move the stream to an isolated session if it needs a config override that must not affect other jobs."""
        if self.n_state_stores is None:
            return stream_df
        isolated_spark = self.spark.newSession()
        view_name = f"stream_{uuid.uuid4().hex}"
        for key, value in self.spark.conf.getAll.items():
            if isolated_spark.conf.isModifiable(key):
                isolated_spark.conf.set(key, value)
        isolated_spark.conf.set(_SHUFFLE_PARTITIONS, self.n_state_stores)
        stream_df.createGlobalTempView(view_name)
        try:
            return isolated_spark.readStream.table(
                f"{isolated_spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            isolated_spark.catalog.dropGlobalTempView(view_name)

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch_df, batch_id)


class MergedTable:
    """A merge-on-read table updated by micro-batches.

    Rewriting a large table for every small batch would cause heavy write amplification. Instead, each batch
    is appended to a change log that ``read`` merges in, and the table is compacted only when the changes
    are as large as the snapshot. The total rewrite cost is therefore proportional to the volume of changes,
    regardless of the number of batches. Readers always see complete batches.

    ``merge(table, changes)`` must give the same result whether batches are merged together or sequentially. It
    receives only the stored rows whose ``id`` is null or appears in the changes; all others are left unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._root = root
        self._merge = merge
        self._snapshots = VersionStore(spark, f"{root}/snapshots")

    def initialise(self, df: DataFrame) -> None:
        """Publish the initial snapshot, unless a snapshot already exists."""
        if self._snapshots.latest() is None:
            self._snapshots.publish(_INITIAL_SNAPSHOT, df)

    def apply(self, batch_id: int, changes_df: DataFrame) -> None:
        """Merge the next batch. Idempotent: reapplying a batch ID doesn't change the table's contents."""
        snapshot_version = self._snapshots.latest()
        if snapshot_version is None:
            self._snapshots.publish(
                batch_id, self._merge(changes_df.limit(0), changes_df)
            )
        elif batch_id > snapshot_version:
            change_log = self._changes_after(snapshot_version)
            change_log.publish(batch_id, changes_df)
            if change_log.n_bytes() >= COMPACTION_RATIO * get_total_bytes(
                self._spark, self._snapshots.path(snapshot_version)
            ):
                self._snapshots.publish(batch_id, self.read())

    def read(self) -> DataFrame:
        """Read the latest snapshot with all published changes merged in."""
        latest_versions = self._snapshots.numbers()[-1:]
        snapshot_df = self._snapshots.read(latest_versions)
        change_log = self._changes_after(*latest_versions)
        if latest_versions[0] + 1 not in change_log:
            return snapshot_df
        changes_df = change_log.read_all()
        flagged_df = join_many_to_one(
            snapshot_df,
            get_distinct_keys(changes_df, "id").withColumn("_changed", lit(True)),
            ["id"],
            "left",
        )
        # Neither branch filters on the id alone, so after a shuffle join they reuse one scan and shuffle of the snapshot.
        is_affected = coalesce("_changed", isnull("id"))
        merged_df = self._merge(
            flagged_df.where(is_affected).select(*snapshot_df.columns), changes_df
        )
        return (
            flagged_df.where(~is_affected)
            .select(*snapshot_df.columns)
            .unionByName(merged_df)
        )

    def _changes_after(self, snapshot_version: int) -> AppendOnlyTable:
        return AppendOnlyTable(
            self._spark, f"{self._root}/changes", first=snapshot_version + 1
        )
