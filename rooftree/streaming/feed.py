"""Streaming jobs on the house feed.

These jobs don't use watermarks: files can arrive days late, and late rows must not be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    struct,
    try_subtract,
)

from rooftree.functions.pricing import list_price_as
from rooftree.models.price_model import rmse
from rooftree.operators.enrich import with_ratings
from rooftree.schema import FEED_LINE_KEY, FEED_ORDER, LISTING_COLUMNS, RATING_COLUMNS
from rooftree.sources.scratch import cached
from rooftree.sources.versions import AppendOnlyTable, VersionStore
from rooftree.streaming.base import MergedTable, StreamJob
from rooftree.streaming.ledger import LineLedger

# A row is late if it was uploaded more than this many hours after its export.
LATE_AFTER_HOURS = 24


class FeedEnrichment(StreamJob):
    """Deduplicates feed lines and enriches them with location ratings; unmatched lines are quarantined.

    Redelivered lines are detected with a persisted ledger, so no state accumulates on the executors.
    """

    def __init__(self, spark: SparkSession, root: str, locations: DataFrame) -> None:
        super().__init__(spark, root)
        self._locations = locations
        self._enriched = AppendOnlyTable(spark, f"{self.root}/enriched")
        self._set_aside = AppendOnlyTable(spark, f"{self.root}/set-aside")
        self._ledger = LineLedger(spark, f"{self.root}/ledger")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*FEED_LINE_KEY, *LISTING_COLUMNS, "uploaded_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._enriched:
            return
        with cached(batch_df.dropDuplicates(list(FEED_LINE_KEY))) as deduplicated_df:
            enriched_df = with_ratings(
                self._ledger.unseen(deduplicated_df, batch_id), self._locations
            )
            # Publishing the enriched table is the single commit point for all three tables.
            self._ledger.record(deduplicated_df, batch_id)
            self._set_aside.stage(
                batch_id, enriched_df.where("not found").drop("found", *RATING_COLUMNS)
            )
            self._enriched.publish(batch_id, enriched_df.where("found").drop("found"))

    def result(self) -> DataFrame:
        return self._enriched.read_all()

    def set_aside(self) -> DataFrame:
        """Return the distinct lines quarantined because their location is null or unknown."""
        return self._set_aside.read_through(self._enriched.latest())


class PriceTracker(StreamJob):
    """Tracks each house's first, latest, lowest and highest asking price, in export order.

    All four are min or max aggregates, so duplicates and arrival order don't affect the result.
    The stored table is the only state.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._table = MergedTable(
            spark,
            f"{self.root}/prices",
            lambda target_df, changes_df: _aggregate_price_extremes(
                target_df.unionByName(changes_df)
            ),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        price_event = struct(*FEED_ORDER, "price")
        return stream_df.where(isnotnull("id") & isnotnull("price")).select(
            "id",
            price_event.alias("first"),
            price_event.alias("last"),
            col("price").alias("min_price"),
            col("price").alias("max_price"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Skip pre-aggregation for the first batch: it goes directly to the merge function, which aggregates it.
        self._table.apply(
            batch_id, _aggregate_price_extremes(batch_df) if batch_id else batch_df
        )

    def result(self) -> DataFrame:
        return self._table.read().select(
            "id",
            col("first.exported_at").alias("first_at"),
            col("first.price").alias("first_price"),
            col("last.exported_at").alias("last_at"),
            col("last.price").alias("last_price"),
            try_subtract("last.price", "first.price").alias("price_change"),
            "min_price",
            "max_price",
        )


def _aggregate_price_extremes(price_events_df: DataFrame) -> DataFrame:
    return price_events_df.groupBy("id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


class DailyMonitor(StreamJob):
    """Tracks metrics per export date: row count, late rows, unmatched rows and the list price formula's RMSE.

    The state is one row per day. Each micro-batch publishes all days, so a late row updates the day it belongs to.
    """

    output_mode = "complete"
    n_state_stores = 4

    def __init__(self, spark: SparkSession, root: str, locations: DataFrame) -> None:
        super().__init__(spark, root)
        self._locations = locations
        self._days = VersionStore(spark, f"{self.root}/days")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        late_cutoff = col("exported_at") + expr(f"interval {LATE_AFTER_HOURS} hours")
        enriched_df = with_ratings(stream_df, self._locations).withColumn(
            "list_price", list_price_as("double")
        )
        return enriched_df.groupBy(
            col("exported_at").cast("date").alias("export_date")
        ).agg(
            count("*").alias("n_rows"),
            count_if(col("uploaded_at") > late_cutoff).alias("n_late"),
            count_if(~col("found")).alias("n_unmatched"),
            count(col("price") - col("list_price")).alias("n_priced"),
            rmse("list_price").alias("rmse"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._days:
            # Force evaluation: Spark commits a batch's state only when the batch is computed, even on replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._days.publish(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._days.read_latest()
