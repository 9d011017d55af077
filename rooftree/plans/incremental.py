"""Incremental ETL that processes each feed file exactly once, including late-arriving files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from rooftree.functions.literals import timestamp
from rooftree.operators.joins import join_many_to_one, join_matching_rows
from rooftree.plans.outcome import JobResult, report_job_result
from rooftree.schema import LISTING_COLUMNS
from rooftree.sources.scratch import materialize
from rooftree.sources.tables import Written
from rooftree.sources.versions import AppendOnlyTable

# Use an IN filter for up to this many new files, so Parquet predicate pushdown skips the rest of the feed.
MAX_NAMED_FILES = 256


class IncrementalEtl:
    """Maintains an append-only enriched table and a ledger of processed files.

    New files are detected by name rather than by watermark, so late arrivals are never missed. A run's
    rows become visible only after its ledger entries are published; an interrupted run is fully reprocessed.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._ledger = AppendOnlyTable(spark, f"{root.rstrip('/')}/ledger", first=1)
        self._enriched = AppendOnlyTable(spark, f"{root.rstrip('/')}/enriched", first=1)

    def ledger(self) -> DataFrame:
        """Return each processed file with its ``run_no`` and its counts of rows read and written."""
        return self._ledger.read_all()

    def table(self) -> DataFrame:
        """Return the enriched rows from all committed runs."""
        return self._enriched.read_through(self._ledger.latest())

    def run(
        self, feed: DataFrame, locations: DataFrame, until: datetime | None = None
    ) -> JobResult:
        """Process new files. If ``until`` is set, include only files whose last row arrived before it."""
        last_run = self._ledger.latest()
        run_no = (last_run or 0) + 1
        files = feed.groupBy("file_name").agg(
            count("*").alias("n_read"), F.max("uploaded_at").alias("arrived_at")
        )
        if until is not None:
            files = files.where(col("arrived_at") < timestamp(until))
        if last_run is not None:
            files = files.join(self.ledger(), "file_name", "left_anti")
        new_files = materialize(files, "new-files")

        new_rows = filter_feed_by_files(
            feed.select("file_name", *LISTING_COLUMNS), new_files
        )
        enriched = self._enriched.stage(
            run_no, join_matching_rows(new_rows, locations, ["loc"])
        )

        written_counts = enriched.rows.groupBy("file_name").agg(
            count("*").alias("n_written")
        )
        ledger_entries = new_files.rows.join(
            written_counts, "file_name", "left"
        ).select(
            "file_name",
            lit(run_no).alias("run_no"),
            "n_read",
            zeroifnull("n_written").alias("n_written"),
        )
        self._ledger.publish(run_no, ledger_entries)
        return report_job_result(
            "incremental etl",
            enriched.rows,
            run_no=run_no,
            n_files=new_files.n_rows,
            n_written=enriched.n_rows,
        )


def filter_feed_by_files(feed: DataFrame, files: Written) -> DataFrame:
    """Return the feed rows whose ``file_name`` appears in the ``files`` table."""
    file_names = files.rows.select("file_name")
    if files.n_rows > MAX_NAMED_FILES:
        return join_many_to_one(feed, file_names, ["file_name"], "left_semi")
    return feed.where(
        col("file_name").isin([row.file_name for row in file_names.collect()])
    )
