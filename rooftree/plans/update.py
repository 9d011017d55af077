"""The update job and its variants: upsert newer listings into the history by id.

Before writing, every job rejects an output path that overlaps one of its inputs. Inputs are never
modified, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, isnull

from rooftree.config import JobConfig
from rooftree.errors import MergeReconciliationError
from rooftree.operators.enrich import with_ratings
from rooftree.operators.merge import (
    union_tables,
    get_rows_without_updates,
    upsert,
    upsert_latest,
)
from rooftree.operators.merge_audit import reconcile_upsert
from rooftree.operators.recovery import match_missing_ids, with_recovered_ids
from rooftree.plans.etl import run_etl
from rooftree.plans.outcome import JobResult, report_job_result
from rooftree.schema import (
    ENRICHED_FILES,
    FEED_FILES,
    FEED_ORDER,
    HISTORY_FILES,
    LISTING_COLUMNS,
    LOCATION_FILES,
    MERGED_FILES,
    RATED_LISTING_COLUMNS,
)
from rooftree.sources.csv_files import read_csv, write_csv
from rooftree.sources.filesystem import ensure_no_path_overlap
from rooftree.sources.objects import ensure_no_file_set_overlap, list_files
from rooftree.sources.scratch import materialize
from rooftree.sources.tables import write_table
from rooftree.sources.versions import VersionStore


def run_update(
    spark: SparkSession,
    config: JobConfig,
    output: str | None = None,
    history: str | None = None,
    updates: str | None = None,
    by_header: bool = False,
) -> JobResult:
    """Upsert the bucket's enriched CSV files into its history and write the result to the merged folder.

    ``history`` and ``updates`` may point to other objects or folders in the bucket. All values remain
    strings, so ``1`` and ``01`` are different ids.
    """
    output = output or MERGED_FILES.under(config.bucket)
    inputs = HISTORY_FILES.at(history), ENRICHED_FILES.at(updates)
    ensure_no_path_overlap(
        spark, output, [file_set.under(config.bucket) for file_set in inputs]
    )
    history_df, updates_df = (
        read_csv(spark, config.bucket, file_set, by_header).select(*LISTING_COLUMNS)
        for file_set in inputs
    )
    # Materialize the inputs that the merge reads repeatedly, so they are parsed and counted only once.
    materialized_history = materialize(history_df, "history")
    update_ids = materialize(updates_df.select("id"), "updated-ids")
    merged = write_csv(
        get_rows_without_updates(
            materialized_history.rows, update_ids.rows
        ).unionByName(updates_df),
        output,
    )
    return report_job_result(
        "update",
        merged.rows,
        n_history=materialized_history.n_rows,
        n_updates=update_ids.n_rows,
        n_merged=merged.n_rows,
    )


def merge_delivery(
    spark: SparkSession,
    config: JobConfig,
    feed: str | None = None,
    locations: str | None = None,
    history: str | None = None,
    by_header: bool = False,
) -> JobResult:
    """Run the ETL on a delivery and upsert its enriched output into the history.

    Each input may be any object or folder in the bucket. A missing input fails the job before either
    output folder is written.
    """
    inputs = (
        FEED_FILES.at(feed),
        LOCATION_FILES.at(locations),
        HISTORY_FILES.at(history),
    )
    for output in (ENRICHED_FILES, MERGED_FILES):
        ensure_no_file_set_overlap(
            spark, output.under(config.bucket), config.bucket, *inputs
        )
    list_files(spark, config.bucket, HISTORY_FILES.at(history))
    etl_result = run_etl(
        spark, config, feed=feed, locations=locations, by_header=by_header
    )
    update_result = run_update(spark, config, history=history, by_header=by_header)
    return report_job_result(
        "merge delivery",
        update_result.rows,
        **etl_result.figures,
        **update_result.figures,
    )


def upsert_table(
    spark: SparkSession, history: str, updates: str, output: str
) -> JobResult:
    """Upsert the typed Parquet table at ``updates`` into the one at ``history``, writing to ``output``."""
    ensure_no_path_overlap(spark, output, [history, updates])
    history_df = spark.read.parquet(history).select(*LISTING_COLUMNS)
    updates_df = spark.read.parquet(updates)
    merged = write_table(upsert(history_df, updates_df), output)
    n_kept = merged.n_rows - updates_df.count()
    return report_job_result(
        "upsert",
        merged.rows,
        n_history=history_df.count(),
        n_kept=n_kept,
        n_merged=merged.n_rows,
    )


def upsert_rated_table(
    spark: SparkSession, history: str, updates: str, locations: str, output: str
) -> JobResult:
    """Upsert with ratings: retained history rows keep their stored ratings, and updates get the current ones."""
    ensure_no_path_overlap(spark, output, [history, updates, locations])
    rated_updates_df = with_ratings(
        spark.read.parquet(updates), spark.read.parquet(locations)
    )
    merged = write_table(
        upsert(
            spark.read.parquet(history).select(*RATED_LISTING_COLUMNS), rated_updates_df
        ),
        output,
    )
    return report_job_result("upsert with ratings", merged.rows, n_merged=merged.n_rows)


def upsert_latest_table(
    spark: SparkSession, history: str, feed: str, output: str, set_aside: str
) -> JobResult:
    """Upsert the feed, keeping the latest row per house. Rows with a null id are quarantined in ``set_aside``."""
    ensure_no_path_overlap(spark, output, [history, feed])
    ensure_no_path_overlap(spark, set_aside, [history, feed, output])
    history_df = spark.read.parquet(history).select(*LISTING_COLUMNS)
    feed_df = spark.read.parquet(feed)
    null_id_df = union_tables(
        {"history": history_df, "feed": feed_df}, LISTING_COLUMNS, FEED_ORDER
    ).where(isnull("id"))
    n_quarantined = write_table(null_id_df, set_aside).n_rows
    merged = write_table(
        upsert_latest(history_df, feed_df, FEED_ORDER).select(
            *LISTING_COLUMNS, "exported_at"
        ),
        output,
    )
    return report_job_result(
        "upsert latest", merged.rows, n_merged=merged.n_rows, n_set_aside=n_quarantined
    )


def recover_ids(spark: SparkSession, feed: str, history: str, output: str) -> JobResult:
    """Write the full feed with recovered ids filled in and flagged, ready to be merged.

    Returns the match result for each distinct line with a missing id.
    """
    ensure_no_path_overlap(spark, output, [feed, history])
    feed_df = spark.read.parquet(feed)
    matches_df = materialize(
        match_missing_ids(feed_df, spark.read.parquet(history)), "findings"
    ).rows
    written = write_table(with_recovered_ids(feed_df, matches_df), output)
    status_counts = {
        f"n_{status}": n
        for status, n in sorted(matches_df.groupBy("status").count().collect())
    }
    return report_job_result(
        "recover ids", matches_df, n_written=written.n_rows, **status_counts
    )


def publish_reconciled_merge(
    spark: SparkSession, history: str, updates: str, output: str
) -> JobResult:
    """Stage the upsert as the next version at ``output`` and commit it only if row counts reconcile per location.

    Counts are taken from the written output. Returns the per-location reconciliation report; read the table
    with ``VersionStore(spark, output).read_latest()``. Raises ``MergeReconciliationError`` on a count mismatch.
    """
    ensure_no_path_overlap(spark, output, [history, updates])
    history_df = spark.read.parquet(history).select(*LISTING_COLUMNS)
    updates_df = spark.read.parquet(updates)
    version_store = VersionStore(spark, output)
    version = (version_store.latest() or 0) + 1
    merged = version_store.stage(version, upsert(history_df, updates_df))

    reconciliation_df = materialize(
        reconcile_upsert(history_df, updates_df, merged.rows, by="loc"), "ledger"
    ).rows
    expected_count = (
        col("n_before") - col("n_replaced") - col("n_collapsed") + col("n_added")
    )
    if mismatch := reconciliation_df.where(col("n_after") != expected_count).first():
        raise MergeReconciliationError(
            f"{merged.path} is not published, because of {mismatch}"
        )
    version_store.commit(version)
    return report_job_result(
        "balanced merge", reconciliation_df, version=version, n_merged=merged.n_rows
    )
