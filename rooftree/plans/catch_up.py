"""Apply pending update batches in order, resuming after interruptions."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rooftree.errors import RejectedRowsError
from rooftree.operators.merge import (
    get_batch_numbers,
    is_retained_after_batch,
    compute_row_validity_ranges,
    upsert,
)
from rooftree.plans.outcome import JobResult, report_job_result
from rooftree.schema import LISTING_COLUMNS
from rooftree.sources.filesystem import ensure_no_path_overlap
from rooftree.sources.scratch import materialize
from rooftree.sources.versions import VersionStore


def apply_batches(
    spark: SparkSession,
    history: str,
    updates: str,
    output: str,
    max_batches: int | None = None,
) -> JobResult:
    """Upsert pending batches, oldest first, and return the resulting table.

    Each batch publishes a full snapshot versioned by its batch number. The commit marker also
    records the batch as applied, so data and progress stay consistent after an interruption. A run
    applies at most ``max_batches`` batches, and the next run resumes from there.

    A pending batch older than an applied one is rejected because it would overwrite newer values.
    """
    ensure_no_path_overlap(spark, output, [history, updates])
    version_store = VersionStore(spark, output)
    updates_df = spark.read.parquet(updates)
    applied = version_store.numbers()
    pending = [
        batch_no
        for batch_no in get_batch_numbers(updates_df)
        if batch_no not in applied
    ]
    if applied and pending and pending[0] < applied[-1]:
        raise RejectedRowsError(
            f"batch {pending[0]} came after batch {applied[-1]} was applied"
        )

    table = (
        version_store.read_latest()
        if applied
        else spark.read.parquet(history).select(*LISTING_COLUMNS)
    )
    to_apply = pending[:max_batches]
    for batch_no, snapshot in _iter_merged_snapshots(table, updates_df, to_apply):
        table = version_store.stage(batch_no, snapshot).rows
        version_store.commit(batch_no)
    return report_job_result(
        "catch up",
        table,
        applied_before=applied,
        applied_now=to_apply,
        waiting=pending[len(to_apply) :],
    )


def _iter_merged_snapshots(
    table: DataFrame, updates: DataFrame, batch_numbers: list[int]
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each batch number and the resulting snapshot. The table is shuffled only once for all batches."""
    batch_col = col("batch_no")
    if len(batch_numbers) == 1:
        yield batch_numbers[0], upsert(
            table, updates.where(batch_col == batch_numbers[0])
        )
    elif batch_numbers:
        validity_ranges = materialize(
            compute_row_validity_ranges(
                table, updates.where(batch_col.isin(batch_numbers))
            ),
            "lifetimes",
        ).rows
        for batch_no in batch_numbers:
            retained_df = validity_ranges.where(is_retained_after_batch(batch_no))
            batch_df = updates.where(batch_col == batch_no)
            yield batch_no, retained_df.select(*table.columns).unionByName(
                batch_df.select(*table.columns)
            )
