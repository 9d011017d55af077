"""Ingest raw feed files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, zeroifnull

from rooftree.config import JobConfig
from rooftree.operators.csv_records import validate_feed_records, repair_records
from rooftree.plans.outcome import JobResult, report_job_result
from rooftree.schema import COLUMN_TYPES, FEED_FILES, FEED_LAYOUT, LISTING_COLUMNS
from rooftree.sources.csv_files import read_records, read_typed_csv
from rooftree.sources.filesystem import ensure_no_path_overlap
from rooftree.sources.objects import ensure_no_file_set_overlap
from rooftree.sources.scratch import cached
from rooftree.sources.tables import write_table


def load_feed(
    spark: SparkSession, config: JobConfig, output: str | None = None
) -> JobResult:
    """Load all records from the bucket's feed files into a typed table. Unparseable fields become null."""
    output = output or config.path("loaded-feed")
    ensure_no_file_set_overlap(spark, output, config.bucket, FEED_FILES)
    loaded = write_table(
        read_typed_csv(spark, config.bucket, FEED_FILES).select(
            "path", *LISTING_COLUMNS
        ),
        output,
    )
    return report_job_result("load", loaded.rows, n_records=loaded.n_rows)


def load_repaired_feed(
    spark: SparkSession, config: JobConfig, output: str | None = None
) -> JobResult:
    """Like ``load_feed``, but map columns by each file's header and repair malformed numbers."""
    output = output or config.path("repaired-feed")
    ensure_no_file_set_overlap(spark, output, config.bucket, FEED_FILES)
    loaded = write_table(
        repair_records(read_records(spark, config.bucket, FEED_FILES), LISTING_COLUMNS),
        output,
    )
    totals = loaded.rows.agg(
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("n_repaired", "n_unreadable")
        )
    )
    return report_job_result(
        "repairing load",
        loaded.rows,
        n_records=loaded.n_rows,
        **totals.first().asDict(),
    )


def validate_feed(
    spark: SparkSession, config: JobConfig, output: str | None = None
) -> JobResult:
    """Validate the bucket's feed records and route them to ``typed`` and ``quarantine`` tables under ``output``."""
    root = (output or config.path("validated-feed")).rstrip("/")
    ensure_no_file_set_overlap(spark, root, config.bucket, FEED_FILES)
    records = read_records(spark, config.bucket, FEED_FILES)
    return quarantine_records(records, f"{root}/typed", f"{root}/quarantine")


def quarantine_records(
    records: DataFrame, typed_path: str, quarantine_path: str
) -> JobResult:
    """Write each feed record to either the typed or the quarantine table, and return the quarantined ones.

    Valid records are cast to their declared types, and invalid records keep their raw text. Both
    retain their source file path and line number.
    """
    ensure_no_path_overlap(records.sparkSession, typed_path, [quarantine_path])
    typed_cols = (col(name).cast(COLUMN_TYPES[name]) for name in FEED_LAYOUT)
    with cached(validate_feed_records(records)) as validated_df:
        valid_df = validated_df.where(isnull("reason")).select(
            "path", "line_no", *typed_cols
        )
        invalid_df = validated_df.where(isnotnull("reason")).select(
            "path", "line_no", "reason", "line"
        )
        accepted = write_table(valid_df, typed_path)
        rejected = write_table(invalid_df, quarantine_path)
    return report_job_result(
        "validate",
        rejected.rows,
        n_accepted=accepted.n_rows,
        n_quarantined=rejected.n_rows,
    )
