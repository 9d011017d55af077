"""ETL job that filters the feed to houses with a known location."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rooftree.config import JobConfig
from rooftree.operators.enrich import join_known_locations
from rooftree.plans.outcome import JobResult, report_job_result
from rooftree.schema import ENRICHED_FILES, FEED_FILES, LISTING_COLUMNS, LOCATION_FILES
from rooftree.sources.csv_files import read_csv, write_csv
from rooftree.sources.filesystem import ensure_no_path_overlap
from rooftree.sources.objects import ensure_no_file_set_overlap
from rooftree.sources.tables import observe_row_count, get_observed_count, write_table


def run_etl(
    spark: SparkSession,
    config: JobConfig,
    output: str | None = None,
    feed: str | None = None,
    locations: str | None = None,
    by_header: bool = False,
) -> JobResult:
    """Join the bucket's raw feed files with its location files, and write the enriched CSV directory.

    ``feed`` and ``locations`` override the input objects or directories within the bucket. All values remain
    strings, so ``7`` and ``07`` are different locations.
    """
    output = output or ENRICHED_FILES.under(config.bucket)
    inputs = FEED_FILES.at(feed), LOCATION_FILES.at(locations)
    ensure_no_file_set_overlap(spark, output, config.bucket, *inputs)
    feed_df, locations_df = (
        read_csv(spark, config.bucket, files, by_header) for files in inputs
    )

    # Observe the feed's row count during the join. If there are no locations to join, it needs a separate count.
    observed_df, observation = observe_row_count(feed_df.select(*LISTING_COLUMNS))
    enriched = write_csv(join_known_locations(observed_df, locations_df), output)
    n_feed = get_observed_count(observation) or feed_df.count()
    return report_job_result(
        "etl",
        enriched.rows,
        n_feed=n_feed,
        n_locations=locations_df.count(),
        n_enriched=enriched.n_rows,
    )


def enrich_table(
    spark: SparkSession, feed: str, locations: str, output: str
) -> JobResult:
    """Run the same join as ``run_etl`` on the Parquet tables at the given paths."""
    ensure_no_path_overlap(spark, output, [feed, locations])
    feed_df = spark.read.parquet(feed)
    enriched = write_table(
        join_known_locations(feed_df, spark.read.parquet(locations)), output
    )
    return report_job_result(
        "enrich", enriched.rows, n_feed=feed_df.count(), n_enriched=enriched.n_rows
    )
