"""Populate a bucket with synthetic location, history and feed data for trying out the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rooftree.config import JobConfig
from rooftree.operators.samples import (
    generate_location_keys,
    generate_houses,
    generate_locations,
)
from rooftree.plans.outcome import JobResult, report_job_result
from rooftree.schema import FEED_FILES, HISTORY_FILES, LOCATION_FILES
from rooftree.sources.csv_files import publish_csv_files


def write_sample_history(ids: DataFrame, config: JobConfig) -> JobResult:
    """Write the location list and a history record for each ``id``, with one file per partition."""
    location_keys = generate_location_keys(ids.sparkSession)
    locations = publish_csv_files(
        generate_locations(location_keys, config.seed), config.bucket, LOCATION_FILES
    )
    history = publish_csv_files(
        generate_houses(ids, config.seed, config.seed), config.bucket, HISTORY_FILES
    )
    return report_job_result(
        "sample history",
        history.rows,
        n_locations=locations.n_rows,
        n_history=history.n_rows,
    )


def write_sample_feed(ids: DataFrame, config: JobConfig) -> JobResult:
    """Write a current listing for each ``id``, distinct from its history record, with one file per partition."""
    feed = publish_csv_files(
        generate_houses(ids, config.seed + 1, config.seed), config.bucket, FEED_FILES
    )
    return report_job_result("sample feed", feed.rows, n_feed=feed.n_rows)
