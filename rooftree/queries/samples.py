"""Queries that generate synthetic data from the feed's real keys, for sharing and load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooftree.operators.merge import get_distinct_keys
from rooftree.operators.samples import (
    generate_location_keys,
    generate_houses,
    generate_locations,
)
from rooftree.sources.tables import read_table


def synth_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic ratings for every location that is in the feed or that a synthetic house can have."""
    feed_locations_df = read_table(spark, data_dir, "houses").select("loc")
    return generate_locations(
        get_distinct_keys(feed_locations_df.union(generate_location_keys(spark)), "loc")
    )


def synth_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic house for every id in the feed, priced with the list price formula."""
    return generate_houses(
        get_distinct_keys(read_table(spark, data_dir, "houses"), "id")
    )
