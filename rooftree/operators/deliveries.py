"""Data quality checks on deliveries: duplicate objects and incomplete files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    sha2,
    timestamp_diff,
)

from rooftree.operators.joins import join_many_to_one
from rooftree.schema import FEED_LINE_KEY
from rooftree.sources.scratch import materialize


def find_duplicate_objects(objects: DataFrame) -> DataFrame:
    """Return each non-empty duplicate object with its ``original``, the smallest path with identical content.

    Contents are read once, and only their SHA-256 digests are shuffled.
    """
    hashed = objects.select(
        "path",
        octet_length("content").cast("bigint").alias("n_bytes"),
        sha2("content", 256).alias("digest"),
    )
    digests = materialize(hashed.where(col("n_bytes") > 0), "digests").rows
    groups = digests.groupBy("digest").agg(
        F.min("path").alias("original"), count("*").alias("n_objects")
    )
    duplicate_groups = groups.where(col("n_objects") > 1).select("digest", "original")
    duplicates = join_many_to_one(digests, duplicate_groups, ["digest"]).where(
        col("path") != col("original")
    )
    return duplicates.select("path", "original", "n_bytes")


def audit_feed_files(feed: DataFrame) -> DataFrame:
    """Count the distinct, reloaded and missing lines in each feed file.

    Line indexes are 0-based, so ``n_missing`` counts the unused indexes below the maximum.
    ``hours_late`` is the maximum delay from export to upload, in whole hours.
    """
    delay = timestamp_diff("HOUR", "exported_at", "uploaded_at")
    lines = feed.groupBy(*FEED_LINE_KEY).agg(
        count("*").alias("n_loads"), F.max(delay).alias("hours_late")
    )
    n_indexed = count_if(col("index") >= 0)
    return lines.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        F.sum(col("n_loads") - 1).alias("n_reloaded"),
        (greatest(F.max("index"), lit(-1)) - n_indexed + 1).alias("n_missing"),
        F.max("hours_late").alias("hours_late"),
    )
