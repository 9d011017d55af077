"""Recover missing listing ids by matching houses on location and features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from rooftree.functions.conditions import all_not_null
from rooftree.operators.joins import join_many_to_one
from rooftree.schema import DESCRIPTION_COLUMNS, FEED_LINE_KEY


def match_missing_ids(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Return ``n_candidates``, ``recovered_id`` and ``status`` for each distinct feed line with a null id.

    Candidates are the ids in either table that match exactly on ``DESCRIPTION_COLUMNS``. The status is
    ``incomplete`` if any of those columns is null. Otherwise it is ``unknown``, ``recovered`` or
    ``ambiguous`` for zero, one or multiple candidates respectively.
    """
    missing_id_rows = (
        feed.where(isnull("id")).select(*FEED_LINE_KEY, *DESCRIPTION_COLUMNS).distinct()
    )
    known_houses = (
        feed.select("id", *DESCRIPTION_COLUMNS)
        .unionByName(history.select("id", *DESCRIPTION_COLUMNS))
        .dropna()
    )
    matched = join_many_to_one(
        known_houses,
        missing_id_rows.select(*DESCRIPTION_COLUMNS).distinct(),
        DESCRIPTION_COLUMNS,
        "left_semi",
    )
    candidates = (
        matched.distinct()
        .groupBy(*DESCRIPTION_COLUMNS)
        .agg(count("*").alias("n_ids"), F.min("id").alias("id"))
    )

    n_candidates = zeroifnull("n_ids")
    status = (
        when(~all_not_null(DESCRIPTION_COLUMNS), "incomplete")
        .when(n_candidates == 0, "unknown")
        .when(n_candidates == 1, "recovered")
        .otherwise("ambiguous")
    )
    return join_many_to_one(
        missing_id_rows, candidates, DESCRIPTION_COLUMNS, "left"
    ).select(
        *FEED_LINE_KEY,
        n_candidates.alias("n_candidates"),
        when(n_candidates == 1, col("id")).alias("recovered_id"),
        status.alias("status"),
    )


def with_recovered_ids(feed: DataFrame, id_matches: DataFrame) -> DataFrame:
    """Fill null feed ids from ``match_missing_ids`` results, keeping all rows and adding an ``id_recovered`` flag."""
    recovered_ids = id_matches.where(isnotnull("recovered_id")).select(
        *FEED_LINE_KEY, "recovered_id"
    )
    filled = join_many_to_one(feed, recovered_ids, FEED_LINE_KEY, "left").withColumn(
        "id", coalesce("id", "recovered_id")
    )
    return filled.select(*feed.columns, isnotnull("recovered_id").alias("id_recovered"))
