"""Enrichment of listings with the location dimension."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from rooftree.errors import RejectedRowsError
from rooftree.operators.joins import join_many_to_one, join_matching_rows
from rooftree.schema import LISTING_COLUMNS, RATING_COLUMNS

UnmatchedPolicy = Literal["keep", "drop", "fail"]


def join_known_locations(houses: DataFrame, locations: DataFrame) -> DataFrame:
    """Inner join houses to locations on ``loc``, returning the seven listing columns once per match.

    Houses with a null or unmatched location are dropped. Join keys may be numeric or strings.
    """
    return join_matching_rows(houses.select(*LISTING_COLUMNS), locations, ["loc"])


def get_current_ratings(locations: DataFrame) -> DataFrame:
    """Return the ratings from the latest revision of each non-null ``loc``, even if those ratings are null."""
    latest_ratings = [
        max_by(rating, "revision").alias(rating) for rating in RATING_COLUMNS
    ]
    return locations.where(isnotnull("loc")).groupBy("loc").agg(*latest_ratings)


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    unmatched: UnmatchedPolicy = "keep",
) -> DataFrame:
    """Join a dimension that has one row per key, adding its columns and a ``found`` match flag.

    The dimension's columns replace any of the same name. Depending on ``unmatched``, rows with a null
    or unmatched key are kept with nulls, are dropped, or raise ``RejectedRowsError``.
    """
    if unmatched not in ("keep", "drop", "fail"):
        raise ValueError(f"unmatched must be keep, drop or fail, not {unmatched!r}")
    dimension_columns = [column for column in dimension.columns if column not in on]
    facts = df.drop(*dimension_columns, "found")
    how = "inner" if unmatched == "drop" else "left"
    joined = join_many_to_one(facts, dimension.withColumn("found", lit(True)), on, how)
    result = joined.select(
        *facts.columns, *dimension_columns, isnotnull("found").alias("found")
    )
    if unmatched == "fail" and (
        unmatched_key := result.where(~col("found")).select(*on).first()
    ):
        raise RejectedRowsError(
            f"some rows have a null or unknown key, such as {unmatched_key}"
        )
    return result


def with_ratings(
    houses: DataFrame, locations: DataFrame, unmatched: UnmatchedPolicy = "keep"
) -> DataFrame:
    """Add each location's current ``crime`` and ``salary`` without duplicating house rows."""
    return join_dimension(houses, get_current_ratings(locations), ["loc"], unmatched)


def audit_enrichment(houses: DataFrame, locations: DataFrame) -> DataFrame:
    """Report the cardinality of ``join_known_locations`` per ``loc``, using counts instead of running the join."""
    combined = houses.select("loc", lit(True).alias("is_house")).unionByName(
        locations.select("loc", lit(False).alias("is_house"))
    )
    counts = combined.groupBy("loc").agg(
        count_if("is_house").alias("n_houses"),
        count_if(~col("is_house")).alias("n_locations"),
    )
    n_enriched = when(isnull("loc"), 0).otherwise(col("n_houses") * col("n_locations"))
    status = (
        when(col("n_houses") == 0, "unused")
        .when(col("n_enriched") == 0, "dropped")
        .when(col("n_locations") > 1, "multiplied")
        .otherwise("ok")
    )
    return counts.withColumn("n_enriched", n_enriched).withColumn("status", status)


def infer_ratings_by_majority(history: DataFrame) -> DataFrame:
    """Rebuild the location dimension from the ratings stored in the history rows.

    Each ``loc`` gets its most frequent pair of non-null ratings, with ties going to the smallest pair.
    ``n_variants`` counts its distinct non-null pairs and ``n_rows`` counts all its rows.
    """
    rating_counts = (
        history.where(isnotnull("loc")).groupBy("loc", *RATING_COLUMNS).count()
    )
    is_complete = isnotnull("crime") & isnotnull("salary")
    sort_key = struct((-col("count")).alias("rarity"), *RATING_COLUMNS)
    summary = rating_counts.groupBy("loc").agg(
        F.min(when(is_complete, sort_key)).alias("winner"),
        F.sum("count").alias("n_rows"),
        count_if(is_complete).alias("n_variants"),
    )
    return summary.select(
        "loc", "winner.crime", "winner.salary", "n_rows", "n_variants"
    )
