"""Queries that join listings with their locations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rooftree.operators.enrich import (
    join_known_locations,
    audit_enrichment,
    with_ratings,
)
from rooftree.plans.etl import run_etl
from rooftree.plans.history import build_history, build_location_list
from rooftree.plans.incremental import IncrementalEtl
from rooftree.queries.buckets import unpack_to_scratch_bucket
from rooftree.queries.sql_parts import (
    CURRENT_RATINGS_SQL,
    LIST_PRICE_SQL,
    LISTING_SQL,
    records_sql,
)
from rooftree.schema import FEED_FILES, LISTING_COLUMNS, LOCATION_FILES
from rooftree.sources.scratch import make_scratch_folder, make_scratch_path
from rooftree.sources.tables import read_table, table_path

FIRST_RUN_AT = datetime(2025, 3, 22)


def etl_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL job on the raw feed and location files and return the enriched rows."""
    config = unpack_to_scratch_bucket(
        spark, data_dir, house_files=[FEED_FILES], location_files=[LOCATION_FILES]
    )
    return run_etl(spark, config).rows


ETL_ENRICH_JOB_SQL = f"""
    SELECT nullif(trim(COLUMNS(*), ' '), '')
    FROM (
        SELECT {LISTING_SQL}
        FROM ({records_sql("house_files", FEED_FILES)})
        JOIN (SELECT loc FROM ({records_sql("location_files", LOCATION_FILES)})) USING (loc)
    )
"""


def etl_new_files_only(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Return the processed-file log after three incremental runs: up to ``first_run_at``, the rest, and a no-op."""
    feed_df = read_table(spark, data_dir, "houses")
    locations_df = read_table(spark, data_dir, "locations")
    etl = IncrementalEtl(spark, make_scratch_folder(spark, "incremental"))
    for cutoff in (first_run_at, None, None):
        etl.run(feed_df, locations_df, cutoff)
    return etl.ledger()


ETL_NEW_FILES_ONLY_SQL = f"""
    SELECT file_name, CASE WHEN max(uploaded_at) < '{FIRST_RUN_AT}' THEN 1 ELSE 2 END AS run_no,
        count(*) AS n_read, coalesce(sum(n_matches), 0)::BIGINT AS n_written
    FROM houses LEFT JOIN (SELECT loc, count(*) AS n_matches FROM locations GROUP BY loc) USING (loc)
    GROUP BY file_name
"""


def enrich_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed listings with a known location, once per matching row in the locations table."""
    return join_known_locations(
        read_table(spark, data_dir, "houses"), read_table(spark, data_dir, "locations")
    )


ENRICH_FACT_COLUMNS_SQL = f"SELECT {LISTING_SQL} FROM houses JOIN locations USING (loc)"


def enrich_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the feed to the current location ratings and flag whether each location was found."""
    feed_df = read_table(spark, data_dir, "houses").select(*LISTING_COLUMNS)
    return with_ratings(feed_df, read_table(spark, data_dir, "locations"))


ENRICH_ATTRIBUTES_SQL = f"""
    SELECT {LISTING_SQL}, crime, salary, ratings.loc IS NOT NULL AS found
    FROM houses LEFT JOIN ({CURRENT_RATINGS_SQL}) AS ratings USING (loc)
"""


def enrich_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per location, the feed rows that the ETL join would silently drop or duplicate."""
    return audit_enrichment(
        read_table(spark, data_dir, "houses"), read_table(spark, data_dir, "locations")
    )


ENRICH_LOSS_AUDIT_SQL = """
    SELECT coalesce(h.loc, l.loc) AS loc, coalesce(h.n, 0) AS n_houses,
        coalesce(l.n, 0) AS n_locations,
        CASE WHEN h.loc = l.loc THEN h.n * l.n ELSE 0 END AS n_enriched,
        CASE WHEN n_houses = 0 THEN 'unused' WHEN n_enriched = 0 THEN 'dropped'
            WHEN n_locations > 1 THEN 'multiplied' ELSE 'ok' END AS status
    FROM (SELECT loc, count(*) AS n FROM houses GROUP BY loc) AS h
    FULL JOIN (SELECT loc, count(*) AS n FROM locations GROUP BY loc) AS l
        ON h.loc IS NOT DISTINCT FROM l.loc
"""


def history_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an initial history from the feed with current ratings and list prices, and write it as CSV."""
    feed_path = table_path(data_dir, "houses")
    locations_path = table_path(data_dir, "locations")
    output = make_scratch_folder(spark, "history")
    return build_history(
        spark, feed_path, locations_path, f"{output}/data.csv", f"{output}/set-aside"
    ).rows.drop("index")


HISTORY_BUILD_JOB_SQL = f"""
    SELECT id, size, loc, rooms, bathrooms, year, try_cast({LIST_PRICE_SQL} AS BIGINT) AS price,
        crime, salary
    FROM houses JOIN ({CURRENT_RATINGS_SQL}) USING (loc)
"""


def location_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the location dimension from the history's most frequent ratings and write it as CSV."""
    history_path = table_path(data_dir, "house_history")
    return build_location_list(
        spark, history_path, make_scratch_path(spark, "locations")
    ).rows.drop("index")


LOCATION_DIMENSION_BUILD_SQL = """
    SELECT loc, crime, salary, n_rows, coalesce(n_variants, 0) AS n_variants
    FROM (SELECT loc, count(*) AS n_rows FROM house_history WHERE loc IS NOT NULL GROUP BY loc)
    LEFT JOIN (
        SELECT loc, crime, salary, count(*) OVER (PARTITION BY loc) AS n_variants
        FROM house_history WHERE crime IS NOT NULL AND salary IS NOT NULL
        GROUP BY loc, crime, salary
        QUALIFY row_number() OVER (PARTITION BY loc ORDER BY count(*) DESC, crime, salary) = 1
    ) USING (loc)
"""
