"""Exact and approximate queries that profile the input tables before a run."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rooftree.operators.deliveries import audit_feed_files
from rooftree.operators.profiling import (
    compute_drift,
    get_first_rows,
    find_frequent_keys,
    profile_key,
    profile_columns,
    find_duplicate_ids,
)
from rooftree.operators.sketches import (
    compute_quantile_boundaries,
    estimate_key_overlap,
    profile_locations,
)
from rooftree.queries.sql_parts import LISTING_SQL
from rooftree.schema import (
    DOMAINS,
    FEATURES,
    FEED_LINE_KEY,
    LABEL,
    LISTING_COLUMNS,
    LISTING_VALUE_COLUMNS,
)
from rooftree.sources.tables import read_table, read_tables

TABLE_KEYS = {
    "houses": "id",
    "house_history": "id",
    "house_updates": "id",
    "locations": "loc",
}
LISTING_TABLES = ("houses", "house_history", "house_updates")
MODEL_COLUMNS = (*FEATURES, LABEL)

# Minimum fraction of feed rows for a location to count as a hot key.
HOT_SHARE = 0.002


def _union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(lit(name).alias("table_name"), "*") for name, df in reports.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct rows, distinct keys and null keys of each typed input table."""
    tables = read_tables(spark, data_dir, *TABLE_KEYS)
    # File name and line index identify a feed row, so prune the other columns before the shuffle.
    tables["houses"] = tables["houses"].select("id", *FEED_LINE_KEY)
    return _union_table_reports(
        {name: profile_key(df, TABLE_KEYS[name]) for name, df in tables.items()}
    )


TABLE_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_distinct_rows,
        count(DISTINCT {key}) AS n_keys, count(*) - count({key}) AS n_null_keys
    FROM {table}
    """ for table, key in TABLE_KEYS.items())


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of each listing table."""
    tables = read_tables(spark, data_dir, *LISTING_TABLES)
    return _union_table_reports(
        {
            name: get_first_rows(df.select(*LISTING_COLUMNS))
            for name, df in tables.items()
        }
    )


HEAD_ROWS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, (row_number() OVER (ORDER BY {LISTING_SQL}))::INT AS row_no,
        {LISTING_SQL}
    FROM {table} QUALIFY row_no <= 5
    """ for table in LISTING_TABLES)


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in the feed, distinguishing identical listings from conflicting ones."""
    return find_duplicate_ids(
        read_table(spark, data_dir, "houses"), LISTING_VALUE_COLUMNS
    )


DUPLICATE_ID_REPORT_SQL = f"""
    SELECT id, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
        count(DISTINCT [{LISTING_SQL}]) AS n_variants,
        min(price) AS min_price, max(price) AS max_price
    FROM houses WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each feed file for duplicate loads, missing lines and late arrival."""
    return audit_feed_files(read_table(spark, data_dir, "houses"))


FEED_FILE_AUDIT_SQL = """
    SELECT file_name, count(DISTINCT index) AS n_lines, count(*) - n_lines AS n_reloaded,
        greatest(max(index), -1) - count(DISTINCT index) FILTER (index >= 0) + 1 AS n_missing,
        max(date_sub('hour', exported_at, uploaded_at)) AS hours_late
    FROM houses GROUP BY file_name
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the model columns in the feed and history, and check them against their domains."""
    domains = {name: DOMAINS[name] for name in MODEL_COLUMNS}
    tables = read_tables(spark, data_dir, "houses", "house_history")
    return _union_table_reports(
        {name: profile_columns(df, domains) for name, df in tables.items()}
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) - count({name}) AS n_null,
        count({name}) AS n_values, count(DISTINCT {name}) AS n_distinct,
        count(*) FILTER (NOT ({in_domain})) AS n_outside,
        min({name})::BIGINT AS min_value, max({name})::BIGINT AS max_value, avg({name}) AS mean_value
    FROM {table}
    """
    for table in ("houses", "house_history")
    for name, in_domain in {
        "size": "size BETWEEN 50 AND 990 AND size % 10 = 0",
        "rooms": "rooms BETWEEN 1 AND 11",
        "bathrooms": "bathrooms BETWEEN 1 AND 11",
        "year": "year BETWEEN 0 AND 99",
        "price": "price BETWEEN 156500 AND 2496500",
    }.items()
)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model column's drift between the history and the feed, to decide whether to retrain."""
    return compute_drift(
        read_table(spark, data_dir, "house_history"),
        read_table(spark, data_dir, "houses"),
        MODEL_COLUMNS,
    )


FEATURE_DRIFT_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(h) AS n_history, count(f) AS n_feed,
        avg(h) AS mean_history, avg(f) AS mean_feed, max(gap) AS distance
    FROM (
        SELECT *, abs(
            count(h) OVER upto / nullif(count(h) OVER (), 0)
            - count(f) OVER upto / nullif(count(f) OVER (), 0)
        ) AS gap
        FROM (
            SELECT {name} AS h, NULL AS f FROM house_history
            UNION ALL SELECT NULL, {name} FROM houses
        )
        WINDOW upto AS (ORDER BY coalesce(h, f))
    )
    """ for name in MODEL_COLUMNS)


def hot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot location keys in the feed, which skew enrichment and training."""
    return find_frequent_keys(read_table(spark, data_dir, "houses"), "loc", HOT_SHARE)


HOT_LOCATIONS_SQL = f"""
    SELECT loc, count(*) AS n_rows, (sum(count(*)) OVER ())::BIGINT AS n_total
    FROM houses WHERE loc IS NOT NULL GROUP BY loc QUALIFY n_rows >= {HOT_SHARE} * n_total
"""


def approx_update_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many houses an upsert of the feed, or of the updates, would replace and insert."""
    sources = read_tables(spark, data_dir, "houses", "house_updates")
    return estimate_key_overlap(read_table(spark, data_dir, "house_history"), sources)


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantile boundaries that split the feed's sizes, ages and prices into 32 bins."""
    return compute_quantile_boundaries(
        read_table(spark, data_dir, "houses"), ["size", "year", "price"], 32
    )


def approx_location_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct house count and price quantiles for each location in the feed."""
    return profile_locations(read_table(spark, data_dir, "houses"))
