"""Queries that upsert updates into the history, or audit those upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooftree.operators.joins import join_matching_rows
from rooftree.operators.merge import union_tables, subtract
from rooftree.operators.merge_audit import build_change_log
from rooftree.operators.timeline import versions
from rooftree.plans.catch_up import apply_batches
from rooftree.plans.etl import enrich_table
from rooftree.plans.update import (
    merge_delivery,
    publish_reconciled_merge,
    recover_ids,
    run_update,
    upsert_latest_table,
    upsert_rated_table,
    upsert_table,
)
from rooftree.queries.buckets import unpack_to_scratch_bucket
from rooftree.queries.sql_parts import (
    CURRENT_RATINGS_SQL,
    LISTING_SQL,
    records_by_header_sql,
    records_sql,
    upsert_sql,
)
from rooftree.schema import (
    ENRICHED_FILES,
    FEED_FILES,
    FEED_ORDER,
    HISTORY_FILES,
    LISTING_COLUMNS,
    LISTING_VALUE_COLUMNS,
    LOCATION_FILES,
    RATED_LISTING_COLUMNS,
    RATING_COLUMNS,
)
from rooftree.sources.scratch import make_scratch_folder, make_scratch_path
from rooftree.sources.tables import read_table, read_tables, table_path


def _read_history_and_updates(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name).select(*LISTING_COLUMNS)
        for name in ("house_history", "house_updates")
    ]


def _get_table_paths(data_dir: str, *tables: str) -> list[str]:
    return [table_path(data_dir, table) for table in tables]


def update_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full update job on the raw history and enriched files and return the merged rows."""
    return run_update(
        spark,
        unpack_to_scratch_bucket(
            spark, data_dir, house_files=[HISTORY_FILES, ENRICHED_FILES]
        ),
    ).rows


UPDATE_HISTORY_JOB_SQL = f"""
    WITH history AS ({records_sql("house_files", HISTORY_FILES)}),
    updates AS ({records_sql("house_files", ENRICHED_FILES)})
    SELECT nullif(trim(COLUMNS(*), ' '), '') FROM ({upsert_sql("history", "updates")})
"""


_FEED = FEED_FILES.at("current-data")
_LOCATIONS = LOCATION_FILES.at("loc_data.csv")
_HISTORY = HISTORY_FILES.at("base-data/data.csv")


def delivery_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a raw delivery and upsert it into the history, reading the object or folder at each key by header."""
    config = unpack_to_scratch_bucket(
        spark, data_dir, house_files=[_FEED, _HISTORY], location_files=[_LOCATIONS]
    )
    return merge_delivery(
        spark, config, _FEED.folder, _LOCATIONS.folder, _HISTORY.folder, by_header=True
    ).rows


DELIVERY_MERGE_JOB_SQL = f"""
    WITH history AS ({records_by_header_sql("house_files", _HISTORY, LISTING_COLUMNS)}),
    enriched AS (
        SELECT nullif(trim(COLUMNS(*), ' '), '') FROM (
            SELECT {LISTING_SQL} FROM ({records_by_header_sql("house_files", _FEED, LISTING_COLUMNS)})
            JOIN ({records_by_header_sql("location_files", _LOCATIONS, ["loc"])}) USING (loc)
        )
    )
    SELECT nullif(trim(COLUMNS(*), ' '), '') FROM ({upsert_sql("history", "enriched")})
"""


def recover_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match feed lines without an id to known houses by their attributes, recovering the id of each unique match."""
    return recover_ids(
        spark,
        *_get_table_paths(data_dir, "houses", "house_history"),
        make_scratch_path(spark, "feed"),
    ).rows


RECOVER_MISSING_IDS_SQL = """
    SELECT file_name, index, count(DISTINCT id) AS n_candidates,
        CASE WHEN n_candidates = 1 THEN min(id) END AS recovered_id,
        CASE WHEN NOT bool_and(complete) THEN 'incomplete' WHEN n_candidates = 0 THEN 'unknown'
            WHEN n_candidates = 1 THEN 'recovered' ELSE 'ambiguous' END AS status
    FROM (
        SELECT * EXCLUDE (id), list_count([loc, size, rooms, bathrooms, year]) = 5 AS complete
        FROM houses WHERE id IS NULL
    ) LEFT JOIN (
        SELECT id, loc, size, rooms, bathrooms, year FROM houses
        UNION SELECT id, loc, size, rooms, bathrooms, year FROM house_history
    ) USING (loc, size, rooms, bathrooms, year)
    GROUP BY file_name, index
"""


def upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all pending updates into the history as a single batch."""
    inputs = _get_table_paths(data_dir, "house_history", "house_updates")
    return upsert_table(spark, *inputs, make_scratch_path(spark, "merged")).rows


UPSERT_HISTORY_SQL = upsert_sql("house_history", "house_updates")


def enrich_then_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regular refresh: enrich the feed and upsert it into the history."""
    output = make_scratch_folder(spark, "refresh")
    enrich_table(
        spark, *_get_table_paths(data_dir, "houses", "locations"), f"{output}/enriched"
    )
    return upsert_table(
        spark,
        table_path(data_dir, "house_history"),
        f"{output}/enriched",
        f"{output}/merged",
    ).rows


ENRICH_THEN_UPSERT_SQL = f"""
    WITH enriched AS (SELECT {LISTING_SQL} FROM houses JOIN locations USING (loc))
    {upsert_sql("house_history", "enriched")}
"""


def update_batches_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batches into the history sequentially, stopping and restarting after the first."""
    paths = [
        *_get_table_paths(data_dir, "house_history", "house_updates"),
        make_scratch_folder(spark, "batches"),
    ]
    apply_batches(spark, *paths, max_batches=1)
    return apply_batches(spark, *paths).rows


UPDATE_BATCHES_WITH_RESTART_SQL = f"""
    WITH dated AS (
        SELECT {LISTING_SQL}, -10000000000 AS batch_no FROM house_history
        UNION ALL SELECT {LISTING_SQL}, batch_no FROM house_updates
    ),
    surviving AS (
        SELECT *, batch_no = max(batch_no) OVER () AS is_last FROM dated
        QUALIFY id IS NULL OR batch_no = max(batch_no) OVER (PARTITION BY id)
    )
    SELECT DISTINCT {LISTING_SQL} FROM surviving WHERE NOT is_last
    UNION ALL SELECT {LISTING_SQL} FROM surviving WHERE is_last
"""


def upsert_keep_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert with crime and salary ratings: stored values for retained rows, current values for updates."""
    inputs = _get_table_paths(data_dir, "house_history", "house_updates", "locations")
    return upsert_rated_table(spark, *inputs, make_scratch_path(spark, "merged")).rows


UPSERT_KEEP_ATTRIBUTES_SQL = f"""
    WITH rated AS (SELECT * FROM house_updates LEFT JOIN ({CURRENT_RATINGS_SQL}) USING (loc))
    {upsert_sql("house_history", "rated", ", ".join(RATED_LISTING_COLUMNS))}
"""


def upsert_latest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the history, keeping only the latest row for each house."""
    inputs = _get_table_paths(data_dir, "house_history", "houses")
    output = make_scratch_folder(spark, "latest")
    return upsert_latest_table(
        spark, *inputs, f"{output}/merged", f"{output}/set-aside"
    ).rows


UPSERT_LATEST_WINS_SQL = f"""
    SELECT {LISTING_SQL}, exported_at FROM houses WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY exported_at DESC, file_name DESC, index DESC
    ) = 1
    UNION ALL
    SELECT {LISTING_SQL}, NULL FROM house_history ANTI JOIN houses USING (id) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LISTING_SQL}) = 1
"""


def upsert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-location row counts that must reconcile before the merged table is published."""
    inputs = _get_table_paths(data_dir, "house_history", "house_updates")
    return publish_reconciled_merge(
        spark, *inputs, make_scratch_folder(spark, "balanced")
    ).rows


UPSERT_RECONCILIATION_SQL = f"""
    WITH kept AS (SELECT {LISTING_SQL} FROM house_history ANTI JOIN house_updates USING (id)),
    entries AS (
        SELECT loc, 'before' AS kind FROM house_history
        UNION ALL SELECT loc, 'replaced' FROM house_history SEMI JOIN house_updates USING (id)
        UNION ALL SELECT loc, 'collapsed' FROM (FROM kept EXCEPT ALL SELECT DISTINCT * FROM kept)
        UNION ALL SELECT loc, 'added' FROM house_updates
        UNION ALL SELECT loc, 'after' FROM ({UPSERT_HISTORY_SQL})
    )
    SELECT loc, count(*) FILTER (kind = 'before') AS n_before,
        count(*) FILTER (kind = 'replaced') AS n_replaced,
        count(*) FILTER (kind = 'collapsed') AS n_collapsed,
        count(*) FILTER (kind = 'added') AS n_added,
        count(*) FILTER (kind = 'after') AS n_after
    FROM entries GROUP BY loc
"""


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each house in the pending updates as inserted, updated or unchanged, and list its changed columns."""
    return build_change_log(*_read_history_and_updates(spark, data_dir))


_VALUE_SETS_SQL = ", ".join(
    f"list_sort(list(DISTINCT [{name}])) AS {name}s" for name in LISTING_VALUE_COLUMNS
)
_CHANGED_SQL = ", ".join(
    f"CASE WHEN o.{name}s IS DISTINCT FROM n.{name}s THEN '{name}' END"
    for name in LISTING_VALUE_COLUMNS
)

UPSERT_CHANGE_LOG_SQL = f"""
    WITH sides AS (
        SELECT id, is_new, count(*) AS n_rows, list_sort(list(DISTINCT [{LISTING_SQL}])) AS listings,
            {_VALUE_SETS_SQL}
        FROM (
            SELECT {LISTING_SQL}, false AS is_new FROM house_history
            UNION ALL SELECT {LISTING_SQL}, true FROM house_updates
        )
        WHERE id IS NOT NULL GROUP BY id, is_new
    )
    SELECT id,
        CASE WHEN o.id IS NULL THEN 'insert'
            WHEN o.listings IS NOT DISTINCT FROM n.listings THEN 'unchanged'
            ELSE 'update' END AS action,
        coalesce(o.n_rows, 0) AS n_old, n.n_rows AS n_new,
        [c FOR c IN [{_CHANGED_SQL}] IF c IS NOT NULL AND o.id IS NOT NULL] AS changed
    FROM (FROM sides WHERE is_new) AS n LEFT JOIN (FROM sides WHERE NOT is_new) AS o USING (id)
"""


def matched_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that the pending updates will replace, once per matching update."""
    return join_matching_rows(*_read_history_and_updates(spark, data_dir), ["id"])


MATCHED_HISTORY_SQL = f"""
    SELECT {LISTING_SQL} FROM house_history JOIN (SELECT id FROM house_updates) USING (id)
"""


def subtract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct history rows that have no identical row in the updates."""
    return subtract(*_read_history_and_updates(spark, data_dir))


SUBTRACT_ROWS_SQL = f"""
    SELECT {LISTING_SQL} FROM house_history EXCEPT SELECT {LISTING_SQL} FROM house_updates
"""


def union_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history, updates and feed by column name, tagging each row with its source."""
    return union_tables(
        read_tables(spark, data_dir, "house_history", "house_updates", "houses"),
        LISTING_COLUMNS,
        RATING_COLUMNS,
    )


UNION_ROWS_SQL = f"""
    SELECT 'house_history' AS source, {LISTING_SQL}, crime, salary FROM house_history
    UNION ALL SELECT 'house_updates', {LISTING_SQL}, NULL, NULL FROM house_updates
    UNION ALL SELECT 'houses', {LISTING_SQL}, NULL, NULL FROM houses
"""


def house_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each house's feed versions with validity intervals (SCD Type 2), which an overwrite would lose."""
    return versions(
        read_table(spark, data_dir, "houses"), "id", LISTING_VALUE_COLUMNS, FEED_ORDER
    )


HOUSE_VERSIONS_SQL = f"""
    SELECT id, (row_number() OVER timeline)::INT AS version_no, {", ".join(LISTING_VALUE_COLUMNS)},
        exported_at AS valid_from, lead(exported_at) OVER timeline AS valid_to
    FROM (
        SELECT * FROM (SELECT DISTINCT * FROM houses WHERE id IS NOT NULL)
        QUALIFY [{LISTING_SQL}] IS DISTINCT FROM
            lag([{LISTING_SQL}]) OVER (PARTITION BY id ORDER BY exported_at, file_name, index)
    )
    WINDOW timeline AS (PARTITION BY id ORDER BY exported_at, file_name, index)
"""
