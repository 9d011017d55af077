"""Queries that read, validate and write raw files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from rooftree.operators.csv_records import (
    audit_headers,
    cast_labels,
    fields_by_header,
    fields_by_position,
    parse_packed_records,
    repair_records,
    find_unmatched_keys,
)
from rooftree.operators.deliveries import find_duplicate_objects
from rooftree.operators.merge import union_tables
from rooftree.plans.history import export_id_ranges, export_listings
from rooftree.plans.ingest import load_feed, quarantine_records
from rooftree.queries.buckets import unpack_to_scratch_bucket
from rooftree.queries.sql_parts import (
    LISTING_SQL,
    lines_sql,
    matches_sql,
    records_by_header_sql,
    records_sql,
)
from rooftree.schema import (
    COLUMN_TYPES,
    ENRICHED_FILES,
    FEED_FILES,
    HISTORY_FILES,
    IMAGE_FILES,
    LISTING_COLUMNS,
    LOCATION_FILES,
    MERGED_FILES,
    RATING_COLUMNS,
)
from rooftree.sources.csv_files import read_csv, read_records
from rooftree.sources.scratch import make_scratch_folder, make_scratch_path
from rooftree.sources.tables import read_table, table_path

# For each object table, maps its file sets to the job that reads them.
READERS = {
    "house_files": {
        FEED_FILES: "etl",
        HISTORY_FILES: "update",
        ENRICHED_FILES: "update",
        MERGED_FILES: "train",
    },
    "location_files": {LOCATION_FILES: "etl"},
    "scans": {IMAGE_FILES: "ocr"},
}


def _integer_sql(text: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS {data_type}) END"


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed files as the ETL does (untrimmed strings, mapped by position) and drop the index column."""
    bucket = unpack_to_scratch_bucket(spark, data_dir, house_files=[FEED_FILES]).bucket
    return read_csv(spark, bucket, FEED_FILES).drop("index")


CSV_SCAN_SQL = f"""
    SELECT path, id, size, loc, rooms, bathrooms, year, price
    FROM ({records_sql("house_files", FEED_FILES)})
"""


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed files into one typed table. Fields that are not plain integers become null."""
    return load_feed(
        spark, unpack_to_scratch_bucket(spark, data_dir, house_files=[FEED_FILES])
    ).rows


CSV_TYPED_LOAD_SQL = f"""
    SELECT path, {", ".join(f"{_integer_sql(name, COLUMN_TYPES[name])} AS {name}" for name in LISTING_COLUMNS)}
    FROM ({records_sql("house_files", FEED_FILES)})
"""


def csv_repaired_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed records as typed rows, repairing reordered columns and non-standard number formats."""
    return repair_records(
        parse_packed_records(read_table(spark, data_dir, "house_files"), FEED_FILES),
        LISTING_COLUMNS,
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid feed records with their path, line number and reason. Valid records go to a typed table."""
    records_df = parse_packed_records(
        read_table(spark, data_dir, "house_files"), FEED_FILES
    )
    output = make_scratch_folder(spark, "validated")
    return quarantine_records(
        records_df, f"{output}/typed", f"{output}/quarantine"
    ).rows


CSV_QUARANTINE_SQL = f"""
    SELECT path, line_no::BIGINT AS line_no, reason, line
    FROM (
        SELECT *, CASE
            WHEN len(fields) <> 8 THEN 'field_count'
            WHEN id IS NULL OR loc IS NULL THEN 'missing_key'
            WHEN len([f FOR f IN fields IF f <> '' AND {_integer_sql("f", "BIGINT")} IS NULL]) > 0
                THEN 'not_integer'
            WHEN try_cast(size AS BIGINT) NOT BETWEEN 50 AND 990
                OR try_cast(rooms AS BIGINT) NOT BETWEEN 1 AND 11
                OR try_cast(bathrooms AS BIGINT) NOT BETWEEN 1 AND 11
                OR try_cast(year AS BIGINT) NOT BETWEEN 0 AND 99
                OR try_cast(price AS BIGINT) < 1 THEN 'out_of_range'
            END AS reason
        FROM ({records_sql("house_files", FEED_FILES)})
    )
    WHERE reason IS NOT NULL
"""

_AUDITED_FILES = (FEED_FILES, HISTORY_FILES, ENRICHED_FILES)


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which input files a positional read would silently misparse, and which have no records."""
    return audit_headers(read_table(spark, data_dir, "house_files"), _AUDITED_FILES)


CSV_HEADER_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT path, coalesce(names, []) AS names,
        CASE WHEN names IS NULL THEN 'empty'
            WHEN names = {list(file_set.columns)} THEN 'ok'
            WHEN list_sort(names) = {sorted(file_set.columns)} THEN 'reordered'
            ELSE 'different' END AS status,
        coalesce(n_lines - 1, 0) AS n_records
    FROM house_files LEFT JOIN (
        SELECT path, arg_min([lower(trim(f, ' ')) FOR f IN fields], place) AS names,
            count(*) AS n_lines
        FROM ({lines_sql("house_files", file_set)}) GROUP BY path
    ) USING (path)
    WHERE {matches_sql(file_set)}
    """ for file_set in _AUDITED_FILES)

_HISTORY_FOLDERS = [MERGED_FILES, HISTORY_FILES]


def csv_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both history folders into one table of strings, mapping each file's columns by its header."""
    bucket = unpack_to_scratch_bucket(
        spark, data_dir, house_files=_HISTORY_FOLDERS
    ).bucket
    records_df = reduce(
        DataFrame.unionByName,
        (read_records(spark, bucket, file_set) for file_set in _HISTORY_FOLDERS),
    )
    return fields_by_header(records_df, [*LISTING_COLUMNS, *RATING_COLUMNS])


CSV_READ_BY_HEADER_SQL = " UNION ALL ".join(
    f"({records_by_header_sql('house_files', file_set, LISTING_COLUMNS + RATING_COLUMNS)})"
    for file_set in _HISTORY_FOLDERS
)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as seven-column CSV and read it back."""
    return export_listings(
        spark, table_path(data_dir, "house_history"), make_scratch_path(spark, "csv")
    ).rows


CSV_ROUND_TRIP_SQL = f"SELECT {LISTING_SQL} FROM house_history"


def export_id_range_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as up to 256 CSV files, range-partitioned by id, and read them back."""
    return export_id_ranges(
        spark, table_path(data_dir, "house_history"), make_scratch_path(spark, "ranges")
    ).rows


EXPORT_ID_RANGE_FILES_SQL = """
    WITH ranked AS (
        SELECT * EXCLUDE (index), dense_rank() OVER (ORDER BY id NULLS LAST) - 1 AS place
        FROM house_history
    ),
    filed AS (SELECT *, (place // (max(place) OVER () // 256 + 1))::INT AS file_no FROM ranked)
    SELECT file_no,
        row_number() OVER (
            PARTITION BY file_no ORDER BY id, size, loc, rooms, bathrooms, year, price, crime, salary
        ) - 1 AS index,
        id, size, loc, rooms, bathrooms, year, price, crime, salary
    FROM filed
"""


def object_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored object with its size and the job that reads it, or null if no job does."""
    manifest_dfs = (
        read_table(spark, data_dir, store).select(
            lit(store).alias("store"),
            "path",
            "uploaded_at",
            octet_length("content").cast("bigint").alias("n_bytes"),
            coalesce(
                *(
                    when(file_set.matches(col("path")), job)
                    for file_set, job in jobs.items()
                )
            ).alias("read_by"),
        )
        for store, jobs in READERS.items()
    )
    return reduce(DataFrame.unionByName, manifest_dfs)


OBJECT_MANIFEST_SQL = f"""
    SELECT 'house_files' AS store, path, uploaded_at, strlen(content) AS n_bytes,
        CASE WHEN {matches_sql(FEED_FILES)} THEN 'etl'
            WHEN {matches_sql(HISTORY_FILES)} OR {matches_sql(ENRICHED_FILES)} THEN 'update'
            WHEN {matches_sql(MERGED_FILES)} THEN 'train' END AS read_by
    FROM house_files
    UNION ALL
    SELECT 'location_files', path, uploaded_at, strlen(content),
        CASE WHEN {matches_sql(LOCATION_FILES)} THEN 'etl' END
    FROM location_files
    UNION ALL
    SELECT 'scans', path, uploaded_at, octet_length(content),
        CASE WHEN {matches_sql(IMAGE_FILES)} THEN 'ocr' END
    FROM scans
"""


def resent_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicate objects, whose content would be loaded or processed by OCR twice."""
    duplicates_by_store = {
        store: find_duplicate_objects(read_table(spark, data_dir, store))
        for store in READERS
    }
    return union_tables(
        duplicates_by_store, ["path", "original", "n_bytes"]
    ).withColumnRenamed("source", "store")


RESENT_OBJECTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{store}' AS store, path, min(path) OVER (PARTITION BY content) AS original,
        {length_fn}(content) AS n_bytes
    FROM {store} QUALIFY n_bytes > 0 AND path <> original
    """
    for store, length_fn in {
        "house_files": "strlen",
        "location_files": "strlen",
        "scans": "octet_length",
    }.items()
)


def text_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw join keys missing from the location list, suggesting a repair when only formatting differs."""
    feed_df, locations_df = (
        fields_by_position(
            parse_packed_records(read_table(spark, data_dir, table), file_set),
            file_set.columns,
        )
        for table, file_set in (
            ("house_files", FEED_FILES),
            ("location_files", LOCATION_FILES),
        )
    )
    return find_unmatched_keys(feed_df, locations_df, "loc").withColumnRenamed(
        "loc", "loc_text"
    )


TEXT_KEY_MISMATCHES_SQL = f"""
    WITH known AS (SELECT DISTINCT loc FROM ({records_sql("location_files", LOCATION_FILES)})),
    missed AS (
        SELECT loc AS loc_text, count(*) AS n_records,
            regexp_extract(trim(loc, ' '), '^[+]?([0-9]+)([.]0)?$', 1) AS digits
        FROM ({records_sql("house_files", FEED_FILES)}) ANTI JOIN known USING (loc)
        WHERE loc IS NOT NULL GROUP BY loc
    )
    SELECT loc_text, n_records, known.loc AS repaired
    FROM missed LEFT JOIN known
        ON known.loc = CASE WHEN digits <> '' THEN coalesce(nullif(ltrim(digits, '0'), ''), '0') END
"""


def label_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the merged folder's raw prices to numeric labels, distinguishing missing from unparseable values."""
    records_df = parse_packed_records(
        read_table(spark, data_dir, "house_files"), MERGED_FILES
    )
    return cast_labels(
        fields_by_position(records_df, MERGED_FILES.columns).select(
            "path", "id", "price"
        ),
        "price",
    )


LABEL_CAST_SQL = f"""
    SELECT path, id, price,
        CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(price AS DOUBLE)) THEN try_cast(price AS DOUBLE) END AS label,
        CASE WHEN price IS NULL THEN 'missing' WHEN label IS NULL THEN 'bad' ELSE 'ok' END AS status
    FROM ({records_sql("house_files", MERGED_FILES)})
"""
