"""Queries that backfill a streaming job from a stored table.

The table is replayed in batches. The job stops whenever it has caught up, and resumes from its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooftree.models.price_model import fit_forest
from rooftree.models.recognisers import GlyphRecogniser
from rooftree.queries.sql_parts import (
    CURRENT_RATINGS_SQL,
    LIST_PRICE_SQL,
    LISTING_SQL,
    READINGS_SQL,
    matches_sql,
)
from rooftree.schema import IMAGE_FILES, LISTING_COLUMNS, STREAM_COLUMNS
from rooftree.sources.scratch import make_scratch_folder, make_scratch_path
from rooftree.sources.tables import read_table, table_path
from rooftree.streaming.base import StreamJob
from rooftree.streaming.feed import DailyMonitor, FeedEnrichment, PriceTracker
from rooftree.streaming.scans import OcrStreamJob
from rooftree.streaming.sources import replay_as_stream
from rooftree.streaming.updates import HistoryUpsertJob, ModelScoringJob


def _backfill(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    for stream_df in replay_as_stream(
        job.spark,
        table_path(data_dir, table),
        f"{job.root}/landing",
        STREAM_COLUMNS[table],
    ):
        job.catch_up(stream_df)
    return job.result()


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed rows and enrich them with current ratings, dropping rows at unknown locations."""
    job = FeedEnrichment(
        spark,
        make_scratch_folder(spark, "stream"),
        read_table(spark, data_dir, "locations"),
    )
    return _backfill(job, data_dir, "houses").drop("uploaded_at")


STREAM_ENRICH_SQL = f"""
    SELECT DISTINCT file_name, index, {LISTING_SQL}, crime, salary
    FROM houses JOIN ({CURRENT_RATINGS_SQL}) USING (loc)
"""


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming updates into the history, keeping the highest batch number for each house."""
    job = HistoryUpsertJob(
        spark,
        make_scratch_folder(spark, "stream"),
        read_table(spark, data_dir, "house_history"),
    )
    return _backfill(job, data_dir, "house_updates")


STREAM_UPSERT_SQL = f"""
    SELECT {LISTING_SQL}, batch_no FROM house_updates
    QUALIFY id IS NULL OR batch_no = max(batch_no) OVER (PARTITION BY id)
    UNION SELECT {LISTING_SQL}, NULL FROM house_history ANTI JOIN house_updates USING (id)
"""


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each house's first, latest, minimum and maximum asking price from an out-of-order feed."""
    return _backfill(
        PriceTracker(spark, make_scratch_folder(spark, "stream")), data_dir, "houses"
    )


STREAM_PRICE_CHANGES_SQL = """
    SELECT id,
        min(exported_at) AS first_at,
        first(price ORDER BY exported_at, file_name, index) AS first_price,
        max(exported_at) AS last_at,
        last(price ORDER BY exported_at, file_name, index) AS last_price,
        try_cast(last_price::HUGEINT - first_price AS BIGINT) AS price_change,
        min(price) AS min_price, max(price) AS max_price
    FROM houses WHERE id IS NOT NULL AND price IS NOT NULL GROUP BY id
"""


def stream_daily_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, late rows, rows the ETL would drop and the list price formula's RMSE per export date."""
    job = DailyMonitor(
        spark,
        make_scratch_folder(spark, "stream"),
        read_table(spark, data_dir, "locations"),
    )
    return _backfill(job, data_dir, "houses")


STREAM_DAILY_MONITOR_SQL = f"""
    SELECT exported_at::DATE AS export_date, count(*) AS n_rows,
        count(*) FILTER (uploaded_at > exported_at + INTERVAL 24 HOURS) AS n_late,
        count(*) FILTER (ratings.loc IS NULL) AS n_unmatched,
        count(price - {LIST_PRICE_SQL}) AS n_priced,
        sqrt(avg(pow(price - {LIST_PRICE_SQL}, 2))) AS rmse
    FROM houses LEFT JOIN ({CURRENT_RATINGS_SQL}) AS ratings USING (loc)
    GROUP BY export_date
"""


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the history, save it, and use it to score each update row on arrival."""
    model_path = make_scratch_path(spark, "model")
    fit_forest(read_table(spark, data_dir, "house_history")).save(model_path)
    job = ModelScoringJob(spark, make_scratch_folder(spark, "stream"), model_path)
    return _backfill(job, data_dir, "house_updates").select(
        *LISTING_COLUMNS, "batch_no", "prediction"
    )


def stream_ocr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run OCR on each readable image as it arrives."""
    recogniser = GlyphRecogniser.from_table(read_table(spark, data_dir, "glyphs"))
    return _backfill(
        OcrStreamJob(spark, make_scratch_folder(spark, "stream"), recogniser),
        data_dir,
        "scans",
    )


STREAM_OCR_SQL = f"""
    SELECT path, uploaded_at, len(lines)::INT AS n_lines, array_to_string(lines, chr(10)) AS text
    FROM scans JOIN ({READINGS_SQL}) USING (path)
    WHERE {matches_sql(IMAGE_FILES)}
"""
