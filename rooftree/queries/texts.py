"""Queries that extract text from scans and web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from rooftree.functions.html import html_text
from rooftree.models.recognisers import GlyphRecogniser
from rooftree.operators.extraction import extract_text, inspect_bitmaps
from rooftree.operators.joins import join_many_to_one
from rooftree.operators.readings import (
    validate_card_prices,
    compute_confusion_counts,
    compute_error_rates,
    parse_listing_cards,
    get_transcribed_paths,
)
from rooftree.operators.sizing import repartition_if_small
from rooftree.plans.ocr import build_word_index, run_ocr, train_recogniser
from rooftree.queries.buckets import unpack_to_scratch_bucket
from rooftree.queries.sql_parts import BITMAPS_SQL, READINGS_SQL, matches_sql
from rooftree.schema import IMAGE_FILES
from rooftree.sources.objects import read_objects
from rooftree.sources.scratch import materialize, make_scratch_path
from rooftree.sources.tables import read_table


def _recognise_scans(scans: DataFrame, glyphs: DataFrame) -> DataFrame:
    """Run OCR and return ``path`` and ``text`` for the readable scans."""
    ocr_df = extract_text(
        repartition_if_small(scans.select("path", "content")),
        GlyphRecogniser.from_table(glyphs),
    )
    return ocr_df.where(col("status") == "ok").select("path", "text")


def _images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scans").where(IMAGE_FILES.matches(col("path")))


def _load_ocr_results_and_transcripts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return OCR results and transcripts, running OCR only on scans that have a transcript."""
    transcripts_df = read_table(spark, data_dir, "scan_transcripts")
    scans_df = join_many_to_one(
        read_table(spark, data_dir, "scans"),
        get_transcribed_paths(transcripts_df),
        ["path"],
        "left_semi",
    )
    return (
        _recognise_scans(scans_df, read_table(spark, data_dir, "glyphs")),
        transcripts_df,
    )


def image_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every image object before OCR to detect corrupt, blank and oversized images."""
    bucket = unpack_to_scratch_bucket(spark, data_dir, scans=[IMAGE_FILES]).bucket
    return inspect_bitmaps(read_objects(spark, bucket, IMAGE_FILES))


IMAGE_SCAN_SQL = f"""
    WITH {BITMAPS_SQL}
    SELECT path, octet_length(content) AS n_bytes, width IS NOT NULL AS readable, width, height, n_ink
    FROM scans LEFT JOIN (
        SELECT path, width, height,
            sum(bit_count(byte::BIGINT >> greatest(8 * (x + 1) - width, 0)))::BIGINT AS n_ink
        FROM bytes GROUP BY ALL
    ) USING (path)
    WHERE {matches_sql(IMAGE_FILES)}
"""


def ocr_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full OCR job, returning a status for every image object and the text of the readable ones."""
    recogniser = GlyphRecogniser.from_table(read_table(spark, data_dir, "glyphs"))
    return run_ocr(
        spark,
        unpack_to_scratch_bucket(spark, data_dir, scans=[IMAGE_FILES]),
        recogniser,
    ).rows.drop("error")


OCR_EXTRACT_JOB_SQL = f"""
    SELECT path,
        CASE WHEN lines IS NOT NULL THEN 'ok' WHEN octet_length(content) = 0 THEN 'empty'
            ELSE 'unreadable' END AS status,
        array_to_string(lines, chr(10)) AS text
    FROM scans LEFT JOIN ({READINGS_SQL}) USING (path)
    WHERE {matches_sql(IMAGE_FILES)}
"""


def ocr_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scan's OCR error rate from the edit distance to its manual transcript."""
    return compute_error_rates(*_load_ocr_results_and_transcripts(spark, data_dir))


def ocr_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count confusions between transcribed and recognised symbols, to show which glyphs need improving."""
    return compute_confusion_counts(*_load_ocr_results_and_transcripts(spark, data_dir))


def ocr_cards_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the house id and price from scanned listing cards and validate them against the history."""
    cards_df = parse_listing_cards(
        _recognise_scans(
            _images(spark, data_dir), read_table(spark, data_dir, "glyphs")
        )
    )
    return validate_card_prices(
        materialize(cards_df, "cards").rows,
        read_table(spark, data_dir, "house_history"),
    )


OCR_CARDS_TO_HISTORY_SQL = f"""
    SELECT path, id, card_price, count(index) AS n_history,
        CASE WHEN n_history = 0 THEN 'unknown_house' WHEN card_price IS NULL THEN 'no_price'
            WHEN bool_or(price = card_price) THEN 'agrees' ELSE 'differs' END AS status
    FROM (
        SELECT path,
            try_cast(regexp_extract(lines[1], '^HOUSE ([0-9]{{1,18}})$', 1) AS BIGINT) AS id,
            try_cast(regexp_extract(lines[3], '^PRICE ([0-9]{{1,18}})$', 1) AS BIGINT) AS card_price
        FROM ({READINGS_SQL}) WHERE {matches_sql(IMAGE_FILES)}
    ) LEFT JOIN house_history USING (id)
    WHERE id IS NOT NULL GROUP BY path, id, card_price
"""


def ocr_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each word in the readable images to the scans and lines containing it."""
    ocr_df = _recognise_scans(
        _images(spark, data_dir), read_table(spark, data_dir, "glyphs")
    )
    return build_word_index(ocr_df, make_scratch_path(spark, "index")).rows


OCR_SEARCH_INDEX_SQL = rf"""
    SELECT word, path, count(*) AS n_times, list_sort(list(DISTINCT line_no::INT)) AS lines,
        count(*) OVER (PARTITION BY word) AS n_scans
    FROM (
        SELECT path, line_no, unnest(regexp_extract_all(line, '[\p{{L}}\p{{Nd}}]+')) AS word
        FROM (
            SELECT path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
            FROM ({READINGS_SQL}) WHERE {matches_sql(IMAGE_FILES)}
        )
    )
    GROUP BY word, path
"""


def ocr_train_recognizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a recogniser on the transcripts, save it, and run it on every readable image."""
    images_df = _images(spark, data_dir)
    model_path = make_scratch_path(spark, "glyphs")
    split_assignments_df = train_recogniser(
        images_df, read_table(spark, data_dir, "scan_transcripts"), model_path
    ).rows
    ocr_df = _recognise_scans(images_df, spark.read.parquet(model_path)).join(
        split_assignments_df, "path", "left"
    )
    return ocr_df.select("path", isnotnull("side").alias("labelled"), "side", "text")


def extract_text_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each stored web page, stripping the HTML markup."""
    pages_df = repartition_if_small(
        read_table(spark, data_dir, "pages").select("page_id", "html")
    )
    return pages_df.select("page_id", html_text(col("html")).alias("text"))


EXTRACT_TEXT_HTML_SQL = r"""
    SELECT page_id, html
        .regexp_replace('(?is)<script.*?</script>|<style.*?</style>', ' ', 'g')
        .regexp_replace('(?s)<!--.*?-->', ' ', 'g')
        .regexp_replace('<[^>]*>', ' ', 'g')
        .replace('&nbsp;', ' ').replace('&lt;', '<').replace('&gt;', '>')
        .replace('&quot;', '"').replace('&amp;', '&')
        .regexp_replace('[ \t\r\n]+', ' ', 'g')
        .trim(' ') AS text
    FROM pages
"""
