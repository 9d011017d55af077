"""OCR post-processing: evaluate recognised text against transcripts and parse listing cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_zip,
    col,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    levenshtein,
    lit,
    nullif,
    nvl,
    regexp_extract,
    regexp_extract_all,
    split,
    try_divide,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from rooftree.operators.joins import join_many_to_one
from rooftree.operators.merge import get_distinct_keys


def deduplicate_transcripts(transcripts: DataFrame) -> DataFrame:
    """Return each scan's distinct transcripts as upper-case ``typed`` lines, with their count in ``n_copies``."""
    return (
        transcripts.where(isnotnull("transcript"))
        .groupBy("path", upper("transcript").alias("typed"))
        .agg(count("*").alias("n_copies"))
        .withColumn("typed", split("typed", "\n"))
    )


def split_characters(line: Column) -> Column:
    """Split a line into code points, one per character cell. A null line gives an empty array."""
    return regexp_extract_all(nvl(line, lit("")), lit("(?s)."), 0)


def get_transcribed_paths(transcripts: DataFrame) -> DataFrame:
    """Return the distinct paths that have a non-null transcript."""
    return get_distinct_keys(transcripts.where(isnotnull("transcript")), "path")


def _join_transcripts_with_ocr(
    ocr_results: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Join each deduplicated transcript to its scan's OCR lines, added as the ``read`` column."""
    ocr_lines = ocr_results.select("path", split("text", "\n").alias("read"))
    return join_many_to_one(deduplicate_transcripts(transcripts), ocr_lines, ["path"])


def compute_error_rates(ocr_results: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Compute each transcribed scan's character error rate: edits to its ``text`` per transcript character.

    Lines are compared pairwise, treating missing lines as empty. ``ocr_results`` must have one row per path.
    """
    empty_line = lit("")
    line_edits = zip_with(
        "typed",
        "read",
        lambda expected, actual: levenshtein(
            nvl(expected, empty_line), nvl(actual, empty_line)
        ),
    )
    edit_distance = aggregate(line_edits, lit(0).cast("bigint"), lambda acc, x: acc + x)
    totals = (
        _join_transcripts_with_ocr(ocr_results, transcripts)
        .groupBy("path")
        .agg(
            F.sum("n_copies").alias("n_transcripts"),
            F.sum(length(array_join("typed", "")) * col("n_copies")).alias("n_chars"),
            F.sum(edit_distance * col("n_copies")).alias("n_edits"),
        )
    )
    return totals.withColumn("error_rate", try_divide("n_edits", "n_chars"))


def compute_confusion_counts(
    ocr_results: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Count the character cells for each pair of transcript ``typed_symbol`` and OCR ``read_symbol``.

    Lines are compared position by position, padding the shorter one with spaces. Frequent
    mismatches show which glyphs need improving.
    """
    lines = _join_transcripts_with_ocr(ocr_results, transcripts).select(
        "n_copies", inline(arrays_zip("typed", "read"))
    )
    char_arrays = {side: split_characters(col(side)) for side in ("typed", "read")}
    char_pairs = lines.withColumns(char_arrays).select(
        "n_copies", inline(arrays_zip("typed", "read"))
    )
    symbol_cols = [nvl(side, lit(" ")).alias(f"{side}_symbol") for side in char_arrays]
    return char_pairs.groupBy(*symbol_cols).agg(F.sum("n_copies").alias("n_cells"))


def _extract_number_after(prefix: str, line: Column) -> Column:
    digits = regexp_extract(line, rf"\A{prefix} ([0-9]{{1,18}})\z", 1)
    return nullif(digits, lit("")).cast("bigint")


def parse_listing_cards(ocr_results: DataFrame) -> DataFrame:
    """Extract ``path``, ``id`` and ``card_price`` from the OCR results that are listing cards.

    A card's first line is ``HOUSE`` followed by its id. The price is null unless the third line is
    ``PRICE`` followed by a number. OCR errors are not corrected.
    """
    cards = ocr_results.withColumn("lines", split("text", "\n")).select(
        "path",
        _extract_number_after("HOUSE", get("lines", 0)).alias("id"),
        _extract_number_after("PRICE", get("lines", 2)).alias("card_price"),
    )
    return cards.where(isnotnull("id"))


def validate_card_prices(cards: DataFrame, history: DataFrame) -> DataFrame:
    """Validate card prices against the history, adding each house's history row count and a ``status``.

    The status is ``unknown_house``, ``no_price``, ``agrees`` if any of those rows has the card's
    price, or ``differs``. ``cards`` is scanned more than once, so it should be materialized.
    """
    matched_history = join_many_to_one(
        history.select("id", "price"),
        get_distinct_keys(cards, "id"),
        ["id"],
        "left_semi",
    )
    price_counts = matched_history.groupBy("id", col("price").alias("card_price")).agg(
        count("*").alias("n_agreeing")
    )
    history_counts = price_counts.groupBy("id").agg(
        F.sum("n_agreeing").alias("n_history")
    )
    joined = join_many_to_one(
        join_many_to_one(cards, history_counts, ["id"], "left"),
        price_counts,
        ["id", "card_price"],
        "left",
    )
    status = (
        when(isnull("n_history"), "unknown_house")
        .when(isnull("card_price"), "no_price")
        .when(isnotnull("n_agreeing"), "agrees")
        .otherwise("differs")
    )
    return joined.select(
        *cards.columns,
        zeroifnull("n_history").alias("n_history"),
        status.alias("status"),
    )
