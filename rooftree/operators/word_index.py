"""Build and search an inverted index of OCR text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
)

from rooftree.operators.joins import join_many_to_one
from rooftree.sources.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def index_words(ocr_results: DataFrame) -> DataFrame:
    """Build an inverted index of ``text`` with one row per ``word`` and ``path``.

    A word is a case-sensitive sequence of letters and digits. ``n_times`` is its term frequency, ``lines``
    lists its one-based line numbers, and ``n_scans`` is its document frequency across all paths.
    """
    lines = ocr_results.select(
        "path", posexplode(split("text", "\n")).alias("offset", "line")
    )
    words = lines.withColumn(
        "word", explode(regexp_extract_all("line", lit(_WORD_PATTERN), 0))
    )
    word_counts = words.groupBy("word", "path").agg(
        count("*").alias("n_times"),
        sort_array(collect_set(col("offset") + 1)).alias("lines"),
    )
    postings = materialize(word_counts, "postings").rows
    return join_many_to_one(
        postings, postings.groupBy("word").agg(count("*").alias("n_scans")), ["word"]
    )


def find_scans(index: DataFrame, words: Iterable[str]) -> DataFrame:
    """Return each ``path`` containing all the words, with their total ``n_times``. An empty query matches nothing."""
    query_terms = set(words)
    matches_by_path = index.where(col("word").isin(query_terms)).groupBy("path")
    match_counts = matches_by_path.agg(
        count("*").alias("n_words"), F.sum("n_times").alias("n_times")
    )
    return match_counts.where(col("n_words") == len(query_terms)).drop("n_words")
