"""OCR jobs: extract text from a bucket's images, build a word index, and train a recogniser."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rooftree.config import DEFAULT_SEED, JobConfig
from rooftree.models.recognisers import learn_glyphs
from rooftree.operators.extraction import (
    Recogniser,
    extract_text,
    extract_text_per_content,
)
from rooftree.operators.readings import get_transcribed_paths
from rooftree.operators.splits import assign_split_by_key
from rooftree.operators.word_index import index_words
from rooftree.plans.outcome import JobResult, report_job_result
from rooftree.schema import IMAGE_FILES, FileSet
from rooftree.sources.objects import ensure_no_file_set_overlap, list_files
from rooftree.sources.tables import write_table


def run_ocr(
    spark: SparkSession,
    config: JobConfig,
    recogniser: Recogniser,
    pattern: str = IMAGE_FILES.pattern,
    output: str | None = None,
    per_content: bool = False,
) -> JobResult:
    """Run OCR once on each matching object, and write ``path``, ``status``, ``text`` and ``error``.

    Reports the object count per status. Unreadable objects are recorded without failing the job.
    ``per_content`` deduplicates byte-identical objects before OCR, which is worthwhile with a slow engine.
    """
    images = FileSet.from_pattern(pattern)
    output = output or config.path("texts")
    ensure_no_file_set_overlap(spark, output, config.bucket, images)
    extract = extract_text_per_content if per_content else extract_text
    file_listing = list_files(spark, config.bucket, images)
    written = write_table(
        extract(file_listing.read(skip_broken=True), recogniser), output
    )
    ocr_results = written.rows
    if written.n_rows < len(file_listing.files):
        failure_cols = {
            "status": lit("failed"),
            "text": lit(None).cast("string"),
            "error": lit("cannot be opened"),
        }
        file_listing.keys().join(ocr_results, "path", "left_anti").withColumns(
            failure_cols
        ).write.mode("append").parquet(output)
        ocr_results = spark.read.parquet(output)
    status_counts = {
        f"n_{status}": n
        for status, n in sorted(ocr_results.groupBy("status").count().collect())
    }
    return report_job_result(
        "ocr", ocr_results, n_objects=len(file_listing.files), **status_counts
    )


def build_word_index(ocr_results: DataFrame, output: str) -> JobResult:
    """Write an inverted index of ``path`` and ``text`` rows, sorted by word so searches can skip most of the data."""
    sorted_df = (
        index_words(ocr_results)
        .repartitionByRange("word", "path")
        .sortWithinPartitions("word", "path")
    )
    index = write_table(sorted_df, output)
    return report_job_result("index", index.rows, n_postings=index.n_rows)


def train_recogniser(
    scans: DataFrame, transcripts: DataFrame, output: str, seed: int = DEFAULT_SEED
) -> JobResult:
    """Learn glyphs from 60% of the transcribed scans, and save them as a table.

    Load the table with ``GlyphRecogniser.from_table``. Returns each transcribed ``path`` with its
    split in ``side``. Transcripts in the test split are never used for training.
    """
    split = assign_split_by_key("path", seed=seed)
    glyphs = write_table(
        learn_glyphs(scans, transcripts.where(split == "train")), output
    )
    return report_job_result(
        "train recogniser",
        get_transcribed_paths(transcripts).withColumn("side", split),
        n_glyphs=glyphs.n_rows,
    )
