"""Streaming OCR jobs for incoming scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis

from rooftree.functions.bitmaps import line_count
from rooftree.functions.keys import is_awkward
from rooftree.operators.extraction import Recogniser, extract_text
from rooftree.operators.sizing import repartition_if_small
from rooftree.schema import IMAGE_FILES, FileSet
from rooftree.sources.filesystem import read_record, write_record
from rooftree.sources.objects import list_files
from rooftree.sources.reports import create_report_df
from rooftree.sources.scratch import cached
from rooftree.sources.versions import AppendOnlyTable
from rooftree.streaming.base import StreamJob
from rooftree.streaming.sources import read_object_stream


class OcrStreamJob(StreamJob):
    """Runs OCR on a stream of ``path``, ``uploaded_at`` and ``content``, writing text and failure tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        recogniser: Recogniser,
        image_files: FileSet = IMAGE_FILES,
    ) -> None:
        super().__init__(spark, root)
        self._recogniser = recogniser
        self._images = image_files
        self._texts = AppendOnlyTable(spark, f"{self.root}/texts")
        self._failures = AppendOnlyTable(spark, f"{self.root}/failures")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        images_df = stream_df.where(self._images.matches(col("path")))
        return images_df.select(
            "path",
            "uploaded_at",
            line_count(col("content")).alias("n_lines"),
            "content",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._texts:
            return
        succeeded = col("status") == "ok"
        # Publishing the text table is the single commit point for both tables.
        with cached(
            extract_text(repartition_if_small(batch_df), self._recogniser)
        ) as ocr_df:
            self._failures.stage(
                batch_id, ocr_df.where(~succeeded).drop("n_lines", "text")
            )
            self._texts.publish(
                batch_id, ocr_df.where(succeeded).drop("status", "error")
            )

    def result(self) -> DataFrame:
        return self._texts.read_all()

    def failures(self) -> DataFrame:
        """Return the objects that failed text extraction, with their ``status`` and ``error``."""
        return self._failures.read_through(self._texts.latest())


class BucketOcrStreamJob(OcrStreamJob):
    """An ``OcrStreamJob`` for objects uploaded to a bucket.

    Each micro-batch also lists the directory and ingests any new objects that Spark's file stream skips.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        recogniser: Recogniser,
        bucket: str,
        image_files: FileSet = IMAGE_FILES,
    ) -> None:
        super().__init__(spark, root, recogniser, image_files)
        self._bucket = bucket

    def arrivals(self) -> DataFrame:
        """Return the input stream to start this job with."""
        return read_object_stream(self.spark, self._bucket, self._images)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._texts:
            return
        ingested_names = set(
            read_record(self.spark, f"{self.root}/passed-over/{batch_id - 1}")["names"]
            if batch_id
            else []
        )
        skipped = list_files(self.spark, self._bucket, self._images).where(
            lambda file: (not file.n_bytes or is_awkward(file.name))
            and file.name not in ingested_names
        )
        names = [*ingested_names, *(file.name for file in skipped.files)]
        write_record(
            self.spark, f"{self.root}/passed-over/{batch_id}", {"names": names}
        )
        if skipped.files:
            mtimes = [
                (skipped.prefix + file.name, file.modified) for file in skipped.files
            ]
            objects_df = skipped.read().join(
                create_report_df(self.spark, mtimes, "path string, modified bigint"),
                "path",
            )
            uploaded_at = timestamp_millis("modified").cast("timestamp_ntz")
            batch_df = batch_df.unionByName(
                self.transform(objects_df.withColumn("uploaded_at", uploaded_at))
            )
        super().store(batch_df, batch_id)
