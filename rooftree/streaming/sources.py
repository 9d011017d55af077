"""Streaming sources for Parquet files and bucket objects."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, octet_length

from rooftree.functions.keys import UNSAFE_CHAR_PATTERN, percent_decoded
from rooftree.functions.literals import timestamp
from rooftree.schema import COLUMN_TYPES, FileSet
from rooftree.sources import filesystem

# Approximate micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 256 << 30

# By default Spark ignores files a week older than the newest one, which can drop late or copied files.
_MAX_FILE_AGE = "365000d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_parquet_stream(
    spark: SparkSession,
    landing_dir: str,
    columns: Sequence[str],
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files of any age from a landing directory, using the declared column types."""
    schema = ", ".join(f"`{name}` {COLUMN_TYPES[name]}" for name in columns)
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=max_batch_bytes, maxFileAge=_MAX_FILE_AGE)
        .parquet(landing_dir)
    )


def read_object_stream(
    spark: SparkSession, bucket: str, file_set: FileSet
) -> DataFrame:
    """Stream ``path``, ``uploaded_at`` and ``content`` for bucket objects of any age that match a file set.

    Empty objects and those with unsafe names are skipped. ``BucketOcrStreamJob`` ingests them separately.
    """
    directory = file_set.under(bucket).rstrip("/") + "/"
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    objects_df = reader.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES,
        maxFileAge=_MAX_FILE_AGE,
        pathGlobFilter="*".join(map(filesystem.escape_glob, file_set.names.split("*"))),
        recursiveFileLookup=True,
    ).load(filesystem.escape_glob(directory))

    file_name = percent_decoded(col("_metadata.file_name"))
    prefix_length = octet_length("_metadata.file_path") - octet_length(
        "_metadata.file_name"
    )
    is_direct_child = prefix_length == len(
        f"{filesystem.encoded_uri(spark, directory)}/".encode()
    )
    return objects_df.where(
        is_direct_child & ~file_name.rlike(UNSAFE_CHAR_PATTERN)
    ).select(
        concat(lit(file_set.pattern.removesuffix(file_set.names)), file_name).alias(
            "path"
        ),
        col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        "content",
    )


def get_upload_time_range(df: DataFrame) -> tuple[datetime, datetime]:
    """Return the minimum and maximum ``uploaded_at``, or ``datetime.min`` for both if the input is empty."""
    min_time, max_time = df.agg(F.min("uploaded_at"), F.max("uploaded_at")).first()
    return min_time or datetime.min, max_time or datetime.min


def replay_as_stream(
    spark: SparkSession,
    table_path: str,
    landing_dir: str,
    columns: Sequence[str],
    n_intervals: int = 3,
) -> Iterator[DataFrame]:
    """Replay a table into ``landing_dir`` one ``uploaded_at`` interval at a time, yielding the stream after each.

    This copies the table. For a plain backfill, pass the table's directory to ``read_parquet_stream``.
    """
    df = spark.read.parquet(table_path)
    uploaded_at, (min_time, max_time) = col("uploaded_at"), get_upload_time_range(df)
    boundaries = [
        timestamp(min_time + (max_time - min_time) * i / n_intervals)
        for i in range(1, n_intervals)
    ]
    for start, end in pairwise([None, *boundaries, None]):
        interval_df = df if start is None else df.where(uploaded_at >= start)
        interval_df = (
            interval_df if end is None else interval_df.where(uploaded_at < end)
        )
        interval_df.select(*columns).write.mode("append").parquet(landing_dir)
        yield read_parquet_stream(spark, landing_dir, columns)
