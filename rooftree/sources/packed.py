"""Write individual files from Spark tasks: unpack a table of objects, or copy files under escaped names."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rooftree.functions.conditions import any_of
from rooftree.functions.keys import escape_file_name
from rooftree.operators.sizing import repartition_if_small
from rooftree.schema import FileSet
from rooftree.sources import filesystem
from rooftree.sources.reports import create_report_df

_CODEC_BY_EXTENSION = {".gz": "gzip", ".bz2": "bz2"}
_COPY_BUFFER_BYTES = 8 << 20


def unpack_objects(objects_df: DataFrame, bucket: str, *file_sets: FileSet) -> int:
    """Write each (``path``, ``content``) row as a file in the bucket and return the number written.

    Only keys in the given file sets are unpacked, which prevents path traversal out of the bucket. Binary
    content is written unchanged. Text is compressed if its key ends in ``.gz`` or ``.bz2``.
    """
    spark = objects_df.sparkSession
    for file_set in file_sets:
        filesystem.make_folder(spark, file_set.under(bucket))
    fs, root = _get_executor_filesystem(spark, bucket)
    codecs = (
        _CODEC_BY_EXTENSION if dict(objects_df.dtypes)["content"] == "string" else {}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open_atomic_writer(
                    fs, f"{root}/{key}", codecs.get(posixpath.splitext(key)[1])
                ) as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"n_objects": [batch.num_rows]})

    matching_df = objects_df.where(
        any_of(file_set.matches(col("path")) for file_set in file_sets)
    )
    counts_df = repartition_if_small(
        matching_df.select("path", col("content").cast("binary"))
    ).mapInArrow(write_partition, "n_objects bigint")
    return counts_df.agg(F.sum("n_objects")).first()[0] or 0


def copy_with_escaped_names(
    spark: SparkSession, source_folder: str, names: Sequence[str], target_folder: str
) -> None:
    """Copy the named files to another folder, renaming each with ``escape_file_name``."""
    source_fs, source_root = _get_executor_filesystem(spark, source_folder)
    target_fs, target_root = _get_executor_filesystem(spark, target_folder)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"].to_pylist():
                with (
                    source_fs.open_input_stream(
                        f"{source_root}/{name}", compression=None
                    ) as input_stream,
                    _open_atomic_writer(
                        target_fs, f"{target_root}/{escape_file_name(name)}"
                    ) as output_stream,
                ):
                    while chunk := input_stream.read(_COPY_BUFFER_BYTES):
                        output_stream.write(chunk)
            yield batch

    names_df = create_report_df(spark, [(name,) for name in names], "name string")
    names_df.mapInArrow(copy_partition, names_df.schema).write.format("noop").mode(
        "append"
    ).save()


@contextmanager
def _open_atomic_writer(
    store: pyarrow.fs.FileSystem, path: str, codec: str | None = None
) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that a failed or retried task leaves no partial object.

    S3 and GCS uploads are already atomic. Elsewhere, write to a hidden temporary file and rename it.
    """
    puts_are_atomic = store.type_name in ("s3", "gcs")
    write_path = (
        path
        if puts_are_atomic
        else f"{posixpath.dirname(path)}/.writing-{uuid.uuid4().hex}"
    )
    with store.open_output_stream(write_path, compression=codec) as stream:
        yield stream
    if write_path != path:
        store.move(write_path, path)


def _get_executor_filesystem(
    spark: SparkSession, bucket: str
) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return a PyArrow filesystem that Python workers can use, and the bucket's path within it."""
    root = filesystem.qualify_path(spark, f"{bucket}/")
    if root.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), root.removeprefix("file:")
    if root.startswith("s3a://"):
        fs = pyarrow.fs.S3FileSystem(
            access_key=spark.conf.get("spark.hadoop.fs.s3a.access.key", None),
            secret_key=spark.conf.get("spark.hadoop.fs.s3a.secret.key", None),
            session_token=spark.conf.get("spark.hadoop.fs.s3a.session.token", None),
            region=spark.conf.get("spark.hadoop.fs.s3a.endpoint.region", None),
            endpoint_override=spark.conf.get("spark.hadoop.fs.s3a.endpoint", None),
        )
        return fs, root.removeprefix("s3a://")
    return pyarrow.fs.FileSystem.from_uri(filesystem.encoded_uri(spark, f"{bucket}/"))
