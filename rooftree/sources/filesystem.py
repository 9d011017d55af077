"""Lightweight metadata operations on any storage Spark supports, via the Hadoop FileSystem API."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rooftree.errors import OverlappingPathsError


class FileEntry(NamedTuple):
    """A file or subfolder, with its modification time in epoch milliseconds."""

    name: str
    is_folder: bool
    n_bytes: int
    modified: int


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, without dot segments or a trailing slash."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def encoded_uri(spark: SparkSession, path: str) -> str:
    """Return the qualified path, percent-encoded as in a file source's ``_metadata.file_path``."""
    return _hadoop_path(spark, qualify_path(spark, path)).toUri().toString()


def escape_glob(text: str) -> str:
    """Escape Hadoop glob metacharacters so the text is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a new, uniquely named folder in ``parent`` and delete it when the context exits."""
    temp_folder = make_temporary_folder(spark, parent, label)
    try:
        yield temp_folder
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, temp_folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file within the same filesystem."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, _hadoop_path(spark, new_path)):
        raise OSError(f"cannot rename {path} to {new_path}")


def list_folder(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a folder's direct children, including hidden ones. A missing folder gives an empty list."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    if not len(statuses):
        return []
    collections = spark._jvm.org.apache.commons.collections4
    string_utils = spark._jvm.org.apache.hadoop.util.StringUtils

    # Fetch each field in bulk: one Py4J call per file would take far longer than the listing itself.
    def collect_field(getter: str) -> list[str]:
        transformer = collections.TransformerUtils.invokerTransformer(getter)
        values = collections.CollectionUtils.collect(
            collections.IteratorUtils.getIterator(statuses), transformer
        )
        return string_utils.join("\0", values).split("\0")

    return [
        FileEntry(
            path.rpartition("/")[2], is_folder == "true", int(n_bytes), int(modified)
        )
        for path, is_folder, n_bytes, modified in zip(
            *map(
                collect_field,
                ("getPath", "isDirectory", "getLen", "getModificationTime"),
            ),
            strict=True,
        )
    ]


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children. A missing folder gives an empty list."""
    return [entry.name for entry in list_folder(spark, folder)]


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_listed_files(scan_df: DataFrame) -> int:
    """Return ``len(scan_df.inputFiles())`` without transferring the file names to Python."""
    return len(scan_df._jdf.inputFiles())


def write_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write a small JSON record, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()


def read_record(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a record written by ``write_record``; return ``None`` if it is missing or partially written."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except ValueError:
        return None
    finally:
        stream.close()


def ensure_no_path_overlap(
    spark: SparkSession, output_path: str, input_paths: Iterable[str]
) -> None:
    """Raise if the output path equals, contains or is inside an input path, after normalization.

    Spark clears an output folder before it reads the inputs, so an overlap would cause data loss.
    """
    target = qualify_path(spark, output_path) + "/"
    for path in input_paths:
        source = qualify_path(spark, path) + "/"
        if target.startswith(source) or source.startswith(target):
            raise OverlappingPathsError(f"the output {output_path} overlaps {path}")
