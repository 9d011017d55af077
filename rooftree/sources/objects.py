"""Match objects in a bucket by pattern, list them, and read them as bytes.

Spark's readers silently skip empty files and certain file names, and Hadoop cannot open some other names.
Each folder is therefore listed first, so that every file in a file set is accounted for.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import bit_xor, col, concat, lit, xxhash64

from rooftree.errors import MissingInputError, OverlappingPathsError
from rooftree.functions.keys import is_awkward, percent_decoded
from rooftree.schema import FileSet
from rooftree.sources import filesystem
from rooftree.sources.filesystem import FileEntry
from rooftree.sources.packed import copy_with_escaped_names
from rooftree.sources.reports import create_report_df
from rooftree.sources.scratch import make_scratch_folder

# Spark starts a task for every 32 files, however small they are. Small files are coalesced into fewer tasks.
_FILES_PER_SPARK_TASK = 32
SMALL_FILE_BYTES = 128 << 10
SMALL_FILES_PER_TASK = 2000

_PARALLEL_LISTINGS = 16


@dataclass(frozen=True)
class FileListing:
    """A folder's ``entries`` and the ``files`` selected from them. A file's key is ``prefix`` plus its name."""

    spark: SparkSession
    folder: str
    prefix: str
    entries: Sequence[FileEntry]
    files: Sequence[FileEntry]

    def where(self, predicate: Callable[[FileEntry], bool]) -> FileListing:
        """Return a listing of only the files that match the predicate."""
        return replace(self, files=list(filter(predicate, self.files)))

    def scan(self, reader: DataFrameReader, *columns: Column | str) -> DataFrame:
        """Load the non-empty files with ``reader``, selecting the key as ``path`` and the given columns.

        The rare files with names that Spark or Hadoop cannot handle are read from copies in the shared folder.
        """
        name_col = percent_decoded(col("_metadata.file_name"))
        non_empty_names = {entry.name for entry in self.files if entry.n_bytes}
        unsupported_names = set(filter(is_awkward, non_empty_names))
        df = select_from_files(
            self._load(reader, non_empty_names - unsupported_names, name_col),
            self._key(name_col),
            *columns,
        )
        if not unsupported_names:
            return df
        staging_folder = make_scratch_folder(self.spark, "renamed")
        copy_with_escaped_names(
            self.spark, self.folder, sorted(unsupported_names), staging_folder
        )
        renamed_df = reader.load(filesystem.escape_glob(staging_folder))
        return df.union(
            renamed_df.select(self._key(percent_decoded(name_col)), *columns)
        )

    def read(self, skip_broken: bool = False) -> DataFrame:
        """Read the ``path`` and binary ``content`` of every file, including empty ones.

        A corrupt or missing file fails the read, or is skipped if ``skip_broken`` is set.
        """
        reader = self.spark.read.options(
            ignoreCorruptFiles=skip_broken, ignoreMissingFiles=skip_broken
        )
        empty_files_df = self.where(lambda file: not file.n_bytes).keys().coalesce(1)
        return self.scan(reader.format("binaryFile"), "content").union(
            empty_files_df.withColumn("content", lit(b""))
        )

    def keys(self) -> DataFrame:
        """Return each file's key in a ``path`` column."""
        return create_report_df(
            self.spark,
            [(self.prefix + file.name,) for file in self.files],
            "path string",
        )

    def _key(self, name_col: Column) -> Column:
        return concat(lit(self.prefix), name_col).alias("path")

    def _load(
        self, reader: DataFrameReader, names: set[str], name_col: Column
    ) -> DataFrame:
        """Load the named files. Spark looks up paths one by one, so load the whole folder if it has little else."""
        excluded_names = [
            entry.name
            for entry in self.entries
            if entry.n_bytes and entry.name not in names
        ]
        if len(excluded_names) < len(names) and not any(
            entry.is_folder for entry in self.entries
        ):
            return reader.load(filesystem.escape_glob(f"{self.folder}/")).where(
                ~name_col.isin(excluded_names)
            )
        return reader.load(
            [filesystem.escape_glob(f"{self.folder}/{name}") for name in sorted(names)]
        )


def list_files(spark: SparkSession, bucket: str, file_set: FileSet) -> FileListing:
    """List a file set's folder non-recursively. If its path is a file, select only that file.

    Raises ``MissingInputError`` if the folder doesn't exist, or if a set specified by key has no files.
    """
    folder = filesystem.qualify_path(spark, file_set.under(bucket))
    if filesystem.is_file(spark, file_set.under(bucket)):
        parent, _, name = folder.rpartition("/")
        entries = filesystem.list_folder(spark, f"{parent}/")
        return FileListing(
            spark,
            parent,
            file_set.folder.removesuffix(name),
            entries,
            [e for e in entries if e.name == name],
        )
    if not filesystem.exists(spark, f"{folder}/"):
        raise MissingInputError(f"{folder} does not exist")
    entries = filesystem.list_folder(spark, f"{folder}/")
    matching_files = [
        entry
        for entry in entries
        if not entry.is_folder and file_set.matches_name(entry.name)
    ]
    if file_set.by_key and not matching_files:
        raise MissingInputError(f"{folder} holds no files")
    return FileListing(
        spark,
        folder,
        file_set.pattern.removesuffix(file_set.names),
        entries,
        matching_files,
    )


def read_objects(spark: SparkSession, bucket: str, file_set: FileSet) -> DataFrame:
    """Read the ``path`` and binary ``content`` of all matching objects, regardless of name or size."""
    return list_files(spark, bucket, file_set).read()


def select_from_files(scan_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns from a file scan, coalescing small files into fewer partitions.

    Larger files keep their splits: coalescing those would give one task many splits of a large file.
    """
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    n_files = filesystem.count_listed_files(scan_df)
    if n_files <= n_cores * _FILES_PER_SPARK_TASK:
        return scan_df.select(*columns)
    is_small_file = col("_metadata.file_size") <= SMALL_FILE_BYTES
    coalesced_df = (
        scan_df.where(is_small_file)
        .select(*columns)
        .coalesce(max(n_cores, n_files // SMALL_FILES_PER_TASK))
    )
    return scan_df.where(~is_small_file).select(*columns).unionByName(coalesced_df)


def ensure_no_file_set_overlap(
    spark: SparkSession, output_path: str, bucket: str, *file_sets: FileSet
) -> None:
    """Raise if the output would overwrite an input file set or become part of one."""
    target = filesystem.qualify_path(spark, output_path) + "/"
    for file_set in file_sets:
        folder = filesystem.qualify_path(spark, file_set.under(bucket)) + "/"
        name = target.removeprefix(folder).split("/")[0]
        if folder.startswith(target) or (
            target.startswith(folder) and file_set.matches_name(name)
        ):
            raise OverlappingPathsError(
                f"the output {output_path} overlaps the input {file_set.pattern}"
            )


def list_objects(spark: SparkSession, bucket: str) -> DataFrame:
    """List the ``path`` and ``n_bytes`` of every object in a bucket without opening any of them."""
    root = f"{bucket.rstrip('/')}/"
    if not filesystem.exists(spark, root):
        raise MissingInputError(f"{bucket} does not exist")
    objects, prefixes = [], [""]
    with ThreadPoolExecutor(_PARALLEL_LISTINGS) as pool:
        while prefixes:
            listings = pool.map(
                lambda prefix: filesystem.list_folder(spark, root + prefix), prefixes
            )
            children = [
                (prefix + entry.name, entry)
                for prefix, entries in zip(prefixes, listings)
                for entry in entries
            ]
            objects += [
                (key, entry.n_bytes) for key, entry in children if not entry.is_folder
            ]
            prefixes = [f"{key}/" for key, entry in children if entry.is_folder]
    return create_report_df(spark, objects, "path string, n_bytes bigint")


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the paths, sizes and modification times of the tables' files; return ``None`` if a table is missing.

    Folder modification times can't be used, because object stores don't track them.
    """
    if not all(filesystem.exists(spark, path) for path in paths):
        return None
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    scan_df = reader.load([filesystem.escape_glob(path) for path in paths])
    hashes_df = select_from_files(
        scan_df, xxhash64("path", "length", "modificationTime").alias("hash")
    )
    return hashes_df.agg(bit_xor("hash")).first()[0]
