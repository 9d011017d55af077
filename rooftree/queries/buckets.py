"""Scratch buckets for queries whose jobs read files from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooftree.config import JobConfig
from rooftree.schema import FileSet
from rooftree.sources.packed import unpack_objects
from rooftree.sources.scratch import make_scratch_folder
from rooftree.sources.tables import read_table


def unpack_to_scratch_bucket(
    spark: SparkSession, data_dir: str, **file_sets_by_table: list[FileSet]
) -> JobConfig:
    """Unpack the given file sets from each object table into a scratch bucket and return its job config."""
    bucket = make_scratch_folder(spark, "bucket")
    for table, file_sets in file_sets_by_table.items():
        objects_df = read_table(spark, data_dir, table)
        unpack_objects(
            objects_df,
            bucket,
            *(_resolve_file_set(objects_df, file_set) for file_set in file_sets),
        )
    return JobConfig(bucket, tables=data_dir)


def _resolve_file_set(objects_df: DataFrame, file_set: FileSet) -> FileSet:
    """Resolve a file set specified by key to the object with that exact key, if one exists."""
    if (
        file_set.by_key
        and not objects_df.where(objects_df["path"] == file_set.folder).isEmpty()
    ):
        return FileSet.from_pattern(file_set.folder)
    return file_set
