"""Read and write folders of CSV files with a header line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    struct,
    trim,
    when,
)

from rooftree.functions.conditions import any_of
from rooftree.functions.csv_text import header_names, is_blank
from rooftree.functions.numbers import parse_integer
from rooftree.operators.csv_records import (
    fields_by_header,
    fields_by_position,
    parse_file_records,
)
from rooftree.operators.joins import join_many_to_one
from rooftree.operators.ordering import row_index_in_partition
from rooftree.operators.sizing import get_max_partition_bytes, with_fixed_partitions
from rooftree.schema import COLUMN_TYPES, FileSet
from rooftree.sources import filesystem
from rooftree.sources.filesystem import FileEntry
from rooftree.sources.objects import FileListing, list_files
from rooftree.sources.tables import Written, observe_row_count

# Quotes are escaped by doubling, so a backslash is a literal character. A lone CR is also literal.
CSV_OPTIONS = {"header": True, "sep": ",", "escape": '"', "lineSep": "\n"}

# Compressed files and files above this size are never loaded fully into memory.
MAX_WHOLE_FILE_BYTES = 16 << 20
COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")

_BYTE_ORDER_MARK_BYTES = 3


def read_csv(
    spark: SparkSession, bucket: str, file_set: FileSet, by_header: bool = False
) -> DataFrame:
    """Read a file set's records as the string columns of its layout, plus the source file ``path``.

    Fields are mapped by position, or by each file's own header if ``by_header`` is set. Headers and blank
    lines are skipped. Empty and missing fields are null, extra fields are ignored, and nothing is trimmed.
    """
    parse_fields = fields_by_header if by_header else fields_by_position
    return parse_fields(read_records(spark, bucket, file_set), file_set.columns)


def read_typed_csv(spark: SparkSession, bucket: str, file_set: FileSet) -> DataFrame:
    """Read like ``read_csv`` and cast to the declared types. Fields that are not plain integers become null."""
    typed_columns = {
        name: parse_integer(col(name), COLUMN_TYPES[name]) for name in file_set.columns
    }
    return read_csv(spark, bucket, file_set).withColumns(typed_columns)


def read_records(
    spark: SparkSession,
    bucket: str,
    file_set: FileSet,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a file set's unparsed records as ``path``, ``names``, ``line_no`` and ``line``.

    Small files are read whole, in one pass. Larger files are split across tasks, after a first pass that
    finds their headers. Both strategies return the same records, and neither shuffles them.
    """
    max_bytes = min(whole_file_bytes, get_max_partition_bytes(spark))

    def is_small(file: FileEntry) -> bool:
        return file.n_bytes <= max_bytes and not file.name.endswith(
            COMPRESSED_EXTENSIONS
        )

    listing = list_files(spark, bucket, file_set)
    small_listing = listing.where(is_small)
    large_listing = listing.where(lambda file: not is_small(file))
    records_df = parse_file_records(
        small_listing.scan(
            spark.read.format("binaryFile"), col("content").cast("string")
        )
    )
    return (
        records_df.unionByName(_read_records_from_splits(large_listing))
        if large_listing.files
        else records_df
    )


def _read_records_from_splits(listing: FileListing) -> DataFrame:
    """Read records from file splits, converting per-split row ids to file line numbers."""
    lines_df = with_fixed_partitions(
        listing.scan(
            listing.spark.read.format("text").option("lineSep", "\n"),
            col("_metadata.file_size").alias("file_bytes"),
            col("_metadata.file_block_start").alias("piece"),
            monotonically_increasing_id().alias("serial"),
            col("value").cast("binary").alias("raw"),
        )
    )
    raw_line = col("raw").cast("string")
    line_no = col("line_no")
    without_cr = when(
        raw_line.endswith("\r"), left(raw_line, length(raw_line) - 1)
    ).otherwise(raw_line)
    return (
        join_many_to_one(
            lines_df,
            _compute_split_offsets(lines_df.withColumn("line", without_cr)),
            ["path", "piece"],
        )
        .withColumn("line_no", col("serial") + col("shift"))
        .withColumn(
            "line", when(line_no == col("unended_no"), raw_line).otherwise(without_cr)
        )
        .where((line_no > col("header_no")) & ~is_blank(col("line")))
        .select("path", "names", "line_no", "line")
    )


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each split's offset (``shift``) from row ids to file line numbers.

    Each row also includes the file's header and, if its last line has no trailing LF, that line's number.
    """
    splits_df = lines_df.groupBy("path", "piece").agg(
        count("*").alias("n_lines"),
        F.sum(octet_length("raw") + 1).alias("n_bytes"),
        F.min("serial").alias("first_serial"),
        F.min(when(~is_blank(col("line")), struct("serial", "line"))).alias("opening"),
        # Including collect_set lets Spark aggregate the lines without sorting them first.
        collect_set("file_bytes")[0].alias("file_bytes"),
    )
    # These windows run over one row per file split, not one per line.
    file_window = Window.partitionBy("path")
    preceding_lines = F.sum("n_lines").over(file_window.orderBy("piece")) - col(
        "n_lines"
    )
    first_non_blank_line = struct(
        (col("opening.serial") + col("shift")).alias("line_no"), col("opening.line")
    )
    with_header_df = splits_df.withColumn(
        "shift", preceding_lines - col("first_serial") + 1
    ).withColumn(
        "header",
        F.min(when(isnotnull("opening"), first_non_blank_line)).over(file_window),
    )
    missing_trailing_lf = (F.sum("n_bytes").over(file_window) - col("file_bytes")).isin(
        1, 1 - _BYTE_ORDER_MARK_BYTES
    )
    is_compressed = any_of(
        col("path").endswith(extension) for extension in COMPRESSED_EXTENSIONS
    )
    return with_header_df.select(
        "path",
        "piece",
        "shift",
        col("header.line_no").alias("header_no"),
        header_names(col("header.line")).alias("names"),
        when(
            missing_trailing_lf & ~is_compressed, F.sum("n_lines").over(file_window)
        ).alias("unended_no"),
    )


def with_file_index(df: DataFrame) -> DataFrame:
    """Prepend a zero-based ``index`` that numbers the rows of each partition, and so of each output file."""
    return df.select(row_index_in_partition().alias("index"), "*")


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> Written:
    """Write a CSV folder, overwriting any existing output.

    Every file has a header, nulls are written as empty fields, and surrounding spaces are trimmed.
    """
    trimmed_columns = {
        name: nullif(trim(name), lit(""))
        for name, data_type in df.dtypes
        if data_type == "string"
    }
    observed_df, observation = observe_row_count(df.withColumns(trimmed_columns))
    writer = observed_df.write.mode("overwrite").partitionBy(list(partition_by))
    writer.csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **CSV_OPTIONS,
    )
    written_df = df.sparkSession.read.schema(df.schema).csv(path, **CSV_OPTIONS)
    return Written(path, written_df.select(*df.columns), observation.get["n_rows"])


def publish_csv_files(df: DataFrame, bucket: str, file_set: FileSet) -> Written:
    """Write ``df`` to a file set that has no files yet, with a sequential ``index`` in each file.

    Spark chooses its own part file names, so the files are written to a hidden staging folder in the
    destination and then renamed to match the file set's pattern.
    """
    spark = df.sparkSession
    folder = file_set.under(bucket).rstrip("/")
    if any(
        map(file_set.matches_name, filesystem.list_child_names(spark, f"{folder}/"))
    ):
        raise FileExistsError(f"{bucket} already holds {file_set.pattern}")
    indexed_df = with_file_index(df).select(*file_set.columns)
    with filesystem.temporary_folder(spark, folder, "_delivery") as staging:
        staged_output = write_csv(indexed_df, f"{staging}/parts")
        part_names = sorted(
            name
            for name in filesystem.list_child_names(spark, staged_output.path)
            if name.endswith(".csv")
        )
        for part_index, name in enumerate(part_names):
            final_name = file_set.names.replace("*", f"{part_index:05d}")
            filesystem.rename(
                spark, f"{staged_output.path}/{name}", f"{folder}/{final_name}"
            )
    return Written(
        folder,
        read_typed_csv(spark, bucket, file_set).drop("path"),
        staged_output.n_rows,
    )
