"""Validation and repair of raw CSV text: headers, malformed records, labels and keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    explode_outer,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode_outer,
    sort_array,
    when,
)

from rooftree.errors import RejectedRowsError
from rooftree.functions.conditions import all_in_range, any_of, count_true
from rooftree.functions.csv_text import (
    field_at,
    non_blank_lines,
    header_names,
    is_blank,
    split_fields,
    split_lines,
)
from rooftree.functions.numbers import (
    parse_decimal,
    parse_integer,
    plain_integer_text,
    repair_integer,
)
from rooftree.operators.joins import join_many_to_one
from rooftree.operators.sizing import repartition_if_small
from rooftree.schema import COLUMN_TYPES, FEATURES, FEED_LAYOUT, FileSet

# Below this many bytes per core, one large file could cause a straggler task, so lines are repartitioned
# before parsing. Above it, any file that fits in a row is a small fraction of the total work.
BALANCED_BYTES_PER_CORE = 64 << 20


def parse_file_records(objects: DataFrame) -> DataFrame:
    """Split whole files, given as ``path`` and ``content``, into one row per record.

    A file's first non-blank line is its header and gives the column ``names``; every later
    non-blank ``line`` is a record. ``line_no`` is 1-based and counts all lines in the file.
    """
    first_line = get("lines", 0)
    with_header = objects.select(
        "path", split_lines(col("content")).alias("lines")
    ).withColumn(
        "header",
        when(is_blank(first_line), get(non_blank_lines(col("lines")), 0)).otherwise(
            first_line
        ),
    )
    files = with_header.select(
        "path",
        "lines",
        header_names(col("header")).alias("names"),
        # Keep this non-nullable, or Spark would push down a null check that splits every file again.
        coalesce(array_position("lines", col("header")), lit(0)).alias("header_no"),
    )
    # Use posexplode_outer for the same reason: Spark infers no empty-array filter for it.
    return (
        files.select(
            "path",
            "names",
            "header_no",
            posexplode_outer("lines").alias("offset", "line"),
        )
        .withColumn("line_no", col("offset").cast("bigint") + 1)
        .where((col("line_no") > col("header_no")) & ~is_blank(col("line")))
        .select("path", "names", "line_no", "line")
    )


def parse_large_file_records(objects: DataFrame) -> DataFrame:
    """Run ``parse_file_records``, repartitioning if a large file could cause skew. Each file must fit in a row."""
    return repartition_if_small(parse_file_records(objects), BALANCED_BYTES_PER_CORE)


def parse_packed_records(objects: DataFrame, file_set: FileSet) -> DataFrame:
    """Parse the records of one file set directly from a table of packed objects."""
    return parse_large_file_records(objects.where(file_set.matches(col("path"))))


def _with_fields(records: DataFrame) -> DataFrame:
    """Add each line's ``fields``, using a generator so that filter pushdown cannot repeat the split."""
    return records.withColumn("fields", explode_outer(array(split_fields(col("line")))))


def fields_by_position(records: DataFrame, layout: Sequence[str]) -> DataFrame:
    """Select ``path`` and one string column per name in ``layout`` by position, ignoring the header."""
    columns = [
        field_at(col("fields"), index).alias(name) for index, name in enumerate(layout)
    ]
    return _with_fields(records).select("path", *columns)


def fields_by_header(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``path`` and the given columns as strings, resolved by name from each file's header.

    Matching ignores case and surrounding spaces, and uses the first occurrence of a duplicate name.
    Columns missing from the header are null.
    """
    field_columns = [_get_field_by_name(name).alias(name) for name in columns]
    return _with_fields(records).select("path", *field_columns)


def _get_field_by_name(name: str) -> Column:
    return field_at(
        col("fields"), array_position("names", name.lower()).cast("int") - 1
    )


def repair_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse records into typed rows, recovering values that a strict positional read would lose or misread.

    Fields are aligned by each file's header, repeated header lines are skipped, and integers are
    accepted in any format that ``repair_integer`` supports. ``n_repaired`` counts a record's repaired
    fields, and ``n_unreadable`` counts those that could not be repaired and became null.
    """
    fields = _with_fields(records)
    # Checking for the first column name rules out nearly every line without splitting it again.
    maybe_header = lower(col("line")).contains(get("names", 0))
    raw_df = fields.where(
        ~(maybe_header & (header_names(col("line")) == col("names")))
    ).select(
        "path",
        "line_no",
        *(_get_field_by_name(name).alias(f"{name}_text") for name in columns),
    )
    raw = {name: col(f"{name}_text") for name in columns}
    parsed = {name: col(f"{name}_plain") for name in columns}
    typed_df = raw_df.withColumns(
        {
            f"{name}_plain": parse_integer(raw[name], COLUMN_TYPES[name])
            for name in columns
        }
    ).withColumns(
        {
            name: coalesce(parsed[name], repair_integer(raw[name], COLUMN_TYPES[name]))
            for name in columns
        }
    )
    n_repaired = count_true(parsed[name].isNull() & isnotnull(name) for name in columns)
    n_unreadable = count_true(raw[name].isNotNull() & isnull(name) for name in columns)
    return typed_df.select(
        "path",
        "line_no",
        *columns,
        n_repaired.alias("n_repaired"),
        n_unreadable.alias("n_unreadable"),
    )


def audit_headers(objects: DataFrame, file_sets: Sequence[FileSet]) -> DataFrame:
    """Report the header ``names``, a ``status`` and ``n_records`` for each file in ``file_sets``.

    The status is ``ok`` for the expected layout, ``reordered`` for the same columns in another order,
    ``empty`` if there is no header, and otherwise ``different``.
    """
    path = col("path")
    layout = coalesce(
        *(
            when(file_set.matches(path), lit(list(file_set.columns)))
            for file_set in file_sets
        )
    )
    lines = objects.where(
        any_of(file_set.matches(path) for file_set in file_sets)
    ).select(
        "path",
        layout.alias("layout"),
        non_blank_lines(split_lines(col("content"))).alias("lines"),
    )
    status = (
        when(array_size("names") == 0, "empty")
        .when(col("names") == col("layout"), "ok")
        .when(sort_array("names") == sort_array("layout"), "reordered")
        .otherwise("different")
    )
    n_records = greatest(array_size("lines") - 1, lit(0)).cast("bigint")
    return lines.withColumn(
        "names", coalesce(header_names(get("lines", 0)), array())
    ).select("path", "names", status.alias("status"), n_records.alias("n_records"))


def validate_feed_records(records: DataFrame) -> DataFrame:
    """Parse feed fields as 64-bit integers and add a rejection ``reason`` to each record.

    The reason is null for a valid record, and otherwise the first failed check among ``field_count``,
    ``missing_key``, ``not_integer`` and ``out_of_range``. Only rejected records keep their ``line``.
    """
    raw_fields = {
        name: field_at(col("fields"), index) for index, name in enumerate(FEED_LAYOUT)
    }
    parsed = _with_fields(records).withColumns(
        {name: parse_integer(text) for name, text in raw_fields.items()}
    )
    has_parse_error = any_of(
        text.isNotNull() & isnull(name) for name, text in raw_fields.items()
    )
    reason = (
        when(array_size("fields") != len(FEED_LAYOUT), "field_count")
        .when(raw_fields["id"].isNull() | raw_fields["loc"].isNull(), "missing_key")
        .when(has_parse_error, "not_integer")
        .when(~all_in_range(FEATURES) | (col("price") < 1), "out_of_range")
    )
    line = when(isnotnull("reason"), col("line")).alias("line")
    return parsed.withColumn("reason", reason).select(
        "path", "line_no", "reason", line, *FEED_LAYOUT
    )


def cast_labels(df: DataFrame, column: str, strict: bool = False) -> DataFrame:
    """Parse a string column into a numeric ``label`` and add a ``status`` of ok, missing or bad.

    With ``strict``, any status other than ok raises ``RejectedRowsError``.
    """
    status = (
        when(isnull(column), "missing").when(isnull("label"), "bad").otherwise("ok")
    )
    labelled = df.withColumn("label", parse_decimal(col(column))).withColumn(
        "status", status
    )
    if strict and (invalid_row := labelled.where(isnull("label")).first()):
        raise RejectedRowsError(
            f"{column} is missing or no number, as in {invalid_row}"
        )
    return labelled


def find_unmatched_keys(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the string keys in ``df`` that are missing from the dimension, each with its ``n_records``.

    ``repaired`` is the key in canonical integer format, if that exists in the dimension.
    """
    dimension_keys = dimension.select(key).distinct()
    # Drop the null key by its count, since a pushed-down null filter would parse each record again.
    key_counts = (
        df.groupBy(key).agg(count(key).alias("n_records")).where(col("n_records") > 0)
    )
    unmatched = key_counts.join(dimension_keys, key, "left_anti").withColumn(
        "plain", plain_integer_text(col(key))
    )
    repair_lookup = dimension_keys.select(
        col(key).alias("plain"), col(key).alias("repaired")
    )
    return join_many_to_one(unmatched, repair_lookup, ["plain"], "left").select(
        key, "n_records", "repaired"
    )
