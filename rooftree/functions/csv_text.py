"""CSV line and field parsing shared by all readers and validators of the listing files.

Lines end with LF or CRLF, and a line is blank only if it is empty or all spaces. Spark's built-in CSV reader
differs on both rules. Commas inside double quotes are not delimiters, and fields cannot contain quotes or
line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    trim,
    when,
)


def split_lines(content: Column) -> Column:
    """Split file content into lines, stripping line endings and any leading byte order mark."""
    text = when(
        content.startswith("\N{BYTE ORDER MARK}"), substr(content, lit(2))
    ).otherwise(content)
    normalized = when(
        content.contains("\r"), replace(text, lit("\r\n"), lit("\n"))
    ).otherwise(text)
    return split(normalized, "\n")


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or all spaces."""
    return trim(line) == ""


def non_blank_lines(lines: Column) -> Column:
    """Filter out blank lines, leaving the header followed by the records."""
    return F.filter(lines, lambda line: ~is_blank(line))


def split_fields(line: Column) -> Column:
    """Split a line into fields, removing quotes and preserving whitespace."""
    # A line never contains LF, so LF can safely replace each unquoted comma as the delimiter.
    lf_delimited = regexp_replace(line, r'\G((?:"[^"]*+"|[^,"]++)*+),', "$1\n")
    unquoted_fields = split(translate(lf_delimited, '"', ""), "\n")
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def field_at(fields: Column, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return nullif(get(fields, index), lit(""))


def header_names(header: Column) -> Column:
    """Parse a header line into trimmed, lowercase column names."""
    return transform(split_fields(lower(header)), lambda name: trim(name))
