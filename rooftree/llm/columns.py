"""Helpers for deriving columns from text with Arrow UDFs, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rooftree.llm.ragged import RaggedArray

# Approximate amount of text a task processes at a time. A single longer text is never split.
SLICE_BYTES = 2 << 20

Fields = Mapping[str, Any]


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def readable(text: Column | str) -> Column:
    """Sanitize text for Python UDFs: replace null with the empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(or_empty(text))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any existing columns with the same names."""
    temp_column = unique_column_name(rows, "fields")
    struct_df = rows.withColumn(temp_column, fields)
    return struct_df.withColumns(
        {
            field: col(temp_column)[field]
            for field in struct_df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch of texts into contiguous slices of about ``SLICE_BYTES``."""
    slice_ids = RaggedArray.of_strings(texts).bounds[:-1] // SLICE_BYTES
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
    ):
        yield slice(start, end)


def to_struct_array(fields: Fields, struct_type: pa.StructType) -> pa.StructArray:
    """Build a struct array of the given type from lists, NumPy arrays or Arrow arrays keyed by field name."""
    arrays = [pa.array(fields[field.name], field.type) for field in struct_type]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))


def apply_text_udf(
    func: Callable[..., Fields], schema: str, *text_columns: Column | str
) -> Column:
    """Return a struct column computed by applying ``func`` to slices of text columns sanitized by ``readable``.

    The UDF is marked non-deterministic only so that the optimizer never duplicates it into a downstream filter.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def process_batch(*batch: pa.Array) -> pa.Array:
        slice_results = (
            func(*(column[text_slice] for column in batch))
            for text_slice in iter_text_slices(batch[0])
        )
        return pa.concat_arrays(
            [to_struct_array(fields, arrow_type) for fields in slice_results]
        )

    return arrow_udf(process_batch, struct_type).asNondeterministic()(
        *map(readable, text_columns)
    )
