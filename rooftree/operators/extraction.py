"""Running a decoder or recogniser over stored objects, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rooftree.errors import UnreadableObject
from rooftree.functions.bitmaps import (
    count_ink_pixels,
    decode_bitmap,
    extract_text_cells,
)
from rooftree.operators.deliveries import find_duplicate_objects
from rooftree.operators.joins import join_many_to_one
from rooftree.operators.sizing import repartition_if_small
from rooftree.sources.scratch import materialize

# Takes an object's bytes and returns its text. It raises UnreadableObject for a foreign format.
Recogniser = Callable[[bytes], str]


def map_content(
    objects: DataFrame, read: Callable[[bytes], tuple[Any, ...]], schema: str
) -> DataFrame:
    """Replace the binary ``content`` column with the values that ``read`` makes of it.

    Unlike a scalar UDF, which the optimizer may copy into a later filter, this calls ``read`` only
    once for each object.
    """
    added = StructType.fromDDL(schema)
    added_fields = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [read(content.as_py() or b"") for content in batch["content"]]
            output = batch.drop_columns(["content"])
            for position, field in enumerate(added_fields):
                values = pa.array([result[position] for result in results], field.type)
                output = output.append_column(field, values)
            yield output

    kept = [field for field in objects.schema if field.name != "content"]
    return objects.mapInArrow(run, StructType([*kept, *added]))


def extract_text(objects: DataFrame, recogniser: Recogniser) -> DataFrame:
    """Replace ``content`` with a ``status``, the recognised ``text`` and an ``error`` message.

    The status is ``ok``, ``empty`` for zero bytes, ``unreadable`` if the recogniser refuses the
    format, or ``failed`` if it breaks. No object stops the job.
    """

    def read(content: bytes) -> tuple[str, bytes | None, str | None]:
        if not content:
            return "empty", None, None
        try:
            # Encoding here makes a result that is no valid text this object's failure alone.
            return "ok", recogniser(content).encode(), None
        except Exception as error:
            # By name, because a task's copy of the class is not the one that a plug-in imports.
            if type(error).__name__ == UnreadableObject.__name__:
                return "unreadable", None, str(error)
            return "failed", None, repr(error)

    return map_content(objects, read, "status string, text string, error string")


def extract_text_per_content(objects: DataFrame, recogniser: Recogniser) -> DataFrame:
    """``extract_text`` for a slow recogniser: of objects with equal bytes it reads only one.

    Takes unique ``path`` and ``content``. Finding the copies costs a further pass over the objects.
    """
    copies = materialize(
        find_duplicate_objects(objects).select("path", "original"), "copies"
    ).rows
    originals = join_many_to_one(
        objects.select("path", "content"), copies.select("path"), ["path"], "left_anti"
    )
    texts = materialize(
        extract_text(repartition_if_small(originals), recogniser), "texts"
    ).rows
    copied = join_many_to_one(
        copies, texts.withColumnRenamed("path", "original"), ["original"]
    )
    return texts.unionByName(copied.drop("original"))


def inspect_bitmaps(objects: DataFrame) -> DataFrame:
    """Replace ``content`` with its size, whether it is a readable bitmap, and its measures."""

    def read(content: bytes) -> tuple[int, bool, int | None, int | None, int | None]:
        try:
            bitmap = decode_bitmap(content)
        except UnreadableObject:
            return len(content), False, None, None, None
        return len(content), True, bitmap.width, bitmap.height, count_ink_pixels(bitmap)

    return map_content(
        objects,
        read,
        "n_bytes bigint, readable boolean, width int, height int, n_ink bigint",
    )


def extract_cell_lines(objects: DataFrame) -> DataFrame:
    """One row per line of cells of each readable bitmap: ``line_no`` from 0, and its ``cells``."""

    def read(content: bytes) -> tuple[list[list[int]]]:
        try:
            return (extract_text_cells(decode_bitmap(content)).view("int64").tolist(),)
        except UnreadableObject:
            return ([],)

    sheets = map_content(objects, read, "sheet array<array<bigint>>")
    return sheets.select("*", posexplode("sheet").alias("line_no", "cells")).drop(
        "sheet"
    )
