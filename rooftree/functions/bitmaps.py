"""Decode scanned pages in the binary portable bitmap (PBM P4) format."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import decode, floor, regexp_extract

from rooftree.errors import UnreadableObject

# Side length of a square character cell, in pixels. Each cell packs into exactly one 64-bit integer.
CELL_SIZE = 8

_HEADER_PATTERN = r"\AP4\n0*([1-9][0-9]{0,9}) 0*([1-9][0-9]{0,9})\n"
_HEADER_BYTES_RE = re.compile(_HEADER_PATTERN.encode())


class Bitmap(NamedTuple):
    """A decoded bitmap. ``rows`` packs eight pixels per byte, most significant bit first; 1 is ink."""

    width: int
    height: int
    rows: np.ndarray


def decode_bitmap(content: bytes) -> Bitmap:
    """Decode a P4 image, raising ``UnreadableObject`` unless ``content`` is exactly one bitmap."""
    header = _HEADER_BYTES_RE.match(content)
    if header is None:
        raise UnreadableObject("no P4 bitmap header")
    width, height = int(header[1]), int(header[2])
    expected_size = height * ((width + 7) // 8)
    actual_size = len(content) - header.end()
    if expected_size != actual_size:
        raise UnreadableObject(
            f"{width} x {height} pixels need {expected_size} bytes, not {actual_size}"
        )
    rows = np.frombuffer(content, np.uint8, offset=header.end()).reshape(height, -1)
    return Bitmap(width, height, rows)


def count_ink_pixels(bitmap: Bitmap) -> int:
    """Count the ink pixels, excluding the padding bits at the end of each row."""
    padding = bitmap.rows[:, -1] & ((1 << -bitmap.width % 8) - 1)
    return int(np.bitwise_count(bitmap.rows).sum() - np.bitwise_count(padding).sum())


def extract_text_cells(bitmap: Bitmap) -> np.ndarray:
    """Return complete cells as a (line, column) uint64 array, with each top-left pixel in the highest bit."""
    n_lines = bitmap.height // CELL_SIZE
    n_columns = bitmap.width // CELL_SIZE
    grid = bitmap.rows[: n_lines * CELL_SIZE, :n_columns].reshape(
        n_lines, CELL_SIZE, n_columns
    )
    cells = np.frombuffer(grid.transpose(0, 2, 1).tobytes(), ">u8")
    return cells.astype(np.uint64).reshape(n_lines, n_columns)


def line_count(content: Column) -> Column:
    """Return how many text lines fit on a page according to its header, or null if it has no header."""
    height = regexp_extract(decode(content, "ISO-8859-1"), _HEADER_PATTERN, 2).try_cast(
        "bigint"
    )
    return floor(height / CELL_SIZE).cast("int")
