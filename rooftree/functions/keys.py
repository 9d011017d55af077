"""Detect and escape file names that Spark cannot read."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, url_decode, when

# Matches colons, which Hadoop parses as URI scheme separators, and the prefixes and suffix that make
# Spark skip a file.
UNSAFE_CHAR_PATTERN = r":|\A[_.]|(?<=\._COPYING)_$"


def is_awkward(name: str) -> bool:
    """Check whether Spark would skip or fail to open a file with this name."""
    return re.search(UNSAFE_CHAR_PATTERN, name) is not None


def escape_file_name(name: str) -> str:
    """Percent-encode unsafe characters so Spark can read the file. ``percent_decoded`` reverses this."""
    return re.sub(
        f"%|{UNSAFE_CHAR_PATTERN}", lambda match: f"%{ord(match[0]):02X}", name
    )


def percent_decoded(text: Column) -> Column:
    """Decode percent-encoded text. Unlike ``url_decode``, this preserves plus signs."""
    decoded = url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)
