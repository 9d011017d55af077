"""Columns, value domains and bucket layout of the housing data."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from rooftree.errors import ConfigError, MissingColumnsError

# Column order of the four kinds of CSV file.
LISTING_COLUMNS = ("id", "loc", "size", "rooms", "bathrooms", "year", "price")
FEED_LAYOUT = ("index", "id", "size", "loc", "rooms", "bathrooms", "year", "price")
HISTORY_LAYOUT = (*FEED_LAYOUT, "crime", "salary")
LOCATION_LAYOUT = ("index", "loc", "crime", "salary")

LISTING_VALUE_COLUMNS = LISTING_COLUMNS[1:]
RATED_LISTING_COLUMNS = HISTORY_LAYOUT[1:]
RATING_COLUMNS = ("crime", "salary")

# Feature and label columns of the standard price model.
FEATURES = ("size", "rooms", "bathrooms", "year")
LABEL = "price"

# Listing columns that describe the house itself.
DESCRIPTION_COLUMNS = ("loc", *FEATURES)

# A feed row is identified by its file name and line index; rows with the same key are duplicates.
FEED_LINE_KEY = ("file_name", "index")
FEED_ORDER = ("exported_at", *FEED_LINE_KEY)

COLUMN_TYPES = {
    "index": "bigint",
    "id": "bigint",
    "size": "bigint",
    "loc": "bigint",
    "rooms": "int",
    "bathrooms": "int",
    "year": "int",
    "price": "bigint",
    "crime": "int",
    "salary": "int",
    "file_name": "string",
    "exported_at": "timestamp_ntz",
    "uploaded_at": "timestamp_ntz",
    "batch_no": "int",
    "path": "string",
    "content": "binary",
}

# Columns of the tables that are also streaming sources.
STREAM_COLUMNS = {
    "houses": (*LISTING_COLUMNS, *FEED_ORDER, "uploaded_at"),
    "house_updates": (*LISTING_COLUMNS, "batch_no", "uploaded_at"),
    "scans": ("path", "uploaded_at", "content"),
}


@dataclass(frozen=True)
class Domain:
    """An inclusive integer range from ``low`` to ``high`` in increments of ``step``."""

    low: int
    high: int
    step: int = 1

    @property
    def n_values(self) -> int:
        return (self.high - self.low) // self.step + 1

    def spans(self, value: Column) -> Column:
        """Check whether the value is within the bounds, ignoring ``step``."""
        return value.between(self.low, self.high)

    def holds(self, value: Column) -> Column:
        """Check whether the value is within the bounds and aligned to ``step``."""
        if self.step == 1:
            return self.spans(value)
        return self.spans(value) & (value % self.step == self.low % self.step)


# Valid values per column. "year" is the age in years; "price" is the range of the list price formula.
DOMAINS = {
    "size": Domain(50, 990, 10),
    "loc": Domain(0, 9999),
    "rooms": Domain(1, 11),
    "bathrooms": Domain(1, 11),
    "year": Domain(0, 99),
    "price": Domain(156_500, 2_496_500),
    "crime": Domain(1, 10),
    "salary": Domain(20, 90, 10),
}


@dataclass(frozen=True)
class FileSet:
    """The files in a single bucket folder whose names match a glob pattern.

    Matching is case-sensitive. ``*`` is the only wildcard and never matches a slash. ``columns`` is the
    CSV column layout, and is empty for other objects. ``by_key`` is true for sets created by ``at``.
    """

    folder: str
    names: str
    columns: tuple[str, ...] = ()
    by_key: bool = False

    @classmethod
    def from_pattern(cls, pattern: str, columns: Iterable[str] = ()) -> FileSet:
        """Create a file set from a bucket-relative pattern such as ``scans/img*``."""
        folder, _, name_pattern = pattern.rpartition("/")
        if "*" in folder:
            raise ConfigError(f"only the file name may hold a wildcard: {pattern}")
        return cls(folder, name_pattern, tuple(columns))

    def at(self, key: str | None) -> FileSet:
        """Return a file set with the same layout at a bucket-relative key, or this set if ``key`` is None.

        A key refers to a single object, or else to every object directly in that folder. Names starting
        with ``_`` or ``.`` are skipped as marker files, unless they end in ``.csv``.
        """
        return (
            self
            if key is None
            else FileSet(key.strip("/"), "*", self.columns, by_key=True)
        )

    @property
    def pattern(self) -> str:
        return f"{self.folder}/{self.names}" if self.folder else self.names

    def under(self, bucket: str) -> str:
        """Return the path of the file set's folder in a bucket."""
        return f"{bucket.rstrip('/')}/{self.folder}"

    def matches(self, key: Column) -> Column:
        """Check whether a bucket-relative key belongs to the file set."""
        # The regex alone is sufficient; the prefix check enables Parquet predicate pushdown.
        has_prefix = key.startswith(self.pattern.split("*")[0])
        folder_regex = re.escape(self.pattern.removesuffix(self.names))
        return has_prefix & key.rlike(rf"\A{folder_regex}(?:{self._name_regex})\z")

    def matches_name(self, name: str) -> bool:
        """Check whether a file with this name in the set's folder belongs to the set."""
        return re.fullmatch(self._name_regex, name) is not None

    @property
    def _name_regex(self) -> str:
        return (
            r"[^/_.][^/]*|[^/]*\.csv"
            if self.by_key
            else "[^/]*".join(map(re.escape, self.names.split("*")))
        )


# Bucket-relative location of each kind of file.
FEED_FILES = FileSet("current-data", "housing_data_*.csv", FEED_LAYOUT)
LOCATION_FILES = FileSet("", "loc_data*.csv", LOCATION_LAYOUT)
ENRICHED_FILES = FileSet("enriched/enriched.csv", "*.csv", LISTING_COLUMNS)
HISTORY_FILES = FileSet("base-data/data.csv", "*.csv", HISTORY_LAYOUT)
MERGED_FILES = FileSet("all-data/data.csv", "*.csv", LISTING_COLUMNS)
IMAGE_FILES = FileSet("", "img*")


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``MissingColumnsError``, naming ``dataset_name``, if ``df`` is missing any of ``columns``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{dataset_name} lacks the columns {', '.join(missing)}"
        )
