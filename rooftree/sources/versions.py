"""Versioned Parquet folders that become visible to readers only once committed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rooftree.errors import NoPublishedVersionError
from rooftree.sources import filesystem
from rooftree.sources.tables import Written, write_table

# Number of consecutive folders compacted into one pack, unless their total size exceeds MAX_PACK_BYTES.
FOLDERS_PER_PACK = 16
MAX_PACK_BYTES = 1 << 30


class VersionStore:
    """A series of versioned outputs, such as the snapshots of a table.

    A version is published once its commit marker exists. The marker is written last, so readers
    never see a partial version, and the next run overwrites any uncommitted output. Concurrent
    writers are not supported. Expiring old snapshots is left to the storage lifecycle rules.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root.rstrip("/")

    def path(self, version: int) -> str:
        """Return a version's folder, whether or not it is published."""
        return f"{self._root}/v{version}"

    def numbers(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        return sorted(
            map(
                int,
                filesystem.list_child_names(self._spark, f"{self._root}/_published"),
            )
        )

    def latest(self) -> int | None:
        """Return the highest published version number, or ``None`` if there is none."""
        return max(self.numbers(), default=None)

    def __contains__(self, version: int) -> bool:
        return filesystem.exists(self._spark, self._marker(version))

    def read(self, versions: Iterable[int]) -> DataFrame:
        """Read the given versions into a single DataFrame."""
        return self._read_folders([self.path(version) for version in versions])

    def read_latest(self) -> DataFrame:
        """Read the latest published version, for tables where each version is a full snapshot."""
        return self.read(self.numbers()[-1:])

    def stage(self, version: int, rows: DataFrame) -> Written:
        """Write a version without making it visible to readers."""
        if version in self:
            raise FileExistsError(f"{self.path(version)} is already published")
        return write_table(rows, self.path(version))

    def commit(self, version: int) -> None:
        """Write the commit marker that makes a staged version visible to readers."""
        filesystem.write_record(self._spark, self._marker(version), {})

    def publish(self, version: int, rows: DataFrame) -> None:
        """Stage and commit a version. Idempotent: publishing the same version again is a no-op."""
        if version not in self:
            self.stage(version, rows)
            self.commit(version)

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            raise NoPublishedVersionError(f"nothing is published in {self._root}")
        return self._spark.read.parquet(*folders)

    def _marker(self, version: int) -> str:
        return f"{self._root}/_published/{version}"


class AppendOnlyTable(VersionStore):
    """A table where each version appends rows. Versions are numbered consecutively from ``first``.

    Consecutive small versions are compacted into packs, and small packs into larger ones. The number of folders
    a reader opens therefore grows with the table's size, but only logarithmically with the number of versions.
    A pack contains only completed versions and is used only once its marker exists, so compaction is crash-safe.
    """

    def __init__(self, spark: SparkSession, root: str, first: int = 0) -> None:
        super().__init__(spark, root)
        self._first = first

    def read_all(self) -> DataFrame:
        """Read all published versions."""
        return self.read_through(self.latest())

    def read_through(self, last: int | None) -> DataFrame:
        """Read all versions up to and including ``last``, for tables committed by another table's markers."""
        return self._read_folders(self._folders_through(last))

    def n_bytes(self) -> int:
        """Return the total size in bytes of the files that ``read_all`` reads."""
        return self._size_of(self._folders_through(self.latest()))

    def stage(self, version: int, rows: DataFrame) -> Written:
        self._pack_before(version)
        return super().stage(version, rows)

    def _pack_before(self, end: int) -> None:
        n_completed = end - self._first
        span = FOLDERS_PER_PACK
        while n_completed and n_completed % span == 0:
            folders = self._folders(end - span, end)
            pack_name = f"{end - span}_{end}"
            # Fewer folders means the range is already compacted; more means part of it was too large to compact.
            if (
                len(folders) == FOLDERS_PER_PACK
                and self._size_of(folders) <= MAX_PACK_BYTES
            ):
                write_table(
                    self._read_folders(folders).hint("rebalance"),
                    f"{self._root}/packs/{pack_name}",
                )
                filesystem.write_record(
                    self._spark, f"{self._root}/_packed/{pack_name}", {}
                )
            span *= FOLDERS_PER_PACK

    def _folders_through(self, last: int | None) -> list[str]:
        return [] if last is None else self._folders(self._first, last + 1)

    def _folders(self, start: int, end: int) -> list[str]:
        """Return the fewest folders that cover the versions in ``[start, end)``."""
        pack_names = filesystem.list_child_names(self._spark, f"{self._root}/_packed")
        pack_ranges = sorted(tuple(map(int, name.split("_"))) for name in pack_names)
        end_by_start = {
            pack_start: pack_end
            for pack_start, pack_end in pack_ranges
            if pack_end <= end
        }
        folders = []
        while start < end:
            folders.append(
                f"{self._root}/packs/{start}_{end_by_start[start]}"
                if start in end_by_start
                else self.path(start)
            )
            start = end_by_start.get(start, start + 1)
        return folders

    def _size_of(self, folders: list[str]) -> int:
        return sum(
            filesystem.get_total_bytes(self._spark, folder) for folder in folders
        )
