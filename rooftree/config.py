"""JSON job configuration and Spark session setup."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from rooftree.errors import ConfigError
from rooftree.sources.tables import table_path

DEFAULT_SEED = 10

# Default Spark settings. A job config can override them using the same keys.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    "spark.speculation": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_JOB_KEYS = ("bucket.root", "bucket.name", "tables.root", "strict", "seed")
_SHORT_SPARK_KEYS = ("master", "executor.memory", "driver.memory")


@dataclass(frozen=True)
class JobConfig:
    """Data locations, invalid-row handling and Spark session settings for a job.

    ``bucket`` is the root path for CSV datasets, images and outputs. ``tables`` is the directory of
    typed Parquet tables. In ``strict`` mode, a job fails on rows it would otherwise drop and count.
    """

    bucket: str
    tables: str | None = None
    strict: bool = False
    seed: int = DEFAULT_SEED
    # Excluded from repr() because it may contain object store credentials.
    session_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str | Path) -> JobConfig:
        """Load a config from a JSON file. See ``from_mapping`` for the supported keys."""
        try:
            raw_config = json.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, ValueError) as error:
            raise ConfigError(f"cannot read the config {path}: {error}") from error
        if not isinstance(raw_config, dict):
            raise ConfigError(f"the config {path} must hold a JSON object")
        return cls.from_mapping(raw_config)

    @classmethod
    def from_mapping(cls, raw_config: Mapping[str, Any]) -> JobConfig:
        """Build a config from a flat mapping.

        ``bucket.root`` is any URI that Spark can read, and ``bucket.name`` is shorthand for an S3
        bucket. ``fs.*`` keys configure object store access. ``spark.*`` keys, ``master``,
        ``executor.memory`` and ``driver.memory`` are passed to the session. Empty values are treated
        as unset, so blank access keys fall back to the instance role.
        """
        settings = {
            key: value for key, value in raw_config.items() if value not in ("", None)
        }
        if "bucket.root" not in settings and "bucket.name" not in settings:
            raise ConfigError("the config needs bucket.root or bucket.name")
        if not isinstance(settings.get("strict", False), bool):
            raise ConfigError("strict must be true or false")
        if not isinstance(settings.get("seed", DEFAULT_SEED), int):
            raise ConfigError("seed must be an integer")
        return cls(
            bucket=settings.get("bucket.root") or f"s3a://{settings['bucket.name']}",
            tables=settings.get("tables.root"),
            strict=settings.get("strict", False),
            seed=settings.get("seed", DEFAULT_SEED),
            session_settings={
                _resolve_spark_key(key): (
                    value if isinstance(value, str) else json.dumps(value)
                )
                for key, value in settings.items()
                if key not in _JOB_KEYS
            },
        )

    @property
    def data_dir(self) -> str:
        """The directory of typed tables. Defaults to ``tables`` under the bucket root."""
        return self.tables or self.path("tables")

    def table(self, name: str) -> str:
        """Return the path of a typed table."""
        return table_path(self.data_dir, name)

    def path(self, key: str) -> str:
        """Return the full path of a key in the bucket."""
        return f"{self.bucket.rstrip('/')}/{key}"


def _resolve_spark_key(key: str) -> str:
    if key.startswith("spark."):
        return key
    if key.startswith("fs."):
        return f"spark.hadoop.{key}"
    if key in _SHORT_SPARK_KEYS:
        return f"spark.{key}"
    raise ConfigError(f"unknown config key: {key}")


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, applying ``settings`` on top of the library defaults.

    Memory and object store settings take effect only if no session is running yet.
    """
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
