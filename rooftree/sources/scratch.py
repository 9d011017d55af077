"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rooftree.errors import ConfigError
from rooftree.sources import filesystem
from rooftree.sources.tables import Written, write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if sc.master.startswith("local"):
        return folder or tempfile.gettempdir()
    if not folder:
        raise ConfigError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    if folder.startswith("file:"):
        warnings.warn(
            f"{folder} must be the same mounted folder on every machine of the cluster",
            stacklevel=1,
        )
    return folder


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder under the shared folder.

    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is none.
    """
    scope_folder = _scope_folder.get()
    if scope_folder is None:
        return filesystem.make_temporary_folder(
            spark, get_shared_folder(spark), f"rooftree-{label}"
        )
    folder = f"{scope_folder}/{label}-{uuid.uuid4().hex}"
    filesystem.make_folder(spark, folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, so it doesn't accumulate in a long-running application.

    DataFrames built inside the context must not be used after it exits.
    """
    with filesystem.temporary_folder(
        spark, get_shared_folder(spark), "rooftree-scope"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an output path inside a new scratch folder."""
    return f"{make_scratch_folder(spark, label)}/{label}"


def materialize(rows: DataFrame, label: str) -> Written:
    """Materialize a DataFrame to a scratch table.

    This truncates the lineage, freezes random or partition-dependent values, and gives the
    planner accurate size statistics.
    """
    return write_table(rows, make_scratch_path(rows.sparkSession, label))


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder.

    Unlike a table, a checkpoint preserves partitioning and ordering, and is cheaper to read repeatedly.
    This suits small inputs to iterative model fitting.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = get_shared_folder(rows.sparkSession)
        sc.setCheckpointDir(
            filesystem.make_temporary_folder(
                rows.sparkSession, folder, "rooftree-checkpoints"
            )
        )
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
