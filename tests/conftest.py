"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from rooftree.config import build_session
from rooftree.operators import joins
from rooftree.plans import incremental
from rooftree.sources import versions
from rooftree.sources.reports import create_report_df
from tests.awkward_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.statements")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "rooftree tests",
        {
            # Four cores, with up to two attempts per task.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample table directory, at a scale factor large enough for statistical checks."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables with nulls, duplicates, hot keys and extreme values."""
    return str(write_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: create_report_df(spark, list(rows), schema)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-table code paths on small tables by disabling broadcasts and lowering the hot key threshold."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(incremental, "MAX_NAMED_FILES", 0)


@pytest.fixture
def packs_of_two(monkeypatch):
    """Make append-only tables compact their batches as early as possible."""
    monkeypatch.setattr(versions, "FOLDERS_PER_PACK", 2)


@pytest.fixture(params=["small", "large"])
def at_either_size(request):
    """Run a test once with default settings and once with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
