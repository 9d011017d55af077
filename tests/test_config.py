"""Tests for loading and validating job configuration."""

from pathlib import Path

import pytest

from rooftree.config import JobConfig
from rooftree.errors import ConfigError


def test_storage_and_resource_options_map_to_session_settings():
    # The secret is a dummy value.
    config = JobConfig.from_mapping(
        {
            "bucket.name": "listings",
            "fs.s3a.secret.key": "not-a-real-secret",
            "executor.memory": "2g",
            "spark.speculation": True,
        }
    )
    assert config.table("houses") == "s3a://listings/tables/houses.parquet"
    assert config.session_settings == {
        "spark.hadoop.fs.s3a.secret.key": "not-a-real-secret",
        "spark.executor.memory": "2g",
        "spark.speculation": "true",
    }
    assert "secret" not in repr(config)


def test_blank_values_are_unset_but_zero_is_not():
    config = JobConfig.from_mapping(
        {"bucket.root": "/data/", "master": "", "fs.s3a.access.key": "", "seed": 0}
    )
    assert (config.path("texts"), config.seed, config.session_settings) == (
        "/data/texts",
        0,
        {},
    )


@pytest.mark.parametrize(
    "values", [{"bucket.root": ""}, {"bukket": "x"}, {"strict": "yes"}, {"seed": "1"}]
)
def test_rejects_invalid_config(values):
    with pytest.raises(ConfigError):
        JobConfig.from_mapping({"bucket.root": "/data"} | values)


@pytest.mark.parametrize("text", ["{", "[]"])
def test_config_file_must_contain_json_object(tmp_path, text):
    (tmp_path / "config.json").write_text(text)
    with pytest.raises(ConfigError):
        JobConfig.load(tmp_path / "config.json")


def test_example_config_loads():
    assert JobConfig.load(Path(__file__).parent.parent / "config.example.json").bucket
