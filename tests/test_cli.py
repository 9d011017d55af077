"""End-to-end CLI tests, from config file to written output."""

import json

import pytest

from rooftree.cli import main
from rooftree.models.price_model import ForestConfig, fit_forest
from rooftree.queries.catalogue import get_all_queries, get_query_sql
from rooftree.sources.tables import read_table
from tests.helpers import render_bitmap, write_files
from tests.statements import connect_duckdb


@pytest.fixture
def config_path(tmp_path, awkward_dir):
    path = tmp_path / "config.json"
    path.write_text(
        json.dumps(
            {"bucket.root": str(tmp_path / "bucket"), "tables.root": awkward_dir}
        )
    )
    return str(path)


@pytest.fixture
def run(spark, config_path, capsys):
    """Return a function that runs a CLI command, asserts that it succeeds and returns its metrics."""

    def run_command(*arguments):
        assert main([*map(str, arguments), "--config", config_path]) == 0
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


@pytest.fixture
def n_stated(awkward_dir):
    """Return a function that counts the rows a query's reference SQL produces on the configured tables."""
    return lambda name: len(
        connect_duckdb(awkward_dir)
        .sql(get_query_sql(get_all_queries()[name]))
        .fetchall()
    )


def test_end_to_end_from_empty_bucket_to_scored_feed(run, tmp_path):
    assert run("sample-history", "--rows", 2000, "--files", 2) == {
        "n_locations": 10_000,
        "n_history": 2000,
    }
    assert run("sample-feed", "--rows", 4000, "--first-id", 1000, "--files", 3) == {
        "n_feed": 4000
    }
    assert run("list")["n_objects"] == 6
    assert run("validate") == {"n_accepted": 4000, "n_quarantined": 0}
    assert run("load") == {"n_records": 4000}
    assert run("load-repaired") == {
        "n_records": 4000,
        "n_repaired": 0,
        "n_unreadable": 0,
    }
    assert run("etl") == {"n_feed": 4000, "n_locations": 10_000, "n_enriched": 4000}
    assert run("update") == {"n_history": 2000, "n_updates": 4000, "n_merged": 5000}

    train_metrics = run("train", "--save-model", tmp_path / "model")
    assert (
        train_metrics["n_records"],
        train_metrics["n_dropped"],
        len(train_metrics["examples"]),
    ) == (5000, 0, 5)
    assert train_metrics["rmse"] < 0.6 * train_metrics["price_sd"]
    assert run("score", tmp_path / "scored", "--model", tmp_path / "model") == {
        "n_rows": 400
    }


@pytest.mark.parametrize(
    ("content", "options", "text"),
    [
        (render_bitmap("HOUSE 12"), [], "HOUSE 12"),
        (b"quiet", ["--engine", "tr a-z A-Z"], "QUIET"),
        (b"a%20page", ["--recogniser", "urllib.parse:unquote"], "a page"),
    ],
    ids=["glyphs", "engine", "function"],
)
def test_ocr_recogniser_is_pluggable(spark, run, tmp_path, content, options, text):
    write_files(tmp_path / "bucket", {"img_1": content})
    assert run("ocr", *options) == {"n_objects": 1, "n_ok": 1}
    assert spark.read.parquet(str(tmp_path / "bucket/texts")).first().text == text


def test_reads_csv_without_index_column_by_header(spark, run, tmp_path):
    contents = {
        "drop/today": "price,id,loc,size,rooms,bathrooms,year\n900,1,7,50,2,1,30\n",
        "places.txt": "salary,loc\n20,7\n",
        "old": "id,loc,size,rooms,bathrooms,year,price\n1,7,50,2,1,29,800\n2,7,60,2,1,9,700\n",
    }
    bucket = write_files(tmp_path / "bucket", contents)
    input_args = ["--feed", "drop", "--locations", "places.txt"]
    metrics = run("etl", *input_args, "--by-header") | run(
        "update", "--history", "old", "--by-header"
    )
    assert metrics == {
        "n_feed": 1,
        "n_locations": 1,
        "n_enriched": 1,
        "n_history": 2,
        "n_updates": 1,
        "n_merged": 2,
    }
    assert (
        run("merge-delivery", *input_args, "--history", "old", "--by-header") == metrics
    )
    merged_df = spark.read.csv(f"{bucket}/all-data/data.csv", header=True)
    assert sorted(",".join(row) for row in merged_df.collect()) == [
        "1,7,50,2,1,30,900",
        "2,7,60,2,1,9,700",
    ]
    assert run("train", "--listings", "drop/today", "--by-header")["n_dropped"] == 0


def test_ocr_output_can_be_indexed_and_searched(run, tmp_path):
    write_files(
        tmp_path / "bucket",
        {
            "img_1": render_bitmap("OLD HOUSE"),
            "img_2": render_bitmap("HOUSE"),
            "img_3": b"no picture",
        },
    )
    run("ocr")
    assert run("index", tmp_path / "bucket/texts", tmp_path / "index") == {
        "n_postings": 3
    }
    assert run("search", tmp_path / "index", "HOUSE", "OLD") == {"n_scans": 1}


@pytest.mark.parametrize("command", ["features", "holdout"])
def test_model_commands_report_dropped_row_count(run, n_stated, tmp_path, command):
    assert run(command, tmp_path / "output") == {
        "n_rows": 275,
        "n_dropped": 275 - n_stated("feature_rows"),
    }


def test_stream_command_resumes_on_restart(spark, run, awkward_dir, tmp_path):
    spark.read.parquet(f"{awkward_dir}/houses.parquet").write.parquet(
        str(tmp_path / "landing")
    )
    command = "stream-monitor", tmp_path / "days", "--landing", tmp_path / "landing"
    assert run(*command) == run(*command) == {"n_rows": 4}


def test_stream_command_handles_empty_landing_directory(run, tmp_path):
    (tmp_path / "landing").mkdir()
    assert run(
        "stream-prices", tmp_path / "prices", "--landing", tmp_path / "landing"
    ) == {"n_rows": 0}


@pytest.mark.parametrize(
    ("command", "options", "figure", "expected"),
    [
        ("incremental-etl", ["--until", "2030-01-01"], "n_files", 6),
        ("merge", [], "version", 1),
        ("catch-up", ["--max-batches", 2], "waiting", [3, 9]),
        ("export", ["--files", 2, "--max-rows-per-file", 100], "n_ranges", 2),
        ("recover-ids", [], "n_written", 400),
    ],
)
def test_typed_table_commands_report_expected_metrics(
    run, tmp_path, command, options, figure, expected
):
    assert run(command, tmp_path / "output", *options)[figure] == expected


def test_build_and_refresh_commands(run, n_stated, tmp_path):
    assert run("build-history", tmp_path / "history")["n_written"] == n_stated(
        "history_build_job"
    )
    assert run("build-locations", tmp_path / "locations")["n_locations"] == n_stated(
        "location_dimension_build"
    )
    assert run("refresh")["n_merged"] == n_stated("enrich_then_upsert")


def test_stream_commands_enrich_upsert_and_score_listings(
    spark, run, n_stated, awkward_dir, tmp_path
):
    feed_path, updates_path, model_path = (
        str(tmp_path / name) for name in ("feed", "updates", "model")
    )
    read_table(spark, awkward_dir, "houses").write.parquet(feed_path)
    read_table(spark, awkward_dir, "house_updates").write.parquet(updates_path)
    fit_forest(
        read_table(spark, awkward_dir, "house_history"),
        ForestConfig(n_trees=2, max_depth=2),
    ).save(model_path)

    assert run("stream-enrich", tmp_path / "enriched", "--landing", feed_path) == {
        "n_rows": n_stated("stream_enrich")
    }
    assert run("stream-upsert", tmp_path / "merged", "--landing", updates_path) == {
        "n_rows": n_stated("stream_upsert")
    }
    score_metrics = run(
        "stream-score",
        tmp_path / "scored",
        "--landing",
        updates_path,
        "--model",
        model_path,
    )
    assert score_metrics == {"n_rows": spark.read.parquet(updates_path).count()}


def test_stream_ocr_uses_trained_glyphs(run, tmp_path):
    write_files(
        tmp_path / "bucket", {"img_1": render_bitmap("HOUSE"), "img_2": b"no picture"}
    )
    assert run("train-recogniser", tmp_path / "glyphs")["n_glyphs"] > 0
    assert run("stream-ocr", tmp_path / "texts", "--glyphs", tmp_path / "glyphs") == {
        "n_rows": 1
    }


def test_query_command_shows_or_writes_results(spark, run, tmp_path):
    assert (
        run("query", "head_rows")
        == run("query", "head_rows", "--output", tmp_path / "heads")
        == {"n_rows": 15}
    )
    assert spark.read.parquet(str(tmp_path / "heads")).count() == 15


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["etl"], "does not exist"),
        (["ocr", "--engine", "no-such-engine"], "not installed"),
        (["ocr", "--recogniser", "no_such_module:read"], "cannot load"),
        (["ocr", "--pattern", "*/img"], "wildcard"),
    ],
)
def test_user_errors_exit_nonzero_with_message(
    spark, config_path, capsys, arguments, message
):
    assert main([*arguments, "--config", config_path]) == 1
    assert message in capsys.readouterr().err
