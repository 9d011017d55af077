"""Tests for batch jobs: outputs, metrics, input validation and failure recovery."""

import re
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from rooftree.config import JobConfig
from rooftree.errors import (
    MissingInputError,
    OverlappingPathsError,
    RejectedRowsError,
    MergeReconciliationError,
)
from rooftree.operators.csv_records import cast_labels
from rooftree.operators.samples import generate_houses
from rooftree.plans import history as history_jobs
from rooftree.plans import refresh, update
from rooftree.plans.catch_up import apply_batches
from rooftree.plans.etl import run_etl
from rooftree.plans.history import (
    build_history,
    build_location_list,
    export_id_ranges,
    export_listings,
)
from rooftree.plans.incremental import IncrementalEtl
from rooftree.plans.ingest import load_feed, load_repaired_feed, validate_feed
from rooftree.queries import enrichment, files, merging, modelling
from rooftree.queries.sql_parts import USABLE_SQL, lines_sql, records_sql
from rooftree.schema import (
    COLUMN_TYPES,
    FEATURES,
    FEED_FILES,
    LISTING_COLUMNS,
    MERGED_FILES,
)
from rooftree.sources.tables import read_table, table_path
from rooftree.sources.versions import VersionStore
from tests.helpers import collect_multiset, reference_upsert, write_files
from tests.statements import assert_matches_sql, connect_duckdb

FEED_HEADER = "index,id,size,loc,rooms,bathrooms,year,price\n"
HISTORY_HEADER = "index,id,size,loc,rooms,bathrooms,year,price,crime,salary\n"
MERGED_HEADER = "id,loc,size,rooms,bathrooms,year,price\n"


class SimulatedCrash(Exception):
    """Raised to simulate an application crash partway through a job."""


def stop(*arguments):
    raise SimulatedCrash


@pytest.fixture
def merge_inputs(awkward_dir):
    return table_path(awkward_dir, "house_history"), table_path(
        awkward_dir, "house_updates"
    )


def test_etl_and_update_compare_keys_as_strings_and_are_idempotent(spark, tmp_path):
    contents = {
        "current-data/housing_data_1.csv": FEED_HEADER
        + "0,1,50,7,1,1,0, 100 \n1,2,50,07,1,1,0,200\n2,3,50,,1,1,0,3",
        "loc_data.csv": "index,loc,crime,salary\n0,7,1,20\n1,,1,20\n",
        "loc_data_2.csv": "index,loc,crime,salary\n0,7,2,20\n",
        "base-data/data.csv/1.csv": HISTORY_HEADER
        + "0,1,60,8,2,2,9,5,1,20\n1,01,60,8,2,2,9,5,1,20\n2,01,60,8,2,2,9,5",
    }
    config = JobConfig(write_files(tmp_path, contents))
    for _ in range(2):
        assert run_etl(spark, config).figures == {
            "n_feed": 3,
            "n_locations": 3,
            "n_enriched": 2,
        }
        assert update.run_update(spark, config).figures == {
            "n_history": 3,
            "n_updates": 2,
            "n_merged": 3,
        }
    output_contents = [
        file.read_text() for file in (tmp_path / "all-data/data.csv").glob("*.csv")
    ]
    assert all(text.startswith(MERGED_HEADER) for text in output_contents)
    records = sorted(line for text in output_contents for line in text.splitlines()[1:])
    assert records == ["01,8,60,2,2,9,5", "1,7,50,1,1,0,100", "1,7,50,1,1,0,100"]


def test_etl_and_update_report_row_counts_when_one_input_is_empty(spark, tmp_path):
    contents = {
        "current-data/housing_data_1.csv": FEED_HEADER + "0,1,50,7,1,1,0,100\n",
        "loc_data.csv": "index,loc,crime,salary\n",
        "base-data/data.csv/1.csv": HISTORY_HEADER + "0,1,60,8,2,2,9,5,1,20\n",
        "enriched/enriched.csv/1.csv": "",
    }
    config = JobConfig(write_files(tmp_path, contents))
    assert update.run_update(spark, config).figures == {
        "n_history": 1,
        "n_updates": 0,
        "n_merged": 1,
    }
    assert run_etl(spark, config).figures == {
        "n_feed": 1,
        "n_locations": 0,
        "n_enriched": 0,
    }


@pytest.mark.parametrize(
    "keys",
    [["base-data/data.csv"], ["base-data/data.csv/a.csv", "base-data/data.csv/_b.csv"]],
)
def test_update_reads_all_history_regardless_of_file_layout(spark, tmp_path, keys):
    contents = {key: f"{HISTORY_HEADER}0,{key},60,8,2,2,9,5,1,20" for key in keys}
    config = JobConfig(
        write_files(tmp_path, contents | {"enriched/enriched.csv/1.csv": MERGED_HEADER})
    )
    result = update.run_update(spark, config)
    assert result.figures["n_history"] == len(keys) and collect_multiset(
        result.rows.select("id")
    ) == Counter(zip(keys))


def test_merge_delivery_validates_paths_before_writing(spark, tmp_path):
    config = JobConfig(write_files(tmp_path, {"feed": FEED_HEADER, "places": "loc\n7"}))
    for history_path, error in (
        ("nowhere", MissingInputError),
        ("all-data/data.csv", OverlappingPathsError),
    ):
        with pytest.raises(error):
            update.merge_delivery(spark, config, "feed", "places", history_path)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["feed", "places"]


def test_jobs_parse_feed_records_consistently(spark, tmp_path, at_either_size):
    # Synthetic records with control characters, and one with thousands of extra fields.
    lines = [
        "0,1,5\r0,7,1,1,0,9,remark\rmore,5",
        "\t",
        "2,3,50,7,1,1,0,9" + ",x" * 21_000,
        "3,4,50,7,1,1,0,9",
    ]
    contents = {
        "current-data/housing_data_1.csv": FEED_HEADER + "\n".join(lines),
        "loc_data.csv": "index,loc\n0,7",
    }
    config = JobConfig(write_files(tmp_path, contents))
    etl_result = run_etl(spark, config)
    assert collect_multiset(etl_result.rows.select("id", "size")) == Counter(
        [("1", "5\r0"), ("3", "50"), ("4", "50")]
    )
    assert validate_feed(spark, config).figures == {"n_accepted": 1, "n_quarantined": 3}
    assert (
        load_feed(spark, config).figures["n_records"]
        == etl_result.figures["n_feed"]
        == 4
    )


def test_recovered_ids_are_backfilled_and_flagged(spark, frame, tmp_path):
    schema = "id bigint, loc bigint, size bigint, rooms int, bathrooms int, year int, file_name string, index bigint"
    id_loc_pairs = [(None, 1), (None, 1), (None, 2), (7, 2), (None, 3), (None, None)]
    feed = frame(
        schema,
        [
            (*pair, 50, 1, 1, 0, "a.csv", id_loc_pairs.index(pair))
            for pair in id_loc_pairs
        ],
    )
    history = frame(
        schema,
        [
            (*pair, 50, 1, 1, 0, "", 0)
            for pair in [(5, 1), (5, 1), (8, 2), (9, None), (None, 3)]
        ],
    )
    paths = [str(tmp_path / name) for name in ("feed", "history", "completed")]
    feed.write.parquet(paths[0])
    history.write.parquet(paths[1])
    metrics = update.recover_ids(spark, *paths).figures
    assert metrics == {
        "n_written": 6,
        "n_ambiguous": 1,
        "n_incomplete": 1,
        "n_recovered": 1,
        "n_unknown": 1,
    }
    output_df = spark.read.parquet(paths[2]).select("id", "loc", "id_recovered")
    assert collect_multiset(output_df) == Counter(
        [(5, 1, True), (5, 1, True), *((*pair, False) for pair in id_loc_pairs[2:])]
    )


def test_rejects_overlapping_input_and_output_paths_before_writing(spark, tmp_path):
    config = JobConfig(
        write_files(tmp_path, {"base-data/data.csv/1.csv": HISTORY_HEADER})
    )
    history_path = config.path("base-data/data.csv")
    for job in (
        lambda: update.run_update(spark, config, history_path),
        lambda: update.upsert_table(
            spark, history_path, config.path("updates"), history_path
        ),
        lambda: apply_batches(
            spark, history_path, config.path("updates"), config.path("base-data")
        ),
        lambda: run_etl(spark, config, config.bucket),
    ):
        with pytest.raises(OverlappingPathsError):
            job()
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["1.csv"]


def test_validation_accepts_or_quarantines_every_record(spark, tmp_path):
    # Synthetic records; all but the first two are deliberately invalid.
    lines = [
        "0,1,50,7,1,1,0,9",
        "1,2,,7,,,,",
        "",
        "2,3",
        "3,,50,7,1,1,0,9",
        "4,5,50,7.0,1,1,0,9",
        "5,6,49,7,1,1,0,9",
    ]
    config = JobConfig(
        write_files(
            tmp_path,
            {"current-data/housing_data_1.csv": FEED_HEADER + "\n".join(lines)},
        )
    )
    result = validate_feed(spark, config)
    expected_reasons = {
        5: "field_count",
        6: "missing_key",
        7: "not_integer",
        8: "out_of_range",
    }
    assert dict(result.rows.select("line_no", "reason").collect()) == expected_reasons
    valid_df = spark.read.parquet(config.path("validated-feed/typed"))
    assert collect_multiset(valid_df.select("line_no", "id", "rooms")) == Counter(
        [(2, 1, 1), (3, 2, None)]
    )
    assert result.figures == {"n_accepted": 2, "n_quarantined": 4}
    assert load_repaired_feed(spark, config).figures == {
        "n_records": 6,
        "n_repaired": 1,
        "n_unreadable": 0,
    }


def _repair_field_reference(text, data_type):
    """Return the field's integer value (None if invalid) and whether it needed repair."""
    trimmed = text.strip(" ")
    if not re.fullmatch(
        r"[+-]?(\d+(\.\d*)?(e\+?\d\d?)?|\d{1,3}(,\d{3})+)",
        trimmed,
        re.ASCII | re.IGNORECASE,
    ):
        return None, False
    value = Decimal(trimmed.replace(",", ""))
    limit = 2**63 if data_type == "bigint" else 2**31
    if value != int(value) or not -limit <= value < limit:
        return None, False
    return int(value), not re.fullmatch(r"[+-]?\d+", text)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_repaired_load_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    query = f"SELECT path, line_no, place, fields FROM ({lines_sql('house_files', FEED_FILES)}) ORDER BY ALL"
    for path, line_no, position, fields in (
        connect_duckdb(data_dir).sql(query).fetchall()
    ):
        normalized_fields = [field.strip(" ").lower() for field in fields]
        if position == 1:
            header = normalized_fields
        elif normalized_fields != header:
            raw_values = [
                dict(zip(header, fields)).get(name, "") for name in LISTING_COLUMNS
            ]
            values, repair_flags = zip(
                *map(
                    _repair_field_reference,
                    raw_values,
                    map(COLUMN_TYPES.get, LISTING_COLUMNS),
                )
            )
            n_unreadable = sum(
                text != "" and value is None for text, value in zip(raw_values, values)
            )
            expected.append((path, line_no, *values, sum(repair_flags), n_unreadable))
    assert collect_multiset(files.csv_repaired_load(spark, data_dir)) == Counter(
        expected
    )


@pytest.mark.parametrize("price", [None, "N/A"])
def test_strict_label_cast_rejects_invalid_values(frame, price):
    with pytest.raises(RejectedRowsError):
        cast_labels(frame("price string", [("1",), (price,)]), "price", strict=True)


def test_build_history_quarantines_unknown_locations(spark, awkward_dir, tmp_path):
    inputs = table_path(awkward_dir, "houses"), table_path(awkward_dir, "locations")
    output_path = tmp_path / "history"
    quarantine_path = str(tmp_path / "aside")
    with pytest.raises(RejectedRowsError):
        build_history(spark, *inputs, str(output_path), quarantine_path, strict=True)
    assert not output_path.exists()

    metrics = build_history(spark, *inputs, str(output_path), quarantine_path).figures
    assert metrics["n_set_aside"] == spark.read.parquet(quarantine_path).count() > 0
    assert sum(metrics.values()) == spark.read.parquet(inputs[0]).count()
    assert {
        file.read_text().startswith(HISTORY_HEADER + "0,")
        for file in output_path.glob("*.csv")
    } == {True}


def test_location_list_is_written_with_sequential_index(spark, merge_inputs, tmp_path):
    n_locations = build_location_list(spark, merge_inputs[0], str(tmp_path)).figures[
        "n_locations"
    ]
    output_df = spark.read.csv(str(tmp_path), header=True)
    assert output_df.columns == ["index", "loc", "crime", "salary"]
    assert sorted(int(row["index"]) for row in output_df.collect()) == list(
        range(n_locations)
    )


def test_exports_table_without_index_or_rating_columns(spark, merge_inputs, tmp_path):
    exported_df = export_listings(spark, merge_inputs[1], str(tmp_path)).rows
    assert collect_multiset(exported_df) == collect_multiset(
        spark.read.parquet(merge_inputs[1]).select(*LISTING_COLUMNS)
    )


@pytest.mark.parametrize("rows_per_sort", [20, 1000])
def test_exports_one_file_per_id_range_in_index_order(
    spark, merge_inputs, tmp_path, monkeypatch, rows_per_sort
):
    monkeypatch.setattr(history_jobs, "ROWS_PER_SORT", rows_per_sort)
    export_id_ranges(spark, merge_inputs[0], str(tmp_path), n_files=9)
    export_id_ranges(spark, merge_inputs[0], str(tmp_path), n_files=3)
    exported_files = sorted(tmp_path.rglob("*.csv"))
    assert [file.parent.name for file in exported_files] == [
        "file_no=0",
        "file_no=1",
        "file_no=2",
    ]
    for file in exported_files:
        header, *records = file.read_text().splitlines(keepends=True)
        assert header == HISTORY_HEADER
        assert [int(record.split(",")[0]) for record in records] == list(
            range(len(records))
        )


def test_oversized_id_range_is_written_by_multiple_tasks(
    spark, awkward_dir, merge_inputs, as_if_large, tmp_path
):
    exported_df = export_id_ranges(
        spark, merge_inputs[0], str(tmp_path), max_rows_per_file=20
    ).rows
    assert_matches_sql(
        exported_df, connect_duckdb(awkward_dir), files.EXPORT_ID_RANGE_FILES_SQL
    )
    assert (
        max(len(file.read_text().splitlines()) - 1 for file in tmp_path.rglob("*.csv"))
        == 20
    )


def test_upsert_quarantines_rows_with_null_id(spark, awkward_dir, tmp_path):
    inputs = table_path(awkward_dir, "house_history"), table_path(awkward_dir, "houses")
    result = update.upsert_latest_table(
        spark, *inputs, str(tmp_path / "merged"), str(tmp_path / "aside")
    )
    n_null_ids = sum(
        spark.read.parquet(path).where("id is null").count() for path in inputs
    )
    assert (
        result.figures["n_set_aside"]
        == spark.read.parquet(str(tmp_path / "aside")).count()
        == n_null_ids
        > 0
    )


def test_merge_that_fails_reconciliation_is_not_published(
    spark, merge_inputs, tmp_path, monkeypatch
):
    update.publish_reconciled_merge(spark, *merge_inputs, str(tmp_path))
    monkeypatch.setattr(
        update, "upsert", lambda table, updates: updates.select(table.columns)
    )
    with pytest.raises(MergeReconciliationError):
        update.publish_reconciled_merge(spark, *merge_inputs, str(tmp_path))
    assert VersionStore(spark, str(tmp_path)).numbers() == [1]


def test_apply_batches_resumes_after_crash_and_publishes_every_version(
    spark, merge_inputs, tmp_path, monkeypatch
):
    paths = (*merge_inputs, str(tmp_path))
    assert apply_batches(spark, *paths, max_batches=1).figures["applied_now"] == [-1]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(VersionStore, "commit", stop)
        apply_batches(spark, *paths)
    assert apply_batches(spark, *paths).figures == {
        "applied_before": [-1],
        "applied_now": [2, 3, 9],
        "waiting": [],
    }
    assert apply_batches(spark, *paths).figures["applied_now"] == []

    history, updates = map(spark.read.parquet, merge_inputs)
    expected = history.select(*LISTING_COLUMNS).collect()
    store = VersionStore(spark, str(tmp_path))
    for version in store.numbers():
        expected = reference_upsert(
            expected,
            updates.where(updates.batch_no == version)
            .select(*LISTING_COLUMNS)
            .collect(),
        )
        assert collect_multiset(store.read([version])) == Counter(expected)


def test_apply_batches_rejects_out_of_order_batch(spark, merge_inputs, tmp_path):
    history_path, updates_path = merge_inputs
    spark.read.parquet(updates_path).where("batch_no = 3").write.parquet(
        str(tmp_path / "early")
    )
    apply_batches(spark, history_path, str(tmp_path / "early"), str(tmp_path / "table"))
    with pytest.raises(RejectedRowsError):
        apply_batches(spark, history_path, updates_path, str(tmp_path / "table"))


def test_incremental_etl_resumes_after_crash_without_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    inputs = read_table(spark, awkward_dir, "houses"), read_table(
        spark, awkward_dir, "locations"
    )
    etl = IncrementalEtl(spark, str(tmp_path))
    first_run_metrics = etl.run(*inputs, until=datetime(2025, 3, 24)).figures
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(VersionStore, "commit", stop)
        etl.run(*inputs)
    assert etl.table().count() == first_run_metrics["n_written"] > 0

    assert etl.run(*inputs).figures["n_files"] == 6 - first_run_metrics["n_files"] > 0
    assert etl.run(*inputs).figures["n_files"] == 0
    assert sum(row.n_written for row in etl.ledger().collect()) == etl.table().count()
    assert_matches_sql(
        etl.table().select(*LISTING_COLUMNS),
        connect_duckdb(awkward_dir),
        enrichment.ENRICH_FACT_COLUMNS_SQL,
    )


def test_refresh_reruns_only_incomplete_or_corrupt_stages(spark, tmp_path, monkeypatch):
    config = JobConfig(str(tmp_path))
    generate_houses(spark.range(50, 150)).write.parquet(config.table("houses"))
    generate_houses(spark.range(100)).write.parquet(config.table("house_history"))
    spark.range(10_000).toDF("loc").write.parquet(config.table("locations"))

    def crash_after_partial_write(spark, history, updates, output):
        spark.read.parquet(updates).limit(3).write.parquet(output)
        stop()

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh, "upsert_table", crash_after_partial_write)
        refresh.run_refresh(spark, config)
    metrics = refresh.run_refresh(spark, config).figures
    assert (metrics["skipped"], metrics["n_kept"], metrics["n_merged"]) == (
        ["enrich"],
        50,
        150,
    )
    assert refresh.run_refresh(spark, config).figures == metrics | {
        "skipped": ["enrich", "merge", "train"]
    }

    next((tmp_path / "refresh/merged").glob("*.parquet")).write_bytes(b"")
    recovery_result = refresh.run_refresh(spark, config)
    assert (recovery_result.figures["skipped"], recovery_result.rows.count()) == (
        ["enrich"],
        150,
    )


def test_refresh_metrics(spark, sample_dir):
    (row,) = modelling.refresh_end_to_end(spark, sample_dir).collect()
    expected = connect_duckdb(sample_dir).sql(f"""
        WITH n_pairs AS (SELECT count(*) FROM houses JOIN locations USING (loc))
        SELECT (SELECT count(*) FROM houses), (SELECT count(*) FROM house_history),
            (FROM n_pairs), count(*) - (FROM n_pairs),
            count(*), count(*) FILTER ({USABLE_SQL}), stddev_pop(price) FILTER ({USABLE_SQL})
        FROM ({merging.ENRICH_THEN_UPSERT_SQL})
    """)
    assert row[:-1] == pytest.approx(expected.fetchall()[0], rel=1e-9)
    assert row.rmse < 0.6 * row.price_sd


def test_training_metrics(spark, sample_dir):
    (row,) = modelling.train_evaluate_job(spark, sample_dir).collect()
    usable_filter = " AND ".join(
        f"isfinite(try_cast({name} AS DOUBLE))" for name in (*FEATURES, "price")
    )
    expected = connect_duckdb(sample_dir).sql(f"""
        SELECT count(*), count(*) FILTER ({usable_filter}), stddev_pop(try_cast(price AS DOUBLE)) FILTER ({usable_filter})
        FROM ({records_sql("house_files", MERGED_FILES)})
    """)
    n_usable = row.n_train + row.n_test
    assert (row.n_records, n_usable, row.price_sd) == pytest.approx(
        expected.fetchall()[0], rel=1e-9
    )
    assert (
        row.n_dropped == row.n_records - n_usable
        and abs(row.n_train / n_usable - 0.6) < 0.05
    )
    assert row.rmse < 0.6 * row.price_sd
