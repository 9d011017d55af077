"""Streaming jobs produce the expected results regardless of arrival order or failure point."""

import os
import re
import time
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    explode,
    lit,
    monotonically_increasing_id,
)

from rooftree.errors import ConfigError
from rooftree.models.price_model import ForestConfig, fit_forest
from rooftree.models.recognisers import GlyphRecogniser
from rooftree.operators.samples import generate_houses
from rooftree.queries import streams
from rooftree.schema import COLUMN_TYPES, IMAGE_FILES, STREAM_COLUMNS
from rooftree.sources.tables import read_table
from rooftree.sources.versions import VersionStore
from rooftree.streaming import base
from rooftree.streaming.feed import DailyMonitor, FeedEnrichment, PriceTracker
from rooftree.streaming.ledger import LineLedger
from rooftree.streaming.scans import BucketOcrStreamJob, OcrStreamJob
from rooftree.streaming.sources import (
    read_parquet_stream,
    read_object_stream,
    replay_as_stream,
)
from rooftree.streaming.updates import HistoryUpsertJob, ModelScoringJob
from tests.helpers import (
    collect_multiset,
    get_input_folders,
    get_physical_plan,
    count_shuffled_rows,
    write_files,
)
from tests.statements import assert_matches_sql, connect_duckdb


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def run_roughly(spark, table, tmp_path, monkeypatch, packs_of_two):
    """Stream a table into a job out of order, injecting one failure before a commit and one after."""
    commit = VersionStore.commit
    landing_dir = str(tmp_path / "landing")

    def fail_before_commit(version_store, version):
        raise RuntimeError("stopped")

    def fail_after_commit(version_store, version):
        commit(version_store, version)
        raise RuntimeError("stopped")

    def run(job, table_name):
        split_df = table(table_name).withColumn(
            "portion", monotonically_increasing_id() % 3
        )
        for batch_id, failing_commit in enumerate(
            [fail_after_commit, fail_before_commit, None]
        ):
            split_df.where(col("portion") == batch_id).write.mode("append").parquet(
                landing_dir
            )
            stream = read_parquet_stream(spark, landing_dir, STREAM_COLUMNS[table_name])
            if failing_commit:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(VersionStore, "commit", failing_commit)
                    job.catch_up(stream)
            job.catch_up(stream)
        return job.result()

    return run


@pytest.fixture
def store_batches(frame):
    """Transform and store batches of feed rows through a job, each row given as ``(index, id, loc, price)``."""
    columns = STREAM_COLUMNS["houses"]
    day = datetime(2025, 3, 3)
    schema = ", ".join(f"`{name}` {COLUMN_TYPES[name]}" for name in columns)

    def make_row(index, house_id, loc, price):
        fields = dict(
            file_name="a.csv",
            index=index,
            id=house_id,
            loc=loc,
            price=price,
            exported_at=day,
            uploaded_at=day,
        )
        return tuple(map(fields.get, columns))

    def store(job, *batches):
        for batch_id, rows in enumerate(batches):
            job.store(
                job.transform(frame(schema, [make_row(*values) for values in rows])),
                batch_id,
            )
        return job

    return store


def test_enrichment(spark, awkward_dir, table, run_roughly, tmp_path):
    job = FeedEnrichment(spark, str(tmp_path / "job"), table("locations"))
    enriched_df = run_roughly(job, "houses").drop("uploaded_at")
    assert_matches_sql(
        enriched_df, connect_duckdb(awkward_dir), streams.STREAM_ENRICH_SQL
    )
    assert (
        enriched_df.count() + job.set_aside().count()
        == table("houses").distinct().count()
    )


def test_enrichment_handles_nulls_and_deduplicates_redelivered_rows(
    spark, frame, store_batches, tmp_path, at_either_size
):
    ratings = [
        (1, 1, 3, 30),
        (1, 2, None, None),
        (2, 1, 4, 40),
        (2, 1, 4, 40),
        (None, 1, 5, 50),
    ]
    locations_df = frame("loc bigint, revision int, crime int, salary int", ratings)
    early = [(0, None, 1, 5), (1, 7, 2, None), (2, 7, None, 5), (3, 7, 9, 5)]
    late = [(4, 7, 2, None), (5, None, None, None)]
    job = store_batches(
        FeedEnrichment(spark, str(tmp_path), locations_df),
        early * 2,
        [],
        early + late * 2,
    )
    enriched_df = job.result().select("index", "id", "crime", "salary")
    assert collect_multiset(enriched_df) == {
        (0, None, None, None): 1,
        (1, 7, 4, 40): 1,
        (4, 7, 4, 40): 1,
    }
    assert collect_multiset(job.set_aside().select("index", "loc")) == {
        (2, None): 1,
        (3, 9): 1,
        (5, None): 1,
    }
    assert job.result().columns == [*job.set_aside().columns, "crime", "salary"]


def test_price_tracker(spark, awkward_dir, run_roughly, tmp_path):
    prices_df = run_roughly(PriceTracker(spark, str(tmp_path / "job")), "houses")
    assert_matches_sql(
        prices_df, connect_duckdb(awkward_dir), streams.STREAM_PRICE_CHANGES_SQL
    )


def test_price_tracker_aggregates_first_batch_once(
    spark, store_batches, tmp_path, monkeypatch
):
    stage, aggregation_counts = VersionStore.stage, []

    def count_aggregations(version_store, version, df):
        aggregation_counts.append(get_physical_plan(df).count("partial_min(first"))
        return stage(version_store, version, df)

    monkeypatch.setattr(VersionStore, "stage", count_aggregations)
    job = store_batches(
        PriceTracker(spark, str(tmp_path)),
        [(1, 7, 1, 30), (0, 7, 1, 50), (0, 7, 1, 50)],
    )
    assert aggregation_counts == [1]
    assert collect_multiset(job.result().select("id", "first_price", "last_price")) == {
        (7, 50, 30): 1
    }


@pytest.mark.parametrize(
    "early", [[], [(2, 7, 1, 0), (2, 7, 1, 0), (3, None, 1, 5), (4, 8, 1, None)]]
)
def test_price_tracker_handles_empty_edge_case_and_redelivered_batches(
    spark, store_batches, tmp_path, early
):
    min_long, max_long = -(2**63), 2**63 - 1
    late = [
        (0, 7, None, -4),
        (1, 7, 1, 9),
        (2, 7, 1, 0),
        (5, 7, 1, None),
        (6, 9, 1, min_long),
        (7, 9, 1, max_long),
    ]
    prices_df = (
        store_batches(PriceTracker(spark, str(tmp_path)), early, late, early)
        .result()
        .drop("first_at", "last_at")
    )
    assert collect_multiset(prices_df) == {
        (7, -4, 0, 4, -4, 9): 1,
        (9, min_long, max_long, None, min_long, max_long): 1,
    }


def test_daily_monitor(spark, awkward_dir, table, run_roughly, tmp_path):
    daily_df = run_roughly(
        DailyMonitor(spark, str(tmp_path / "job"), table("locations")), "houses"
    )
    assert_matches_sql(
        daily_df, connect_duckdb(awkward_dir), streams.STREAM_DAILY_MONITOR_SQL
    )


def test_daily_monitor_limits_state_stores_despite_many_shuffle_partitions(
    spark, table, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "500"})
    table("houses").write.parquet(str(tmp_path / "landing"))
    job = DailyMonitor(spark, str(tmp_path), table("locations"))
    job.catch_up(
        read_parquet_stream(spark, str(tmp_path / "landing"), STREAM_COLUMNS["houses"])
    )
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == job.n_state_stores
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_history_upsert(spark, awkward_dir, table, run_roughly, tmp_path):
    history_df = run_roughly(
        HistoryUpsertJob(spark, str(tmp_path / "job"), table("house_history")),
        "house_updates",
    )
    assert_matches_sql(
        history_df, connect_duckdb(awkward_dir), streams.STREAM_UPSERT_SQL
    )


def test_scoring_uses_saved_model_and_rejects_model_change(
    spark, table, run_roughly, tmp_path
):
    job_dir = str(tmp_path / "job")
    model_path = str(tmp_path / "model")
    original_model, new_model = (
        fit_forest(generate_houses(spark.range(100)), ForestConfig(2, 2, seed=seed))
        for seed in (1, 2)
    )
    original_model.save(model_path)
    scored_df = run_roughly(
        ModelScoringJob(spark, job_dir, model_path), "house_updates"
    )
    assert collect_multiset(scored_df) == collect_multiset(
        original_model.score(table("house_updates")).select(scored_df.columns)
    )

    new_model.save(model_path)
    with pytest.raises(ConfigError):
        ModelScoringJob(spark, job_dir, model_path)


def test_ocr_records_failures(spark, awkward_dir, table, run_roughly, tmp_path):
    job = OcrStreamJob(
        spark, str(tmp_path / "job"), GlyphRecogniser.from_table(table("glyphs"))
    )
    assert_matches_sql(
        run_roughly(job, "scans"), connect_duckdb(awkward_dir), streams.STREAM_OCR_SQL
    )
    assert collect_multiset(job.failures().select("status")) == {
        ("empty",): 1,
        ("unreadable",): 5,
    }


def test_bucket_objects_are_not_reprocessed(spark, tmp_path):
    def run_ocr(contents, recogniser):
        job = OcrStreamJob(spark, str(tmp_path / "job"), recogniser)
        job.catch_up(
            read_object_stream(
                spark, write_files(tmp_path / "bucket", contents), IMAGE_FILES
            )
        )
        return job.result()

    run_ocr(
        {"img 1": "One", "notes": "no image", "img_old/img_0": "elsewhere"},
        lambda data: data.decode().upper(),
    )
    texts_df = run_ocr({"img_2": "Two"}, lambda data: data.decode().lower())
    assert collect_multiset(texts_df.select("path", "text")) == {
        ("img 1", "ONE"): 1,
        ("img_2", "two"): 1,
    }


def test_changes_are_visible_immediately_but_compacted_only_when_large(
    spark, tmp_path, packs_of_two
):
    merged_table = base.MergedTable(
        spark, str(tmp_path), lambda table, changes_df: table.union(changes_df)
    )
    merged_table.initialise(spark.range(100_000))
    snapshots = VersionStore(spark, str(tmp_path / "snapshots"))
    batch_sizes = [1, 1, 1, 1, 150_000, 1, 1, 1]
    for batch_id in [0, 0, 1, 2, 2, 3, 4, 4, 5, 6, 7]:
        merged_table.apply(batch_id, spark.range(batch_sizes[batch_id]))
        assert merged_table.read().count() == 100_000 + sum(batch_sizes[: batch_id + 1])
        assert snapshots.numbers() == ([-1] if batch_id < 4 else [-1, 4])
    assert get_input_folders(merged_table.read()) == {"v4", "5_7", "v7"}


@pytest.mark.parametrize("n_without_id", [0, 2000])
def test_merged_and_unaffected_rows_share_one_shuffle_of_large_table(
    spark, tmp_path, as_if_large, n_without_id
):
    def double_prices_and_append(affected_df, changes_df):
        return affected_df.withColumn("price", col("price") * 2).unionByName(changes_df)

    initial_df = spark.range(-n_without_id, 3000).selectExpr(
        "if(id < 0, null, id div 2) as id", "1 as price"
    )
    changes_df = spark.range(1490, 1510).withColumn("price", lit(5))
    merged_table = base.MergedTable(spark, str(tmp_path), double_prices_and_append)
    merged_table.initialise(initial_df)
    merged_table.apply(0, changes_df)
    assert count_shuffled_rows(merged_table.read()) == n_without_id + 3000 + 20
    expected_df = initial_df.where("id < 1490").union(
        double_prices_and_append(
            initial_df.where("id is null or id >= 1490"), changes_df
        )
    )
    assert collect_multiset(merged_table.read()) == collect_multiset(expected_df)


@pytest.mark.parametrize("n_files", [1, 5])
def test_replay_is_incremental_regardless_of_file_count(
    spark, table, tmp_path, n_files
):
    feed_dir = str(tmp_path / "feed")
    landing_dir = str(tmp_path / "landing")
    table("houses").repartition(n_files).write.parquet(feed_dir)
    row_counts = [
        spark.read.parquet(landing_dir).count()
        for _ in replay_as_stream(
            spark, feed_dir, landing_dir, STREAM_COLUMNS["houses"]
        )
    ]
    assert 0 < row_counts[0] < row_counts[1] < row_counts[2] == table("houses").count()


def backdate(*files):
    """Set access and modification times to 30 days ago, simulating a copy that preserves timestamps."""
    for file in files:
        os.utime(file, (time.time() - 30 * 86_400,) * 2)


def test_backdated_file_is_processed_after_restart(spark, table, tmp_path):
    job = DailyMonitor(spark, str(tmp_path / "job"), table("locations"))
    landing_dir = tmp_path / "landing"
    for is_old in (False, False, True):
        existing_files = set(landing_dir.glob("*.parquet"))
        table("houses").write.mode("append").parquet(str(landing_dir))
        backdate(
            *(set(landing_dir.glob("*.parquet")) - existing_files if is_old else ())
        )
        job.catch_up(
            read_parquet_stream(spark, str(landing_dir), STREAM_COLUMNS["houses"])
        )
    assert job.result().agg(F.sum("n_rows")).first()[0] == 3 * table("houses").count()


def test_old_empty_and_special_character_objects_are_processed_once(spark, tmp_path):
    bucket = tmp_path / "bucket"
    job = BucketOcrStreamJob(spark, str(tmp_path / "job"), bytes.decode, str(bucket))
    for contents in (
        {"img_new": "a", "img 12:30": "b"},
        {"img_empty": ""},
        {"img_old": "c"},
    ):
        write_files(bucket, contents)
        backdate(*bucket.glob("img_old"))
        job.catch_up(job.arrivals())
    assert collect_multiset(job.result().select("path", "text")) == {
        ("img_new", "a"): 1,
        ("img 12:30", "b"): 1,
        ("img_old", "c"): 1,
    }
    assert collect_multiset(job.failures().select("path", "status")) == {
        ("img_empty", "empty"): 1
    }


def test_reading_pending_updates_does_not_shuffle_unaffected_history(spark, tmp_path):
    job = HistoryUpsertJob(spark, str(tmp_path), generate_houses(spark.range(50_000)))
    job.store(
        job.transform(
            generate_houses(spark.range(10), seed=1).withColumn("batch_no", lit(1))
        ),
        0,
    )
    assert job.result().count() == 50_000 and count_shuffled_rows(job.result()) < 100


def test_ledger_compacts_runs_and_prunes_partitions_by_bucket(spark, tmp_path):
    def make_lines(*file_names):
        lines_df = (
            spark.range(-70, 70)
            .toDF("index")
            .withColumn("file_name", explode(lit(list(file_names))))
        )
        return lines_df.withColumn(
            "uploaded_at", lit("2025-03-03").cast("timestamp_ntz")
        )

    ledger = LineLedger(spark, str(tmp_path))
    for batch_id in range(6):
        ledger.record(
            make_lines(f"{batch_id}.csv", "mixed.csv").where(
                F.abs("index") % 7 == batch_id
            ),
            batch_id,
        )
    blocks_df = ledger.blocks_for(make_lines("mixed.csv"), 6)
    assert {re.search(r"run=(\d+)", file)[1] for file in blocks_df.inputFiles()} == {
        "3",
        "5",
    }
    assert re.search(
        r"PartitionFilters: .*\(bucket#\d+ = \d+\)", get_physical_plan(blocks_df)
    )
    assert collect_multiset(
        ledger.unseen(make_lines("mixed.csv"), 6)
    ) == collect_multiset(make_lines("mixed.csv").where(F.abs("index") % 7 == 6))


def test_ledger_lookup_scans_batch_once(spark, frame, tmp_path):
    schema = "file_name string, index bigint, uploaded_at timestamp_ntz"
    lines = [(f"{index % 3}.csv", index, datetime(2025, 3, 3)) for index in range(60)]
    n_read = spark.sparkContext.accumulator(0)

    def count_read(line):
        n_read.add(1)
        return line

    ledger = LineLedger(spark, str(tmp_path))
    ledger.record(frame(schema, lines[:2]), 0)
    blocks_df = ledger.blocks_for(
        spark.sparkContext.parallelize(lines).map(count_read).toDF(schema), 1
    )
    assert collect_multiset(blocks_df.select("file_name", "seen")) == {
        ("0.csv", 1): 1,
        ("1.csv", 2): 1,
    }
    assert n_read.value == len(lines)
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(first_upload", get_physical_plan(blocks_df)
    )


def test_ledger_matches_lines_at_batch_time_bounds_but_not_null_file_names(
    spark, frame, tmp_path, at_either_size
):
    schema = "file_name string, index bigint, uploaded_at timestamp_ntz"
    min_ts = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    max_ts = datetime(2025, 3, 30, 2, 30, 0, 1)
    seen = [("a.csv", 0, min_ts), ("", -1, max_ts)]
    unseen = [("A.csv", 0, min_ts), ("a.csv", 64, max_ts), (None, 0, min_ts)]
    ledger = LineLedger(spark, str(tmp_path))
    ledger.record(frame(schema, [*seen, (None, 0, min_ts)]), 0)
    assert collect_multiset(
        ledger.unseen(frame(schema, seen + unseen), 1)
    ) == dict.fromkeys(unseen, 1)
    assert ledger.unseen(frame(schema, []), 1).isEmpty()


def test_redelivered_line_is_deduplicated_after_many_newer_batches(
    spark, table, tmp_path
):
    job = FeedEnrichment(spark, str(tmp_path / "job"), table("locations"))
    landing_dir = str(tmp_path / "landing")
    upload_day = dayofmonth("uploaded_at")
    for days in ([19], [20], [], [18], [19, 21]):
        table("houses").where(upload_day.isin(days)).write.mode("append").parquet(
            landing_dir
        )
        job.catch_up(read_parquet_stream(spark, landing_dir, STREAM_COLUMNS["houses"]))
    assert (
        job.result().count() + job.set_aside().count()
        == table("houses").where(upload_day <= 21).distinct().count()
    )
