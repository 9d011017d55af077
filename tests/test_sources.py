"""Tests for reading and writing files, objects, versioned tables and scratch storage."""

import gzip
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from rooftree.errors import (
    ConfigError,
    MissingInputError,
    NoPublishedVersionError,
    OverlappingPathsError,
)
from rooftree.operators.csv_records import fields_by_position, parse_large_file_records
from rooftree.schema import IMAGE_FILES, LOCATION_FILES, FileSet
from rooftree.sources import filesystem
from rooftree.sources.csv_files import (
    publish_csv_files,
    read_csv,
    read_records,
    write_csv,
)
from rooftree.sources.objects import (
    ensure_no_file_set_overlap,
    list_objects,
    read_objects,
)
from rooftree.sources.packed import unpack_objects
from rooftree.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from rooftree.sources.versions import AppendOnlyTable, VersionStore
from tests.helpers import collect_multiset, get_input_folders, write_files

ID_LOC_FILE_SET = FileSet("in", "part*.csv", ("id", "loc"))


def test_csv_fields_are_read_by_position_as_strings(spark, tmp_path):
    contents = {
        "in/part1.csv": '\N{BYTE ORDER MARK}\r\nloc,id\r\n07, a\r\n  \r\n2\r\n"1,5",b,extra\r\n"",\r\nloc,id',
        "in/part2.csv": "id,loc\n",
        "in/part3.csv": "",
        "in/Part4.csv": "id,loc\n4,stray",
        "in/old/part5.csv": "id,loc\n5,stray",
    }
    records = read_csv(
        spark, write_files(tmp_path / "a [b] c", contents), ID_LOC_FILE_SET
    )
    assert collect_multiset(records.drop("path")) == Counter(
        [("07", " a"), ("2", None), ("1,5", "b"), (None, None), ("loc", "id")]
    )
    assert {row.path for row in records.collect()} == {"in/part1.csv"}


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20], ids=["in pieces", "whole"])
def test_only_lf_terminates_lines_and_only_spaces_count_as_blank(
    spark, tmp_path, configure, whole_file_bytes
):
    contents = {
        "in/part1.csv": "id,loc\n1,2,remark\rmore,5\n\t\n3,4"
        + ",x" * 21_000
        + "\n6,7\r",
        "in/part2.csv": "\N{BYTE ORDER MARK}\t\r\nid,loc\r\n8,9\r",
        "in/part3.csv": "id,loc\r\n10,11\r\n",
    }
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    records = read_records(
        spark, write_files(tmp_path, contents), ID_LOC_FILE_SET, whole_file_bytes
    )
    expected = [
        ("1", "2"),
        ("\t", None),
        ("3", "4"),
        ("6", "7\r"),
        ("id", "loc"),
        ("8", "9\r"),
        ("10", "11"),
    ]
    assert collect_multiset(
        fields_by_position(records, ID_LOC_FILE_SET.columns).drop("path")
    ) == Counter(expected)
    assert collect_multiset(
        read_csv(spark, str(tmp_path), ID_LOC_FILE_SET).drop("path")
    ) == Counter(expected)


def test_files_with_names_that_spark_skips_are_read_and_listed(spark, tmp_path):
    keys = [
        f"in/{name}.csv"
        for name in ("a", "b", "c", "d", "e", "%5Fb", "_b", ".b", "12:30", "_%41")
    ]
    bucket = write_files(tmp_path, {key: f"id,loc\n{key},1" for key in keys})
    records = read_csv(spark, bucket, FileSet("in", "*.csv", ID_LOC_FILE_SET.columns))
    assert collect_multiset(records) == Counter((key, key, "1") for key in keys)
    assert collect_multiset(list_objects(spark, bucket).select("path")) == Counter(
        zip(keys)
    )


def test_key_resolves_to_single_object_or_folder_contents(spark, tmp_path):
    contents = {
        "in/part-0": "loc,id\n1,2",
        "in/more.csv.gz": gzip.compress(b" ID ,loc\r\n3,4\r\n"),
        "in/_late.csv": "id\n5",
        "in/_SUCCESS": "id\n6",
        "in/deeper/other.csv": "id\n7",
        "markers/_SUCCESS": "",
    }
    bucket = write_files(tmp_path, contents)
    expected = [
        ("in/part-0", "2", "1"),
        ("in/more.csv.gz", "3", "4"),
        ("in/_late.csv", "5", None),
    ]
    assert collect_multiset(
        read_csv(spark, bucket, ID_LOC_FILE_SET.at("in"), by_header=True)
    ) == Counter(expected)
    assert collect_multiset(
        read_csv(spark, bucket, ID_LOC_FILE_SET.at("in/part-0"), by_header=True)
    ) == Counter(expected[:1])
    for key in ("nowhere", "markers"):
        with pytest.raises(MissingInputError):
            read_csv(spark, bucket, ID_LOC_FILE_SET.at(key))


def test_reading_many_objects_does_not_list_recursively(spark, tmp_path):
    bucket = write_files(
        tmp_path, {f"img{i}": "x" for i in range(40)} | {"archive/img": "old"}
    )
    objects = read_objects(spark, bucket, IMAGE_FILES)
    assert objects.count() == len(objects.inputFiles()) == 40


def test_small_files_are_coalesced_into_few_partitions(spark, tmp_path):
    contents = {f"in/part{i}.csv": f"id,loc\n{i},1" for i in range(300)}
    records = read_csv(
        spark,
        write_files(tmp_path, contents | {"in/old/part0.csv": "id,loc\n0,0"}),
        ID_LOC_FILE_SET,
    )
    assert records.count() == 300
    assert records.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_large_file_among_small_files_is_split_across_partitions(
    spark, tmp_path, configure
):
    contents = {f"in/part{i}.csv": "id,loc\n1,1" for i in range(200)}
    bucket = write_files(
        tmp_path, contents | {"in/part-large.csv": "id,loc\n" + "1234567,1\n" * 100_000}
    )
    configure({"spark.sql.files.maxPartitionBytes": "100000"})
    rows_per_partition = collect_multiset(
        read_csv(spark, bucket, ID_LOC_FILE_SET).selectExpr("spark_partition_id()")
    )
    assert (
        rows_per_partition.total() == 100_200
        and max(rows_per_partition.values()) <= 10_001
    )


def test_folder_without_matching_files_returns_no_records(spark, tmp_path):
    assert (
        read_csv(
            spark, write_files(tmp_path, {"in/notes.txt": "a\nb"}), ID_LOC_FILE_SET
        ).count()
        == 0
    )


def test_line_numbers_match_for_split_and_whole_file_reads(spark, tmp_path, configure):
    lines = [
        "\N{BYTE ORDER MARK}",
        *[" "] * 150,
        "ID, loc",
        *(f"{n},1" if n % 7 else "" for n in range(300)),
    ]
    bucket = write_files(
        tmp_path, {"in/part1.csv": "\r\n".join(lines), "in/part2.csv": "loc\n9"}
    )
    whole_file_records = sorted(read_records(spark, bucket, ID_LOC_FILE_SET).collect())
    configure({"spark.sql.files.maxPartitionBytes": "256"})
    assert (
        sorted(
            read_records(spark, bucket, ID_LOC_FILE_SET, whole_file_bytes=100).collect()
        )
        == whole_file_records
    )
    assert tuple(whole_file_records[0]) == ("in/part1.csv", ["id", "loc"], 154, "1,1")


def test_large_packed_file_is_parsed_in_parallel(frame):
    content = "id\n" + "\n".join(str(line_no) for line_no in range(2, 50_002))
    records = parse_large_file_records(
        frame("path string, content string", [("large.csv", content)])
    )
    rows_per_partition = collect_multiset(
        records.where("line_no = line").selectExpr("spark_partition_id()")
    )
    assert (
        rows_per_partition.total() == 50_000
        and max(rows_per_partition.values()) < 15_000
    )


def test_write_csv_overwrites_existing_output(frame, tmp_path):
    rows = [(1, 2), (1, 2), (None, None), (-(2**63), None)]
    write_csv(frame("id bigint, loc bigint", [(9, 9)]), str(tmp_path))
    write_result = write_csv(frame("id bigint, loc bigint", rows), str(tmp_path))
    assert (collect_multiset(write_result.rows), write_result.n_rows) == (
        Counter(rows),
        4,
    )
    assert {file.read_text().splitlines()[0] for file in tmp_path.glob("*.csv")} == {
        "id,loc"
    }


def test_publish_csv_does_not_overwrite_existing_files(frame, tmp_path):
    locations = frame(
        "loc bigint, crime int, salary int", [(5, 1, 20), (6, 2, 30)]
    ).coalesce(1)
    publish_csv_files(locations, str(tmp_path), LOCATION_FILES)
    assert [file.read_text() for file in tmp_path.glob("loc_data*.csv")] == [
        "index,loc,crime,salary\n0,5,1,20\n1,6,2,30\n"
    ]
    with pytest.raises(FileExistsError):
        publish_csv_files(locations, str(tmp_path), LOCATION_FILES)


def test_zero_length_objects_are_read_and_listed(spark, tmp_path):
    contents = {
        "img 1+é%41": b"\0\1",
        "img none+%41": b"",
        "IMG_2": b"x",
        "old/img_3": b"",
        "img_dir/img_4": b"xyz",
    }
    bucket = write_files(tmp_path / "my bucket", contents)
    assert collect_multiset(read_objects(spark, bucket, IMAGE_FILES)) == Counter(
        [("img 1+é%41", b"\0\1"), ("img none+%41", b"")]
    )
    assert collect_multiset(list_objects(spark, bucket)) == Counter(
        (key, len(content)) for key, content in contents.items()
    )


def test_unpack_objects_round_trips_and_prevents_path_traversal(spark, frame, tmp_path):
    images = [("img 12:30", b"a"), ("img.gz", b"not compressed"), ("img%", b"")]
    bucket = str(tmp_path / "bucket")
    packed_df = frame(
        "path string, content binary",
        [*images, ("../img", b"x"), ("img/../../img", b"x")],
    )
    assert unpack_objects(packed_df, bucket, IMAGE_FILES) == 3
    assert collect_multiset(read_objects(spark, bucket, IMAGE_FILES)) == Counter(images)
    assert [path.name for path in tmp_path.iterdir()] == ["bucket"]


@pytest.mark.parametrize(
    "output", ["/data/in", "file:///data/x/../in/", "/data", "/data/in/merged"]
)
def test_path_overlap_is_detected_after_normalization(spark, output):
    with pytest.raises(OverlappingPathsError):
        filesystem.ensure_no_path_overlap(spark, output, ["/data/in"])


def test_non_overlapping_sibling_output_paths_are_allowed(spark):
    filesystem.ensure_no_path_overlap(spark, "/data/input2", ["/data/input"])
    ensure_no_file_set_overlap(spark, "/data/texts", "/data", IMAGE_FILES)
    for output in ("/data", "/data/img_texts"):
        with pytest.raises(OverlappingPathsError):
            ensure_no_file_set_overlap(spark, output, "/data", IMAGE_FILES)


def test_only_committed_versions_are_visible(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    store.publish(2, spark.range(2))
    store.stage(10, spark.range(99))
    assert (store.numbers(), store.read_latest().count()) == ([2], 2)

    store.publish(10, spark.range(10))
    store.publish(10, spark.range(77))
    assert (
        store.numbers(),
        store.read_latest().count(),
        store.read([2, 10]).count(),
    ) == ([2, 10], 10, 12)
    with pytest.raises(FileExistsError):
        store.stage(2, spark.range(1))


def test_small_appends_are_compacted(spark, tmp_path, packs_of_two):
    table = AppendOnlyTable(spark, str(tmp_path), first=1)
    with pytest.raises(NoPublishedVersionError):
        table.read_all()
    for version in range(1, 8):
        table.publish(version, spark.range(version))
        assert collect_multiset(table.read_all()) == {
            (value,): version - value for value in range(version)
        }
    assert get_input_folders(table.read_all()) == {"1_5", "5_7", "v7"}
    assert get_input_folders(table.read_through(3)) == {"1_3", "v3"}


def test_compaction_skips_large_appends(spark, tmp_path, monkeypatch, packs_of_two):
    monkeypatch.setattr("rooftree.sources.versions.MAX_PACK_BYTES", 50_000)
    table = AppendOnlyTable(spark, str(tmp_path))
    for version, n_rows in enumerate([1, 100_000, 1, 1, 1]):
        table.publish(version, spark.range(n_rows))
    assert (get_input_folders(table.read_all()), table.read_all().count()) == (
        {"v0", "v1", "2_4", "v4"},
        100_004,
    )


def test_uncommitted_compaction_output_is_ignored_and_rebuilt(
    spark, tmp_path, packs_of_two
):
    table = AppendOnlyTable(spark, str(tmp_path))
    for version in range(2):
        table.publish(version, spark.range(5))
    spark.range(3).write.parquet(str(tmp_path / "packs/0_2"))
    assert table.read_all().count() == 10

    table.stage(2, spark.range(99))
    assert (get_input_folders(table.read_all()), table.read_all().count()) == (
        {"0_2"},
        10,
    )
    table.publish(2, spark.range(5))
    assert table.read_all().count() == 15


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_table = materialize(spark.range(3), "before")
    with scratch_scope(spark):
        scoped_table = materialize(spark.range(3), "inside")
        assert scoped_table.path.startswith(
            filesystem.qualify_path(spark, get_shared_folder(spark))
        )
    assert not filesystem.exists(spark, scoped_table.path)
    assert (
        outer_table.rows.count()
        == materialize(spark.range(3), "after").rows.count()
        == 3
    )


def _make_stub_session(master, settings):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_is_required_outside_local_mode():
    assert (
        get_shared_folder(
            _make_stub_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_shared_folder(_make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(ConfigError):
        get_shared_folder(_make_stub_session("yarn", {}))
    with pytest.warns(UserWarning, match="every machine"):
        get_shared_folder(
            _make_stub_session("yarn", {SHARED_FOLDER_SETTING: "file:///scratch"})
        )
