"""Tests that skew-aware joins match standard joins and distribute hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, repeat, spark_partition_id

from rooftree.errors import RejectedRowsError
from rooftree.operators import joins
from rooftree.operators.enrich import with_ratings
from rooftree.operators.joins import (
    find_hot_keys,
    join_many_to_one,
    join_matching_rows,
    repeat_rows,
)
from rooftree.operators.sizing import is_broadcast_candidate
from tests.helpers import collect_multiset, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    return spark.range(0, 3000, numPartitions=8).selectExpr(
        "case id % 3 when 0 then 6 when 1 then id end as key", "id as serial"
    )


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 1], ids=["hot key known", "hot key unknown"])
def test_many_to_one_join_matches_standard_join(
    spark, skewed, at_either_size, how, first_key
):
    lookup_df = spark.range(first_key, 3000, 2).selectExpr("id as key", "-id as value")
    assert collect_multiset(
        join_many_to_one(skewed, lookup_df, ["key"], how)
    ) == collect_multiset(skewed.join(lookup_df, "key", how))


def test_hot_and_null_keys_do_not_skew_partitions(
    spark, skewed, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "64"})
    lookup_df = spark.range(3000).selectExpr("id as key", "-id as value")
    assert collect_multiset(find_hot_keys(skewed, ["key"])) == Counter([(6,)])
    assert max_partition_size(skewed.join(lookup_df, "key", "left")) >= 1000
    assert (
        max_partition_size(join_many_to_one(skewed, lookup_df, ["key"], "left")) < 400
    )


def test_large_but_compressible_lookup_is_not_broadcast(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    for length, is_broadcast in [(10, True), (10_000, False)]:
        lookup_df = spark.range(100).withColumn("note", repeat(lit("x"), length))
        assert (
            "Broadcast"
            in get_physical_plan(join_many_to_one(spark.range(100), lookup_df, ["id"]))
        ) == is_broadcast


def test_many_to_many_hot_key_fans_out_across_tasks(spark, as_if_large):
    left_df = spark.range(2).selectExpr("1 as key", "id as serial")
    joined_df = join_matching_rows(
        left_df, spark.range(50_000).selectExpr("1 as key"), ["key"]
    )
    assert dict(joined_df.groupBy("serial").count().collect()) == {0: 50_000, 1: 50_000}
    assert max_partition_size(joined_df) < 30_000


def test_duplicate_keys_in_small_file_are_aggregated_before_join(spark, tmp_path):
    spark.range(5_000_000).selectExpr("1 as key").write.parquet(
        str(tmp_path / "copies")
    )
    right_df = spark.read.parquet(str(tmp_path / "copies"))
    joined_df = join_matching_rows(
        spark.range(1).selectExpr("1 as key"), right_df, ["key"]
    )
    assert is_broadcast_candidate(right_df) and not set(right_df.inputFiles()) & set(
        joined_df.inputFiles()
    )
    assert joined_df.count() == 5_000_000 and max_partition_size(joined_df) < 1_500_000


def test_input_columns_do_not_collide_with_temporary_columns(
    spark, skewed, as_if_large
):
    df = skewed.withColumns({"_salt": lit(5), "_key": lit(6)})
    lookup_df = spark.range(3000).selectExpr("id as key", "-id as value")
    assert collect_multiset(
        join_many_to_one(df, lookup_df, ["key"])
    ) == collect_multiset(df.join(lookup_df, "key"))


def test_repeat_rows_is_exact_at_block_size_boundaries(frame):
    counts = [1, 1023, 1024, 1025, 2048, 2049]
    repeated_df = repeat_rows(frame("key int, n bigint", [(n, n) for n in counts]), "n")
    assert dict(repeated_df.groupBy("key").count().collect()) == {n: n for n in counts}


def test_with_ratings_keeps_drops_or_fails_on_unmatched_houses(frame):
    houses = frame("id bigint, loc bigint", [(1, 5), (2, 6), (3, None)])
    locations = frame(
        "loc bigint, crime int, salary int, revision int",
        [(5, 1, 20, 1), (5, None, 30, 2), (5, None, 30, 2), (None, 9, 90, 1)],
    )
    matched = (1, 5, None, 30, True)
    unmatched = [(2, 6, None, None, False), (3, None, None, None, False)]
    assert collect_multiset(with_ratings(houses, locations)) == Counter(
        [matched, *unmatched]
    )
    assert collect_multiset(with_ratings(houses, locations, "drop")) == Counter(
        [matched]
    )
    assert collect_multiset(
        with_ratings(houses.where("id = 1"), locations, "fail")
    ) == Counter([matched])
    with pytest.raises(RejectedRowsError):
        with_ratings(houses, locations, "fail")
