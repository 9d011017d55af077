"""Tests for the physical plan properties that determine how the core queries scale."""

import re

from pyspark.sql.functions import col, lit

from rooftree.operators import comparables
from rooftree.operators.joins import join_matching_rows
from rooftree.operators.merge import upsert, upsert_latest
from rooftree.plans.incremental import filter_feed_by_files
from rooftree.queries import enrichment, files, merging, prices, profiles
from rooftree.schema import FEED_ORDER, LISTING_COLUMNS
from rooftree.sources.scratch import materialize
from rooftree.sources.tables import read_table
from tests.helpers import get_physical_plan, count_shuffled_rows


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_enrichment_avoids_shuffle_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(enrichment.enrich_fact_columns(spark, sample_dir))
    assert (
        count_operators(plan, "BroadcastHashJoin"),
        count_operators(plan, "Exchange"),
    ) == (1, 0)
    assert "ReadSchema: struct<loc:bigint>" in plan and "file_name" not in plan


def test_large_upsert_shuffles_table_once(spark, as_if_large):
    table = spark.range(1000).withColumn("price", col("id") % 7)
    plan = get_physical_plan(upsert(table, table.where("id < 100")))
    assert (
        count_operators(plan, "SortMergeJoin"),
        count_operators(plan, "Exchange"),
    ) == (1, 2)


def test_large_joins_with_hot_and_null_keys_scan_and_shuffle_table_once(
    spark, as_if_large
):
    skewed_df = spark.range(9000).selectExpr(
        "case id % 3 when 0 then -6 when 1 then id end as id", "id as price"
    )
    table = materialize(skewed_df, "skewed-table").rows
    updates = spark.range(100).withColumn("price", lit(0))
    for result in (upsert(table, updates), join_matching_rows(table, updates, ["id"])):
        assert len(re.findall("ReadSchema: .*price", get_physical_plan(result))) == 1
        assert count_shuffled_rows(result) < 10_000


def test_comparables_lookup_count_scales_linearly(spark):
    def count_lookups(n_sizes):
        points = spark.range(n_sizes * 30).selectExpr(
            "1 as loc", "id div 30 as size", "id % 30 as year", "9 as price"
        )
        sales = comparables._explode_to_tiles(points, "size", 100)
        return comparables._build_sales_lookups(
            points.withColumn("size_tile", lit(0)), sales, 10
        ).count()

    assert count_lookups(100) == 10 * count_lookups(10) <= 21 * 3000


def test_subtract_rows_avoids_join(spark, sample_dir):
    plan = get_physical_plan(merging.subtract_rows(spark, sample_dir))
    assert "Join" not in plan and count_operators(plan, "Exchange") == 1


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir):
    history = read_table(spark, sample_dir, "house_history").select(*LISTING_COLUMNS)
    latest_df = upsert_latest(
        history, read_table(spark, sample_dir, "houses"), FEED_ORDER
    )
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)
    assert re.search(
        r"dense_rank\(.*\), 3, Partial",
        get_physical_plan(prices.mispriced_houses(spark, sample_dir)),
    )


def test_previews_avoid_full_sort(spark, sample_dir):
    plan = get_physical_plan(profiles.head_rows(spark, sample_dir))
    assert (
        count_operators(plan, "TakeOrderedAndProject"),
        count_operators(plan, "Sort"),
    ) == (3, 0)


def test_path_prefix_filter_is_pushed_down(spark, sample_dir):
    assert "StringStartsWith(path,all-data/data.csv/)" in get_physical_plan(
        files.label_cast(spark, sample_dir)
    )


def test_small_file_list_is_pushed_down_as_in_filter(spark, frame, sample_dir):
    new_files = materialize(
        frame("file_name string", [("a.csv",), ("b.csv",)]), "new-files"
    )
    assert "In(file_name, [a.csv,b.csv])" in get_physical_plan(
        filter_feed_by_files(read_table(spark, sample_dir, "houses"), new_files)
    )
