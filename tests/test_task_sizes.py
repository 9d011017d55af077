"""Aggregations scale to larger tables by adding tasks while keeping task size bounded."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from rooftree.operators import joins, sizing
from rooftree.operators.merge import (
    is_retained_after_batch,
    compute_row_validity_ranges,
    get_rows_without_updates,
)
from rooftree.operators.profiling import profile_key, find_duplicate_ids
from tests.helpers import (
    collect_multiset,
    reference_upsert,
    get_physical_plan,
    count_shuffled_rows,
)

ROWS_PER_TASK = 200
FEED_SCHEMA = "id bigint, file_name string, size bigint, price bigint"


@pytest.fixture
def small_tasks(monkeypatch):
    """Scale down the rows per task and the hot-key threshold by the same factor."""
    monkeypatch.setattr(
        joins,
        "HOT_KEY_ROWS",
        joins.HOT_KEY_ROWS * ROWS_PER_TASK // sizing.ROWS_PER_TASK,
    )
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


def max_partition_size(df):
    return max(
        Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        ).values()
    )


def test_validity_ranges_are_computed_in_bounded_partitions(
    frame, small_tasks, at_either_size
):
    target_rows = [(None if i % 10 == 0 else i // 2, i % 3999) for i in range(4000)]
    batches = {
        batch_no: [(key, -batch_no) for key in range(0, 2500, 20 + batch_no)]
        for batch_no in (1, 2)
    }
    updates = [(*row, batch_no) for batch_no, rows in batches.items() for row in rows]
    schema = "id bigint, price bigint"
    validity_df = compute_row_validity_ranges(
        frame(schema, target_rows), frame(f"{schema}, batch_no int", updates)
    )
    assert max_partition_size(validity_df) < 2 * ROWS_PER_TASK
    for batch_no, rows in batches.items():
        target_rows = reference_upsert(target_rows, rows)
        assert collect_multiset(
            validity_df.where(is_retained_after_batch(batch_no)).select("id", "price")
        ) + Counter(rows) == Counter(target_rows)


def test_merge_shuffles_target_once_into_bounded_partitions(spark, small_tasks):
    target_df = spark.range(4000).withColumn("price", col("id") % 7)
    unchanged_df = get_rows_without_updates(target_df, target_df.where("id < 100"))
    assert max_partition_size(unchanged_df) < 2 * ROWS_PER_TASK
    assert count_shuffled_rows(unchanged_df) == 4000 + 100
    assert collect_multiset(unchanged_df) == collect_multiset(
        target_df.where("id >= 100")
    )


def test_profile_key_scales_partition_count_with_row_count(spark, small_tasks):
    for n_rows in (2000, 6000):
        profile_df = profile_key(
            spark.range(n_rows).selectExpr("id div 4 as key", "id div 2 as value"),
            "key",
        )
        assert (
            re.findall(r"hashpartitioning\(.*, (\d+)\)", get_physical_plan(profile_df))
            == [str(n_rows // ROWS_PER_TASK)] * 2
        )
        assert collect_multiset(profile_df) == Counter(
            [(n_rows, n_rows // 2, n_rows // 4, 0)]
        )


def test_profile_key_aggregates_heavily_duplicated_rows_before_shuffle(
    frame, small_tasks
):
    duplicate_rows = [(None, None), (None, 7), (5, 5)] * 2000
    rows = [*duplicate_rows, (7, None), (None, 8), *((i // 2, i) for i in range(400))]
    profile_df = profile_key(frame("key bigint, value bigint", rows), "key")
    assert count_shuffled_rows(profile_df) < 1200
    assert collect_multiset(profile_df) == Counter(
        [(len(rows), len(set(rows)), 200, 4001)]
    )


def compute_expected_duplicate_report(feed):
    rows_by_id = defaultdict(list)
    for key, *values in feed:
        rows_by_id[key].append(values)
    report = Counter()
    for key, rows in rows_by_id.items():
        if key is not None and len(rows) > 1:
            files, variants = {name for name, _, _ in rows}, {
                (size, price) for _, size, price in rows
            }
            prices = [price for _, price in variants if price is not None] or [None]
            report[
                key, len(rows), len(files), len(variants), min(prices), max(prices)
            ] += 1
    return report


def test_find_duplicate_ids_shuffles_feed_once_into_bounded_partitions(
    frame, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    for n_rows in (2000, 6000):
        feed = [(i % 1500, f"{i % 7}.csv", i % 11, i) for i in range(n_rows)]
        report_df = find_duplicate_ids(frame(FEED_SCHEMA, feed), ["size", "price"])
        assert re.findall(
            r"hashpartitioning\(.*, (\d+)\)", get_physical_plan(report_df)
        ) == [str(n_rows // ROWS_PER_TASK)]
        assert count_shuffled_rows(report_df) == n_rows
        assert collect_multiset(report_df) == compute_expected_duplicate_report(feed)


def test_find_duplicate_ids_aggregates_hot_key_before_shuffle(frame, small_tasks):
    hot_key_rows = [(7, f"{i % 3}.csv", None, i % 5 or None) for i in range(4000)]
    feed = [
        *hot_key_rows,
        *[(None, "a.csv", 1, 1)] * 2000,
        *((i // 2, "a.csv", 1, i) for i in range(400)),
    ]
    report_df = find_duplicate_ids(frame(FEED_SCHEMA, feed), ["size", "price"])
    assert count_shuffled_rows(report_df) < 500
    assert collect_multiset(report_df) == compute_expected_duplicate_report(feed)


@pytest.mark.parametrize("n_copies", [0, 1, 30])
def test_find_duplicate_ids_counts_nulls_and_duplicates_consistently_for_normal_and_hot_keys(
    frame, small_tasks, n_copies
):
    feed = n_copies * [
        *[(None, "a.csv", 1, 1)] * 2,
        *[(1, None, None, None)] * 2,
        *[(2, name, 5, 5) for name in ("a.csv", "A.csv", "a.csv ", "", None)],
        *[
            (3, "a.csv", size, price)
            for size in (None, 0)
            for price in (None, 0, -(2**63), 2**63 - 1)
        ],
        (4, "a.csv", 1, 1),
    ]
    report_df = find_duplicate_ids(frame(FEED_SCHEMA, feed), ["size", "price"])
    assert collect_multiset(report_df) == compute_expected_duplicate_report(feed)
    assert {dtype for _, dtype in report_df.dtypes} == {"bigint"}
