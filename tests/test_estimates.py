"""Tests that sketches, train/test splits and synthetic data stay within their expected bounds."""

import math

import pandas as pd
import pytest
from pyspark.sql.functions import col

from rooftree.operators.samples import generate_houses
from rooftree.operators.sketches import (
    compute_quantile_boundaries,
    estimate_key_overlap,
)
from rooftree.operators.splits import assign_split_by_key
from rooftree.queries import modelling, profiles, samples
from rooftree.schema import DOMAINS, LISTING_COLUMNS
from rooftree.sources.tables import read_table
from tests.helpers import as_pandas, collect_multiset
from tests.statements import connect_duckdb


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, probability, relative_error):
    if not values:
        assert estimate is None
        return
    assert estimate in values
    assert sum(value < estimate for value in values) <= (
        probability + relative_error
    ) * len(values)
    assert sum(value <= estimate for value in values) >= (
        probability - relative_error
    ) * len(values)


def assert_sixty_percent_train(split_labels: pd.Series):
    assert abs((split_labels == "train").mean() - 0.6) <= 3 / math.sqrt(
        len(split_labels)
    )


def test_feature_bins(spark, data_dir):
    boundaries = sorted(profiles.approx_feature_bins(spark, data_dir).collect())
    for name in ("size", "year", "price"):
        [(values,)] = (
            connect_duckdb(data_dir)
            .sql(f"SELECT list({name}) FROM houses WHERE {name} NOT NULL")
            .fetchall()
        )
        column_boundaries = [row for row in boundaries if row.column_name == name]
        assert [(row.cut_no, row.n_values) for row in column_boundaries] == [
            (i, len(values)) for i in range(1, 32)
        ]
        assert [row.cut for row in column_boundaries] == sorted(
            row.cut for row in column_boundaries
        )
        for row in column_boundaries:
            assert_near_quantile(row.cut, values, row.cut_no / 32, 0.005)


def test_all_null_column_has_null_quantile_boundaries(frame):
    boundaries_df = compute_quantile_boundaries(
        frame("size bigint", [(None,)]), ["size"], 3
    )
    assert set(collect_multiset(boundaries_df)) == {
        ("size", 1, 0, None),
        ("size", 2, 0, None),
    }


def test_location_profile(spark, data_dir):
    profile = {
        row.loc: row
        for row in profiles.approx_location_profile(spark, data_dir).collect()
    }
    query = "SELECT loc, count(*), count(DISTINCT id), list(price) FILTER (price NOT NULL) FROM houses GROUP BY loc"
    exact_stats = connect_duckdb(data_dir).sql(query).fetchall()
    assert len(profile) == len(exact_stats)
    for loc, n_rows, n_houses, prices in exact_stats:
        assert profile[loc].n_rows == n_rows
        assert abs(profile[loc].n_houses - n_houses) <= max(2, 0.1 * n_houses)
        assert_near_quantile(profile[loc].median_price, prices, 0.5, 0.01)
        assert_near_quantile(profile[loc].high_price, prices, 0.9, 0.01)


def test_update_overlap(spark, data_dir):
    estimates = profiles.approx_update_overlap(spark, data_dir).collect()
    assert [row.source for row in estimates] == ["houses", "house_updates"]
    for row in estimates:
        overlap_sql = "count(DISTINCT id) FILTER (id IN (SELECT id FROM house_history))"
        counts = connect_duckdb(data_dir).sql(
            f"SELECT count(*), count(DISTINCT id), {overlap_sql} FROM {row.source}"
        )
        [(n_rows, n_ids, n_known)] = counts.fetchall()
        assert (row.n_rows, row.n_known + row.n_new) == (n_rows, row.n_ids)
        assert (row.n_ids, row.n_known) == pytest.approx(
            (n_ids, n_known), abs=max(2, 0.05 * n_ids)
        )


def test_overlap_with_table_much_larger_than_sketch(spark):
    sources = {
        "large": spark.range(1_600_000, 2_400_000),
        "tiny": spark.range(1_999_980, 2_000_010),
    }
    large, tiny = estimate_key_overlap(spark.range(2_000_000), sources).collect()
    assert (large.n_known, large.n_new) == pytest.approx((400_000, 400_000), abs=40_000)
    assert (tiny.n_known, tiny.n_new) == (20, 10)


def test_overlap_is_independent_of_unmatched_target_keys(spark):
    sources = {"updates": spark.range(-60_000, 40_000)}
    (small,), (large,) = (
        estimate_key_overlap(spark.range(size), sources).collect()
        for size in (50_000, 2_000_000)
    )
    assert small == large and small.n_known == pytest.approx(40_000, abs=2000)


def test_row_split_is_complete_unbiased_and_deterministic(spark, data_dir):
    split_df = modelling.split_rows(spark, data_dir)
    assert collect_multiset(split_df.drop("side")) == collect_multiset(
        read_table(spark, data_dir, "house_history").select(*LISTING_COLUMNS)
    )
    assert collect_multiset(split_df.repartition(3)) == collect_multiset(
        split_df.where("side = 'train'")
    ) + collect_multiset(split_df.where("side = 'test'"))
    split_pdf = as_pandas(split_df)
    assert_sixty_percent_train(split_pdf.side)
    for _, split_labels in split_pdf.groupby("year").side:
        assert_sixty_percent_train(split_labels)


def test_house_split_depends_only_on_id(spark, data_dir):
    split_df = modelling.split_by_house(spark, data_dir)
    for source in ("houses", "house_history"):
        source_df = split_df.where(col("source") == source)
        assert collect_multiset(source_df.select("id", "n_rows")) == collect_multiset(
            read_table(spark, data_dir, source).groupBy("id").count()
        )
    assert (
        split_df.repartition(3)
        .where(col("side") != assign_split_by_key("id"))
        .isEmpty()
    )
    houses = as_pandas(split_df.select("id", "side").distinct())
    for mask in (houses.id % 2 == 0, houses.id < houses.id.median()):
        assert_sixty_percent_train(houses.side[mask])
        assert_sixty_percent_train(houses.side[~mask])


def test_synthetic_houses_cover_domains_and_match_price_formula(spark, sample_dir):
    houses = as_pandas(samples.synth_houses(spark, sample_dir))
    assert [(len(houses),)] == connect_duckdb(sample_dir).sql(
        "SELECT count(DISTINCT id) FROM houses"
    ).fetchall()
    for name in ("size", "rooms", "bathrooms", "year", "crime", "salary"):
        assert set(houses[name]) == set(
            range(DOMAINS[name].low, DOMAINS[name].high + 1, DOMAINS[name].step)
        )
    formula = "1000 * size + 5000 * (salary + crime) + 1000 * rooms + 500 * bathrooms + 10000 * (99 - year)"
    assert (houses.price == houses.eval(formula)).all()

    joined_pdf = houses.merge(
        as_pandas(samples.synth_locations(spark, sample_dir)), on="loc"
    )
    assert len(joined_pdf) == len(houses)
    assert (
        (joined_pdf.crime_x == joined_pdf.crime_y)
        & (joined_pdf.salary_x == joined_pdf.salary_y)
    ).all()


def test_synthetic_houses_depend_on_seed_but_not_partitioning(spark):
    houses = collect_multiset(generate_houses(spark.range(0, 100, numPartitions=1)))
    assert houses == collect_multiset(
        generate_houses(spark.range(0, 100, numPartitions=7))
    )
    assert houses != collect_multiset(generate_houses(spark.range(100), seed=11))
