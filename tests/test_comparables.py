"""Tests that comparables match a brute-force all-pairs comparison without shuffling lookup rows."""

from collections import Counter

import pytest

from rooftree.operators.comparables import with_comparables
from rooftree.sources import scratch
from rooftree.sources.tables import write_table
from tests.helpers import collect_multiset, count_shuffled_rows

HOUSES_SCHEMA = "loc bigint, size bigint, year int, price bigint"


@pytest.mark.parametrize(
    ("size_within", "year_within"), [(100, 10), (127, 1), (0, 0), (2**40, 10)]
)
def test_comparables_match_brute_force_for_dense_size_range(
    frame, size_within, year_within
):
    sizes = [-(2**63), *range(-130, 400), 2**63 - 1]
    history = [
        (1, size, year, 2**63 - 1 if size == 7 else size % 89)
        for size in sizes
        for year in (21, 31, 32)
    ]
    listings = [
        (1, size, year, 5) for size in (*sizes, 500, 900) for year in (31, 42, 43)
    ]

    def compute_expected_row(listing):
        _, size, year, _ = listing
        comparable_sales = (
            sale
            for sale in history
            if abs(sale[1] - size) <= size_within and abs(sale[2] - year) <= year_within
        )
        prices = [sale[3] for sale in comparable_sales if sale[3] > 0]
        return (
            *listing,
            len(prices),
            float(sum(prices)) / len(prices) if prices else None,
        )

    result_df = with_comparables(
        frame(HOUSES_SCHEMA, listings * 2),
        frame(HOUSES_SCHEMA, history),
        size_within,
        year_within,
    )
    assert collect_multiset(result_df) == Counter(map(compute_expected_row, listings))


def test_rows_are_not_shuffled_once_per_year_in_range(spark, monkeypatch):
    shuffled_row_counts = []

    def measure_and_write(df, path):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", measure_and_write)
    houses_df = spark.range(3000).selectExpr(
        "1L as loc", "id div 30 * 10 as size", "id % 30 as year", "9 as price"
    )
    shuffled_row_counts.append(
        count_shuffled_rows(with_comparables(houses_df, houses_df))
    )
    assert 3000 < sum(shuffled_row_counts) < 7 * 3000
