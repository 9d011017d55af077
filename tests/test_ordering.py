"""Tests for distributed ordering operators against locally sorted reference results."""

from collections import Counter
from itertools import accumulate, groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from rooftree.operators.ordering import (
    exact_quantile,
    materialize_range_partitions,
    with_row_number,
    with_running_totals,
)
from rooftree.operators.timeline import versions
from tests.helpers import collect_multiset


def test_rows_are_numbered_in_order_with_nulls_last(frame, at_either_size):
    values = [*Random(0).choices(range(20), k=200), *[5] * 200]
    numbered_df = with_row_number(
        frame("value int", [(value,) for value in [None, *values, None]]),
        ["value"],
        "number",
    )
    assert dict(numbered_df.select("number", "value").collect()) == dict(
        enumerate([*sorted(values), None, None])
    )


def test_skewed_key_is_split_across_range_partitions(spark, as_if_large):
    skewed_df = spark.range(0, 800, numPartitions=8).select(lit(1).alias("value"))
    assert (
        max(
            collect_multiset(
                materialize_range_partitions(skewed_df, ["value"])
            ).values()
        )
        <= 300
    )


def test_running_totals(frame, at_either_size):
    amounts = Random(0).choices(range(-5, 50), k=100)
    totals = with_running_totals(
        frame("day int, amount bigint", enumerate(amounts)),
        ["day"],
        {"total": "amount"},
    )
    assert dict(totals.select("day", "total").collect()) == dict(
        enumerate(accumulate(amounts))
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [([*range(1, 11)], 9), ([*range(1, 12), None], 10), ([None], None)],
)
def test_exact_quantile_rounds_the_rank_up(frame, as_if_large, values, expected):
    assert (
        exact_quantile(
            frame("value int", [(value,) for value in values]), col("value"), 9, 10
        )
        == expected
    )


@pytest.mark.parametrize("chance_of_change", [0, 0.03, 0.5])
def test_versions_span_range_partition_boundaries(
    frame, configure, at_either_size, chance_of_change
):
    configure({"spark.sql.shuffle.partitions": "12"})
    rng = Random(1)
    rows = [(None, 1, 0)]
    expected = []
    for house_id, n_rows in {1: 200, 2: 3, 3: 60}.items():
        prices = [None]
        while len(prices) < n_rows:
            prices.append(
                rng.choice([None, 1, 2])
                if rng.random() < chance_of_change
                else prices[-1]
            )
        rows += [
            (house_id, price, time)
            for time, price in enumerate(prices)
            for _ in range(40 if time == 9 else 1)
        ]
        starts = [
            next(run) for _, run in groupby(range(n_rows), key=prices.__getitem__)
        ]
        periods = enumerate(pairwise([*starts, None]), 1)
        expected += [
            (house_id, version, prices[start], start, end)
            for version, (start, end) in periods
        ]
    rng.shuffle(rows)
    assert collect_multiset(
        versions(frame("id int, price int, time int", rows), "id", ["price"], ["time"])
    ) == Counter(expected)
