"""Tests for the repeat-listing price index against a least-squares fit on all listing pairs."""

from collections import Counter
from datetime import datetime
from itertools import pairwise

import numpy as np
import pytest

from rooftree.errors import RejectedRowsError
from rooftree.models import price_index
from rooftree.models.price_index import repeat_listing_index
from rooftree.queries.prices import repeat_listing_price_index
from rooftree.schema import DESCRIPTION_COLUMNS, FEED_ORDER
from rooftree.sources.tables import read_table

FEED_SCHEMA = (
    "id bigint, exported_at timestamp_ntz, price bigint, size bigint,"
    " loc bigint, rooms int, bathrooms int, year int, file_name string, index bigint"
)


@pytest.fixture
def feed(frame):
    """Return a feed where day 2 connects to day 1 only through day 3, and days 8 and 9 only to each other."""
    listings = [
        *[(1, 1, 200_000, 50), (1, 2, 1, 50), (1, 3, 400_000, 50)] * 2,
        *[(2, 2, 200_000, 50), (2, 3, 800_000, 50), (2, 4, 900_000, 60)],
        *[
            (3, 8, 200_000, 50),
            (3, 9, 300_000, 50),
            (None, 1, 200_000, 50),
            (None, 9, 300_000, 50),
        ],
    ]
    return frame(
        FEED_SCHEMA,
        [
            (house_id, datetime(2025, 3, day), *rest, 1, 1, 1, 1, "a", 0)
            for house_id, day, *rest in listings
        ],
    )


def test_index_is_null_for_days_disconnected_from_base_day(feed):
    expected = [
        (1, 1, 100),
        (2, 1, pytest.approx(50)),
        (3, 2, pytest.approx(200)),
        (8, 1, None),
        (9, 1, None),
    ]
    assert [
        (day.day, *rest) for day, *rest in sorted(repeat_listing_index(feed).collect())
    ] == expected
    assert repeat_listing_index(feed.limit(0)).collect() == []


def test_rejects_feed_exceeding_max_days(feed, monkeypatch):
    monkeypatch.setattr(price_index, "MAX_DAYS", 4)
    with pytest.raises(RejectedRowsError):
        repeat_listing_index(feed)


def test_index_matches_least_squares_fit_on_all_pairs(spark, sample_dir):
    valid_df = read_table(spark, sample_dir, "houses").where(
        "id IS NOT NULL AND price BETWEEN 156500 AND 2496500"
    )
    listings = sorted(
        set(valid_df.select("id", *FEED_ORDER, "price", *DESCRIPTION_COLUMNS).collect())
    )
    pairs = [
        (
            prev.exported_at.date(),
            curr.exported_at.date(),
            np.log(curr.price / prev.price),
        )
        for prev, curr in pairwise(listings)
        if prev.id == curr.id and prev[5:] == curr[5:] and None not in prev[5:]
    ]
    pairs = [pair for pair in pairs if pair[0] != pair[1]]
    pair_counts = Counter(day for pair in pairs for day in pair[:2])
    days = sorted(pair_counts)
    design_matrix = [
        [(day == end_day) - (day == start_day) for day in days[1:]]
        for start_day, end_day, _ in pairs
    ]
    log_levels = [
        0,
        *np.linalg.lstsq(design_matrix, [log_ratio for _, _, log_ratio in pairs])[0],
    ]
    expected = [
        (day, pair_counts[day], pytest.approx(100 * np.exp(log_level)))
        for day, log_level in zip(days, log_levels)
    ]
    assert (
        sorted(map(tuple, repeat_listing_price_index(spark, sample_dir).collect()))
        == expected
    )
