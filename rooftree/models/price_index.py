"""A daily price index built from houses that were listed more than once.

Comparing each house only with itself keeps the index independent of changes in the mix of listed houses.
Spark aggregates all repeat listings to one row per pair of days, and the daily price levels are
fitted to those pairs by least squares.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    explode,
    isnotnull,
    lag,
    ln,
    struct,
    unix_date,
)

from rooftree.errors import RejectedRowsError
from rooftree.functions.conditions import all_of
from rooftree.schema import DESCRIPTION_COLUMNS, DOMAINS, FEED_ORDER
from rooftree.sources.reports import create_report_df
from rooftree.sources.scratch import materialize

# The linear system is solved on the driver, so the number of days is capped at about 22 years.
MAX_DAYS = 8192


def repeat_listing_index(feed: DataFrame) -> DataFrame:
    """Compute the pair count ``n_pairs`` and the ``price_index`` for each ``export_date`` with repeat listings.

    A pair is two consecutive listings of a house on different days, with plausible prices and identical, non-null
    description columns. The index is 100 on the first day, and null on days not connected to it by a chain of pairs.
    """
    day_pairs = materialize(_aggregate_listing_pairs(feed), "day-links").rows
    endpoints = day_pairs.select(
        explode(array("earlier", "later")).alias("day"), "n_pairs"
    )
    daily_totals = (
        endpoints.groupBy("day").sum("n_pairs").orderBy("day").take(MAX_DAYS + 1)
    )
    if len(daily_totals) > MAX_DAYS:
        raise RejectedRowsError(f"a price index spans at most {MAX_DAYS} days")

    days = [day for day, _ in daily_totals]
    earlier, later, n_pairs, log_change = (
        column.to_numpy() for column in day_pairs.toArrow().columns
    )
    log_levels = _solve_log_price_levels(
        len(days),
        np.searchsorted(days, earlier),
        np.searchsorted(days, later),
        n_pairs,
        log_change,
    )
    rows = [
        (*total, None if np.isnan(level) else 100 * np.exp(level))
        for total, level in zip(daily_totals, log_levels)
    ]
    index_df = create_report_df(
        feed.sparkSession, rows, "day int, n_pairs bigint, price_index double"
    )
    return index_df.select(
        date_from_unix_date("day").alias("export_date"), "n_pairs", "price_index"
    )


def _aggregate_listing_pairs(feed: DataFrame) -> DataFrame:
    """Compute ``n_pairs`` and the total ``log_change`` in price for each (``earlier``, ``later``) pair of days.

    Only a house's first and last listing of each day can be in a pair, so its window partition has
    one row per day, however often it is listed.
    """
    listing = struct(*FEED_ORDER, "price", *DESCRIPTION_COLUMNS)
    valid_df = feed.where(isnotnull("id") & DOMAINS["price"].spans(col("price")))
    daily_df = valid_df.groupBy(
        "id", unix_date(col("exported_at").cast("date")).alias("later")
    ).agg(F.min(listing).alias("after"), F.max(listing).alias("closing"))
    house_window = Window.partitionBy("id").orderBy("later")
    pairs = daily_df.withColumns(
        {
            "earlier": lag("later").over(house_window),
            "before": lag("closing").over(house_window),
        }
    )
    same_description = all_of(
        col("before")[name] == col("after")[name] for name in DESCRIPTION_COLUMNS
    )
    return (
        pairs.where(same_description)
        .groupBy("earlier", "later")
        .agg(
            count("*").alias("n_pairs"),
            F.sum(ln(col("after.price") / col("before.price"))).alias("log_change"),
        )
    )


def _solve_log_price_levels(
    n_days: int,
    earlier: np.ndarray,
    later: np.ndarray,
    n_pairs: np.ndarray,
    log_change: np.ndarray,
) -> np.ndarray:
    """Solve for each day's log price level, with day 0 fixed at 0. Days not connected to day 0 are NaN."""
    weights = np.zeros((n_days, n_days))
    weights[earlier, later] = weights[later, earlier] = n_pairs
    connected = frontier = np.arange(n_days) == 0
    while frontier.any():
        frontier = weights[frontier].any(axis=0) & ~connected
        connected = connected | frontier

    free_indices = np.flatnonzero(connected)[1:]
    laplacian = -weights[np.ix_(free_indices, free_indices)]
    np.fill_diagonal(laplacian, weights.sum(axis=1)[free_indices])
    rhs = np.bincount(later, log_change, n_days) - np.bincount(
        earlier, log_change, n_days
    )
    log_levels = np.where(connected, 0, np.nan)
    log_levels[free_indices] = np.linalg.solve(laplacian, rhs[free_indices])
    return log_levels
