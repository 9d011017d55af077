"""House valuation without a trained model, using the list price formula and mean prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    dense_rank,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    try_subtract,
    when,
)

from rooftree.functions.conditions import all_not_null, any_of
from rooftree.functions.pricing import list_price, list_price_as, rating_adjusted_price
from rooftree.operators.enrich import get_current_ratings, join_dimension, with_ratings
from rooftree.operators.joins import join_many_to_one
from rooftree.operators.ordering import top_n_per_group
from rooftree.schema import FEED_LINE_KEY, RATING_COLUMNS
from rooftree.sources.scratch import materialize


def reprice_outdated_rows(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the history rows with outdated ratings, adding the current ratings and ``new_price``.

    Rows are excluded if any of their old or new ratings is null.
    """
    new_names = {rating: f"new_{rating}" for rating in RATING_COLUMNS}
    ratings = (
        get_current_ratings(locations)
        .where(all_not_null(RATING_COLUMNS))
        .withColumnsRenamed(new_names)
    )
    is_outdated = any_of(col(old) != col(new) for old, new in new_names.items())
    joined_df = join_many_to_one(
        history.where(all_not_null(RATING_COLUMNS)), ratings, ["loc"]
    )
    return joined_df.where(is_outdated).select(
        *history.columns,
        *new_names.values(),
        rating_adjusted_price("new_").alias("new_price"),
    )


def find_most_mispriced(feed: DataFrame, locations: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` distinct feed rows per location with the largest absolute ``gap`` from list price.

    Ties are broken by ascending file name and line number. Each input partition is first reduced to
    its local top ``n`` per location, so the full feed is never shuffled, even for deduplication.
    """
    price_gaps = (
        with_ratings(feed, locations, "drop")
        .select("loc", "id", *FEED_LINE_KEY, "price", list_price().alias("list_price"))
        .withColumn("gap", try_subtract("price", "list_price"))
        .where(isnotnull("gap"))
    )
    # Sort by the negated absolute value, which unlike abs() cannot overflow a 64-bit integer.
    order_cols = [
        when(col("gap") > 0, -col("gap")).otherwise(col("gap")),
        *FEED_LINE_KEY,
    ]
    local_rank = dense_rank().over(
        Window.partitionBy("loc", "_origin").orderBy(*order_cols)
    )
    candidates = (
        price_gaps.withColumn("_origin", spark_partition_id())
        .withColumn("_rank", local_rank)
        .where(col("_rank") <= n)
        .select(*price_gaps.columns)
        .distinct()
    )
    return top_n_per_group(candidates, ["loc"], order_cols, n, "place").select(
        "loc", "place", "id", *FEED_LINE_KEY, "price", "list_price", "gap"
    )


def compute_baseline_errors(
    feed: DataFrame, history: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute RMSE and MAE on the feed for three baselines that any trained model should beat.

    The baselines are the historical ``overall_mean`` price, the ``location_mean`` (falling back to the
    overall mean) and the list price ``formula``. All three are evaluated in one pass over the feed.
    """
    price_stats = history.groupBy("loc").agg(
        avg("price").alias("local"), count("price").alias("n_prices")
    )
    location_stats = materialize(
        price_stats.join(get_current_ratings(locations), "loc", "full"),
        "location-means",
    ).rows
    overall_mean = location_stats.agg(
        try_divide(F.sum(col("local") * col("n_prices")), F.sum("n_prices"))
    )
    enriched_df = join_dimension(
        feed.where(isnotnull("price")), location_stats, ["loc"]
    ).withColumn("overall", overall_mean.scalar())
    baselines = {
        "overall_mean": col("overall"),
        "location_mean": coalesce("local", "overall"),
        "formula": list_price_as("double"),
    }
    residuals = enriched_df.select(
        *(
            (col("price") - prediction).alias(name)
            for name, prediction in baselines.items()
        )
    )
    metrics = [
        struct(
            lit(name).alias("predictor"),
            count(name).alias("n_rows"),
            sqrt(avg(col(name) * col(name))).alias("rmse"),
            avg(F.abs(name)).alias("mae"),
        )
        for name in baselines
    ]
    return residuals.agg(array(*metrics).alias("scores")).select(inline("scores"))
