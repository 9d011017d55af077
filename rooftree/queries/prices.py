"""Queries for house valuation (list price formula, mean baselines, comparables) and market price trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooftree.models.price_index import repeat_listing_index
from rooftree.operators.comparables import with_comparables
from rooftree.operators.valuation import (
    compute_baseline_errors,
    find_most_mispriced,
    reprice_outdated_rows,
)
from rooftree.queries.sql_parts import CURRENT_RATINGS_SQL, LIST_PRICE_SQL
from rooftree.schema import FEED_LINE_KEY, RATING_COLUMNS
from rooftree.sources.tables import read_table, read_tables


def reprice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history rows with outdated ratings, repriced using the current ratings."""
    history_df = read_table(spark, data_dir, "house_history").select(
        "id", "loc", *RATING_COLUMNS, "price"
    )
    return reprice_outdated_rows(history_df, read_table(spark, data_dir, "locations"))


REPRICE_HISTORY_SQL = f"""
    SELECT id, loc, h.crime, h.salary, price, r.crime AS new_crime, r.salary AS new_salary,
        try_cast(
            price + 5000 * (r.crime::HUGEINT - h.crime) + 5000 * (r.salary::HUGEINT - h.salary)
            AS BIGINT
        ) AS new_price
    FROM house_history AS h JOIN ({CURRENT_RATINGS_SQL}) AS r USING (loc)
    WHERE (h.crime <> r.crime)::INT + (h.salary <> r.salary)::INT > 0
"""


def mispriced_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three listings per location whose asking price deviates most from the list price formula."""
    return find_most_mispriced(
        read_table(spark, data_dir, "houses"), read_table(spark, data_dir, "locations")
    )


MISPRICED_HOUSES_SQL = f"""
    SELECT loc,
        (row_number() OVER (
            PARTITION BY loc ORDER BY abs(gap::HUGEINT) DESC, file_name, index
        ))::INT AS place,
        id, file_name, index, price, list_price, gap
    FROM (
        SELECT *, try_cast({LIST_PRICE_SQL} AS BIGINT) AS list_price,
            try_cast(price::HUGEINT - list_price AS BIGINT) AS gap
        FROM (SELECT DISTINCT * FROM houses) JOIN ({CURRENT_RATINGS_SQL}) USING (loc)
    )
    WHERE gap IS NOT NULL QUALIFY place <= 3
"""


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of three simple price predictors on the feed, as baselines for trained models."""
    return compute_baseline_errors(
        *read_tables(spark, data_dir, "houses", "house_history", "locations").values()
    )


BASELINE_RMSE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{predictor}' AS predictor, count(error) AS n_rows, sqrt(avg(error * error)) AS rmse,
        avg(abs(error)) AS mae
    FROM (
        SELECT price::DOUBLE - {prediction} AS error
        FROM houses LEFT JOIN ({CURRENT_RATINGS_SQL}) USING (loc)
        LEFT JOIN (SELECT loc, avg(price) AS nearby FROM house_history GROUP BY loc) USING (loc)
    )
    """
    for predictor, prediction in {
        "overall_mean": "(SELECT avg(price) FROM house_history)",
        "location_mean": "coalesce(nearby, (SELECT avg(price) FROM house_history))",
        "formula": LIST_PRICE_SQL,
    }.items()
)


def comparables_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a price for each distinct feed row from comparable historical houses at the same location."""
    feed_df = read_table(spark, data_dir, "houses").select(
        *FEED_LINE_KEY, "id", "price", "loc", "size", "year"
    )
    estimates_df = with_comparables(
        feed_df, read_table(spark, data_dir, "house_history")
    )
    return estimates_df.drop("loc", "size", "year")


COMPARABLES_ESTIMATE_SQL = """
    SELECT file_name, index, id, price, coalesce(n_comparables, 0) AS n_comparables, estimate
    FROM (SELECT DISTINCT * FROM houses) LEFT JOIN (
        SELECT p.loc, p.size, p.year, count(*) AS n_comparables, avg(h.price) AS estimate
        FROM (SELECT DISTINCT loc, size, year FROM houses) AS p JOIN house_history AS h USING (loc)
        WHERE h.price > 0
            AND abs(h.size::HUGEINT - p.size) <= 100 AND abs(h.year::BIGINT - p.year) <= 10
        GROUP BY ALL
    ) USING (loc, size, year)
"""


def repeat_listing_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily price index from houses that were relisted with unchanged attributes."""
    return repeat_listing_index(read_table(spark, data_dir, "houses"))
