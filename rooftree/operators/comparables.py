"""House valuation from comparable sales at the same location.

To avoid a row-level range join, both sides are reduced to distinct (location, size, year) points. For each
location and year, cumulative sums over size give the sale count and total price in any size range. Each point
needs one lookup per nearby year with sales: at most 21 by default.

Sizes and years are bucketed into tiles, and each tile's sums are joined to its points as a single row. All of
a point's lookups are therefore evaluated and aggregated in one task, without being shuffled or sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rooftree.functions.conditions import all_not_null
from rooftree.operators.joins import SALT, join_for_grouping
from rooftree.sources.scratch import materialize

_POINT_KEYS = ["loc", "size", "year"]
_STRIP_KEYS = ["loc", "size_tile", "year"]
_TILE_KEYS = ["loc", "size_tile", "year_tile"]
_SUM_COLUMNS = ("n_sales", "proceeds")
_SMALLEST_BIGINT = -(2**63)
_LARGEST_BIGINT = 2**63 - 1
_ARRAY_INDEX_BITS = 31


def with_comparables(
    listings: DataFrame,
    history: DataFrame,
    size_within: int = 100,
    year_within: int = 10,
) -> DataFrame:
    """Return each distinct listing with its number of comparables and their mean price as ``estimate``.

    Comparables are the history rows at the same location, of similar size and age, with a positive price.
    """
    sales = _compute_cumulative_sales(history, size_within)
    points = listings.select(*_POINT_KEYS).where(all_not_null(_POINT_KEYS)).distinct()
    lookups = _build_sales_lookups(
        points.withColumn("size_tile", _tile_index(col("size"), size_within)),
        sales,
        year_within,
    )
    # Each point has exactly one tile. Grouping by the tile keys reuses the join's partitioning and avoids a shuffle.
    estimates = (
        _sum_sales_in_range(lookups, size_within)
        .groupBy(*_TILE_KEYS, "size", "year")
        .agg(
            F.sum("n_sales").alias("n_comparables"),
            try_divide(F.sum("proceeds").cast("double"), F.sum("n_sales")).alias(
                "estimate"
            ),
        )
    )
    estimates = materialize(
        estimates.where("n_comparables > 0").drop("size_tile", "year_tile"), "estimates"
    ).rows
    joined = (
        join_for_grouping(listings, estimates, _POINT_KEYS, "left", listings.columns)
        .distinct()
        .drop(SALT)
    )
    return joined.select(*listings.columns, "n_comparables", "estimate").fillna(
        0, ["n_comparables"]
    )


def _compute_cumulative_sales(history: DataFrame, size_within: int) -> DataFrame:
    """Compute cumulative ``n_sales`` and ``proceeds`` over size, per location, size tile and year.

    Each aggregated sale point is replicated to every size tile that its range overlaps.
    """
    # Range totals are differences of cumulative sums, so use decimals to avoid floating-point cancellation.
    proceeds = F.sum(col("price").cast("decimal(28,0)")).alias("proceeds")
    valid = history.where(all_not_null(_POINT_KEYS) & (col("price") > 0)).withColumn(
        "size", col("size").cast("bigint")
    )
    sales = _explode_to_tiles(
        valid.groupBy(*_POINT_KEYS).agg(count("*").alias("n_sales"), proceeds),
        "size",
        size_within,
    )
    cumulative_window = (
        Window.partitionBy(*_STRIP_KEYS)
        .orderBy("size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sales.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in _SUM_COLUMNS}
    )


def _build_sales_lookups(
    points: DataFrame, sales: DataFrame, year_within: int
) -> DataFrame:
    """Return one row per point and nearby ``sale_year`` that has sales overlapping the point's size tile.

    ``by_size`` holds those sales in ascending size order. Tiling bounds the array length, even for skewed locations.
    """
    sale = struct("size", *sales.drop(*_STRIP_KEYS, "size").columns)
    sales_by_year = sales.groupBy(*_STRIP_KEYS).agg(
        sort_array(collect_list(sale)).alias("by_size")
    )
    year_entry = struct(col("year").alias("sale_year"), "by_size")
    tiles = (
        _explode_to_tiles(sales_by_year, "year", year_within)
        .groupBy(*_TILE_KEYS)
        .agg(collect_list(year_entry).alias("years"))
    )
    return (
        points.withColumn("year_tile", _tile_index(col("year"), year_within))
        .join(tiles.hint("merge"), _TILE_KEYS)
        .select(*_TILE_KEYS, "size", "year", inline("years"))
        .where(col("sale_year").between(*_range_bounds("year", year_within)))
    )


def _sum_sales_in_range(lookups: DataFrame, size_within: int) -> DataFrame:
    """Add ``n_sales`` and ``proceeds`` for each lookup's size range, using binary search on the cumulative sums."""
    low, high = _range_bounds("size", size_within)
    before, last = col("before"), col("last")

    def value_at(index: Column, name: str) -> Column:
        return get("by_size", index)[name]

    # The sizes replicated to a tile span less than two tile widths, so these steps cover the longest array.
    indexed = lookups.withColumns({"before": lit(-1), "last": lit(-1)})
    for bit in reversed(range(min(_tile_bits(size_within) + 1, _ARRAY_INDEX_BITS))):
        step = 1 << bit
        indexed = indexed.withColumns(
            {
                "before": when(
                    value_at(before + step, "size") < low, before + step
                ).otherwise(before),
                "last": when(
                    value_at(last + step, "size") <= high, last + step
                ).otherwise(last),
            }
        )
    return indexed.withColumns(
        {
            name: when(
                last > before, value_at(last, name) - zeroifnull(value_at(before, name))
            )
            for name in _SUM_COLUMNS
        }
    )


def _explode_to_tiles(sales: DataFrame, column: str, distance: int) -> DataFrame:
    low, high = _range_bounds(column, distance)
    return sales.withColumn(
        f"{column}_tile",
        explode(sequence(_tile_index(low, distance), _tile_index(high, distance))),
    )


def _tile_index(value: Column, distance: int) -> Column:
    return shiftright(value.cast("bigint"), _tile_bits(distance))


def _tile_bits(distance: int) -> int:
    """Return log2 of the tile width.

    Tiles are two to four times as wide as ``distance``, so a sale overlaps at most two per dimension.
    """
    return distance.bit_length() + 1


def _range_bounds(column: str, distance: int) -> tuple[Column, Column]:
    """Return the column's value minus and plus ``distance``, clamped to the bigint range."""
    value = col(column).cast("bigint")
    return (
        greatest(value, lit(_SMALLEST_BIGINT + distance)) - distance,
        least(value, lit(_LARGEST_BIGINT - distance)) + distance,
    )
