"""Approximate statistics from fixed-size sketches, computed without shuffling full tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from rooftree.operators.joins import join_many_to_one
from rooftree.operators.merge import union_tables
from rooftree.sources.reports import create_report_df
from rooftree.sources.scratch import materialize

# KLL sketches preserve 64-bit values, whereas percentile_approx would cast them to doubles.
# Their rank error is below 0.1% at size 4096 and below 0.3% at size 1024.
TABLE_QUANTILE_SKETCH_SIZE = 4096
GROUP_QUANTILE_SKETCH_SIZE = 1024
# Distinct counts have a standard error of 0.8% per group and 0.4% per table.
GROUP_DISTINCT_BITS = 14
TABLE_DISTINCT_BITS = 16

# Sampling this many keys per source bounds the standard error of the overlap estimate at 0.4% of the
# source's size.
OVERLAP_SKETCH_KEYS = 16_384

# Table-level sketches are pre-aggregated into this many groups, so no single task merges them all.
N_MERGE_GROUPS = 256


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("_group", spark_partition_id() % N_MERGE_GROUPS).groupBy(
        *keys, "_group"
    )


def _get_sketch_quantiles(sketch_col: str, probabilities: Sequence[float]) -> Column:
    """Return the quantiles at the given probabilities, or null for an empty sketch."""
    quantiles = kll_sketch_get_quantile_bigint(sketch_col, lit(list(probabilities)))
    return when(kll_sketch_get_n_bigint(sketch_col) > 0, quantiles)


def compute_quantile_boundaries(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute approximate equal-frequency bin boundaries for each integer column."""
    partial_sketches = _group_for_partial_merge(df).agg(
        *(
            kll_sketch_agg_bigint(name, TABLE_QUANTILE_SKETCH_SIZE).alias(name)
            for name in columns
        )
    )
    merged_sketches = partial_sketches.agg(
        *(
            kll_merge_agg_bigint(name, TABLE_QUANTILE_SKETCH_SIZE).alias(name)
            for name in columns
        )
    )
    boundaries = merged_sketches.unpivot(
        [], list(columns), "column_name", "sketch"
    ).select(
        "column_name",
        kll_sketch_get_n_bigint("sketch").alias("n_values"),
        _get_sketch_quantiles("sketch", [i / n_bins for i in range(1, n_bins)]).alias(
            "cuts"
        ),
    )
    return boundaries.withColumn(
        "cut_no", explode(sequence(lit(1), lit(n_bins - 1)))
    ).select(
        "column_name", "cut_no", "n_values", get("cuts", col("cut_no") - 1).alias("cut")
    )


def profile_locations(feed: DataFrame) -> DataFrame:
    """Return the row count and the approximate distinct house count, median and p90 price per ``loc``."""
    sketches = feed.groupBy("loc").agg(
        count("*").alias("n_rows"),
        hll_sketch_estimate(hll_sketch_agg("id", GROUP_DISTINCT_BITS)).alias(
            "n_houses"
        ),
        kll_sketch_agg_bigint("price", GROUP_QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    return sketches.withColumn(
        "prices", _get_sketch_quantiles("sketch", [0.5, 0.9])
    ).select(
        "loc",
        "n_rows",
        "n_houses",
        get("prices", 0).alias("median_price"),
        get("prices", 1).alias("high_price"),
    )


def estimate_key_overlap(
    table: DataFrame, sources: Mapping[str, DataFrame], key: str = "id"
) -> DataFrame:
    """Count each source's rows, and estimate its distinct keys and how many of them exist in ``table``.

    Each source is sampled by keeping about ``OVERLAP_SKETCH_KEYS`` keys with the lowest hashes. A single
    scan of the table gives the sample's match rate, so the error does not depend on the table's size.
    """
    source_keys = union_tables(sources, [key])
    partial_sketches = _group_for_partial_merge(source_keys, "source").agg(
        count("*").alias("n_rows"),
        theta_sketch_agg(key, TABLE_DISTINCT_BITS).alias("sketch"),
    )
    n_distinct = theta_sketch_estimate(theta_union_agg("sketch", TABLE_DISTINCT_BITS))
    sizes = dict.fromkeys(sources, (0, 0))
    sizes |= {
        name: size
        for name, *size in partial_sketches.groupBy("source")
        .agg(F.sum("n_rows"), n_distinct)
        .collect()
    }

    normalized_hash = shiftrightunsigned(xxhash64(key), 11) / float(1 << 53)
    n_keys = coalesce(
        *(when(col("source") == name, n_keys) for name, (_, n_keys) in sizes.items())
    )
    sampled_keys = source_keys.where(
        isnotnull(key) & (normalized_hash * n_keys < OVERLAP_SKETCH_KEYS)
    )
    sketches = materialize(sampled_keys.distinct(), "sketches").rows
    matched_keys = join_many_to_one(
        table.select(key), sketches.select(key).distinct(), [key], "left_semi"
    ).distinct()
    flagged_keys = sketches.join(matched_keys.withColumn("known", lit(1)), key, "left")
    match_rates = dict(
        flagged_keys.groupBy("source").agg(avg(zeroifnull("known"))).collect()
    )

    report = []
    for name, (n_rows, n_ids) in sizes.items():
        n_matched = round(n_ids * match_rates.get(name, 0))
        report.append((name, n_rows, n_ids, n_matched, n_ids - n_matched))
    schema = "source string, n_rows bigint, n_ids bigint, n_known bigint, n_new bigint"
    return create_report_df(table.sparkSession, report, schema)
