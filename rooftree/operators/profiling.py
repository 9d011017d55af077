"""Exact data profiling of table sizes, keys and values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    explode,
    grouping,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rooftree.functions.conditions import any_of
from rooftree.operators.joins import find_hot_keys
from rooftree.operators.ordering import nulls_last, with_running_totals
from rooftree.operators.sizing import (
    get_cluster_parallelism,
    estimate_grouping_partitions,
)
from rooftree.schema import Domain


def profile_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``n_rows``, ``n_distinct_rows``, ``n_keys`` (distinct, non-null) and ``n_null_keys``."""
    n_partitions = estimate_grouping_partitions(df)
    key_counts = _count_row_copies(df.select(key), n_partitions)
    distinct_row_flags = _count_row_copies(df, n_partitions).select(
        lit(True).alias("_distinct")
    )
    return (
        key_counts.unionByName(distinct_row_flags, allowMissingColumns=True)
        .agg(
            F.sum("_copies").alias("n_rows"),
            count("_distinct").alias("n_distinct_rows"),
            count(key).alias("n_keys"),
            F.sum(when(isnull(key), col("_copies"))).alias("n_null_keys"),
        )
        .fillna(0)
    )


def _count_row_copies(df: DataFrame, n_partitions: int | None) -> DataFrame:
    """Return each distinct row with its occurrence count in ``_copies``.

    Partial aggregation holds a whole file split in memory and saves little when most rows are distinct.
    If ``n_partitions`` is set, rows are repartitioned first, except those whose duplicates would overload a task.
    """
    count_expr = count("*").alias("_copies")
    if n_partitions is None:
        return df.groupBy(*df.columns).agg(count_expr)
    row_hash = xxhash64(*df.columns)
    hot_hashes = find_hot_keys(df.select(row_hash.alias("digest")), ["digest"])
    is_hot = (
        lit(False)
        if hot_hashes is None
        else row_hash.isin([row.digest for row in hot_hashes.collect()])
    )
    partitioned = df.where(~is_hot).repartition(n_partitions, *df.columns)
    return (
        partitioned.groupBy(*df.columns)
        .agg(count_expr)
        .unionByName(df.where(is_hot).groupBy(*df.columns).agg(count_expr))
    )


def get_first_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted ascending by all columns, nulls last, with a ``row_no``."""
    first_rows = df.orderBy(*nulls_last(df.columns)).limit(n)
    sort_key = struct(*(field for name in df.columns for field in (isnull(name), name)))
    sorted_rows = first_rows.agg(sort_array(collect_list(sort_key)).alias("_head"))
    return sorted_rows.select(posexplode("_head")).select(
        (col("pos") + 1).alias("row_no"),
        *(col("col")[name].alias(name) for name in df.columns),
    )


def find_duplicate_ids(feed: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return the feed's duplicate ids with their row, file and variant counts and price range.

    A variant is a distinct combination of ``value_cols``. One variant means plain duplicates; more mean a conflict.

    Partial aggregation holds a whole file split in memory twice, by file and by variant.
    To avoid that, rows are repartitioned by id first, except for hot ids that would overload a task.
    """
    df = feed.where(isnotnull("id")).select("id", "file_name", *value_cols)
    n_partitions = estimate_grouping_partitions(feed) or get_cluster_parallelism(
        feed.sparkSession
    )
    hot_keys = find_hot_keys(df, ["id"])
    if hot_keys is None:
        return _find_duplicate_ids_single_shuffle(df, value_cols, n_partitions)
    non_skewed = _find_duplicate_ids_single_shuffle(
        df.join(broadcast(hot_keys), "id", "left_anti"), value_cols, n_partitions
    )
    return non_skewed.unionByName(
        _find_duplicate_ids_skewed(
            df.join(broadcast(hot_keys), "id", "left_semi"), value_cols
        )
    )


def _find_duplicate_ids_single_shuffle(
    df: DataFrame, value_cols: Sequence[str], n_partitions: int
) -> DataFrame:
    """Find duplicate ids in one shuffle, using each id's maximum dense rank as a distinct count that includes null."""
    id_window = Window.partitionBy("id")
    duplicates = (
        df.repartition(n_partitions, "id")
        .withColumn("_file_no", dense_rank().over(id_window.orderBy("file_name")))
        .withColumn("_n_rows", count("*").over(id_window))
        .where(col("_n_rows") > 1)
        .withColumn("_variant_no", dense_rank().over(id_window.orderBy(*value_cols)))
    )
    return duplicates.groupBy("id").agg(
        count("*").alias("n_rows"),
        F.max("_file_no").cast("bigint").alias("n_files"),
        F.max("_variant_no").cast("bigint").alias("n_variants"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def _find_duplicate_ids_skewed(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Find duplicate ids in skewed data by distributing each id's files and variants across all tasks."""
    grouping_sets = [["id", "file_name"], ["id", *value_cols]]
    group_counts = df.groupingSets(grouping_sets, "id", "file_name", *value_cols).agg(
        (grouping("file_name") == 0).alias("is_file"), count("*").alias("n_rows")
    )
    id_stats = group_counts.groupBy("id").agg(
        F.sum(when(col("is_file"), col("n_rows"))).alias("n_rows"),
        count_if("is_file").alias("n_files"),
        count_if(~col("is_file")).alias("n_variants"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return id_stats.where(col("n_rows") > 1)


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).unpivot([], list(columns), "column_name", "value")


def _create_column_names_df(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Create one row per column name, so reports list every column even for an empty table."""
    return spark.range(0, 1, 1, 1).select(
        explode(lit(list(columns))).alias("column_name")
    )


def profile_columns(df: DataFrame, domains: Mapping[str, Domain]) -> DataFrame:
    """Compute null, distinct and out-of-domain counts, plus min, max and mean, for each integer column."""
    value_counts = (
        _unpivot_columns(df, list(domains)).groupBy("column_name", "value").count()
    )
    value_counts = value_counts.unionByName(
        _create_column_names_df(df.sparkSession, list(domains)),
        allowMissingColumns=True,
    )
    value = col("value")
    is_out_of_domain = any_of(
        (col("column_name") == name) & ~domain.holds(value)
        for name, domain in domains.items()
    )

    def count_rows_where(condition):
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    n_values = count_rows_where(value.isNotNull())
    return value_counts.groupBy("column_name").agg(
        count_rows_where(value.isNull()).alias("n_null"),
        n_values.alias("n_values"),
        count(value).alias("n_distinct"),
        count_rows_where(is_out_of_domain).alias("n_outside"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        try_divide(F.sum(value.cast("double") * col("count")), n_values).alias(
            "mean_value"
        ),
    )


def compute_drift(
    history: DataFrame, feed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute both tables' counts and means and their Kolmogorov-Smirnov ``distance`` for each column.

    The distance is exact: the maximum absolute difference between the two empirical CDFs.
    """
    sides = ("history", "feed")
    unpivoted = (
        _unpivot_columns(history, columns)
        .withColumn("in_feed", lit(False))
        .unionByName(_unpivot_columns(feed, columns).withColumn("in_feed", lit(True)))
    )
    value_counts = (
        unpivoted.where(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(
            count_if(~col("in_feed")).alias("history"),
            count_if("in_feed").alias("feed"),
        )
    )
    running_totals = with_running_totals(
        value_counts, ["column_name", "value"], {f"upto_{side}": side for side in sides}
    )

    # Running totals do not reset between columns, so subtract each column's starting offset.
    value = col("value").cast("double")
    summary = running_totals.groupBy("column_name").agg(
        *(F.sum(side).alias(f"n_{side}") for side in sides),
        *(
            try_divide(F.sum(value * col(side)), F.sum(side)).alias(f"mean_{side}")
            for side in sides
        ),
        *(
            F.min(col(f"upto_{side}") - col(side)).alias(f"start_{side}")
            for side in sides
        ),
    )
    history_cdf, feed_cdf = (
        try_divide(col(f"upto_{side}") - col(f"start_{side}"), f"n_{side}")
        for side in sides
    )
    distances = (
        running_totals.join(broadcast(summary), "column_name")
        .groupBy("column_name", "n_history", "n_feed", "mean_history", "mean_feed")
        .agg(F.max(F.abs(history_cdf - feed_cdf)).alias("distance"))
    )
    report = _create_column_names_df(feed.sparkSession, columns).join(
        broadcast(distances), "column_name", "left"
    )
    return report.fillna(0, ["n_history", "n_feed"])


def find_frequent_keys(df: DataFrame, key: str, min_fraction: float) -> DataFrame:
    """Return keys covering at least ``min_fraction`` of the rows with a non-null key, with ``n_rows`` and ``n_total``.

    The counts are exact. Partial aggregation makes them as cheap as a sketch for keys that repeat.
    """
    key_counts = df.where(isnotnull(key)).groupBy(key).agg(count("*").alias("n_rows"))
    total = key_counts.agg(F.sum("n_rows")).scalar()
    return key_counts.withColumn("n_total", total).where(
        col("n_rows") / col("n_total") >= min_fraction
    )
