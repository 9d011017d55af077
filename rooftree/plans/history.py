"""Build the history table and the location list, and export them as CSV."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, isnull, row_number, when

from rooftree.errors import RejectedRowsError
from rooftree.functions.literals import bigint_array
from rooftree.functions.numbers import range_index
from rooftree.functions.pricing import list_price
from rooftree.operators.enrich import infer_ratings_by_majority, with_ratings
from rooftree.operators.ordering import nulls_last, with_row_number
from rooftree.operators.sizing import get_cluster_parallelism
from rooftree.plans.outcome import JobResult, report_job_result
from rooftree.schema import (
    HISTORY_LAYOUT,
    LISTING_COLUMNS,
    LOCATION_LAYOUT,
    RATED_LISTING_COLUMNS,
    RATING_COLUMNS,
)
from rooftree.sources.csv_files import with_file_index, write_csv
from rooftree.sources.filesystem import ensure_no_path_overlap
from rooftree.sources.tables import write_table

# Ranges above this row count are indexed across multiple tasks. This does not affect the output files.
ROWS_PER_SORT = 5_000_000


def build_history(
    spark: SparkSession,
    feed: str,
    locations: str,
    output: str,
    set_aside: str,
    strict: bool = False,
) -> JobResult:
    """Write the feed as history CSV files, with current ratings and prices from the list price formula.

    Houses with a null or unknown location are quarantined in the table at ``set_aside``. In strict
    mode, any such row raises ``RejectedRowsError`` and ``output`` is left unchanged.
    """
    ensure_no_path_overlap(spark, output, [feed, locations])
    ensure_no_path_overlap(spark, set_aside, [feed, locations, output])
    feed_df = spark.read.parquet(feed)
    locations_df = spark.read.parquet(locations)
    unmatched_df = (
        with_ratings(feed_df, locations_df)
        .where(~col("found"))
        .select(*feed_df.columns)
    )
    n_unmatched = write_table(unmatched_df, set_aside).n_rows
    if strict and n_unmatched:
        raise RejectedRowsError(
            f"{n_unmatched} houses have no known location; see {set_aside}"
        )
    priced_df = with_ratings(feed_df, locations_df, "drop").withColumn(
        "price", list_price()
    )
    history = write_csv(
        with_file_index(priced_df.select(*RATED_LISTING_COLUMNS)), output
    )
    return report_job_result(
        "build history", history.rows, n_written=history.n_rows, n_set_aside=n_unmatched
    )


def build_location_list(spark: SparkSession, history: str, output: str) -> JobResult:
    """Infer location ratings from the history and write them as CSV, indexed in location order.

    Returns the locations with the counts behind each majority vote.
    """
    ensure_no_path_overlap(spark, output, [history])
    locations = with_row_number(
        infer_ratings_by_majority(spark.read.parquet(history)), ["loc"], "index"
    )
    written = write_csv(locations.select(*LOCATION_LAYOUT), output)
    return report_job_result(
        "build location list", locations, n_locations=written.n_rows
    )


def export_listings(spark: SparkSession, table: str, output: str) -> JobResult:
    """Export a listing table to a CSV directory in the seven-column layout, and read it back."""
    ensure_no_path_overlap(spark, output, [table])
    written = write_csv(
        spark.read.parquet(table)
        .drop("index", *RATING_COLUMNS)
        .select(*LISTING_COLUMNS),
        output,
    )
    return report_job_result("export", written.rows, n_written=written.n_rows)


def export_id_ranges(
    spark: SparkSession,
    history: str,
    output: str,
    n_files: int = 256,
    max_rows_per_file: int | None = None,
) -> JobResult:
    """Export the history as up to ``n_files`` ranges with equal numbers of distinct ids, nulls last.

    Each range is one CSV file in partition ``file_no=N``, sorted by all columns, with a zero-based
    ``index``. A single task writes each file, so choose ``n_files`` to suit the table's size. If
    ``max_rows_per_file`` is set, larger ranges are split into multiple files with a continuous index.
    """
    ensure_no_path_overlap(spark, output, [history])
    history_df = spark.read.parquet(history).select(*RATED_LISTING_COLUMNS)

    ranked_ids = with_row_number(history_df.groupBy("id").count(), ["id"], "rank")
    ids_per_file = max(1, -(-ranked_ids.count() // n_files))
    ranges = sorted(
        ranked_ids.groupBy(expr(f"rank div {ids_per_file}").alias("file_no"))
        .agg(F.min("id").alias("first_id"), F.sum("count").alias("n_rows"))
        .collect()
    )
    lower_bounds = [row.first_id for row in ranges if row.first_id is not None]
    file_no = when(isnull("id"), len(ranges) - 1).otherwise(
        range_index("id", lower_bounds)
    )
    assigned_df = history_df.withColumn("file_no", file_no)

    oversized_ranges = {
        row.file_no: row.n_rows
        for row in ranges
        if row.n_rows > (max_rows_per_file or ROWS_PER_SORT)
    }
    is_oversized = col("file_no").isin(list(oversized_ranges))
    indexed_df = _index_in_one_task(assigned_df.where(~is_oversized), n_files)
    if oversized_ranges:
        row_counts = [oversized_ranges.get(row.file_no, 0) for row in ranges]
        indexed_df = indexed_df.unionByName(
            _index_across_tasks(
                assigned_df.where(is_oversized), row_counts, max_rows_per_file
            )
        )

    sorted_df = indexed_df.select("file_no", *HISTORY_LAYOUT).sortWithinPartitions(
        "file_no", "index"
    )
    written = write_csv(sorted_df, output, partition_by=["file_no"])
    return report_job_result(
        "export id ranges", written.rows, n_ranges=len(ranges), n_written=written.n_rows
    )


def _index_in_one_task(df: DataFrame, n_files: int) -> DataFrame:
    file_window = Window.partitionBy("file_no").orderBy(
        *nulls_last(RATED_LISTING_COLUMNS)
    )
    repartitioned_df = df.repartitionById(
        min(n_files, get_cluster_parallelism(df.sparkSession)), "file_no"
    )
    return repartitioned_df.withColumn(
        "index", row_number().over(file_window).cast("bigint") - 1
    )


def _index_across_tasks(
    df: DataFrame, row_counts: list[int], rows_per_file: int | None
) -> DataFrame:
    """Index ranges with a distributed sort. ``row_counts`` holds the row count in ``df`` for every ``file_no``."""
    numbered_df = with_row_number(df, RATED_LISTING_COLUMNS, "serial")
    range_offset = get(bigint_array(accumulate(row_counts, initial=0)), "file_no")
    if rows_per_file:
        n_partitions = -(-sum(row_counts) // rows_per_file)
        partition_id = expr(f"serial div {rows_per_file}")
    else:
        n_partitions = len(row_counts)
        partition_id = col("file_no")
    repartitioned_df = numbered_df.repartitionById(
        n_partitions, partition_id.cast("int")
    )
    return repartitioned_df.withColumn("index", col("serial") - range_offset).drop(
        "serial"
    )
