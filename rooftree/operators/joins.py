"""Skew-resistant equi-joins for data where a few keys account for most of the rows.

Spark's built-in skew handling does not apply when one side of a join comes directly from an
aggregation, which is the usual case here: callers first reduce one side to a single row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, NumericType

from rooftree.functions.conditions import all_not_null
from rooftree.operators.sizing import (
    get_cluster_parallelism,
    is_broadcast_candidate,
    estimate_grouping_partitions,
)
from rooftree.sources.reports import create_report_df
from rooftree.sources.scratch import materialize
from rooftree.sources.tables import Written

# Maximum measured size of a DataFrame that can be broadcast.
BROADCAST_BYTES = 64 << 20

# Approximate row count at which a key is considered hot. Only the most frequent hot keys are
# handled specially, which leaves no other key with more than 1 / MAX_HOT_KEYS of the rows.
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 10_000
_SIGHTINGS_PER_HOT_KEY = 50
_MAX_SALTS_PER_PARTITION = 8

# A stream cannot be sampled for hot keys, so every key is salted across this many tasks.
STREAM_SALTS = 32

# Rows that need more copies than this are replicated across multiple tasks.
COPIES_IN_PLACE = 1024

SALT = "_salt"


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return the non-null keys frequent enough to overload a task, or ``None`` if there are none."""
    hot_keys = _sample_hot_keys(rows.where(all_not_null(on)), on, on)
    return None if hot_keys is None else hot_keys.select("_key.*")


def _sample_hot_keys(
    rows: DataFrame, on: Sequence[str], group_cols: Sequence[str]
) -> DataFrame | None:
    """Return each hot ``_key``, including null keys, with its ``_n_salts`` and a ``_hot_group`` flag.

    Frequencies are estimated from a sample. The estimate only affects how a key's rows are
    processed, never the result.
    """
    fraction = min(1.0, _SIGHTINGS_PER_HOT_KEY / HOT_KEY_ROWS)
    skew_ratio = col("count") / (HOT_KEY_ROWS * fraction)
    sample_counts = (
        rows.select(*group_cols).sample(fraction, seed=0).groupBy(*group_cols).count()
    )
    key_stats = sample_counts.groupBy(*on).agg(
        F.sum(skew_ratio).alias("_heat"), (F.max(skew_ratio) >= 1).alias("_hot_group")
    )
    n_salts = least(
        ceil("_heat"),
        lit(_MAX_SALTS_PER_PARTITION * get_cluster_parallelism(rows.sparkSession)),
    )
    hot_keys = (
        key_stats.where(col("_heat") >= 1).orderBy(desc("_heat")).limit(MAX_HOT_KEYS)
    )
    hot_keys = hot_keys.select(
        struct(*on).alias("_key"), n_salts.alias("_n_salts"), "_hot_group"
    )
    collected = hot_keys.collect()
    return (
        create_report_df(
            rows.sparkSession, collected, hot_keys.schema.toNullable().toDDL()
        )
        if collected
        else None
    )


def _estimate_row_bytes(rows: DataFrame) -> tuple[int, Column | None]:
    """Estimate a row's broadcast size as fixed bytes and an expression for any variable-width columns."""
    fields = rows.schema.fields
    variable_cols = [
        f.name for f in fields if not isinstance(f.dataType, (NumericType, BooleanType))
    ]
    return 8 * (len(fields) + 2), (
        octet_length(to_json(struct(*variable_cols))) if variable_cols else None
    )


def _fits_broadcast(rows: DataFrame, n_rows: int | None = None) -> bool:
    """Check the in-memory size against the broadcast limit, since compressed file sizes can be misleading."""
    fixed_bytes, variable_bytes = _estimate_row_bytes(rows)
    if n_rows is not None and (
        variable_bytes is None or n_rows * fixed_bytes > BROADCAST_BYTES
    ):
        return n_rows * fixed_bytes <= BROADCAST_BYTES
    row_bytes = (
        lit(fixed_bytes) if variable_bytes is None else variable_bytes + fixed_bytes
    )
    return rows.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= BROADCAST_BYTES


def join_many_to_one(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join large, skewed ``rows`` to a lookup table of any size that has one row per join key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup table is broadcast if its
    measured size is within ``BROADCAST_BYTES``. Otherwise a shuffle join is used, and hot keys, including
    null keys, are salted across as many tasks as needed. Either way the join scans ``rows`` once.
    """
    # Internal columns start with an underscore, so temporarily rename input columns that could collide.
    aliases = {
        name: f"own{name}"
        for name in rows.columns
        if name.startswith("_") and name not in on
    }
    joined = _materialize_and_join(
        rows.withColumnsRenamed(aliases), lookup, list(on), how, on
    ).drop(SALT)
    return joined.withColumnsRenamed({alias: name for name, alias in aliases.items()})


def join_for_grouping(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Join like ``join_many_to_one``, adding a ``SALT`` column that is constant within each group.

    ``group_cols`` must include the join key. Grouping the result by those columns and the salt avoids a
    second shuffle, unless a group is itself hot. The grouping needs a shuffle anyway, so large inputs
    use a shuffle join with fixed-size partitions.
    """
    n_partitions = None if rows.isStreaming else estimate_grouping_partitions(rows)
    if n_partitions is None:
        return _materialize_and_join(rows, lookup, list(on), how, group_cols)
    return _join_shuffled(
        rows,
        materialize(lookup, "join-side").rows,
        list(on),
        how,
        group_cols,
        n_partitions,
    )


def _materialize_and_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str,
    group_cols: Sequence[str],
) -> DataFrame:
    if is_broadcast_candidate(lookup) and _fits_broadcast(lookup):
        return rows.join(broadcast(lookup), on, how).withColumn(SALT, lit(0))
    return _join_materialized(
        rows, materialize(lookup, "join-side"), on, how, group_cols
    )


def _join_materialized(
    rows: DataFrame, lookup: Written, on: list[str], how: str, group_cols: Sequence[str]
) -> DataFrame:
    if _fits_broadcast(lookup.rows, lookup.n_rows):
        return rows.join(broadcast(lookup.rows), on, how).withColumn(SALT, lit(0))
    if rows.isStreaming:
        return _join_stream(rows, lookup.rows, on, how).withColumn(SALT, lit(0))
    return _join_shuffled(rows, lookup.rows, on, how, group_cols)


def _join_shuffled(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str,
    group_cols: Sequence[str],
    n_partitions: int | None = None,
) -> DataFrame:
    def sort_merge_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        # The left side adopts the right side's partitioning. Spark would push an anti join below a left-side repartition.
        partitioned = (
            right
            if n_partitions is None
            else right.repartition(n_partitions, *join_keys)
        )
        return left.join(partitioned.hint("merge"), join_keys, how)

    hot_keys = _sample_hot_keys(rows, on, group_cols)
    if hot_keys is None:
        return sort_merge_join(rows, lookup, on).withColumn(SALT, lit(0))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        tagged = df.join(broadcast(hot_keys), struct(*on) == col("_key"), "left")
        return tagged.withColumn(SALT, salt).drop(*hot_keys.columns)

    # Rows in the same group hash to the same salt, so a hot group can only be split by source partition.
    has_hot_groups = not hot_keys.where("_hot_group").isEmpty()
    n_salts = coalesce("_n_salts", lit(1))
    salted_rows = with_salt(
        rows,
        pmod(
            spark_partition_id() if has_hot_groups else xxhash64(*group_cols), n_salts
        ),
    )
    salted_lookup = with_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    joined = sort_merge_join(salted_rows, salted_lookup, [*on, SALT])
    return joined.withColumn(SALT, lit(0)) if has_hot_groups else joined


def _join_stream(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    join_keys = [*on, SALT]
    salted_rows = rows.withColumn(SALT, (rand(seed=0) * STREAM_SALTS).cast("int"))
    salted_lookup = lookup.withColumn(
        SALT, explode(sequence(lit(0), lit(STREAM_SALTS - 1)))
    )
    return salted_rows.repartition(
        get_cluster_parallelism(rows.sparkSession), *join_keys
    ).join(salted_lookup.hint("merge"), join_keys, how)


def repeat_rows(rows: DataFrame, count: str) -> DataFrame:
    """Replicate each materialized row by its positive ``count`` column, then drop that column."""
    is_high_fanout = col(count) > COPIES_IN_PLACE
    return _repeat_within_partitions(
        rows.where(~is_high_fanout).unionByName(
            _repartition_in_blocks(rows.where(is_high_fanout), count)
        ),
        count,
    )


def _repartition_in_blocks(rows: DataFrame, count: str) -> DataFrame:
    total = col(count)
    # A block size near the square root of the total keeps both the block count and each block small.
    block_size = greatest(lit(COPIES_IN_PLACE), ceil(sqrt(total)))
    return (
        rows.withColumn("_start", explode(sequence(lit(0), total - 1, block_size)))
        .withColumn(count, least(block_size, total - col("_start")))
        .drop("_start")
        .repartition(get_cluster_parallelism(rows.sparkSession))
    )


def _repeat_within_partitions(rows: DataFrame, count: str) -> DataFrame:
    copies = explode(array_repeat(lit(True), col(count).cast("int")))
    return rows.withColumn("_copy", copies).drop("_copy", count)


def join_matching_rows(
    rows: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return each row once per row of ``other`` with the same join key. Null keys never match.

    This is an inner join that returns only the left columns and scans the left side once. Unless a count
    shows it to be small, ``other`` is aggregated to one count per key, so a key that is hot on both sides
    never produces its cross product in a single task.
    """
    keys = other.select(*on).where(all_not_null(on))
    key_counts = keys.groupBy(*on).agg(F.count("*").alias("_matches"))
    match_aggs = zeroifnull(F.sum("_matches")), zeroifnull(F.max("_matches"))
    if is_broadcast_candidate(keys):
        n_keys, max_matches = key_counts.agg(*match_aggs).first()
        if max_matches <= COPIES_IN_PLACE and _fits_broadcast(keys, n_keys):
            return rows.join(broadcast(keys), list(on)).select(*rows.columns)
    materialized = materialize(key_counts, "join-side")
    matched = _join_materialized(rows, materialized, list(on), "inner", on).select(
        *rows.columns, "_matches"
    )
    if materialized.rows.agg(*match_aggs).first()[1] > COPIES_IN_PLACE:
        matched = _repartition_in_blocks(matched, "_matches")
    return _repeat_within_partitions(matched, "_matches")
