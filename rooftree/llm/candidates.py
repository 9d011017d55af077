"""Candidate pair generation for text alignment, without enumerating every pair in a bucket.

A bucket holds the texts that share a signature. It is split into blocks, and a task processes one tile of
two blocks, so no task loads an entire bucket. Texts already in the same cluster are not compared, and
the parity bitmaps prune nearly all pairs that alignment would reject. Of the remaining pairs, each pass
emits only as many as can still merge clusters, and a cluster with no candidates left is excluded from later
passes. The final pass emits all remaining pairs, so the clusters are the same as if every pair in every
bucket had been aligned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rooftree.llm.graphs import map_to_roots
from rooftree.llm.order_minhash import OrderMinHash
from rooftree.operators.sizing import get_cluster_parallelism
from rooftree.sources.scratch import materialize

TEXTS_PER_BLOCK = 512

# Fraction of a bucket's first block used as pivots, which are replicated to all its other blocks in the first pass.
LEADING_SHARE = 1 / 16

# A pair whose bitmaps show less than this fraction of the allowed gaps is high-confidence: almost certain to match.
# Among those the lowest partner id is preferred, which keeps the cluster trees shallow; otherwise the closest partner.
SURE_SHARE = 0.8
_PREFERENCE = ("gaps", "partner")

_PAIR_SCHEMA = (
    "high bigint, low bigint, high_node bigint, low_node bigint, node bigint, partner bigint, gaps double,"
    " selected boolean"
)
_EACH_PAIR = ("high_node", "low_node")
_ROWS, _COLUMNS = 1, 2


@dataclass(frozen=True)
class CandidatePass:
    """Settings for one pass: whether blocks are compared with all others or only pivots, and which pairs to emit.

    A tile selects one pair per group of the ``one_per`` columns. If a group has no high-confidence pair and
    at most ``max_doubtful`` pairs, all of them are emitted so that they need no further pass.
    """

    all_tiles: bool
    one_per: tuple[str, ...]
    max_doubtful: int = 0


SWEEPS = (
    # Pair each text with its top-ranked partner. This merges most of a group of duplicates in linear time.
    CandidatePass(all_tiles=False, one_per=("node",)),
    # Try every pair of clusters that could match. Usually no candidates remain after this.
    CandidatePass(
        all_tiles=True, one_per=("high", "low"), max_doubtful=TEXTS_PER_BLOCK
    ),
    CandidatePass(all_tiles=True, one_per=_EACH_PAIR),
)


def filter_multi_cluster_buckets(members_df: DataFrame) -> DataFrame:
    """Keep the members (``bucket``, ``node``, ``root``) of multi-cluster buckets and assign each a ``block``.

    A bucket's largest cluster gets dedicated blocks, from ``n_mixed`` up to ``n_blocks``, because those need
    not be compared with each other. Node ids are uniform hashes, so range partitioning gives balanced blocks.
    """
    cluster_sizes_df = members_df.groupBy("bucket", "root").count()
    bucket_stats_df = cluster_sizes_df.groupBy("bucket").agg(
        max_by("root", "count").alias("largest"),
        ceil(F.max("count") / TEXTS_PER_BLOCK).alias("n_pure"),
        ceil((F.sum("count") - F.max("count")) / TEXTS_PER_BLOCK).alias("n_mixed"),
    )
    multi_cluster_df = members_df.join(
        materialize(bucket_stats_df.where(col("n_mixed") > 0), "buckets").rows, "bucket"
    )

    mixed_block, pure_block = (
        floor(_rank() * col(count_column)) for count_column in ("n_mixed", "n_pure")
    )
    block = when(col("root") == col("largest"), col("n_mixed") + pure_block).otherwise(
        mixed_block
    )
    n_blocks = col("n_mixed") + col("n_pure")
    return multi_cluster_df.select(
        "bucket",
        "node",
        "root",
        block.alias("block"),
        "n_mixed",
        n_blocks.alias("n_blocks"),
    )


def filter_unresolved_members(
    members_df: DataFrame,
    pairs_df: DataFrame,
    roots_df: DataFrame,
    candidate_pass: CandidatePass,
) -> DataFrame:
    """Apply ``filter_multi_cluster_buckets`` to members that may still match, given a pass's pairs and new roots."""
    root_pairs_df = map_to_roots(
        map_to_roots(pairs_df.where("selected"), "high", roots_df), "low", roots_df
    )
    root_pairs_df = (
        root_pairs_df.where(col("high") != col("low"))
        if candidate_pass.all_tiles
        else root_pairs_df
    )
    active_roots_df = root_pairs_df.select(
        explode(array("high", "low")).alias("root"), lit(True).alias("hopeful")
    ).distinct()
    remapped_df = map_to_roots(members_df, "root", roots_df).join(
        materialize(active_roots_df, "hopeful").rows, "root", "left"
    )
    is_fully_searched = lit(candidate_pass.all_tiles) | _is_single_tile()
    return filter_multi_cluster_buckets(
        remapped_df.where(col("hopeful") | ~is_fully_searched).select(
            "bucket", "node", "root"
        )
    )


def generate_candidate_pairs(
    members_df: DataFrame,
    sketches_df: DataFrame,
    candidate_pass: CandidatePass,
    minhash: OrderMinHash,
) -> DataFrame:
    """Generate the candidate pairs for one pass.

    Each row has two cluster roots (``high`` and ``low``), a node from each cluster, and whether the pair was
    ``selected`` to represent its group.
    """
    confidence_threshold = (
        SURE_SHARE * (1 - minhash.similarity) / (1 + minhash.similarity)
    )

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        order = np.argsort(tile["n_shingles"].to_numpy())
        nodes, roots, sides, sizes = (
            tile[name].to_numpy()[order]
            for name in ("node", "root", "side", "n_shingles")
        )
        compare_mask = (roots[:, None] != roots) & (
            sides[:, None] | sides == _ROWS | _COLUMNS
        )
        gap_ratios = minhash.possible_pairs(
            sizes, tile["parity"].take(order), compare_mask
        )
        gap_ratios = np.minimum(gap_ratios, gap_ratios.T).clip(confidence_threshold)
        node_idx, partner_idx = pair_idx = np.nonzero(np.isfinite(gap_ratios))
        high_idx, low_idx = np.where(
            roots[node_idx] > roots[partner_idx], pair_idx, pair_idx[::-1]
        )
        pairs = {
            "high": roots[high_idx],
            "low": roots[low_idx],
            "high_node": nodes[high_idx],
            "low_node": nodes[low_idx],
        }
        return _select_tile_candidates(
            pairs
            | {
                "node": nodes[node_idx],
                "partner": nodes[partner_idx],
                "gaps": gap_ratios[pair_idx],
            },
            candidate_pass,
            confidence_threshold,
        )

    tiles_df = _assign_tiles(members_df, candidate_pass).join(
        sketches_df.select("node", "n_shingles", "parity"), "node"
    )
    # Tiles are small but CPU-intensive, so repartition explicitly to stop Spark from coalescing them by size.
    repartitioned_df = tiles_df.repartition(
        get_cluster_parallelism(members_df.sparkSession), "tile"
    )
    candidates_df = repartitioned_df.groupBy("tile").applyInArrow(
        find_tile_pairs, _PAIR_SCHEMA
    )
    pair = struct("high", "low", *_EACH_PAIR, "selected")
    dedup_key = when(col("selected"), array(*candidate_pass.one_per)).otherwise(
        array(*_EACH_PAIR)
    )
    best_pairs_df = candidates_df.groupBy("selected", dedup_key).agg(
        min_by(pair, struct(*_PREFERENCE)).alias("pair")
    )
    return best_pairs_df.select("pair.*").distinct()


def _rank() -> Column:
    """Scale the ``node`` hash to [0, 1), approximating its percentile rank among all nodes."""
    return (shiftright("node", 12) + (1 << 51)) / float(1 << 52)


def _is_single_tile() -> Column:
    return col("n_blocks") == 2


def _assign_tiles(members_df: DataFrame, candidate_pass: CandidatePass) -> DataFrame:
    """Replicate each member to every ``tile`` of its block, along with its ``side`` in that tile.

    Similar texts share many buckets, so tiles with identical members are deduplicated.
    """
    block, other_block, n_blocks, n_mixed = map(
        col, ("block", "other", "n_blocks", "n_mixed")
    )
    if candidate_pass.all_tiles:
        target_blocks = sequence(
            lit(0), when(block < n_mixed, n_blocks).otherwise(n_mixed) - 1
        )
        side = (
            when(block < other_block, _ROWS)
            .when(block > other_block, _COLUMNS)
            .otherwise(_ROWS | _COLUMNS)
        )
        tile_key = array(least(block, other_block), greatest(block, other_block))
    else:
        is_pivot = _rank() * n_mixed < LEADING_SHARE
        target_blocks = when(is_pivot, sequence(lit(0), n_blocks - 1)).otherwise(
            array(block)
        )
        side = lit(_ROWS | _COLUMNS)
        tile_key = other_block

    replicated_df = members_df.withColumn(
        "other", explode(when(_is_single_tile(), array(block)).otherwise(target_blocks))
    )
    tile_members = sort_array(collect_list(struct("node", "root", side.alias("side"))))
    tiles_df = (
        replicated_df.groupBy("bucket", when(~_is_single_tile(), tile_key))
        .agg(tile_members.alias("seated"))
        .select("seated")
    )
    return (
        tiles_df.distinct()
        .withColumn("tile", xxhash64("seated"))
        .select("tile", inline("seated"))
    )


def _select_tile_candidates(
    pairs: dict[str, np.ndarray],
    candidate_pass: CandidatePass,
    confidence_threshold: float,
) -> pa.Table:
    """Apply the pass's selection within a tile, before the shuffle. ``pairs`` lists each pair in both directions."""
    order = np.lexsort(
        [pairs[name] for name in reversed((*candidate_pass.one_per, *_PREFERENCE))]
    )
    pairs = {name: values[order] for name, values in pairs.items()}
    is_best = np.ones(len(order), bool)
    is_best[1:] = np.any(
        [pairs[name][1:] != pairs[name][:-1] for name in candidate_pass.one_per], axis=0
    )
    group_ids = np.cumsum(is_best) - 1
    selected = (
        (pairs["gaps"][is_best] <= confidence_threshold)
        | (np.bincount(group_ids) > 2 * candidate_pass.max_doubtful)
    )[group_ids]
    keep_mask = np.where(selected, is_best, pairs["node"] == pairs["high_node"])
    return pa.table(
        {
            name: values[keep_mask]
            for name, values in (pairs | {"selected": selected}).items()
        }
    )
