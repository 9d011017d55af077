"""Mixing sources to target weights by capped water-filling.

A word budget is allocated to the sources by weight. Each source is capped at ``max_epochs``, and its
excess is redistributed among the others until every target is feasible. All documents of a source are
then repeated once per full epoch. For the remaining fractional epoch, they are sorted by a seeded hash,
and the prefix that comes closest to the target is included once more.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rooftree.config import DEFAULT_SEED
from rooftree.llm.columns import or_empty, unique_column_name
from rooftree.llm.words import WORD_PATTERN
from rooftree.operators.joins import join_many_to_one
from rooftree.operators.ordering import with_row_number, with_running_totals
from rooftree.operators.sizing import repartition_if_small
from rooftree.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: ``budget`` is a multiple of the corpus word count; ``max_epochs`` caps the copies per document."""

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs a budget of 0 or more, and at least one epoch"
            )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the distinct ``source`` names, sorted by code point with null last."""
    numbered_sources = with_row_number(
        docs.select("source").distinct(), ["source"], "place"
    )
    weight = get(array(*map(lit, weights)), (col("place") % len(weights)).cast("int"))
    return numbered_sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    Sizes, ``target`` and ``taken`` are word counts; null and empty texts have size 0. ``weights`` maps
    ``source`` to ``weight``. Null is a valid source, multiple weights for one source are summed, and a
    source with no positive weight or no words is not sampled. If the caps make the budget unreachable,
    every weighted source is sampled up to its cap.

    A source deviates from its target by at most half a document. Rows with the same source, id and text
    are sampled together, so they count as one document for this bound. The result depends on the seed but
    not on partitioning. Other columns are ignored.
    """
    doc_sizes = _compute_document_sizes(docs, config)
    joined = join_many_to_one(
        doc_sizes, _compute_source_quotas(doc_sizes, weights, config), ["key"]
    )
    n_copies = _copy_count(col("quota"), col("draw"))
    return joined.select(
        "doc_id",
        "source",
        "size",
        "quota.source_size",
        "quota.target",
        n_copies.alias("copies"),
        (n_copies * col("size")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row by the number of ``copies`` that ``plan_mix`` assigns to it, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    quota_col = unique_column_name(docs, "quota")
    quotas = _compute_source_quotas(
        _compute_document_sizes(docs, config), weights, config
    ).toDF(key_col, quota_col)
    joined = join_many_to_one(
        docs.withColumn(key_col, _source_key()), quotas, [key_col]
    )
    repeats = array_repeat(
        lit(True), _copy_count(col(quota_col), _sampling_hash(config))
    )
    return joined.withColumn(key_col, explode(repeats)).drop(key_col, quota_col)


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return or_empty(concat(lit("="), "source"))


def _sampling_hash(config: MixConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_id", "text")


def _copy_count(quota: Column, sampling_hash: Column) -> Column:
    return quota["epochs"] + when(sampling_hash <= quota["last_draw"], 1).otherwise(0)


def _compute_document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    n_words = regexp_count(or_empty("text"), lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = repartition_if_small(docs.select("doc_id", "source", "text")).select(
        "doc_id",
        "source",
        _source_key().alias("key"),
        n_words.alias("size"),
        _sampling_hash(config).alias("draw"),
    )
    return materialize(doc_sizes, "sizes").rows


def _compute_source_quotas(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's ``key`` and ``quota``: its size, target, full epochs and hash cutoff for an extra copy."""
    weight_by_key = weights.groupBy(_source_key().alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weight_by_key, "key", "left")
    )
    sources = materialize(
        with_running_totals(sources, ["key"], {"source_end": "source_size"}), "sources"
    ).rows

    source_size = col("source_size")
    target = col("target")
    epochs = coalesce(floor(try_divide(target, source_size)), lit(0)).cast("int")
    targets = sources.withColumn(
        "target", _water_filling_targets(sources, config)
    ).withColumn("epochs", epochs)

    # Use one range-partitioned running total across all sources, so that a large source is summed by many tasks.
    size_by_hash = doc_sizes.groupBy("key", "draw").agg(F.sum("size").alias("size"))
    running_totals = join_many_to_one(
        with_running_totals(size_by_hash, ["key", "draw"], {"end": "size"}),
        targets,
        ["key"],
    )
    midpoint = col("end") - (col("source_end") - source_size) - col("size") / 2
    partial_epoch = running_totals.where(
        midpoint < target - col("epochs") * source_size
    )
    hash_cutoffs = partial_epoch.groupBy("key").agg(F.max("draw").alias("last_draw"))
    quota = struct("source_size", "target", "epochs", "last_draw")
    return targets.join(hash_cutoffs, "key", "left").select("key", quota.alias("quota"))


def _water_filling_targets(sources: DataFrame, config: MixConfig) -> Column:
    """Compute each source's target. Each iteration runs one aggregation and caps more sources until convergence."""
    weight = col("weight")
    cap = (col("source_size") * config.max_epochs).cast("double")
    words_per_weight = 0.0
    while words_per_weight < inf:
        is_capped = when(weight > 0, weight * words_per_weight >= cap)
        n_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (config.budget * n_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else inf
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return when(weight > 0, least(cap, weight * words_per_weight)).otherwise(0.0)
