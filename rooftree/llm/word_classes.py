"""Exchange clustering: find word classes that maximize the corpus likelihood under a class bigram model.

Classes are assigned to *units*. A unit is either a frequent word or a group of words that share a suffix and
are too rare to cluster individually. Every word therefore has a class, even an out-of-vocabulary one, and
every bigram in the corpus is counted.

Each unit's neighbours and class are stored in Spark. In each step, tasks score a subset of the units against every
class using the current class bigram counts, which are then recomputed. Only those counts and the classes of the
in-memory units (see ``word_units``) are collected, and both are bounded. Results are independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from rooftree.llm.columns import iter_text_slices
from rooftree.llm.ragged import RaggedArray
from rooftree.llm.word_units import (
    MAX_ENDINGS,
    UnitVocabulary,
    count_in_memory_contexts,
    build_joined_bigrams,
    build_unit_vocabulary,
    unpack_contexts,
)
from rooftree.operators.joins import join_many_to_one
from rooftree.sources.scratch import materialize

_UNITS_PER_BATCH = 64


@dataclass(frozen=True)
class ClusteringConfig:
    """Hyperparameters for word clustering.

    Every word seen at least ``min_count`` times gets its own unit; rarer words are hashed by suffix into
    ``n_endings`` units. Each of the ``n_steps`` steps considers half of the units for reassignment.
    """

    n_classes: int = 48
    min_count: int = 20
    n_endings: int = 2048
    n_steps: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_classes < 2 or self.n_endings < 1:
            raise ValueError("clustering needs at least two classes and one ending")
        if self.n_endings > MAX_ENDINGS:
            raise ValueError(f"clustering takes at most {MAX_ENDINGS} endings")


@dataclass(frozen=True)
class InMemoryClasses:
    """Class assignments of the in-memory units, which tasks can look up without a join."""

    units: UnitVocabulary
    class_of: np.ndarray

    def of(self, tokens: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class of each token's in-memory unit, and a mask of tokens that may be stored words instead."""
        units, may_be_stored = self.units.of(tokens)
        return self.class_of[units], may_be_stored


@dataclass(frozen=True)
class WordClasses:
    """Class assignments of all units, and class bigram counts (row: first class, column: second class).

    ``stored`` has the ``token`` and ``class`` of the words that tasks do not keep in memory.
    """

    held: InMemoryClasses
    stored: DataFrame
    bigrams: np.ndarray

    def of(self, tokens: DataFrame) -> DataFrame:
        """Look up the ``class`` of each ``token``."""
        in_memory_classes = self.held

        @arrow_udf("bigint")
        def lookup_class(words: pa.Array) -> pa.Array:
            return pa.array(
                in_memory_classes.of(words.cast(pa.binary()).dictionary_encode())[0]
            )

        joined = join_many_to_one(
            tokens.select("token", lookup_class("token").alias("held")),
            self.stored,
            ["token"],
            "left",
        )
        return joined.select("token", coalesce("class", "held").alias("class"))


@dataclass(frozen=True)
class _ClusteringState:
    """Class assignments, the in-memory class lookup, class bigram counts and ``_count_joined_profile_cells`` output."""

    classes: DataFrame
    class_of: np.ndarray
    bigrams: np.ndarray
    linked: DataFrame | None


def cluster_words(
    docs: DataFrame, word_counts: DataFrame, config: ClusteringConfig
) -> WordClasses:
    """Cluster the words in ``docs``, given their materialized ``token`` and ``count`` table.

    Units reassigned in the same step can cancel each other's gains, so the best step's classes are returned.
    """
    units, stored_words = build_unit_vocabulary(
        word_counts, config.min_count, config.n_endings
    )
    contexts = materialize(count_in_memory_contexts(docs, units), "contexts").rows
    joined_bigrams = None
    if units.n_stored:
        bigrams = build_joined_bigrams(docs.select("text"), units.of, stored_words)
        joined_bigrams = materialize(
            bigrams.groupBy("first", "second").count(), "links"
        ).rows

    rank = units.rank(col("unit"))
    initial_class = when(rank == 0, 0).otherwise(
        (rank - 1) % (config.n_classes - 1) + 1
    )
    classes = (
        docs.sparkSession.range(units.n_held + units.n_stored)
        .toDF("unit")
        .withColumn("class", initial_class)
    )
    best = current = _build_clustering_state(
        classes, contexts, joined_bigrams, units.n_held, config.n_classes
    )
    for step in range(config.n_steps):
        is_selected = (
            pmod(xxhash64(rank, lit(config.seed), lit(step // 2)), lit(2)) == step % 2
        )
        classes = materialize(
            _run_exchange_step(current, contexts, is_selected & (rank != 0)), "classes"
        ).rows
        current = _build_clustering_state(
            classes, contexts, joined_bigrams, units.n_held, config.n_classes
        )
        best = max(best, current, key=lambda state: log_likelihood(state.bigrams))
    stored_classes = materialize(
        stored_words.join(best.classes, "unit").select("token", "class"), "word-classes"
    ).rows
    return WordClasses(
        InMemoryClasses(units, best.class_of), stored_classes, best.bigrams
    )


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the part of the corpus log likelihood that depends on the class assignments."""
    return float(_x_log_x(bigrams).sum() - 2 * _x_log_x(bigrams.sum(axis=1)).sum())


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _build_clustering_state(
    classes: DataFrame,
    contexts: DataFrame,
    joined_bigrams: DataFrame | None,
    n_in_memory: int,
    n_classes: int,
) -> _ClusteringState:
    in_memory_classes = classes.where(col("unit") < n_in_memory).toArrow()
    class_of = np.zeros(n_in_memory, np.int64)
    class_of[in_memory_classes["unit"].to_numpy()] = in_memory_classes[
        "class"
    ].to_numpy()

    def count_class_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bigrams = np.zeros((n_classes, n_classes))
        for units, profiles in _iter_in_memory_profiles(batches, class_of, n_classes):
            np.add.at(bigrams, class_of[units], profiles[:, :-1:2])
        yield pa.record_batch(
            {"pair": np.arange(bigrams.size), "count": bigrams.ravel()}
        )

    pair_counts = contexts.mapInArrow(count_class_bigrams, "pair bigint, count double")
    joined_cells = None
    if joined_bigrams is not None:
        for side in ("first", "second"):
            joined_bigrams = join_many_to_one(
                joined_bigrams, classes.toDF(side, f"{side}_class"), [side]
            )
        pair_counts = pair_counts.union(
            joined_bigrams.select(
                col("first_class") * n_classes + col("second_class"), "count"
            )
        )
        joined_cells = _count_joined_profile_cells(joined_bigrams, n_classes)
    class_bigrams = np.zeros((n_classes, n_classes))
    for pair, n_bigrams in pair_counts.groupBy("pair").sum("count").collect():
        class_bigrams.flat[pair] = n_bigrams
    return _ClusteringState(classes, class_of, class_bigrams, joined_cells)


def _iter_in_memory_profiles(
    contexts: Iterator[pa.RecordBatch], class_of: np.ndarray, n_classes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of units and their context profiles, counting only bigrams of in-memory units.

    In a profile, cell ``2 * c`` counts how often class ``c`` follows the unit, and cell ``2 * c + 1`` how often
    it precedes the unit. The last cell counts how often the unit follows itself.
    """
    n_cells = 2 * n_classes + 1
    cell_of = (
        (2 * class_of[:, None] + [0, 1]).ravel().astype(np.min_scalar_type(n_cells))
    )
    for batch in contexts:
        for row_slice in iter_text_slices(batch["neighbours"]):
            units = batch["unit"][row_slice].to_numpy()
            row_idx, neighbours, counts = unpack_contexts(batch[row_slice])
            cells = row_idx * n_cells + cell_of[neighbours]
            profiles = np.bincount(cells, counts, len(units) * n_cells).reshape(
                -1, n_cells
            )
            self_bigram_idx = np.flatnonzero(neighbours == (2 * units)[row_idx])
            profiles[row_idx[self_bigram_idx], -1] = counts[self_bigram_idx]
            yield units, profiles


def _count_joined_profile_cells(joined_bigrams: DataFrame, n_classes: int) -> DataFrame:
    """Return the ``count`` that each joined bigram contributes to each ``unit`` and profile ``cell``."""

    def build_cell(unit_col: str, cell_idx: Column) -> Column:
        return struct(col(unit_col).alias("unit"), cell_idx.alias("cell"))

    cells = array(
        build_cell("first", 2 * col("second_class")),
        build_cell("second", 2 * col("first_class") + 1),
        build_cell(
            "first", when(col("first") == col("second"), 2 * n_classes).cast("bigint")
        ),
    )
    return joined_bigrams.select(inline(cells), "count").where(isnotnull("cell"))


def _run_exchange_step(
    state: _ClusteringState, contexts: DataFrame, is_selected: Column
) -> DataFrame:
    """Reassign the selected units to their best classes and return every ``unit`` with its ``class``."""
    class_of, bigrams = state.class_of, state.bigrams
    n_cells = 2 * len(bigrams) + 1

    def pack_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units, profiles in _iter_in_memory_profiles(
            batches, class_of, len(bigrams)
        ):
            packed = RaggedArray.of_sizes(
                profiles.ravel(), np.full(len(units), n_cells)
            )
            yield pa.record_batch({"unit": units, "held": packed.to_strings()})

    def choose_classes(batch: pa.RecordBatch) -> np.ndarray:
        in_memory_profiles = RaggedArray.of_strings(batch["held"].fill_null(b""))
        joined_cells = RaggedArray.of_lists(batch["linked"])
        profiles = np.zeros((len(batch), n_cells))
        profiles[in_memory_profiles.sizes() > 0] = in_memory_profiles.values.view(
            float
        ).reshape(-1, n_cells)
        cells, counts = (field.to_numpy() for field in joined_cells.values.flatten())
        profiles[joined_cells.owners(), cells] += counts
        classes = batch["class"].to_numpy().copy()
        has_context = profiles.any(axis=1)
        classes[has_context] = _find_best_classes(
            profiles[has_context], classes[has_context], bigrams
        )
        return classes

    def reassign_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best_classes = [
                choose_classes(batch.slice(start, _UNITS_PER_BATCH))
                for start in range(0, len(batch), _UNITS_PER_BATCH)
            ]
            yield pa.record_batch(
                {"unit": batch["unit"], "class": np.concatenate(best_classes)}
            )

    packed_profiles = contexts.where(is_selected).mapInArrow(
        pack_profiles, "unit bigint, held binary"
    )
    selected_units = state.classes.where(is_selected).join(
        packed_profiles.hint("merge"), "unit", "left"
    )
    if state.linked is None:
        selected_units = selected_units.withColumn(
            "linked", lit(None).cast("array<struct<cell: bigint, count: bigint>>")
        )
    else:
        cell_counts = (
            state.linked.where(is_selected)
            .groupBy("unit", "cell")
            .agg(F.sum("count").alias("count"))
        )
        cells_by_unit = cell_counts.groupBy("unit").agg(
            collect_list(struct("cell", "count")).alias("linked")
        )
        selected_units = selected_units.join(
            cells_by_unit.hint("merge"), "unit", "left"
        )
    return selected_units.mapInArrow(reassign_units, "unit bigint, class bigint").union(
        state.classes.where(~is_selected)
    )


def _find_best_classes(
    profiles: np.ndarray, current_classes: np.ndarray, bigrams: np.ndarray
) -> np.ndarray:
    """Remove each unit from its class independently and return the class with the largest ``log_likelihood`` gain."""
    units = np.arange(len(current_classes))
    successor_counts = profiles[:, :-1:2].copy()
    predecessor_counts = profiles[:, 1::2].copy()
    n_self_bigrams = profiles[:, -1]
    n_tokens = successor_counts.sum(axis=1)
    successor_counts[units, current_classes] -= n_self_bigrams
    predecessor_counts[units, current_classes] -= n_self_bigrams

    def compute_gain(base_counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
        return _x_log_x(base_counts + delta) - _x_log_x(base_counts)

    def sum_off_diagonal_gains(
        bigrams_by_neighbour: np.ndarray, counts: np.ndarray, reverse_counts: np.ndarray
    ) -> np.ndarray:
        unit, neighbour = np.nonzero(counts)
        row_idx = np.arange(len(unit))
        delta = counts[unit, neighbour]
        base_counts = bigrams_by_neighbour[neighbour]
        base_counts[row_idx, current_classes[unit]] -= delta
        is_current_class = neighbour == current_classes[unit]
        base_counts[is_current_class] -= reverse_counts[unit[is_current_class]]
        gains = compute_gain(base_counts, delta[:, None])
        gains[row_idx, neighbour] = 0
        return np.add.reduceat(gains, np.searchsorted(unit, units))

    within_class_counts = (
        successor_counts + predecessor_counts + n_self_bigrams[:, None]
    )
    diagonals, class_sizes = (
        np.tile(row, (len(current_classes), 1))
        for row in (bigrams.diagonal(), bigrams.sum(axis=1))
    )
    diagonals[units, current_classes] -= within_class_counts[units, current_classes]
    class_sizes[units, current_classes] -= n_tokens
    gains = sum_off_diagonal_gains(
        bigrams.T, successor_counts, predecessor_counts
    ) + sum_off_diagonal_gains(bigrams, predecessor_counts, successor_counts)
    gains += compute_gain(diagonals, within_class_counts) - 2 * compute_gain(
        class_sizes, n_tokens[:, None]
    )
    return 1 + gains[:, 1:].argmax(axis=1)
