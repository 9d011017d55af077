"""A linear-chain conditional random field that classifies items as content or boilerplate.

A sequence is the lines of a text or the blocks of a page, each with the same set of binary features. Spark
extracts the features and draws a bounded sample of labelled sequences; the few dozen weights are fitted on
that sample and serialized with the tasks that decode the full table.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    xxhash64,
)

from rooftree.llm.ragged import RaggedArray
from rooftree.sources.scratch import materialize

# L2 regularisation strength.
REGULARISATION = 1.0

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-4
_LBFGS_HISTORY_SIZE = 20


@dataclass(frozen=True)
class LinearChainCRF:
    """Feature weights for the content label, and transition scores indexed by [previous label, next label].

    Label 0 is boilerplate, and 1 is content.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, sequences: RaggedArray) -> np.ndarray:
        """Flag the items labelled as content on each sequence's Viterbi path. Ties resolve to content."""
        scores = (
            sequences.values @ self.weights
            if self.weights.size
            else np.zeros(len(sequences.values))
        )
        (stay_boilerplate, enter_content), (exit_content, stay_content) = (
            self.transitions.tolist()
        )
        start_mask = sequences.places() == 0

        # With two labels, only the margin between the best paths ending in content and in boilerplate is needed.
        margins, margin = [], 0.0
        for score, is_first in zip(scores.tolist(), start_mask.tolist()):
            margin = (
                score
                if is_first
                else score
                + max(enter_content, margin + stay_content)
                - max(stay_boilerplate, margin + exit_content)
            )
            margins.append(margin)
        labels, is_content = [], True
        for margin, is_last in zip(
            reversed(margins), np.roll(start_mask, -1)[::-1].tolist()
        ):
            is_content = margin >= (
                0.0
                if is_last
                else (
                    enter_content - stay_content
                    if is_content
                    else stay_boilerplate - exit_content
                )
            )
            labels.append(is_content)
        return np.array(labels[::-1], bool)


def binarize_features(
    metrics: Iterable[tuple[np.ndarray, Sequence[float]]],
) -> np.ndarray:
    """Convert metrics to binary features: a bias term, then ``metric > threshold`` for each of their thresholds."""
    indicators = np.hstack(
        [
            np.asarray(metric)[:, None] > np.array(thresholds)
            for metric, thresholds in metrics
        ]
    )
    return np.insert(indicators, 0, True, axis=1)


def encode_labelled_sequences(
    sequences: RaggedArray, labels: np.ndarray
) -> pa.ListArray:
    """Encode sequences as ``array<binary>``. Each item is one label byte followed by one byte per feature."""
    items = np.column_stack([labels, sequences.values]).astype(np.uint8)
    return RaggedArray(
        RaggedArray.of_sizes(items.ravel(), [items.shape[1]] * len(items)).to_strings(),
        sequences.bounds,
    ).to_lists()


def deterministic_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, selected and ordered by hash so the result is reproducible."""
    normalized_hash = shiftrightunsigned(xxhash64(*df.columns), 11) / float(1 << 53)
    # Pre-filter so that the input to the final sort does not grow with the number of partitions.
    return (
        df.where(normalized_hash < 2 * max_rows / max(df.count(), 1))
        .distinct()
        .orderBy(normalized_hash)
        .limit(max_rows)
    )


def fit_crf(
    sequences_df: DataFrame,
    max_items: int,
    chunk_size: int,
    chunks_per_sequence: int = 1,
) -> LinearChainCRF:
    """Fit a CRF on at most ``max_items`` of the ``items`` produced by ``encode_labelled_sequences``.

    Sequences, identified by ``key``, are split into chunks of ``chunk_size`` items, and the chunks are sampled.
    Every ``chunks_per_sequence`` chunks are concatenated into one training sequence. If no sampled item is
    labelled as content, the model predicts content for everything.
    """
    chunk_starts = explode(sequence(lit(1), size("items"), lit(chunk_size)))
    exploded_df = sequences_df.where(size("items") > 0).withColumn(
        "start", chunk_starts
    )
    chunks = materialize(
        exploded_df.select(
            "key", "start", F.slice("items", "start", chunk_size).alias("items")
        ),
        "stretches",
    )
    sample = RaggedArray.of_lists(
        deterministic_sample(chunks.rows, max_items // chunk_size)
        .toArrow()["items"]
        .combine_chunks()
    )

    item_bytes = RaggedArray.of_strings(sample.values)
    labels = item_bytes.values[item_bytes.bounds[:-1]].astype(np.int64)
    if not labels.any():
        return LinearChainCRF(np.zeros(0), np.zeros((2, 2)))
    features = item_bytes.values.reshape(len(labels), -1)[:, 1:].astype(float)
    training_sequences = RaggedArray(
        features, np.append(sample.bounds[:-1:chunks_per_sequence], len(labels))
    )
    parameters = _minimise_lbfgs(
        negative_log_likelihood(training_sequences, labels),
        np.zeros(features.shape[1] + 4),
    )
    return LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))


Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def negative_log_likelihood(sequences: RaggedArray, labels: np.ndarray) -> Objective:
    """Build an objective that computes the regularised loss and its gradient using forward-backward.

    The parameter vector holds the feature weights followed by the transition scores.
    """
    features = sequences.values
    positions = sequences.places()
    indices_by_step = [
        np.flatnonzero(positions == position)
        for position in range(1, positions.max() + 1)
    ]
    non_initial_idx = np.flatnonzero(positions)
    observed_counts = np.append(
        labels @ features,
        np.bincount(
            2 * labels[non_initial_idx - 1] + labels[non_initial_idx], minlength=4
        ),
    )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = parameters[-4:].reshape(2, 2)
        emissions = np.outer(features @ parameters[:-4], [0, 1])
        forward = emissions.copy()
        backward = emissions.copy()
        for idx in indices_by_step:
            prev_scores = forward[idx - 1]
            forward[idx] += np.logaddexp(
                prev_scores[:, :1] + transitions[0], prev_scores[:, 1:] + transitions[1]
            )
        for idx in reversed(indices_by_step):
            next_scores = backward[idx]
            backward[idx - 1] += np.logaddexp(
                next_scores[:, :1] + transitions[:, 0],
                next_scores[:, 1:] + transitions[:, 1],
            )
        state_scores = forward + backward - emissions
        log_z = np.logaddexp(*state_scores.T)
        log_pair_marginals = (
            forward[non_initial_idx - 1, :, None]
            + transitions
            + backward[non_initial_idx, None, :]
            - log_z[non_initial_idx, None, None]
        )
        expected_counts = np.append(
            np.exp(state_scores[:, 1] - log_z) @ features,
            np.exp(log_pair_marginals).sum(axis=0),
        )
        loss = (
            log_z[positions == 0].sum()
            - observed_counts @ parameters
            + REGULARISATION * parameters @ parameters / 2
        )
        return loss, expected_counts - observed_counts + REGULARISATION * parameters

    return objective


def _minimise_lbfgs(objective: Objective, parameters: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(parameters)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step = step * scale
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )
        if -gradient @ step <= _TOLERANCE * loss:
            break
        while (trial := objective(parameters + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step = step / 2
        grad_delta = trial[1] - gradient
        history.append((step, grad_delta))
        parameters, (loss, gradient), scale = (
            parameters + step,
            trial,
            step @ grad_delta / (grad_delta @ grad_delta),
        )
    return parameters
