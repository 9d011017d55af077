"""Tests that CRF decoding and training loss match brute-force enumeration of all label sequences."""

from itertools import product

import numpy as np
import pytest

from rooftree.llm.crf import (
    REGULARISATION,
    LinearChainCRF,
    deterministic_sample,
    negative_log_likelihood,
)
from rooftree.llm.ragged import RaggedArray
from tests.helpers import collect_multiset

SIZES = [3, 0, 1, 7, 2]


def compute_path_scores(features, parameters):
    emissions = features @ parameters[:-4]
    transitions = parameters[-4:].reshape(2, 2)
    paths = product((0, 1), repeat=len(features))
    return {
        path: emissions @ path
        + sum(transitions[label_pair] for label_pair in zip(path, path[1:]))
        for path in paths
    }


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_best_path(seed):
    rng = np.random.default_rng(seed)
    sequences = RaggedArray.of_sizes(rng.random((13, 4)), SIZES)
    parameters = rng.normal(size=8)
    best_paths = [
        max((scores := compute_path_scores(sequences[i], parameters)), key=scores.get)
        for i in range(len(sequences))
    ]
    decoded = LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2)).decode(
        sequences
    )
    assert decoded.tolist() == [label for path in best_paths for label in path]


def test_loss_and_gradient_match_numerical_reference():
    rng = np.random.default_rng(0)
    sequences = RaggedArray.of_sizes(rng.random((13, 4)), SIZES)
    parameters = rng.normal(size=8)
    labels = RaggedArray(rng.integers(0, 2, 13), sequences.bounds)
    expected_loss = REGULARISATION * parameters @ parameters / 2
    for i in range(len(sequences)):
        scores = compute_path_scores(sequences[i], parameters)
        expected_loss += (
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(labels[i])]
        )

    objective = negative_log_likelihood(sequences, labels.values)
    loss, gradient = objective(parameters)
    assert loss == pytest.approx(expected_loss)
    numerical_gradient = [
        (objective(parameters + delta)[0] - loss) / 1e-6 for delta in 1e-6 * np.eye(8)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample = collect_multiset(deterministic_sample(spark.range(5000), 100))
    assert sample.total() == 100 and sample == collect_multiset(
        deterministic_sample(spark.range(5000).repartition(7), 100)
    )
    assert deterministic_sample(spark.range(60), 100).count() == 60
