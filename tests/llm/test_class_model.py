"""Tests for the class-based language model's scoring and word clustering quality."""

from collections import Counter
from itertools import pairwise
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rooftree.llm import queries, word_units
from rooftree.llm.class_model import fit_class_model
from rooftree.llm.word_classes import ClusteringConfig, log_likelihood
from rooftree.llm.word_units import END
from tests.helpers import as_pandas, stored
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    prose,
    words_of,
)

SMALL_CLUSTERING = ClusteringConfig(n_classes=5, min_count=2, n_endings=16, n_steps=2)


def tokenize(text):
    return [*(word.encode().lower() for word in words_of(text)), END]


def get_token_classes(model, tokens):
    return list(map(build_class_map(model, tokens).get, tokens))


def build_class_map(model, tokens):
    tokens_df = model.word_counts.sparkSession.createDataFrame(
        [(token,) for token in set(tokens)], "token binary"
    )
    return {
        bytes(token): class_id
        for token, class_id in model.classes.of(tokens_df).collect()
    }


def count_class_bigrams(sequences, n_classes):
    bigrams = np.zeros((n_classes, n_classes))
    for sequence in sequences:
        np.add.at(bigrams, ([0, *sequence[:-1]], sequence), 1)
    return bigrams


def generate_sentences(n_sentences):
    """Return word groups by part of speech, and documents that repeat a determiner-noun-verb pattern."""
    rng = Random(2)
    word_groups = [
        ["the", "a", "some"],
        ["cat", "dog", "bird", "fish"],
        ["sees", "likes", "bites"],
    ]
    return word_groups, [
        (doc_id, " ".join(map(rng.choice, word_groups * 4)))
        for doc_id in range(n_sentences)
    ]


def test_edge_case_scores_match_reference_formulas(frame, at_either_granularity):
    rows = make_edge_case_documents()
    train_sequences = [tokenize(text) for _, text in rows[::2]]
    model = fit_class_model(
        frame(DOCUMENTS_SCHEMA, rows[::2]).withColumn("count", lit(0)), SMALL_CLUSTERING
    )
    counts = Counter(token for tokens in train_sequences for token in tokens)
    get_class = build_class_map(
        model, [token for _, text in rows for token in tokenize(text)]
    ).get
    bigrams = count_class_bigrams(
        [list(map(get_class, tokens)) for tokens in train_sequences],
        SMALL_CLUSTERING.n_classes,
    )
    vocab_sizes = Counter(map(get_class, counts))
    transitions = (bigrams + 1) / (bigrams + 1).sum(axis=1, keepdims=True)
    class_totals = [
        total + vocab_sizes[class_id] + 1
        for class_id, total in enumerate(bigrams.sum(axis=0))
    ]

    expected = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        token_transitions = zip(tokens, pairwise([0, *map(get_class, tokens)]))
        score = sum(
            log10(transitions[bigram] * (counts[token] + 1) / class_totals[bigram[1]])
            for token, bigram in token_transitions
        )
        base_score = sum(log10(counts[token] + 1) for token in tokens) - len(
            tokens
        ) * log10(counts.total() + len(counts) + 1)
        n_known = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                len(tokens),
                n_known,
                base_score,
                score,
                10 ** (-score / len(tokens)),
            )
        )

    actual = model.score(
        frame(DOCUMENTS_SCHEMA, rows).withColumn("score", lit(0))
    ).collect()
    for actual_row, expected_row in zip(
        *(
            sorted(results, key=lambda row: str(row[:2]))
            for results in (actual, expected)
        ),
        strict=True,
    ):
        assert tuple(actual_row) == pytest.approx(expected_row)


def test_clustering_step_moves_words_to_max_likelihood_class(frame):
    word_groups, rows = generate_sentences(60)
    initial_model, updated_model = (
        fit_class_model(
            frame(DOCUMENTS_SCHEMA, rows),
            ClusteringConfig(n_classes=4, min_count=1, n_steps=n),
        )
        for n in (0, 1)
    )
    words = [END, *(word.encode() for group in word_groups for word in group)]
    before, after = (
        dict(zip(words, get_token_classes(model, words)))
        for model in (initial_model, updated_model)
    )

    def compute_log_likelihood(class_map):
        return log_likelihood(
            count_class_bigrams(
                [[class_map[token] for token in tokenize(text)] for _, text in rows], 4
            )
        )

    assert compute_log_likelihood(after) > compute_log_likelihood(before)
    for word in (word for word in words if after[word] != before[word]):
        assert after[word] == max(
            (1, 2, 3),
            key=lambda class_id: compute_log_likelihood(before | {word: class_id}),
        )


def test_recovers_parts_of_speech_regardless_of_partitioning(frame):
    word_groups, rows = generate_sentences(200)
    config = ClusteringConfig(n_classes=4, min_count=1, n_steps=6)
    model, reversed_model = (
        fit_class_model(frame(DOCUMENTS_SCHEMA, input_rows), config)
        for input_rows in (rows, rows[::-1])
    )
    group_classes = [
        set(get_token_classes(model, [word.encode() for word in group]))
        for group in word_groups
    ]
    assert sorted(map(sorted, group_classes)) == [[1], [2], [3]]
    assert np.array_equal(
        model.classes.held.class_of, reversed_model.classes.held.class_of
    )


def test_clusters_words_by_context_in_large_vocabulary(frame):
    # Two groups of synthetic words share a suffix, so only their context distinguishes them.
    word_groups = {
        prefix: [f"{prefix}{i}ing" for i in range(20)] + [f"{prefix * 40}ing"]
        for prefix in "ab"
    }
    rows = [
        (0, f"before-{prefix} {word} after-{prefix}")
        for prefix, words in word_groups.items()
        for word in words
    ] * 2
    rows += [(0, f"common{i}") for i in range(17_000)] * 3
    model = fit_class_model(
        frame(DOCUMENTS_SCHEMA, rows),
        ClusteringConfig(n_classes=12, min_count=2, n_steps=2),
    )
    class_counts = [
        Counter(get_token_classes(model, [word.encode() for word in words]))
        for words in word_groups.values()
    ]
    for group_counts, other_counts in (class_counts, class_counts[::-1]):
        ((majority_class, n_words),) = group_counts.most_common(1)
        assert (
            n_words > 0.8 * group_counts.total() and majority_class not in other_counts
        )


def test_joined_vocabulary_matches_in_memory_classes_and_scores(
    frame, monkeypatch, at_either_size
):
    rng = Random(3)
    rows = [(i % 7 or None, prose(rng, 150)) for i in range(12)]
    docs_df = frame(
        DOCUMENTS_SCHEMA,
        [*rows, rows[0], rows[1], (1, None), (1, ""), (2, f"{'lo' * 30} " * 5)],
    )
    in_memory_model = fit_class_model(docs_df, SMALL_CLUSTERING)
    monkeypatch.setattr(word_units, "HELD_WORDS", 12)
    monkeypatch.setattr(word_units, "_MAX_SIEVE_BYTES", 64)
    joined_model = fit_class_model(docs_df, SMALL_CLUSTERING)
    assert joined_model.classes.held.units.n_stored > 100

    tokens = [
        b"unseen",
        *(token for row in docs_df.collect() for token in tokenize(row.text)),
    ]
    assert build_class_map(joined_model, tokens) == build_class_map(
        in_memory_model, tokens
    )
    assert np.array_equal(joined_model.classes.bigrams, in_memory_model.classes.bigrams)
    scores = [
        sorted(row.score for row in model.score(docs_df).collect())
        for model in (joined_model, in_memory_model)
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_model_fitted_on_empty_input_can_score(frame):
    model = fit_class_model(frame(DOCUMENTS_SCHEMA, []), SMALL_CLUSTERING)
    assert model.score(frame(DOCUMENTS_SCHEMA, [])).collect() == []
    (row,) = model.score(frame(DOCUMENTS_SCHEMA, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and row.perplexity == pytest.approx(5)


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores_pdf = as_pandas(queries.language_model_scores(spark, sample_dir))
    docs_pdf = stored(sample_dir, "documents")
    assert sorted(scores_pdf.doc_id) == sorted(docs_pdf.doc_id)
    assert list(scores_pdf.held_out) == [
        crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores_pdf.doc_id
    ]
    train_pdf = scores_pdf[~scores_pdf.held_out]
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert (
        set(scores_pdf.train_tokens)
        == {train_pdf.n_tokens.sum()}
        == {train_pdf.n_known.sum()}
    )
    assert held_out_pdf.n_known.sum() < held_out_pdf.n_tokens.sum()
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.85
