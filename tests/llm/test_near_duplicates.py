"""Tests that near-duplicate clusters match a brute-force all-pairs alignment."""

from collections import Counter
from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rooftree.llm import alignment, candidates, near_duplicates, queries
from rooftree.llm.graphs import ROOTS_SCHEMA, merge_components
from rooftree.llm.near_duplicates import classify_duplicates, drop_near_duplicates
from rooftree.llm.order_minhash import OrderMinHash
from rooftree.sources.scratch import materialize
from tests.helpers import collect_multiset, stored
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    prose,
    words_of,
)


def get_shingles(text):
    words = words_of((text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]


def lcs_length(left, right):
    codes = {item: code for code, item in enumerate(right)}
    right_codes = np.array([codes[item] for item in right])
    dp_row = np.zeros(len(right) + 1, int)
    for item in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right_codes == codes.get(item, -1)))
        )
    return dp_row[-1]


def is_similar_reference(left, right):
    n_matches = lcs_length(left, right)
    return 5 * n_matches >= 4 * (len(left) + len(right) - n_matches)


def compute_expected_clusters(rows):
    """Map each document ID to the smallest ID in its cluster. Skip alignment for pairs with too few shared shingles."""
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    counts = {doc_id: Counter(sequence) for doc_id, sequence in shingles.items()}
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    for shorter_id, longer_id in combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        min_overlap = 0.8 * len(shingles[longer_id]) - 1e-9
        if len(shingles[shorter_id]) < min_overlap or counts[
            shorter_id
        ].keys().isdisjoint(counts[longer_id]):
            continue
        if (
            counts[shorter_id] & counts[longer_id]
        ).total() >= min_overlap and is_similar_reference(
            shingles[shorter_id], shingles[longer_id]
        ):
            min_root, max_root = sorted(
                (cluster_ids[shorter_id], cluster_ids[longer_id])
            )
            cluster_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in cluster_ids.items()
            }
    return cluster_ids


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"new{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build copies above and below the similarity threshold, a chain of edits, reordered texts and a shared passage."""
    rng = Random(3)
    original = prose(rng, 150)
    revision = prose(rng, 120)
    shared_passage = prose(rng, 80)
    texts = [apply_random_edits(rng, original, rng.randint(0, 7)) for _ in range(70)]
    for _ in range(25):
        revision = apply_random_edits(rng, revision, 2)
        texts.append(revision)
    sections = [prose(rng, 100) for _ in range(3)]
    texts += [
        apply_random_edits(rng, " ".join(rng.sample(sections, 3)), 1) for _ in range(18)
    ]
    texts += [f"{shared_passage} {prose(rng, 25)}" for _ in range(20)]
    texts += ["again " * n_words for n_words in (50, 55, 100)]
    rng.shuffle(texts)
    return list(enumerate(texts))


SEQUENCES = st.lists(st.integers(0, 3), max_size=40)


@settings(max_examples=400, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 30))
def test_banded_alignment_is_exact_within_max_gaps(left, right, extra_gaps):
    max_gaps = abs(len(left) - len(right)) + extra_gaps
    optimal = lcs_length(left, right)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_ROWS_PER_STRIP", 3)
        actual = alignment.count_banded_matches(
            np.array(left), np.array(right), max_gaps
        )
        assert alignment.are_similar(
            np.array(left), np.array(right), 0.8
        ) == is_similar_reference(left, right)
    assert (
        actual == optimal
        if len(left) + len(right) - 2 * optimal <= max_gaps
        else actual <= optimal
    )


def test_signatures_are_sensitive_to_order_and_repetition(frame):
    rng = Random(4)
    first, second = prose(rng, 300), prose(rng, 300)
    texts = [
        f"{first} {second}",
        f"{first}\n{second}".upper(),
        f"{second} {first}",
        f"{first} {second} " * 2,
    ]
    signatures_col = OrderMinHash(n_signatures=400).sketch("text")["signatures"]
    baseline, *variants = (
        np.array(row[0])
        for row in frame(DOCUMENTS_SCHEMA, enumerate(texts))
        .select(signatures_col)
        .collect()
    )
    uppercase_similarity, swapped_similarity, doubled_similarity = (
        np.mean(baseline == variant) for variant in variants
    )
    assert (
        uppercase_similarity == 1
        and 0.15 < swapped_similarity < 0.35
        and 0.05 < doubled_similarity < 0.2
    )


@pytest.mark.parametrize(
    "crowded", [False, True], ids=["as it is", "small tiles that must select"]
)
def test_clusters_match_brute_force(frame, as_if_large, monkeypatch, crowded):
    if crowded:
        first, second, last = candidates.SWEEPS
        monkeypatch.setattr(candidates, "TEXTS_PER_BLOCK", 4)
        monkeypatch.setattr(
            near_duplicates, "SWEEPS", (first, replace(second, max_doubtful=0), last)
        )
    rows = make_near_duplicate_corpus()
    expected = compute_expected_clusters(rows)
    assert 30 < len(set(expected.values())) < 90
    clusters_df = classify_duplicates(frame(DOCUMENTS_SCHEMA, rows)).select(
        "doc_id", "class_id", "kept"
    )
    assert collect_multiset(clusters_df) == Counter(
        (doc_id, root, doc_id == root) for doc_id, root in expected.items()
    )


def test_keeps_one_row_per_cluster_for_edge_case_documents(frame):
    rows = make_edge_case_documents()
    originals = [*rows[:15], rows[-1]]
    longest_text = max((text or "" for _, text in rows), key=len)
    rows.append((99, apply_random_edits(Random(5), longest_text, 300)))
    docs_df = frame(DOCUMENTS_SCHEMA, rows).withColumns(
        {"digest": lit(1), "Keeper": lit(2), "node": lit(3)}
    )
    # IDs 1 to 3 are empty, so they duplicate ID 0. The text of ID 13 also appears under the smaller ID 3.
    expected = [row for row in originals if row[0] not in (1, 2, 3, 13)] + [
        (3, rows[13][1])
    ]
    assert collect_multiset(drop_near_duplicates(docs_df)) == Counter(
        (*row, 1, 2, 3) for row in expected
    )


def test_empty_input_returns_no_rows(frame):
    assert classify_duplicates(frame(DOCUMENTS_SCHEMA, [])).collect() == []


def test_long_shuffled_path_merges_into_one_component(frame):
    path = Random(6).sample(range(60), 60)
    edges = materialize(
        frame(
            "high bigint, low bigint",
            [(max(pair), min(pair)) for pair in zip(path, path[1:])],
        ),
        "l",
    )
    assert collect_multiset(
        merge_components(frame(ROOTS_SCHEMA, []), edges)
    ) == Counter((node, 0) for node in range(1, 60))


def test_sample_document_clusters_match_brute_force(spark, sample_dir):
    docs = stored(sample_dir, "documents")
    cluster_ids = dict(
        queries.duplicate_classes(spark, sample_dir)
        .select("doc_id", "class_id")
        .collect()
    )
    assert cluster_ids == compute_expected_clusters(zip(docs.doc_id, docs.text))
    assert len(set(cluster_ids.values())) < docs.text.nunique()
