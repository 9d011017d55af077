"""Tests for scaled sketches: hash selection, merging and containment estimation."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from rooftree.llm.fingerprints import (
    containment_with_fallback,
    containment,
    containment_in_corpus,
    compute_fingerprint,
    fingerprint_containment,
    merge_sketches,
    with_fingerprints,
)
from tests.llm.samples import DOCUMENTS_SCHEMA, make_edge_case_documents, prose
from tests.llm.test_near_duplicates import get_shingles


def test_sketch_contains_exactly_the_hashes_below_threshold(
    frame, at_either_granularity
):
    rows = make_edge_case_documents()
    docs_df = frame(DOCUMENTS_SCHEMA, rows).withColumns(
        {"Sketch": lit(0), "whole": compute_fingerprint("text", 1)["sketch"]}
    )
    result = with_fingerprints(docs_df).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        assert len(row.whole) == len(set(get_shingles(row.text)))
        assert row.sketch == sorted(value for value in row.whole if value < 2**60)
    distinct_pairs = {
        (tuple(get_shingles(row.text)), row.fingerprint) for row in result
    }
    assert (
        len(distinct_pairs)
        == len({shingles for shingles, _ in distinct_pairs})
        == len({row.fingerprint for row in result})
    )


def test_containment_detects_passage_in_100x_longer_text(frame):
    rng = Random(13)
    passage = prose(rng, 400)
    unrelated = prose(rng, 400)
    long_text = f"{prose(rng, 20_000)} {passage} {prose(rng, 20_000)}"
    texts_df = frame(
        "passage string, other string, book string", [(passage, unrelated, long_text)]
    )
    sketches_df = texts_df.select(
        *(compute_fingerprint(name)["sketch"].alias(name) for name in texts_df.columns)
    )
    passage_score, unrelated_score, reverse_score, merged_score = sketches_df.select(
        containment("passage", "book"),
        containment("other", "book"),
        containment("book", "passage"),
        containment(merge_sketches("passage", "other"), "book"),
    ).first()
    assert (passage_score, unrelated_score) == (1, 0)
    assert reverse_score == pytest.approx(
        0.01, abs=0.004
    ) and merged_score == pytest.approx(0.5, abs=0.15)


def test_empty_sketches_match_only_equivalent_texts(frame):
    pairs_df = frame(
        "one string, other string", [(None, ""), ("a b", "A  b"), ("a b", "a c")]
    )
    fingerprints_df = pairs_df.select(
        *(compute_fingerprint(name, 1e-9).alias(name) for name in pairs_df.columns)
    )
    assert [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_containment(col("one"), col("other"))
        ).collect()
    ] == [1, 1, 0]


@pytest.mark.parametrize("fraction", [1 / 8, 1e-9])
def test_fallback_detects_short_texts_and_small_overlaps(
    frame, at_either_granularity, fraction
):
    rng = Random(15)
    words = prose(rng, 2000).split()
    long_text = " ".join(words)
    rows = [
        (" ".join(words[start : start + 10]), long_text) for start in range(0, 300, 10)
    ]
    rows += [
        (" ".join(words[:size]), " ".join(words[: size // 2])) for size in range(10, 60)
    ]
    rows += [(None, ""), ("a b", "A  b"), ("a b", "a c"), (long_text, prose(rng, 500))]
    overlaps = [(long_text, " ".join(words[start : start + 5])) for start in range(20)]
    pairs_df = frame("one string, other string", [*rows, *overlaps])
    pairs_df = pairs_df.withColumns(
        {
            f"{name}_sketch": compute_fingerprint(name, fraction)["sketch"]
            for name in pairs_df.columns
        }
    )
    result = pairs_df.select(
        "one", "other", containment_with_fallback(*map(col, pairs_df.columns))
    ).collect()
    scores = {(left, right): score for left, right, score in result}
    for left, right in rows:
        left_shingles = set(get_shingles(left))
        assert scores[left, right] == len(
            left_shingles & set(get_shingles(right))
        ) / len(left_shingles)
    assert all(scores[pair] > 0 for pair in overlaps)


def test_containment_in_corpus(frame, at_either_size):
    rng = Random(14)
    first, second, unseen = (prose(rng, 104) for _ in range(3))
    corpus_df = with_fingerprints(
        frame(DOCUMENTS_SCHEMA, [(1, first), (2, second), (3, second)]), 1
    )
    rows = [
        *((doc_id, first) for doc_id in range(30)),
        (None, second),
        (None, unseen),
        (50, unseen),
    ]
    docs_df = with_fingerprints(frame(DOCUMENTS_SCHEMA, rows), 1).select(
        "doc_id", "sketch"
    )
    docs_df = docs_df.unionByName(
        frame("doc_id bigint, sketch array<bigint>", [(60, [])])
    )
    expected = [
        *((doc_id, 100, 1) for doc_id in range(30)),
        (None, 200, 0.5),
        (50, 100, 0),
        (60, 0, None),
    ]
    assert Counter(
        map(tuple, containment_in_corpus(docs_df, corpus_df).collect())
    ) == Counter(expected)


def test_empty_input_returns_no_rows(frame):
    assert with_fingerprints(frame(DOCUMENTS_SCHEMA, [])).collect() == []
