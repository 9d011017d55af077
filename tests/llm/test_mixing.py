"""Tests that per-source targets follow capped water-filling and that sampling meets them."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from rooftree.llm import queries
from rooftree.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources, plan_mix
from tests.helpers import collect_multiset, get_physical_plan, stored
from tests.llm.samples import words_of

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def corpus():
    """Build a corpus with one large source, several that hit the epoch cap in turn, one with no words, and edge cases."""
    rng = Random(7)
    doc_counts = {"big": 400, "Mid": 60, "é": 25, "": 9, None: 14, "tiny": 1, "z": 40}
    sources = [source for source, n_docs in doc_counts.items() for _ in range(n_docs)]
    rows = [
        (doc_id, source, "w\t" * rng.randint(1, 40))
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[0],
        (None, "big", "x y"),
        (1, "big", None),
        (2, "blank", ""),
        (3, "big", "long " * 3000),
    ]


def compute_expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights, targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = sum(source_sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped_targets = {
            source: 3 * source_sizes[source]
            for source in uncapped_weights
            if shares[source] > 3 * source_sizes[source]
        }
        if not capped_targets:
            return targets | shares
        targets |= capped_targets
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped_targets
        }


def assert_plan_meets_targets(plan_rows, input_rows):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for (_, source, text), n_copies in Counter(input_rows).items():
        source_sizes[source] += n_copies * len(words_of(text))
        max_doc_sizes[source] = max(
            max_doc_sizes[source], n_copies * len(words_of(text))
        )
    targets = compute_expected_targets(source_sizes)
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (row[0], len(words_of(row[2]))) for row in input_rows
    )
    for row in plan_rows:
        assert row.source_size == source_sizes[
            row.source
        ] and row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and row.copies <= 3
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )


def test_edge_case_sources_meet_targets(frame, at_either_size):
    docs_df = frame(DOCUMENTS_SCHEMA, corpus()).withColumns(
        {"size": lit(-1), "key": lit(0)}
    )
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)))
    assert_plan_meets_targets(plan_df.collect(), corpus())
    assert "Python" not in get_physical_plan(plan_df)


def test_sampling_matches_plan_and_depends_on_seed_not_partitioning(frame):
    rows = corpus()[:-5]
    docs_df = frame(DOCUMENTS_SCHEMA, rows).withColumns(
        {"key": lit(1), "QUOTA": lit(2)}
    )
    weights_df = assign_cyclic_weights(docs_df, (1, 2, 3))
    copies_by_id = dict(
        plan_mix(docs_df, weights_df).select("doc_id", "copies").collect()
    )
    mixed_rows = collect_multiset(mix_sources(docs_df.repartition(7), weights_df))
    assert mixed_rows == +Counter({(*row, 1, 2): copies_by_id[row[0]] for row in rows})
    assert mixed_rows != collect_multiset(
        mix_sources(docs_df, weights_df, MixConfig(seed=1))
    )


def test_unreachable_budget_caps_weighted_sources_at_max_epochs(frame):
    docs_df = frame(
        DOCUMENTS_SCHEMA,
        [(1, "a", "x y"), (2, "b", "x y z " * 9), (3, "c", "x"), (4, "d", "x")],
    )
    weights_df = frame(
        WEIGHTS_SCHEMA, [("a", 1.0), ("c", 0.0), ("d", None), ("absent", 5.0)]
    )
    plan_df = plan_mix(docs_df, weights_df, MixConfig(max_epochs=2))
    assert collect_multiset(plan_df.select("doc_id", "target", "copies")) == Counter(
        [(1, 4, 2), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_samples_nothing_when_corpus_has_no_words(frame, rows):
    docs_df = frame(DOCUMENTS_SCHEMA, rows)
    assert collect_multiset(
        plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,))).select(
            "target", "taken"
        )
    ) == Counter([(0.0, 0)] * len(rows))


def test_source_mix_query_meets_targets_on_sample_documents(spark, sample_dir):
    docs = stored(sample_dir, "documents")
    assert_plan_meets_targets(
        queries.source_mix(spark, sample_dir).collect(),
        list(zip(docs.doc_id, docs.source, docs.text)),
    )
