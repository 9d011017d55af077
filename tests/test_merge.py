"""Tests for merge operators against a list-based reference implementation."""

from collections import Counter
from random import Random

import pytest

from rooftree.errors import MissingColumnsError
from rooftree.operators.merge import (
    is_retained_after_batch,
    compute_row_validity_ranges,
    union_tables,
    upsert,
    upsert_newest_batch,
)
from rooftree.operators.merge_audit import build_change_log
from tests.helpers import collect_multiset, reference_upsert

TABLE_SCHEMA = "id bigint, value string"
BATCHES_SCHEMA = f"{TABLE_SCHEMA}, batch_no int"


def make_random_rows(rng, n_rows):
    return [
        (rng.choice([None, 0, 0, rng.randrange(30)]), rng.choice([None, "a", "b"]))
        for _ in range(n_rows)
    ]


@pytest.mark.parametrize(
    ("table", "updates", "merged"),
    [
        pytest.param(
            [(1, "a"), (1, "a"), (2, "b"), (2, "x")],
            [(2, "c")],
            [(1, "a"), (2, "c")],
            id="old repeats go",
        ),
        pytest.param(
            [(1, "a")],
            [(1, "c"), (1, "c")],
            [(1, "c"), (1, "c")],
            id="new repeats stay",
        ),
        pytest.param(
            [(None, "a"), (None, "a")],
            [(None, "a")],
            [(None, "a"), (None, "a")],
            id="null never matches",
        ),
        pytest.param([], [(9, "z")], [(9, "z")], id="insert"),
        pytest.param([(1, "a"), (1, "a")], [], [(1, "a")], id="no updates"),
    ],
)
def test_upsert_semantics(frame, table, updates, merged):
    assert collect_multiset(
        upsert(frame(TABLE_SCHEMA, table), frame(TABLE_SCHEMA, updates))
    ) == Counter(merged)


@pytest.mark.parametrize("seed", range(3))
def test_upsert_matches_subtract_then_union(frame, at_either_size, seed):
    rng = Random(seed)
    table = frame(TABLE_SCHEMA, make_random_rows(rng, 100))
    updates = frame(TABLE_SCHEMA, make_random_rows(rng, 1 + 10 * seed))
    expected = table.subtract(table.join(updates.select("id"), "id")).union(updates)
    assert collect_multiset(
        upsert(table, updates.select("value", "id"))
    ) == collect_multiset(expected)


def test_upsert_handles_updates_much_larger_than_target(frame, at_either_size):
    table = make_random_rows(Random(0), 40)
    updates = [
        (None, "a"),
        *[(0, "hot")] * 500,
        *((key, "new") for key in range(1, 3000, 2)),
    ]
    assert collect_multiset(
        upsert(frame(TABLE_SCHEMA, table), frame(TABLE_SCHEMA, updates))
    ) == Counter(reference_upsert(table, updates))


def test_validity_ranges_reconstruct_snapshot_after_each_batch(frame, at_either_size):
    rng = Random(0)
    table = make_random_rows(rng, 100)
    batches = {batch_no: make_random_rows(rng, 25) for batch_no in (-(2**31), 0, 4, 5)}
    updates = frame(
        BATCHES_SCHEMA,
        [(*row, batch_no) for batch_no, rows in batches.items() for row in rows],
    )
    validity_ranges = compute_row_validity_ranges(frame(TABLE_SCHEMA, table), updates)
    for batch_no, rows in batches.items():
        table = reference_upsert(table, rows)
        assert collect_multiset(
            validity_ranges.where(is_retained_after_batch(batch_no)).select(
                "id", "value"
            )
        ) + Counter(rows) == Counter(table)


def test_late_arriving_batch_does_not_overwrite_newer_rows(frame):
    table = frame(
        BATCHES_SCHEMA, [(1, "new", 5), (2, "stored", None), (3, "stored", None)]
    )
    updates = frame(
        BATCHES_SCHEMA,
        [(1, "late", 2), (1, "new", 5), (1, "also new", 5), (2, "late", 2)],
    )
    expected = [(1, "new", 5), (1, "also new", 5), (2, "late", 2), (3, "stored", None)]
    assert collect_multiset(upsert_newest_batch(table, updates)) == Counter(expected)


def test_change_log_reports_recombined_values_as_update_without_changed_columns(frame):
    schema = "id bigint, a int, b int"
    table = frame(schema, [(1, 1, 1), (1, 2, 2), (2, None, 1), (3, 1, None)])
    updates = frame(
        schema,
        [
            (1, 1, 2),
            (1, 2, 1),
            (2, None, 1),
            (2, None, 1),
            (3, 1, 1),
            (4, 1, 1),
            (None, 1, 1),
        ],
    )
    assert sorted(map(tuple, build_change_log(table, updates).collect())) == [
        (1, "update", 2, 2, []),
        (2, "unchanged", 1, 2, []),
        (3, "update", 1, 1, ["b"]),
        (4, "insert", 0, 1, []),
    ]


def test_rejects_inputs_with_missing_columns(frame):
    table = frame(TABLE_SCHEMA, [])
    with pytest.raises(MissingColumnsError, match="value"):
        upsert(table, table.drop("value"))
    with pytest.raises(MissingColumnsError, match="narrow"):
        union_tables({"wide": table, "narrow": table.drop("value")}, table.columns)
