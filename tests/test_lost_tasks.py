"""Tests that results and row counts are unchanged when tasks fail midway and are retried."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count, count_distinct

from rooftree.models.evaluation import train_and_test
from rooftree.models.price_model import ForestConfig
from rooftree.operators.ordering import with_row_number
from rooftree.operators.samples import generate_houses
from rooftree.operators.splits import materialize_random_split
from rooftree.sources import filesystem
from rooftree.sources.scratch import checkpoint_rows, get_shared_folder
from rooftree.sources.tables import write_table
from tests.helpers import collect_multiset

N_ROWS = 2000


@pytest.fixture
def steady(spark):
    return spark.range(0, N_ROWS, numPartitions=4)


@pytest.fixture
def shaky(steady, configure):
    """Return the same ids as `steady`, with each task's first attempt failing after partial output."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost")
            yield batch

    return steady.mapInArrow(fail_first_attempt, steady.schema)


def test_rows_are_written_and_counted_exactly_once(steady, shaky, tmp_path):
    write_result = write_table(shaky, str(tmp_path))
    assert (collect_multiset(write_result.rows), write_result.n_rows) == (
        collect_multiset(steady),
        N_ROWS,
    )


def test_random_split_is_deterministic_across_retries(steady, shaky):
    assert collect_multiset(materialize_random_split(shaky)) == collect_multiset(
        materialize_random_split(steady)
    )


def test_row_numbers_have_no_gaps(shaky, as_if_large):
    assert collect_multiset(with_row_number(shaky, ["id"], "number")) == Counter(
        (i, i) for i in range(N_ROWS)
    )


def test_train_and_test_counts_sum_to_input_count(shaky):
    result = train_and_test(
        generate_houses(shaky), ForestConfig(n_trees=2, max_depth=2)
    )
    assert (result.n_train + result.n_test, result.n_dropped) == (N_ROWS, 0)


def test_checkpoints_are_written_to_shared_folder(spark, shaky):
    assert checkpoint_rows(shaky).agg(count_distinct("id"), count("*")).first() == (
        N_ROWS,
        N_ROWS,
    )
    assert spark.sparkContext.getCheckpointDir().startswith(
        filesystem.qualify_path(spark, get_shared_folder(spark))
    )
