"""Tests that results are unchanged when tasks fail partway through and are retried."""

from random import Random

import pytest
from pyspark import TaskContext

from rooftree.llm.mixing import assign_cyclic_weights, mix_sources
from rooftree.llm.near_duplicates import drop_near_duplicates
from rooftree.llm.pretokens import resolve_vocabulary_path
from rooftree.llm.queries import TOKENIZER_FILE
from rooftree.llm.quote_threads import thread_messages
from rooftree.llm.token_counts import count_tokens
from tests.helpers import collect_multiset
from tests.llm.samples import prose

OPERATORS = {
    "near duplicates": drop_near_duplicates,
    "mixing": lambda docs_df: mix_sources(
        docs_df, assign_cyclic_weights(docs_df, (1, 2))
    ),
    "token counts": lambda docs_df: count_tokens(
        docs_df, resolve_vocabulary_path(TOKENIZER_FILE)
    ),
    "threading": lambda docs_df: thread_messages(
        docs_df.toDF("turn", "text", "conv_id").selectExpr("*", "'user' AS role")
    ),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retries_do_not_change_results(frame, configure, operator):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})

    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost")
            yield batch

    rows = [
        (doc_id, f"{prose(Random(doc_id % 30), 80)} {doc_id % 45}", "ab"[doc_id % 2])
        for doc_id in range(100)
    ]
    docs_df = frame("doc_id bigint, text string, source string", rows)
    assert collect_multiset(
        operator(docs_df.mapInArrow(fail_on_first_attempt, docs_df.schema))
    ) == collect_multiset(operator(docs_df))
