"""Tests that quality counts are exact and the line model separates prose from junk on unseen data."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from rooftree.llm import queries
from rooftree.llm.line_quality import drop_low_quality, fit_line_model, score_quality
from rooftree.sources.reports import create_report_df
from rooftree.sources.tables import read_table
from tests.helpers import as_pandas, collect_multiset, stored
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    prose,
    words_of,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def junk(random, n_words):
    """Generate low-quality text by replacing the spaces in prose with symbol noise."""
    return prose(random, n_words).replace(" ", random.choice([" | ", "### ", "!! "]))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(8)
    docs = [(doc_id, (prose if doc_id % 3 else junk)(rng, 150)) for doc_id in range(90)]
    labels = [
        *((doc_id, int(doc_id % 3 > 0)) for doc_id in range(95)),
        (1, None),
        (None, 1),
        (2, 1),
    ]
    return fit_line_model(
        create_report_df(spark, [*docs, (91, None)], DOCUMENTS_SCHEMA),
        create_report_df(spark, labels, LABELS_SCHEMA),
    )


def test_counts_match_reference_for_edge_cases_and_thresholds(
    frame, model, at_either_granularity
):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words,
        unique_words[1:],
        ["x"] * 25 + unique_words[:25],
        ["x"] * 26 + unique_words[:24],
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(map(" ".join, boundary_cases)),
        (7, "a b c\n \n \na b c\na b c\r\n<é>\n<é>"),
    ]
    docs_df = frame(DOCUMENTS_SCHEMA, rows).withColumns(
        {"N_WORDS": lit("stale"), "fields": lit(5)}
    )
    expected = Counter((doc_id, *reference_counts(text), 5) for doc_id, text in rows)
    scored_df = score_quality(docs_df, model)
    assert (
        collect_multiset(scored_df.select("doc_id", *COUNT_COLUMNS, "fields"))
        == expected
    )
    assert scored_df.where("kept AND base_failed").count() == 0


def test_filters_documents_by_content_line_ratio(frame, model):
    rng = Random(9)
    mostly_good, mostly_bad = (
        f"{prose(rng, n)}\n{junk(rng, 162 - n)}" for n in (135, 27)
    )
    docs_df = frame(
        DOCUMENTS_SCHEMA,
        [(1, mostly_good), (2, mostly_bad), (1, mostly_good), (3, None)],
    )
    labels = dict(
        score_quality(docs_df, model).select("doc_id", "content_lines").collect()
    )
    assert labels == {1: [True] * 5 + [False], 2: [True] + [False] * 5, 3: []}
    assert collect_multiset(
        drop_low_quality(docs_df.withColumn("kept", lit(0)), model)
    ) == {(1, mostly_good, 0): 2}


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_only_base_rules_apply_without_positive_examples(frame, labels):
    docs_df = frame(DOCUMENTS_SCHEMA, [(1, junk(Random(10), 80)), (2, "short")])
    untrained_model = fit_line_model(docs_df, frame(LABELS_SCHEMA, labels))
    assert collect_multiset(
        drop_low_quality(docs_df, untrained_model).select("doc_id")
    ) == {(1,): 1}
    assert score_quality(frame(DOCUMENTS_SCHEMA, []), untrained_model).collect() == []


def test_predicts_held_out_labels_of_sample_documents(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    labels_df = read_table(spark, sample_dir, "labels")
    trained_model = fit_line_model(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_pdf = as_pandas(
        score_quality(docs_df, trained_model)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .drop("text")
    )
    base_passed_pdf = held_out_pdf[~held_out_pdf.base_failed]
    assert base_passed_pdf[base_passed_pdf.quality == 1].kept.mean() > 0.99
    assert base_passed_pdf[base_passed_pdf.quality == 0].kept.mean() < 0.1


def test_query_counts_match_reference_for_all_sample_documents(spark, sample_dir):
    expected = Counter(
        (doc.doc_id, *reference_counts(doc.text))
        for doc in stored(sample_dir, "documents").itertuples()
    )
    assert (
        collect_multiset(
            queries.quality_verdicts(spark, sample_dir).select("doc_id", *COUNT_COLUMNS)
        )
        == expected
    )
