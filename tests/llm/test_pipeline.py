"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from rooftree.llm.bpe import read_ranks
from rooftree.llm.pretokens import resolve_vocabulary_path
from rooftree.llm.queries import RANKS_FILE
from rooftree.sources.tables import read_table, table_path, write_table
from tests.llm.samples import prose
from tests.llm.test_line_quality import LABELS_SCHEMA, junk

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_pipeline_filters_deduplicates_mixes_and_encodes(spark, frame, tmp_path):
    rng, data_dir = Random(17), str(tmp_path)
    clean_texts = {
        doc_id: prose(rng, 30_000 if doc_id == 9 else 300)
        for doc_id in [*range(40), None]
    }
    low_quality_texts = {doc_id: junk(rng, 200) for doc_id in range(100, 120)} | {
        120: None,
        121: "",
        122: "echo " * 99,
    }
    duplicates = [
        (0, clean_texts[0]),
        (200, clean_texts[1]),
        (201, f"{clean_texts[2]} The end."),
    ]
    texts = [*clean_texts.items(), *low_quality_texts.items(), *duplicates]
    rows = [
        (doc_id, text, None, None if doc_id == 3 else "web", None)
        for doc_id, text in texts
    ]
    conflicting_columns = dict.fromkeys(
        ["kept", "digest", "size", "copies", "ids"], lit(1)
    )
    write_table(
        frame(DOCUMENTS_SCHEMA, rows).withColumns(conflicting_columns),
        table_path(data_dir, "documents"),
    )
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(0, 120, 2)]
    write_table(frame(LABELS_SCHEMA, labels), table_path(data_dir, "labels"))

    results = [read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            write_table(stage(spark, results[-1], data_dir), str(tmp_path / name)).rows
        )
    _, filtered, deduplicated, mixed, encoded = (
        Counter(row.doc_id for row in df.collect()) for df in results
    )

    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    assert filtered == Counter([*clean_texts, 0, 200, 201]) and deduplicated == Counter(
        list(clean_texts)
    )
    assert mixed[3] == 3 and set(mixed) <= set(clean_texts) and encoded == mixed
    pieces = read_ranks(resolve_vocabulary_path(RANKS_FILE))
    output_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert Counter(row.doc_id for row in output_rows) == mixed
    assert all(
        b"".join(pieces[token_id] for token_id in row.ids).decode()
        == clean_texts[row.doc_id]
        for row in output_rows
    )


def test_empty_input_returns_no_rows(spark, frame, tmp_path):
    write_table(frame(DOCUMENTS_SCHEMA, []), table_path(str(tmp_path), "documents"))
    write_table(frame(LABELS_SCHEMA, []), table_path(str(tmp_path), "labels"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_does_not_overwrite_existing_output(spark, tmp_path, capsys):
    existing_file = tmp_path / "output" / "notes.txt"
    existing_file.parent.mkdir()
    existing_file.write_text("keep me")
    with pytest.raises(SystemExit):
        corpus_pipeline.main([str(tmp_path / "tables"), str(existing_file.parent)])
    assert (
        "exists already" in capsys.readouterr().err
        and existing_file.read_text() == "keep me"
    )
