"""Tests for OCR recognisers and their inference, evaluation and training jobs."""

import sys
from collections import Counter
from itertools import zip_longest

import pytest

from rooftree.config import JobConfig
from rooftree.errors import UnreadableObject
from rooftree.models.recognisers import CommandRecogniser, GlyphRecogniser, learn_glyphs
from rooftree.operators.extraction import extract_text, extract_text_per_content
from rooftree.operators.word_index import find_scans
from rooftree.plans.ocr import build_word_index, run_ocr, train_recogniser
from rooftree.queries import texts
from rooftree.queries.sql_parts import READINGS_SQL
from rooftree.sources.tables import read_table
from tests.helpers import TYPEFACE, collect_multiset, render_bitmap, stored, write_files
from tests.statements import connect_duckdb

# Fake OCR engine that echoes its input in uppercase and rejects bitmaps.
UPPERCASE_ENGINE = CommandRecogniser(
    [
        sys.executable,
        "-c",
        "t = open(0, 'rb').read(); assert t[:2] != b'P4', 'a bitmap'; print(t.decode().upper())",
    ]
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_expected_and_ocr_lines(data_dir):
    """Yield the path and (expected, OCR) line pairs for each transcript of a readable scan."""
    query = f"FROM scan_transcripts JOIN ({READINGS_SQL}) USING (path) WHERE transcript NOT NULL"
    for path, transcript, ocr_lines in connect_duckdb(data_dir).sql(query).fetchall():
        yield path, list(
            zip_longest(transcript.upper().split("\n"), ocr_lines, fillvalue="")
        )


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def test_character_error_rate(spark, data_dir):
    totals = {}
    for path, pairs in load_expected_and_ocr_lines(data_dir):
        counts = (
            1,
            sum(len(expected_line) for expected_line, _ in pairs),
            sum(edit_distance(*pair) for pair in pairs),
        )
        totals[path] = [
            total + count for total, count in zip(totals.get(path, [0, 0, 0]), counts)
        ]
    expected = [
        (path, n, chars, edits, edits / chars if chars else None)
        for path, (n, chars, edits) in totals.items()
    ]
    assert collect_multiset(texts.ocr_error_rate(spark, data_dir)) == Counter(expected)


def test_confusion_matrix(spark, data_dir):
    line_pairs = (
        pair for _, pairs in load_expected_and_ocr_lines(data_dir) for pair in pairs
    )
    confusion_counts = Counter(
        char_pair
        for pair in line_pairs
        for char_pair in zip_longest(*pair, fillvalue=" ")
    )
    assert collect_multiset(texts.ocr_confusions(spark, data_dir)) == Counter(
        (*char_pair, n) for char_pair, n in confusion_counts.items()
    )


def test_per_object_errors_do_not_fail_job(frame):
    def faulty_recogniser(content):
        if content == b"foreign":
            raise UnreadableObject("unknown format")
        return {b"fine": "text", b"number": 5, b"surrogate": "\ud800"}[content]

    contents = [b"fine", b"", b"foreign", b"breaks", b"number", b"surrogate"]
    results = sorted(
        extract_text(
            frame("number int, content binary", enumerate(contents)), faulty_recogniser
        ).collect()
    )
    assert [row.status for row in results] == [
        "ok",
        "empty",
        "unreadable",
        "failed",
        "failed",
        "failed",
    ]
    assert [row.text for row in results] == ["text", *[None] * 5]
    assert results[2].error == "unknown format" and "KeyError" in results[3].error


@pytest.mark.parametrize(
    ("per_content", "expected_calls"), [(False, b"aaab"), (True, b"ab")]
)
def test_recogniser_runs_once_per_object_or_distinct_content(
    spark, tmp_path, per_content, expected_calls
):
    call_log_path = tmp_path / "calls"

    def spy_recogniser(content):
        with call_log_path.open("ab") as log:
            log.write(content)
        return content.decode()

    contents = {
        "in/s1": "a",
        "in/s2": "a",
        "in/s3": "a",
        "in/s4": "b",
        "in/s5": "",
        "in/other": "c",
    }
    config = JobConfig(write_files(tmp_path / "bucket", contents))
    result = run_ocr(spark, config, spy_recogniser, "in/s*", per_content=per_content)
    assert [row.text for row in sorted(result.rows.collect())] == [
        "a",
        "a",
        "a",
        "b",
        None,
    ]
    assert result.figures == {"n_objects": 5, "n_empty": 1, "n_ok": 4}
    assert bytes(sorted(call_log_path.read_bytes())) == expected_calls


def test_external_engine_processes_every_scan(spark, awkward_dir, as_if_large):
    ocr_results = extract_text_per_content(
        read_table(spark, awkward_dir, "scans"), UPPERCASE_ENGINE
    )
    rows = {row.path: row for row in ocr_results.collect()}
    assert sorted(rows) == sorted(stored(awkward_dir, "scans").path)
    assert rows["img_text"].text == "NO PICTURE\n"
    assert (
        rows["img_copy_9.pbm"].status == "unreadable"
        and "a bitmap" in rows["img_copy_9.pbm"].error
    )


def test_ocr_job_tolerates_colon_in_path_and_corrupt_file(spark, tmp_path):
    # The fake checksum file is deliberately incorrect.
    contents = {
        "img 12:30": "a",
        "img_1": "b",
        "img_2": "c",
        ".img_2.crc": b"crc\0\0\0\2\0\0\0\0\0",
    }
    ocr_results = run_ocr(
        spark, JobConfig(write_files(tmp_path, contents)), bytes.decode
    ).rows
    expected = [
        ("img 12:30", "ok", "a"),
        ("img_1", "ok", "b"),
        ("img_2", "failed", None),
    ]
    assert collect_multiset(ocr_results.drop("error")) == Counter(expected)


def test_hanging_engine_times_out(frame):
    hanging_engine = CommandRecogniser(
        [sys.executable, "-c", "import time; time.sleep(60)"], timeout_seconds=0.2
    )
    result = extract_text(
        frame("path string, content binary", [("img", b"x")]), hanging_engine
    ).first()
    assert result.status == "failed" and "Timeout" in result.error


def test_trained_recogniser_is_accurate_on_test_split(spark, sample_dir):
    rows = {
        row.path: row for row in texts.ocr_train_recognizer(spark, sample_dir).collect()
    }
    transcripts = stored(sample_dir, "scan_transcripts").dropna()
    assert all(
        row.labelled == (path in set(transcripts.path)) == (row.side is not None)
        for path, row in rows.items()
    )
    matches = [
        expected_char == ocr_char
        for path, transcript in transcripts.itertuples(index=False)
        if path in rows and rows[path].side == "test"
        for line_pair in zip_longest(
            transcript.upper().split("\n"), rows[path].text.split("\n"), fillvalue=""
        )
        for expected_char, ocr_char in zip_longest(*line_pair, fillvalue=" ")
        if expected_char != " "
    ]
    assert sum(matches) / len(matches) >= 0.85


def test_training_uses_majority_vote_and_ignores_test_transcripts(
    spark, frame, tmp_path
):
    paths = [f"img{i}" for i in range(30)]
    scans = frame(
        "path string, content binary",
        [(path, render_bitmap("HOUSE 1", "Ä")) for path in paths],
    )

    def train(get_transcript):
        transcripts = frame(
            "path string, transcript string",
            [(path, get_transcript(path)) for path in paths],
        )
        return dict(train_recogniser(scans, transcripts, str(tmp_path)).rows.collect())

    split_by_path = train(lambda path: "")
    mislabelled_path = next(path for path in paths if split_by_path[path] == "train")
    train(
        lambda path: (
            "XXXXXXX"
            if split_by_path[path] == "test"
            else "MOUSE 7" if path == mislabelled_path else "house 1\nä"
        )
    )
    glyphs = spark.read.parquet(str(tmp_path))
    assert {row.symbol for row in glyphs.collect()} == set("HOUSE 1Ä")
    assert (
        GlyphRecogniser.from_table(glyphs)(render_bitmap("1 SHOE", "", "ÄH"))
        == "1 SHOE\n\nÄH"
    )


def test_scan_with_many_transcripts_counts_as_one_vote(frame, at_either_size):
    scans = frame(
        "path string, content binary",
        [(path, render_bitmap("AB")) for path in ("a", "b", "hot")],
    )
    noisy_transcripts = [("hot", f"XY{i % 30}") for i in range(100)]
    glyphs = learn_glyphs(
        scans,
        frame(
            "path string, transcript string",
            [("a", "AB"), ("b", "AB"), *noisy_transcripts],
        ),
    )
    assert GlyphRecogniser.from_table(glyphs)(render_bitmap("BA")) == "BA"


def test_every_labelled_cell_contributes_to_learned_glyph(frame):
    bitmap = render_bitmap("A")
    noisy_bitmaps = [
        bitmap[:offset] + bytes([bitmap[offset] ^ 1 << bit]) + bitmap[offset + 1 :]
        for offset in range(7, 15)
        for bit in range(5)
    ]
    scans = frame(
        "path string, content binary",
        [(str(i), content) for i, content in enumerate(noisy_bitmaps)],
    )
    transcripts = scans.selectExpr("path", "'a' as transcript")
    assert collect_multiset(learn_glyphs(scans, transcripts, 1).drop("glyph_id")) == {
        ("A", TYPEFACE["A"], 40): 1
    }
    assert sum(row.n_votes for row in learn_glyphs(scans, transcripts).collect()) == 40


def test_persisted_index_finds_scans_matching_all_words(spark, frame, tmp_path):
    ocr_results = frame(
        "path string, text string",
        [("a", "OAK TREE\n\nOAK-7 Ä"), ("b", "OAK"), ("c", ""), ("d", None)],
    )
    index = build_word_index(ocr_results, str(tmp_path)).rows
    assert tuple(index.where("word = 'OAK' AND path = 'a'").first()) == (
        "OAK",
        "a",
        2,
        [1, 3],
        2,
    )
    expected = {
        ("OAK", "OAK"): {("a", 2), ("b", 1)},
        ("OAK", "Ä"): {("a", 3)},
        ("OAK", "ELM"): set(),
        (): set(),
    }
    assert {
        words: set(
            collect_multiset(find_scans(spark.read.parquet(str(tmp_path)), words))
        )
        for words in expected
    } == expected
