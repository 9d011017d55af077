"""Tests that encoding, decoding and token counts match the tiktoken and tokenizers libraries."""

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from rooftree.errors import ConfigError
from rooftree.llm import bpe, queries
from rooftree.llm.bpe import TreeEncoder, decode_documents, encode_documents, read_ranks
from rooftree.llm.pretokens import Pretokenizer, resolve_vocabulary_path
from rooftree.llm.token_counts import count_tokens
from tests.helpers import collect_multiset, get_physical_plan, stored
from tests.llm.samples import DOCUMENTS_SCHEMA, make_edge_case_documents
from tests.llm.test_words import SPLIT_PATTERN


def build_tiktoken_encoder(pieces):
    ranks = {piece: rank for rank, piece in enumerate(pieces)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def pieces():
    return read_ranks(resolve_vocabulary_path(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(queries.TOKENIZER_FILE))
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1, max_size=80),
)
def test_tree_encoder_matches_tiktoken_for_arbitrary_ranks(merged_pieces, word):
    pieces = [bytes([byte]) for byte in range(256)] + [
        piece.encode() for piece in merged_pieces
    ]
    assert list(TreeEncoder(pieces).encode(word.encode())) == build_tiktoken_encoder(
        pieces
    )(word)


def test_join_is_associative_and_has_identity(pieces):
    encoder = TreeEncoder(pieces)
    word = b"internationalisationsss"
    for start in range(len(word) + 1):
        for end in range(start, len(word) + 1):
            a, b, c = map(encoder.encode, (word[:start], word[start:end], word[end:]))
            assert (
                encoder.join(encoder.join(a, b), c)
                == encoder.join(a, encoder.join(b, c))
                == encoder.encode(word)
            )


@pytest.mark.parametrize(
    "ranks_file", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_documents_match_tiktoken_and_round_trip(
    frame, at_either_granularity, monkeypatch, ranks_file
):
    monkeypatch.setattr(bpe, "REMEMBERED_SPANS", 1000)
    pieces = read_ranks(resolve_vocabulary_path(ranks_file))
    rows = make_edge_case_documents()
    docs_df = frame(DOCUMENTS_SCHEMA, rows).withColumns(
        {"IDS": lit("stale"), "fields": lit(7)}
    )
    result = decode_documents(encode_documents(docs_df, pieces), pieces).collect()
    encode = build_tiktoken_encoder(pieces)
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        assert row.ids == encode(row.text or "") and row.n_tokens == len(row.ids)
        assert row.decoded == (row.text or "").encode() and row.fields == 7


def test_pretokenization_matches_tiktoken_across_code_points(pieces):
    texts = [
        f"{chr(code_point)}'s"
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    ids = (
        TreeEncoder(pieces)
        .encode_texts(Pretokenizer()(pa.array(texts)))
        .to_lists()
        .to_pylist()
    )
    encode = build_tiktoken_encoder(pieces)
    assert [text for text, actual in zip(texts, ids) if actual != encode(text)] == []


def test_unknown_and_null_ids_decode_to_replacement_characters(frame, pieces):
    ids_df = frame("ids array<int>", [([64, -1, None, 99_999],), (None,), ([],)])
    assert [
        row.decoded.decode() for row in decode_documents(ids_df, pieces).collect()
    ] == ["a\ufffd\ufffd\ufffd", "", ""]


def test_filter_does_not_evaluate_encoding_udf_twice(frame, pieces):
    filtered_df = encode_documents(frame(DOCUMENTS_SCHEMA, [(1, "a")]), pieces).where(
        "n_tokens > 5"
    )
    assert get_physical_plan(filtered_df).count(") ArrowEvalPython") == 1


def test_token_counts_match_library_for_edge_case_documents(
    frame, at_either_granularity, library_count
):
    rows = make_edge_case_documents()
    docs_df = frame(DOCUMENTS_SCHEMA, rows).withColumns(
        {"token": lit(1), "n_tokens": lit(-1)}
    )
    expected = Counter(
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    )
    assert (
        collect_multiset(
            count_tokens(docs_df, resolve_vocabulary_path(queries.TOKENIZER_FILE))
        )
        == expected
    )


def test_invalid_utf8_is_read_as_replacement_characters(frame, pieces, library_count):
    docs_df = frame("doc_id bigint, text binary", [(1, b"a\xff b")]).withColumn(
        "text", col("text").cast("string")
    )
    assert (
        encode_documents(docs_df, pieces, round_trip=True)
        .select("decoded")
        .first()[0]
        .decode()
        == "a\ufffd b"
    )
    assert count_tokens(
        docs_df, resolve_vocabulary_path(queries.TOKENIZER_FILE)
    ).first() == (1, 6, library_count("a\ufffd b"))


def test_empty_input_returns_no_rows(frame, pieces):
    assert (
        encode_documents(frame(DOCUMENTS_SCHEMA, []), pieces, round_trip=True).collect()
        == []
    )
    assert (
        count_tokens(
            frame(DOCUMENTS_SCHEMA, []), resolve_vocabulary_path(queries.TOKENIZER_FILE)
        ).collect()
        == []
    )


def test_rejects_unsupported_vocabularies(frame, tmp_path):
    with pytest.raises(ConfigError):
        count_tokens(
            frame(DOCUMENTS_SCHEMA, []), resolve_vocabulary_path("word_bpe_49k.json")
        )
    (tmp_path / "short").write_text("YQ== 0\n")
    with pytest.raises(ConfigError):
        read_ranks(tmp_path / "short")


def test_token_queries_match_libraries_on_sample_documents(
    spark, sample_dir, pieces, library_count
):
    encode = build_tiktoken_encoder(pieces)
    expected_digests = Counter()
    expected_counts = Counter()
    for doc in stored(sample_dir, "documents").itertuples():
        ids = encode(doc.text)
        text_bytes = doc.text.encode()
        n_tokens = library_count(doc.text)
        serialized_ids = " ".join(map(str, ids)).encode()
        expected_digests[
            doc.doc_id,
            len(ids),
            sha256(serialized_ids).hexdigest(),
            sha256(text_bytes).hexdigest(),
        ] += 1
        expected_counts[doc.doc_id, len(text_bytes), n_tokens, n_tokens > 512] += 1
    assert (
        collect_multiset(queries.token_round_trip(spark, sample_dir))
        == expected_digests
    )
    assert (
        collect_multiset(queries.document_token_counts(spark, sample_dir))
        == expected_counts
    )
