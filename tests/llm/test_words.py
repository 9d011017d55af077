"""Tests that vectorized splitting and hashing agree with plain Python references."""

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftree.llm.pretokens import Pretokenizer
from rooftree.llm.words import hash_strings, hash_ngrams, split_words
from tests.llm.samples import words_of

# The published pre-tokenization regex for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TEXTS = st.lists(
    st.text("''  \n\t \u3000stremvldSé漢1².-🙂\x00", max_size=14), max_size=6
)
PRETOKENIZER = Pretokenizer()


def decoded(tokens):
    return [
        [token.decode() for token in text_tokens]
        for text_tokens in tokens.to_lists().to_pylist()
    ]


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_reference_regex(texts):
    sliced = pa.array(["skipped", *texts])[1:]
    assert decoded(split_words(sliced)) == list(map(words_of, texts))


@settings(max_examples=1000, deadline=None)
@given(TEXTS)
def test_pretokenizer_matches_reference_regex(texts):
    assert decoded(PRETOKENIZER(pa.array(texts, pa.string()))) == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text("a\x00", max_size=20)))
def test_string_hashes_are_consistent_and_do_not_collide(strings):
    hashes = hash_strings(pa.array(strings, pa.string())).tolist()
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from("ab"), max_size=7)))
def test_ngram_hashes_are_consistent_and_do_not_collide(word_lists):
    ngrams = [
        tuple(words[i : i + 3])
        for words in word_lists
        for i in range(max(len(words) - 2, 1))
    ]
    hashes = hash_ngrams(
        split_words(pa.array(map(" ".join, word_lists), pa.string())), 3
    ).values.tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )
