"""Word tokenisation, shingling and 64-bit hashing for slices of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rooftree.llm.ragged import RaggedArray, sizes_to_bounds

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix_hashes(hashes: np.ndarray, salts: np.ndarray | int = 1) -> np.ndarray:
    """Mix 64-bit values with small integer salts to produce uniformly distributed hashes."""
    mixed = hashes + np.atleast_1d(salts).astype(np.uint64) * _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string by summing the hashes of its 8-byte chunks, each salted with the remaining byte count."""
    string_bytes = RaggedArray.of_strings(strings)
    padded = np.concatenate([string_bytes.values, np.zeros(8, np.uint8)])
    chunks_by_offset = np.ndarray(
        len(string_bytes.values) + 1, "<u8", padded, strides=(1,)
    )
    n_chunks = string_bytes.sizes() // 8 + 1
    chunk_bounds = sizes_to_bounds(n_chunks)
    starts = np.repeat(
        string_bytes.bounds[:-1] - 8 * chunk_bounds[:-1], n_chunks
    ) + 8 * np.arange(chunk_bounds[-1])
    remaining_bytes = np.repeat(string_bytes.bounds[1:], n_chunks) - starts
    chunks = chunks_by_offset[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    return np.add.reduceat(mix_hashes(chunks, remaining_bytes), chunk_bounds[:-1])


def split_words(texts: pa.Array) -> RaggedArray:
    """Return the matches of ``WORD_PATTERN`` in each text as binary strings."""
    text_bytes = RaggedArray.of_strings(texts)
    in_word = (text_bytes.values != 0x20) & (
        (text_bytes.values < 0x09) | (text_bytes.values > 0x0D)
    )
    is_boundary = np.zeros(len(in_word) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_bytes.bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    words = RaggedArray.of_sizes(text_bytes.values[in_word], ends - starts).to_strings()
    return RaggedArray(words, np.searchsorted(starts, text_bytes.bounds))


def hash_ngrams(words: RaggedArray, ngram_size: int) -> RaggedArray:
    """Hash every word n-gram in text order. Texts that are too short, including empty ones, are padded to one n-gram."""
    sizes = words.sizes()
    padding = np.maximum(ngram_size - sizes, 0)
    word_hashes = np.insert(
        hash_strings(words.values), np.repeat(words.bounds[1:], padding), 0
    )
    ngram_hashes = word_hashes.copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= _GOLDEN_GAMMA
        ngram_hashes[:-shift] += word_hashes[shift:]
    out_of_bounds = np.cumsum(sizes + padding)[:, None] - np.arange(1, ngram_size)
    return RaggedArray.of_sizes(
        mix_hashes(np.delete(ngram_hashes, out_of_bounds.ravel())),
        sizes + padding - ngram_size + 1,
    )


def hash_shingles(texts: pa.Array, ngram_size: int) -> RaggedArray:
    """Lowercase the texts, split them into words and apply ``hash_ngrams``."""
    return hash_ngrams(split_words(pc.utf8_lower(texts)), ngram_size)
