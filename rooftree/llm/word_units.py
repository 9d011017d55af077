"""Units for exchange clustering, and their bigram counts.

A *unit* is either a word frequent enough to be clustered individually, or all rarer words that share a suffix.
The vocabulary grows with the corpus, so tasks keep only the most frequent words and the suffixes *in memory*.
The remaining words are *stored* in a table and joined to their bigrams. Both paths give the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, length, lit, when

from rooftree.llm.columns import readable, iter_text_slices
from rooftree.llm.lexicon import (
    FREQUENT_TOKEN_BYTES,
    FREQUENT_TOKENS,
    collect_frequent_tokens,
    lookup_token_indices,
)
from rooftree.llm.ragged import RaggedArray
from rooftree.llm.words import hash_strings, split_words
from rooftree.operators.joins import join_many_to_one
from rooftree.operators.ordering import with_row_number
from rooftree.operators.sizing import get_cluster_parallelism, repartition_if_small
from rooftree.sources.scratch import materialize

# End-of-text token, distinct from every word. It is unit 0 and the only member of class 0.
END = b""

ENDING_BYTES = 3

HELD_WORDS = FREQUENT_TOKENS

# An in-memory neighbour and its count are packed into one integer. The low bits encode the neighbour: twice
# its unit ID, plus 1 if it is a left neighbour.
_NEIGHBOUR_BITS = 22
_NEIGHBOUR_MASK = (1 << _NEIGHBOUR_BITS) - 1
MAX_ENDINGS = _NEIGHBOUR_MASK // 2 - HELD_WORDS

# In-memory units are shuffled in blocks. Each entry packs a unit's slot in its block, a neighbour and a per-batch count.
_SLOT_BITS = 8
_KEY_BITS = _SLOT_BITS + _NEIGHBOUR_BITS
_COUNT_BITS = 32

_MIN_SIEVE_BYTES = 1 << 16
_MAX_SIEVE_BYTES = 8 << 20

# Returns an integer label for each token, and a mask of the tokens whose label a lookup table may override.
Labeller = Callable[[pa.DictionaryArray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class UnitVocabulary:
    """Assigns unit IDs in order: ``END`` and the in-memory words, then the suffixes, then the stored words.

    ``sieve`` is a single-hash Bloom filter of the stored words, which lets most rare words skip the join.
    """

    held_words: pa.BinaryArray
    n_endings: int
    n_stored: int
    sieve: np.ndarray

    @property
    def n_held(self) -> int:
        """The number of units that tasks keep in memory."""
        return len(self.held_words) + self.n_endings

    def of(self, tokens: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's in-memory unit ID, and a mask of the tokens that may be stored words instead."""
        words = tokens.dictionary
        codes = tokens.indices.to_numpy()
        suffixes = pc.binary_slice(pc.binary_reverse(words), 0, ENDING_BYTES)
        unit_ids = len(self.held_words) + (
            hash_strings(suffixes) % self.n_endings
        ).astype(np.int32)
        indices = lookup_token_indices(self.held_words, words)
        unit_ids[indices[indices >= 0]] = np.flatnonzero(indices >= 0)
        byte_index, bit_mask = _bloom_filter_bits(words, len(self.sieve))
        maybe_stored = (unit_ids >= len(self.held_words)) & (
            self.sieve[byte_index] & bit_mask > 0
        )
        return unit_ids[codes], maybe_stored[codes]

    def rank(self, unit: Column) -> Column:
        """Return a unit's rank with all words before the suffixes, independent of how many are in memory."""
        offset = when(unit >= self.n_held, -self.n_endings).when(
            unit >= len(self.held_words), self.n_stored
        )
        return unit + offset.otherwise(0)


def split_tokens(texts: pa.Array) -> RaggedArray:
    """Tokenise each text into ASCII-lowercased words followed by ``END``."""
    words = split_words(pc.ascii_lower(texts))
    word_bytes = RaggedArray.of_strings(words.values)
    tokens = RaggedArray.of_sizes(
        word_bytes.values, np.insert(word_bytes.sizes(), words.bounds[1:], len(END))
    )
    return RaggedArray.of_sizes(tokens.to_strings(), words.sizes() + 1)


def build_unit_vocabulary(
    word_counts: DataFrame, min_count: int, n_endings: int
) -> tuple[UnitVocabulary, DataFrame]:
    """Assign a unit to each word seen at least ``min_count`` times; also return the stored ``token``/``unit`` table."""
    frequent_words = word_counts.where(
        (col("count") >= min_count) & (col("token") != lit(END))
    )
    top_words = collect_frequent_tokens(frequent_words, HELD_WORDS).sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    in_memory_words = pa.array([END, *top_words["token"].to_pylist()], pa.binary())

    remaining = frequent_words.withColumns(
        {"long": length("token") > FREQUENT_TOKEN_BYTES, "rarity": -col("count")}
    )
    if len(top_words):
        remaining = remaining.where(
            col("long") | (col("count") < top_words["count"][-1].as_py())
        )
    numbered = with_row_number(
        materialize(remaining, "further-words").rows,
        ["long", "rarity", "token"],
        "place",
    )
    unit = col("place") + len(in_memory_words) + n_endings
    stored = materialize(
        numbered.select("token", unit.cast("bigint").alias("unit")), "stored-words"
    )
    return (
        UnitVocabulary(
            in_memory_words,
            n_endings,
            stored.n_rows,
            _build_bloom_filter(stored.rows, stored.n_rows),
        ),
        stored.rows,
    )


def _bloom_filter_bits(words: pa.Array, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    bit_positions = (hash_strings(words) % (8 * n_bytes)).astype(np.int64)
    return bit_positions >> 3, 1 << (bit_positions & 7)


def _build_bloom_filter(words: DataFrame, n_words: int) -> np.ndarray:
    n_bytes = min(_MIN_SIEVE_BYTES + 4 * n_words, _MAX_SIEVE_BYTES)

    def compute_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_bloom_filter_bits(batch["token"], n_bytes)), ["byte", "bit"]
            )

    bits = words.mapInArrow(compute_bits, "byte bigint, bit bigint")
    bits_by_byte = bits.groupBy("byte").agg(
        bit_or("bit").cast("smallint").alias("bits")
    )
    collected = bits_by_byte.withColumn("byte", col("byte").cast("int")).toArrow()
    bloom_filter = np.zeros(n_bytes, np.uint8)
    bloom_filter[collected["byte"].to_numpy()] = collected["bits"].to_numpy()
    return bloom_filter


def needs_join(maybe_stored: np.ndarray) -> np.ndarray:
    """Return whether each token or the preceding token may be a stored word."""
    return maybe_stored | np.roll(maybe_stored, 1)


def build_joined_bigrams(
    docs: DataFrame, label: Labeller, stored_labels: DataFrame
) -> DataFrame:
    """Return one row per bigram that ``needs_join``, with its position (``place``) and ``first`` and ``second`` labels.

    ``stored_labels`` has two columns, token and label, and overrides ``label``. All columns but ``text`` are preserved.
    """
    key_schema = docs.drop("text").schema

    def extract_bigrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = split_tokens(batch["text"])
        labels, maybe_stored = label(tokens.values.dictionary_encode())
        positions = np.flatnonzero(needs_join(maybe_stored))
        doc_indices = np.searchsorted(tokens.bounds, positions, "right") - 1
        columns = {name: batch[name].take(doc_indices) for name in key_schema.names} | {
            "place": positions - tokens.bounds[doc_indices]
        }
        for side, indices in (
            ("first", (positions - 1) % len(labels)),
            ("second", positions),
        ):
            columns[side] = labels[indices].astype(np.int64)
            columns[f"{side}_token"] = tokens.values.take(
                pa.array(indices, mask=~maybe_stored[indices])
            )
        return pa.record_batch(columns)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                yield extract_bigrams(batch[text_slice])

    bigram_schema = "place bigint, first bigint, first_token binary, second bigint, second_token binary"
    schema = ", ".join(filter(None, [key_schema.toNullable().toDDL(), bigram_schema]))
    bigrams = materialize(
        repartition_if_small(docs.withColumn("text", readable("text"))).mapInArrow(
            process_batches, schema
        ),
        "bigrams",
    ).rows
    for side in ("first", "second"):
        join_key = f"{side}_token"
        bigrams = join_many_to_one(
            bigrams, stored_labels.toDF(join_key, "label"), [join_key], "left"
        )
        bigrams = bigrams.withColumn(side, coalesce("label", side)).drop(
            join_key, "label"
        )
    return bigrams


def count_in_memory_contexts(docs: DataFrame, vocabulary: UnitVocabulary) -> DataFrame:
    """Return one row per in-memory ``unit`` with its packed ``neighbours``, from all bigrams that need no join.

    However frequent a unit is, each batch shuffles two rows to its block, and these are summed incrementally.
    """
    n_partitions = get_cluster_parallelism(docs.sparkSession)
    n_blocks = max((vocabulary.n_held >> _SLOT_BITS) + 1, 8 * n_partitions)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slots, blocks = np.divmod(np.arange(vocabulary.n_held), n_blocks)
        unit_keys = blocks << _KEY_BITS | slots << _NEIGHBOUR_BITS
        for batch in batches:
            texts = batch["text"]
            first, second = np.concatenate(
                [
                    _extract_in_memory_bigrams(texts[text_slice], vocabulary)
                    for text_slice in iter_text_slices(texts)
                ],
                axis=1,
            )
            yield from _count_keys_by_block(unit_keys[first] | 2 * second)
            yield from _count_keys_by_block(unit_keys[second] | 2 * first + 1)

    def aggregate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch["entries"])
        )
        for block, block_rows in groupby(rows, itemgetter(0)):
            keys, counts = _aggregate_partial_counts(
                np.frombuffer(entries.as_buffer(), np.int64)
                for _, entries in block_rows
            )
            slots, sizes = np.unique(keys >> _NEIGHBOUR_BITS, return_counts=True)
            neighbours = RaggedArray.of_sizes(
                counts << _NEIGHBOUR_BITS | keys & _NEIGHBOUR_MASK, sizes
            )
            yield pa.record_batch(
                {
                    "unit": slots * n_blocks + block,
                    "neighbours": neighbours.to_strings(),
                }
            )

    partial_counts = repartition_if_small(
        docs.select(readable("text").alias("text"))
    ).mapInArrow(compute_partial_counts, "block bigint, entries binary")
    sorted_counts = partial_counts.repartition(
        n_partitions, "block"
    ).sortWithinPartitions("block")
    return sorted_counts.mapInArrow(aggregate_blocks, "unit bigint, neighbours binary")


def unpack_contexts(
    contexts: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack ``count_in_memory_contexts`` rows into arrays of row indices, encoded neighbours and counts."""
    packed_bytes = RaggedArray.of_strings(contexts["neighbours"])
    entries = RaggedArray(packed_bytes.values.view(np.int64), packed_bytes.bounds // 8)
    return (
        entries.owners(),
        entries.values & _NEIGHBOUR_MASK,
        entries.values >> _NEIGHBOUR_BITS,
    )


def _extract_in_memory_bigrams(
    texts: pa.Array, vocabulary: UnitVocabulary
) -> np.ndarray:
    """Return a two-row array of previous and current unit IDs. ``END`` precedes each text's first word."""
    unit_ids, maybe_stored = vocabulary.of(
        split_tokens(texts).values.dictionary_encode()
    )
    in_memory = ~needs_join(maybe_stored)
    return np.stack([np.roll(unit_ids, 1)[in_memory], unit_ids[in_memory]])


def _count_keys_by_block(keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the distinct keys and their counts, grouped by ``block``. Chunking keeps intermediate arrays small."""
    keys.sort()
    for chunk in np.array_split(keys, (len(keys) >> 18) + 1):
        distinct_keys, counts = np.unique(chunk, return_counts=True)
        blocks, sizes = np.unique(distinct_keys >> _KEY_BITS, return_counts=True)
        entries = (distinct_keys & (1 << _KEY_BITS) - 1) << _COUNT_BITS | counts
        yield pa.record_batch(
            {
                "block": blocks,
                "entries": RaggedArray.of_sizes(entries, sizes).to_strings(),
            }
        )


def _aggregate_partial_counts(
    partial_counts: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct keys and counts. Entries are buffered only until they outnumber the merged keys."""
    keys = counts = np.zeros(0, np.int64)
    buffer, n_buffered = [], 0
    for entries in partial_counts:
        if n_buffered > len(keys):
            keys, counts = _merge_key_counts(keys, counts, np.concatenate(buffer))
            buffer, n_buffered = [], 0
        buffer.append(entries)
        n_buffered += len(entries)
    return _merge_key_counts(keys, counts, np.concatenate(buffer))


def _merge_key_counts(
    keys: np.ndarray, counts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([keys, entries >> _COUNT_BITS])
    counts = np.concatenate([counts, entries & (1 << _COUNT_BITS) - 1])
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[starts]], np.add.reduceat(counts[order], starts)
