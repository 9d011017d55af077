"""Byte-level BPE as a tree reduction.

Encodings form a monoid: joining the encodings of two spans gives the encoding of their concatenation. A
span is split in half recursively until the leaves are a few bytes long, and the results are joined bottom-up.

The join relies on this invariant: a token sequence is the encoding of its bytes if and only if every adjacent
pair is stable, i.e. re-encodes in isolation to the same two tokens. (The first merge to cross a boundary in
the full span would also come first in the pair around that boundary.) Both sides are already internally
stable, so only a window around the boundary is re-encoded, and it grows until both edge pairs are stable.

Merges never cross pre-token boundaries, so above that level a join is plain concatenation.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rooftree.errors import ConfigError
from rooftree.llm.columns import (
    to_struct_array,
    readable,
    iter_text_slices,
    with_struct_fields,
)
from rooftree.llm.pretokens import Pretokenizer
from rooftree.llm.ragged import RaggedArray
from rooftree.operators.sizing import repartition_if_small

TokenIds = tuple[int, ...]

LEAF_BYTES = 4
LEAF_IDS = 1 << 16

# Limits of a task's encoding caches: the maximum number of entries and the longest span to cache.
REMEMBERED_SPANS = 500_000
REMEMBERED_LENGTH = 32

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def read_ranks(path: str | Path) -> list[bytes]:
    """Read the bytes of each token id from a file with one base64 token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    tokens_by_rank = {
        int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
    }
    if (
        set(tokens_by_rank) != set(range(len(tokens_by_rank)))
        or sum(len(token) == 1 for token in tokens_by_rank.values()) != 256
    ):
        raise ConfigError(
            f"{path} must rank its tokens from 0 without gaps, and hold all 256 bytes"
        )
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]


class _BoundedCache(dict):
    """Memoization cache for a single-argument function. Evicts all entries when full."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, span: bytes | TokenIds) -> TokenIds:
        ids = self._compute(span)
        if len(self) >= REMEMBERED_SPANS:
            self.clear()
        if len(span) <= REMEMBERED_LENGTH:
            self[span] = ids
        return ids


class TreeEncoder:
    """Encodes pre-tokens, using each token's index in ``vocab`` as its merge rank."""

    def __init__(self, vocab: Sequence[bytes]) -> None:
        self._ranks = {token: rank for rank, token in enumerate(vocab)}
        self._encoded = _BoundedCache(self._reduce)
        self._recoded = _BoundedCache(
            lambda ids: self._merge(b"".join([vocab[token_id] for token_id in ids]))
        )

    def encode(self, pretoken: bytes) -> TokenIds:
        """Return the token ids of one pre-token."""
        rank = self._ranks.get(pretoken)
        return self._encoded[pretoken] if rank is None else (rank,)

    def encode_texts(self, pretokens: RaggedArray) -> RaggedArray:
        """Return the token ids of each pre-tokenized text, encoding each distinct pre-token once."""
        dict_encoded = pretokens.values.dictionary_encode()
        encodings = list(
            map(self.encode, dict_encoded.dictionary.to_numpy(zero_copy_only=False))
        )
        lookup_table = RaggedArray.of_sizes(
            np.fromiter(chain.from_iterable(encodings), np.int32),
            list(map(len, encodings)),
        )
        ids_per_pretoken = RaggedArray.of_lists(
            lookup_table.to_lists().take(dict_encoded.indices)
        )
        return RaggedArray(
            ids_per_pretoken.values, ids_per_pretoken.bounds[pretokens.bounds]
        )

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """Combine the encodings of two adjacent spans into the encoding of their concatenation."""
        if not left or not right or self._stable(left[-1], right[0]):
            return left + right
        n_left = n_right = 1
        while True:
            prefix, suffix = left[:-n_left], right[n_right:]
            window = self._recoded[left[-n_left:] + right[:n_right]]
            if prefix and not self._stable(prefix[-1], window[0]):
                n_left *= 2
            elif suffix and not self._stable(window[-1], suffix[0]):
                n_right *= 2
            else:
                return prefix + window + suffix

    def forget(self) -> None:
        """Clear the caches to free memory immediately, since a worker outlives its task."""
        self._encoded.clear()
        self._recoded.clear()

    def _stable(self, *pair: int) -> bool:
        return self._recoded[pair] == pair

    def _reduce(self, span: bytes) -> TokenIds:
        if len(span) <= LEAF_BYTES:
            return self._merge(span)
        middle = len(span) // 2
        return self.join(self._encoded[span[:middle]], self._encoded[span[middle:]])

    def _merge(self, span: bytes) -> TokenIds:
        """Encode a leaf or window by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
        get_rank, size = self._ranks.get, len(span)
        token_ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(span[i : i + 2], -1)) >= 0
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if token_ends[start] != middle or token_ends[middle] != end:
                continue
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(span[prev_starts[start] : end], -1)) >= 0:
                heappush(heap, (rank, prev_starts[start], start, end))
            if (
                end < size
                and (rank := get_rank(span[start : token_ends[end]], -1)) >= 0
            ):
                heappush(heap, (rank, start, end, token_ends[end]))
        return tuple(
            [
                get_rank(span[start : token_ends[start]])
                for start in range(size)
                if token_ends[start]
            ]
        )


class TreeDecoder:
    """Decodes token ids to bytes. An id that is null or not in ``vocab`` becomes U+FFFD."""

    def __init__(self, vocab: Sequence[bytes]) -> None:
        self._unknown = len(vocab)
        self._pieces = pa.array([*vocab, _REPLACEMENT], pa.binary())
        self._lengths = pc.binary_length(self._pieces).to_numpy()

    def decode_texts(self, ids: RaggedArray) -> pa.BinaryArray:
        """Decode each sequence of token ids to bytes."""
        flat_ids = ids.values.fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._unknown), flat_ids, self._unknown
        )
        return RaggedArray.of_sizes(
            self._concatenate(flat_ids), ids.sums(self._lengths[flat_ids])
        ).to_strings()

    def _concatenate(self, flat_ids: np.ndarray) -> np.ndarray:
        if len(flat_ids) <= LEAF_IDS:
            return RaggedArray.of_strings(self._pieces.take(flat_ids)).values
        return np.concatenate(
            [self._concatenate(half) for half in np.array_split(flat_ids, 2)]
        )


def encode_documents(
    docs_df: DataFrame, vocab: Sequence[bytes], round_trip: bool = False
) -> DataFrame:
    """Tokenize each ``text`` in full, adding the token ``ids`` and their count, ``n_tokens``.

    With ``round_trip``, the same task also adds ``decoded``, the bytes that the ids decode to. There are
    no special tokens. A null or empty text yields no ids. Rows are encoded independently, including
    duplicates. Existing columns are preserved unless an output column has the same name.
    """
    pretokenizer = Pretokenizer()
    schema = StructType.fromDDL(
        "ids array<int>, n_tokens bigint" + (", decoded binary" if round_trip else "")
    )
    arrow_type = to_arrow_type(schema)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TreeEncoder(vocab)
        decoder = TreeDecoder(vocab)
        for texts in batches:
            for text_slice in iter_text_slices(texts):
                ids = encoder.encode_texts(pretokenizer(texts[text_slice]))
                decoded = decoder.decode_texts(ids) if round_trip else None
                yield to_struct_array(
                    {
                        "ids": ids.to_lists(),
                        "n_tokens": ids.sizes(),
                        "decoded": decoded,
                    },
                    arrow_type,
                )
        encoder.forget()

    return with_struct_fields(
        repartition_if_small(docs_df),
        arrow_udf(encode_batches, schema).asNondeterministic()(readable("text")),
    )


def decode_documents(docs_df: DataFrame, vocab: Sequence[bytes]) -> DataFrame:
    """Add or replace ``decoded``, the bytes of each row's ``ids``. A null array decodes to empty bytes."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = TreeDecoder(vocab)
        for ids in batches:
            yield decoder.decode_texts(RaggedArray.of_lists(ids))

    return docs_df.withColumn("decoded", arrow_udf(decode_batches, "binary")("ids"))
