"""Order MinHash (Marçais et al., 2019): signatures that match when texts share shingles in the same order.

Each shingle is labelled with its occurrence number in the text, so repeats are distinct. A signature
samples the first few labelled shingles under a random permutation and hashes them in text order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rooftree.llm.alignment import max_allowed_gaps, are_similar
from rooftree.llm.columns import Fields, apply_text_udf
from rooftree.llm.ragged import RaggedArray, sizes_to_bounds
from rooftree.llm.words import SHINGLE_WORDS, hash_shingles, mix_hashes

PARITY_BITS_PER_SHINGLE = 3

_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """Which texts are near duplicates, and how they are found.

    They are if their edit similarity, over shingles of ``shingle_words`` words in lower case, reaches
    ``similarity``. A signature of ``n_sampled`` shingles then agrees with a chance of about
    ``similarity ** n_sampled``. With the defaults, a pair right at the limit shares none of its
    ``n_signatures`` about once in a million times, or once in 27,000 for the shortest texts.
    """

    similarity: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    n_sampled: int = 3
    n_signatures: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.n_sampled, self.n_signatures) < 1
        ):
            raise ValueError(
                "the similarity must be above 0 and at most 1, and all sizes at least 1"
            )

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the full text's ``n_shingles``, ``signatures`` and ``parity`` bitmap."""

        def sketch_batch(texts: pa.Array) -> Fields:
            shingles = _with_occurrence_labels(hash_shingles(texts, self.shingle_words))
            return {
                "n_shingles": shingles.sizes(),
                "signatures": self._signatures(shingles).to_lists(),
                "parity": _build_parity_bitmaps(shingles).to_strings(),
            }

        return apply_text_udf(
            sketch_batch,
            "n_shingles bigint, signatures array<bigint>, parity binary",
            text,
        )

    def confirms(self, text: Column | str, other: Column | str) -> Column:
        """Whether two whole texts are near duplicates, by banded alignment."""

        def compare_batch(texts: pa.Array, other_texts: pa.Array) -> Fields:
            left = hash_shingles(texts, self.shingle_words)
            right = hash_shingles(other_texts, self.shingle_words)
            return {
                "similar": [
                    are_similar(left[i], right[i], self.similarity)
                    for i in range(len(left))
                ]
            }

        return apply_text_udf(compare_batch, "similar boolean", text, other)["similar"]

    def possible_pairs(
        self, n_shingles: np.ndarray, parities: pa.Array, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Return a matrix of lower bounds on each pair's alignment gap ratio, with infinity for pruned pairs.

        The texts must be sorted by ascending length. Only pairs in the strict upper triangle of ``pair_mask``
        are evaluated. Each bit that differs between two bitmaps implies a gap, so there are no false negatives.
        """
        combined_lengths = n_shingles[:, None] + n_shingles
        max_gaps = max_allowed_gaps(combined_lengths, self.similarity)
        pair_mask = np.triu(
            pair_mask & (n_shingles - n_shingles[:, None] <= max_gaps), 1
        )
        bitmaps = [np.frombuffer(parity, np.uint64) for parity in parities.to_pylist()]
        gap_ratios, folded = np.full(pair_mask.shape, np.inf), np.zeros(
            (0, 0), np.uint64
        )
        for i in np.flatnonzero(pair_mask.any(axis=1)):
            if folded.shape[1] != len(bitmaps[i]):
                folded = np.zeros((len(bitmaps), len(bitmaps[i])), np.uint64)
                folded[i:] = [
                    np.bitwise_xor.reduce(bits.reshape(-1, folded.shape[1]))
                    for bits in bitmaps[i:]
                ]
            candidates = np.flatnonzero(pair_mask[i])
            n_gaps = np.bitwise_count(folded[candidates] ^ folded[i]).sum(axis=1)
            gap_ratios[i, candidates] = np.where(
                n_gaps <= max_gaps[i, candidates],
                n_gaps / combined_lengths[i, candidates],
                np.inf,
            )
        return gap_ratios

    def _signatures(self, shingles: RaggedArray) -> RaggedArray:
        starts = shingles.bounds[:-1]
        positions = shingles.places().astype(np.uint64)
        multipliers = (
            mix_hashes(np.arange(self.n_signatures, dtype=np.uint64), self.seed + 1) | 1
        )
        signatures = np.empty((len(shingles), self.n_signatures), np.uint64)
        for i, multiplier in enumerate(multipliers):
            # Pack the rank into the high 32 bits and the position into the low 32, so the minimum also gives the argmin.
            ranks = shingles.values * multiplier
            ranks &= ~_POSITION_MASK
            ranks |= positions
            sampled_indices = []
            for _ in range(self.n_sampled):
                sampled_indices.append(
                    starts
                    + (np.minimum.reduceat(ranks, starts) & _POSITION_MASK).astype(
                        np.int64
                    )
                )
                ranks[sampled_indices[-1]] |= ~_POSITION_MASK
            signature = np.full(len(shingles), multiplier)
            for indices in np.sort(sampled_indices, axis=0):
                signature = mix_hashes(signature ^ shingles.values[indices])
            signatures[:, i] = signature
        return RaggedArray.of_sizes(
            signatures.view(np.int64).ravel(), [self.n_signatures] * len(shingles)
        )


def _with_occurrence_labels(shingles: RaggedArray) -> RaggedArray:
    order = np.argsort(shingles.values, kind="stable")
    hashes = shingles.values[order]
    doc_indices = shingles.owners()[order]
    positions = np.arange(len(order))
    is_repeat = np.append(
        False, (hashes[1:] == hashes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    )
    occurrence_numbers = np.empty_like(positions)
    occurrence_numbers[order] = positions - np.maximum.accumulate(
        np.where(is_repeat, 0, positions)
    )
    return RaggedArray(mix_hashes(shingles.values, occurrence_numbers), shingles.bounds)


def _build_parity_bitmaps(shingles: RaggedArray) -> RaggedArray:
    """Build a parity bitmap for each text, in which every labelled shingle flips one bit.

    Bitmap sizes are powers of two, so a larger bitmap can be XOR-folded to the size of a smaller one.
    """
    sizes = shingles.sizes()
    n_bits = 1 << np.ceil(
        np.log2(np.maximum(sizes * PARITY_BITS_PER_SHINGLE, 64))
    ).astype(np.int64)
    bit_offsets = sizes_to_bounds(n_bits)
    bit_indices = np.repeat(bit_offsets[:-1], sizes) + (
        shingles.values.view(np.int64) & np.repeat(n_bits - 1, sizes)
    )
    n_flips = np.zeros(bit_offsets[-1], np.uint8)
    np.add.at(n_flips, bit_indices, np.uint8(1))
    return RaggedArray(np.packbits(n_flips & 1), bit_offsets // 8)
