"""Banded alignment of two sequences of shingle hashes.

An alignment matches equal shingles in order and pairs each remaining shingle with a gap. The edit
similarity of two texts is the number of matches divided by the length of their optimal alignment. It equals
the Jaccard similarity of their shingles when the shared ones appear in the same order, and is lower otherwise.
"""

from __future__ import annotations

import numpy as np

_ROWS_PER_STRIP = 512


def max_allowed_gaps(n_shingles: np.ndarray | int, threshold: float) -> np.ndarray:
    """Return the maximum gap count that meets the similarity threshold, given combined length ``n_shingles``."""
    return np.floor(n_shingles * (1 - threshold) / (1 + threshold) + 1e-6).astype(
        np.int64
    )


def are_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Check whether the edit similarity is at least ``threshold``. The result is exact despite banding."""
    max_gaps = int(max_allowed_gaps(len(left) + len(right), threshold))
    if abs(len(left) - len(right)) > max_gaps:
        return False
    # Common prefixes and suffixes always align. Strip the prefix, then reverse and repeat for the suffix.
    for _ in range(2):
        min_length = min(len(left), len(right))
        prefix_length = np.append(
            left[:min_length] != right[:min_length], True
        ).argmax()
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return (
        len(left) + len(right) - 2 * count_banded_matches(left, right, max_gaps)
        <= max_gaps
    )


def count_banded_matches(left: np.ndarray, right: np.ndarray, max_gaps: int) -> int:
    """Return the optimal alignment's match count, or a lower bound if it has more than ``max_gaps`` gaps.

    Only diagonals reachable within ``max_gaps`` are computed. Each row of the dynamic programming table is
    an integer bit vector marking the columns where the match count increases (Hyyrö, 2004). Rows are processed
    in strips. As columns leave the band, their matches are counted and their bits are shifted out.
    """
    lower_width = (max_gaps + len(left) - len(right)) // 2
    upper_width = (max_gaps + len(right) - len(left)) // 2
    n_matches = delta_bits = col_start = 0
    for row_start in range(0, len(left), _ROWS_PER_STRIP):
        shift = max(row_start - lower_width, 0) - col_start
        n_matches += (delta_bits & (1 << shift) - 1).bit_count()
        col_start += shift
        columns = right[col_start : row_start + _ROWS_PER_STRIP + upper_width]
        band_mask = (1 << len(columns)) - 1
        zero_delta_bits = band_mask & ~(delta_bits >> shift)
        for match_mask in _build_match_masks(
            left[row_start : row_start + _ROWS_PER_STRIP], columns
        ):
            matched_bits = zero_delta_bits & match_mask
            zero_delta_bits = (zero_delta_bits + matched_bits) | (
                zero_delta_bits - matched_bits
            )
        delta_bits = band_mask & ~zero_delta_bits
    return n_matches + delta_bits.bit_count()


def _build_match_masks(rows: np.ndarray, columns: np.ndarray) -> list[int]:
    """Build one bitmask per row, marking the columns that contain the same shingle."""
    shingles, inverse_indices = np.unique(rows, return_inverse=True)
    shingle_indices = np.minimum(np.searchsorted(shingles, columns), len(shingles) - 1)
    matched_cols = np.flatnonzero(shingles[shingle_indices] == columns)
    stride = len(columns) // 8 + 1
    masks = np.zeros(len(shingles) * stride, np.uint8)
    np.add.at(
        masks,
        shingle_indices[matched_cols] * stride + (matched_cols >> 3),
        (1 << (matched_cols & 7)).astype(np.uint8),
    )
    packed = masks.tobytes()
    return [
        int.from_bytes(packed[offset : offset + stride], "little")
        for offset in (inverse_indices * stride).tolist()
    ]
