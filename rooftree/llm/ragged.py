"""Ragged arrays: many short sequences stored in one flat array for vectorized processing within a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences, where sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``. Bounds start at 0."""

    values: np.ndarray | pa.Array
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray | pa.Array, sizes: ArrayLike) -> RaggedArray:
        """Split ``values`` into sequences of the given sizes."""
        return cls(values, sizes_to_bounds(sizes))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> RaggedArray:
        """Build a ragged array from an Arrow list array. Null lists become empty sequences."""
        return cls.of_sizes(
            lists.flatten(), lists.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def of_strings(cls, strings: pa.Array) -> RaggedArray:
        """Return a zero-copy view of each string's bytes. The strings must not be null."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray | pa.Array:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def sizes(self) -> np.ndarray:
        """Return the length of each sequence."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that contains each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def places(self) -> np.ndarray:
        """Return the zero-based position of each value within its sequence."""
        return np.arange(self.bounds[-1]) - np.repeat(self.bounds[:-1], self.sizes())

    def sums(self, counts: np.ndarray) -> np.ndarray:
        """Sum ``counts``, which has one integer or boolean per value, within each sequence."""
        return np.diff(sizes_to_bounds(counts)[self.bounds])

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values of each sequence with a boolean mask."""
        return RaggedArray.of_sizes(self.values[mask], self.sums(mask))

    def to_lists(self) -> pa.ListArray:
        """Convert the sequences to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_strings(self) -> pa.BinaryArray:
        """Return the raw bytes of each sequence as an Arrow binary array."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )


def sizes_to_bounds(sizes: ArrayLike) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
