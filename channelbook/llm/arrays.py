"""Vectorized NumPy utilities for batches of short, variable-length sequences."""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Return each sequence's start offset in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sequence_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), dtype=bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def count_distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their counts."""
    sorted_keys = np.sort(keys)
    starts = run_starts(sorted_keys)
    return sorted_keys[starts], np.diff(starts, append=len(sorted_keys))


def coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any ``[start, start + width)``."""
    opened, closed = (
        np.bincount(bounds, minlength=size + 1) for bounds in (starts, starts + width)
    )
    return np.cumsum(opened - closed)[:size] > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes by doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] + np.uint64(current_width)) + hashes[step:]
        current_width += step
    return hashes


class RaggedArray(NamedTuple):
    """Variable-length sequences, where sequence i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: Sequence[Sequence[int]]) -> Self:
        """Build a ragged array from lists of 32-bit integers."""
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        return cls(
            np.fromiter(chain.from_iterable(lists), np.int32), offsets_of(lengths)
        )

    @classmethod
    def concat(cls, arrays: Sequence[Self]) -> Self:
        """Concatenate ragged integer arrays in order."""
        arrays = arrays or [cls.from_lists([])]
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]), offsets_of(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> Self:
        """Return the sequences at ``indices``, in that order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return type(self)(
            self.values[concat_ranges(starts, lengths)], offsets_of(lengths)
        )

    def replace(self, indices: np.ndarray, replacements: Self) -> Self:
        """Return a copy with the sequences at ``indices`` set to ``replacements``."""
        take_indices = np.arange(len(self.lengths))
        take_indices[indices] = len(take_indices) + np.arange(len(indices))
        return self.concat([self, replacements]).take(take_indices)

    def joined(self, group_offsets: np.ndarray) -> Self:
        """Concatenate adjacent sequences within the groups delimited by ``group_offsets``."""
        return type(self)(self.values, self.offsets[group_offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each integer or boolean sequence."""
        return np.diff(offsets_of(self.values)[self.offsets])

    def frequencies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence index and count of each distinct value in each sequence.

        Values must be non-negative.
        """
        stride = int(self.values.max(initial=0)) + 1
        keys, counts = count_distinct(
            sequence_indices(self.lengths) * stride + self.values
        )
        return keys // stride, counts

    def entropies(self) -> np.ndarray:
        """Return the Shannon entropy of each sequence in bits, or 0 for an empty sequence."""
        seq_indices, counts = self.frequencies()
        probs = counts / self.lengths[seq_indices]
        return np.bincount(
            seq_indices, -probs * np.log2(probs), len(self.lengths)
        ).astype(float)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow ``list<int32>`` array."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.astype(np.int32)
        )
