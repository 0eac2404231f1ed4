"""Vectorized NumPy utilities for processing batches of texts."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow list array, treating nulls as empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), offsets_from_sizes(lengths))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build a zero-copy view of the bytes of each string."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return concat_ranges(np.zeros_like(self.lengths), self.lengths)

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Sum each row independently, so that neighboring rows cannot affect the result."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(non_empty), dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def through(self, lookup_table: np.ndarray) -> RaggedArray:
        """Map each value to its entry in ``lookup_table``."""
        return self.holding(lookup_table[self.values])

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(
            self.values[mask], offsets_from_sizes(self.holding(mask).sums())
        )

    def expand(self, expansions: RaggedArray) -> RaggedArray:
        """Replace each value ``i`` with all the values in row ``i`` of ``expansions``."""
        sizes = expansions.lengths[self.values]
        values = expansions.values[
            concat_ranges(expansions.offsets[self.values], sizes)
        ]
        return RaggedArray(values, offsets_from_sizes(self.holding(sizes).sums()))

    def padded(
        self, value: int, before: int = 0, after: int | np.ndarray = 0
    ) -> RaggedArray:
        """Pad each row with ``before`` leading and ``after`` trailing copies of ``value``."""
        offsets = offsets_from_sizes(self.lengths + before + after)
        values = np.full(offsets[-1], value, self.values.dtype)
        values[concat_ranges(offsets[:-1] + before, self.lengths)] = self.values
        return RaggedArray(values, offsets)

    def window_starts(self, width: int) -> RaggedArray:
        """Return the start indices in ``values`` of each row's sliding windows of ``width``."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return RaggedArray(
            concat_ranges(self.offsets[:-1], counts), offsets_from_sizes(counts)
        )

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts in that row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = is_run_start(values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return self.holding(values).where(is_first), run_lengths(is_first)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.array(self.offsets, pa.int32()).buffers()[1],
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``sizes`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = offsets_from_sizes(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_first = np.zeros(len(columns[0]), bool)
    is_first[:1] = True
    for column in columns:
        is_first[1:] |= column[1:] != column[:-1]
    return is_first


def run_lengths(is_first: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a mask of run starts."""
    return np.diff(np.flatnonzero(is_first), append=len(is_first))


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    is_first = is_run_start(values[order])
    duplicated = np.empty(len(values), bool)
    duplicated[order] = ~(is_first & np.roll(is_first, -1))
    return duplicated


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default=0
) -> np.ndarray:
    """Return the value for each query key, or ``default``. ``keys`` must be sorted ascending."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers that randomizes every bit."""
    values = values.astype(np.uint64) + GOLDEN_RATIO_64
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_to_bucket(hashes: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Map 64-bit hashes uniformly onto ``range(n_buckets)``."""
    return (hashes >> np.uint64(33)).view(np.int64) * n_buckets >> 31


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))
