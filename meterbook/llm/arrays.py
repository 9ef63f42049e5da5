"""Vectorized NumPy helpers for processing batches of list columns inside Spark tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a pseudorandom bijection on unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def random_keys(seed: int, count: int) -> np.ndarray:
    """Generate pseudorandom uint64 keys that depend only on the seed, regardless of library versions."""
    return splitmix64(
        splitmix64(np.full(count, seed % 2**64, np.uint64))
        + np.arange(count, dtype=np.uint64)
    )


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    return np.repeat(starts + sizes - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_indices(lookup_table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `lookup_table`, or -1 if it is not found."""
    return pc.index_in(values, pa.array(lookup_table)).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class Lists:
    """A ragged array stored as flat values and offsets: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Lists":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Lists":
        return cls.of_sizes(
            pc.list_flatten(lists).to_numpy(),
            pc.list_value_length(lists).fill_null(0).to_numpy(),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, mask: np.ndarray) -> "Lists":
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.bounds))

    def first(self, max_sizes: np.ndarray) -> "Lists":
        """Truncate each list to the corresponding length in `max_sizes`."""
        sizes = np.minimum(max_sizes, self.sizes)
        return Lists.of_sizes(
            self.values[concat_ranges(self.bounds[:-1], sizes)], sizes
        )

    def sorted_distinct(self) -> "Lists":
        values = self.values.copy()
        for start, stop in pairwise(self.bounds.tolist()):
            values[start:stop].sort()
        is_first_occurrence = np.ones(len(values) + 1, bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[self.bounds] = True
        return Lists(values, self.bounds).where(is_first_occurrence[:-1])

    def sums(self) -> np.ndarray:
        """Return the sum of each list. Unsigned sums wrap around on overflow."""
        sums = np.zeros(len(self), self.values.dtype)
        is_nonempty = self.sizes > 0
        sums[is_nonempty] = np.add.reduceat(self.values, self.bounds[:-1][is_nonempty])
        return sums


def text_slices(texts: pa.Array, slice_bytes: int = 1 << 20) -> Iterator[slice]:
    """Yield row slices with about `slice_bytes` of text each to limit task memory. Texts are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    return (
        slice(start, stop)
        for start, stop in pairwise(run_bounds(end_offsets // slice_bytes).tolist())
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones by applying `text_slices` to the `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], slice_bytes)
    )
