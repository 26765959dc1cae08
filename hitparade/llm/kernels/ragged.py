"""Ragged arrays: variable-length rows of bytes, words or tokens stored in one flat array."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the last row's end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each full sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class Ragged:
    """A ragged array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def from_arrow(
        array: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
    ) -> "Ragged":
        """Read an Arrow string or binary array as rows of ``dtype``. Nulls become empty rows."""
        array = array.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if array.null_count:
            array = array.fill_null(b"")
        if not len(array):
            return Ragged(np.zeros(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return Ragged(values, (offsets - offsets[0]) // values.itemsize)

    @staticmethod
    def from_spans(
        values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Ragged":
        """Build one row per span of ``values``. Spans may overlap."""
        return Ragged(
            values[expand_spans(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    @staticmethod
    def from_stretches(chunks: Sequence["Ragged"]) -> "Ragged":
        """Reassemble rows from the results of processing each chunk from ``stretches``."""
        values = np.concatenate([chunk.values for chunk in chunks])
        return Ragged(values, sum(chunk.offsets for chunk in chunks))

    def stretches(self, chunk_size: int) -> Iterator["Ragged"]:
        """Yield one or more chunks of up to ``chunk_size`` values, with all rows clipped to each."""
        for start in range(0, max(len(self.values), 1), chunk_size):
            values = self.values[start : start + chunk_size]
            yield Ragged(values, np.clip(self.offsets - start, 0, len(values)))

    def to_arrow(self) -> pa.Array:
        """Convert the rows to an Arrow binary array."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        rows = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )
        return rows.cast(pa.binary())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end offset of each row."""
        return self.offsets[1:]

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def each(self, per_row: np.ndarray) -> np.ndarray:
        """Broadcast each per-row value to all elements of that row."""
        return np.repeat(per_row, self.lengths)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.each(np.arange(len(self)))

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - self.each(self.starts)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given flat positions."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with new values and the same offsets."""
        return Ragged(values, self.offsets)

    def slice(self, start: int, stop: int) -> "Ragged":
        """Return the rows in ``[start, stop)`` without copying their values."""
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        return Ragged.from_spans(self.values, self.starts[rows], self.ends[rows])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def substituted(self, table: "Ragged") -> "Ragged":
        """Replace each value with the contents of the ``table`` row it indexes."""
        expanded = table.take(self.values)
        return Ragged(expanded.values, expanded.offsets[self.offsets])

    def replaced(self, rows: np.ndarray, updates: "Ragged") -> "Ragged":
        """Return a copy with the given rows replaced by the rows of ``updates``."""
        starts = self.starts.copy()
        ends = self.ends.copy()
        starts[rows], ends[rows] = updates.starts + len(
            self.values
        ), updates.ends + len(self.values)
        return Ragged.from_spans(
            np.concatenate([self.values, updates.values]), starts, ends
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one term per value."""
        sums = np.zeros(len(self), np.result_type(terms, np.int64))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            terms, self.starts[non_empty], dtype=sums.dtype
        )
        return sums

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        sorted_rows = self.with_values(self.values.copy())
        for row in np.flatnonzero(self.lengths > 1):
            sorted_rows[row].sort()
        is_run_start = run_start_mask(sorted_rows.values)
        is_run_start[self.starts[self.lengths > 0]] = True
        return sorted_rows.where(is_run_start)

    def histograms(self, n_bins: int) -> np.ndarray:
        """Return a matrix of per-row counts of the values ``0 .. n_bins - 1``."""
        bins = self.each(np.arange(len(self)) * n_bins) + self.values.astype(
            np.int64, copy=False
        )
        return np.bincount(bins, minlength=len(self) * n_bins).reshape(
            len(self), n_bins
        )
