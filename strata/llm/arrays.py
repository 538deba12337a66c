"""Vectorized NumPy helpers for processing batches of texts without Python loops over bytes or words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> RaggedArray:
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        """Build from a numeric list column. Nulls become empty rows."""
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def of_owners(
        cls, values: np.ndarray, row_ids: np.ndarray, n_rows: int
    ) -> RaggedArray:
        """Build from values and their row indices, which must already be sorted by row."""
        return cls(values, np.searchsorted(row_ids, np.arange(n_rows + 1)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return self.spread(np.arange(len(self)))

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in the corresponding row."""
        return np.repeat(per_row, self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(
            self.values[mask], lengths_to_offsets(self.holding(mask).sums())
        )

    def joined(self, row_ids: np.ndarray, group_offsets: np.ndarray) -> RaggedArray:
        """Gather the given rows and concatenate each group, delimited by ``group_offsets``, into one row."""
        gathered = self.as_lists().take(row_ids)
        return RaggedArray(
            gathered.values.to_numpy(),
            gathered.offsets.to_numpy()[group_offsets].astype(np.int64),
        )

    def sums(self) -> np.ndarray:
        totals = np.zeros(len(self), np.result_type(self.values, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binary(self) -> pa.Array:
        buffers = np.ascontiguousarray(self.offsets, np.int64), np.ascontiguousarray(
            self.values
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def as_strings(self) -> list[str]:
        return self.as_binary().cast(pa.large_string()).to_pylist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_arange(starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Return one row of consecutive integers for each start and length."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(len(values))
    return RaggedArray(values, offsets)


def changes(values: np.ndarray, *other_arrays: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any array differs from its previous element."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    for array in other_arrays:
        changed[1:] |= array[1:] != array[:-1]
    return changed


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal values."""
    starts = np.flatnonzero(changes(values))
    return starts, np.diff(starts, append=len(values))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][has_gap]), np.append(
        ends[:-1][has_gap], ends[-1:]
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of integers with magnitude below 2**31. Several times faster than NumPy's."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def count_values_per_row(
    values: np.ndarray, row_ids: np.ndarray, n_rows: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's distinct values and their counts. Values must be below 2**32."""
    pairs = np.sort(row_ids << 32 | values.astype(np.int64))
    starts, counts = find_runs(pairs)
    return (
        RaggedArray.of_owners(pairs[starts] & 0xFFFFFFFF, pairs[starts] >> 32, n_rows),
        counts,
    )


def isin_sorted(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur in ``sorted_array``."""
    if not len(sorted_array):
        return np.zeros(len(values), bool)
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )
