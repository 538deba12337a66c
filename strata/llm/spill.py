"""Arrays and a priority queue that spill to disk when they exceed their share of a task's memory budget.

Like Spark's own spill files, the files live in the executor's local directory and belong to a single task
attempt. They are anonymous, are deleted when the attempt ends, and are recreated on retry.
"""

from __future__ import annotations

import os
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from tempfile import SpooledTemporaryFile

import numpy as np
from numpy.typing import DTypeLike

_NO_BLOCK = -1


@dataclass(frozen=True)
class MemoryBudget:
    """A memory budget in bytes. Each array or queue may use up to 1/16 of it, and work is chunked to fit."""

    budget: int = 384 << 20

    @property
    def share(self) -> int:
        return self.budget // 16

    @property
    def chunk(self) -> int:
        """The number of entries processed at once; each needs up to a few hundred bytes of temporary arrays."""
        return max(self.budget >> 12, 4)

    def chunks(self, stop: int, start: int = 0) -> Iterator[slice]:
        return (
            slice(offset, min(offset + self.chunk, stop))
            for offset in range(start, stop, self.chunk)
        )

    def file(self) -> SpooledTemporaryFile:
        local_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        return SpooledTemporaryFile(
            max(self.share, 1), dir=local_dir if os.path.isdir(local_dir) else None
        )

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        if size * np.dtype(dtype).itemsize <= self.share:
            return np.zeros(size, dtype)
        with self.file() as file:
            file.rollover()
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))


class SpillableArray:
    """An append-only array that can spill to disk and is read back as a whole once finished."""

    def __init__(self, dtype: DTypeLike, memory: MemoryBudget):
        self._dtype = dtype
        self._memory = memory
        self._file = memory.file()
        self.size = 0

    def append(self, values: np.ndarray | list) -> None:
        self._file.write(np.asarray(values, self._dtype).tobytes())
        self.size += len(values)

    def finish(self) -> np.ndarray:
        with self._file as file:
            on_disk = file.tell() > self._memory.share
            file.seek(0)
            return (
                np.asarray(np.memmap(file, self._dtype, "r"))
                if on_disk
                else np.frombuffer(file.read(), self._dtype)
            )


class PagedPriorityQueue:
    """A monotone priority queue of integer tuples: pushed keys must not be smaller than those already popped.

    Tuples are the columns of an array whose first row holds the keys. Page ``i`` holds the keys in
    ``[bounds[i], bounds[i + 1])``. Pages are drained sequentially, each in FIFO order.
    When memory is full, each page's buffer is spilled as a block and appended to that page's on-disk linked list.
    """

    def __init__(self, bounds: np.ndarray, width: int, memory: MemoryBudget):
        self._bounds = bounds
        self._width = width
        self._room = memory.share
        self._newest: defaultdict[int, bytearray] = defaultdict(bytearray)
        self._first_block, self._last_block = np.full((2, len(bounds)), _NO_BLOCK)
        self._file = memory.file()

    def close(self) -> None:
        self._file.close()

    def push(self, tuples: np.ndarray) -> None:
        """Add tuples, which must be sorted by key."""
        page_offsets = np.searchsorted(tuples[0], self._bounds)
        rows = tuples.T.astype(np.int64, order="C")
        for page in np.flatnonzero(np.diff(page_offsets)).tolist():
            self._newest[page] += rows[page_offsets[page] : page_offsets[page + 1]].data
        self._room -= rows.nbytes
        if self._room < 0:
            self._spill()

    def pop(self, page: int, enough: int = sys.maxsize) -> np.ndarray:
        """Pop up to ``enough`` of a page's oldest tuples, or possibly more because spilled blocks are read whole."""
        popped = bytearray()
        target_bytes = enough * self._width * 8
        while self._first_block[page] != _NO_BLOCK and len(popped) < target_bytes:
            self._file.seek(self._first_block[page])
            self._first_block[page], size = np.frombuffer(self._file.read(16), np.int64)
            popped += self._file.read(size)
        if len(popped) < target_bytes and (buffer := self._newest.pop(page, None)):
            size = min(target_bytes - len(popped), len(buffer))
            popped += buffer[:size]
            del buffer[:size]
            self._room += size
            if buffer:
                self._newest[page] = buffer
        return np.frombuffer(popped, np.int64).reshape(-1, self._width).T.copy()

    def _spill(self) -> None:
        self._file.rollover()
        for page, buffer in self._newest.items():
            block_offset = self._file.seek(0, os.SEEK_END)
            self._file.writelines(
                [np.int64([_NO_BLOCK, len(buffer)]).tobytes(), buffer]
            )
            if self._first_block[page] == _NO_BLOCK:
                self._first_block[page] = block_offset
            else:
                self._file.seek(self._last_block[page])
                self._file.write(np.int64(block_offset).tobytes())
            self._last_block[page] = block_offset
            self._room += len(buffer)
        self._newest.clear()
