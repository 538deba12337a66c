"""External-memory construction of suffix and longest common prefix (LCP) arrays by induced sorting.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
A suffix is *S-type* (``rises``) if it is smaller than the next one, *L-type* if larger, and *LMS*
(leftmost S-type, ``valleys``) if it is S-type and follows an L-type suffix. Once the LMS suffixes are sorted,
an ascending pass induces all L-type suffixes and a descending pass all S-type suffixes: each suffix popped
from a priority queue pushes its predecessor, along with the predecessor's LCP with its neighbour. The LMS
suffixes are sorted by recursing on the reduced text of LMS substring ranks, which is at most half as long.

Queues spill to disk and large arrays are memory-mapped. Each NumPy step processes a chunk of suffixes,
except within a long run of a single symbol, which takes one step per symbol.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from strata.llm.arrays import changes, find_runs, stable_argsort
from strata.llm.spill import MemoryBudget, PagedPriorityQueue, SpillableArray

MAX_LCP = 254
_UP, _DOWN = 1, -1


class SuffixArray(NamedTuple):
    """Sorted suffix positions. ``commons[i]`` is the LCP of suffixes ``i - 1`` and ``i``; the array has a trailing 0."""

    positions: np.ndarray
    commons: np.ndarray

    def reversed(self) -> SuffixArray:
        return SuffixArray(self.positions[::-1], self.commons[::-1])


def build_suffix_array(
    text: np.ndarray, alphabet_size: int, limit: int, memory: MemoryBudget
) -> SuffixArray:
    """Build the suffix array of a text of symbols below ``alphabet_size``, with LCP values capped at ``limit``.

    The text must end with a unique 0 sentinel, and ``limit`` must not exceed ``MAX_LCP``.
    """
    if len(text) == 1:
        return _sort_by_first_symbol(text, memory)
    level = _RecursionLevel(text, alphabet_size, memory)
    reduced_text, num_ranks = level.name_stretches()
    reduced_suffixes = (
        _sort_by_first_symbol(reduced_text, memory)
        if num_ranks == len(reduced_text)
        else build_suffix_array(reduced_text, num_ranks, limit, memory)
    )
    return level.induce(level.valleys_like(reduced_suffixes, limit), limit)


def _sort_by_first_symbol(text: np.ndarray, memory: MemoryBudget) -> SuffixArray:
    """Build the suffix array of a text in which each symbol occurs exactly once."""
    positions = memory.zeros(len(text), np.int64)
    for chunk in memory.chunks(len(text)):
        positions[text[chunk]] = np.arange(chunk.start, chunk.stop)
    return SuffixArray(positions, memory.zeros(len(text) + 1, np.uint8))


class _RecursionLevel:
    """The text, suffix types and queue page boundaries for one level of the recursion."""

    def __init__(self, text: np.ndarray, alphabet_size: int, memory: MemoryBudget):
        self.text = text
        self.alphabet = alphabet_size
        self.memory = memory
        self.index = np.int32 if len(text) < 2**31 else np.int64
        self.rises = self._find_rises()
        lms_positions = SpillableArray(self.index, memory)
        for chunk in memory.chunks(len(text) - 1):
            lms_positions.append(
                chunk.start
                + 1
                + np.flatnonzero(self.rises[1:][chunk] > self.rises[chunk])
            )
        self.valleys = lms_positions.finish()
        self.bounds = self._page_bounds()

    def induce(self, lms_suffixes: SuffixArray, limit: int) -> SuffixArray:
        """Induce the full suffix array from the sorted LMS suffixes."""

        def filter_l_type(
            positions: np.ndarray, lcps: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            is_l_type = ~self.rises[positions]
            return positions[is_l_type], lcps[is_l_type]

        l_suffixes = self._gathered(
            starmap(filter_l_type, _InductionPass(self, _UP, limit).run(lms_suffixes))
        )
        descending_chunks = _InductionPass(self, _DOWN, limit).run(
            l_suffixes.reversed()
        )
        return self._gathered(descending_chunks, last=[len(self.text) - 1]).reversed()

    def name_stretches(self) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring (from one LMS position to the next) and the number of distinct ranks."""
        lms_lookup = self.memory.zeros(len(self.text) // 2 + 1, self.index)
        for chunk in self.memory.chunks(len(self.valleys)):
            lms_lookup[self.valleys[chunk] // 2] = np.arange(chunk.start, chunk.stop)
        substring_order = self.induce(self._valleys_by_symbol(), limit=0).positions
        ranks = self.memory.zeros(len(self.valleys), self.index)
        prev_index = len(self.valleys) - 1
        for chunk in self.memory.chunks(len(substring_order), start=1):
            positions = substring_order[chunk]
            lms_indices = np.append(
                prev_index,
                lms_lookup[
                    positions[self.rises[positions] > self.rises[positions - 1]] // 2
                ],
            )
            starts = self.valleys[lms_indices].astype(np.int64)
            lengths = self.valleys.take(lms_indices + 1, mode="clip") - starts + 1
            compare_lengths = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            is_distinct = (
                self.common_prefixes(starts[:-1], starts[1:], compare_lengths)
                < lengths[1:]
            )
            ranks[lms_indices[1:]] = ranks[prev_index] + np.cumsum(is_distinct)
            prev_index = lms_indices[-1]
        return ranks, int(ranks[prev_index]) + 1

    def valleys_like(self, reduced_suffixes: SuffixArray, limit: int) -> SuffixArray:
        """Order the LMS suffixes by the reduced text's suffix array, converting its LCPs to lengths in this text."""
        num_lms = len(self.valleys)
        lms_suffixes = SuffixArray(
            self.memory.zeros(num_lms, self.index),
            self.memory.zeros(num_lms + 1, np.uint8),
        )
        lms_suffixes.positions[0] = self.valleys[-1]
        for chunk in self.memory.chunks(num_lms, start=1):
            lms_indices = reduced_suffixes.positions[chunk]
            starts = lms_suffixes.positions[chunk] = self.valleys[lms_indices]
            min_lcps = np.minimum(
                self.valleys[lms_indices + reduced_suffixes.commons[chunk]] - starts,
                limit,
            ).astype(np.int64)
            prev_starts = lms_suffixes.positions[chunk.start - 1 : chunk.stop - 1]
            lms_suffixes.commons[chunk] = min_lcps + self.common_prefixes(
                prev_starts + min_lcps, starts + min_lcps, limit - min_lcps
            )
        return lms_suffixes

    def common_prefixes(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each pair of distinct suffixes symbol by symbol, capped at ``limits``."""
        lcps = np.zeros(len(left), np.int64)
        limits = np.broadcast_to(limits, len(left))
        active_pairs, depth = np.flatnonzero(limits), 0
        while len(active_pairs):
            active_pairs = active_pairs[
                self.text[left[active_pairs] + depth]
                == self.text[right[active_pairs] + depth]
            ]
            lcps[active_pairs] = depth = depth + 1
            active_pairs = active_pairs[limits[active_pairs] > depth]
        return lcps

    def _find_rises(self) -> np.ndarray:
        is_s_type = self.memory.zeros(len(self.text), bool)
        reversed_types = is_s_type[::-1]
        reversed_text = self.text[::-1]
        reversed_types[0] = True
        for chunk in self.memory.chunks(len(reversed_text) - 1):
            symbols = reversed_text[1:][chunk]
            next_symbols = reversed_text[chunk]
            last_mismatch = np.maximum.accumulate(
                np.where(symbols != next_symbols, np.arange(1, len(symbols) + 1), 0)
            )
            reversed_types[1:][chunk] = np.append(
                reversed_types[chunk.start], symbols < next_symbols
            )[last_mismatch]
        return is_s_type

    def _page_bounds(self) -> np.ndarray:
        """Partition the alphabet into pages of at most two chunks of suffixes; a more frequent symbol gets its own page."""
        counts = self.memory.zeros(self.alphabet, np.int64)
        chunk_size = self.memory.chunk
        for chunk in self.memory.chunks(len(self.text)):
            np.add.at(counts, self.text[chunk], 1)
        bounds, total = [[0, self.alphabet]], 0
        for chunk in self.memory.chunks(self.alphabet):
            ends = total + np.cumsum(counts[chunk])
            bounds.append(
                chunk.start
                + 1
                + np.flatnonzero(
                    ends // chunk_size > (ends - counts[chunk]) // chunk_size
                )
            )
            bounds.append(chunk.start + np.flatnonzero(counts[chunk] > chunk_size))
            total = ends[-1]
        return np.unique(np.concatenate(bounds))

    def _valleys_by_symbol(self) -> SuffixArray:
        sorted_positions = SpillableArray(self.index, self.memory)
        with closing(PagedPriorityQueue(self.bounds, 2, self.memory)) as queue:
            for chunk in self.memory.chunks(len(self.valleys)):
                entries = np.stack(
                    [self.text[self.valleys[chunk]], self.valleys[chunk]]
                )
                queue.push(entries.take(stable_argsort(entries[0]), axis=1))
            for page, num_symbols in enumerate(np.diff(self.bounds)):
                while (
                    entries := queue.pop(
                        page, self.memory.chunk if num_symbols == 1 else np.inf
                    )
                ).size:
                    sorted_positions.append(entries[1][stable_argsort(entries[0])])
        return SuffixArray(
            sorted_positions.finish(),
            self.memory.zeros(len(self.valleys) + 1, np.uint8),
        )

    def _gathered(
        self,
        chunks: Iterator[tuple[np.ndarray, np.ndarray]],
        last: list[int] | tuple = (),
    ) -> SuffixArray:
        positions = SpillableArray(self.index, self.memory)
        lcps = SpillableArray(np.uint8, self.memory)
        for chunk_positions, chunk_lcps in chunks:
            positions.append(chunk_positions)
            lcps.append(chunk_lcps)
        positions.append(last)
        lcps.append([0] * (len(last) + 1))
        return SuffixArray(positions.finish(), lcps.finish())


class _InductionPass:
    """A single ordered pass that merges seed suffixes with the suffixes induced from them.

    The sort key is the symbol multiplied by the direction, so keys ascend in both directions. Within a key,
    induced suffixes come first, ordered by the parent suffixes that induced them, followed by the seeds.
    """

    def __init__(self, level: _RecursionLevel, direction: int, limit: int):
        self._level = level
        self._direction = direction
        self._limit = limit
        self._bounds = level.bounds if direction == _UP else 1 - level.bounds[::-1]
        self._queue = PagedPriorityQueue(self._bounds, 3, level.memory)
        self._passed, self._last = 0, None
        # One-based ranks of the last suffix to induce each symbol and, for each length, the last with LCP <= length.
        self._last_inducer = level.memory.zeros(level.alphabet, np.int64)
        self._last_at_most = np.zeros(limit + 1, np.int64)

    def run(self, seeds: SuffixArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of suffix positions in sorted order, with their LCP values."""
        memory, stop = self._level.memory, 0
        with closing(self._queue):
            for page, (low_key, high_key) in enumerate(pairwise(self._bounds)):
                start, stop = stop, bisect_left(
                    seeds.positions, high_key, stop, key=self._keys
                )
                if high_key - low_key > 1:
                    page_seeds = seeds.positions[start:stop], seeds.commons[start:stop]
                    yield self._advance(
                        *self._settle(self._queue.pop(page), *page_seeds, high_key),
                        high_key,
                    )
                    continue
                while (queued := self._queue.pop(page, memory.chunk)).size:
                    yield self._advance(queued[1], queued[2].astype(np.uint8), low_key)
                for chunk in memory.chunks(stop, start):
                    positions, lcps = (
                        seeds.positions[chunk].astype(np.int64),
                        seeds.commons[chunk].copy(),
                    )
                    if self._last is not None:
                        lcps[:1] = self._level.common_prefixes(
                            self._last, positions[:1], self._limit
                        )
                    yield self._advance(positions, lcps, low_key)

    def _settle(
        self,
        queued: np.ndarray,
        seed_positions: np.ndarray,
        seed_lcps: np.ndarray,
        high_key: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort a page that spans multiple keys, including the suffixes induced within the page."""
        roots = np.concatenate([queued[1], seed_positions])
        positions, parents = self._with_descendants(roots, high_key)
        keys = self._keys(positions)
        is_seed = np.zeros(len(positions), bool)
        is_seed[queued.shape[1] : len(roots)] = True
        order = _argsort_by_ancestors(
            2 * (keys - keys.min(initial=high_key)) + is_seed, parents, len(roots)
        )
        lcps = np.zeros(len(positions), np.uint8)
        lcps[: len(roots)] = np.concatenate([queued[2], seed_lcps])
        positions, lcps = positions[order], lcps[order]
        if self._limit:
            keys = keys[order]
            is_seed = is_seed[order]
            ranks = np.empty_like(order)
            seed_boundaries = np.flatnonzero(
                is_seed & changes(is_seed) & ~changes(keys)
            )
            lcps[seed_boundaries] = self._level.common_prefixes(
                positions[seed_boundaries - 1], positions[seed_boundaries], self._limit
            )
            ranks[order] = np.arange(len(order))
            induced_indices = np.flatnonzero(order >= len(roots))
            parents = ranks[parents[order[induced_indices]]]
            keys = keys[induced_indices]
            # Iterate to a fixed point: each LCP depends only on earlier ones and increases until it converges.
            while not np.array_equal(
                lcps[induced_indices],
                induced_lcps := self._inherited(lcps, parents, keys),
            ):
                lcps[induced_indices] = induced_lcps
        return positions, lcps

    def _with_descendants(
        self, roots: np.ndarray, high_key: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``roots`` followed by all suffixes they induce below ``high_key``, and each suffix's parent index."""
        generations = [roots]
        parents = [np.arange(len(roots))]
        offset = 0
        while len(frontier := generations[-1]):
            parent_indices = np.flatnonzero(self._induces(frontier))
            parent_indices = parent_indices[
                self._keys(frontier[parent_indices] - 1) < high_key
            ]
            generations.append(frontier[parent_indices] - 1)
            parents.append(offset + parent_indices)
            offset += len(frontier)
        return np.concatenate(generations), np.concatenate(parents)

    def _advance(
        self, positions: np.ndarray, lcps: np.ndarray, low_key: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process the next chunk of sorted suffixes and enqueue induced predecessors with keys of at least ``low_key``."""
        parents = np.flatnonzero(self._induces(positions))
        packed_keys = np.sort(self._keys(positions[parents] - 1) << 32 | parents)
        keys = packed_keys >> 32
        parents = packed_keys & 0xFFFFFFFF
        entries = np.stack(
            [keys, positions[parents] - 1, self._inherited(lcps, parents, keys)]
        )
        self._queue.push(entries[:, np.searchsorted(keys, low_key) :])
        if self._limit and len(positions):
            ranks = np.arange(self._passed + 1, self._passed + len(positions) + 1)
            np.maximum.at(self._last_inducer, np.abs(keys), ranks[parents])
            np.maximum.at(self._last_at_most, lcps, ranks)
            np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
            self._passed, self._last = ranks[-1], positions[-1:]
        return positions, lcps

    def _inherited(
        self, lcps: np.ndarray, parents: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of adjacent induced suffixes with the same key as 1 plus the minimum LCP between their parents."""
        if not self._limit or not len(parents):
            return np.zeros(len(parents), np.uint8)
        key_starts = np.flatnonzero(changes(keys))
        range_starts = np.roll(parents, 1) + 1
        range_starts[key_starts] = 0
        induced_lcps = _range_minima(lcps, range_starts, parents + 1) + np.uint8(1)
        prev_parent_ranks = self._last_inducer[np.abs(keys[key_starts])]
        prev_chunk_lcps = (
            np.searchsorted(self._last_at_most, prev_parent_ranks, "right") + 1
        )
        induced_lcps[key_starts] = np.where(
            prev_parent_ranks > 0,
            np.minimum(induced_lcps[key_starts], prev_chunk_lcps),
            0,
        )
        return np.minimum(induced_lcps, self._limit)

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return np.multiply(self._level.text[positions], self._direction, dtype=np.int64)

    def _induces(self, positions: np.ndarray) -> np.ndarray:
        return (positions > 0) & (
            self._level.rises[positions - 1] == (self._direction == _DOWN)
        )


def _argsort_by_ancestors(
    keys: np.ndarray, parents: np.ndarray, num_roots: int
) -> np.ndarray:
    """Argsort by key. Within a key, the first ``num_roots`` items keep their order and the rest are ordered by parent.

    Ties are broken by pointer doubling over the ancestors, so long chains need few passes.
    """
    order = stable_argsort(keys)
    ancestors = parents.copy()
    ranks = np.empty_like(order)
    unresolved = np.flatnonzero(order >= num_roots)
    ranks[order] = np.arange(len(order))
    sort_keys = keys[order[unresolved]]
    while len(unresolved):
        run_starts, run_lengths = find_runs(sort_keys)
        ranks[order[unresolved]] = np.repeat(unresolved[run_starts], run_lengths)
        unresolved = unresolved[np.repeat(run_lengths > 1, run_lengths)]
        tied = order[unresolved]
        sort_keys = ranks[tied] << 32 | ranks[ancestors[tied]]
        ancestors[tied] = ancestors[ancestors[tied]]
        tie_order = np.argsort(sort_keys)
        order[unresolved], sort_keys = tied[tie_order], sort_keys[tie_order]
    return order


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:stop]`` for each range, using a sparse table."""
    powers = np.frexp(np.float32(stops - starts))[1].astype(np.int64) - 1
    table = np.empty((powers.max() + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(len(table) - 1):
        half_width = 1 << power
        np.minimum(
            table[power, :-half_width],
            table[power, half_width:],
            out=table[power + 1, :-half_width],
        )
    row_offsets = powers * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << powers)),
    )
