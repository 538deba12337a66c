"""Exact substring deduplication against earlier documents, using suffix arrays over shards of the corpus.

A *window* is any ``length`` consecutive bytes of a text. Its *anchor* (minimizer) is the half-length substring
with the smallest hash, so equal windows have equal anchors.

1. Find the first document containing each anchor. If no other contains it, its windows cannot be duplicates.
2. Route the remaining windows to that document's shard, which co-locates equal windows regardless of partitioning.
   The windows of a shared passage have the same first document, so they are shuffled as one *segment* of text.
   To limit skew, a heavily duplicated text is split into *lanes*, each with a shard; more copies mean narrower lanes.
3. Build a suffix array for each shard. Equal windows are then adjacent, with a common prefix of ``length`` bytes.

Hashes are used only for routing; equality is always decided by comparing the bytes.

Rows with a null ``doc_id`` are dropped, extra columns never cause name conflicts, and empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.errors import ConfigurationError
from strata.llm.arrays import (
    RaggedArray,
    changes,
    merge_intervals,
    lengths_to_offsets,
    ragged_arange,
    find_runs,
    stable_argsort,
)
from strata.llm.corpus import (
    TEXT_KEY,
    nest_metadata,
    text_version,
    select_texts,
    unnest_metadata,
    text_or_empty,
)
from strata.llm.expressions import let
from strata.llm.hashing import SubstringHashes, mix64
from strata.llm.holders import (
    Entries,
    estimate_bucket_count,
    map_with_first_occurrences,
)
from strata.llm.induced_sort import MAX_LCP, build_suffix_array
from strata.llm.spill import MemoryBudget, SpillableArray
from strata.llm.tasks import (
    Columns,
    iter_blocks,
    coalesce_batches,
    map_blocks,
    map_partitions,
)

STRIDE_BYTES = 1 << 16
BUFFER_BYTES = 16 << 20

# A text's bytes are assigned to slots round-robin, SLOT_BYTES at a time. A lane is a contiguous range of slots.
SLOTS, SLOT_BYTES = 128, 128
_NO_LANE = -1

# UTF-8 has no byte above 0xF4, so adding one to every byte leaves 0 and 0xFF free for use as sentinels.
_END, _SEPARATOR = 0, 0xFF
_SPANS_SCHEMA = "doc_id long, version int, start int, end int"


@dataclass(frozen=True)
class SuffixDedupConfig:
    """Settings for substring deduplication. Only ``length``, the minimum duplicate size in bytes, affects the result.

    memory: memory available for sorting one shard before spilling to disk.
    shard_bytes: a shard accepts no more lanes once it reaches this size, and lanes are narrowed to about this size.
    hot_above: anchors with more occurrences are hot keys, whose windows are routed individually by their own hashes.
    """

    length: int = 50
    memory: MemoryBudget = MemoryBudget()
    shard_bytes: int = 2 << 20
    hot_above: int = 20_000

    def __post_init__(self) -> None:
        if not 2 <= self.length <= MAX_LCP:
            raise ConfigurationError(
                f"the least length of a repeat must be from 2 to {MAX_LCP} bytes"
            )

    def lanes(self, counts: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the starting slot of each anchor's lane, given its count and the slot of its first occurrence."""
        widths = 1 << np.log2(
            np.clip(self.shard_bytes / (counts * SLOT_BYTES), 1, SLOTS)
        ).astype(np.int64)
        return np.where(counts > self.hot_above, _NO_LANE, slots & -widths)


def find_duplicate_spans(
    docs: DataFrame, config: SuffixDedupConfig = SuffixDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size ``n_bytes``, duplicate span ``starts`` and ``ends``, and ``kept`` bytes.

    A byte is removed if it lies in a window that also occurs in a document with a smaller id. Spans are maximal,
    sorted and end-exclusive. Duplicates within one id are kept, so duplicate rows do not remove each
    other. Nothing is removed from texts that are empty, null or shorter than a window.
    """

    def deduplicate_block(block: pa.RecordBatch) -> Columns:
        texts = RaggedArray.of_bytes(block["text"])
        starts, ends = _merge_removal_spans(texts, block["spans"])
        rows = texts.owner_of(starts)
        spans = (
            RaggedArray.of_owners(
                bounds - texts.offsets[rows], rows, len(texts)
            ).as_lists()
            for bounds in (starts, ends)
        )
        return (
            block["doc_id"],
            texts.lengths,
            *spans,
            _remove_spans(texts, starts, ends).as_binary(),
        )

    schema = (
        "doc_id long, n_bytes long, starts array<int>, ends array<int>, kept binary"
    )
    return map_blocks(
        _with_duplicate_spans(select_texts(docs), config), deduplicate_block, schema
    )


def remove_duplicate_spans(
    docs: DataFrame, config: SuffixDedupConfig = SuffixDedupConfig()
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans`, dropping documents whose entire text is removed.

    Spans are widened to UTF-8 character boundaries. Rows without spans, including those with null text, are unchanged.
    """

    def deduplicate_block(block: pa.RecordBatch) -> Columns:
        texts = RaggedArray.of_bytes(block["affected"])
        starts, ends = _merge_removal_spans(texts, block["spans"])
        char_offsets = np.flatnonzero(np.append(texts.values & 0xC0 != 0x80, True))
        starts = char_offsets[np.searchsorted(char_offsets, starts, "right") - 1]
        remaining = _remove_spans(
            texts, starts, char_offsets[np.searchsorted(char_offsets, ends)]
        )
        deduplicated = remaining.as_binary().take(
            pa.array(np.arange(len(remaining)), mask=texts.lengths == 0)
        )
        return block["row"], block["text"], deduplicated

    has_spans = F.size("spans") > 0
    with_spans_df = _with_duplicate_spans(nest_metadata(docs), config).select(
        "row",
        F.when(~has_spans, F.col("text")).alias("text"),
        F.when(has_spans, text_or_empty()).alias("affected"),
        "spans",
    )
    deduplicated_df = map_blocks(
        with_spans_df,
        deduplicate_block,
        with_spans_df.drop("spans").schema,
        sized_by="affected",
    )
    return unnest_metadata(
        deduplicated_df.where(~F.col("affected").eqNullSafe("")), F.col("affected")
    )


def _with_duplicate_spans(df: DataFrame, config: SuffixDedupConfig) -> DataFrame:
    """Add a ``spans`` column covering each row's duplicate windows. Spans are unordered and may overlap."""
    texts_df = select_texts(df, text_version())
    length = config.length

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _route_segments(map(_segments, iter_blocks(batches)), length)

    shared_spans_df = map_with_first_occurrences(
        texts_df,
        lambda batch: _find_anchors(batch, length),
        lambda anchors: _find_shared_spans(anchors, length),
        f"{_SPANS_SCHEMA}, route long",
        estimate_bucket_count(texts_df),
        config.lanes,
    )
    # Both joins read all columns of the same shuffle, so that Spark reuses the exchange and writes it only once.
    df = df.repartition("doc_id")
    candidates_df = _join_spans(df, shared_spans_df, "inner").withColumns(
        {"version": text_version(), "text": text_or_empty()}
    )
    segments_df = map_partitions(
        candidates_df, extract_segments, f"{_SPANS_SCHEMA}, segment binary, route long"
    )
    routed_df = segments_df.repartition("route").sortWithinPartitions("route")
    return _join_spans(
        df,
        map_partitions(
            routed_df,
            lambda batches: _find_duplicates_in_shards(batches, config),
            _SPANS_SCHEMA,
        ),
        "left",
    )


def _join_spans(df: DataFrame, spans_df: DataFrame, how: str) -> DataFrame:
    spans_df = spans_df.groupBy("doc_id").agg(
        F.collect_set(F.struct(*spans_df.columns[1:])).alias("spans")
    )
    version_spans = let(
        text_version(),
        lambda version: F.filter("spans", lambda span: span["version"] == version),
    )
    return df.join(spans_df, "doc_id", how).select(
        *df.columns, F.nvl(version_spans, F.array()).alias("spans")
    )


def _find_anchors(batch: pa.RecordBatch, length: int) -> Iterator[Entries]:
    """Yield the ``start`` and number of ``windows`` for each run of windows sharing an anchor, one stride at a time."""
    texts = RaggedArray.of_bytes(batch["text"])
    anchor_length = length // 2
    for offset in range(0, len(texts.values) - length + 1, STRIDE_BYTES):
        data = texts.values[offset : offset + STRIDE_BYTES + length - 1]
        hashes = SubstringHashes(data).of(
            slice(len(data) - anchor_length + 1), slice(anchor_length, None)
        )
        anchor_indices = _sliding_argmin(hashes, length - anchor_length + 1)
        text_boundaries = (
            texts.offsets[
                slice(*np.searchsorted(texts.offsets, [offset + 1, offset + len(data)]))
            ]
            - offset
        )
        straddling = (text_boundaries[:, None] - np.arange(1, length)).ravel()
        anchor_indices[
            straddling[(straddling >= 0) & (straddling < len(anchor_indices))]
        ] = -1
        starts, run_lengths = find_runs(anchor_indices)
        starts, run_lengths = (
            starts[anchor_indices[starts] >= 0],
            run_lengths[anchor_indices[starts] >= 0],
        )
        rows = texts.owner_of(offset + starts)
        positions = np.int32(offset + starts - texts.offsets[rows])
        yield {name: batch[name].to_numpy()[rows] for name in TEXT_KEY} | {
            "start": positions,
            "slot": np.int8(positions // SLOT_BYTES % SLOTS),
            "windows": np.int32(run_lengths),
            "hash": mix64(hashes[anchor_indices[starts]]),
        }


def _find_shared_spans(anchors: Entries, length: int) -> Columns:
    """Merge windows with shared anchors into maximal spans per route (the first document's lane, or null if hot)."""
    columns = ("doc_id", "version", "start", "windows", "first_id", "lane")
    doc_ids, versions, starts, run_lengths, first_ids, lanes = (
        anchors[name][anchors["shared"]] for name in columns
    )
    is_start = changes(
        doc_ids,
        versions,
        first_ids,
        lanes,
        starts - lengths_to_offsets(run_lengths)[:-1],
    )
    ends = (starts + run_lengths + length - 1)[np.roll(is_start, -1)]
    routes = pa.array(
        first_ids[is_start] * SLOTS + lanes[is_start], mask=lanes[is_start] == _NO_LANE
    )
    return doc_ids[is_start], versions[is_start], starts[is_start], ends, routes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of every ``width`` consecutive hashes, comparing the high 32 bits. Ties go to the first."""
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered_width = 1
    while step := min(covered_width, width - covered_width):
        keys = np.minimum(keys[:-step], keys[step:])
        covered_width = covered_width + step
    return keys.astype(np.int32)


def _route_segments(
    segments: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    """Deduplicate segments map-side before the shuffle, and split the remaining hot segments into windows."""
    for candidates, duplicates in map(
        _deduplicate_segments, coalesce_batches(segments, BUFFER_BYTES)
    ):
        # Confirmed duplicates are shuffled without their bytes, using doc_id as the partition key.
        yield *duplicates, pa.nulls(len(duplicates[0])), duplicates[0]
        yield candidates.drop_null().columns
        yield from _route_segments(
            _windows(candidates.filter(candidates["route"].is_null()), length), length
        )


def _segments(block: pa.RecordBatch) -> pa.RecordBatch:
    """Explode a block of texts into one row per shared span, including the span's bytes."""
    texts, (_, starts, ends, routes) = (
        RaggedArray.of_bytes(block["text"]),
        block["spans"].flatten().flatten(),
    )
    rows = np.repeat(np.arange(len(texts)), block["spans"].value_lengths())
    positions = ragged_arange(texts.offsets[rows] + starts, np.subtract(ends, starts))
    columns = {
        "start": starts,
        "end": ends,
        "segment": positions.holding(texts.values[positions.values]).as_binary(),
    }
    return pa.record_batch(
        {name: block[name].take(rows) for name in TEXT_KEY}
        | columns
        | {"route": routes}
    )


def _windows(segments: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Split the segments into single-window segments, each routed by its hash.

    A self-overlapping window, as in a line of dashes, is emitted once with a span covering the whole run.
    """
    texts = RaggedArray.of_bytes(segments["segment"])
    for offset in range(0, len(texts.values) - length + 1, STRIDE_BYTES):
        data = texts.values[offset : offset + STRIDE_BYTES + length - 1]
        positions = np.arange(len(data) - length + 1)
        rows = texts.owner_of(offset + positions)
        positions, rows = np.stack([positions, rows])[
            :, offset + positions + length <= texts.offsets[rows + 1]
        ]
        starts = (
            segments["start"].to_numpy()[rows]
            + offset
            + positions
            - texts.offsets[rows]
        )
        windows = RaggedArray(
            sliding_window_view(data, length)[positions].ravel(),
            np.arange(len(positions) + 1) * length,
        )
        routes = SubstringHashes(data).of(positions, positions + length).view(np.int64)
        ends = _run_ends(
            windows.as_binary().dictionary_encode().indices.to_numpy(),
            rows,
            starts,
            length,
        )
        columns = {
            "start": starts,
            "end": ends,
            "segment": windows.as_binary(),
            "route": routes,
        }
        yield pa.record_batch(
            {name: segments[name].take(rows) for name in TEXT_KEY} | columns
        ).filter(ends > 0)


def _run_ends(
    window_ids: np.ndarray, rows: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the end offset of each run at its first window, and 0 elsewhere.

    A run is a sequence of equal windows that overlap or are adjacent within a row.
    """
    order = stable_argsort(window_ids)
    ends = np.zeros_like(starts)
    is_start = changes(window_ids[order], rows[order])
    is_start[1:] |= np.diff(starts[order]) > length
    ends[order[is_start]] = starts[order[np.roll(is_start, -1)]] + length
    return ends


def _deduplicate_segments(segments: pa.RecordBatch) -> tuple[pa.RecordBatch, Columns]:
    """Return the rows with the smallest ``doc_id`` for each distinct segment, and the spans of the other rows."""
    doc_ids = segments["doc_id"].to_numpy()
    encoded = segments["segment"].dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    first_ids = np.full(len(encoded.dictionary), doc_ids.max())
    np.minimum.at(first_ids, segment_ids, doc_ids)
    is_duplicate = doc_ids > first_ids[segment_ids]
    return segments.filter(~is_duplicate), _merge_consecutive_spans(
        *(column.to_numpy()[is_duplicate] for column in segments.columns[:4])
    )


def _find_duplicates_in_shards(
    batches: Iterator[pa.RecordBatch], config: SuffixDedupConfig
) -> Iterator[Columns]:
    """Group segments into shards and yield their duplicate spans.

    The input must be sorted by ``route``. A route is never split across shards, however large it is.
    """
    shard, last_route = _Shard(config), 0
    for batch in iter_blocks(batches, "segment"):
        yield batch.filter(batch["segment"].is_null()).columns[:4]
        if not len(batch := batch.drop_null()):
            continue
        candidates, duplicates = _deduplicate_segments(batch)
        yield duplicates
        routes = candidates["route"].to_numpy()
        split_index = 0
        if shard.size >= config.shard_bytes and routes[-1] != last_route:
            split_index = np.searchsorted(routes, last_route, "right")
            shard.add(candidates[:split_index])
            yield from shard.repeated_spans()
            shard = _Shard(config)
        shard.add(candidates[split_index:])
        last_route = routes[-1]
    yield from shard.repeated_spans()


class _Shard:
    """The concatenated text of a shard's distinct segments, and the document spans that each segment maps to."""

    def __init__(self, config: SuffixDedupConfig):
        self._repeats, self._windows = config, 0
        self._text = SpillableArray(np.uint8, config.memory)
        self._segments = [
            SpillableArray(np.int64, config.memory) for _ in ("offset", "doc_id")
        ]
        self._spans = [
            SpillableArray(np.int64, config.memory)
            for _ in ("first window", "offset", "reach", *TEXT_KEY, "start")
        ]

    @property
    def size(self) -> int:
        return self._text.size

    def add(self, spans: pa.RecordBatch) -> None:
        """Append a batch of spans. Spans with equal segments must have the same ``doc_id``."""
        encoded = spans["segment"].dictionary_encode()
        segments = RaggedArray.of_bytes(encoded.dictionary)
        segment_ids = encoded.indices.to_numpy()
        offsets = self._text.size + lengths_to_offsets(segments.lengths + 1)[:-1]
        doc_ids = np.empty(len(segments), np.int64)
        doc_ids[segment_ids] = spans["doc_id"]
        window_offsets = self._windows + lengths_to_offsets(
            segments.lengths[segment_ids] - self._repeats.length + 1
        )
        match_lengths = (
            np.subtract(spans["end"], spans["start"]) - np.diff(window_offsets) + 1
        )
        columns = (
            offsets,
            doc_ids,
            window_offsets[:-1],
            offsets[segment_ids],
            match_lengths,
            *spans.columns[:3],
        )
        for buffer, values in zip(self._segments + self._spans, columns, strict=True):
            buffer.append(values)
        self._text.append(
            np.insert(segments.values + 1, segments.offsets[1:], _SEPARATOR)
        )
        self._windows = int(window_offsets[-1])

    def repeated_spans(self) -> Iterator[Columns]:
        self._text.append([_END])
        duplicate_mask = _mark_duplicate_windows(
            self._text.finish(),
            *map(SpillableArray.finish, self._segments),
            self._repeats,
        )
        window_offsets, offsets, match_lengths, doc_ids, versions, starts = map(
            SpillableArray.finish, self._spans
        )
        for chunk in self._repeats.memory.chunks(self._windows):
            window_indices = np.arange(chunk.start, chunk.stop)
            span_ids = np.searchsorted(window_offsets, window_indices, "right") - 1
            relative_offsets = window_indices - window_offsets[span_ids]
            is_duplicate = duplicate_mask[offsets[span_ids] + relative_offsets]
            span_ids, match_starts = (
                span_ids[is_duplicate],
                (starts[span_ids] + relative_offsets)[is_duplicate],
            )
            yield _merge_consecutive_spans(
                doc_ids[span_ids],
                versions[span_ids],
                match_starts,
                match_starts + match_lengths[span_ids],
            )


def _mark_duplicate_windows(
    text: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    config: SuffixDedupConfig,
) -> np.ndarray:
    """Return a mask over a shard's text marking the start of each window that also occurs under a smaller id."""
    length, memory = config.length, config.memory
    suffix_array = build_suffix_array(text, 256, length, memory)

    def iter_window_groups() -> (
        Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    ):
        num_groups = 0
        for chunk in memory.chunks(len(text)):
            matches_previous = suffix_array.commons[chunk] == length
            in_group = matches_previous | (suffix_array.commons[1:][chunk] == length)
            positions = suffix_array.positions[chunk][in_group]
            is_start = ~matches_previous[in_group]
            next_segments = np.searchsorted(offsets, positions, "right")
            segment_ends = (
                np.where(
                    next_segments < len(offsets),
                    offsets.take(next_segments, mode="clip"),
                    len(text) - 1,
                )
                - 1
            )
            groups = num_groups + np.cumsum(is_start) - 1
            num_groups = num_groups + is_start.sum()
            in_bounds = positions + length <= segment_ends
            yield positions[in_bounds], groups[in_bounds], is_start[in_bounds], doc_ids[
                next_segments[in_bounds] - 1
            ]

    first_ids = memory.zeros(len(text) // 2, np.int64)
    duplicate_mask = memory.zeros(len(text), bool)
    for _, groups, is_start, ids in iter_window_groups():
        first_ids[groups[is_start]] = ids[is_start]
        np.minimum.at(first_ids, groups, ids)
    for positions, groups, _, ids in iter_window_groups():
        duplicate_mask[positions[ids > first_ids[groups]]] = True
    return duplicate_mask


def _merge_consecutive_spans(
    doc_ids: np.ndarray, versions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Merge each span into the previous one if it extends that span without a gap in the same text."""
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (doc_ids[1:] != doc_ids[:-1]) | (versions[1:] != versions[:-1])
    is_start[1:] |= (
        (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1]) | (ends[1:] < ends[:-1])
    )
    return (
        doc_ids[is_start],
        versions[is_start],
        starts[is_start],
        ends[np.roll(is_start, -1)],
    )


def _merge_removal_spans(
    texts: RaggedArray, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each text's spans into maximal ones, returned as offsets into the concatenated bytes.

    Offsets are temporarily shifted by the row index so that spans from adjacent texts do not merge.
    """
    rows = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy())
    flat_spans = spans.flatten()
    shifted = RaggedArray(texts.values, texts.offsets + np.arange(len(texts) + 1))
    merged = merge_intervals(
        *(
            flat_spans.field(name).to_numpy() + shifted.offsets[rows]
            for name in ("start", "end")
        )
    )
    return tuple(bounds - shifted.owner_of(bounds) for bounds in merged)


def _remove_spans(
    texts: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> RaggedArray:
    keep_mask = np.ones(len(texts.values), bool)
    keep_mask[ragged_arange(starts, ends - starts).values] = False
    return texts.where(keep_mask)
