"""Find the first document containing each hash, for documents with very many hashes.

This is a group-by and a join back, optimized so that a hash costs about eight bytes of shuffle and needs
no row of its own. Each task collects entries in a *buffer* and sends one lookup request per distinct hash
to that hash's *bucket*. Responses preserve request order and are joined back to the buffer by position, so
no hash is shuffled twice. A bucket receives one request per hash per buffer, regardless of how many
documents contain the hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import RaggedArray, lengths_to_offsets, find_runs, stable_argsort
from strata.llm.corpus import TEXT_KEY
from strata.llm.tasks import Columns, coalesce_batches, map_groups, map_partitions
from strata.runtime.session import get_shuffle_partitions
from strata.runtime.sizing import get_input_bytes_if_known

BUFFER_BYTES = 16 << 20

# Stored input of this size yields about a million hashes.
INPUT_BYTES_PER_BUCKET = 8 << 20

_LOOKUP_REQUEST_SCHEMA = """
    bucket long, buffer long, entries binary,
    tags array<{tag}>, first_ids array<long>, shared array<boolean>, counts array<int>, slots array<tinyint>
"""
_LOOKUP_RESPONSE_SCHEMA = "bucket long, buffer long, entries binary, first_ids array<long>, lanes array<tinyint>"

Entries = dict[str, np.ndarray]
LaneAssigner = Callable[[np.ndarray, np.ndarray], np.ndarray]


def estimate_bucket_count(texts_df: DataFrame) -> int:
    """Estimate the bucket count needed to keep the cluster busy and bound the size of each bucket."""
    input_bytes = get_input_bytes_if_known(texts_df)
    if input_bytes is None:
        input_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        input_bytes // INPUT_BYTES_PER_BUCKET,
        get_shuffle_partitions(texts_df.sparkSession),
    )


def map_with_first_occurrences(
    texts_df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterable[Entries]],
    finalize: Callable[[Entries], Columns],
    schema: str,
    buckets: int,
    lanes_of: LaneAssigner | None = None,
    exact: bool = False,
) -> DataFrame:
    """Annotate each entry with the first document containing its hash, then apply ``finalize``.

    ``extract_entries`` yields arrays of ``doc_id``, a 64-bit ``hash`` and any other 32-bit or 64-bit integer
    columns. ``finalize`` receives consecutive batches concatenated, with the hash replaced by ``first_id`` (the
    smallest document ID with that hash) and ``shared`` (whether multiple documents contain it).

    If ``lanes_of`` is given, entries must also include an 8-bit ``slot``. It is replaced by an 8-bit ``lane``,
    which ``lanes_of`` computes from the hash's occurrence count and its minimum slot in the first document
    containing it, so equal hashes get the same lane.

    The high 32 bits of a hash select the bucket. Unless ``exact`` is set, only the low 32 bits are sent as its
    tag, so up to one hash in 4,000 collides with another, consistently across all documents containing them.
    """

    def generate_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        entry_batches = (
            pa.record_batch(entries)
            for batch in batches
            for entries in extract_entries(batch)
        )
        for buffer_id, buffer in enumerate(
            coalesce_batches(entry_batches, BUFFER_BYTES),
            TaskContext.get().partitionId() << 32,
        ):
            yield from _build_lookup_requests(
                buffer, buffer_id, buckets, np.int64 if exact else np.int32
            )

    # Sort so that a retried task builds exactly the same buffers as the original attempt.
    sorted_df = texts_df.sortWithinPartitions(*TEXT_KEY)
    requests_df = map_partitions(
        sorted_df,
        generate_requests,
        _LOOKUP_REQUEST_SCHEMA.format(tag="long" if exact else "int"),
    )
    responses_df = map_groups(
        requests_df,
        ["bucket"],
        partial(_resolve_lookup_requests, lanes_of=lanes_of),
        _LOOKUP_RESPONSE_SCHEMA,
    )
    return map_groups(
        responses_df,
        ["buffer"],
        lambda responses: finalize(_merge_lookup_responses(responses)),
        schema,
    )


def _build_lookup_requests(
    entries: pa.RecordBatch, buffer: int, buckets: int, tag: type
) -> Iterator[Columns]:
    """Yield one request row per bucket, plus a row of serialized entries routed to a dedicated bucket."""
    hash_codes, unique_hashes = pd.factorize(entries["hash"].to_numpy())
    bucket_ids = ((unique_hashes >> 32) % buckets).astype(np.int32)
    order = stable_argsort(bucket_ids)
    starts, counts = find_runs(bucket_ids[order])
    doc_ids = entries["doc_id"].to_numpy()
    nulls = pa.nulls(len(starts))
    lane_inputs = (None, None)
    first_ids, is_shared = _find_first_doc_ids(hash_codes, doc_ids)
    if "slot" in entries.column_names:
        lane_inputs = np.bincount(hash_codes), _find_first_slots(
            hash_codes, doc_ids, first_ids, entries["slot"].to_numpy()
        )
        entries = entries.drop_columns("slot")
    request_fields = (unique_hashes.astype(tag), first_ids, is_shared, *lane_inputs)
    offsets = lengths_to_offsets(counts)
    list_columns = (
        nulls if values is None else RaggedArray(values[order], offsets).as_lists()
        for values in request_fields
    )
    yield bucket_ids[order[starts]], np.full(len(starts), buffer), nulls, *list_columns

    first_positions, _ = find_runs(np.maximum.accumulate(hash_codes))
    payload = pa.table(entries.drop_columns("hash")).append_column(
        "bucket", [bucket_ids[hash_codes]]
    )
    payload = payload.append_column(
        "since_first",
        [np.int32(np.arange(len(hash_codes)) - first_positions[hash_codes])],
    )
    sink = pa.BufferOutputStream()
    pq.write_table(
        payload,
        sink,
        use_dictionary=False,
        use_byte_stream_split=True,
        compression="zstd",
    )
    yield [-1 - buffer], [buffer], [sink.getvalue().to_pybytes()], *[[None]] * len(
        request_fields
    )


def _resolve_lookup_requests(
    questions: pa.RecordBatch, lanes_of: LaneAssigner | None
) -> Columns:
    """Return the first document ID (null unless the hash is shared) and the lane for each requested hash."""
    if questions["entries"][0].is_valid:
        return *questions.columns[:3], [None], [None]
    tags, doc_ids, shared_in_buffer, counts, slots = (
        np.asarray(column.flatten()) for column in questions.columns[3:]
    )
    hash_codes, _ = pd.factorize(tags)
    first_ids, is_shared = _find_first_doc_ids(hash_codes, doc_ids)
    is_shared[hash_codes[shared_in_buffer]] = True
    request_tags = RaggedArray.of_lists(questions["tags"])
    lanes = pa.nulls(len(questions))
    if lanes_of:
        hash_lanes = lanes_of(
            np.bincount(hash_codes, counts),
            _find_first_slots(hash_codes, doc_ids, first_ids, slots),
        )
        lanes = request_tags.holding(np.int8(hash_lanes)[hash_codes]).as_lists()
    first_id_lists = pa.ListArray.from_arrays(
        request_tags.offsets,
        pa.array(first_ids[hash_codes], mask=~is_shared[hash_codes]),
    )
    return *questions.columns[:3], first_id_lists, lanes


def _merge_lookup_responses(responses: pa.RecordBatch) -> Entries:
    responses = responses.sort_by("bucket")
    payload = pq.ParquetFile(pa.BufferReader(responses["entries"][0].as_buffer())).read(
        use_threads=False
    )
    entries = {name: payload[name].to_numpy() for name in payload.column_names}
    offsets_from_first = entries.pop("since_first")
    bucket_ids = entries.pop("bucket")
    first_positions = np.flatnonzero(offsets_from_first == 0)
    request_indices = np.zeros(len(payload), np.int64)
    request_indices[first_positions[stable_argsort(bucket_ids[first_positions])]] = (
        np.arange(len(first_positions))
    )
    request_indices = request_indices[np.arange(len(payload)) - offsets_from_first]
    first_ids = responses["first_ids"].flatten().take(request_indices)
    lookup_results = {
        "first_id": first_ids.fill_null(pa.array(entries["doc_id"])),
        "shared": first_ids.is_valid(),
    }
    if len(lanes := responses["lanes"].flatten()):
        lookup_results["lane"] = lanes.take(request_indices)
    return entries | {
        name: np.asarray(values) for name, values in lookup_results.items()
    }


def _find_first_doc_ids(
    hash_codes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each zero-based factorized hash, return its smallest document ID and whether other documents share it."""
    first_ids = np.full(hash_codes.max() + 1, doc_ids.max())
    np.minimum.at(first_ids, hash_codes, doc_ids)
    is_shared = np.zeros(len(first_ids), bool)
    is_shared[hash_codes[doc_ids != first_ids[hash_codes]]] = True
    return first_ids, is_shared


def _find_first_slots(
    hash_codes: np.ndarray,
    doc_ids: np.ndarray,
    first_ids: np.ndarray,
    slots: np.ndarray,
) -> np.ndarray:
    """For each zero-based factorized hash, return its minimum slot in the first document containing it."""
    min_slots = np.full(len(first_ids), slots.max())
    is_first = doc_ids == first_ids[hash_codes]
    np.minimum.at(min_slots, hash_codes[is_first], slots[is_first])
    return min_slots
