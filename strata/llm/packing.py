"""Pack tokenised documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

The packing plan is computed for the whole corpus from a histogram of piece lengths, which has at most
one row per length. Spark then ranks the pieces within each length and assigns each to its slot.

Rows with a null ``doc_id`` are dropped, extra columns never cause name collisions, and empty input gives empty output.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.errors import ConfigurationError
from strata.llm.arrays import RaggedArray, lengths_to_offsets, ragged_arange
from strata.llm.bin_plan import best_fit_decreasing, pack_dominant_sets
from strata.llm.corpus import select_texts
from strata.llm.tasks import Columns, map_blocks
from strata.llm.vocabularies import JsonTokenizer, broadcast_tokenizer
from strata.operators.frames import from_rows
from strata.runtime.scratch import stage

# Tokenisation dominates the runtime, and larger blocks have a higher share of repeated words.
BLOCK_BYTES = 16 << 20

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "fixed")
_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, copies long, sequence long, first_offset long, fixed boolean"


def tokenise_and_split(
    docs_df: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each row, append ``eos_id`` and split into pieces of ``capacity`` tokens; only the first can be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian 32-bit integers). An empty or null text produces one piece containing only
    ``eos_id``, and duplicate rows produce duplicate pieces.
    """
    if capacity < 1:
        raise ConfigurationError("a sequence must hold at least one token")
    get_tokenizer = broadcast_tokenizer(
        docs_df.sparkSession, tokenizer_path, JsonTokenizer
    )

    def tokenise_block(block: pa.RecordBatch) -> Columns:
        tokens = get_tokenizer().encode(RaggedArray.of_bytes(block["text"]))
        token_ids = np.insert(tokens.values, tokens.offsets[1:], eos_id).astype(
            "<i4", copy=False
        )
        piece_indices = ragged_arange(
            np.zeros(len(tokens), np.int64), tokens.lengths // capacity + 1
        )
        ends = (
            piece_indices.spread(tokens.lengths % capacity + 1)
            + piece_indices.values * capacity
        )
        lengths = np.minimum(ends, capacity)
        encoded_ids = RaggedArray(
            token_ids.view(np.uint8), lengths_to_offsets(lengths) * token_ids.itemsize
        ).as_binary()
        return (
            piece_indices.spread(block["doc_id"].to_numpy()),
            piece_indices.values,
            ends - lengths,
            lengths,
            encoded_ids,
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_blocks(
        select_texts(docs_df), tokenise_block, schema, block_size=BLOCK_BYTES
    )


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    ``fixed`` marks sequences that the reduction proved optimal. The input must have ``doc_id``, ``piece``
    and a ``length`` from 1 to ``capacity``; any other length raises ``ConfigurationError``. Extra columns are
    passed through, except those overwritten by the three new columns. Pieces of equal length, including
    duplicates, are placed in a deterministic order that depends only on ``doc_id`` and ``piece``.
    """
    row_struct = F.struct("*").alias("row")
    staged_df = stage(
        pieces_df.drop(*_PLACEMENT_COLUMNS).select(
            "doc_id", "piece", F.col("length").cast("long"), row_struct
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(staged_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ConfigurationError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots_df = from_rows(
        pieces_df.sparkSession, _plan_slots(histogram, capacity), _SLOTS_SCHEMA
    )
    assigned_df = (
        _rank_within_length(staged_df, histogram)
        .join(F.broadcast(slots_df), "length")
        .where("rank >= first_rank AND rank < end_rank")
    )
    return assigned_df.selectExpr(
        "row.*",
        "sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
        "fixed",
    )


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets`` ordered by offset."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _plan_slots(histogram: dict[int, int], capacity: int) -> Iterator[tuple]:
    """Yield the rank range and placement for each piece length in each group of sequences with the same layout."""
    fixed_groups, remaining_histogram = pack_dominant_sets(histogram, capacity)
    sequence_id, next_rank = 0, Counter()
    for group_index, (layout, num_sequences) in enumerate(
        [*fixed_groups, *best_fit_decreasing(remaining_histogram, capacity)]
    ):
        offset = 0
        for length, copies in layout:
            yield length, next_rank[length], next_rank[
                length
            ] + copies * num_sequences, copies, sequence_id, offset, group_index < len(
                fixed_groups
            )
            next_rank[length] += copies * num_sequences
            offset += copies * length
        sequence_id += num_sequences


def _rank_within_length(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting so that window partitions hold about sqrt(count) rows."""
    salt_counts = [(length, math.isqrt(count)) for length, count in histogram.items()]
    salt_counts = F.broadcast(
        from_rows(df.sparkSession, salt_counts, "length long, slices long")
    )
    salted_df = df.join(salt_counts, "length").withColumn(
        "slice", F.pmod(F.xxhash64("doc_id", "piece"), "slices")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy("length", "slice")
        .count()
        .select("length", "slice", rank_offset.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    )
    return salted_df.join(offsets_df, ["length", "slice"]).withColumn(
        "rank", F.col("before") + local_rank - 1
    )
