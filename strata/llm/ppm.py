"""Language-model scoring with a pretrained prediction by partial matching (PPM) model over UTF-8 bytes.

Each byte is predicted from the longest preceding context seen in training. A context with ``n``
occurrences and ``d`` distinct successors assigns a successor probability ``count / (n + d)`` and uses the
remaining mass to escape to the next shorter context. This is method C of Moffat, "Implementing the PPM Data
Compression Scheme" (1990). After an escape, the longer context's successors are excluded. Escaping from the
empty context falls back to a uniform distribution over the remaining symbols. Each text ends with an end symbol.

The trie is stored as a DataFrame regardless of its size. Only a bounded number of its most
frequent paths are broadcast; the remaining bytes are scored exactly with a join.

Rows with a null ``doc_id`` are dropped, extra columns never cause name conflicts, and empty input gives empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.errors import ConfigurationError
from strata.llm.arrays import RaggedArray, ragged_arange
from strata.llm.corpus import TEXT_KEY, text_version, select_texts
from strata.llm.frequent import broadcast_most_frequent
from strata.llm.tasks import Columns, iter_blocks, coalesce_batches, map_partitions
from strata.operators.skew import lookup
from strata.runtime.scratch import StagingArea, stage

MAX_ORDER = 6
MAX_BROADCAST_PATHS = 1 << 19

# Neither byte occurs in UTF-8. START only pads the context before a text, leaving 255 possible successors.
START, END = 0xFF, 0xFE
ALPHABET_SIZE = 255

_BUFFER_BYTES = 16 << 20


@dataclass(frozen=True)
class PpmModel:
    """A trie of contexts of up to ``order`` bytes, with one row per edge.

    ``path`` packs a leading 1 bit, the context bytes and the successor byte. ``count`` and ``log_p`` describe
    the successor. ``log_escape`` is the context's log escape probability, renormalised for exclusion.
    """

    order: int
    trie: DataFrame


def train(docs: DataFrame, order: int = 4) -> PpmModel:
    """Train a PPM model by counting every context in the corpus.

    An empty or null text contributes only its end symbol. Duplicate rows are counted each time.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ConfigurationError(f"the order must be from 0 to {MAX_ORDER}")

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = (
            np.unique(
                _encode_context_paths(block["text"], order).values, return_counts=True
            )
            for block in iter_blocks(batches)
        )
        for batch in coalesce_batches(
            (pa.record_batch(list(pair), ["path", "count"]) for pair in counts),
            _BUFFER_BYTES,
        ):
            codes, paths = pd.factorize(batch["path"].to_numpy())
            yield paths, np.bincount(codes, batch["count"].to_numpy()).astype(np.int64)

    total_count = F.sum("count").alias("count")
    partial_counts = map_partitions(
        select_texts(docs).select("text"), count_paths, "path long, count long"
    )
    suffixes = (
        partial_counts.groupBy("path")
        .agg(total_count)
        .select(F.explode(_path_suffixes(order)).alias("path"), "count")
    )
    edges = suffixes.groupBy("path").agg(total_count)
    context_window = Window.partitionBy(F.shiftright("path", 8))
    context_stats = {
        "successors": F.count("*").over(context_window),
        "weight": F.sum(F.col("count") + 1).over(context_window),
    }
    with StagingArea() as staging:
        edges = staging.stage(edges.withColumns(context_stats))
        backoff_edges = edges.select("path", "count", "weight").toDF(
            "shorter", "shorter_count", "shorter_weight"
        )
        with_backoff = edges.withColumn("shorter", _backoff_path(order)).join(
            backoff_edges, "shorter", "left"
        )
        with_backoff = with_backoff.fillna(
            {"shorter_count": 1, "shorter_weight": ALPHABET_SIZE}
        )
        remaining_mass = 1 - F.sum("shorter_count").over(context_window) / F.col(
            "shorter_weight"
        )
        trie = with_backoff.select(
            "path",
            "count",
            F.log10(F.col("count") / F.col("weight")).alias("log_p"),
            F.log10(F.col("successors") / F.col("weight") / remaining_mass).alias(
                "log_escape"
            ),
        )
        return PpmModel(order, stage(trie))


def score(
    docs: DataFrame, model: PpmModel, broadcast_paths: int = MAX_BROADCAST_PATHS
) -> DataFrame:
    """Return ``doc_id``, ``version``, ``n_symbols``, ``score`` (log10 probability) and ``bits_per_symbol`` per row.

    An empty or null text is scored on its end symbol alone. Identical texts get the same score, and duplicate
    rows are preserved. A model trained on no data is uniform. ``broadcast_paths`` affects only performance.
    """
    order = model.order
    max_order_edges = model.trie.where(F.col("path") >= _length_marker(order + 1)).drop(
        "log_escape"
    )
    frequent_paths = broadcast_most_frequent(max_order_edges, broadcast_paths)

    def score_frequent_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        path_index = pd.Index(frequent_paths.value["path"].to_numpy())
        log_p = np.append(frequent_paths.value["log_p"].to_numpy(), 0.0)
        for block in iter_blocks(batches):
            paths = _encode_context_paths(block["text"], order)
            indices = path_index.get_indexer(paths.values)
            rare_paths = paths.where(indices < 0).as_lists()
            yield block["doc_id"], block["version"], paths.lengths, paths.holding(
                log_p[indices]
            ).sums(), rare_paths

    schema = "doc_id long, version int, n_symbols long, log_p double, rare array<long>"
    partial_scores = map_partitions(
        select_texts(docs, text_version()), score_frequent_paths, schema
    )
    partial_scores = stage(
        partial_scores.withColumn("row_id", F.monotonically_increasing_id())
    )
    rare_paths = partial_scores.select("row_id", F.explode("rare").alias("path"))
    with StagingArea() as staging:
        path_scores = staging.stage(
            rare_paths.select("path")
            .distinct()
            .join(model.trie.select("path", "log_p"), "path", "left")
        )
        path_scores = stage(
            path_scores.dropna().union(_walk(path_scores.where("log_p IS NULL"), model))
        )
    rare_paths = lookup(rare_paths, path_scores, "path", row_key="row_id")
    scored = partial_scores.join(
        rare_paths.groupBy("row_id").agg(F.sum("log_p").alias("rare_log_p")),
        "row_id",
        "left",
    )
    total_log_p = F.col("log_p") + F.nvl("rare_log_p", F.lit(0.0))
    bits_per_symbol = -total_log_p * math.log2(10) / F.col("n_symbols")
    return scored.select(
        *TEXT_KEY,
        "n_symbols",
        total_log_p.alias("score"),
        bits_per_symbol.alias("bits_per_symbol"),
    )


def _walk(paths: DataFrame, model: PpmModel) -> DataFrame:
    """Compute ``log_p`` for unseen paths by backing off to shorter contexts.

    Sums ``log_escape`` over the known contexts that lack the last byte, plus that byte's log probability.
    Most paths share the few shortest contexts, so ``lookup`` is used to handle the skewed join keys.
    """
    contexts = model.trie.groupBy(F.shiftright("path", 8).alias("key")).agg(
        F.max("log_escape").alias("value")
    )
    entries = (
        model.trie.select("path", "log_p")
        .toDF("key", "value")
        .union(contexts.select(-F.col("key"), "value"))
    )
    steps = paths.select(
        "path", F.posexplode(_path_suffixes(model.order)).alias("depth", "ending")
    )
    steps = steps.select(
        "path",
        "depth",
        F.explode(F.array("ending", -F.shiftright("ending", 8))).alias("key"),
    )
    is_edge = F.col("key") > 0
    steps_by_path = (
        lookup(steps, entries, "key", row_key="path")
        .groupBy("path")
        .agg(
            F.max(F.when(is_edge & F.col("value").isNotNull(), F.col("depth"))).alias(
                "matched"
            ),
            F.collect_list(F.struct("depth", is_edge.alias("is_edge"), "value")).alias(
                "steps"
            ),
        )
    )
    matched_depth = F.nvl("matched", F.lit(-1))

    def add_step(acc: Column, step: Column) -> Column:
        is_used = F.when(step["is_edge"], step["depth"] == matched_depth).otherwise(
            step["depth"] > matched_depth
        )
        return acc + F.nvl(F.when(is_used, step["value"]), F.lit(0.0))

    fallback_log_p = F.when(matched_depth < 0, -math.log10(ALPHABET_SIZE)).otherwise(
        0.0
    )
    return steps_by_path.select(
        "path", F.aggregate("steps", fallback_log_p, add_step).alias("log_p")
    )


def _encode_context_paths(column: pa.Array, order: int) -> RaggedArray:
    """Encode each byte of each text, and its end symbol, as a path with the preceding ``order`` bytes of context."""
    texts = RaggedArray.of_bytes(column)
    padding = np.uint8([END, *[START] * order])
    padded = np.insert(
        texts.values,
        np.repeat(texts.offsets, len(padding)),
        np.tile(padding, len(texts) + 1),
    )
    padded = np.append(padded, np.zeros(8, np.uint8))
    sliding_windows = np.ndarray(len(padded) - 7, ">u8", padded, strides=1).astype(
        np.uint64
    )
    starts = ragged_arange(
        texts.offsets[:-1] + len(padding) * np.arange(len(texts)) + 1, texts.lengths + 1
    )
    return starts.holding(
        (sliding_windows[starts.values] >> 8 * (7 - order)).view(np.int64)
        | _length_marker(order + 1)
    )


def _length_marker(num_bytes: int) -> int:
    return 1 << 8 * num_bytes


def _last(num_bytes: int) -> Column:
    return (
        F.col("path")
        .bitwiseAND(_length_marker(num_bytes) - 1)
        .bitwiseOR(_length_marker(num_bytes))
    )


def _path_suffixes(order: int) -> Column:
    """Return the suffixes of a maximum-order path, one per context length, starting with the empty context."""
    return F.array(*(_last(num_bytes) for num_bytes in range(1, order + 2)))


def _backoff_path(order: int) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("path") >= _length_marker(num_bytes + 1), _last(num_bytes))
            for num_bytes in range(order, -1, -1)
        )
    )
