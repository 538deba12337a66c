"""A word unigram model with additive smoothing, used as a baseline for more complex language models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import RaggedArray, lengths_to_offsets
from strata.llm.corpus import TEXT_KEY, text_version, select_texts
from strata.llm.frequent import broadcast_most_frequent
from strata.llm.hashing import IS_WORD_BYTE, LOWERCASE_TABLE, word_spans
from strata.llm.tasks import (
    Columns,
    iter_blocks,
    coalesce_batches,
    map_blocks,
    map_partitions,
)
from strata.operators.skew import lookup
from strata.runtime.scratch import stage

MAX_BROADCAST_WORDS = 1 << 18
MAX_BROADCAST_WORD_BYTES = 64

_BUFFER_BYTES = 16 << 20
_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class UnigramModel:
    """The ``count`` of each ``word``, with the total in ``tokens``. The empty string is the end-of-text token."""

    counts: DataFrame
    tokens: int
    distinct: int


def train(docs: DataFrame) -> UnigramModel:
    """Count ASCII-lowercased words plus one end-of-text token per row, including empty, null and duplicate texts."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        words = (
            pa.record_batch({"word": _tokenise(block["text"]).values})
            for block in iter_blocks(batches)
        )
        return (
            batch["word"].value_counts().flatten()
            for batch in coalesce_batches(words, _BUFFER_BYTES)
        )

    partial_counts = map_partitions(
        select_texts(docs).select("text"), count_words, "word string, count long"
    )
    counts = stage(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    return UnigramModel(
        counts, *counts.agg(F.nvl(F.sum("count"), F.lit(0)), F.count("*")).first()
    )


def score(
    docs: DataFrame,
    model: UnigramModel,
    smoothing: float = 0.1,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``version``, ``n_tokens``, ``n_known`` and the log10 probability ``score`` for each row.

    Out-of-vocabulary words share one extra vocabulary entry. An empty or null text has only the end-of-text
    token, and duplicate rows are preserved. The ``broadcast_words`` most frequent short words use a broadcast
    lookup and the rest use a join; the split does not affect the result.
    """
    short_words = model.counts.where(F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    broadcast_vocab = broadcast_most_frequent(short_words, broadcast_words)

    def score_frequent(block: pa.RecordBatch) -> Columns:
        tokens = _tokenise(block["text"])
        vocab = broadcast_vocab.value
        indices = (
            pc.index_in(tokens.values, vocab["word"].cast(tokens.type.value_type))
            .fill_null(-1)
            .to_numpy()
        )
        is_rare = RaggedArray(indices < 0, tokens.offsets.to_numpy())
        log_counts = np.append(np.log10(vocab["count"].to_numpy() + smoothing), 0.0)
        rare_words = pa.ListArray.from_arrays(
            lengths_to_offsets(is_rare.sums()), tokens.values.filter(is_rare.values)
        )
        return (
            block["doc_id"],
            block["version"],
            is_rare.lengths,
            is_rare.holding(log_counts[indices]).sums(),
            rare_words,
        )

    schema = (
        "doc_id long, version int, n_tokens long, log_counts double, rare array<string>"
    )
    partial_scores = map_blocks(
        select_texts(docs, text_version()),
        score_frequent,
        schema,
        block_size=_BLOCK_BYTES,
    )
    partial_scores = stage(
        partial_scores.withColumn("row_id", F.monotonically_increasing_id())
    )
    rare_scores = (
        lookup(
            partial_scores.select("row_id", F.explode("rare").alias("word")),
            model.counts,
            "word",
            row_key="row_id",
        )
        .groupBy("row_id")
        .agg(
            F.count_if(F.col("count").isNull()).alias("n_unknown"),
            F.sum(F.log10(F.nvl("count", F.lit(0)) + smoothing)).alias(
                "rare_log_counts"
            ),
        )
    )
    log_total = F.log10(F.lit(model.tokens + smoothing * (model.distinct + 1)))
    return (
        partial_scores.join(rare_scores, "row_id", "left")
        .fillna(0, ["n_unknown", "rare_log_counts"])
        .withColumn("n_known", F.col("n_tokens") - F.col("n_unknown"))
        .withColumn(
            "score",
            F.col("log_counts")
            + F.col("rare_log_counts")
            - F.col("n_tokens") * log_total,
        )
        .select(*TEXT_KEY, "n_tokens", "n_known", "score")
    )


def _tokenise(column: pa.Array) -> pa.ListArray:
    """Split each text into ASCII-lowercased words and append an empty end-of-text token."""
    texts = RaggedArray.of_bytes(column)
    starts, ends = word_spans(texts)
    lengths = np.insert(ends - starts.values, starts.offsets[1:], 0)
    words = RaggedArray(
        LOWERCASE_TABLE.take(texts.values[IS_WORD_BYTE.take(texts.values)]),
        lengths_to_offsets(lengths),
    )
    return pa.ListArray.from_arrays(
        starts.offsets + np.arange(len(texts) + 1), words.as_binary().cast(pa.binary())
    )
