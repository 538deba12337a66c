"""A quality classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Shards are trained in parallel and their weights averaged. Scoring takes the dot product of a
text's sparse features with the averaged weight vector, so it needs no shuffle.

Rows with a null ``doc_id`` are dropped, extra columns never cause name conflicts, and empty input gives empty output.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.errors import ConfigurationError
from strata.llm.arrays import RaggedArray, changes, count_values_per_row
from strata.llm.corpus import (
    nest_metadata,
    drop_null_ids,
    select_texts,
    unnest_metadata,
)
from strata.llm.hashing import (
    IS_WORD_BYTE,
    LOWERCASE_TABLE,
    SubstringHashes,
    mix64,
    ngram_hashes,
    word_spans,
)
from strata.llm.tasks import Columns, iter_blocks, map_blocks, map_groups
from strata.runtime.scratch import StagingArea

MAX_FEATURE_BITS = 24
DEFAULT_THRESHOLD = 0.3

# Treat each run of punctuation as a separate word.
_WORD_CLASSES = IS_WORD_BYTE.astype(np.uint8)
_WORD_CLASSES[list(string.punctuation.encode())] = 2

# Map each character class to one representative byte for word-shape features. Punctuation is unchanged.
_BYTE_SHAPES = np.arange(256)
for _alike in (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    b"0123456789",
    range(128, 256),
):
    _BYTE_SHAPES[list(_alike)] = _alike[0]


@dataclass(frozen=True)
class NgramFeatureHasher:
    """Hashes n-grams of up to ``longest`` words into ``2**bits`` features.

    Each n-gram is counted once by its lowercased text and once by its word shapes (the character classes
    of each word's first and last characters, and whether it repeats the previous word). Shape features
    generalise to words and languages not seen in training.
    """

    bits: int = 20
    longest: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= MAX_FEATURE_BITS or self.longest < 1:
            raise ConfigurationError(
                f"features take 1 to {MAX_FEATURE_BITS} bits and at least one word"
            )

    def of(self, column: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's feature indices and values.

        Values are square roots of relative frequencies, which normalises for text length.
        """
        texts = RaggedArray.of_bytes(column)
        starts, ends = word_spans(texts, _WORD_CLASSES)
        word_hashes = mix64(
            SubstringHashes(LOWERCASE_TABLE.take(texts.values)).of(starts.values, ends)
        )
        is_repeat = ~(changes(word_hashes) | changes(starts.owners))
        shape_hashes = mix64(
            _BYTE_SHAPES[texts.values[starts.values]] << 9
            | _BYTE_SHAPES[texts.values[ends - 1]] << 1
            | is_repeat
        )
        ngrams = [
            ngram_hashes(starts.holding(words), n)
            for words in (word_hashes, shape_hashes)
            for n in range(1, self.longest + 1)
        ]
        hashes = np.concatenate([grams.values for grams in ngrams])
        indices, counts = count_values_per_row(
            hashes >> (64 - self.bits),
            np.concatenate([g.owners for g in ngrams]),
            len(texts),
        )
        return indices, np.sqrt(counts / indices.spread(indices.holding(counts).sums()))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with L1/L2 penalties and per-feature learning rate ``alpha / (beta + gradient norm)``."""

    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.001
    epochs: int = 5

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, float]], num_weights: int
    ) -> np.ndarray:
        """Fit and return the weights, with one update per (indices, values, label) example per epoch."""
        z = np.zeros(num_weights)
        grad_sq_sums = np.zeros(num_weights)
        for _ in range(self.epochs):
            for indices, values, label in examples:
                old_sq_sums = grad_sq_sums[indices]
                weights = self._leader(z[indices], old_sq_sums)
                gradient = (_sigmoid((weights * values).sum()) - label) * values
                new_sq_sums = grad_sq_sums[indices] = old_sq_sums + gradient**2
                z[indices] += (
                    gradient
                    - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
                    / self.alpha
                    * weights
                )
        return self._leader(z, grad_sq_sums)

    def _leader(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss; exactly 0 where ``abs(z) <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. ``weights`` holds one weight per hashed feature, followed by the intercept."""

    features: NgramFeatureHasher
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        indices, values = self.features.of(texts)
        return _sigmoid(
            indices.holding(self.weights[indices.values] * values).sums()
            + self.weights[-1]
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 100_000,
    shard_examples: int = 4096,
    features: NgramFeatureHasher = NgramFeatureHasher(),
    optimiser: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a classifier on the 0/1 column ``label_col`` of ``labels``, joined to the texts on ``doc_id``.

    max_examples: maximum number of labelled ids, sampled by hash. This bounds the size of the only
        broadcast, which avoids shuffling the corpus.
    shard_examples: approximate number of training examples per task.

    Null labels are ignored, multiple labels for an id are averaged, and duplicate documents count as
    separate examples. With no examples, every score is 0.5. Partitioning does not affect the model.
    """
    num_weights = 2**features.bits + 1

    def fit_shard(shard: pa.RecordBatch) -> Columns:
        examples = []
        for block in iter_blocks([shard.sort_by("turn")]):
            indices, values = features.of(block["text"])
            values = indices.holding(values)
            for row, target in enumerate(block["label"].to_pylist()):
                examples.append(
                    (
                        np.int32(np.append(indices[row], -1)),
                        np.float32(np.append(values[row], 1)),
                        target,
                    )
                )
        weights = optimiser.fit(examples, num_weights) * len(examples)
        nonzero_indices = np.flatnonzero(weights)
        # Store the example count at the index after the weights; it is the denominator of the weighted average.
        return np.append(nonzero_indices, num_weights), np.append(
            weights[nonzero_indices], len(examples)
        )

    targets = (
        drop_null_ids(labels)
        .where(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
    )
    with StagingArea() as staging:
        sample = staging.stage(
            targets.orderBy(F.hash("doc_id"), "doc_id").limit(max_examples)
        )
        num_shards = max(1, math.ceil(sample.count() / shard_examples))
        examples = (
            select_texts(docs)
            .join(F.broadcast(sample), "doc_id")
            .withColumn("turn", F.xxhash64("doc_id", "text"))
            .withColumn("shard", F.pmod("turn", F.lit(num_shards)))
        )
        shard_weights = map_groups(
            examples, ["shard"], fit_shard, "slot long, weight double"
        )
        sparse_sums = (
            shard_weights.groupBy("slot").agg(F.sum("weight").alias("weight")).toArrow()
        )
    sums = np.zeros(num_weights + 1)
    sums[sparse_sums["slot"].to_numpy()] = sparse_sums["weight"].to_numpy()
    return QualityModel(features, np.float32(sums[:-1] / max(sums[-1], 1)))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for each row.

    The score depends only on the full text, so identical texts get the same score. An empty or null text
    is scored by the intercept alone.
    """
    score_block = _broadcast_scorer(docs, model)
    return map_blocks(
        select_texts(docs),
        lambda block: (block["doc_id"], score_block(block)),
        "doc_id long, score double",
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows whose :func:`score` is at least ``threshold``, with all columns unchanged."""
    score_block = _broadcast_scorer(docs, model)
    nested_docs = nest_metadata(docs)
    return unnest_metadata(
        map_blocks(
            nested_docs,
            lambda block: block.filter(score_block(block) >= threshold).columns,
            nested_docs.schema,
        )
    )


def _broadcast_scorer(
    docs: DataFrame, model: QualityModel
) -> Callable[[pa.RecordBatch], np.ndarray]:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return lambda block: broadcast_model.value.score(block["text"])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
