"""Detect and remove passages that are near-duplicates of text in earlier documents.

1. Summarise each text's word shingles as compact windows, once per hash function.
2. Find the windows whose min-hash also occurs in another document and combine them across hash
   functions. Passages that match under enough hash functions become candidates.
3. Look up every shingle of each candidate text in all earlier candidate texts at once, then
   verify spans of any length by Jaccard similarity.

No step generates document pairs, so the cost per copy is constant even if millions of documents share a passage.

Rows with a null ``doc_id`` are dropped, extra columns never cause name conflicts, and empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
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
from strata.llm.compact_windows import (
    CompactWindows,
    build_compact_windows,
    find_overlaps,
)
from strata.llm.corpus import (
    TEXT_KEY,
    WORD_PATTERN,
    nest_metadata,
    text_version,
    select_texts,
    unnest_metadata,
    text_or_empty,
)
from strata.llm.expressions import let
from strata.llm.hashing import LOWERCASE_TABLE, ngram_hashes, word_hashes
from strata.llm.holders import (
    Entries,
    estimate_bucket_count,
    map_with_first_occurrences,
)
from strata.llm.tasks import Columns, iter_blocks

# A global position packs the text index into the high bits and the offset within the text into this many low bits.
_TEXT_BITS = 32

_CANDIDATES_SCHEMA = "doc_id long, version int"
_PASSAGES_SCHEMA = """
    doc_id long, source_doc_id long, first_word int, end_word int, n_shingles long, similarity double, version int,
    copied array<struct<first_word: int, end_word: int>>
"""


@dataclass(frozen=True)
class PassageConfig:
    """Settings for matching passages of at least ``min_words`` words at a shingle Jaccard ``similarity`` threshold.

    A candidate's min-hash must match under ``agreeing`` of the ``hashes`` hash functions. With the defaults,
    candidate recall is 100% for exact duplicates and 99.8% at the minimum length and similarity. A longer
    passage is detected if any part of it is a candidate.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 16
    agreeing: int = 8

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.agreeing <= self.hashes
        ):
            raise ConfigurationError(
                "a passage needs at least one shingle, and a candidate 1 to all of the hashes"
            )
        if not 0 < self.similarity <= 1:
            raise ConfigurationError("the similarity must be above 0 and at most 1")

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1


def find_duplicate_passages(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row per duplicate passage and earlier source document.

    A passage covers the zero-based word range [``first_word``, ``end_word``) of the text keyed by ``doc_id`` and
    ``version``. A shingle is matched if it also occurs under a smaller id, and its source is the first document
    containing it. A passage is a maximal union of spans that have at least ``min_words`` words, start and end
    with a matched shingle, and meet the similarity threshold over their full length. It can therefore combine
    several sources, but only texts that contain a candidate. Unmatched words count as one-for-one substitutions,
    unless the shingles on both sides share a source that has fewer words between them.

    ``similarity`` is the fraction of the passage's shingles that are matched, and ``n_shingles`` is the number
    attributed to ``source_doc_id``. ``copied`` holds their word spans, including edits shorter than a shingle.
    Every source is listed, so a passage has at most one row per shingle. These rows share the same
    ``similarity``, which describes the passage rather than the document pair.

    Matching ignores ASCII case and whitespace differences. First occurrences and empty, null or short texts
    produce no rows. Repeats within the same id are ignored, and duplicate input rows are reported once.
    """
    texts = select_texts(docs, text_version())
    num_buckets = estimate_bucket_count(texts)
    extract_windows = partial(_windows, passages=passages)
    extract_shingles = partial(_shingles_with_positions, passages=passages)
    candidates = map_with_first_occurrences(
        texts,
        extract_windows,
        partial(_find_candidates, passages=passages),
        _CANDIDATES_SCHEMA,
        num_buckets,
    )
    candidate_texts = texts.join(candidates, TEXT_KEY, "semi")
    verify = partial(_verify_passages, passages=passages)
    return map_with_first_occurrences(
        candidate_texts,
        extract_shingles,
        verify,
        _PASSAGES_SCHEMA,
        num_buckets,
        _source_position_lanes,
        exact=True,
    ).distinct()


def remove_duplicate_passages(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove the words reported by :func:`find_duplicate_passages`, along with their trailing whitespace.

    New text inside a passage is kept if it is at least one shingle long, since no earlier document contains it.
    """
    copied = duplicates.select(*TEXT_KEY, F.explode("copied").alias("span"))
    spans = copied.groupBy(*TEXT_KEY).agg(
        F.sort_array(F.collect_set("span")).alias("spans")
    )

    def drop_copied_words(words: Column) -> Column:
        starts = F.array_prepend("spans.end_word", 0)
        stops = F.array_append("spans.first_word", F.size(words))
        return F.flatten(
            F.zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(words, start + 1, stop - start),
            )
        )

    words = F.regexp_extract_all(text_or_empty(), F.lit(rf"\s*+{WORD_PATTERN}\s*"), 0)
    docs_with_spans = (
        nest_metadata(docs).select("*", text_version()).join(spans, TEXT_KEY, "left")
    )
    return unnest_metadata(
        docs_with_spans,
        F.when(
            F.col("spans").isNotNull(), F.array_join(let(words, drop_copied_words), "")
        ),
    )


def _hash_shingles(block: pa.RecordBatch, passages: PassageConfig) -> RaggedArray:
    texts = RaggedArray.of_bytes(block["text"])
    return ngram_hashes(
        word_hashes(texts.holding(LOWERCASE_TABLE.take(texts.values))),
        passages.shingle_words,
    )


def _windows(batch: pa.RecordBatch, passages: PassageConfig) -> Iterator[Entries]:
    """Yield compact windows ordered by text and hash function, with the number of minimum-length passages in each."""
    for block in iter_blocks([batch]):
        shingles = _hash_shingles(block, passages)
        windows_per_hash = (
            build_compact_windows(shingles, hash_index, passages.min_shingles)
            for hash_index in range(passages.hashes)
        )
        windows = CompactWindows(*map(np.concatenate, zip(*windows_per_hash)))
        row_indices = shingles.owner_of(windows.centres)
        entries = {name: block[name].to_numpy()[row_indices] for name in TEXT_KEY} | {
            "in_text": np.int32(shingles.lengths - passages.min_shingles + 1)[
                row_indices
            ],
            "in_window": np.int32(windows.passages(passages.min_shingles)),
            "hash": windows.signatures,
        }
        order = stable_argsort(row_indices)
        yield {name: values[order] for name, values in entries.items()}


def _find_candidates(windows: Entries, passages: PassageConfig) -> Columns:
    """Return the keys of texts with a passage covered by shared windows under enough hash functions."""
    is_text_start = changes(windows["doc_id"], windows["version"])
    is_shared = windows["shared"]
    text_indices = np.cumsum(is_text_start) - 1
    offsets = lengths_to_offsets(windows["in_window"])[:-1]
    starts = (
        text_indices << _TEXT_BITS
        | (offsets - offsets[is_text_start][text_indices]) % windows["in_text"]
    )[is_shared]
    starts, _ = find_overlaps(
        starts, starts + windows["in_window"][is_shared], passages.agreeing
    )
    return [
        windows[name][is_text_start][np.unique(starts >> _TEXT_BITS)]
        for name in TEXT_KEY
    ]


def _shingles_with_positions(
    batch: pa.RecordBatch, passages: PassageConfig
) -> Iterator[Entries]:
    for block in iter_blocks([batch]):
        shingles = _hash_shingles(block, passages)
        word_offsets = np.int32(
            np.arange(len(shingles.values)) - shingles.spread(shingles.offsets[:-1])
        )
        shingle_columns = {
            "word": word_offsets,
            "slot": word_offsets.astype(np.int8),
            "hash": shingles.values,
        }
        yield {
            name: shingles.spread(block[name].to_numpy()) for name in TEXT_KEY
        } | shingle_columns


def _source_position_lanes(counts: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Return each duplicate shingle's source position modulo 256. Unique shingles get 0, which compresses well."""
    return np.where(counts > 1, slots, 0)


def _verify_passages(shingles: Entries, passages: PassageConfig) -> Columns:
    """Build verified passages from the shingles found in earlier documents, with one row per passage and source."""
    matched = {
        name: values[shingles["first_id"] < shingles["doc_id"]]
        for name, values in shingles.items()
    }
    is_text_start = changes(matched["doc_id"], matched["version"]) | (
        matched["word"] <= np.roll(matched["word"], 1)
    )
    positions = np.cumsum(is_text_start) << _TEXT_BITS | matched["word"]
    starts, ends = _find_similar_spans(
        positions, _count_gap_shingles(matched), passages
    )

    lengths = ends - starts - passages.shingle_words + 1
    first_matches = np.searchsorted(positions, starts)
    match_indices = ragged_arange(
        first_matches, np.searchsorted(positions, starts + lengths) - first_matches
    )
    similarities = match_indices.lengths / lengths
    shingle_sources = match_indices.holding(matched["first_id"][match_indices.values])
    passage_indices, source_ids, counts, copied = _aggregate_sources(
        shingle_sources, positions[match_indices.values], passages
    )
    doc_ids, versions = (
        matched[name][first_matches[passage_indices]] for name in TEXT_KEY
    )
    return (
        doc_ids,
        source_ids,
        np.int32(starts[passage_indices]),
        np.int32(ends[passage_indices]),
        counts,
        similarities[passage_indices],
        versions,
        copied,
    )


def _count_gap_shingles(matched: Entries) -> np.ndarray:
    """Count the shingles between each match and the previous one, summed over the text and its source."""
    text_gaps = np.int64(matched["word"] - np.roll(matched["word"], 1) - 1)
    # Integer wraparound can only underestimate a gap, so it causes no false negatives.
    source_gaps = (matched["lane"] - np.roll(matched["lane"], 1) - 1).astype(np.uint8)
    return text_gaps + np.where(
        changes(matched["first_id"]), text_gaps, np.minimum(text_gaps, source_gaps)
    )


def _find_similar_spans(
    positions: np.ndarray, gap_counts: np.ndarray, passages: PassageConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged word spans between ``positions`` that meet the length and similarity thresholds.

    A span reaches similarity p / q if its score is non-negative, counting q - p per matched shingle and -p per
    unmatched one. The longest span from a position therefore ends at the last point where the cumulative score
    is at least its value just before that position.
    """
    penalty, denominator = (
        Fraction(passages.similarity).limit_denominator().as_integer_ratio()
    )
    reward = denominator - penalty
    # The penalty at a text boundary exceeds the total reward, so spans never cross texts.
    cumulative_scores = np.cumsum(
        reward
        - np.where(
            changes(positions >> _TEXT_BITS),
            reward * len(positions) + 1,
            penalty * gap_counts,
        )
    )
    suffix_max = np.maximum.accumulate(cumulative_scores[::-1])[::-1]
    ends = (
        positions[np.searchsorted(-suffix_max, reward - cumulative_scores, "right") - 1]
        + passages.shingle_words
    )
    is_long_enough = ends - positions >= passages.min_words
    return merge_intervals(positions[is_long_enough], ends[is_long_enough])


def _aggregate_sources(
    shingle_sources: RaggedArray, positions: np.ndarray, passages: PassageConfig
) -> Columns:
    """Group by passage and source, returning the passage index, source id, shingle count and copied word spans."""
    passage_indices = shingle_sources.owners
    source_ids = shingle_sources.values
    shingle_words = passages.shingle_words
    is_span_start = changes(passage_indices) | (
        positions - np.roll(positions, 1) >= 2 * shingle_words
    )
    ends = np.where(
        np.roll(is_span_start, -1), positions + shingle_words, np.roll(positions, -1)
    )
    run_starts, run_lengths = find_runs(np.cumsum(is_span_start | changes(source_ids)))
    order = np.lexsort([source_ids[run_starts], passage_indices[run_starts]])
    run_starts = run_starts[order]
    run_lengths = run_lengths[order]
    group_starts = np.flatnonzero(
        changes(passage_indices[run_starts], source_ids[run_starts])
    )
    grouped_runs = RaggedArray(run_lengths, np.append(group_starts, len(run_starts)))
    bounds = np.int32(positions[run_starts]), np.int32(
        ends[run_starts + run_lengths - 1]
    )
    spans = pa.StructArray.from_arrays(bounds, ["first_word", "end_word"])
    return (
        passage_indices[run_starts[group_starts]],
        source_ids[run_starts[group_starts]],
        grouped_runs.sums(),
        grouped_runs.holding(spans).as_lists(),
    )
