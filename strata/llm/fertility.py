"""Quality filters based on tokenizer fertility: flag text that public tokenizers split unusually for its language.

Three kinds of metric are computed for every text: characters per token, the fraction of byte-fallback
tokens, and token entropy. Outlier bounds for each metric come from per-language quartiles, so no
threshold has to be tuned for a language or a vocabulary.

Rows with a null ``doc_id`` are dropped, other columns never collide, and empty input gives empty output.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import (
    RaggedArray,
    isin_sorted,
    lengths_to_offsets,
    count_values_per_row,
)
from strata.llm.corpus import WORD_PATTERN, select_texts
from strata.llm.hashing import IS_WORD_BYTE, ngram_hashes, word_hashes
from strata.llm.sentence_pieces import SentencePieceModel
from strata.llm.tasks import Columns, map_blocks
from strata.llm.vocabularies import (
    ENCODING_BLOCK_BYTES,
    JsonTokenizer,
    broadcast_tokenizer,
)
from strata.operators.skew import lookup
from strata.runtime.scratch import stage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WORDS = 5
SYMBOLS = b"#*$%&|<>"

# Letters in unlisted Unicode scripts, and texts without letters, map to "Other".
SCRIPTS = (
    "Other",
    "Arabic",
    "Armenian",
    "Bengali",
    "Cyrillic",
    "Devanagari",
    "Ethiopic",
    "Georgian",
    "Greek",
    "Han",
    "Hangul",
    "Hebrew",
    "Hiragana",
    "Katakana",
    "Khmer",
    "Latin",
    "Myanmar",
    "Tamil",
    "Telugu",
    "Thai",
)

# Entropy grows with text length up to about this many tokens, then plateaus.
ENTROPY_TOKENS = 128


@dataclass(frozen=True)
class OutlierBand:
    """Outlier rule for a metric: which tails to reject, and the minimum margin beyond its quartiles."""

    measure: str
    min_margin: float
    below: bool = True
    above: bool = True


OUTLIER_BANDS = (
    OutlierBand("chars_per_piece", 0.25),
    OutlierBand("chars_per_byte_token", 0.25),
    OutlierBand("fallback_share", 0.05, below=False),
    OutlierBand("relative_entropy", 0.15, above=False),
)

_METRICS_SCHEMA = """
    doc_id long, lang string, n_dup_lines long, script string, word_chars long, n_symbols long, n_words long,
    n_repeat_words long, n_pieces long, chars_per_piece double, chars_per_byte_token double, fallback_share double,
    entropy double, relative_entropy double
"""


def measure(
    docs: DataFrame, piece_model_path: str, byte_tokenizer_path: str
) -> DataFrame:
    """Compute quality metrics for each row without a shuffle. ``lang`` is passed through if present.

    Counts: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier one) and ``n_repeat_words`` (words covered by 5-grams that occur more than once in the text).
    ``base_failed`` flags texts with fewer than ten words or more than 20% repeated words.

    Fertility: ``chars_per_piece`` and ``chars_per_byte_token`` for the two tokenizers; ``fallback_share``,
    the fraction of pieces that are non-whitespace byte fallbacks; piece ``entropy`` in bits; and
    ``relative_entropy``, which corrects for short texts. ``script`` is the most common script among the
    letters, with ties broken by order in ``SCRIPTS``. All numeric metrics are 0 for empty or null text.
    """
    piece_model = broadcast_tokenizer(
        docs.sparkSession, piece_model_path, SentencePieceModel
    )
    byte_tokenizer = broadcast_tokenizer(
        docs.sparkSession, byte_tokenizer_path, JsonTokenizer
    )

    def compute_block_metrics(block: pa.RecordBatch) -> Columns:
        texts = RaggedArray.of_bytes(block["text"])
        n_chars = texts.holding(texts.values & 0xC0 != 0x80).sums()
        return (
            *block.select(["doc_id", "lang", "n_dup_lines"]).columns,
            _detect_dominant_scripts(texts, n_chars),
            n_chars - texts.holding(~IS_WORD_BYTE[texts.values]).sums(),
            texts.holding(
                np.isin(texts.values, np.frombuffer(SYMBOLS, np.uint8))
            ).sums(),
            *_word_counts(texts),
            *_compute_fertility_metrics(
                texts, n_chars, piece_model(), byte_tokenizer()
            ),
        )

    lang = (
        (F.col("lang") if "lang" in docs.columns else F.lit(None))
        .cast("string")
        .alias("lang")
    )
    texts_df = (
        select_texts(docs, lang)
        .withColumn(
            "lines",
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .select(
            "doc_id",
            "text",
            "lang",
            (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        )
    )
    is_too_short = F.col("n_words") < MIN_WORDS
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    metrics_df = map_blocks(
        texts_df,
        compute_block_metrics,
        _METRICS_SCHEMA,
        block_size=ENCODING_BLOCK_BYTES,
    )
    return metrics_df.withColumn("base_failed", is_too_short | is_repetitive)


def flag_outliers(
    metrics_df: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 30
) -> DataFrame:
    """Add ``out_of_band`` (the names of the outlying metrics) and ``kept`` to the output of :func:`measure`.

    Bounds extend ``iqr_multiplier`` interquartile ranges beyond the quartiles of the language's documents
    that pass the base rules, and are wider for texts shorter than the median, whose metrics are noisier.
    Bounds are inclusive. A null language, or one with fewer than ``min_documents``, falls back to its
    script's bounds; if the script is also too rare, only the base rules apply. Rows are not deduplicated.
    """
    metrics_df = joined_df = stage(metrics_df)
    for group_col in ("lang", "script"):
        stats = stage(_compute_quartiles(metrics_df, group_col, min_documents))
        joined_df = lookup(
            joined_df, stats, group_col, row_key="doc_id", keys_like=metrics_df
        )
    stats = F.coalesce("lang_norms", "script_norms")
    violations = [
        F.when(_is_outlier(band, stats, iqr_multiplier), band.measure)
        for band in OUTLIER_BANDS
    ]
    flagged_df = joined_df.select(
        *metrics_df.columns, F.array_compact(F.array(*violations)).alias("out_of_band")
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("out_of_band") == 0)
    )


def _compute_quartiles(
    metrics_df: DataFrame, group_col: str, min_documents: int
) -> DataFrame:
    """Compute quartiles per group. ``percentile`` tracks every distinct value, so round to keep cardinality low."""
    quartiles = [
        F.percentile(F.round(band.measure, 3), [0.25, 0.75]).alias(band.measure)
        for band in OUTLIER_BANDS
    ]
    median_pieces = F.exp(F.median(F.round(F.log("n_pieces"), 2))).alias("n_pieces")
    return (
        metrics_df.where(~F.col("base_failed") & F.col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(
            F.count("*").alias("documents"),
            F.struct(median_pieces, *quartiles).alias(f"{group_col}_norms"),
        )
        .where(F.col("documents") >= min_documents)
        .drop("documents")
    )


def _is_outlier(band: OutlierBand, stats: Column, iqr_multiplier: float) -> Column:
    value = F.col(band.measure)
    q1 = stats[band.measure][0]
    q3 = stats[band.measure][1]
    noise_factor = F.sqrt(
        F.greatest(F.try_divide(stats["n_pieces"], F.col("n_pieces")), F.lit(1.0))
    )
    margin = (
        F.greatest(iqr_multiplier * (q3 - q1), F.lit(band.min_margin)) * noise_factor
    )
    return (F.lit(band.below) & (value < q1 - margin)) | (
        F.lit(band.above) & (value > q3 + margin)
    )


def _compute_fertility_metrics(
    texts: RaggedArray,
    n_chars: np.ndarray,
    model: SentencePieceModel,
    tokenizer: JsonTokenizer,
) -> Columns:
    n_byte_tokens = tokenizer.encode(texts).lengths
    pieces = model.encode(texts)
    divisor = np.maximum(pieces.lengths, 1)
    is_fallback = (model.fallback_bytes >= 0) & IS_WORD_BYTE[model.fallback_bytes]
    distinct_pieces, counts = count_values_per_row(
        pieces.values, pieces.owners, len(pieces)
    )
    probabilities = counts / distinct_pieces.spread(divisor)
    entropy = distinct_pieces.holding(probabilities * np.log2(1 / probabilities)).sums()
    return (
        pieces.lengths,
        n_chars / divisor,
        n_chars / np.maximum(n_byte_tokens, 1),
        pieces.holding(is_fallback[pieces.values]).sums() / divisor,
        entropy,
        entropy / np.log2(np.clip(divisor, 2, ENTROPY_TOKENS)),
    )


def _word_counts(texts: RaggedArray) -> Columns:
    """Return each text's word count and the number of words covered by a repeated n-gram."""
    words = word_hashes(texts)
    ngrams = ngram_hashes(words, REPEAT_WORDS)
    keys = ngrams.values + ngrams.owners.astype(np.uint64)
    sorted_keys = np.sort(keys)
    duplicate_indices = np.flatnonzero(
        isin_sorted(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    )
    ngram_starts = (
        duplicate_indices
        + (words.offsets - ngrams.offsets)[ngrams.owner_of(duplicate_indices)]
    )
    is_repeated = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WORDS):
        is_repeated[ngram_starts + offset] = True
    return words.lengths, words.holding(is_repeated).sums()


def _detect_dominant_scripts(texts: RaggedArray, n_chars: np.ndarray) -> list[str]:
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    scripts = RaggedArray(
        _build_script_lookup()[code_points], lengths_to_offsets(n_chars)
    )
    letter_scripts = scripts.where(scripts.values >= 0)
    return [
        SCRIPTS[np.bincount(letter_scripts[row], minlength=1).argmax()]
        for row in range(len(letter_scripts))
    ]


@cache
def _build_script_lookup() -> np.ndarray:
    """Build a lookup table from code point to index in ``SCRIPTS``, with -1 for non-letters."""
    table = np.full(sys.maxunicode + 1, -1, np.int8)
    characters = (
        np.arange(len(table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for script_id, script in enumerate(SCRIPTS):
        pattern = rf"[\p{{L}}&&\p{{Script={script}}}]+" if script_id else r"\p{L}+"
        for match in regex.finditer(pattern, characters, regex.VERSION1):
            table[match.start() : match.end()] = script_id
    return table
