"""Document fingerprinting by winnowing, using only built-in functions and no shuffle.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). Two texts that share ``window + k - 1`` consecutive words share a fingerprint, whose
positions locate the match. Matches of fewer than ``k`` words are not reported between longer texts.

Rows with a null ``doc_id`` are dropped, extra columns cause no name collisions, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.errors import ConfigurationError
from strata.llm.corpus import select_texts
from strata.llm.expressions import let

# Thai, Lao, kana and Han are written without spaces, so each character is a token. Other runs split every 32 characters.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF"
TOKEN_PATTERN = (
    rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}]{{1,32}}|[{_UNSPACED_SCRIPT_RANGES}]"
)

ROTATION_BITS = 7
_POSITION_MASK = 2**31 - 1


def fingerprint_documents(docs: DataFrame, k: int = 5, window: int = 8) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` from :func:`winnow` for each row. Duplicate rows are preserved."""
    return select_texts(docs).select(
        "doc_id", winnow(F.col("text"), k, window).alias("fingerprint")
    )


def winnow(text: Column, k: int = 5, window: int = 8) -> Column:
    """Return each window's minimum k-gram ``hash`` and its word ``position``, ordered by position.

    Ties go to the rightmost k-gram. Case and whitespace differences are ignored. A text of fewer than
    ``k`` words forms one k-gram, and fewer than ``window`` k-grams form one window. A null text, or one
    without words, has an empty fingerprint.
    """
    if k < 1 or window < 1:
        raise ConfigurationError("k-grams and windows need at least one word")
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )
    kgram_hashes = let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: _rolling_hashes(hashes, k),
    )
    return let(kgram_hashes, lambda hashes: _window_minima(hashes, window))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size, union_size = (
        F.size(op(left["hash"], right["hash"]))
        for op in (F.array_intersect, F.array_union)
    )
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def _rolling_hashes(word_hashes: Column, k: int) -> Column:
    """Compute the cyclic polynomial hash of every k-gram. Each pass adds the next word to all of the hashes."""

    def update_hashes(kgram_hashes: Column, offset: int) -> Column:
        return F.transform(
            kgram_hashes,
            lambda h, i: _rotate_left(h).bitwiseXOR(
                F.nvl(F.get(word_hashes, i + offset), F.lit(0))
            ),
        )

    kgram_hashes = F.slice(
        word_hashes, 1, F.greatest(F.size(word_hashes) - k + 1, F.lit(1))
    )
    for offset in range(1, k):
        kgram_hashes = update_hashes(kgram_hashes, offset)
    return kgram_hashes


def _rotate_left(value: Column) -> Column:
    return F.shiftleft(value, ROTATION_BITS).bitwiseOR(
        F.shiftrightunsigned(value, 64 - ROTATION_BITS)
    )


def _window_minima(kgram_hashes: Column, window: int) -> Column:
    """Return the distinct sliding-window minima as structs of ``hash`` and ``position``.

    Each sort key packs a hash's high bits above its inverted position, so ties go to the rightmost hash.
    """

    def sliding_min(sort_keys: Column) -> Column:
        window_starts = F.slice(
            sort_keys, 1, F.greatest(F.size(sort_keys) - window + 1, F.lit(1))
        )
        return F.transform(
            window_starts, lambda _, i: F.array_min(F.slice(sort_keys, i + 1, window))
        )

    def decode_sort_key(sort_key: Column) -> Column:
        position = F.bitwise_not(sort_key).bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            kgram_hashes[position].alias("hash"), position.alias("position")
        )

    sort_keys = F.transform(kgram_hashes, lambda h, i: h.bitwiseOR(_POSITION_MASK) - i)
    return F.transform(F.array_distinct(let(sort_keys, sliding_min)), decode_sort_key)
