"""Vectorised 64-bit hashing of byte strings, words and n-grams over blocks of text."""

from __future__ import annotations

import numpy as np

from strata.llm.arrays import RaggedArray, changes, ragged_arange

_BYTES = np.arange(256, dtype=np.uint8)
LOWERCASE_TABLE = np.frombuffer(_BYTES.tobytes().lower(), np.uint8)
IS_WORD_BYTE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))

# The increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.astype(np.uint64) + np.uint64(_BASE)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    return values ^ values >> 31


class SubstringHashes:
    """Polynomial hashes of substrings of ``data``, computed from prefix sums. Only the high bits are well mixed."""

    def __init__(self, data: np.ndarray):
        weighted = mix64(_BYTES).take(data) * _powers(_BASE, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(weighted, out=self._sums[1:])
        self._unshift = _powers(pow(_BASE, -1, 2**64), len(data))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._unshift[starts]


def word_spans(
    texts: RaggedArray, byte_classes: np.ndarray = IS_WORD_BYTE
) -> tuple[RaggedArray, np.ndarray]:
    """Return the start and end offsets of each text's words. A word is a run of bytes of the same non-zero class."""
    class_ids = byte_classes.take(texts.values)
    is_boundary = np.append(changes(class_ids), True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = class_ids[boundaries[:-1]] != 0
    starts = boundaries[:-1][is_word]
    return (
        RaggedArray(starts, np.searchsorted(starts, texts.offsets)),
        boundaries[1:][is_word],
    )


def word_hashes(texts: RaggedArray) -> RaggedArray:
    starts, ends = word_spans(texts)
    return starts.holding(mix64(SubstringHashes(texts.values).of(starts.values, ends)))


def ngram_hashes(words: RaggedArray, n: int) -> RaggedArray:
    """Hash every window of ``n`` consecutive values in each row."""
    starts = ragged_arange(words.offsets[:-1], np.maximum(words.lengths - n + 1, 0))
    hashes = mix64(words.values)
    for step in range(1, n):
        hashes = mix64(hashes[:-1] ^ words.values[step:])
    return starts.holding(hashes[starts.values])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
