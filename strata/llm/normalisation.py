"""SentencePiece text normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import NormalizerSpec

from strata.llm.arrays import RaggedArray, changes, lengths_to_offsets, ragged_arange
from strata.llm.vocabularies import SPACE

SPACE_MARK = "\u2581"


@dataclass(frozen=True)
class AlignedTexts:
    """Normalised texts with the source offset of each byte (``origins``) and of each text's end (``ends``)."""

    texts: RaggedArray
    origins: np.ndarray
    ends: np.ndarray

    def without(self, drop_indices: np.ndarray) -> AlignedTexts:
        offsets = self.texts.offsets - np.searchsorted(
            np.sort(drop_indices), self.texts.offsets
        )
        texts = RaggedArray(np.delete(self.texts.values, drop_indices), offsets)
        return AlignedTexts(texts, np.delete(self.origins, drop_indices), self.ends)


class Normaliser:
    """Rewrites texts using the longest matching rule of a precompiled character map, then normalises whitespace.

    The map is a double-array trie over UTF-8 bytes, followed by the null-terminated replacements.
    ``protected_symbols`` take precedence over all rules and are left unchanged. The output uses a plain
    space in place of the ``SPACE_MARK`` used in the model's pieces.
    """

    def __init__(self, spec: NormalizerSpec, protected_symbols: list[str]):
        self._spec = spec
        charsmap = spec.precompiled_charsmap
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        self._jumps = (self._units >> 10) << ((self._units & 0x200) >> 6)
        self._replacements = np.frombuffer(charsmap[trie_end:], np.uint8)
        pattern = b"|".join(
            re.escape(symbol.encode())
            for symbol in sorted(protected_symbols, key=len, reverse=True)
        )
        self._protected = re.compile(b"(?=(%b))" % pattern) if pattern else None

    def apply(self, source: RaggedArray) -> AlignedTexts:
        aligned, is_space = self._rewrite(source)
        starts = source.offsets[:-1]
        if self._spec.remove_extra_whitespaces:
            non_space_indices = np.flatnonzero(np.append(~is_space, True))
            aligned = _collapse_spaces(aligned)
            starts = non_space_indices[np.searchsorted(non_space_indices, starts)]
        aligned = _replace_space_marks(aligned)
        if self._spec.add_dummy_prefix:
            aligned = _add_prefix_space(aligned, starts)
        return (
            _strip_trailing_spaces(aligned)
            if self._spec.remove_extra_whitespaces
            else aligned
        )

    def _rewrite(self, source: RaggedArray) -> tuple[AlignedTexts, np.ndarray]:
        """Apply the rules and return the rewritten texts with a mask of the source bytes that map to a single space."""
        data = source.values
        is_space = source.values == SPACE
        source_offsets = np.arange(len(data), dtype=np.int32)
        source_offsets[data & 0xC0 == 0x80] = 0
        np.maximum.accumulate(source_offsets, out=source_offsets)
        if not len(self._units) and not self._protected:
            return AlignedTexts(source, source_offsets, source.offsets[1:]), is_space

        match_starts, match_lengths, replacement_starts, replacement_lengths = (
            _select_leftmost_longest(self._matches(source))
        )
        byte_pool = np.concatenate([data, self._replacements])
        match_indices = ragged_arange(match_starts, match_lengths)
        is_space[match_indices.values] = match_indices.spread(
            (replacement_lengths == 1) & (byte_pool[replacement_starts] == SPACE)
        )
        copy_starts = np.arange(len(data))
        copy_lengths = np.ones(len(data), np.int32)
        copy_lengths[match_indices.values] = 0
        copy_starts[match_starts], copy_lengths[match_starts] = (
            replacement_starts,
            replacement_lengths,
        )
        copy_indices = ragged_arange(copy_starts, copy_lengths)
        texts = RaggedArray(
            byte_pool[copy_indices.values], copy_indices.offsets[source.offsets]
        )
        return (
            AlignedTexts(
                texts, copy_indices.spread(source_offsets), source.offsets[1:]
            ),
            is_space,
        )

    def _matches(self, source: RaggedArray) -> np.ndarray:
        """Return one column per match, holding its start, length, replacement start and replacement length.

        Later columns take precedence. The trie is traversed from all character positions at once, one byte per step.
        """
        data = source.values
        matches = [np.empty((4, 0), np.int64)]
        terminators = np.flatnonzero(self._replacements == 0)
        starts = np.flatnonzero((data & 0xC0 != 0x80) & bool(len(self._units)))
        max_lengths = source.offsets[source.owner_of(starts) + 1] - starts
        nodes = np.resize(self._jumps[:1], len(starts))
        length = 0
        while len(starts):
            next_bytes = data.take(starts + length, mode="clip")
            nodes, length = nodes ^ next_bytes, length + 1
            has_transition = (
                self._units.take(nodes, mode="clip") & 0x800000FF == next_bytes
            ) & (length <= max_lengths)
            starts = starts[has_transition]
            max_lengths = max_lengths[has_transition]
            nodes = nodes[has_transition]
            is_match = self._units[nodes] & 0x100 != 0
            nodes ^= self._jumps[nodes]
            replacement_starts = self._units[nodes[is_match]] & 0x7FFFFFFF
            replacement_lengths = (
                terminators[np.searchsorted(terminators, replacement_starts)]
                - replacement_starts
            )
            matches.append(
                np.stack(
                    [
                        starts[is_match],
                        np.full(len(replacement_starts), length),
                        len(data) + replacement_starts,
                        replacement_lengths,
                    ]
                )
            )
        for text_start, text_end in pairwise(source.offsets) if self._protected else ():
            spans = (
                match.span(1)
                for match in self._protected.finditer(data.data, text_start, text_end)
            )
            matches += [
                np.array([[start], [stop - start]] * 2) for start, stop in spans
            ]
        return np.concatenate(matches, axis=1)


def _select_leftmost_longest(matches: np.ndarray) -> np.ndarray:
    """Keep the last match at each start offset, dropping matches that start inside an accepted match."""
    _, last_indices = np.unique(matches[0, ::-1], return_index=True)
    matches = matches[:, ::-1][:, last_indices]
    starts, ends = matches[0], matches[0] + matches[1]
    is_accepted = np.ones(len(starts), bool)
    for index in np.flatnonzero(ends[:-1] > starts[1:]):
        if is_accepted[index]:
            is_accepted[index + 1 : np.searchsorted(starts, ends[index])] = False
    return matches[:, is_accepted]


def _collapse_spaces(aligned: AlignedTexts) -> AlignedTexts:
    """Drop leading spaces and spaces that continue a run started by an earlier source character."""
    space_indices = np.flatnonzero(aligned.texts.values == SPACE)
    is_text_start = np.isin(space_indices, aligned.texts.offsets)
    is_run_start = (
        changes(space_indices - np.arange(len(space_indices))) | is_text_start
    )
    run_starts = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
    return aligned.without(
        space_indices[
            is_text_start[run_starts]
            | (
                aligned.origins[space_indices]
                != aligned.origins[space_indices[run_starts]]
            )
        ]
    )


def _replace_space_marks(aligned: AlignedTexts) -> AlignedTexts:
    data, (first_byte, second_byte, third_byte) = (
        aligned.texts.values.copy(),
        SPACE_MARK.encode(),
    )
    mark_starts = np.flatnonzero(
        (data[:-2] == first_byte)
        & (data[1:-1] == second_byte)
        & (data[2:] == third_byte)
    )
    if not len(mark_starts):
        return aligned
    data[mark_starts] = SPACE
    return AlignedTexts(
        aligned.texts.holding(data), aligned.origins, aligned.ends
    ).without(np.append(mark_starts + 1, mark_starts + 2))


def _add_prefix_space(aligned: AlignedTexts, starts: np.ndarray) -> AlignedTexts:
    is_non_empty = starts < aligned.ends
    insert_indices = aligned.texts.offsets[:-1][is_non_empty]
    texts = RaggedArray(
        np.insert(aligned.texts.values, insert_indices, SPACE),
        aligned.texts.offsets + lengths_to_offsets(is_non_empty),
    )
    return AlignedTexts(
        texts,
        np.insert(aligned.origins, insert_indices, starts[is_non_empty]),
        aligned.ends,
    )


def _strip_trailing_spaces(aligned: AlignedTexts) -> AlignedTexts:
    starts = aligned.texts.offsets[:-1]
    stops = aligned.texts.offsets[1:]
    non_space_stops = np.flatnonzero(np.append(True, aligned.texts.values != SPACE))
    trimmed_stops = np.maximum(
        non_space_stops[np.searchsorted(non_space_stops, stops, "right") - 1], starts
    )
    source_ends = np.where(
        trimmed_stops < stops,
        np.append(aligned.origins, 0)[trimmed_stops],
        aligned.ends,
    )
    return AlignedTexts(aligned.texts, aligned.origins, source_ends).without(
        ragged_arange(trimmed_stops, stops - trimmed_stops).values
    )
