"""Compact windows: the MinHash values of all passages of a text, using about two entries per passage length.

Based on Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023). In the Cartesian tree of a text's token hashes, a node with its token
at ``centre`` and a subtree spanning ``left`` to ``right`` represents every passage that starts in
``[left, centre]`` and ends in ``[centre, right]``. That token has the minimum hash in all of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from strata.llm.arrays import RaggedArray, merge_intervals
from strata.llm.hashing import mix64

# Break ties between equal tokens by hashed position, so the tree stays shallow for repetitive text.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 2**32))


class CompactWindows(NamedTuple):
    """Compact windows as indices into a block's flattened tokens; ``stops`` are exclusive."""

    lefts: np.ndarray
    centres: np.ndarray
    stops: np.ndarray
    signatures: np.ndarray

    def passages(self, length: int) -> np.ndarray:
        """Count each window's passages of the given length. In order, the windows cover all such passages of a text."""
        return (
            np.minimum(self.centres, self.stops - length)
            - np.maximum(self.lefts, self.centres - length + 1)
            + 1
        )


def build_compact_windows(
    tokens: RaggedArray, seed: int, min_tokens: int
) -> CompactWindows:
    """Build each row's Cartesian tree level by level for one hash seed, keeping nodes spanning at least ``min_tokens``."""
    salt = mix64(np.array([seed])) | 1
    position_hashes = np.arange(len(tokens.values), dtype=np.uint32) * _HASH_MULTIPLIER
    ranks = np.append(
        (tokens.values * salt) >> 32 << 32 | position_hashes, np.uint64(0)
    )
    subtrees = np.stack([tokens.offsets[:-1], tokens.offsets[1:]], axis=1)
    nodes = [np.empty((0, 3), np.int64)]
    while len(subtrees := subtrees[subtrees[:, 1] - subtrees[:, 0] >= min_tokens]):
        lefts, stops = subtrees.T
        min_ranks = np.minimum.reduceat(ranks[: stops[-1] + 1], subtrees.ravel())[::2]
        centres = (min_ranks.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE).astype(
            np.int64
        )
        nodes.append(np.stack([lefts, centres, stops], axis=1))
        subtrees = np.stack([lefts, centres, centres + 1, stops], axis=1).reshape(-1, 2)
    nodes = np.concatenate(nodes)
    lefts, centres, stops = nodes[np.argsort(nodes[:, 1])].T
    return CompactWindows(lefts, centres, stops, mix64(tokens.values[centres] ^ salt))


def find_overlaps(
    starts: np.ndarray, stops: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal intervals covered by at least ``min_count`` of the half-open inputs (the interval join)."""
    starts = np.sort(starts)[min_count - 1 :]
    stops = np.sort(stops)[: len(starts)]
    return merge_intervals(starts[starts < stops], stops[starts < stops])
