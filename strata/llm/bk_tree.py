"""Burkhard-Keller trees of 64-bit fingerprints, built and searched one level at a time.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, matches
within ``radius`` of a query at distance ``d`` from a node can only be under the keys ``d - radius``
to ``d + radius``, so the search prunes all other edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS = 64
PROBES_AT_ONCE = 512


def build(fingerprints: np.ndarray) -> np.ndarray:
    """Return the parent index of each distinct fingerprint, as if inserted in order. The first is the root."""
    parents = np.zeros(len(fingerprints), np.int32)
    pending = np.arange(1, len(fingerprints))
    while len(pending):
        nodes = parents[pending].astype(np.int64)
        edges = nodes * (BITS + 1) + distance(
            fingerprints[pending], fingerprints[nodes]
        )
        _, first_indices, edge_ids = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices[edge_ids]]
        pending, children = pending[pending != children], children[pending != children]
        parents[pending] = children
    return parents


def search(
    fingerprints: np.ndarray, parents: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query indices, node indices) for pairs within ``radius`` of each other."""
    # Keys are offset by the radius, so the edges to follow for distance d start at column d.
    children = np.zeros((len(fingerprints), BITS + 1 + 2 * radius), np.int32)
    children[
        parents[1:], distance(fingerprints, fingerprints[parents])[1:] + radius
    ] = np.arange(1, len(fingerprints))
    within_radius = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )
    for start in range(0, len(queries), PROBES_AT_ONCE):
        query_ids = np.arange(start, min(start + PROBES_AT_ONCE, len(queries)))
        nodes = np.zeros(len(query_ids), np.int32)
        matches = []
        while len(query_ids):
            distances = distance(queries[query_ids], fingerprints[nodes])
            match_indices = np.flatnonzero(distances <= radius)
            matches.append((query_ids[match_indices], nodes[match_indices]))
            candidates = within_radius[nodes, distances].ravel()
            edges = np.flatnonzero(candidates > 0)
            query_ids = query_ids[edges // (2 * radius + 1)]
            nodes = candidates[edges]
        yield tuple(map(np.concatenate, zip(*matches)))


def distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
