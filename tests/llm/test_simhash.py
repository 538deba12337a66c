import random

import numpy as np
import pytest
import xxhash

from strata.llm import bk_tree
from strata.llm.simhash import (
    _assign_cells,
    deduplicate_documents,
    find_near_duplicates,
    with_components,
)
from strata.operators.frames import from_rows
from strata.runtime.scratch import StagingArea
from tests.llm.corpora import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    create_docs_df,
    split_lowercase_words,
    normalize_rows,
    random_text,
    read_stored_rows,
)
from tests.support import to_multiset


def simhash(text):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.uint64(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_near_duplicates(rows, max_distance):
    return find_connected_components(
        [(doc_id, simhash(text)) for doc_id, text in sorted(normalize_rows(rows))],
        max_distance,
    )


def find_connected_components(fingerprints, max_distance):
    components = {}
    for doc_id, start in fingerprints:
        stack = [] if start in components else [start]
        while stack:
            current = stack.pop()
            neighbors = {
                other
                for _, other in fingerprints
                if (current ^ other).bit_count() <= max_distance
            } - components.keys()
            components |= dict.fromkeys(neighbors, doc_id)
            stack += neighbors
    return to_multiset(
        (doc_id, fingerprint, components[fingerprint])
        for doc_id, fingerprint in fingerprints
    )


def collect_near_duplicates(docs_df, **options):
    return to_multiset(
        (r.doc_id, r.fingerprint % 2**64, r.component_id)
        for r in find_near_duplicates(docs_df, **options).collect()
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_finds_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    nodes = rng.permutation(np.unique(rng.integers(-(2**11), 2**11, 1500)))
    probes = rng.integers(-(2**11), 2**11, 700)
    matches = bk_tree.search(nodes, bk_tree.build(nodes), probes, radius)
    expected = np.argwhere(bk_tree.distance(probes[:, None], nodes) <= radius)
    assert to_multiset(
        pair for batch in matches for pair in zip(*batch)
    ) == to_multiset(expected)


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    nodes = np.random.default_rng(0).integers(-(2**63), 2**63, 4000)
    parents = bk_tree.build(nodes)
    comparison_counts = []
    original_distance = bk_tree.distance
    monkeypatch.setattr(
        bk_tree,
        "distance",
        lambda left, right: comparison_counts.append(len(left))
        or original_distance(left, right),
    )
    list(bk_tree.search(nodes, parents, nodes, 2))
    assert sum(comparison_counts) < len(nodes) ** 2 / 10


def test_typical_edge_case_and_long_rows_match_brute_force(spark, exports):
    tied_bits_row = (13, "two shingles are tied")
    rows = [
        *(
            (doc_id + 100, text)
            for doc_id, text in read_stored_rows(exports / "sf0.001")
        ),
        *EDGE_CASE_ROWS,
        LONG_ROW,
        tied_bits_row,
    ]
    assert collect_near_duplicates(
        create_docs_df(spark, rows)
    ) == brute_force_near_duplicates(rows, 2)


@pytest.mark.parametrize("max_distance", [0, 3])
def test_merges_transitive_matches_and_skewed_groups_across_small_trees(
    large, max_distance
):
    rng, words, rows = random.Random(1), split_lowercase_words(random_text(1, 600)), []
    for doc_id in rng.sample(range(1000), 120):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    rows += [(1000 + i, rows[60][1]) for i in range(60)]
    assert collect_near_duplicates(
        create_docs_df(large, rows), max_distance=max_distance, tree_size=8
    ) == brute_force_near_duplicates(rows, max_distance)


def generate_clustered_fingerprints(count):
    """Generate fingerprints that share 40 bits. Every second one differs from an earlier one by one to four bits."""
    rng, fingerprints = random.Random(2), []
    variable_bits = [63, *rng.sample([bit for bit in range(63) if bit % 3 != 1], 23)]
    for doc_id in range(count):
        base, num_flips = (
            (rng.choice(fingerprints)[1], rng.randint(1, 4))
            if doc_id % 2
            else (0, rng.randint(8, 16))
        )
        fingerprints.append(
            (
                doc_id,
                base ^ sum(1 << bit for bit in rng.sample(variable_bits, num_flips)),
            )
        )
    return fingerprints


def create_fingerprints_df(session, fingerprints):
    signed_rows = [
        (doc_id, (value + 2**63) % 2**64 - 2**63) for doc_id, value in fingerprints
    ]
    return from_rows(session, signed_rows, "doc_id long, fingerprint long")


@pytest.mark.parametrize(("max_distance", "tree_size"), [(2, 16), (3, 2)])
def test_splitting_oversized_cells_preserves_components(spark, max_distance, tree_size):
    fingerprints = generate_clustered_fingerprints(1200)
    result_rows = with_components(
        create_fingerprints_df(spark, fingerprints), max_distance, tree_size
    ).collect()
    assert to_multiset(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in result_rows
    ) == find_connected_components(fingerprints, max_distance)


def test_cell_size_is_bounded_when_all_fingerprints_share_a_block(large):
    with StagingArea() as staging:
        cells_df = _assign_cells(
            create_fingerprints_df(large, generate_clustered_fingerprints(3000))
            .select("fingerprint")
            .distinct(),
            3,
            4,
            staging,
        )
        cell_sizes = [size for _, size in cells_df.groupBy("cell").count().collect()]
    assert max(cell_sizes) <= 6 * 4
    assert sum(cell_sizes) < 10 * 3000


def test_deduplication_keeps_one_row_per_component(spark):
    dropped_ids = {None, 2, 3, 8, 2**63 - 1}
    expected = [
        row for row in dict.fromkeys(EDGE_CASE_ROWS) if row[0] not in dropped_ids
    ]
    assert to_multiset(
        deduplicate_documents(create_docs_df(spark, EDGE_CASE_ROWS))
    ) == to_multiset(create_docs_df(spark, expected))


def test_handles_empty_input(spark):
    assert deduplicate_documents(create_docs_df(spark, [])).isEmpty()
