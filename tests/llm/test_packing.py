from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.errors import ConfigurationError
from strata.llm.arrays import RaggedArray
from strata.llm.bin_plan import best_fit_decreasing, pack_dominant_sets
from strata.llm.packing import tokenise_and_split, pack_pieces, build_sequences
from strata.llm.queries import BYTE_TOKENIZER_FILE
from strata.llm.vocabularies import JsonTokenizer, resolve_tokenizer_path
from strata.operators.frames import from_rows
from tests.llm.corpora import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    create_docs_df,
    normalize_rows,
    read_stored_rows,
)
from tests.support import to_multiset, losing_shuffle_output

CAPACITY = 30
SIZES = st.lists(st.integers(1, CAPACITY) | st.integers(6, 16), max_size=11)
PIECES_SCHEMA = "doc_id long, piece int, length long"
deterministic_settings = settings(
    deadline=None, max_examples=400, derandomize=True, database=None
)


@cache
def fewest_bins(sizes, rooms=()):
    if not sizes:
        return len(rooms)
    placements = [
        (*rooms[:i], free - sizes[0], *rooms[i + 1 :])
        for i, free in enumerate(rooms)
        if free >= sizes[0]
    ]
    return min(
        fewest_bins(sizes[1:], tuple(sorted(capacities)))
        for capacities in [*placements, (*rooms, CAPACITY - sizes[0])]
    )


def sort_descending(sizes):
    return tuple(sorted(sizes, reverse=True))


def expand_bins(plan):
    return [
        [size for size, copies in pattern for _ in range(copies)]
        for pattern, count in plan
        for _ in range(count)
    ]


@deterministic_settings
@given(SIZES)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remaining = pack_dominant_sets(Counter(sizes), CAPACITY)
    bins = expand_bins(fixed)
    assert Counter(sum(bins, [])) + remaining == Counter(sizes)
    assert all(sum(item_sizes) <= CAPACITY for item_sizes in bins)
    assert len(bins) + fewest_bins(
        sort_descending(remaining.elements())
    ) == fewest_bins(sort_descending(sizes))


def test_dominance_reduction_packs_singles_pairs_and_triples_in_bulk():
    fixed, remaining = pack_dominant_sets(
        {100: 10**12, 70: 5, 30: 5, 50: 1, 26: 1, 22: 1}, 100
    )
    assert fixed == [
        (((100, 1),), 10**12),
        (((70, 1), (30, 1)), 5),
        (((50, 1), (26, 1), (22, 1)), 1),
    ]
    assert not remaining


@deterministic_settings
@given(st.lists(st.integers(1, CAPACITY), max_size=60))
def test_best_fit_on_histogram_matches_per_item_best_fit(sizes):
    loads = []
    for size in sort_descending(sizes):
        best_load = max((load for load in loads if load + size <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    assert sorted(
        map(sum, expand_bins(best_fit_decreasing(Counter(sizes), CAPACITY)))
    ) == sorted(loads)


@cache
def tokenizers_of(name):
    with open(resolve_tokenizer_path(name), "rb") as file:
        return JsonTokenizer(file.read()), Tokenizer.from_file(file.name)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER_FILE, "word_bpe_49k.json"])
@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from([*"ab  \n  é😀1.", "'s", "<|endoftext|>"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    word_tokenizer, reference_tokenizer = tokenizers_of(name)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        word_tokenizer.encode(RaggedArray.of_bytes(pa.array(texts)))
        .as_lists()
        .to_pylist()
        == expected
    )


def test_splitting_and_packing_preserve_all_tokens_without_gaps(session, exports):
    rows = [*read_stored_rows(exports / "sf0.001"), *EDGE_CASE_ROWS, LONG_ROW]
    expected = []
    _, reference_tokenizer = tokenizers_of(BYTE_TOKENIZER_FILE)
    for doc_id, text in normalize_rows(rows):
        ids = np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)):
            start = max(end - 128, 0)
            expected.append(
                (doc_id, piece, start, end - start, ids[start:end].tobytes())
            )
    packed = pack_pieces(
        tokenise_and_split(
            create_docs_df(session, rows),
            resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
            128,
            2,
        ),
        128,
    )
    packed_rows = packed.collect()
    sequences = defaultdict(bytes)
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(expected)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert 4 * row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += row.ids
    assert max(map(len, sequences.values())) == 4 * 128
    assert len(sequences) <= sum(row.length for row in packed_rows) / 128 + 8
    assert (
        dict(build_sequences(packed).select("sequence_id", "ids").collect())
        == sequences
    )


def test_packing_breaks_ties_independently_of_partitioning_and_preserves_extra_columns(
    spark,
):
    pieces = from_rows(spark, [(n, 0, 1 + n % 3) for n in range(50)], PIECES_SCHEMA)
    single_partition, multi_partition = (
        pack_pieces(
            pieces.selectExpr("*", "-1 AS rank", "-1 AS offset").repartition(n), 4
        )
        for n in (1, 5)
    )
    assert to_multiset(single_partition) == to_multiset(multi_partition)
    assert single_partition.columns == [
        "doc_id",
        "piece",
        "length",
        "rank",
        "sequence_id",
        "offset",
        "fixed",
    ]


def test_slot_assignments_stay_unique_after_shuffle_output_loss(large):
    pieces = from_rows(large, [(n, 0, 1 + n % 3) for n in range(300)], PIECES_SCHEMA)
    expected = to_multiset(pack_pieces(pieces, 4))
    with losing_shuffle_output(large):
        assert to_multiset(pack_pieces(pieces, 4)) == expected


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(
        tokenise_and_split(
            create_docs_df(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER_FILE), 8, 2
        ),
        8,
    ).isEmpty()
    with pytest.raises(ConfigurationError, match="3 pieces"):
        pack_pieces(
            from_rows(
                spark, [(1, 0, 0), (2, 0, 9), (3, 0, None), (4, 0, 8)], PIECES_SCHEMA
            ),
            8,
        )
