from itertools import accumulate, pairwise, product
from operator import or_

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.arrays import RaggedArray, lengths_to_offsets
from strata.llm.compact_windows import build_compact_windows, find_overlaps
from strata.llm.hashing import mix64
from strata.llm.passage_dedup import find_duplicate_passages, remove_duplicate_passages
from tests.llm.corpora import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    create_docs_df,
    split_lowercase_words,
    normalize_rows,
    random_text,
    read_stored_rows,
    split_words,
)
from tests.support import to_multiset

PASSAGE = random_text("passage", 100)
COLUMNS = ["doc_id", "source_doc_id", "first_word", "end_word"]


def build_token_rows(rows):
    return RaggedArray(
        mix64(np.array(sum(rows, []), np.int64)),
        lengths_to_offsets([len(row) for row in rows]),
    )


def make_doc_with_passage(doc_id, passage):
    return (
        doc_id,
        f"{random_text(doc_id, 29)} {doc_id} {passage} {doc_id} {random_text(-doc_id - 0.5, 30)}",
    )


def get_shingles(words):
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def find_near_duplicate_words(text, source):
    """Return word positions in shared-shingle-bounded spans with Jaccard similarity >= 0.8 to any source span."""
    text_shingles, source_shingles = (
        get_shingles(split_lowercase_words(doc)) for doc in (text, source)
    )
    bits = {
        shingle: 1 << i for i, shingle in enumerate({*text_shingles, *source_shingles})
    }
    shared = set(text_shingles) & set(source_shingles)

    def iter_spans(shingles, min_length):
        for start in (i for i, shingle in enumerate(shingles) if shingle in shared):
            for last, mask in enumerate(
                accumulate(map(bits.get, shingles[start:]), or_), start
            ):
                if shingles[last] in shared and last - start + 1 >= min_length:
                    yield range(start, last + 5), mask

    source_masks = [mask for _, mask in iter_spans(source_shingles, 1)]
    duplicate_positions = set()
    for positions, mask in iter_spans(text_shingles, 46):
        if any(
            5 * (mask & other).bit_count() >= 4 * (mask | other).bit_count()
            for other in source_masks
        ):
            duplicate_positions.update(positions)
    return duplicate_positions


def find_near_duplicate_words_across_rows(rows):
    """Return (doc_id, word position) pairs for spans of 50+ words similar to the combined content of earlier rows."""
    first_seen, duplicate_spans = {}, set()
    for doc_id, text in rows:
        shingles = list(enumerate(get_shingles(split_lowercase_words(text))))
        matches, mismatches = [
            (pos, *first_seen[shingle])
            for pos, shingle in shingles
            if shingle in first_seen
        ], [0]
        for (pos, source_id, source_pos), (
            next_pos,
            next_source_id,
            next_source_pos,
        ) in pairwise(matches):
            gap = next_pos - pos - 1
            mismatches.append(
                gap
                + (
                    min(gap, (next_source_pos - source_pos - 1) % 256)
                    if source_id == next_source_id
                    else gap
                )
            )
        positions = np.array([pos for pos, _, _ in matches])
        mismatches = np.cumsum(mismatches)
        for i, start in enumerate(positions):
            is_similar = np.arange(1, len(matches) - i + 1) >= 4 * (
                mismatches[i:] - mismatches[i]
            )
            if (end := positions[i:][is_similar].max() + 5) - start >= 50:
                duplicate_spans.add((doc_id, start, end))
        for pos, shingle in shingles:
            first_seen.setdefault(shingle, (doc_id, pos))
    longest_spans = {
        (doc_id, end): start
        for doc_id, start, end in sorted(duplicate_spans, reverse=True)
    }
    return {
        (doc_id, word_pos)
        for (doc_id, end), start in longest_spans.items()
        for word_pos in range(start, end)
    }


@settings(deadline=None, max_examples=100, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=14), min_size=1, max_size=3),
    st.integers(1, 6),
)
def test_each_long_passage_maps_to_one_window_with_matching_minhash(rows, min_length):
    tokens = build_token_rows(rows)
    windows = build_compact_windows(tokens, 3, min_length)
    window_indices = []
    for row, offset in zip(rows, tokens.offsets):
        for start in range(len(row) - min_length + 1):
            for stop in range(start + min_length, len(row) + 1):
                covers_start = (windows.lefts <= offset + start) & (
                    offset + start <= windows.centres
                )
                covers_stop = (windows.centres < offset + stop) & (
                    offset + stop <= windows.stops
                )
                expected = build_compact_windows(
                    build_token_rows([sorted(row[start:stop])]), 3, stop - start
                )
                assert (
                    windows.signatures[covers_start & covers_stop].tolist()
                    == expected.signatures.tolist()
                )
                window_indices += np.flatnonzero(
                    covers_start & covers_stop & (stop - start == min_length)
                ).tolist()
    assert (
        window_indices
        == np.repeat(
            np.arange(len(windows.centres)), windows.passages(min_length)
        ).tolist()
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 9))), st.integers(1, 4))
def test_find_overlaps_returns_ranges_meeting_min_coverage(intervals, min_coverage):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    covered = [
        pos
        for start, stop in zip(*find_overlaps(starts, starts + lengths, min_coverage))
        for pos in range(start, stop)
    ]
    assert covered == [
        pos
        for pos in range(30)
        if sum(0 <= pos - start < length for start, length in intervals) >= min_coverage
    ]


def test_finds_exact_and_near_duplicates_but_ignores_short_or_dissimilar_passages(
    session,
):
    words = split_words(PASSAGE)
    rows = [
        make_doc_with_passage(20, PASSAGE),
        make_doc_with_passage(21, " \t".join(words).replace("a", "A")),
        make_doc_with_passage(22, " ".join([*words[:48], "edited", *words[49:]])),
        make_doc_with_passage(23, " ".join(words[:50])),
        make_doc_with_passage(24, " ".join(words[:49])),
        make_doc_with_passage(
            25,
            " ".join("edited" if i % 12 == 0 else word for i, word in enumerate(words)),
        ),
        make_doc_with_passage(26, f"{random_text(1, 60)} {random_text(1, 60)}"),
    ]
    actual = {
        tuple(row[:4]): row.similarity
        for row in find_duplicate_passages(create_docs_df(session, rows)).collect()
    }
    assert actual == {
        (21, 20, 30, 130): 1,
        (22, 20, 30, 130): pytest.approx(91 / 96),
        (23, 20, 30, 80): 1,
    }


def test_multi_word_edits_match_brute_force_span_comparison(spark):
    edits = [(2, 2), (3, 3), (0, 2), (0, 3), (1, 3), (0, 12), (12, 12)]
    rows, expected = [], set()
    for case_id, (length, (deleted, inserted), standalone) in enumerate(
        product(range(60, 101, 10), edits, [True, False])
    ):
        words = split_words(random_text(f"source {case_id}", length))
        pos = length // 2 - 1
        edited = [
            *words[:pos],
            *split_words(random_text(f"edit {case_id}", inserted)),
            *words[pos + deleted :],
        ]
        pair = [(2 * case_id, " ".join(words)), (2 * case_id + 1, " ".join(edited))]
        source, copy = (
            pair if standalone else [make_doc_with_passage(*row) for row in pair]
        )
        rows += [source, copy]
        expected |= {
            (copy[0], source[0], word_pos)
            for word_pos in find_near_duplicate_words(copy[1], source[1])
        }
    duplicates = find_duplicate_passages(create_docs_df(spark, rows)).collect()
    assert (
        expected
        and {
            (*row[:2], word_pos) for row in duplicates for word_pos in range(*row[2:4])
        }
        == expected
    )


def test_long_passage_spans_long_gap_and_removal_preserves_gap_text(spark):
    head = random_text("head", 900)
    tail = random_text("tail", 8)
    gap_text = random_text("new", 90)
    source = (1, f"{head} {random_text('old', 90)} {tail}")
    docs = create_docs_df(spark, [source, (2, f"{head} {gap_text} {tail}")])
    duplicates = find_duplicate_passages(docs)
    assert to_multiset(duplicates.select(COLUMNS)) == to_multiset([(2, 1, 0, 998)])
    assert to_multiset(remove_duplicate_passages(docs, duplicates)) == to_multiset(
        create_docs_df(spark, [source, (2, f"{gap_text} ")])
    )


def test_short_edits_are_removed_with_their_passage(spark):
    words = split_words(PASSAGE)
    docs = create_docs_df(
        spark, [(1, PASSAGE), (2, " ".join([*words[:49], "two", "edits", *words[51:]]))]
    )
    assert to_multiset(
        remove_duplicate_passages(docs, find_duplicate_passages(docs))
    ) == to_multiset(create_docs_df(spark, [(1, PASSAGE), (2, "")]))


def test_reports_all_major_sources_of_a_passage(spark):
    rows = [
        (1, random_text(1, 60)),
        (2, random_text(2, 60)),
        (3, f"{random_text(1, 60)} {random_text(2, 60)}"),
    ]
    assert to_multiset(
        find_duplicate_passages(create_docs_df(spark, rows)).select(COLUMNS)
    ) == to_multiset([(3, 1, 0, 120), (3, 2, 0, 120)])


def test_duplicate_of_edited_copy_reports_original_and_edited_sources(spark):
    words = split_words(PASSAGE)[:60]
    edited = " ".join(
        "edited" if i in (20, 40) else word for i, word in enumerate(words)
    )
    duplicates = find_duplicate_passages(
        create_docs_df(spark, [(1, " ".join(words)), (2, edited), (3, edited)])
    )
    assert to_multiset(duplicates.select(*COLUMNS, "n_shingles")) == to_multiset(
        [(3, 1, 0, 60, 46), (3, 2, 0, 60, 10)]
    )


def test_reports_source_that_contributes_a_single_shingle(spark):
    duplicates = find_duplicate_passages(
        create_docs_df(
            spark, [(1, PASSAGE), (2, f"{PASSAGE} more"), (3, f"{PASSAGE} more")]
        )
    )
    expected = [(2, 1, 0, 100, 96), (3, 1, 0, 101, 96), (3, 2, 0, 101, 1)]
    assert to_multiset(duplicates.select(*COLUMNS, "n_shingles")) == to_multiset(
        expected
    )


def test_high_frequency_passage_yields_one_row_per_duplicate(large):
    duplicates = find_duplicate_passages(
        create_docs_df(
            large, [make_doc_with_passage(doc_id, PASSAGE) for doc_id in range(1, 301)]
        )
    )
    assert to_multiset(duplicates.select(COLUMNS)) == to_multiset(
        (doc_id, 1, 30, 130) for doc_id in range(2, 301)
    )


def test_handles_edge_cases_long_rows_and_empty_input(spark):
    rows = [
        *EDGE_CASE_ROWS,
        LONG_ROW,
        *[(13, " ".join(split_words(LONG_ROW[1])[-60:]))] * 2,
    ]
    expected = [(2**63 - 1, -(2**63), 0, 60), (8, 7, 0, 70), (13, 12, 0, 60)]
    assert to_multiset(
        find_duplicate_passages(create_docs_df(spark, rows)).select(COLUMNS)
    ) == to_multiset(expected)
    assert find_duplicate_passages(create_docs_df(spark, [])).isEmpty()


def test_sample_corpus_results_agree_with_exhaustive_shingle_search(spark, exports):
    rows = sorted(normalize_rows(read_stored_rows(exports / "sf0.01")))
    seen = set()
    exact = set()
    near = set()
    for doc_id, text in rows:
        words = split_lowercase_words(text)
        shingles = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        passages = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        cumulative_matches = np.cumsum([0, *(shingle in seen for shingle in shingles)])
        for i, passage in enumerate(passages):
            if cumulative_matches[i + 46] - cumulative_matches[i] >= 41:
                (exact if passage in seen else near).update(
                    (doc_id, word_pos) for word_pos in range(i, i + 50)
                )
        seen.update(shingles, passages)
    duplicates = find_duplicate_passages(create_docs_df(spark, rows)).collect()
    flagged = {
        (row.doc_id, word_pos)
        for row in duplicates
        for word_pos in range(row.first_word, row.end_word)
    }
    assert min(row.similarity for row in duplicates) >= 0.8
    reference = find_near_duplicate_words_across_rows(rows)
    assert exact and exact <= flagged <= reference
    assert len(flagged & (exact | near)) > 0.9 * len(exact | near)
    assert len(flagged) > 0.9 * len(reference)


def test_removes_only_later_duplicates(spark):
    unchanged = [(1, None), (2, ""), (3, PASSAGE)]
    docs = create_docs_df(
        spark,
        [
            *unchanged,
            (4, f" one\ttwo {PASSAGE}\n{random_text(1, 12)} {PASSAGE}"),
            (5, PASSAGE),
        ],
    )
    expected = create_docs_df(
        spark, [*unchanged, (4, f" one\ttwo {random_text(1, 12)} "), (5, "")]
    )
    assert to_multiset(
        remove_duplicate_passages(docs, find_duplicate_passages(docs))
    ) == to_multiset(expected)
