import random
import re

import numpy as np
import pyarrow as pa
import pytest

from strata.llm.spill import MemoryBudget
from strata.llm.suffix_dedup import (
    SLOT_BYTES,
    SLOTS,
    SuffixDedupConfig,
    _windows,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from tests.llm.corpora import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    create_docs_df,
    normalize_rows,
    random_text,
    read_stored_rows,
)
from tests.support import (
    to_multiset,
    losing_shuffle_output,
    get_physical_plan,
    create_session,
)

PASSAGE = "0123456789" * 5


def brute_force_substring_dedup(rows, length):
    texts = [(doc_id, text.encode()) for doc_id, text in sorted(normalize_rows(rows))]
    first_doc_by_window = {}
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if (
                first_doc_by_window.setdefault(data[offset : offset + length], doc_id)
                < doc_id
            ):
                duplicate_mask[offset : offset + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(session, rows, config):
    result_rows = find_duplicate_spans(create_docs_df(session, rows), config).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(zip(row.starts, row.ends)), bytes(row.kept))
        for row in result_rows
    ]
    assert sorted(actual) == sorted(brute_force_substring_dedup(rows, config.length))


def test_typical_edge_case_and_long_rows_match_brute_force(spark, exports):
    typical_rows = [
        (doc_id + 100, text) for doc_id, text in read_stored_rows(exports / "sf0.001")
    ]
    cross_stride_row = (13, LONG_ROW[1][60_000:140_000] + "|" + LONG_ROW[1][-60:])
    assert_matches_brute_force(
        spark,
        [*typical_rows, *EDGE_CASE_ROWS, LONG_ROW, cross_stride_row],
        SuffixDedupConfig(),
    )


@pytest.mark.parametrize("length", [2, 9, 13])
def test_dense_overlaps_match_brute_force_with_hot_anchors_and_low_memory(
    large, length
):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("aab\0é", k=rng.randrange(150))))
        for doc_id in range(-40, 40)
    ]
    assert_matches_brute_force(
        large,
        rows + EDGE_CASE_ROWS,
        SuffixDedupConfig(length, MemoryBudget(1 << 16), hot_above=25),
    )


def test_partition_is_sharded_only_at_routing_key_boundaries(spark):
    texts = [random_text(seed, 12_000) for seed in range(14)]
    rows = [
        *enumerate(texts),
        *((100 + i, text[i + 30 : -30]) for i, text in enumerate(texts)),
    ]
    assert_matches_brute_force(
        create_session(spark, {"spark.sql.shuffle.partitions": "1"}),
        rows,
        SuffixDedupConfig(shard_bytes=1),
    )


@pytest.mark.parametrize("copies", [2, 128, 129, 1000, 16_000])
def test_lane_width_is_maximized_within_shard_size_limit(copies):
    config = SuffixDedupConfig()
    max_lane_width = np.bincount(
        config.lanes(np.full(SLOTS, copies), np.arange(SLOTS, dtype=np.int8))
    ).max()
    assert copies * max_lane_width * SLOT_BYTES <= config.shard_bytes
    assert (
        max_lane_width == SLOTS
        or 2 * copies * max_lane_width * SLOT_BYTES > config.shard_bytes
    )


def test_near_duplicates_split_across_lanes_match_brute_force(large):
    rng = random.Random(3)
    text = random_text(3, 3000)
    rows = []
    for doc_id in [2**63 - 1, -(2**63), *rng.sample(range(1000), 32)]:
        offset = rng.randrange(len(text))
        rows.append(
            (
                doc_id,
                random_text(doc_id, rng.randrange(60))
                + text[:offset]
                + text[offset + rng.randrange(900) :],
            )
        )
    assert_matches_brute_force(
        large, rows, SuffixDedupConfig(shard_bytes=32 * 4 * SLOT_BYTES)
    )


def test_long_periodic_texts_match_brute_force(spark):
    rows = [
        (1, "again " * 100_000),
        (2, "x" + "again " * 50_000),
        (3, "a" * 9000),
        (4, "b" + "a" * 8000 + "c"),
    ]
    assert_matches_brute_force(spark, rows, SuffixDedupConfig())


def test_self_overlapping_hot_window_is_emitted_once():
    hot_batch = pa.record_batch(
        {"doc_id": [1], "version": [0], "start": [7], "segment": [b"=-" * 20_000]}
    )
    windows = pa.concat_batches(list(_windows(hot_batch, 50))).to_pydict()
    assert (windows["start"], windows["end"], windows["segment"]) == (
        [7, 8],
        [40_007, 40_006],
        [b"=-" * 25, b"-=" * 25],
    )


def test_periodic_hot_windows_drop_only_previously_seen_phases(large):
    rng = random.Random(4)

    def generate_periodic_text():
        pattern = "".join(rng.choices("abc", k=rng.choice([1, 2, 3, 5, 8, 9])))
        return (pattern * 40)[: rng.choice([8, 8, 9, 10, 17, 39])]

    rows = [
        (doc_id // 2, "|".join(generate_periodic_text() for _ in range(3)))
        for doc_id in range(300)
    ]
    assert_matches_brute_force(large, rows, SuffixDedupConfig(length=8, hot_above=0))


def test_result_is_unchanged_after_shuffle_output_loss(large):
    with losing_shuffle_output(large):
        assert_matches_brute_force(large, EDGE_CASE_ROWS, SuffixDedupConfig())


def test_matches_require_minimum_length_and_do_not_span_documents(spark):
    text = random_text(1, 30).replace("ä", "a").replace("é", "e")
    rows = [
        (1, text[:30]),
        (2, text[30:60]),
        (3, text[:60]),
        (4, text[:49]),
        (5, text[:50]),
    ]
    duplicates_df = find_duplicate_spans(
        create_docs_df(spark, rows).orderBy("doc_id").coalesce(1)
    ).where("size(starts) > 0")
    assert [tuple(row) for row in duplicates_df.collect()] == [(5, 50, [0], [50], b"")]


def test_removal_keeps_valid_text_and_all_columns(session):
    overlapping_rows = [(20, f"é{PASSAGE}ä"), (21, f"<©{PASSAGE}ö>"), (22, PASSAGE)]
    unchanged_rows = [row for row in EDGE_CASE_ROWS if row[0] in range(1, 8)]
    docs_df = create_docs_df(
        session, [*overlapping_rows, *unchanged_rows, (None, PASSAGE)]
    )
    assert to_multiset(remove_duplicate_spans(docs_df)) == to_multiset(
        create_docs_df(session, [overlapping_rows[0], (21, "<>"), *unchanged_rows])
    )


def test_documents_are_shuffled_once(large, exports):
    result_df = remove_duplicate_spans(
        large.read.parquet(f"{exports}/sf0.001/documents.parquet")
    )
    result_df.collect()
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_handles_empty_input(spark):
    assert find_duplicate_spans(create_docs_df(spark, [])).isEmpty()
    assert remove_duplicate_spans(create_docs_df(spark, [])).isEmpty()
