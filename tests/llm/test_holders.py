from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import holders
from strata.llm.arrays import RaggedArray
from strata.llm.corpus import text_version, select_texts
from strata.llm.hashing import word_hashes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_docs_df,
    normalize_rows,
    random_text,
    split_words,
)
from tests.support import to_multiset, losing_shuffle_output

ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + n, f"everywhere {random_text(n % 60, 20)}") for n in range(90)),
]
HOT_KEY_THRESHOLD = 50


def find_word_first_occurrences(docs, num_buckets):
    def extract_entries(batch):
        hashes = word_hashes(RaggedArray.of_bytes(batch["text"]))
        positions = np.arange(len(hashes.values)) - hashes.spread(hashes.offsets[:-1])
        doc_ids = hashes.spread(batch["doc_id"].to_numpy())
        yield {
            "doc_id": doc_ids,
            "place": positions,
            "slot": np.int8(positions % 100),
            "hash": hashes.values,
        }

    def assign_lanes(counts, slots):
        return np.where(counts > HOT_KEY_THRESHOLD, -1, slots)

    schema = "doc_id long, place long, first_id long, shared boolean, lane tinyint"
    texts = select_texts(docs, text_version())
    return holders.map_with_first_occurrences(
        texts, extract_entries, dict.values, schema, num_buckets, assign_lanes
    )


def brute_force_first_occurrences(rows):
    occurrences = [
        (doc_id, pos, word)
        for doc_id, text in normalize_rows(rows)
        for pos, word in enumerate(split_words(text))
    ]
    doc_ids = defaultdict(set)
    slots = defaultdict(list)
    counts = Counter(word for *_, word in occurrences)
    for doc_id, pos, word in occurrences:
        doc_ids[word].add(doc_id)
        slots[word].append((doc_id, pos % 100))
    lanes = {
        word: -1 if count > HOT_KEY_THRESHOLD else min(slots[word])[1]
        for word, count in counts.items()
    }
    return to_multiset(
        (*location, min(doc_ids[word]), len(doc_ids[word]) > 1, lanes[word])
        for *location, word in occurrences
    )


@pytest.mark.parametrize(("partitions", "buckets"), [(1, 1), (7, 40)])
def test_first_occurrences_are_independent_of_partitioning(spark, partitions, buckets):
    assert to_multiset(
        find_word_first_occurrences(
            create_docs_df(spark, ROWS).repartition(partitions), buckets
        )
    ) == brute_force_first_occurrences(ROWS)


def test_lookup_responses_match_requests_after_shuffle_output_loss(large):
    with losing_shuffle_output(large):
        assert to_multiset(
            find_word_first_occurrences(create_docs_df(large, ROWS), 5)
        ) == brute_force_first_occurrences(ROWS)


def test_hot_key_produces_one_lookup_request_per_buffer():
    slots = np.int8((np.arange(10_000) + 5) % 9)
    entries = pa.record_batch(
        {
            "doc_id": np.arange(10_000),
            "slot": slots,
            "hash": np.full(10_000, 7, np.uint64),
        }
    )
    requests, _ = holders._build_lookup_requests(
        entries, buffer=0, buckets=9, tag=np.int32
    )
    assert [column.to_pylist() for column in requests[3:]] == [
        [[7]],
        [[0]],
        [[True]],
        [[10_000]],
        [[5]],
    ]


@pytest.mark.parametrize("exact", [False, True])
def test_only_exact_mode_distinguishes_hashes_with_equal_low_bits(spark, exact):
    def extract_entries(batch):
        yield {"doc_id": batch["doc_id"], "hash": np.uint64(batch["doc_id"]) << 40}

    texts = select_texts(create_docs_df(spark, [(1, ""), (2, "")]), text_version())
    actual = holders.map_with_first_occurrences(
        texts,
        extract_entries,
        lambda columns: [columns["shared"]],
        "it boolean",
        1,
        exact=exact,
    )
    assert to_multiset(actual) == to_multiset([(not exact,)] * 2)
