import re

import pytest
import xxhash
from pyspark.sql import functions as F

from strata.llm.winnowing import (
    ROTATION_BITS,
    TOKEN_PATTERN,
    fingerprint_documents,
    jaccard_similarity,
    winnow,
)
from strata.operators.frames import from_rows
from tests.llm.corpora import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    create_docs_df,
    normalize_rows,
    random_text,
)
from tests.support import get_physical_plan


def rotate_left(value, bits):
    return (value << bits % 64 | value >> -bits % 64) % 2**64


def reference_winnow(text, k, window):
    """Compute a rolling hash over word k-grams and select the rightmost minimum in each window."""
    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), 42)
        for word in re.findall(TOKEN_PATTERN, text.lower())
    ]
    word_hashes += [0] * (k - len(word_hashes)) if word_hashes else []
    kgram_hashes, rolling_hash = [], 0
    for i, word_hash in enumerate(word_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, ROTATION_BITS)
            ^ word_hash
            ^ (rotate_left(word_hashes[i - k], ROTATION_BITS * k) if i >= k else 0)
        )
        if i >= k - 1:
            kgram_hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    windows = (
        range(start, min(start + window, len(kgram_hashes)))
        for start in range(max(len(kgram_hashes) - window + 1, 1))
    )
    selected_positions = {
        min(reversed(positions), key=lambda i: kgram_hashes[i] >> 31)
        for positions in windows
        if positions
    }
    return [(kgram_hashes[i], i) for i in sorted(selected_positions)]


@pytest.mark.parametrize(
    ("k", "window", "rows"),
    [
        (5, 8, [*EDGE_CASE_ROWS, LONG_ROW]),
        (1, 1, EDGE_CASE_ROWS),
        (12, 3, EDGE_CASE_ROWS),
    ],
)
def test_fingerprints_match_brute_force(spark, k, window, rows):
    result_rows = fingerprint_documents(
        create_docs_df(spark, rows), k, window
    ).collect()
    actual = [(row.doc_id, list(map(tuple, row.fingerprint))) for row in result_rows]
    assert sorted(actual) == sorted(
        (doc_id, reference_winnow(text, k, window))
        for doc_id, text in normalize_rows(rows)
    )


def test_ties_select_rightmost_position(spark):
    (row,) = fingerprint_documents(
        create_docs_df(spark, [(1, "a " * 7)]), k=2, window=4
    ).collect()
    assert [entry.position for entry in row.fingerprint] == [3, 4, 5]


def test_detects_shared_passage_of_guaranteed_length_at_correct_offset(spark):
    pairs = [
        (
            f"{random_text(-n, 3)} {random_text(n, 12)} x",
            f"{random_text(n + 0.5, 20)} {random_text(n, 12)} y",
        )
        for n in range(1, 99)
    ]
    fingerprints_df = from_rows(spark, pairs, "a string, b string").select(
        winnow(F.col("a")), winnow(F.col("b"))
    )
    for left, right in fingerprints_df.collect():
        assert {
            b.position - a.position for a in left for b in right if a.hash == b.hash
        } == {17}


def test_jaccard_similarity_of_identical_overlapping_and_unrelated_texts(spark):
    text = random_text(1, 400)
    pairs = [
        (text, text.upper()),
        (None, ""),
        (text, text[: len(text) // 2]),
        (text, random_text(2, 400)),
        (text, None),
    ]
    similarity_df = from_rows(spark, pairs, "a string, b string").select(
        jaccard_similarity(winnow(F.col("a")), winnow(F.col("b")))
    )
    assert [value for (value,) in similarity_df.collect()] == [
        1,
        1,
        pytest.approx(0.5, abs=0.1),
        0,
        0,
    ]


def test_handles_empty_input_and_avoids_shuffles_and_python_udfs(spark, exports):
    assert fingerprint_documents(create_docs_df(spark, [])).isEmpty()
    docs_df = spark.read.parquet(f"{exports}/sf0.001/documents.parquet")
    assert not re.search(
        "Exchange|Python|Pandas|Arrow",
        get_physical_plan(fingerprint_documents(docs_df)),
    )
