import math
from collections import Counter, defaultdict

import pytest

from strata.llm import ppm, queries, unigram
from tests.llm.corpora import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    create_docs_df,
    split_lowercase_words,
    normalize_rows,
    random_text,
)
from tests.support import assert_equals_sql

TRAINING_ROWS = [row for row in EDGE_CASE_ROWS if row[0] != 5] + [
    (20, "abracadabra"),
    (21, "The cat, the hat."),
]
SCORING_ROWS = [
    *EDGE_CASE_ROWS,
    (30, "abracædabrd"),
    (31, "THE bat"),
    (32, random_text("unseen", 50)),
]


def iter_symbol_contexts(text, order):
    symbols = bytes([ppm.START] * order) + text.encode() + bytes([ppm.END])
    for i in range(order, len(symbols)):
        yield symbols[i], [symbols[i - size : i] for size in range(order, -1, -1)]


def build_trie(texts, order):
    trie = defaultdict(Counter)
    for text in texts:
        for symbol, contexts in iter_symbol_contexts(text, order):
            for context in contexts:
                trie[context][symbol] += 1
    return trie


def ppm_probability(trie, symbol, contexts):
    excluded, escape_prob = set(), 1.0
    for counts in filter(None, map(trie.get, contexts)):
        total_weight = sum(
            count for candidate, count in counts.items() if candidate not in excluded
        ) + len(counts)
        if symbol in counts:
            return escape_prob * counts[symbol] / total_weight
        escape_prob *= len(counts) / total_weight
        excluded |= counts.keys()
    return escape_prob / (ppm.ALPHABET_SIZE - len(excluded))


def assert_close(actual, expected):
    assert sorted(map(tuple, actual.collect())) == [
        pytest.approx(row, rel=1e-9) for row in sorted(expected)
    ]


@pytest.mark.parametrize(
    ("order", "broadcast", "on"),
    [(4, 100, "large"), (0, 5, "spark"), (6, 10**6, "spark")],
)
def test_ppm_scores_match_reference_with_escapes_and_exclusion(
    request, order, broadcast, on
):
    session = request.getfixturevalue(on)
    trie = build_trie((text for _, text in normalize_rows(TRAINING_ROWS)), order)
    scores = ppm.score(
        create_docs_df(session, SCORING_ROWS),
        ppm.train(create_docs_df(session, TRAINING_ROWS), order),
        broadcast,
    )
    expected = [
        (
            doc_id,
            len(text.encode()) + 1,
            sum(
                math.log10(ppm_probability(trie, *step))
                for step in iter_symbol_contexts(text, order)
            ),
        )
        for doc_id, text in normalize_rows(SCORING_ROWS)
    ]
    assert_close(scores.select("doc_id", "n_symbols", "score"), expected)


def test_ppm_trains_on_and_scores_long_text_without_truncation(spark):
    docs = create_docs_df(spark, [LONG_ROW])
    num_symbols = len(LONG_ROW[1].encode()) + 1
    counts = [*Counter(LONG_ROW[1].encode()).values(), 1]
    expected = sum(
        count * math.log10(count / (num_symbols + len(counts))) for count in counts
    )
    assert_close(
        ppm.score(docs, ppm.train(docs, order=0)).select("n_symbols", "score"),
        [(num_symbols, expected)],
    )


def test_ppm_uses_uniform_distribution_without_training_data(spark):
    model = ppm.train(create_docs_df(spark, []))
    scores = ppm.score(create_docs_df(spark, [(1, None), (2, "é")]), model).select(
        "doc_id", "score"
    )
    assert_close(scores, [(1, -math.log10(255)), (2, -3 * math.log10(255))])
    assert ppm.score(create_docs_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("training", "broadcast", "on"), [(TRAINING_ROWS, 3, "large"), ([], 3, "spark")]
)
def test_unigram_scores_match_brute_force(request, training, broadcast, on):
    session = request.getfixturevalue(on)
    rows = [*SCORING_ROWS, LONG_ROW]
    counts = Counter(
        token
        for _, text in normalize_rows(training)
        for token in [*split_lowercase_words(text), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in normalize_rows(rows):
        freqs = [counts[token] for token in [*split_lowercase_words(text), None]]
        expected.append(
            (
                doc_id,
                len(freqs),
                sum(map(bool, freqs)),
                sum(math.log10((n + 0.1) / total) for n in freqs),
            )
        )
    scores = unigram.score(
        create_docs_df(session, rows),
        unigram.train(create_docs_df(session, training)),
        broadcast_words=broadcast,
    )
    assert_close(scores.drop("version"), expected)


def test_unigram_baseline_matches_sql_and_ppm_compresses_held_out_text(spark, exports):
    scores = queries.language_model_scores(spark, exports / "sf0.001")
    assert_equals_sql(
        scores.drop("score", "bits_per_symbol"),
        exports / "sf0.001",
        queries.UNIGRAM_SCORES_SQL,
    )
    assert (
        scores.where("held_out").selectExpr("median(bits_per_symbol)").first()[0] < 3.5
    )
