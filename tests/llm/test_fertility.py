import math
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm import queries
from strata.llm.fertility import flag_outliers, measure
from strata.llm.vocabularies import resolve_tokenizer_path
from strata.operators.frames import from_rows
from tests.llm.corpora import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    create_docs_df,
    normalize_rows,
    random_text,
)
from tests.support import assert_equals_sql

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def measure_fertility(docs):
    return measure(
        docs,
        resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE),
        resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE),
    )


def map_to_script(text, first_letter):
    return "".join(
        chr(ord(first_letter) + ord(char) % 20) if char.isalpha() else char
        for char in text
    )


def test_metrics_match_tokenizer_libraries(spark):
    sp_model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE))
    rows = [*EDGE_CASE_ROWS, LONG_ROW]
    expected = []
    for doc_id, text in normalize_rows(rows):
        counts = Counter(sp_model.encode(text))
        total = counts.total() or 1
        fallback_count = sum(
            n
            for token_id, n in counts.items()
            if sp_model.is_byte(token_id) and not sp_model.decode([token_id]).isspace()
        )
        entropy = sum(n / total * math.log2(total / n) for n in counts.values())
        byte_tokens = len(tokenizer.encode(text)) or 1
        expected.append(
            (
                doc_id,
                len(text) / total,
                len(text) / byte_tokens,
                fallback_count / total,
                entropy,
            )
        )
    actual = measure_fertility(create_docs_df(spark, rows))
    actual = actual.select(
        "doc_id", "chars_per_piece", "chars_per_byte_token", "fallback_share", "entropy"
    )
    assert sorted(map(tuple, actual.collect())) == [
        pytest.approx(row) for row in sorted(expected)
    ]


def test_base_rules_at_boundary_values(spark):
    repeated = "a b c d e x a b c d e"
    rows = [
        (1, None),
        (2, "é# <\n \né# <\n \né# <\r"),
        (3, f"{repeated} {random_text(1, 39)}"),
    ]
    rows += [
        (4, f"{repeated} {random_text(1, 38)}"),
        (5, random_text(1, 10)),
        (6, random_text(1, 9)),
        (7, "a " * 6),
    ]
    actual = {
        row[0]: tuple(row[1:])
        for row in measure_fertility(create_docs_df(spark, rows))
        .select(COUNT_COLUMNS)
        .collect()
    }
    assert actual[1] == (0, 0, 0, 0, 0, True)
    assert actual[2] == (6, 9, 6, 1, 0, True)
    assert [actual[n][-2:] for n in range(3, 8)] == [
        (10, False),
        (10, True),
        (0, False),
        (0, True),
        (6, True),
    ]


def test_outlier_bounds_are_computed_per_language_or_script(session):
    # Documents with IDs of 200 and above are deliberately corrupted or mislabelled.
    rows = [(n, random_text(n, 100), "xx") for n in range(40)]
    rows += [
        (100 + n, map_to_script(random_text(n, 100), "ሀ"), "yy") for n in range(40)
    ]
    rows += [
        (200, map_to_script(random_text(1, 100), "ሀ"), "xx"),
        (201, map_to_script(random_text(1, 100), "ሀ"), None),
        (202, " ".join(f"{n:012b}" for n in range(100)), "xx"),
        (203, " ".join(f"a{n:012b}" for n in range(100)), "rare"),
        (204, map_to_script(random_text(1, 100), "ա"), "rare"),
        (205, None, "xx"),
    ]
    results = flag_outliers(
        measure_fertility(
            from_rows(session, rows, "doc_id long, text string, lang string")
        )
    ).collect()
    rejected = {row.doc_id: row.out_of_band for row in results if not row.kept}
    assert rejected.keys() == {200, 202, 203, 205}
    assert "fallback_share" in rejected[200]
    assert {"chars_per_piece", "relative_entropy"} <= {*rejected[202]} & {
        *rejected[203]
    }
    assert [row.script for row in sorted(results)[-3:]] == [
        "Latin",
        "Armenian",
        "Other",
    ]


def test_flag_outliers_handles_edge_cases_and_empty_input(spark):
    results = flag_outliers(
        measure_fertility(create_docs_df(spark, EDGE_CASE_ROWS))
    ).collect()
    assert len(results) == len(normalize_rows(EDGE_CASE_ROWS))
    assert all(row.kept != row.base_failed for row in results)
    assert flag_outliers(
        measure_fertility(create_docs_df(spark, []).drop("lang"))
    ).isEmpty()


def test_counts_match_sql_and_high_quality_documents_are_retained(spark, exports):
    results = queries.fertility_verdicts(spark, exports / "sf0.01")
    assert_equals_sql(
        results.select(COUNT_COLUMNS), exports / "sf0.01", queries.TEXT_COUNTS_SQL
    )
    labelled = results.where("NOT base_failed").join(
        spark.read.parquet(f"{exports}/sf0.01/labels.parquet"), "doc_id"
    )
    retention_rates = dict(
        labelled.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.6
