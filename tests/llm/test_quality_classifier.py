import math

import numpy as np
import pytest

from strata.llm import queries
from strata.llm.quality_classifier import (
    NgramFeatureHasher,
    Ftrl,
    filter_by_quality,
    score,
    train,
)
from strata.operators.frames import from_rows
from tests.llm.corpora import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    create_docs_df,
    normalize_rows,
    random_text,
)
from tests.support import to_multiset

SMALL_FEATURES = NgramFeatureHasher(bits=14)
# Documents with odd-numbered IDs have deliberately corrupted text.
EXAMPLES = [
    (100 + n, random_text(n, 40).replace(" ", "### " if n % 2 else " "))
    for n in range(60)
]


def create_labels_df(spark, rows, *extra_labels):
    return from_rows(
        spark,
        [*((doc_id, 1 - doc_id % 2) for doc_id, _ in rows), *extra_labels],
        "doc_id long, quality int",
    )


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_labels_df(
        spark, EXAMPLES[:40], (None, 1), (4, None), (6, 1), (6, 1), (1, 1), (999, 0)
    )
    return train(
        create_docs_df(spark, EXAMPLES + EDGE_CASE_ROWS),
        labels_df,
        shard_examples=20,
        features=SMALL_FEATURES,
    )


def test_ftrl_matches_published_update_rule():
    learner = Ftrl(alpha=0.5, beta=1, l1=0.2, l2=0.1, epochs=3)
    examples = [({0: 1.0, 1: 0.5}, 1), ({0: 1.0, 2: 2.0}, 0), ({1: 1.5, 3: 0.01}, 1)]
    z, n = [0.0] * 4, [0.0] * 4

    def get_weight(i):
        return (
            0.0
            if abs(z[i]) <= 0.2
            else -(z[i] - math.copysign(0.2, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for features, label in examples * 3:
        probability = 1 / (
            1 + math.exp(-sum(get_weight(i) * x for i, x in features.items()))
        )
        for i, x in features.items():
            gradient = (probability - label) * x
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * get_weight(i)
            n[i] += gradient**2
    fitted_weights = learner.fit(
        [
            (np.array(list(f)), np.array(list(f.values())), label)
            for f, label in examples
        ],
        4,
    )
    assert fitted_weights == pytest.approx([get_weight(i) for i in range(4)])
    assert fitted_weights[3] == 0 != fitted_weights[1]


def test_predicts_held_out_labels(spark, exports):
    scores_df = queries.quality_scores(spark, exports / "sf0.01").where("held_out")
    labels_df = spark.read.parquet(f"{exports}/sf0.01/labels.parquet")
    confusion_matrix = to_multiset(
        scores_df.join(labels_df, "doc_id").select("quality", "predicted")
    )
    assert (
        confusion_matrix[0, 0] >= 9 * confusion_matrix[0, 1]
        and confusion_matrix[0, 0] > 5
    )
    assert confusion_matrix[1, 1] >= 49 * confusion_matrix[1, 0]


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [*EDGE_CASE_ROWS, LONG_ROW]
    scores = score(create_docs_df(spark, rows), model).collect()
    assert sorted(row.doc_id for row in scores) == sorted(
        doc_id for doc_id, _ in normalize_rows(rows)
    )
    scores_by_id = dict(scores)
    assert (
        scores_by_id[1]
        == scores_by_id[2]
        == scores_by_id[3]
        == pytest.approx(1 / (1 + math.exp(-model.weights[-1])))
    )
    assert scores_by_id[-(2**63)] == scores_by_id[2**63 - 1]
    assert all(0 <= value <= 1 for value in scores_by_id.values())


def test_end_of_long_text_affects_score(spark, model):
    # The second text has a clean prefix followed by deliberately corrupted text.
    rows = [
        (1, random_text(1, 9000)),
        (2, random_text(1, 3000) + " " + random_text(2, 6000).replace(" ", "### ")),
    ]
    scores = dict(score(create_docs_df(spark, rows), model).collect())
    assert scores[2] < 0.3 < scores[1]


def test_filter_keeps_unseen_clean_rows_unchanged(spark, model):
    docs_df = create_docs_df(spark, EXAMPLES[40:])
    assert to_multiset(filter_by_quality(docs_df, model)) == to_multiset(
        docs_df.where("doc_id % 2 = 0")
    )
    edge_case_df = create_docs_df(spark, EDGE_CASE_ROWS)
    assert to_multiset(
        filter_by_quality(edge_case_df, model, threshold=0)
    ) == to_multiset(edge_case_df.where("doc_id IS NOT NULL"))


def test_partitioning_does_not_affect_the_model(spark):
    docs_df = create_docs_df(spark, EXAMPLES)
    labels_df = create_labels_df(spark, EXAMPLES)
    single_partition_model, multi_partition_model = (
        train(
            docs_df.repartition(n), labels_df, max_examples=30, features=SMALL_FEATURES
        )
        for n in (1, 7)
    )
    assert np.array_equal(single_partition_model.weights, multi_partition_model.weights)


def test_untrained_model_scores_all_documents_one_half(spark):
    untrained_model = train(
        create_docs_df(spark, []), create_labels_df(spark, []), features=SMALL_FEATURES
    )
    assert {
        row.score
        for row in score(
            create_docs_df(spark, EDGE_CASE_ROWS), untrained_model
        ).collect()
    } == {0.5}
    assert score(create_docs_df(spark, []), untrained_model).isEmpty()
