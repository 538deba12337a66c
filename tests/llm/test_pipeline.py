import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm.queries import BYTE_TOKENIZER_FILE, EOS_ID
from strata.llm.vocabularies import resolve_tokenizer_path
from strata.operators.frames import from_rows
from tests.llm.corpora import LONG_ROW, EDGE_CASE_ROWS, create_docs_df, random_text


def export(spark, export_dir, rows, labels):
    create_docs_df(spark, rows).write.parquet(f"{export_dir}/documents.parquet")
    from_rows(spark, labels, "doc_id long, quality int").write.parquet(
        f"{export_dir}/labels.parquet"
    )
    return str(export_dir)


def decode_packed_texts(packed):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    tokens_by_doc = {}
    for row in packed.orderBy("piece").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    assert all(token_ids[-1] == EOS_ID for token_ids in tokens_by_doc.values())
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }


def test_packed_sequences_reflect_all_pipeline_stages(spark, tmp_path):
    # The corrupted texts and the password are synthetic test data.
    clean = {n: random_text(n, 300) for n in range(20)}
    low_quality = {n: random_text(n, 100).replace(" ", "### ") for n in range(20, 40)}
    dirty = {
        50: clean[1],
        51: clean[2].replace("\n", "  "),
        52: f"{random_text(52, 80)}1{clean[3][100:300]}2",
        53: f"{random_text(53, 80)} password=made-up-for-the-test end",
    }
    labels = [(n, int(n in clean)) for n in range(40) if n % 4]
    packed = corpus_pipeline.run(
        spark, export(spark, tmp_path, (clean | low_quality | dirty).items(), labels)
    )
    assert decode_packed_texts(packed) == clean | {
        52: f"{random_text(52, 80)}12",
        53: f"{random_text(53, 80)} [REDACTED] end",
    }


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    export_dir = export(
        spark,
        tmp_path,
        [*EDGE_CASE_ROWS, LONG_ROW],
        [(None, 0), (1, None), (6, 1), (6, 1)],
    )
    docs = spark.read.parquet(f"{export_dir}/documents.parquet")
    stage(spark, docs, export_dir).write.parquet(f"{export_dir}/out")
    result = spark.read.parquet(f"{export_dir}/out")
    assert {1, 5, 6, 7, 12} <= {row.doc_id for row in result.select("doc_id").collect()}
    assert result.dtypes == docs.dtypes or (name, stage) == corpus_pipeline.STAGES[-1]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, export(spark, tmp_path, [], [])).isEmpty()
