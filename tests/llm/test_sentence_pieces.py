from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from strata.llm.arrays import RaggedArray
from strata.llm.queries import SENTENCEPIECE_MODEL_FILE
from strata.llm.sentence_pieces import SentencePieceModel, decode, encode
from strata.llm.vocabularies import resolve_tokenizer_path
from strata.operators.frames import from_rows
from tests.llm.corpora import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    create_docs_df,
    normalize_rows,
    read_stored_rows,
)

# Characters that normalization expands, composes, deletes or maps to spaces, plus some that are out of vocabulary.
EDGE_CASE_STRINGS = [*"ab eA\t\n\x00\x01 　​▁ﬁ㍿ｶﾞ̣́¨é①각😀𐍈ﷺ", "  ", "the", "<ﬁ>"]
VARIANTS = [
    (None, False, True, True),
    (None, True, True, True),
    ("nmt_nfkc", True, True, True),
    ("nmt_nfkc_cf", False, True, False),
    ("nfkc", True, False, False),
]


@cache
def variant(rules, squeeze, prefix, byte_fallback):
    """Return the strata and reference tokenizers for the published vocabulary with the given settings."""
    model_proto = ModelProto.FromString(
        Path(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes()
    )
    spec = model_proto.normalizer_spec
    spec.remove_extra_whitespaces, spec.add_dummy_prefix = squeeze, prefix
    if rules:
        compiled_spec = NormalizerSpec.FromString(
            SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
        )
        spec.precompiled_charsmap = compiled_spec.precompiled_charsmap
        model_proto.pieces.add(piece="<ﬁ>", type=ModelProto.SentencePiece.USER_DEFINED)
    if not byte_fallback:
        model_proto.trainer_spec.byte_fallback = False
        del model_proto.pieces[3:259]
    return SentencePieceModel(model_proto.SerializeToString()), SentencePieceProcessor(
        model_proto=model_proto.SerializeToString()
    )


def get_reference_spans(reference, text):
    return [
        (piece.id, piece.begin, piece.end)
        for piece in reference.encode_as_proto(text).pieces
    ]


@pytest.mark.parametrize("kind", VARIANTS, ids=str)
@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_ids_and_spans_match_reference_across_normalization_settings(kind, texts):
    model, reference = variant(*kind)
    ids, starts, ends = model.encode_with_spans(RaggedArray.of_bytes(pa.array(texts)))
    for i, text in enumerate(texts):
        assert list(zip(ids[i], starts[i], ends[i])) == get_reference_spans(
            reference, text
        )
    assert model.decode(ids) == [
        reference.decode(reference.encode(text)) for text in texts
    ]


def test_encoding_matches_reference_for_typical_edge_case_and_long_rows(spark, exports):
    rows = [*read_stored_rows(exports / "sf0.001"), *EDGE_CASE_ROWS, LONG_ROW]
    reference = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    encoded_rows = (
        encode(
            create_docs_df(spark, rows),
            resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
            round_trip=True,
        )
        .toArrow()
        .to_pylist()
    )
    actual = [
        (
            row["doc_id"],
            list(zip(row["ids"], row["starts"], row["ends"])),
            row["decoded"],
        )
        for row in encoded_rows
    ]
    expected = [
        (
            doc_id,
            get_reference_spans(reference, text),
            reference.decode(reference.encode(text)),
        )
        for doc_id, text in normalize_rows(rows)
    ]
    assert sorted(actual) == sorted(expected)


def test_encode_decode_round_trip(spark):
    path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 5]
    assert sorted(
        map(tuple, decode(encode(create_docs_df(spark, rows), path), path).collect())
    ) == sorted(normalize_rows(rows))
    assert decode(encode(create_docs_df(spark, []), path), path).isEmpty()


def test_decode_handles_null_and_out_of_range_ids(spark):
    ids_df = from_rows(
        spark,
        [(1, None), (2, [None, 264]), (3, [-1]), (4, [32000])],
        "doc_id long, ids array<int>",
    )
    assert dict(
        decode(ids_df, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).collect()
    ) == {1: "", 2: "a", 3: " ⁇ ", 4: " ⁇ "}
