"""SentencePiece encoding with byte offsets into the original text for each piece, and decoding.

Normalisation is done here so that the alignment can be recorded. The ``sentencepiece`` library then
segments the normalised text, and the piece boundaries are mapped back through the alignment.

Rows with a null ``doc_id`` are dropped, extra columns never cause name conflicts, and empty input gives empty output.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from strata.errors import ConfigurationError
from strata.llm.arrays import RaggedArray
from strata.llm.corpus import drop_null_ids, select_texts
from strata.llm.normalisation import SPACE_MARK, Normaliser
from strata.llm.tasks import Columns, map_blocks
from strata.llm.vocabularies import (
    ENCODING_BLOCK_BYTES,
    encode_by_word,
    ids_to_ragged,
    broadcast_tokenizer,
)


class SentencePieceModel:
    """Wrapper for a serialised SentencePiece model. ``fallback_bytes`` maps each id to its fallback byte, or -1."""

    def __init__(self, model_bytes: bytes):
        model = ModelProto.FromString(model_bytes)
        if (
            model.trainer_spec.treat_whitespace_as_suffix
            or not model.normalizer_spec.escape_whitespaces
        ):
            raise ConfigurationError(
                "only models that mark the space before a word are supported"
            )
        pieces = [piece.piece.replace(SPACE_MARK, " ") for piece in model.pieces]
        user_defined_pieces = [
            piece.piece for piece in model.pieces if piece.type == piece.USER_DEFINED
        ]
        self.fallback_bytes = np.int16(
            [int(p.piece[1:-1], 16) if p.type == p.BYTE else -1 for p in model.pieces]
        )
        self._sizes = np.where(
            self.fallback_bytes >= 0,
            1,
            np.int32([len(piece.encode()) for piece in pieces]),
        )
        self._by_word = (
            model.trainer_spec.model_type == TrainerSpec.BPE
            and model.trainer_spec.byte_fallback
            and " " in pieces
            and not any(re.search("[^ ] ", piece) for piece in pieces)
        )
        self._normaliser = Normaliser(model.normalizer_spec, user_defined_pieces)
        self._decoder = SentencePieceProcessor(model_proto=model_bytes)
        identity_spec = NormalizerSpec(
            add_dummy_prefix=False, remove_extra_whitespaces=False
        )
        segmenter_proto = ModelProto(
            pieces=model.pieces,
            trainer_spec=model.trainer_spec,
            normalizer_spec=identity_spec,
        )
        self._segmenter = SentencePieceProcessor(
            model_proto=segmenter_proto.SerializeToString()
        )

    def encode(self, texts: RaggedArray) -> RaggedArray:
        return self._segment(self._normaliser.apply(texts).texts)

    def encode_with_spans(
        self, texts: RaggedArray
    ) -> tuple[RaggedArray, RaggedArray, RaggedArray]:
        """Return each text's token ids and their start and end byte offsets in the original text."""
        aligned = self._normaliser.apply(texts)
        ids = self._segment(aligned.texts)
        piece_sizes = self._sizes_of(ids.values, aligned.texts)
        starts = aligned.origins[np.cumsum(piece_sizes) - piece_sizes]
        ends = np.roll(starts, -1)
        non_empty = ids.lengths > 0
        ends[ids.offsets[1:][non_empty] - 1] = aligned.ends[non_empty]
        text_starts = ids.spread(texts.offsets[:-1].astype(np.int32))
        return ids, ids.holding(starts - text_starts), ids.holding(ends - text_starts)

    def decode(self, ids: RaggedArray) -> list[str]:
        in_vocabulary = (ids.values >= 0) & (ids.values < len(self._sizes))
        ids = ids.holding(np.where(in_vocabulary, ids.values, self._decoder.unk_id()))
        return [
            self._decoder.decode(ids[row].tolist()) or "" for row in range(len(ids))
        ]

    def _segment(self, normalised: RaggedArray) -> RaggedArray:
        if self._by_word:
            return encode_by_word(normalised, self._segment_each, self._sizes)
        return self._segment_each(normalised.as_strings())

    def _segment_each(self, texts: list[str]) -> RaggedArray:
        return ids_to_ragged(map(self._segmenter.encode, texts))

    def _sizes_of(self, ids: np.ndarray, normalised: RaggedArray) -> np.ndarray:
        if self._segmenter.unk_id() not in ids:
            return self._sizes[ids]
        # An unknown token can cover any number of bytes, so its size must come from its surface form.
        surface_forms = (
            piece
            for text in normalised.as_strings()
            for piece in self._segmenter.encode_as_pieces(text)
        )
        return np.int32(
            [len(piece.replace(SPACE_MARK, " ").encode()) for piece in surface_forms]
        )


def encode(docs: DataFrame, model_path: str, round_trip: bool = False) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, token ``ids`` and their UTF-8 byte offsets ``starts`` and ``ends``.

    The ids match the ``sentencepiece`` library's, without sampling or BOS/EOS tokens. When several pieces
    share one source character, the last gets its span and the others get empty spans. Empty or null text
    produces no ids, and duplicate rows produce duplicate results. No shuffle is required.

    round_trip: also decode the ids in the same pass and return the text as ``decoded``.
    """
    get_model = broadcast_tokenizer(docs.sparkSession, model_path, SentencePieceModel)

    def encode_block(block: pa.RecordBatch) -> Columns:
        ids, starts, ends = get_model().encode_with_spans(
            RaggedArray.of_bytes(block["text"])
        )
        columns = [block["doc_id"], ids.as_lists(), starts.as_lists(), ends.as_lists()]
        return [*columns, get_model().decode(ids)] if round_trip else columns

    schema = (
        "doc_id long, ids array<int>, starts array<int>, ends array<int>"
        + ", decoded string" * round_trip
    )
    return map_blocks(
        select_texts(docs), encode_block, schema, block_size=ENCODING_BLOCK_BYTES
    )


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null array decodes to empty text, null ids are skipped, and out-of-vocabulary ids map to the unknown token.
    """
    get_model = broadcast_tokenizer(
        encoded_df.sparkSession, model_path, SentencePieceModel
    )

    def decode_block(block: pa.RecordBatch) -> Columns:
        return block["doc_id"], get_model().decode(RaggedArray.of_lists(block["ids"]))

    ids_df = drop_null_ids(encoded_df).select(
        "doc_id", F.array_compact("ids").alias("ids")
    )
    return map_blocks(ids_df, decode_block, "doc_id long, text string", sized_by="ids")
