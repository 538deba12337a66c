"""Load pretrained tokenizer files and encode text, processing each distinct word once per block."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from strata.errors import ConfigurationError
from strata.llm.arrays import RaggedArray, lengths_to_offsets

MAX_FILE_BYTES = 64 << 20
WORDS_PER_CALL = 64
SPACE = ord(" ")

# Larger blocks benefit more from word deduplication.
ENCODING_BLOCK_BYTES = 4 << 20

# Lookup table of the bytes that can end a UTF-8 whitespace character.
_MAY_END_WHITESPACE = np.zeros(256, bool)
_MAY_END_WHITESPACE[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = True


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def broadcast_tokenizer[T](
    spark: SparkSession, path: str, load: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a tokenizer file and return a getter that applies ``load`` to its content, cached per worker."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ConfigurationError(
            f"{path} is larger than the {MAX_FILE_BYTES} bytes that a tokenizer may have"
        )
    content = spark.sparkContext.broadcast(Path(path).read_bytes())
    return lambda: _load_cached(load, content.value)


@lru_cache(maxsize=4)
def _load_cached[T](load: Callable[[bytes], T], content: bytes) -> T:
    return load(content)


class JsonTokenizer:
    """A tokenizer loaded from the ``tokenizers`` JSON format. It does not add special tokens, pad or truncate."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._sizes = _token_byte_lengths(json.loads(content))

    def encode(self, texts: RaggedArray) -> RaggedArray:
        if self._sizes is None:
            return self._encode_each(texts.as_strings())
        return encode_by_word(texts, self._encode_each, self._sizes)

    def _encode_each(self, texts: list[str]) -> RaggedArray:
        # Encode one text per call so the library uses only the core allocated to this task.
        encode = self._tokenizer.encode_batch_fast
        return ids_to_ragged(
            encode([text], add_special_tokens=False)[0].ids for text in texts
        )


def _token_byte_lengths(spec: dict) -> np.ndarray | None:
    """Return byte lengths by token id for a plain byte-level BPE, whose tokens never span words; otherwise None."""
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    if (
        spec["normalizer"]
        or (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        != ("ByteLevel", True, False)
        or model.get("type") != "BPE"
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
        or any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        return None
    token_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    token_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [token_lengths.get(token_id, 0) for token_id in range(max(token_lengths) + 1)],
        np.int32,
    )


def ids_to_ragged(rows: Iterable[list[int]]) -> RaggedArray:
    ids, offsets = array("i"), [0]
    for row in rows:
        ids.fromlist(row)
        offsets.append(len(ids))
    return RaggedArray(np.asarray(ids), np.array(offsets))


def encode_by_word(
    texts: RaggedArray,
    encode: Callable[[list[str]], RaggedArray],
    token_lengths: np.ndarray,
) -> RaggedArray:
    """Return token ids for the texts, encoding each distinct word once. ``token_lengths`` holds byte lengths by id.

    Equivalent to calling ``encode`` directly if the tokenizer never merges a space with a preceding
    non-whitespace character.
    """
    unique_words, word_ids = _distinct_words(texts)
    joins_previous = _word_ends(unique_words.values)[unique_words.offsets]
    joins_previous[::WORDS_PER_CALL] = False
    ids = encode(
        RaggedArray(
            unique_words.values, unique_words.offsets[~joins_previous]
        ).as_strings()
    ).values
    return RaggedArray(
        ids,
        np.searchsorted(lengths_to_offsets(token_lengths[ids]), unique_words.offsets),
    ).joined(word_ids.values, word_ids.offsets)


def _distinct_words(texts: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Dictionary-encode the texts, returning the distinct words (with leading spaces) and each text's word ids."""
    is_boundary = _word_ends(texts.values)
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary)
    encoded = RaggedArray(texts.values, starts).as_binary().dictionary_encode()
    return RaggedArray.of_bytes(encoded.dictionary), RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(starts, texts.offsets)
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)``, true where a space follows a byte that cannot end whitespace."""
    ends = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[1:] == SPACE)
    ends[1:][spaces] = ~_MAY_END_WHITESPACE[data[spaces]]
    return ends
