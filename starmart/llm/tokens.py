"""Batch-encode texts to token ids using a tokenizer definition from the `tokenizers` library."""

from __future__ import annotations

import json
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.arrays import sizes_to_offsets

TOKEN_DTYPE = np.dtype("<u4")

_WORDS_PER_BATCH = 256
_WORD_CACHE_SIZE = 1 << 19
# Bytes that may start a UTF-8 whitespace character: ASCII up to the space, and the lead bytes of U+0085 to U+3000.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))


class Encoder:
    """Batch encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A plain byte-level tokenizer always starts a new token at a space before a word, and at a period or comma after one.
    Texts are split at those boundaries and each word's ids go in a bounded cache. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._token_bytes = (
            _token_bytes(config) if _is_plain_byte_level(config) else None
        )
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text."""
        if self._token_bytes is None:
            return [self._ids(text) for text in texts]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = _space_before_word_mask(data)
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        ids = self._looked_up(words)
        return np.split(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets[1:])],
        )[:-1]

    def _looked_up(self, words: pa.Array) -> pa.LargeListArray:
        n_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(dict_encoded.dictionary[n_cached:])]
        )
        self._known_words, self._known_ids = (
            dict_encoded.dictionary[:_WORD_CACHE_SIZE],
            ids[:_WORD_CACHE_SIZE],
        )
        return ids.take(dict_encoded.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Concatenate words wherever the tokenizer will split them again, encode, and regroup the ids by byte offset."""
        data = b"".join(words.to_pylist())
        offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        is_chunk_start = ~_space_before_word_mask(np.frombuffer(data, np.uint8))[
            offsets
        ]
        is_chunk_start[::_WORDS_PER_BATCH] = True
        chunks = (
            data[start:end] for start, end in pairwise(offsets[is_chunk_start].tolist())
        )
        ids = np.concatenate([np.empty(0, TOKEN_DTYPE), *map(self._ids, chunks)])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids,
            TOKEN_DTYPE,
        )


def _space_before_word_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces not followed by whitespace, with one extra entry for the end offset."""
    mask = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    mask[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
    return mask


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("continuing_subword_prefix", "end_of_word_suffix", "dropout")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            set(" .,") & set(token["content"]) or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. A byte-level vocabulary uses one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
