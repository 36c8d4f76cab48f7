"""Vectorized tokenization of text batches into hashed words and character n-grams."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import zip_longest

import numpy as np
import pandas as pd

from starmart.llm.arrays import SpanHasher, sizes_to_offsets, expand_ranges

_CHUNK_BYTES = 1 << 19
_MAX_WORD_BYTES = 1 << 16
_SPACE = re.compile(rb"\s")
_CHARACTER_START = re.compile(rb"[^\x80-\xbf]|\Z")
# The Unicode blocks of scripts that are written without spaces: Thai and Lao, Myanmar, Khmer, kana and ideographs.
_UNSPACED_BLOCKS = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x323AF),
)


class Words:
    """The words of a batch of UTF-8 texts, in order. Each has a `hash` and the index of its source `text`.

    A word is a run of letters, marks and optionally `digits`, after NFC normalization and case folding. `counts` holds
    each text's word count, and `offsets` the index of its first word. With `by_character`, each character of a script
    written without spaces is a separate word and is flagged in `single`.
    """

    def __init__(
        self, texts: Sequence[bytes], digits: bool = False, by_character: bool = False
    ) -> None:
        normalized = [
            unicodedata.normalize("NFC", text.decode(errors="replace")).casefold()
            for text in texts
        ]
        self._written = f" {' '.join(normalized)} "
        code_points = np.frombuffer(self._written.encode("utf-32-le"), np.uint32)
        in_word = _word_character_mask(digits).take(code_points)
        joinable = (
            in_word & _spaced_character_mask().take(code_points)
            if by_character
            else in_word
        )
        boundaries = (
            np.flatnonzero(
                (in_word[1:] | in_word[:-1]) & ~(joinable[1:] & joinable[:-1])
            )
            + 1
        )
        self._starts = boundaries[in_word[boundaries]]
        self._ends = boundaries[in_word[boundaries - 1]]
        self.single = ~joinable[self._starts]
        self._hasher = SpanHasher(np.where(in_word, code_points, np.uint32(ord(" "))))
        self.hash = self._hasher(self._starts, self._ends)
        self.offsets = np.searchsorted(
            self._starts, sizes_to_offsets([len(text) + 1 for text in normalized])
        )
        self.counts = np.diff(self.offsets)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    @classmethod
    def in_parts(
        cls, texts: Sequence[bytes], digits: bool = False, by_character: bool = False
    ) -> Iterator[Words]:
        """Tokenize in chunks of about 512 KB, yielding the first chunk of every text, then the second, and so on.

        Chunks end at whitespace, or at a character boundary if there is no whitespace within 64 KB.
        """
        return (
            cls(chunks, digits, by_character)
            for chunks in zip_longest(*map(_split_into_chunks, texts), fillvalue=b"")
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Assign an ID to each distinct word. Return each word's ID, and one position at which each ID occurs."""
        word_ids, unique_hashes = pd.factorize(self.hash)
        positions = np.empty(len(unique_hashes), np.int64)
        positions[word_ids] = np.arange(len(word_ids))
        return word_ids, positions

    def spellings(self, positions: np.ndarray) -> list[str]:
        """Return the normalized, case-folded words at `positions`."""
        return [
            self._written[start:end]
            for start, end in zip(self._starts[positions], self._ends[positions])
        ]

    def ngrams(
        self, positions: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into `positions` and the hash of each character n-gram of the words at `positions`.

        For lengths of 2 or more, words are padded with a space on both sides. Length 0 means the whole word.
        """
        if length == 0:
            return np.arange(len(positions)), self.hash[positions]
        padding = int(length > 1)
        word_starts = self._starts[positions] - padding
        word_ends = self._ends[positions] + padding
        word_indices, starts = expand_ranges(
            word_starts, np.maximum(word_ends - word_starts - length + 1, 0)
        )
        # Add the length so that an n-gram does not collide with an identical whole word.
        return word_indices, self._hasher(starts, starts + length) + length


def _split_into_chunks(text: bytes) -> Iterator[bytes]:
    start = 0
    while (end := start + _CHUNK_BYTES) < len(text):
        search_limit = end + _MAX_WORD_BYTES
        boundary = _SPACE.search(text, end, search_limit) or _CHARACTER_START.search(
            text, search_limit
        )
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


@cache
def _word_character_mask(digits: bool) -> np.ndarray:
    categories = "LMN" if digits else "LM"
    return np.fromiter(
        (
            unicodedata.category(chr(code_point))[0] in categories
            for code_point in range(sys.maxunicode + 1)
        ),
        bool,
    )


@cache
def _spaced_character_mask() -> np.ndarray:
    mask = np.ones(sys.maxunicode + 1, bool)
    for first, last in _UNSPACED_BLOCKS:
        mask[first : last + 1] = False
    return mask
