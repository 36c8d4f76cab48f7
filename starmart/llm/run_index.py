"""Run-length index for computing matching statistics over a block of byte strings.

Implements the r-index of Gagie, Navarro and Prezza (2020): a run-length encoded Burrows-Wheeler transform (BWT), with
the suffix array sampled only at the start and end of each run.
"""

from __future__ import annotations

import numpy as np

from starmart.llm.arrays import sizes_to_offsets, find_run_starts

# Two ranks and a position are packed into one 64-bit sort key.
_FIELD_BITS = 21
MAX_SYMBOLS = (1 << _FIELD_BITS) - 256
_WORD_BYTES = 8


class RunIndex:
    """An r-index over the strings concatenated in `data`, whose byte lengths are given by `sizes`.

    Each string is followed by a unique terminator, so matches never cross string boundaries. Positions include these
    terminators, and `starts` holds the start position of each string. Run `i` consists of `lengths[i]` copies of
    `symbols[i]`; its first and last BWT rows are the suffixes at `first_samples[i]` and `last_samples[i]`.
    """

    def __init__(self, data: np.ndarray, sizes: np.ndarray) -> None:
        if len(data) + len(sizes) > MAX_SYMBOLS:
            raise ValueError(f"An index holds at most {MAX_SYMBOLS} symbols")
        offsets = sizes_to_offsets(sizes + 1)
        text = np.insert(
            data.astype(np.int32),
            sizes_to_offsets(sizes)[1:],
            256 + np.arange(len(sizes)),
        )
        suffix_array = _build_suffix_array(text)
        bwt = text[suffix_array - 1]
        run_starts = find_run_starts(bwt)
        self.starts = offsets[:-1]
        self.symbols = bwt[run_starts]
        self.lengths = np.diff(run_starts, append=len(text))
        self.first_samples, self.last_samples = (
            suffix_array[run_starts],
            suffix_array[run_starts + self.lengths - 1],
        )
        self._ends = np.repeat((offsets[1:] - 1).astype(np.int32), sizes + 1)
        padded = np.concatenate(
            [text.astype(np.uint8), np.zeros(_WORD_BYTES, np.uint8)]
        )
        self._words = np.ndarray(len(text), "<u8", padded, strides=(1,)).copy()

    def matching_statistics(self) -> np.ndarray:
        """Return, for each position, the length of the longest substring starting there that also occurs elsewhere.

        A suffix has its longest common prefix (LCP) with one of its two neighbors in the suffix array. Within a run,
        adjacent suffixes are preceded by the same byte, so their LCP is that of the previous text position minus one.
        A new match can therefore only begin at a sampled position. Suffixes are compared only at those positions,
        and a running maximum propagates each match's end to the positions in between.
        """
        prev_suffixes = self.last_samples[:-1]
        next_suffixes = self.first_samples[1:]
        lcp = self._common_lengths(prev_suffixes, next_suffixes)
        positions = np.arange(self.lengths.sum(), dtype=np.int32)
        match_ends = positions.copy()
        match_ends[prev_suffixes] = prev_suffixes + lcp
        match_ends[next_suffixes] = np.maximum(
            match_ends[next_suffixes], next_suffixes + lcp
        )
        return np.maximum.accumulate(match_ends) - positions

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lengths = np.minimum(self._ends[left] - left, self._ends[right] - right)
        lengths = np.zeros(len(left), np.int64)
        active, offset = np.arange(len(left)), 0
        while len(active):
            diff_bits = (
                self._words[left[active] + offset] ^ self._words[right[active] + offset]
            )
            equal_bytes = np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3
            lengths[active] += equal_bytes
            offset += _WORD_BYTES
            active = active[diff_bits == 0]
            active = active[max_lengths[active] > offset]
        return np.minimum(lengths, max_lengths)


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by generalized prefix doubling.

    Each pass sorts by a longer prefix, packing as many ranks from the previous pass as fit into the sort key.
    """
    positions = np.arange(len(text))
    ranks, prefix_length = text.copy(), 1
    while True:
        rank_bits = int(ranks.max()).bit_length() or 1
        keys = ranks.astype(np.int64)
        for part in range(1, 2 * _FIELD_BITS // rank_bits):
            keys <<= rank_bits
            keys[: -part * prefix_length] |= ranks[part * prefix_length :]
        prefix_length *= 2 * _FIELD_BITS // rank_bits
        keys <<= _FIELD_BITS
        keys |= positions
        keys.sort()
        suffix_array = keys & (1 << _FIELD_BITS) - 1
        keys >>= _FIELD_BITS
        is_new_rank = keys[1:] != keys[:-1]
        if is_new_rank.all():
            return suffix_array
        ranks[suffix_array[0]] = 0
        ranks[suffix_array[1:]] = np.cumsum(is_new_rank, dtype=np.int32)
