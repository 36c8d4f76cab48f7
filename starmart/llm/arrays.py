"""NumPy helpers for ragged data, stored as flat arrays with offsets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd

# The polynomial hash base can be any odd number. This one is 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two flat arrays: the range index of each value, and the values."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - sizes_to_offsets(sizes)[:-1], sizes
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def count_distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of 31-bit integers, and the count of each pair."""
    keys = np.sort(left.astype(np.int64) << 32 | right)
    starts = find_run_starts(keys)
    return (
        keys[starts] >> 32,
        keys[starts] & (1 << 32) - 1,
        np.diff(starts, append=len(keys)),
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose `sizes` sum to at most `limit`. An oversized element gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


class SpanHasher:
    """Computes the polynomial hash of any span of a sequence in constant time. Equal spans have equal hashes."""

    def __init__(self, symbols: np.ndarray) -> None:
        powers, self._inverses = _hash_base_powers(
            max(len(symbols), 1 << 19).bit_length()
        )
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.multiply(symbols, powers[: len(symbols)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        hashes = self._sums[ends] - self._sums[starts]
        hashes *= self._inverses[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(HASH_BASE)
        return hashes.view(np.int64)


class Postings:
    """An inverted index in CSR layout, mapping each 64-bit key to its sorted `targets` and their `weights`."""

    def __init__(
        self, keys: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> None:
        order = np.lexsort((targets, keys))
        self.targets = targets[order]
        self.weights = weights[order]
        self.starts = find_run_starts(keys[order])
        self.sizes = np.diff(self.starts, append=len(keys))
        self._keys = pd.Index(keys[order][self.starts])

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key, or -1 if the key is missing."""
        return self._keys.get_indexer(keys)

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all entries of `rows` as three arrays: the position in `rows`, the target and the weight."""
        row_positions, entry_indices = expand_ranges(
            self.starts[rows], self.sizes[rows]
        )
        return row_positions, self.targets[entry_indices], self.weights[entry_indices]


@lru_cache(maxsize=1)
def _hash_base_powers(bits: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(1 << bits, base, np.uint64))
        for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
    )
