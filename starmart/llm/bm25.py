"""BM25 inverted index with threshold retrieval using block-max WAND (Ding and Suel, 2011).

Blocks are ranges of item IDs shared by all posting lists. Because the threshold is fixed, each (query, block) pair
is an independent search, so cursor updates are vectorized across many searches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from starmart.llm.arrays import (
    Postings,
    bounded_slices,
    count_distinct_pairs,
    sizes_to_offsets,
    find_run_starts,
)

K1, B = 1.2, 0.75
_ITEMS_PER_BLOCK = 8
_CURSORS_PER_BATCH = 1 << 16
# Upper bounds and scores are summed in different orders, so rounding can leave a bound slightly below its score.
_ROUNDING_TOLERANCE = 1e-9


def compute_score_contributions(
    items: list[np.ndarray], idf: pd.Series, mean_length: float
) -> list[np.ndarray]:
    """Return each position's fraction of its item's self-score, splitting a term's weight evenly across occurrences."""
    lengths = np.array([len(item) for item in items])
    term_ids = idf.index.get_indexer(np.concatenate(items))
    item_ids = np.repeat(np.arange(len(items)), lengths)
    _, pair_ids, term_freqs = np.unique(
        term_ids << 32 | item_ids, return_inverse=True, return_counts=True
    )
    saturation = K1 * (1 - B + B * lengths[item_ids] / mean_length)
    contributions = (
        idf.to_numpy()[term_ids] * (K1 + 1) / (term_freqs[pair_ids] + saturation)
    )
    return np.split(
        contributions / np.bincount(item_ids, contributions)[item_ids],
        sizes_to_offsets(lengths)[1:-1],
    )


class Bm25Index:
    """BM25 index over `items` (arrays of word hashes), using the collection's `idf` by hash and its mean length.

    Scores are normalized to [0, 1] by the item's self-score, its score when queried with its own words. If
    `item_thresholds` is given, scores are also divided by it, so searching with threshold 1 applies per-item thresholds.
    """

    def __init__(
        self,
        items: list[np.ndarray],
        idf: pd.Series,
        mean_length: float,
        item_thresholds: np.ndarray | None = None,
    ) -> None:
        item_ids = np.repeat(np.arange(len(items)), [len(item) for item in items])
        pairs, pair_ids = np.unique(
            idf.index.get_indexer(np.concatenate(items)) << 32 | item_ids,
            return_inverse=True,
        )
        term_ids, item_ids = np.divmod(pairs, 1 << 32)
        weights = np.bincount(
            pair_ids,
            np.concatenate(compute_score_contributions(items, idf, mean_length)),
        )
        if item_thresholds is not None:
            weights /= item_thresholds[item_ids]
        blocks, slots = np.divmod(item_ids, _ITEMS_PER_BLOCK)
        starts = find_run_starts(term_ids, blocks)
        self._block_count = int(blocks.max()) + 1
        self._weights = weights
        # Per (term, block): the block ID, the offset of its first posting, and a bitmask of items containing the term.
        self._blocks = blocks[starts]
        self._firsts = starts
        self._holders = np.add.reduceat(1 << slots, starts)
        block_max = np.maximum.reduceat(weights, starts)
        self.postings = Postings(
            idf.index.to_numpy()[term_ids[starts]], np.arange(len(starts)), block_max
        )

    def search(
        self, query_ids: np.ndarray, term_rows: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query ID, item ID, score) for every match that scores at least `threshold`.

        Query `query_ids[i]` contains the term in postings row `term_rows[i]`.
        """
        query_ids, term_rows, _ = count_distinct_pairs(query_ids, term_rows)
        starts = find_run_starts(query_ids)
        offsets = np.append(starts, len(term_rows))
        query_costs = (
            np.add.reduceat(self.postings.sizes[term_rows], starts) + self._block_count
        )
        for batch in bounded_slices(query_costs, _CURSORS_PER_BATCH):
            batch_offsets = offsets[batch.start : batch.stop + 1]
            term_idx, block_idx, block_max = self.postings.entries(
                term_rows[batch_offsets[0] : batch_offsets[-1]]
            )
            base_ids = np.repeat(
                np.arange(len(batch_offsets) - 1) * self._block_count,
                np.diff(batch_offsets),
            )
            for search_ids, slots, scores in self._wand(
                base_ids[term_idx] + self._blocks[block_idx],
                block_idx,
                block_max,
                threshold,
            ):
                query_idx, blocks = np.divmod(search_ids, self._block_count)
                matches = (
                    query_ids[batch_offsets[query_idx]],
                    blocks * _ITEMS_PER_BLOCK + slots,
                    scores,
                )
                yield from zip(*(column.tolist() for column in matches))

    def _wand(
        self,
        search_idx: np.ndarray,
        block_idx: np.ndarray,
        block_max: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple]:
        """Run WAND on a batch of searches, yielding arrays of search IDs, slots and scores for the hits.

        Cursor `i` belongs to search `search_idx[i]` and scans posting block `block_idx[i]`, whose maximum weight is
        `block_max[i]`.
        """
        threshold = max(threshold - _ROUNDING_TOLERANCE, _ROUNDING_TOLERANCE)
        search_ids = np.arange(search_idx.max() + 1)
        remaining = self._holders[block_idx]
        while (
            is_active := np.bincount(search_idx, block_max, len(search_ids))
            >= threshold
        ).any():
            active_cursors = np.flatnonzero(is_active[search_idx] & (remaining > 0))
            search_ids = search_ids[is_active]
            search_idx = (np.cumsum(is_active) - 1)[search_idx[active_cursors]]
            block_idx = block_idx[active_cursors]
            block_max = block_max[active_cursors]
            remaining = remaining[active_cursors]
            # The pivot is the first item where the summed upper bounds of cursors at or before it reach the threshold.
            cursor_slots = np.bitwise_count((remaining & -remaining) - 1)
            bounds = np.bincount(
                search_idx * _ITEMS_PER_BLOCK + cursor_slots,
                block_max,
                len(search_ids) * _ITEMS_PER_BLOCK,
            )
            below_threshold = (
                bounds.reshape(-1, _ITEMS_PER_BLOCK).cumsum(axis=1) < threshold
            )
            pivots = below_threshold[:, :-1].sum(axis=1)
            pivot_bits = (1 << pivots)[search_idx]
            matching = np.flatnonzero(remaining & pivot_bits)
            skipped = np.bitwise_count(
                self._holders[block_idx[matching]] & pivot_bits[matching] - 1
            )
            scores = np.bincount(
                search_idx[matching],
                self._weights[self._firsts[block_idx[matching]] + skipped],
                len(search_ids),
            )
            hits = scores >= threshold
            yield search_ids[hits], pivots[hits], scores[hits]
            remaining &= -2 * pivot_bits
            block_max *= remaining > 0
