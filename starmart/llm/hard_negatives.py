"""Mine training triplets from labelled embeddings: an anchor, a positive, and negatives that score just below it.

Vectors are quantized, so scores are exact integers and results do not depend on summation order. Anchors and candidates
are hash-partitioned into blocks. Each task multiplies one anchor block by one candidate block, tile by tile, keeping
only a small top-k heap per query. The global top k is contained in the per-task heaps, so they are merged by rank. The
search runs twice: first for positives within each label, then for negatives within each positive's score window.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.frames import as_matrix, map_groups, settle
from starmart.llm.strassen import inner_products
from starmart.operators.joins import lookup

# Exclusive upper bound on every vector's squared norm, and therefore on every score.
_SCORE_LIMIT = 1 << 62
_BLOCK_COLUMNS = ("anchor_block", "candidate_block")
_BLOCKS_PER_CORE = 4


@dataclass(frozen=True)
class Mining:
    """Mining settings: keep the top `positives` per anchor and the top `negatives` in each positive's score window.

    The window spans `lowest_percent` to `highest_percent` of the positive's score, inclusive: lower scores give little
    training signal, and higher ones are often mislabelled. Each value `x` is quantized to `floor(scale * x)`.
    """

    positives: int = 5
    negatives: int = 3
    lowest_percent: int = 50
    highest_percent: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.lowest_percent <= self.highest_percent <= 100
        ):
            raise ValueError(
                "Mining needs a positive, a negative, and a window within 0 to 100 percent"
            )


@dataclass(frozen=True)
class TilingConfig:
    """Size limits: up to about `block_numbers` vector elements per block, and `anchors` x `candidates` per tile."""

    block_numbers: int = 1 << 21
    anchors: int = 128
    candidates: int = 1024


def mine_hard_negatives(
    vectors_df: DataFrame,
    is_anchor: Column,
    mining: Mining = Mining(),
    tiling: TilingConfig = TilingConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return one row per triplet: `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`.

    Rows matching `is_anchor` are scored by inner product against all rows with a different id. Positives share the
    anchor's label and negatives do not. Candidates are ranked by descending score, then ascending id, and `rank` numbers
    each positive's negatives from 1. A positive with an empty window, such as one scoring below zero, produces no rows.

    A row is skipped if its id, label or vector is null, if the vector has a null or non-finite element, or if its
    quantized norm reaches 2**31, where scores could overflow. Shorter vectors are zero-padded, and long vectors reduce
    the rows per block. Rows are deduplicated on id, label and quantized vector, so distinct rows that share an id are
    all kept. Other columns are ignored, and an input without anchors returns an empty result.
    """
    scaled_vector = F.transform(vector_col, lambda x: x.cast("double") * mining.scale)
    input_df = vectors_df.select(id_col, label_col, scaled_vector, is_anchor).toDF(
        "id", "label", "vector", "anchor"
    )
    valid_df = input_df.dropna(subset=["id", "label"]).filter(
        f"aggregate(vector, 0D, (total, x) -> total + pow(abs(x) + 1, 2)) < {_SCORE_LIMIT}"
    )
    grouped = valid_df.groupBy(
        "id", "label", F.expr("transform(vector, x -> floor(x)) AS vector")
    )
    quantized_df = grouped.agg(F.max("anchor").alias("anchor")).withColumn(
        "row", F.monotonically_increasing_id()
    )
    quantized_df = settle(quantized_df, "quantized")
    search = _CandidateSearch(quantized_df, tiling)

    anchors_df = quantized_df.filter("anchor").drop("anchor")
    unbounded_df = anchors_df.selectExpr(
        "*", f"array(-{_SCORE_LIMIT}) AS lows", f"array({_SCORE_LIMIT}) AS highs"
    )
    positives_df = search.best(unbounded_df, mining.positives, same_label=True)
    positive_lists_df = positives_df.groupBy("row").agg(
        F.expr("sort_array(collect_list(struct(rank, id, score))) AS positives")
    )
    paired_df = settle(anchors_df.join(positive_lists_df, "row"), "positives")

    def build_bound_expr(round_fn: str, percent: int) -> str:
        return f"transform(positives, x -> bigint({round_fn}(cast(x.score AS decimal(19,0)) * {percent} / 100)))"

    lows = build_bound_expr("ceil", mining.lowest_percent)
    highs = build_bound_expr("floor", mining.highest_percent)
    windows_df = paired_df.selectExpr(
        *anchors_df.columns, f"{lows} AS lows", f"{highs} AS highs"
    )
    negatives_df = search.best(windows_df, mining.negatives, same_label=False)
    return negatives_df.join(
        paired_df.selectExpr("row", "id AS anchor_id", "positives"), "row"
    ).selectExpr(
        "anchor_id",
        "positives[slot].id AS positive_id",
        "rank",
        "id AS negative_id",
        "positives[slot].score AS positive_score",
        "score AS negative_score",
    )


class _CandidateSearch:
    """Blocked top-k search over `vectors_df`, restricted to the score windows in each anchor's `lows` and `highs`."""

    def __init__(self, vectors_df: DataFrame, tiling: TilingConfig) -> None:
        self._rows, self._tiling = vectors_df, tiling
        self._count, self._anchors, self._width = vectors_df.selectExpr(
            "count(*)", "count_if(anchor)", "greatest(max(size(vector)), 1)"
        ).first()
        target_rows = math.ceil(
            self._count
            / (
                _BLOCKS_PER_CORE
                * vectors_df.sparkSession.sparkContext.defaultParallelism
            )
        )
        self._block_rows = max(
            min(
                tiling.block_numbers // self._width, max(target_rows, tiling.candidates)
            ),
            1,
        )

    def best(self, anchors: DataFrame, size: int, same_label: bool) -> DataFrame:
        """Return the `id`, `score` and `rank` of the top `size` candidates per anchor `row` and window `slot`."""
        with_grid = self._grid_by_label() if same_label else self._one_grid

        def assign_blocks(
            df: DataFrame, hashed_col: str, replicated_col: str
        ) -> DataFrame:
            block_exprs = (
                f"pmod(xxhash64(row), {hashed_col})",
                f"explode(sequence(0, {replicated_col} - 1))",
            )
            blocked_df = with_grid(df).selectExpr(*df.columns, "family", *block_exprs)
            return blocked_df.toDF(*df.columns, "family", hashed_col, replicated_col)

        blocked_dfs = assign_blocks(anchors, *_BLOCK_COLUMNS), assign_blocks(
            self._rows.drop("anchor"), *reversed(_BLOCK_COLUMNS)
        )
        schema = f"row long, slot int, id {self._rows.schema['id'].dataType.simpleString()}, score long"
        search_fn = partial(_search_blocks, self._tiling, self._width, size, same_label)
        local_top_k_df = map_groups(
            search_fn, schema, ["family", *_BLOCK_COLUMNS], *blocked_dfs
        )
        ranked_df = local_top_k_df.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY row, slot ORDER BY score DESC, id) AS rank",
        )
        return ranked_df.filter(F.col("rank") <= size)

    def _one_grid(self, df: DataFrame) -> DataFrame:
        """Add a constant `family` grouping key, so all rows are compared, and the anchor and candidate block counts."""
        block_counts = (
            F.lit(math.ceil(n / self._block_rows) or 1).cast("long")
            for n in (self._anchors, self._count)
        )
        return df.withColumns(
            {"family": F.lit(0), **dict(zip(_BLOCK_COLUMNS, block_counts))}
        )

    def _grid_by_label(self) -> Callable[[DataFrame], DataFrame]:
        block_counts = (
            F.ceil(count / self._block_rows)
            for count in (F.count_if("anchor"), F.count("*"))
        )
        grid_df = (
            self._rows.groupBy("label")
            .agg(F.xxhash64("label"), *block_counts)
            .toDF("label", "family", *_BLOCK_COLUMNS)
        )
        return partial(
            lookup, table=settle(grid_df.filter("anchor_block > 0"), "grid"), on="label"
        )


class _TopKHeaps:
    """Tracks the top `size` candidates per window in flat arrays. Candidates must arrive in ascending order."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, size: int) -> None:
        self._floors = lows.copy()
        self._highs = highs
        self._size = size
        self.windows = self.candidates = self.scores = np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, candidate_offset: int) -> None:
        """Merge in a score matrix with one row per window. A full heap only accepts scores above its minimum."""
        windows, col_idx = np.nonzero(
            (scores >= self._floors[:, None]) & (scores <= self._highs[:, None])
        )
        new_entries = (windows, col_idx + candidate_offset, scores[windows, col_idx])
        windows, candidates, scores = map(
            np.concatenate,
            zip((self.windows, self.candidates, self.scores), new_entries),
        )
        order = np.lexsort((candidates, -scores, windows))
        ranks = np.arange(len(order)) - np.searchsorted(windows[order], windows[order])
        top_idx = order[ranks < self._size]
        kth_idx = order[ranks == self._size - 1]
        self.windows, self.candidates, self.scores = (
            windows[top_idx],
            candidates[top_idx],
            scores[top_idx],
        )
        self._floors[windows[kth_idx]] = scores[kth_idx] + 1


def _search_blocks(
    tiling: TilingConfig,
    width: int,
    size: int,
    same_label: bool,
    anchors: pa.Table,
    candidates: pa.Table,
) -> list:
    if not len(anchors) or not len(candidates):
        return [[]] * 4
    candidates = candidates.sort_by("id")
    candidate_vectors = as_matrix(candidates["vector"], width)
    (anchor_labels, labels), (anchor_ids, ids) = (
        _factorize_jointly(anchors[name], candidates[name]) for name in ("label", "id")
    )
    results = []
    for row_start in range(0, len(anchors), tiling.anchors):
        row_slice = slice(row_start, row_start + tiling.anchors)
        tile = anchors[row_slice].combine_chunks()
        anchor_vectors = as_matrix(tile["vector"], width)
        anchor_idx = pc.list_parent_indices(tile["lows"]).to_numpy()
        heaps = _TopKHeaps(
            *(pc.list_flatten(tile[name]).to_numpy() for name in ("lows", "highs")),
            size,
        )
        for col_start in range(0, len(candidate_vectors), tiling.candidates):
            col_slice = slice(col_start, col_start + tiling.candidates)
            scores = inner_products(anchor_vectors, candidate_vectors[col_slice])
            excluded = (
                (anchor_labels[row_slice, None] == labels[col_slice]) != same_label
            ) | (anchor_ids[row_slice, None] == ids[col_slice])
            scores[excluded] = np.iinfo(np.int64).min
            heaps.offer(scores[anchor_idx], col_start)
        slots = heaps.windows - np.searchsorted(anchor_idx, anchor_idx[heaps.windows])
        results.append(
            (
                tile["row"].to_numpy()[anchor_idx[heaps.windows]],
                slots,
                heaps.candidates,
                heaps.scores,
            )
        )
    rows, slots, candidate_idx, scores = map(np.concatenate, zip(*results))
    return [rows, slots, candidates["id"].take(candidate_idx).combine_chunks(), scores]


def _factorize_jointly(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode both arrays with shared integer codes. Values of `left` that are missing from `right` get -1."""
    return tuple(
        pc.index_in(values, pc.unique(right)).fill_null(-1).to_numpy()
        for values in (left, right)
    )
