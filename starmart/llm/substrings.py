"""Remove every long byte string that occurs more than once in a corpus, using run-length indexes built in parallel.

A corpus does not fit in a single index, so the text is partitioned such that equal windows always reach the same index.
The anchor (minimizer) of a window is the minimum hash of its shorter substrings and depends only on the window's bytes.
Consecutive windows with the same anchor form a segment. A segment with a unique anchor cannot contain a repeat. The
rest are shuffled by anchor and indexed in blocks, where matching statistics identify the exact byte-level repeats.

A skewed anchor, one with too many segments for a single block, is split: its segments are deduplicated, and the
distinct ones are processed recursively as separate texts with longer anchors.

No table is broadcast. Spark estimates table sizes from file sizes, and repetitive text takes hundreds of times its file
size in memory once it is decompressed and split into windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    SpanHasher,
    bounded_slices,
    sizes_to_offsets,
    expand_ranges,
    find_run_starts,
)
from starmart.llm.frames import (
    ROW_KEY,
    as_bytes,
    map_batches,
    make_text_udf,
    row_key_columns,
    settle,
    slice_batches,
    with_lookup,
)
from starmart.llm.run_index import MAX_SYMBOLS, RunIndex
from starmart.operators.joins import join_large

# Small enough that the arrays built for one block fit in the CPU cache.
_BLOCK_BYTES = 1 << 16
_WINDOWS_PER_BATCH = 1 << 17
_MIN_BYTES_LIMIT = 100_000
_ROW_KEY_SCHEMA = "id_hash long, text_hash long"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    crowd: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `removed_spans` (maximal runs of repeated bytes, as `start` and `end`) and `kept` (the remaining bytes).

    A byte is repeated if it lies in a substring of length `min_bytes` that also starts elsewhere in the input, in the
    same text or another. All occurrences are removed, including the first. Matches never cross text boundaries. `kept`
    is binary because a run may end inside a multi-byte character. `crowd` is the skew threshold: an anchor with more
    segments than this is split. It does not affect the result.

    Null texts are treated as empty, and texts shorter than `min_bytes` are kept in full. Duplicate rows count as
    repeats of each other, and ids may be null or non-unique. Texts are never truncated. Empty input produces empty
    output. Input columns named like the two added columns are overwritten.
    """
    if not 1 <= min_bytes <= _MIN_BYTES_LIMIT:
        raise ValueError(f"min_bytes must be from 1 to {_MIN_BYTES_LIMIT}")
    row_key = row_key_columns(id_col, text_col)
    texts = docs.select(*row_key.values(), as_bytes(text_col)).toDF(*ROW_KEY, "data")
    anchor_lengths = [min_bytes - 2 * min_bytes // 3, min_bytes - min_bytes // 8]
    # A segment is shorter than three windows, so this cap ensures that one anchor's segments fit in a single index.
    spans = _find_repeated_spans(
        texts, min_bytes, anchor_lengths, min(crowd, MAX_SYMBOLS // (3 * min_bytes))
    )
    spans_by_text = settle(
        spans.groupBy(*ROW_KEY).agg(
            F.collect_set(F.array("start", "end")).alias("spans")
        ),
        "spans",
    )
    remove_spans_udf = make_text_udf(
        docs.sparkSession,
        _remove_marked_spans,
        "removed_spans array<struct<start long, end long>>, kept binary",
    )
    return with_lookup(
        docs,
        row_key,
        spans_by_text.hint("merge"),
        lambda match: remove_spans_udf(as_bytes(text_col), match["spans"]),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int], crowd: int
) -> DataFrame:
    """Return possibly overlapping spans that together cover exactly the repeated windows of `texts`."""
    if not anchor_lengths:
        return _find_repeated_windows(texts, window)
    schema = f"{_ROW_KEY_SCHEMA}, start int, end int, anchor long, weight int"
    segments = settle(
        map_batches(texts, partial(_find_segments, window, anchor_lengths[0]), schema),
        "segments",
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("weight").alias("total"))
        .filter("total > 1")
    )
    segment = F.expr(f"struct(start, end, anchor, total > {crowd} AS crowded)")
    candidate_segments = (
        join_large(segments, repeated_anchors, "anchor")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(segment).alias("segments"))
    )
    candidate_texts = settle(
        join_large(texts, settle(candidate_segments, "wanted"), ROW_KEY), "touched"
    )

    def extract_segments(df: DataFrame, crowded: bool) -> DataFrame:
        return map_batches(
            df,
            partial(_read_segments, crowded),
            f"{_ROW_KEY_SCHEMA}, start int, anchor long, data binary",
        )

    by_anchor = (
        extract_segments(candidate_texts, False)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    spans = map_batches(
        by_anchor,
        partial(_mark_matches, window),
        f"{_ROW_KEY_SCHEMA}, start int, end int",
    )
    skewed_texts = candidate_texts.filter("array_contains(segments.crowded, true)")
    if skewed_texts.isEmpty():
        return spans

    hashed = extract_segments(skewed_texts, True).selectExpr(
        "*", "xxhash64(data) AS one", "xxhash64(1, data) AS other"
    )
    skewed_segments = settle(hashed, "crowded")
    # Keep at most two copies of each segment, which is enough to detect a repeat.
    deduplicated = skewed_segments.groupBy("one", "other", "data").agg(
        F.expr("int(least(count(*), 2)) AS copies")
    )
    capped_copies = deduplicated.withColumn(
        "copies", F.expr("explode(sequence(1, copies))")
    ).drop("copies")
    inner_spans = _find_repeated_spans(
        settle(capped_copies.toDF(*texts.columns), "folded"),
        window,
        anchor_lengths[1:],
        crowd,
    )
    skewed_spans = join_large(
        skewed_segments,
        inner_spans.toDF("one", "other", "low", "high").distinct(),
        ["one", "other"],
    )
    return spans.union(skewed_spans.selectExpr(*ROW_KEY, "start + low", "start + high"))


def _find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Find repeats by grouping individual windows. This is the fallback when even the longest anchors are skewed."""
    starts = texts.selectExpr(
        "*", f"explode(sequence(0, length(data) - {window})) AS start"
    )
    windows = starts.withColumn("data", F.expr(f"substring(data, start + 1, {window})"))
    repeated = windows.groupBy("data").count().filter("count > 1")
    return join_large(windows, repeated, "data").selectExpr(
        *ROW_KEY, "start", f"start + {window} AS end"
    )


def _find_segments(
    window: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in slice_batches(batches, "data", _WINDOWS_PER_BATCH):
        data, sizes = _joined(batch["data"])
        offsets = sizes_to_offsets(sizes)
        for chunk_start in range(0, len(data), _WINDOWS_PER_BATCH):
            chunk = data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + window - 1]
            chunk_offsets = np.clip(offsets - chunk_start, 0, len(chunk))
            if np.diff(chunk_offsets).max() >= window:
                rows, starts, ends, anchors, weights = _compute_segments(
                    chunk, chunk_offsets, window, anchor_length
                )
                shifts = chunk_start - offsets[rows]
                yield [
                    *(batch[name].take(rows) for name in ROW_KEY),
                    starts + shifts,
                    ends + shifts,
                    anchors,
                    weights,
                ]


def _compute_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, end, anchor and weight of each segment of the texts delimited by `offsets`."""
    hashes = SpanHasher(data)(
        slice(len(data) - anchor_length + 1), slice(anchor_length, None)
    )
    rows, starts = expand_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)
    )
    anchor_positions = _sliding_argmin(hashes, window - anchor_length + 1)[starts]
    run_starts = find_run_starts(anchor_positions)
    # In periodic text the same anchor recurs every period. Merge those runs and weight the result as a repeat.
    merged_starts = find_run_starts(
        hashes[anchor_positions[run_starts]],
        rows[run_starts],
        (starts[run_starts] - offsets[rows[run_starts]]) // window,
    )
    first_windows = run_starts[merged_starts]
    last_windows = np.append(first_windows[1:], len(starts)) - 1
    weights = np.minimum(np.diff(merged_starts, append=len(run_starts)), 2)
    return (
        rows[first_windows],
        starts[first_windows],
        starts[last_windows] + window,
        hashes[anchor_positions[first_windows]],
        weights,
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of `width` hashes, comparing the upper 32 bits. Ties go to the first."""
    index_mask = (1 << 32) - 1
    keys = hashes & ~index_mask | np.arange(len(hashes))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return keys & index_mask


def _read_segments(crowded: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in slice_batches(batches, "data"):
        segments = batch["segments"].flatten()
        mask = pc.equal(segments.field("crowded"), crowded)
        rows = pc.list_parent_indices(batch["segments"]).filter(mask)
        starts, ends, anchors, _ = segments.filter(mask).flatten()
        texts = batch["data"].to_pylist()
        ranges = zip(*(column.to_numpy().tolist() for column in (rows, starts, ends)))
        data = [texts[row][start:end] for row, start, end in ranges]
        yield [*(batch[name].take(rows) for name in ROW_KEY), starts, anchors, data]


def _mark_matches(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for block in _blocks(batches):
        index = RunIndex(*_joined(block["data"]))
        boundaries = np.flatnonzero(
            np.diff(index.matching_statistics() >= window, prepend=False)
        )
        first_windows = boundaries[0::2]
        last_windows = boundaries[1::2] - 1
        rows = np.searchsorted(index.starts, first_windows, "right") - 1
        shifts = block["start"].to_numpy()[rows] - index.starts[rows]
        yield [
            *(block[name].take(rows) for name in ROW_KEY),
            first_windows + shifts,
            last_windows + window + shifts,
        ]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor into blocks, never splitting an anchor across blocks."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        run_starts = find_run_starts(batch["anchor"].to_numpy())
        sizes = np.add.reduceat(
            pc.binary_length(batch["data"]).to_numpy() + 1, run_starts
        )
        offsets = np.append(run_starts, len(batch))
        blocks = [
            batch[offsets[part.start] : offsets[part.stop]]
            for part in bounded_slices(sizes, _BLOCK_BYTES)
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _joined(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(strings.to_pylist()), np.uint8),
        pc.binary_length(strings).to_numpy(),
    )


def _remove_marked_spans(texts: list[bytes], marked: list[list | None]) -> list[tuple]:
    results = []
    for data, spans in zip(texts, marked):
        merged_spans, kept_chunks, cursor = [], [], 0
        for start, end in sorted(spans or ()):
            if merged_spans and start <= cursor:
                start = merged_spans.pop()[0]
            else:
                kept_chunks.append(data[cursor:start])
            cursor = max(cursor, end)
            merged_spans.append((start, cursor))
        results.append((merged_spans, b"".join([*kept_chunks, data[cursor:]])))
    return results
