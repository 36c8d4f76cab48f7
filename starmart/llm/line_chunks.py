"""Deduplicate blocks of lines across a corpus, such as menus, footers and mirrored sections."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starmart.llm.arrays import HASH_BASE
from starmart.llm.frames import (
    ROW_KEY,
    as_bytes,
    map_batches,
    make_text_udf,
    row_key_columns,
    settle,
    slice_batches,
    join_texts_by_row_key,
    with_sparse_lookup,
)
from starmart.operators.joins import lookup

_HASH_SPACE_SIZE = 1 << 64


@dataclass(frozen=True)
class ChunkingConfig:
    """Content-defined chunking settings. A chunk ends after each line where the rolling hash of the last `window`
    line hashes is a strict local minimum within `radius` lines on either side.

    Boundaries depend only on nearby lines, so a block is split the same way wherever it appears. Chunks average about
    `2 * radius + 1` lines. A run with no boundary, such as a single repeated line, is split every `max_lines` lines.
    """

    window: int = 2
    radius: int = 1
    max_lines: int = 16

    def chunks(self, lines: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the half-open line range `(start, end)` of each chunk."""
        hashes = self._rolling_hashes(lines)
        radius = self.radius
        boundaries = [
            i + 1
            for i in range(radius, len(lines) - radius - 1)
            if hashes[i] < min(hashes[i - radius : i] + hashes[i + 1 : i + radius + 1])
        ]
        for start, end in pairwise([0, *boundaries, len(lines)]):
            yield from pairwise([*range(start, end, self.max_lines), end])

    def _rolling_hashes(self, lines: list[bytes]) -> list[int]:
        line_hashes = list(map(xxh3_64_intdigest, lines))
        outgoing_weight = pow(HASH_BASE, self.window, _HASH_SPACE_SIZE)
        rolling_hashes, state = [], 0
        for incoming, outgoing in zip(line_hashes, [0] * self.window + line_hashes):
            state = (
                state * HASH_BASE + incoming - outgoing * outgoing_weight
            ) % _HASH_SPACE_SIZE
            rolling_hashes.append(state)
        return rolling_hashes


def remove_repeated_chunks(
    docs_df: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove repeated blocks of lines from the texts, keeping the first occurrence of each.

    Texts are split into chunks, and duplicate chunks are removed whole. Repeated blocks rarely align with chunk
    boundaries, so a second pass trims their leftover edges by removing duplicate pairs of adjacent lines. Adds
    `n_lines`, `n_lines_removed`, `n_chunks_removed`, and `n_edge_lines_removed` (lines removed outside those chunks).

    Lines are split on line feeds. Duplicates must have at least two non-blank lines and be byte-identical; hashes only
    select candidates. Occurrences are ordered by id (nulls last), then text hash, then position in the text. An
    occurrence that overlaps the first one is not treated as a duplicate.

    Null and empty texts are unchanged and have zero lines. Rows with the same id and text are treated as one document
    and all get its result. Texts are never truncated, existing columns with the output names are replaced, and an
    empty input returns an empty result.
    """
    return remove_lines(
        docs_df,
        find_repeated_blocks(docs_df, chunking, id_col, text_col),
        id_col,
        text_col,
    )


def find_repeated_blocks(
    docs_df: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the blocks `remove_repeated_chunks` removes: `ROW_KEY`, line range [`first`, `end`) and a `chunk` flag."""
    texts_df = docs_df.select(
        *row_key_columns(id_col, text_col).values(), id_col, as_bytes(text_col)
    ).toDF(*ROW_KEY, "id", "data")
    schema = (
        "id_hash long, text_hash long, first int, end int, chunk boolean, hash long"
    )
    hashed_df = settle(
        map_batches(texts_df.drop("id"), partial(_hash_blocks, chunking), schema),
        "blocks",
    )
    repeated_df = lookup(
        hashed_df,
        hashed_df.groupBy("hash", "chunk").count().filter("count > 1"),
        ["hash", "chunk"],
    )
    candidates_df = settle(
        join_texts_by_row_key(
            texts_df, settle(_group_blocks_by_document(repeated_df), "repeated")
        ),
        "suspects",
    )

    no_removed_chunks = F.lit(None).cast("array<array<int>>").alias("gone")
    duplicate_chunks_df = _find_duplicate_blocks(
        candidates_df.select(*texts_df.columns, "chunks", no_removed_chunks)
    ).withColumn("chunk", F.lit(True))
    edge_candidates_df = lookup(
        candidates_df,
        _group_blocks_by_document(duplicate_chunks_df).selectExpr(
            *ROW_KEY, "chunks AS gone"
        ),
        ROW_KEY,
        "left",
    )
    return duplicate_chunks_df.union(
        _find_duplicate_blocks(
            edge_candidates_df.select(*texts_df.columns, "pairs", "gone")
        ).withColumn("chunk", F.lit(False))
    )


def remove_lines(
    docs_df: DataFrame,
    blocks_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the lines in `blocks_df`, as returned by `find_repeated_blocks`. A block may extend past the last line."""
    count_cols = (
        "n_lines",
        "n_lines_removed",
        "n_chunks_removed",
        "n_edge_lines_removed",
    )
    remove_udf = make_text_udf(
        docs_df.sparkSession,
        _remove_lines_from_texts,
        ", ".join(["data binary", *(f"{name} long" for name in count_cols)]),
    )

    def clean_text(match: Column) -> Column:
        result = remove_udf(as_bytes(text_col), match["chunks"], match["pairs"])
        text = F.coalesce(result["data"].cast("string"), F.col(text_col)).alias(
            text_col
        )
        return F.struct(text, *(result[name].alias(name) for name in count_cols))

    return with_sparse_lookup(
        docs_df,
        row_key_columns(id_col, text_col),
        settle(_group_blocks_by_document(blocks_df), "removals"),
        clean_text,
    )


def _group_blocks_by_document(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.groupBy(*ROW_KEY).agg(
        F.expr("collect_set(array(first, end)) FILTER (WHERE chunk) AS chunks"),
        F.expr("collect_set(array(first, end)) FILTER (WHERE NOT chunk) AS pairs"),
    )


def _find_duplicate_blocks(texts_df: DataFrame) -> DataFrame:
    """Return the candidate blocks of each text that are byte-identical to an earlier block."""
    location_fields = f"id_hash long, text_hash long, id {texts_df.schema['id'].dataType.simpleString()}, first int, end int"
    candidates_df = settle(
        map_batches(texts_df, _read_blocks, f"{location_fields}, bytes binary"),
        "candidates",
    )
    start, end = (
        F.expr(f"struct(id IS NULL, id, text_hash, {line_col} AS line)")
        for line_col in ("first", "end")
    )
    first_occurrences_df = candidates_df.groupBy("bytes").agg(
        F.min(end).alias("first_end")
    )
    duplicates_df = lookup(candidates_df, first_occurrences_df, "bytes").filter(
        start >= F.col("first_end")
    )
    return settle(duplicates_df.select(*ROW_KEY, "first", "end"), "repeats")


def _hash_blocks(
    chunking: ChunkingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Hash each text's chunks and line pairs. A pair spans from one non-blank line through the next."""
    for batch in slice_batches(batches, "data"):
        records = []
        for *doc_key, data in zip(*batch.to_pydict().values()):
            lines = data.split(b"\n")
            non_blank = [bool(line.strip()) for line in lines]
            blocks = [
                (first, end, True)
                for first, end in chunking.chunks(lines)
                if sum(non_blank[first:end]) > 1
            ]
            blocks += [
                (first, last + 1, False)
                for first, last in pairwise(compress(range(len(lines)), non_blank))
            ]
            for first, end, is_chunk in blocks:
                records.append(
                    (
                        *doc_key,
                        first,
                        end,
                        is_chunk,
                        xxh3_64_intdigest(b"\n".join(lines[first:end])) >> 1,
                    )
                )
        yield list(zip(*records))


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Extract the bytes of each candidate block, skipping blocks contained in an already removed chunk."""
    for batch in slice_batches(batches, "data"):
        records = []
        for *doc_key, data, blocks, removed_chunks in zip(*batch.to_pydict().values()):
            lines = data.split(b"\n")
            removed_end_by_line = {
                line: end
                for first, end in removed_chunks or ()
                for line in range(first, end)
            }
            remaining = (
                (first, end)
                for first, end in blocks
                if end > removed_end_by_line.get(first, 0)
            )
            records += [
                (*doc_key, first, end, b"\n".join(lines[first:end]))
                for first, end in remaining
            ]
        yield list(zip(*records))


def _remove_lines_from_texts(
    texts: list[bytes], chunks: list[list | None], pairs: list[list | None]
) -> list[tuple]:
    """Return each cleaned text and its counts. Unchanged texts are returned as None to avoid serializing them again."""
    results = []
    for data, *block_lists in zip(texts, chunks, pairs):
        line_numbers = range(data.count(b"\n") + bool(data))
        chunk_lines, pair_lines = (
            {line for first, end in blocks or () for line in line_numbers[first:end]}
            for blocks in block_lists
        )
        cleaned_text, removed_lines = None, chunk_lines | pair_lines
        if removed_lines:
            cleaned_text = b"\n".join(
                line
                for i, line in enumerate(data.split(b"\n"))
                if i not in removed_lines
            )
        results.append(
            (
                cleaned_text,
                len(line_numbers),
                len(removed_lines),
                len(block_lists[0] or ()),
                len(pair_lines - chunk_lines),
            )
        )
    return results
