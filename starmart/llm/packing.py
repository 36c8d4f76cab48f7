"""Pack tokenized documents into training sequences using Harmonic bin packing (Lee and Lee, 1985).

A piece belongs to size class `k` if `k` but not `k + 1` pieces of its length fit into a sequence, and a sequence of
that class holds exactly `k` pieces. Packing decisions are independent across sequences, so each task packs its own
partition without a shuffle and buffers only one open sequence per class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.frames import map_batches, slice_batches
from starmart.llm.tokens import TOKEN_DTYPE, Encoder

_TEXT_BYTES_PER_BATCH = 1 << 22
_SEQUENCES_PER_BATCH = 256
_SEQUENCE_BITS = 32


class Piece(NamedTuple):
    doc_id: object
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class Harmonic:
    """Bin packer for sequences of `capacity` tokens, using `classes` size classes.

    The last class collects all smaller pieces and packs them in arrival order (next-fit).

    `slack` trades padding against splitting: a piece that would leave more than this fraction of its slot empty is
    split to fit the next class, and the remainder is handled the same way. With a slack of 1, only documents longer
    than `capacity` are split.
    """

    capacity: int = 2048
    classes: int = 32
    slack: float = 0.03

    def cut(self, length: int) -> Iterator[tuple[int, int]]:
        """Split a document of `length` tokens, yielding the start and length of each piece."""
        start = 0
        while start < length:
            size = min(length - start, self.capacity)
            size_class = self.capacity // size
            if size_class < self.classes and size < (1 - self.slack) * (
                self.capacity // size_class
            ):
                size = self.capacity // (size_class + 1)
            yield start, size
            start += size

    def fill(self, pieces: Iterable[Piece]) -> Iterator[tuple[int | None, list[Piece]]]:
        """Pack pieces into sequences, yielding the size class and pieces of each.

        Sequences still open at the end of the input are repacked together and have a size class of None.
        """
        open_sequences: dict[int, list[Piece]] = defaultdict(list)
        free_tokens = self.capacity
        for piece in pieces:
            size_class = min(self.capacity // piece.length, self.classes)
            if size_class == self.classes:
                if piece.length > free_tokens:
                    yield size_class, open_sequences.pop(size_class)
                    free_tokens = self.capacity
                free_tokens -= piece.length
            open_sequences[size_class].append(piece)
            if (
                size_class < self.classes
                and len(open_sequences[size_class]) == size_class
            ):
                yield size_class, open_sequences.pop(size_class)
        remaining = sorted(
            (piece for pieces in open_sequences.values() for piece in pieces),
            key=lambda piece: -piece.length,
        )
        while remaining:
            packed = []
            skipped = []
            free_tokens = self.capacity
            for piece in remaining:
                if piece.length <= free_tokens:
                    packed.append(piece)
                    free_tokens -= piece.length
                else:
                    skipped.append(piece)
            yield None, packed
            remaining = skipped


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    pad_id: int = 0,
    harmonic: Harmonic = Harmonic(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per sequence, with `sequence_id`, `size_class`, `n_tokens`, `token_ids` and an array of `pieces`.
    `token_ids` holds little-endian uint32 values, padded to the capacity unless `n_tokens` is a power of two.

    `end_id` is appended to each document, so a null or empty text produces only that token. Every row is treated as
    a document, even if its id is null or duplicated, and is split into as many pieces as its length requires. Other
    columns are ignored, and empty input produces no sequences. Sequence ids are unique but not contiguous, and are
    deterministic across task retries.
    """
    # Broadcast the tokenizer: its size is bounded by its file, which then only needs to exist on the driver.
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    text_bytes = F.coalesce(F.make_valid_utf8(text_col), F.lit("")).cast("binary")
    texts = (
        docs.select(id_col, text_bytes)
        .toDF("id", "data")
        .sortWithinPartitions("id", "data")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    piece_schema = (
        f"doc_id {id_type}, start long, length long, doc_tokens long, offset long"
    )
    schema = f"sequence_id long, size_class int, n_tokens long, token_ids binary, pieces array<struct<{piece_schema}>>"
    return map_batches(
        texts, partial(_pack_partition, encoder, end_id, pad_id, harmonic), schema
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, slicing `token_ids` by the piece's `offset` and `length`."""
    pieces = sequences.selectExpr(
        "inline(pieces)", "sequence_id", "size_class", "token_ids"
    )
    itemsize = TOKEN_DTYPE.itemsize
    return pieces.withColumn(
        "token_ids",
        F.expr(f"substring(token_ids, offset * {itemsize} + 1, length * {itemsize})"),
    )


def _pack_partition(
    encoder: Broadcast,
    end_id: int,
    pad_id: int,
    harmonic: Harmonic,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    sequences = harmonic.fill(
        _tokenize_into_pieces(encoder.value, end_id, harmonic, batches)
    )
    padding = np.full(harmonic.capacity, pad_id, TOKEN_DTYPE)
    rows = (
        (sequence_id, size_class, *_assemble_sequence(pieces, padding))
        for sequence_id, (size_class, pieces) in enumerate(
            sequences, TaskContext.get().partitionId() << _SEQUENCE_BITS
        )
    )
    while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
        yield list(zip(*batch_rows))


def _tokenize_into_pieces(
    encoder: Encoder, end_id: int, harmonic: Harmonic, batches: Iterator[pa.RecordBatch]
) -> Iterator[Piece]:
    end_token = np.array([end_id], TOKEN_DTYPE)
    for batch in slice_batches(batches, "data", _TEXT_BYTES_PER_BATCH):
        for doc_id, ids in zip(
            batch["id"].to_pylist(), encoder.encode(batch["data"].to_pylist())
        ):
            ids = np.concatenate([ids, end_token])
            for start, length in harmonic.cut(len(ids)):
                yield Piece(
                    doc_id,
                    start,
                    length,
                    len(ids),
                    ids[start : start + length].tobytes(),
                )


def _assemble_sequence(
    pieces: list[Piece], padding: np.ndarray
) -> tuple[int, bytes, list[tuple]]:
    piece_metadata, n_tokens = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, n_tokens)
        )
        n_tokens += piece.length
    pad_bytes = b"" if n_tokens.bit_count() == 1 else padding[n_tokens:].tobytes()
    return (
        n_tokens,
        b"".join([*(piece.ids for piece in pieces), pad_bytes]),
        piece_metadata,
    )
