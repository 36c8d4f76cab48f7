from __future__ import annotations

import os
import random
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.packing import Harmonic, Piece, pack_sequences, explode_pieces
from starmart.llm.tokens import TOKEN_DTYPE, Encoder
from tests.llm.corpus import DOCUMENT_SCHEMA, random_text, add_extra_columns
from tests.support import rows

FRAGMENTS = [
    *" \t\n\x1c\x85\xa0  　'.,7é©中🙂",
    " ",
    "  ",
    "the",
    "s",
    "ll",
    "<|endoftext|>",
]


def vocabulary_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizers(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(vocabulary_path(name)), Encoder(
        Path(vocabulary_path(name)).read_text(encoding="utf-8")
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(database=None, deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=4
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    reference_tokenizer, encoder = tokenizers(name)
    actual = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in actual] == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_splits_piece_only_to_avoid_excess_padding():
    assert list(Harmonic(slack=1).cut(5000)) == [(0, 2048), (2048, 2048), (4096, 904)]
    assert list(Harmonic().cut(1020)) == [(0, 1020)]
    assert list(Harmonic().cut(1070)) == [(0, 1024), (1024, 46)]


def test_each_size_class_packs_fixed_number_of_pieces_per_sequence():
    pieces = [
        Piece(0, 0, length, length, b"")
        for length in (7, 5, 4, 6, 4, 3, 4, 3, 2, 3, 2, 5, 4)
    ]
    bins = [
        (k, [piece.length for piece in bin_pieces])
        for k, bin_pieces in Harmonic(12, 4).fill(pieces)
    ]
    assert bins == [
        (1, [7]),
        (2, [5, 6]),
        (3, [4, 4, 4]),
        (4, [3, 3, 2, 3]),
        (None, [5, 4, 2]),
    ]


def test_packing_round_trips_every_document_with_little_padding(table):
    rng = random.Random(1)
    texts = [None, "", " ", "a <|endoftext|> 🙂", random_text(rng, 30_000)]
    texts += [random_text(rng, rng.randint(1, 700)) for _ in range(400)]
    docs = add_extra_columns(
        table(DOCUMENT_SCHEMA, enumerate(texts)).repartition(3), "pieces", "length"
    )
    sequences = pack_sequences(docs, vocabulary_path(), end_id=1)
    restored = defaultdict(list)
    pieces = rows(
        explode_pieces(sequences),
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "token_ids",
    )
    for doc_id, start, length, doc_tokens, ids in pieces:
        assert start == len(restored[doc_id, doc_tokens]) and len(ids) == 4 * length > 0
        restored[doc_id, doc_tokens] += np.frombuffer(ids, TOKEN_DTYPE).tolist()
    expected = [
        [*tokenizers()[0].encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert restored == {(doc_id, len(ids)): ids for doc_id, ids in enumerate(expected)}

    packed = sequences.collect()
    assert len({row.sequence_id for row in packed}) == len(packed)
    assert sum(row.n_tokens for row in packed) > 0.98 * 2048 * len(packed)
    for row in packed:
        assert [0, *accumulate(piece.length for piece in row.pieces)] == [
            *(x.offset for x in row.pieces),
            row.n_tokens,
        ]
        assert len(row.token_ids) == 4 * (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 2048
        )


def test_full_sequences_match_reference_harmonic_bin_packing(table):
    rng = random.Random(2)
    lengths = [rng.randint(1, 64) for _ in range(300)]
    bins = {size_class: [[]] for size_class in range(1, 7)}
    for doc_id, length in enumerate(lengths):
        size_class = next((k for k in range(1, 6) if length > 64 / (k + 1)), 6)
        open_bin = bins[size_class][-1]
        if (
            size_class == 6
            and sum(lengths[packed_id] for packed_id in open_bin) + length > 64
        ):
            bins[size_class].append(open_bin := [])
        open_bin.append(doc_id)
        if len(open_bin) == size_class < 6:
            bins[size_class].append([])
    docs = table(
        DOCUMENT_SCHEMA,
        [(doc_id, " a" * (length - 1)) for doc_id, length in enumerate(lengths)],
    ).coalesce(1)
    packed = pack_sequences(
        docs, vocabulary_path(), end_id=1, harmonic=Harmonic(64, classes=6, slack=1)
    )
    full_bins = sorted(
        (size_class, doc_ids)
        for size_class, class_bins in bins.items()
        for doc_ids in class_bins[:-1]
    )
    assert (
        rows(packed.dropna(subset="size_class"), "size_class", "pieces.doc_id")
        == full_bins
    )
    leftover_ids = sorted(
        (doc_id,) for class_bins in bins.values() for doc_id in class_bins[-1]
    )
    assert (
        rows(packed.filter("size_class IS NULL"), "explode(pieces.doc_id)")
        == leftover_ids
    )


def test_duplicate_rows_and_null_ids_are_packed_as_separate_documents(table):
    docs = table(
        DOCUMENT_SCHEMA, [(1, "a"), (1, "a"), (None, "a"), (None, None), (2, "")]
    ).coalesce(1)
    sequences = pack_sequences(docs, vocabulary_path(), end_id=1)
    assert rows(explode_pieces(sequences), "doc_id", "length") == [
        (None, 1),
        (None, 2),
        (1, 2),
        (1, 2),
        (2, 1),
    ]
    assert rows(sequences, "n_tokens", "length(token_ids)") == [(8, 32)]


def test_empty_table(table):
    assert (
        rows(pack_sequences(table(DOCUMENT_SCHEMA, []), vocabulary_path(), end_id=1))
        == []
    )
