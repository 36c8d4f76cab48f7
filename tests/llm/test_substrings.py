from __future__ import annotations

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import substrings
from starmart.llm.frames import settle
from starmart.llm.run_index import RunIndex
from starmart.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    sort_rows,
    preserves_extra_columns,
    random_text,
    add_extra_columns,
)
from tests.support import get_final_plan, rows

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=30).map(bytes),
    min_size=1,
    max_size=5,
)


def build_run_index(strings):
    return RunIndex(
        np.frombuffer(b"".join(strings), np.uint8),
        np.array([len(string) for string in strings]),
    )


def reference_duplicate_substrings(documents, length):
    texts = [(text or "").encode() for _, text in documents]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(documents, texts):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [run.span() for run in re.finditer(b"x+", removed_mask)],
                kept_bytes,
            )
        )
    return sort_rows(results)


@settings(database=None, deadline=None)
@given(BYTE_STRING_LISTS)
def test_matching_statistics_match_brute_force(strings):
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    other_suffixes = [
        suffixes[:index] + suffixes[index + 1 :] for index in range(len(suffixes))
    ]
    expected = [
        max((len(commonprefix([suffix, x])) for x in rest), default=0)
        for suffix, rest in zip(suffixes, other_suffixes)
    ]
    assert build_run_index(strings).matching_statistics().tolist() == expected


@settings(database=None, deadline=None)
@given(BYTE_STRING_LISTS)
def test_inverting_run_length_bwt_recovers_text(strings):
    index = build_run_index(strings)
    bwt = np.repeat(index.symbols, index.lengths)
    next_row = np.argsort(bwt, kind="stable")
    row, text = bwt.argmax(), []
    for _ in bwt:
        row = next_row[row]
        text.append(bwt[row])
    assert text == [
        symbol
        for string_id, string in enumerate(strings)
        for symbol in [*string, 256 + string_id]
    ]


def test_duplicate_texts_add_few_bwt_runs():
    text = random_text(random.Random(1), 200).encode()
    assert (
        len(build_run_index([text] * 50).symbols)
        <= len(build_run_index([text]).symbols) + 50
    )


@pytest.mark.parametrize(("length", "crowd"), [(200, 2000), (200, 3), (9, 5)])
def test_removed_bytes_match_brute_force(table, length, crowd):
    rng = random.Random(length)
    passage = random_text(rng, 90)
    boundary_text = random_text(rng, 200)
    self_repeat = random_text(rng, 50)
    duplicate_text = random_text(rng, 60)
    texts = [
        f"{random_text(rng, rng.randint(0, 40))} {passage} {random_text(rng, rng.randint(0, 40))}"
        for _ in range(40)
    ]
    texts += [
        f"1{boundary_text[:200]}1",
        f"2{boundary_text[:200]}2",
        f"3{boundary_text[300:499]}3",
        f"4{boundary_text[300:499]}4",
    ]
    texts += [
        boundary_text[600:750],
        boundary_text[750:900],
        boundary_text[600:900],
        f"{self_repeat} | {self_repeat}",
        "a" * 200,
        "b" * 201,
        "xyz" * 2000,
    ]
    texts += [
        "é" + "ñ" * 150,
        "©" + "ñ" * 99,
        None,
        "",
        "short",
        "short",
        random_text(rng, 50_000 if length > 9 else 5),
    ]
    documents = [
        *enumerate(texts),
        (900, duplicate_text),
        (900, duplicate_text),
        (3, random_text(rng, 80)),
        (None, passage),
        (None, None),
    ]
    docs_df = add_extra_columns(
        table(DOCUMENT_SCHEMA, documents).repartition(3), "kept"
    )
    result = remove_repeated_substrings(docs_df, length, crowd)
    assert rows(
        result, "doc_id", "removed_spans", "kept"
    ) == reference_duplicate_substrings(documents, length)
    assert preserves_extra_columns(result)


def test_empty_table(table):
    assert rows(remove_repeated_substrings(table(DOCUMENT_SCHEMA, []))) == []


def test_does_not_broadcast_segments_or_windows_of_frequent_passage(table, monkeypatch):
    rng, plans = random.Random(5), []

    def record_plan(df, label):
        plans.append(get_final_plan(df))
        return settle(df, label)

    monkeypatch.setattr(substrings, "settle", record_plan)
    passage = random_text(rng, 90)[:199]
    documents = [
        (doc_id, f"{random_text(rng, 5)}{passage}{random_text(rng, 5)}")
        for doc_id in range(20)
    ]
    result = remove_repeated_substrings(table(DOCUMENT_SCHEMA, documents), crowd=3)
    assert not any("Broadcast" in plan for plan in [*plans, get_final_plan(result)])
    assert rows(
        result, "doc_id", "removed_spans", "kept"
    ) == reference_duplicate_substrings(documents, 200)
