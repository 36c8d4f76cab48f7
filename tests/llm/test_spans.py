from __future__ import annotations

import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import spans
from starmart.llm.spans import ReferenceShardConfig, remove_repeated_spans
from starmart.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    sort_rows,
    preserves_extra_columns,
    random_text,
    add_extra_columns,
)
from tests.support import make_arrow_table, rows

SHUFFLE_ONLY_SHARDS = ReferenceShardConfig(
    shard_bytes=4000, broadcast_bytes=0, lane_bytes=3000, crowd=3
)
SHUFFLE_AND_BROADCAST_SHARDS = ReferenceShardConfig(
    shard_bytes=300, broadcast_bytes=6000, crowd=3
)
WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"ab"]), max_size=14)


def reference_remove_spans(documents, window_size):
    """Remove repeated spans by brute force, returning (doc ID, word count, removed spans, kept words) per row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(documents), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words = (text or "").encode().split()
        removed_mask = [False] * len(words)
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_mask[start : start + window_size] = [True] * window_size
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_words = [
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        ]
        results[doc_id, text] = (
            doc_id,
            len(words),
            [(run[0], run[-1] + 1) for run in runs],
            kept_words,
        )
    return sort_rows(results[document] for document in documents)


def collect_span_results(result):
    collected = rows(
        result,
        "doc_id",
        "n_words",
        "removed_spans",
        "coalesce(text, '')",
        "n_words_removed",
    )
    assert all(
        num_removed == sum(end - start for start, end in runs)
        for _, _, runs, _, num_removed in collected
    )
    return [
        (doc_id, num_words, runs, text.encode().split())
        for doc_id, num_words, runs, text, _ in collected
    ]


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(WORD_LISTS, max_size=4), WORD_LISTS, st.integers(0, 80))
def test_matching_statistics_return_longest_earlier_matches(passages, words, start):
    automaton = SuffixAutomaton(
        (20 * index, passage) for index, passage in enumerate(passages)
    )
    earliest_ends = {}
    for index, passage in enumerate(passages):
        for last in range(len(passage)):
            for first in range(last + 1):
                earliest_ends.setdefault(
                    tuple(passage[first : last + 1]), 20 * index + last
                )
    expected = [
        sum(
            earliest_ends.get(tuple(words[first : last + 1]), 1000) < start + last
            for first in range(last + 1)
        )
        for last in range(len(words))
    ]
    assert list(automaton.matching_statistics(words, start)) == expected


@pytest.mark.parametrize(
    "shards",
    [
        ReferenceShardConfig(shard_bytes=20_000),
        SHUFFLE_ONLY_SHARDS,
        SHUFFLE_AND_BROADCAST_SHARDS,
    ],
)
def test_removed_spans_match_brute_force(table, shards):
    rng = random.Random(1)
    passage = random_text(rng, 60).split()
    page = random_text(rng, 300).split()
    long_text = random_text(rng, 120_000)
    texts = [
        f"{random_text(rng, n % 9)} {' '.join(passage[n % 5 : 17 + n])} {random_text(rng, n % 4)}"
        for n in range(50)
    ]
    texts += [
        " ".join([*page[:n], "changed", *page[n + 1 :]]) for n in range(0, 300, 11)
    ] + [" ".join(page)] * 30
    texts += [
        "ka " * 21,
        "ka " * 5000,
        "lo mi nu " * 40,
        "ka " * 19,
        None,
        "",
        " \t\n",
        long_text,
        f"new {long_text[:9000]}",
    ]
    texts += [
        "\x0b\r\n".join(passage),
        "\xa0".join(passage),
        " ".join(passage).upper(),
        " ".join(page * 2),
    ]
    documents = list(enumerate(texts))
    documents += [
        (None, " ".join(page)),
        (None, None),
        documents[0],
        documents[60],
        documents[60],
    ]
    result = remove_repeated_spans(
        table(DOCUMENT_SCHEMA, documents).repartition(3), shards=shards
    )
    assert collect_span_results(result) == reference_remove_spans(documents, 20)


@pytest.mark.parametrize("width", [1, 7])
def test_small_vocabulary_matches_brute_force(table, width):
    rng = random.Random(width)
    documents = [
        (n, " ".join(rng.choices("abc", k=rng.randint(0, 60)))) for n in range(60)
    ]
    result = remove_repeated_spans(
        table(DOCUMENT_SCHEMA, documents), width, SHUFFLE_ONLY_SHARDS
    )
    assert collect_span_results(result) == reference_remove_spans(documents, width)


def test_preserves_whitespace_and_extra_columns_and_keeps_one_occurrence_for_tied_ids(
    table,
):
    documents = [
        ("b", "Top\n\nx  y z\tend\n"),
        ("a", "x y z"),
        ("c", "p q r one"),
        ("c", "p q r two"),
        ("d", None),
    ]
    result = remove_repeated_spans(
        add_extra_columns(table("doc_id string, text string", documents), "n_words"),
        min_words=3,
    )
    assert rows(result.filter("doc_id != 'c'"), "text") == [
        (None,),
        ("Top\n\nend\n",),
        ("x y z",),
    ]
    assert rows(result.filter("doc_id = 'c'"), "n_words", "n_words_removed") == [
        (4, 0),
        (4, 3),
    ]
    assert preserves_extra_columns(result)


def test_shard_size_stays_bounded_for_frequent_passages(table, monkeypatch):
    rng, materialized = random.Random(2), {}
    page = random_text(rng, 200)
    phrase = random_text(rng, 12)
    original_settle = spans.settle
    texts = [page] * 400 + [
        f"{random_text(rng, 15)} {phrase} {random_text(rng, 15)}" for _ in range(400)
    ]
    monkeypatch.setattr(
        spans,
        "settle",
        lambda df, label: materialized.setdefault(label, original_settle(df, label)),
    )
    result = remove_repeated_spans(table(DOCUMENT_SCHEMA, list(enumerate(texts))))
    assert rows(result, "sum(n_words_removed)") == [(399 * 200,)]
    shard_sizes_df = (
        materialized["reference"]
        .selectExpr("home", "length(words) AS size")
        .groupBy("home")
        .sum("size")
    )
    assert max(size for _, size in rows(shard_sizes_df)) < 20_000


def test_broadcasts_most_duplicated_page_when_reference_exceeds_broadcast_limit(
    table, monkeypatch
):
    rng = random.Random(3)
    shuffled_ids = []
    original_in_lanes = spans._in_lanes
    page = random_text(rng, 100)
    rare_pages = [random_text(rng, 100) for _ in range(20)]
    documents = list(enumerate([*rare_pages, *[page] * 200, *rare_pages]))

    def record_shuffled_ids(reference, streamed, *args):
        shuffled_ids.extend(rows(streamed, "id"))
        return original_in_lanes(reference, streamed, *args)

    monkeypatch.setattr(spans, "_in_lanes", record_shuffled_ids)
    result = remove_repeated_spans(
        table(DOCUMENT_SCHEMA, documents),
        shards=ReferenceShardConfig(broadcast_bytes=2 * len(page)),
    )
    assert collect_span_results(result) == reference_remove_spans(documents, 20)
    assert set(shuffled_ids) == {(doc_id,) for doc_id in range(220, 240)}


def test_empty_table(table):
    assert collect_span_results(remove_repeated_spans(table(DOCUMENT_SCHEMA, []))) == []


def test_overlapping_matches_merge_into_one_row_per_passage():
    schema = "id long, text_hash long, first int, words binary"
    words = [b"w%d" % index for index in range(40)]
    reference = make_arrow_table(
        schema,
        [(start, 0, 0, b" ".join(words[start : start + 5])) for start in range(36)],
    )
    streamed = make_arrow_table(
        schema, [(99, 0, 50, b" ".join(words[:5])), (99, 0, 2, b" ".join(words))]
    )
    assert list(zip(*spans._ReferenceShard(reference).matches(streamed, 5))) == [
        (99, 0, 2, 42),
        (99, 0, 50, 55),
    ]
