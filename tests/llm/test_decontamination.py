from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from starmart.llm.bm25 import Bm25Index
from starmart.llm.decontamination import find_leaks
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    sort_rows,
    preserves_extra_columns,
    random_text,
    add_extra_columns,
)
from tests.support import rows

BENCHMARK_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.15, 0.45, 0.9])
def test_bm25_search_matches_brute_force_scoring(threshold):
    rng = np.random.default_rng(1)
    items = [rng.zipf(1.3, rng.integers(1, 30)) % 500 for _ in range(150)]
    queries = [rng.zipf(1.3, rng.integers(0, 200)) % 500 for _ in range(100)]
    idf = pd.Series(rng.uniform(0.1, 5, 500))
    expected = {}
    for item_id, item in enumerate(items):
        saturation = 1.2 * (0.25 + 0.75 * len(item) / 15)
        weights = {
            word: idf[word] * tf * 2.2 / (tf + saturation)
            for word, tf in Counter(item).items()
        }
        scores = (
            sum(weights.get(word, 0) for word in set(words)) / sum(weights.values())
            for words in queries
        )
        expected |= {
            (query_id, item_id): score
            for query_id, score in enumerate(scores)
            if score >= threshold
        }

    index = Bm25Index(items, idf, 15)
    query_ids = np.repeat(np.arange(len(queries)), [len(words) for words in queries])
    terms = index.postings.rows(np.concatenate(queries))
    hits = index.search(query_ids[terms >= 0], terms[terms >= 0], threshold)
    assert expected and {
        (query_id, item_id): score for query_id, item_id, score in hits
    } == pytest.approx(expected)


def test_detects_quotes_at_any_offset_without_false_positives(table):
    rng = random.Random(2)
    question = random_text(rng, 11)
    item_text = f"Straße {random_text(rng, 30)}"
    long_text = random_text(rng, 700)
    items = [
        (1, question, "forty two"),
        *[(2, item_text, None)] * 2,
        (3, long_text, ""),
        (4, "ka", None),
        (5, None, None),
    ]
    edited_words = item_text.split()
    edited_words[15] = "other"
    cases = [
        (
            f"{random_text(rng, 50)} Q: {question}? A: Forty-two. {random_text(rng, 50)}",
            [1],
        ),
        (f"{question} {random_text(rng, 9)}", []),
        (f"forty two {random_text(rng, 300)}", []),
        (item_text.upper().replace(" ", "!!\n"), [2]),
        (" ".join(edited_words), [2]),
        (" ".join(item_text.split()[:21]), [2]),
        (" ".join(reversed(item_text.split())), []),
        (f"{long_text} {random_text(rng, 400_000)} {item_text}", [2, 3]),
        *(
            (f"{random_text(rng, offset)} {item_text} {random_text(rng, 70)}", [2])
            for offset in range(0, 140, 3)
        ),
        (None, []),
        ("", []),
        ("?!", []),
    ]
    ids = [*range(len(cases)), 0, None]
    cases += [cases[0]] * 2
    docs = add_extra_columns(
        table(
            DOCUMENT_SCHEMA, [(doc_id, text) for doc_id, (text, _) in zip(ids, cases)]
        ),
        "leaks",
    )
    result = find_leaks(docs, table(BENCHMARK_SCHEMA, items))
    expected = [(doc_id, bool(leaks), leaks) for doc_id, (_, leaks) in zip(ids, cases)]
    assert rows(result, "doc_id", "contaminated", "leaks.item_id") == sort_rows(
        expected
    )
    assert rows(result.where("doc_id = 3"), "inline(leaks)") == [(2, 1.0, 1.0, 1.0)]
    assert preserves_extra_columns(result)
    sharded_result = find_leaks(
        docs, table(BENCHMARK_SCHEMA, items), words_per_index=300
    )
    assert rows(sharded_result, "doc_id", "leaks") == rows(result, "doc_id", "leaks")


def test_flags_any_13_gram_overlap_but_not_12_gram_overlap(table):
    rng = random.Random(3)
    short_item = random_text(rng, 59).split()
    long_item = random_text(rng, 900).split()
    items = [
        (1, " ".join(short_item[:40]), " ".join(short_item[40:])),
        (2, " ".join(long_item), None),
    ]
    edited_answer = [*short_item[40:49], "other", *short_item[50:]]
    quotes = [
        (short_item[40:], [1]),
        (edited_answer, [1]),
        (short_item[17:51], [1]),
        (long_item[200:500], [2]),
    ]
    for item_id, words, step in ((1, short_item, 1), (2, long_item, 11)):
        for start in range(0, len(words) - 12, step):
            quotes += [
                (words[start : start + 13], [item_id]),
                (words[start : start + 12], []),
            ]
    texts = [
        f"{random_text(rng, n % 140)} quote {' '.join(words)} unquote"
        for n, (words, _) in enumerate(quotes)
    ]
    result = find_leaks(
        table(DOCUMENT_SCHEMA, list(enumerate(texts))), table(BENCHMARK_SCHEMA, items)
    )
    assert rows(result, "doc_id", "leaks.item_id") == [
        (n, leaks) for n, (_, leaks) in enumerate(quotes)
    ]


def test_short_items_require_full_match_and_cjk_is_tokenized_by_character(table):
    question = "长江是中国最长的河流它发源于青藏高原流经十一个省级行政区最后在哪一座城市附近注入东海"
    items = [
        (1, "Who wrote Middlemarch?", "Eliot"),
        (2, question, "上海"),
        (3, "ka", None),
        (4, "2+2", "4"),
    ]
    cases = [
        ("Quiz. Who wrote Middlemarch? Eliot, of course.", [1]),
        (
            "Who wrote Middlemarch? No idea at all. Who wrote Middlemarch? Answer: George Eliot",
            [1],
        ),
        ("Who wrote Middlemarch? It was not the poet Eliot", []),
        ("Eliot, who wrote Middlemarch", []),
        (f"今天的题目是{question}？答案是上海。", [2]),
        (f"{'水' * 400_000}{question}上海", [2]),
        (f"我们都知道{question[:14]}很远的上海", []),
        (f"我们都知道{question[3:29]}很远", [2]),
        ("Ka!", [3]),
        ("lo " * 128 + "ka", []),
        ("so 2 + 2 = 4", [4]),
    ]
    result = find_leaks(
        table(DOCUMENT_SCHEMA, [(n, text) for n, (text, _) in enumerate(cases)]),
        table(BENCHMARK_SCHEMA, items),
    )
    assert rows(result, "doc_id", "leaks.item_id") == [
        (n, leaks) for n, (_, leaks) in enumerate(cases)
    ]


def test_shared_instruction_template_is_not_flagged(table):
    rng = random.Random(4)
    instruction = random_text(rng, 16)
    item_words = [random_text(rng, 20).split() for _ in range(1000)]
    items = [
        (n, f"{instruction} {' '.join(words[:18])}", " ".join(words[18:]))
        for n, words in enumerate(item_words)
    ]
    texts = [
        f"{random_text(rng, 30)} {instruction} {' '.join(item_words[n][: n % 7])}"
        for n in range(20)
    ]
    texts += [" ".join(items[7][1:]), " ".join(item_words[8][2:15])]
    result = find_leaks(
        table(DOCUMENT_SCHEMA, list(enumerate(texts))),
        table(BENCHMARK_SCHEMA, items),
        words_per_index=20_000,
    )
    assert rows(result.where("contaminated"), "doc_id", "leaks.item_id") == [
        (20, [7]),
        (21, [8]),
    ]


def word_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def matched_positions(words, known_ngrams, length):
    starts = (
        start
        for start, ngram in enumerate(word_ngrams(words, length))
        if ngram in known_ngrams
    )
    return {start + offset for start in starts for offset in range(length)}


def reference_is_contaminated(question, answer, template_ngrams, passage):
    words = question + answer
    passage_ngrams = {
        ngram for length in (1, 2, 3, 13) for ngram in word_ngrams(passage, length)
    }
    non_template = set(range(len(words))) - matched_positions(words, template_ngrams, 5)
    if len(non_template) < 5:
        windows = (
            ngram
            for gap in range(4)
            for ngram in word_ngrams(passage, len(words) + gap)
        )
        return any(
            [*window[: len(question)], *window[-len(answer) :]] == words
            for window in windows
        )
    match_counts = []
    for offset, part in ((0, question), (len(question), answer)):
        positions = set(range(offset, offset + len(part)))
        covered = {
            offset + position
            for position in matched_positions(part, passage_ngrams, min(3, len(part)))
        }
        if (
            len(covered & (positions & non_template or positions))
            / len(positions & non_template or positions)
            >= 0.6
        ):
            match_counts.append(len(covered & non_template))
    exact_spans = (
        set(range(start, start + 13))
        for start, ngram in enumerate(word_ngrams(words, 13))
        if ngram in passage_ngrams
    )
    return (
        len(match_counts) == 2
        or sum(match_counts) >= 13
        or any(len(span & non_template) >= 7 for span in exact_spans)
    )


def test_leaks_match_brute_force_reference(table):
    rng = random.Random(5)
    instruction = random_text(rng, 10).split()
    questions = [
        instruction * (n % 2) + random_text(rng, rng.choice([1, 3, 9, 25])).split()
        for n in range(30)
    ]
    items = [
        (question, random_text(rng, rng.choice([1, 4, 20])).split())
        for question in questions
    ]
    ngram_item_counts = Counter(
        ngram
        for question, answer in items
        for ngram in set(word_ngrams(question + answer, 5))
    )
    template_ngrams = {ngram for ngram, count in ngram_item_counts.items() if count > 8}
    texts = []
    for question, answer in items * 6:
        quote = [
            *question,
            *random_text(rng, rng.choice([0, 0, 3, 4, 150])).split(),
            *answer,
        ][rng.choice([0, 0, 2, 12]) :]
        noise_rate = rng.choice([0, 0.1, 0.25])
        texts.append(
            random_text(rng, rng.randrange(200)).split()
            + ["x" if rng.random() < noise_rate else word for word in quote]
        )
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(texts)
        for start in range(0, len(words), 128)
        for item_id, item in enumerate(items)
        if reference_is_contaminated(*item, template_ngrams, words[start : start + 256])
    }
    docs = table(
        DOCUMENT_SCHEMA, [(n, " ".join(words)) for n, words in enumerate(texts)]
    )
    result = find_leaks(
        docs,
        table(
            BENCHMARK_SCHEMA,
            [(n, *map(" ".join, item)) for n, item in enumerate(items)],
        ),
    )
    assert 30 < len(expected) < 150 and rows(
        result, "doc_id", "explode(leaks.item_id)"
    ) == sorted(expected)


def test_texts_without_ngram_overlap_are_not_contaminated(table):
    docs = table(
        DOCUMENT_SCHEMA, [(1, None), (2, "a"), (3, "f e d c b a")]
    ).repartition(3)
    assert (
        rows(
            find_leaks(docs, table(BENCHMARK_SCHEMA, [(1, "a b c d e f", None)])),
            "contaminated",
        )
        == [(False,)] * 3
    )


def test_empty_tables(table):
    assert (
        rows(
            find_leaks(
                table(DOCUMENT_SCHEMA, []),
                table(BENCHMARK_SCHEMA, [(1, "a b c d e f", None)]),
            )
        )
        == []
    )
    assert rows(
        find_leaks(table(DOCUMENT_SCHEMA, [(1, "a")]), table(BENCHMARK_SCHEMA, []))
    ) == [(1, "a", [], False)]
