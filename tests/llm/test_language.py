from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm.arrays import Postings
from starmart.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from starmart.llm.words import Words
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    preserves_extra_columns,
    random_text,
    add_extra_columns,
)
from tests.support import rows

LABELLED_SCHEMA = "lang string, text string"
# Synthetic languages that share half of their syllables.
UNIQUE_SYLLABLES = {"aa": "nu pe ra", "bb": "si tö vu", "cc": "да не бо"}
LANGUAGE_SYLLABLES = {
    lang: ["ka", "lo", "mi", *syllables.split()]
    for lang, syllables in UNIQUE_SYLLABLES.items()
}


@pytest.fixture(scope="module", params=[10**6, 0], ids=["broadcast", "joined"])
def broadcast_entries(request):
    return request.param


@pytest.fixture(scope="module")
def model(table, broadcast_entries):
    rng = random.Random(1)
    examples = [
        (lang, random_text(rng, 60, syllables))
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for _ in range(60)
    ]
    examples += [examples[0]] * 100 + [(None, "ka lo"), ("dd", None), ("ee", "123")]
    return train_language_model(
        add_extra_columns(table(LABELLED_SCHEMA, examples)), 30, broadcast_entries
    )


def test_prefers_whole_word_match_and_backs_off_to_shorter_ngrams():
    def get_feature(text, length, position):
        return Words([text.encode()]).ngrams(np.array([0]), length)[1][position]

    entries = [
        (get_feature("abc", 0, 0), 0),
        (get_feature("abc", 3, 0), 1),
        (get_feature("abc", 2, 0), 2),
        (get_feature("abc", 1, 0), 3),
    ]
    model = LanguageModel(
        ["word", "three", "two", "one"],
        3,
        Postings(*map(np.array, zip(*entries)), np.ones(4)),
    )
    assert [lang for lang, _ in model.predict([b"ABC", b"abx", b"ax", b"xa"])] == [
        "word",
        "three",
        "two",
        "one",
    ]


def test_identifies_unseen_texts_and_broadcasts_only_small_models(
    table, model, broadcast_entries
):
    rng = random.Random(2)
    test_examples = [
        (lang, random_text(rng, 10, syllables))
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for _ in range(50)
    ]
    assert model.languages == list(LANGUAGE_SYLLABLES) and isinstance(
        model, LanguageModel
    ) == (broadcast_entries > 0)
    predictions = identify_languages(table(LABELLED_SCHEMA, test_examples), model)
    assert set(rows(predictions, "lang = lang_pred", "score > 0.5")) == {(True, True)}


def extract_features(word, length):
    padded = f" {word} " if length > 1 else word
    return (
        [padded[start : start + length] for start in range(len(padded) - length + 1)]
        if length
        else [word]
    )


def reference_predict_language(examples, text):
    languages = sorted({lang for lang, _ in examples})
    log_scores = Counter()
    n_scored = 0
    counts = {(lang, length): Counter() for lang in languages for length in range(6)}
    for lang, example in set(examples):
        for length in range(6):
            counts[lang, length].update(
                feature
                for word in example.split()
                for feature in extract_features(word, length)
            )
    for word in text.split():
        for length in (0, 5, 4, 3, 2, 1):
            counts_by_lang = {lang: counts[lang, length] for lang in languages}
            if known_features := [
                feature
                for feature in extract_features(word, length)
                if any(feature in freqs for freqs in counts_by_lang.values())
            ]:
                unseen_prob = 0.2 / max(
                    freqs.total() for freqs in counts_by_lang.values()
                )
                for lang, freqs in counts_by_lang.items():
                    log_scores[lang] += sum(
                        math.log(freqs[feature] / freqs.total() or unseen_prob)
                        for feature in known_features
                    ) / len(known_features)
                n_scored += 1
                break
    best_lang = max(languages, key=log_scores.__getitem__)
    n_words = len(text.split())
    return best_lang, n_scored / n_words / sum(
        math.exp((log_scores[lang] - log_scores[best_lang]) / math.sqrt(n_words))
        for lang in languages
    )


def test_predictions_match_reference_implementation(table, broadcast_entries):
    rng = random.Random(4)
    examples = [
        (lang, random_text(rng, 5 + 20 * n, syllables))
        for n, (lang, syllables) in enumerate(LANGUAGE_SYLLABLES.items())
    ] * 2
    texts = [
        random_text(rng, rng.randint(1, 6), ["ka", "lo", "nu", "tö", "не", "q"])
        for _ in range(60)
    ] + ["q qq"]
    model = train_language_model(
        table(LABELLED_SCHEMA, examples), broadcast_entries=broadcast_entries
    )
    actual = rows(
        identify_languages(
            table(DOCUMENT_SCHEMA, enumerate(texts)), model, score_col="sure"
        ).drop("text")
    )
    expected = [reference_predict_language(examples, text) for text in texts]
    assert actual == [
        (n, lang, pytest.approx(score, rel=1e-5))
        for n, (lang, score) in enumerate(expected)
    ]


def test_ties_are_broken_alphabetically(table, broadcast_entries):
    model = train_language_model(
        table(LABELLED_SCHEMA, [("bb", "ka lo"), ("aa", "lo ka")]),
        10,
        broadcast_entries,
    )
    assert rows(identify_languages(table(DOCUMENT_SCHEMA, [(1, "ka")]), model)) == [
        (1, "ka", "aa", 0.5)
    ]


def test_edge_case_texts(table, model):
    rng = random.Random(3)
    long_text = f"{random_text(rng, 60_000, LANGUAGE_SYLLABLES['aa'])} {random_text(rng, 140_000, LANGUAGE_SYLLABLES['bb'])}"
    documents = [
        *enumerate([None, "", "12 ?! ́", "中文", "ДАНЕБО" * 100_000, long_text]),
        (None, "nu"),
        (None, "nu"),
    ]
    result = identify_languages(
        add_extra_columns(table(DOCUMENT_SCHEMA, documents), "score"), model
    )
    expected = [
        ("aa", 1),
        ("aa", 1),
        ("und", 0),
        ("und", 0),
        ("und", 0),
        ("aa", 0),
        ("cc", 1),
        ("bb", 1),
    ]
    assert [
        row[1:] for row in rows(result, "doc_id", "lang_pred", "round(score)")
    ] == expected
    assert preserves_extra_columns(result)


def test_empty_tables(table, model):
    assert rows(identify_languages(table(DOCUMENT_SCHEMA, []), model)) == []
    empty_model = train_language_model(table(LABELLED_SCHEMA, []))
    assert rows(
        identify_languages(table(DOCUMENT_SCHEMA, [(1, "ka")]), empty_model)
    ) == [(1, "ka", "und", 0.0)]
