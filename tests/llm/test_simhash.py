from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from starmart.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    sort_rows,
    preserves_extra_columns,
    random_text,
    add_extra_columns,
)
from tests.support import rows


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % (1 << 64)).bit_count()


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(1, 64), (2, 64), (2, 2), (3, 4), (4, 8)]
)
def test_close_pairs_match_brute_force(table, max_distance, crowd):
    rng = random.Random(max_distance)
    centers = [0, 1 << 63, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(500)
    )
    fingerprints = sorted(
        {to_signed_int64(rng.choice(centers) ^ mask) for mask in flip_masks}
    )
    pairs_df = find_close_pairs(
        table("fingerprint long", [(value,) for value in fingerprints]),
        max_distance,
        crowd,
    )
    assert set(rows(pairs_df)) == {
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    }


def test_connected_components_match_brute_force(table):
    rng = random.Random(1)
    words = random_text(rng, 1500).split()
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one TWO",
        "ÉTÉ été x\x1cy",
        "a b c d",
        random_text(rng, 40_000),
    ]
    for _ in range(25):
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), random_text(rng, 30)]
    documents = [
        *enumerate(texts),
        (8, texts[8]),
        (9, "another text"),
        (None, "one two"),
        (None, "nobody else"),
    ]
    fingerprints = [reference_simhash(text) for _, text in documents]
    labels = list(range(len(documents)))
    for i, j in combinations(range(len(documents)), 2):
        if hamming_distance(fingerprints[i], fingerprints[j]) <= 2:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    id_label_pairs = [
        (doc_id, label)
        for (doc_id, _), label in zip(documents, labels)
        if doc_id is not None
    ]
    member_ids = [
        [doc_id for doc_id, doc_label in id_label_pairs if doc_label == label]
        for label in labels
    ]
    expected = [
        (row[0], value, min(ids, default=None))
        for row, value, ids in zip(documents, fingerprints, member_ids)
    ]
    assert len({value for _, value, component in expected if component == 8}) > 2

    result = find_near_duplicates(
        add_extra_columns(table(DOCUMENT_SCHEMA, documents), "fingerprint")
    )
    assert rows(result, "doc_id", "fingerprint", "component_id") == sort_rows(expected)
    assert preserves_extra_columns(result)


def test_keeps_exactly_one_row_per_duplicate_group(table):
    documents = [
        (2, "a b c", "x"),
        (1, "A  b c", "z"),
        (1, "A  b c", "y"),
        (None, "a b c", "x"),
        (1, "other", "x"),
    ]
    documents += [
        (None, "no id", "x"),
        (None, "no id", "x"),
        (7, None, None),
        (8, "", "x"),
    ]
    deduplicated_df = drop_near_duplicates(
        table(f"{DOCUMENT_SCHEMA}, fingerprint string", documents)
    )
    assert rows(deduplicated_df) == [
        (None, "no id", "x"),
        (1, "A  b c", "y"),
        (1, "other", "x"),
        (7, None, None),
    ]


def test_empty_table(table):
    assert (
        rows(find_near_duplicates(table(DOCUMENT_SCHEMA, [])))
        == rows(drop_near_duplicates(table(DOCUMENT_SCHEMA, [])))
        == []
    )
