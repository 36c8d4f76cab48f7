"""Test the corpus queries on the sample tables against brute-force references and held-out labels."""

from __future__ import annotations

import hashlib
import shutil
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from starmart.llm import queries
from starmart.llm.tokens import TOKEN_DTYPE
from tests.llm.test_packing import tokenizers
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_spans import reference_remove_spans
from tests.llm.test_substrings import reference_duplicate_substrings
from tests.support import rows


@pytest.fixture(scope="module")
def folder(test_data):
    return test_data / "sf0.001"


@pytest.fixture(scope="module")
def texts(folder):
    return (
        pd.read_parquet(folder / "documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
        .to_dict()
    )


def assign_folds(doc_ids, num_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


def test_fingerprints_are_16_hex_digits(spark, folder, texts):
    expected = [
        (doc_id, f"{reference_simhash(text) % (1 << 64):016x}")
        for doc_id, text in texts.items()
    ]
    assert (
        rows(queries.simhash_components(spark, str(folder)), "doc_id", "fingerprint")
        == expected
    )


def test_repeated_substrings_digests_match_reference(spark, folder, texts):
    expected = []
    for doc_id, removed_spans, kept_bytes in reference_duplicate_substrings(
        list(texts.items()), 200
    ):
        size = len(texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(removed_spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert rows(queries.repeated_substrings(spark, str(folder))) == expected


def test_repeated_spans_digests_match_reference(spark, folder, texts):
    expected = [
        (
            doc_id,
            num_words,
            num_words - len(kept_words),
            hashlib.sha256(b" ".join(kept_words)).hexdigest(),
        )
        for doc_id, num_words, _, kept_words in reference_remove_spans(
            list(texts.items()), 20
        )
    ]
    assert any(num_removed for _, _, num_removed, _ in expected)
    assert rows(queries.repeated_spans(spark, str(folder))) == expected


def test_flags_exactly_the_documents_containing_benchmark_items(spark, folder, texts):
    items = pd.read_parquet(folder / "benchmark.parquet").text.str.casefold()
    expected = [
        (doc_id, any(item in text.casefold() for item in items))
        for doc_id, text in texts.items()
    ]
    assert any(contaminated for _, contaminated in expected)
    assert (
        rows(queries.benchmark_leaks(spark, str(folder)), "doc_id", "contaminated")
        == expected
    )


def test_packed_piece_checksums_match_token_ids(spark, folder, texts):
    token_ids = {
        doc_id: [*tokenizers()[0].encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    pieces = rows(
        queries.packed_pieces(spark, str(folder)),
        "doc_id",
        "start",
        "length",
        "ids_crc32",
    )
    assert sum(length for _, _, length, _ in pieces) == sum(
        map(len, token_ids.values())
    )
    for doc_id, start, length, checksum in pieces:
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], TOKEN_DTYPE)
        )


def test_sharding_preserves_document_text(spark, folder, texts):
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert (
        rows(queries.ring_shards(spark, str(folder)), "doc_id", "size", "text_crc32")
        == expected
    )


def test_url_verdicts_match_reference_sql(spark, folder):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{folder}/pages.parquet'")
    expected = connection.execute(
        f"{queries.MATCHING_URL_RULES_SQL} ORDER BY ALL"
    ).fetchall()
    select_exprs = (
        "page_id",
        "host",
        "path",
        "rule",
        "if(rule IS NULL, NULL, verdict)",
    )
    assert rows(queries.url_verdicts(spark, str(folder)), *select_exprs) == expected


def test_predicts_held_out_languages_without_label_leakage(spark, folder, tmp_path):
    documents = pd.read_parquet(folder / "documents.parquet").sort_values("doc_id")
    held_out = assign_folds(documents.doc_id, 4) == 2
    documents.assign(lang=documents.lang.mask(held_out, "xx")).to_parquet(
        tmp_path / "documents.parquet"
    )
    result = (
        queries.document_languages(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    )
    assert list(result.held_out) == list(held_out) and result.score.between(0, 1).all()
    assert (result.lang_pred.to_numpy() == documents.lang)[held_out].mean() >= 0.98


def test_predicts_held_out_toxicity_without_label_leakage(spark, test_data, tmp_path):
    labels = pd.read_parquet(test_data / "sf0.1" / "labels.parquet")
    held_out = assign_folds(labels.doc_id, 5) == 0
    labels.assign(toxic=labels.toxic.mask(held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    shutil.copy(test_data / "sf0.1" / "documents.parquet", tmp_path)
    scored = (
        queries.toxicity_scores(spark, str(tmp_path))
        .where("held_out")
        .toPandas()
        .merge(labels)
    )
    assert len(scored) == held_out.sum()
    assert (
        scored.predicted[scored.toxic == 1].mean() >= 0.9
        and scored.predicted[scored.toxic == 0].mean() <= 0.01
    )
