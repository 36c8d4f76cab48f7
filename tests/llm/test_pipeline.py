from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmart.llm.simhash import drop_near_duplicates
from starmart.sources.scratch import materialize
from tests.llm.corpus import preserves_extra_columns, random_text, add_extra_columns
from tests.support import make_arrow_table, rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = random_text(random.Random(0), 30)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        make_arrow_table("item_id long, text string", [(1, BENCHMARK_ITEM), (2, None)]),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, table, folder):
    rng = random.Random(1)
    block = "\n".join(random_text(rng, 8) for _ in range(20))
    line = random_text(rng, 3000)
    texts = {n: random_text(rng, 80) for n in range(10)} | {
        10: block,
        11: line,
        12: f"{random_text(rng, 200)}\n{block}",
    }
    texts |= {
        20: None,
        21: "",
        22: "1 2 3",
        23: "中文",
        30: block,
        40: line,
        41: f"{line} ka",
    }
    texts |= {50: f"{random_text(rng, 99)} {BENCHMARK_ITEM}"}
    documents = [
        (n, text, None if n in (3, 23) else "aa", None, text and len(text) or 0)
        for n, text in texts.items()
    ]
    docs = input_docs = add_extra_columns(
        table(DOCUMENT_SCHEMA, documents + documents[:1]),
        "score",
        "row",
        "leaks",
        "n_lines",
    )

    remaining_ids = sorted([0, *texts])
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([20, 21, 22, 23], [30], [0, 40, 41], [50])
    ):
        docs = materialize(stage(spark, docs, folder), name)
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert (
            docs.dtypes == input_docs.dtypes
            and [doc_id for doc_id, in rows(docs, "doc_id")] == remaining_ids
        )
    for doc_id, text, n_chars, score in rows(
        docs, "doc_id", "text", "n_chars", "score"
    ):
        assert (
            (text == texts[doc_id]) == (doc_id != 12)
            and n_chars == len(text)
            and score == "extra"
        )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert [
        doc_id for doc_id, in rows(pieces.filter("start = 0"), "doc_id")
    ] == remaining_ids


def test_drops_near_duplicate_fragments_but_keeps_pages_sharing_a_long_footer(
    spark, table, folder
):
    rng = random.Random(2)
    pages = [
        "\n".join(random_text(rng, 60) for _ in range(3 + n % 9)) for n in range(40)
    ]
    footer = "\n".join(random_text(rng, 10) for _ in range(6))
    texts = [
        *pages,
        *(f"changed {page}" for page in pages),
        *(f"{random_text(rng, 40)}\n{footer}" for _ in range(5)),
    ]
    docs = table("doc_id long, text string", enumerate(texts))
    line_deduped_docs = materialize(
        corpus_pipeline.remove_repeated_lines(spark, docs, folder), "cut"
    )
    remaining_ids = rows(
        corpus_pipeline.keep_one_of_near_duplicates(spark, line_deduped_docs, folder),
        "doc_id",
    )
    assert remaining_ids == rows(drop_near_duplicates(docs), "doc_id")
    assert len(remaining_ids) < 52 and {
        (n,) for n in (*range(40), *range(80, 85))
    } <= set(remaining_ids)


@pytest.mark.parametrize(
    ("name", "left"),
    [
        ("language_id", [None, 3, 4, 4, 5, 5]),
        ("line_dedup", [None, 1, 2, 3, 4, 4, 5, 5]),
        ("simhash_near_dedup", [None, 1, 3, 4, 5, 5]),
        ("decontamination", [None, 1, 2, 4, 4, 5, 5]),
        ("packing", [None, 1, 2, 3, 4, 4, 5, 5]),
    ],
)
def test_standalone_stage_handles_edge_case_rows_and_empty_table(
    spark, table, folder, name, left
):
    rng = random.Random(3)
    stage = dict(corpus_pipeline.STAGES)[name]
    documents = [
        (1, None),
        (2, ""),
        (3, f"{random_text(rng, 120_000)} {BENCHMARK_ITEM}"),
        *[(4, random_text(rng, 50))] * 2,
    ]
    documents += [(doc_id, random_text(rng, 50)) for doc_id in (5, 5, None)]
    docs = table(
        DOCUMENT_SCHEMA,
        [(*row, "aa" if row[0] == 4 else None, None, None) for row in documents],
    )
    result = stage(
        spark,
        add_extra_columns(docs, "score", "n_lines", "component_id", "leaks", "length"),
        folder,
    )
    if name == "packing":
        result = result.filter("start = 0")
    else:
        result = materialize(result, name)
        assert preserves_extra_columns(result) and set(
            rows(result, "score", "n_lines", "leaks")
        ) == {("extra",) * 3}
    assert [doc_id for doc_id, in rows(result, "doc_id")] == left
    assert rows(stage(spark, table(DOCUMENT_SCHEMA, []), folder)) == []


def test_writes_sequences_with_token_ids(spark, folder):
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, [(1, "a a a", None, None, 5)]),
        f"{folder}/documents.parquet",
    )
    corpus_pipeline.write_sequences(spark, folder, f"{folder}/sequences")
    assert rows(
        spark.read.parquet(f"{folder}/sequences"), "pieces.doc_id", "length(token_ids)"
    ) == [([1], 16)]


def test_keeps_texts_with_letters_when_corpus_has_no_language_labels(
    spark, table, folder
):
    docs = table(
        DOCUMENT_SCHEMA,
        [
            (1, "ka", None, None, None),
            (None, "lo", None, None, None),
            (3, "7", None, None, None),
        ],
    )
    assert rows(
        corpus_pipeline.keep_identified_languages(spark, docs, folder), "text"
    ) == [("ka",), ("lo",)]


def test_empty_table(spark, folder):
    assert rows(corpus_pipeline.run(spark, folder)) == []
