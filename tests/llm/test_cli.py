"""All texts and URLs in this module are synthetic test data."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from starmart.llm.cli import main
from starmart.llm.queries import VOCABULARY_FILE
from tests.llm.corpus import random_text
from tests.support import make_arrow_table, rows

FIRST, SECOND = (
    f"{random_text(random.Random(seed), 60)}\n{random_text(random.Random(-seed - 9), 9)}"
    for seed in (1, 2)
)
TABLES = {
    "docs": (
        "doc_id long, text string, lang string",
        [(1, FIRST, "aa"), (2, FIRST, None), (3, SECOND, "aa")],
    ),
    "items": ("item_id long, question string, answer string", [(1, SECOND, None)]),
    "vectors": (
        "vec_id long, embedding array<float>, label int",
        [(1, [1, 0], 0), (2, [2, 0], 0), (3, [0, 1], 0)],
    ),
    "classes": (
        "vec_id long, embedding array<float>, label int",
        [(1, [1], 0), (2, [4], 0), (3, [3], 1)],
    ),
    "pages": (
        "url string, html string",
        [("http://a.net/", None), ("http://b.net/", "")],
    ),
    "rules": ("host string, path string, verdict string", [("bad.net", "/", "block")]),
    "log": ("source string, target string", [("http://a.net/", "http://bad.net/")]),
}


@pytest.fixture
def run(spark, tmp_path):
    paths = {name: str(tmp_path / name) for name in (*TABLES, "out", "shards")}
    for name, (schema, records) in TABLES.items():
        pq.write_table(make_arrow_table(schema, records), paths[name])

    def run_command(command_line, *extra_args):
        args = [paths.get(arg, arg) for arg in command_line.split()]
        main([*args, *extra_args])
        return spark.read.parquet(args[2])

    return run_command


@pytest.mark.parametrize(
    ("line", "shown", "expected"),
    [
        ("identify-languages docs out", "lang_pred", ["aa"] * 3),
        ("dedup-lines docs out", "text", sorted(["", FIRST, SECOND])),
        ("dedup-documents docs out", "doc_id", [1, 3]),
        ("dedup-substrings docs out", "string(kept)", ["", "", SECOND]),
        ("dedup-spans docs out", "n_words_removed", [0, 0, 69]),
        ("whiten-vectors vectors out --components 1", "size(whitened)", [1] * 3),
        ("mine-negatives classes out --anchors vec_id=1", "negative_id", [3]),
        ("dedup-vectors vectors out", "vec_id", [1, 3]),
        ("find-leaks docs out --benchmark items", "contaminated", [False, False, True]),
        ("score-toxicity docs out --confirmed docs --prior 1", "predicted", [1] * 3),
        (
            "judge-urls pages out --rules rules --redirects log",
            "verdict",
            ["allow", "block"],
        ),
    ],
)
def test_command_writes_operator_output(run, line, shown, expected):
    assert [value for value, in rows(run(line), shown)] == expected


def test_packed_sequences_can_be_sharded(run):
    vocabulary_path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    sequences = run(
        "pack docs out --end-id 1 --capacity 32 --tokenizer", vocabulary_path
    )
    shards = run("shard out shards --shards 2 --key sequence_id")
    assert rows(shards, "sequence_id", "token_ids") == rows(
        sequences, "sequence_id", "token_ids"
    )
    assert rows(shards.groupBy("shard").max("n_tokens")) == [(0, 32), (1, 32)]


def test_existing_output_is_not_overwritten(run):
    output_df = run("find-leaks docs out --benchmark items")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("shard docs out --shards 2")
    assert output_df.count() == 3
