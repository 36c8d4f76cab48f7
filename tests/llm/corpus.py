"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ka lo mi nu pe ra si to vu wa ze bo di fu ge hi".split()

# Column names that the operators use internally, plus two that require quoting.
INTERNAL_COLUMN_NAMES = (
    "id",
    "data",
    "hash",
    "id_hash",
    "text_hash",
    "_id_hash",
    "_text_hash",
    "_match",
    "_record",
    "count",
    "start",
    "end",
    "spans",
    "rank",
    "_rank",
    "cell",
    "_cell",
    "lane",
    "copies",
    "_copies",
    "address",
    "a.b",
    "a b",
)


def random_text(
    rng: random.Random, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def add_extra_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add a string column for each internal column name and each of an operator's `output_columns`."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
        ),
    )


def preserves_extra_columns(result: DataFrame) -> bool:
    """Return whether column names are unique and the internal-name columns from `add_extra_columns` are unchanged."""
    rows = result.select(*(f"`{name}`" for name in INTERNAL_COLUMN_NAMES)).collect()
    return len(set(result.columns)) == len(result.columns) and {
        value for row in rows for value in row
    } == {"extra"}


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order used by `tests.support`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
