"""Corpus pipeline that chains the `starmart.llm` operators to turn raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the table directory, and can be run independently. All
but the last preserve the input schema, whatever the column names. Every stage processes texts of any length without
truncation, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_leaks
from starmart.llm.frames import ROW_KEY, row_key_columns, settle
from starmart.llm.language import has_letter, identify_languages, train_language_model
from starmart.llm.line_chunks import remove_lines, find_repeated_blocks
from starmart.llm.queries import (
    is_language_holdout,
    packing_manifest,
    read_benchmark,
    read_table,
    training_sequences,
)
from starmart.llm.simhash import drop_near_duplicates, find_near_duplicates
from starmart.operators.joins import lookup
from starmart.operators.rows import block_filter_pushdown
from starmart.session import apply_session_defaults

MIN_LANGUAGE_SCORE = 0.35

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_MAX_LINE_INDEX = 2**31 - 1


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score. Without labeled documents, only check for letters.

    Null and empty texts are dropped. The filter depends only on the text, so duplicate rows and rows sharing an id are
    evaluated independently. A two-way language tie passes the score threshold; a three-way tie does not.
    """
    apply_session_defaults(spark)
    model = train_language_model(docs.filter(~is_language_holdout()))
    if not model.languages:
        return docs.filter(has_letter("text"))
    return _restore_column_names(
        identify_languages(_alias_passthrough_columns(docs), model).filter(
            F.col("score") >= MIN_LANGUAGE_SCORE
        ),
        docs,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated line blocks, recompute `n_chars` for modified documents, and drop those left blank.

    Line removal would reduce a near-duplicate to its differing lines, so the next stage could no longer detect it.
    If any member of a near-duplicate group loses lines, all members except the lowest id are therefore dropped here.

    Null and empty texts are kept. Rows with the same id and text get the same result. The text hash breaks id ties.
    """
    apply_session_defaults(spark)
    blocks = find_repeated_blocks(docs)
    cleaned_df = remove_lines(
        _alias_passthrough_columns(docs),
        blocks.union(_get_near_duplicate_blocks(docs, blocks)),
    )
    is_modified = F.col("n_lines_removed") > 0
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned_df = cleaned_df.withColumn(
            "n_chars", F.when(is_modified, text_length).otherwise(F.col("n_chars"))
        )
    flagged_df = block_filter_pushdown(
        cleaned_df.withColumn("stays", ~is_modified | F.col("text").rlike(r"\S")),
        "stays",
    )
    return _restore_column_names(flagged_df.filter("stays"), docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group, ordering null ids last.

    Null and empty texts form a single group. Duplicate rows are reduced to one, and the text hash breaks id ties.
    """
    apply_session_defaults(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from a benchmark item.

    Null and empty texts are kept. The filter depends only on the text, even for duplicate rows or rows sharing an id.
    """
    return _restore_column_names(
        find_leaks(
            _alias_passthrough_columns(docs), read_benchmark(spark, sf_dir)
        ).filter("NOT contaminated"),
        docs,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return a manifest of each segment's position.

    Every row is a document, even with a null or duplicate id. A null or empty text has only the end-of-document token.
    """
    apply_session_defaults(spark)
    return packing_manifest(docs)


STAGES: list[Stage] = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    return _run_stages(spark, sf_dir, STAGES)


def write_sequences(spark: SparkSession, sf_dir: str, output_path: str) -> None:
    """Like `run`, but write the sequences, with their token ids and segments, to the new directory `output_path`."""
    training_sequences(_run_stages(spark, sf_dir, STAGES[:-1])).write.parquet(
        output_path
    )


def _run_stages(spark: SparkSession, sf_dir: str, stages: list[Stage]) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs


def _get_near_duplicate_blocks(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return whole-document blocks for all but the lowest id of each near-duplicate group affected by `blocks`."""
    keyed_df = docs.select("doc_id", "text").withColumns(
        row_key_columns("doc_id", "text")
    )
    groups_df = settle(find_near_duplicates(keyed_df).drop("text").distinct(), "groups")
    affected_groups_df = (
        groups_df.join(blocks.select(*ROW_KEY).distinct(), ROW_KEY)
        .select("component_id")
        .distinct()
    )
    duplicates_df = lookup(
        groups_df.filter("doc_id IS DISTINCT FROM component_id"),
        affected_groups_df,
        "component_id",
    )
    return duplicates_df.selectExpr(
        *ROW_KEY, "0 AS first", f"{_MAX_LINE_INDEX} AS end", "false AS chunk"
    )


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns by position so that columns added by an operator cannot overwrite them."""
    stage_columns = ("doc_id", "text", "n_chars")
    return docs.toDF(
        *(
            name if name in stage_columns else f"column_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_column_names(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(*_alias_passthrough_columns(docs).columns).toDF(
        *docs.columns
    )
