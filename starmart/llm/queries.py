"""Queries that run each corpus operator on its full input table with production parameters."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_leaks
from starmart.llm.embeddings import find_near_duplicate_vectors
from starmart.llm.frames import as_bytes, deterministic_rand, read_corpus
from starmart.llm.language import identify_languages, train_language_model
from starmart.llm.line_chunks import remove_repeated_chunks
from starmart.llm.packing import pack_sequences, explode_pieces
from starmart.llm.sharding import Ring, assign_shards
from starmart.llm.simhash import find_near_duplicates
from starmart.llm.spans import remove_repeated_spans
from starmart.llm.substrings import remove_repeated_substrings
from starmart.llm.toxicity import MAX_CONFIRMED, score_toxicity, train_toxicity_model
from starmart.llm.urls import ALLOW, BLOCK, build_alias_links, apply_url_rules
from starmart.operators.rows import create_literal_df

END_OF_DOCUMENT = 1
SHARDS = 24
VOCABULARY_FILE = "byte_bpe_50k.json"
# Each rule is (host suffix, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
# DuckDB-compatible reference query for each page's host, path and matching rule.
MATCHING_URL_RULES_SQL = f"""
    WITH parsed AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts,
               translate(parts['host'], '{ascii_uppercase}', '{ascii_lowercase}') AS host, parts['path'] AS path
        FROM pages
    )
    SELECT page_id, host, path, suffix || prefix AS rule, verdict
    FROM parsed LEFT JOIN (VALUES {", ".join(map(repr, URL_RULES))}) rules(suffix, prefix, verdict)
        ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_corpus(spark, f"{data_dir}/{name}.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items. Each is a single text with the answer after the question, so `answer` is null."""
    return read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id", "text AS question", "string(NULL) AS answer"
    )


def is_language_holdout() -> Column:
    return _is_in_fold(2, of=4)


def is_toxicity_holdout() -> Column:
    return _is_in_fold(0, of=5)


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and report how much was removed from each document."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and return the evidence for each leaked item."""
    flagged = find_leaks(
        read_table(spark, data_dir, "documents"), read_benchmark(spark, data_dir)
    )
    return flagged.selectExpr(
        "doc_id", "contaminated", "size(leaks) AS n_leaks", "leaks"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate component."""
    clustered = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clustered.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings and hash the remaining text."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.length(as_bytes("text")).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by previously seen 20-word spans and hash the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace(F.nvl("text", F.lit("")), r"[\t-\r]\s*| \s+", " ")
    )
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.col("n_words_removed").alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity.

    Labels supply only the confirmed toxic examples and the class prior; no text is used as a labeled negative.
    """
    docs = read_table(spark, data_dir, "documents")
    is_holdout = is_toxicity_holdout()
    labels = read_table(spark, data_dir, "labels").filter(~is_holdout)
    prior = labels.selectExpr("coalesce(avg(double(toxic = 1)), 0D)").first()[0]
    # The model uses at most MAX_CONFIRMED positives. Sampling their ids first avoids shuffling the corpus.
    toxic_ids = (
        labels.filter("toxic = 1")
        .select("doc_id")
        .distinct()
        .orderBy(deterministic_rand("doc_id"))
        .limit(MAX_CONFIRMED)
    )
    toxic_docs = docs.join(F.broadcast(toxic_ids), "doc_id", "left_semi")
    scored = score_toxicity(
        docs, train_toxicity_model(toxic_docs, docs.filter(~is_holdout), prior)
    )
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", "predicted")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and component, along with the audited recall."""
    clustered = find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return clustered.select(
        "vec_id", "n_links", "component_id", "kept", "audited_recall"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each document piece in the packed training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into token id sequences. `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    return pack_sequences(docs, tokenizer_file, END_OF_DOCUMENT)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return one row per piece of `training_sequences`, with a checksum of its token ids."""
    return explode_pieces(training_sequences(docs, tokenizer_dir)).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Row counts differ by at most one across shards."""
    size = F.length(as_bytes("text")).cast("long") + 8
    checksum = F.crc32(as_bytes("text"))
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32")
    )
    assigned = assign_shards(doc_stats, Ring(SHARDS))
    return assigned.selectExpr(
        *doc_stats.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained on the documents outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = is_language_holdout()
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, based on the rule matching its URL or one of its aliases."""
    pages = read_table(spark, data_dir, "pages")
    rules = create_literal_df(
        spark, dict.fromkeys(("host", "path", "verdict"), "string"), URL_RULES
    )
    verdicts = apply_url_rules(pages, rules, build_alias_links(pages))
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. Null ids yield null, excluding them from both holdout and training."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
