"""Word-based language identification with backoff to character n-grams (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its longest n-grams that are known in at least one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import Postings, count_distinct_pairs
from starmart.llm.frames import (
    SLICE_BYTES,
    as_bytes,
    deterministic_rand,
    map_batches,
    make_text_udf,
    settle,
    slice_batches,
    with_struct_fields,
    with_lookup,
)
from starmart.llm.words import Words
from starmart.operators.joins import lookup

UNDETERMINED = "und"

# Pseudocount for features unseen in a language, relative to the size of the largest language's training text.
_SMOOTHING_COUNT = 0.2
# Scoring stores one value per word and language, so slices shrink at this many languages or more to bound memory.
_LANGUAGES_PER_SLICE = 16


@dataclass(frozen=True)
class LanguageModel:
    """In-memory model. `gains` maps a word or n-gram hash to its log frequency per language, relative to unseen ones."""

    languages: list[str]
    longest_ngram: int
    gains: Postings

    def predict(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Return the most likely language and its confidence score for each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        totals, scored_counts, word_counts = map(
            sum, zip(*map(self._evidence, Words.in_parts(texts)))
        )
        word_counts = np.maximum(word_counts, 1)
        # Words in a text are not independent, so the log odds grow only with the square root of the word count.
        odds = np.exp(
            (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(word_counts)[:, None]
        )
        confidence = scored_counts / word_counts / odds.sum(axis=1)
        return [
            (self.languages[best], score)
            for best, score in zip(totals.argmax(axis=1), confidence.tolist())
        ]

    def _evidence(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return each text's total gain per language, scored word count and total word count."""
        word_ids, positions = words.distinct()
        gains = self._word_gains(words, positions)
        num_texts = len(words.counts)
        totals = np.stack(
            [
                np.bincount(words.text, column[word_ids], num_texts)
                for column in gains.T
            ],
            axis=1,
        )
        return (
            totals,
            np.bincount(words.text, gains.any(axis=1)[word_ids], num_texts),
            words.counts,
        )

    def _word_gains(self, words: Words, positions: np.ndarray) -> np.ndarray:
        num_languages = len(self.languages)
        gains = np.zeros((len(positions), num_languages))
        unscored = np.arange(len(positions))
        for length in _backoff_order(self.longest_ngram):
            word_idx, hashes = words.ngrams(positions[unscored], length)
            rows = self.gains.rows(hashes)
            word_idx = word_idx[rows >= 0]
            rows = rows[rows >= 0]
            ngram_idx, languages, weights = self.gains.entries(rows)
            sums = np.bincount(
                word_idx[ngram_idx] * num_languages + languages,
                weights,
                len(unscored) * num_languages,
            )
            match_counts = np.bincount(word_idx, minlength=len(unscored))
            gains[unscored] = (
                sums.reshape(-1, num_languages) / np.maximum(match_counts, 1)[:, None]
            )
            unscored = unscored[match_counts == 0]
        return gains


@dataclass(frozen=True)
class StoredLanguageModel:
    """A model that is too large to broadcast. `gains` has the columns `feature`, `language` (an index) and `gain`."""

    languages: list[str]
    longest_ngram: int
    gains: DataFrame


def train_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 4000,
    broadcast_entries: int = 4_000_000,
    longest_ngram: int = 5,
    label_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel | StoredLanguageModel:
    """Train on word and n-gram counts from a deterministic sample of about `texts_per_language` distinct texts per label.

    Counts are not pruned. A model with more than `broadcast_entries` entries stays in a table and is applied with
    joins, giving the same results. Rows with a null label or no letters are ignored.
    """
    texts_df = labelled_df.where(has_letter(text_col)).select(
        F.col(label_col).cast("string"), as_bytes(text_col)
    )
    texts_df = texts_df.toDF("language", "data").dropna()
    text_counts_df = settle(
        texts_df.groupBy("language").agg(
            F.count_distinct(F.xxhash64("data")).alias("texts")
        ),
        "languages",
    )
    languages = sorted(row.language for row in text_counts_df.collect())
    sample_df = lookup(texts_df, text_counts_df, "language").where(
        deterministic_rand("data") * F.col("texts") < texts_per_language
    )
    sample_df = (
        sample_df.select("language", "data").distinct().sortWithinPartitions("language")
    )
    schema = "language string, length int, feature long, n long"
    counts_df = map_batches(sample_df, partial(_count_features, longest_ngram), schema)
    counts_df = settle(
        counts_df.groupBy("language", "length", "feature").agg(F.sum("n").alias("n")),
        "counts",
    )

    totals_df = counts_df.groupBy("language", "length").agg(F.sum("n").alias("total"))
    language_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("language")) - 1
    )
    totals_df = totals_df.withColumns(
        {
            "most": F.expr("max(total) OVER (PARTITION BY length)"),
            "number": language_idx,
        }
    )
    gains_df = lookup(counts_df, totals_df, ["language", "length"]).selectExpr(
        "feature",
        "int(number) AS language",
        f"float(ln(n / total * most / {_SMOOTHING_COUNT}D)) AS gain",
    )
    if counts_df.count() > broadcast_entries:
        return StoredLanguageModel(languages, longest_ngram, settle(gains_df, "gains"))
    return LanguageModel(
        languages,
        longest_ngram,
        Postings(*(column.to_numpy() for column in gains_df.toArrow().columns)),
    )


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel | StoredLanguageModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add `lang_pred`, predicted only from the full, untruncated text, and a confidence from 0 to 1 in `score_col`.

    The score is the language's probability among the trained languages times the fraction of words that could be
    scored, so an unknown script scores 0. Ties are broken by language name. Texts that are null or have no letters get
    `und` with score 0, as do all texts if the model has no languages. Rows are classified independently, so duplicates
    get the same result and an empty input returns an empty result. Existing columns with the output names are replaced.
    """
    spark = docs_df.sparkSession
    text_bytes = as_bytes(text_col)
    has_letters = has_letter(text_col)
    if isinstance(model, StoredLanguageModel):
        digest = F.unhex(F.sha2(text_bytes, 256))
        predictions_df = _predict_with_joins(
            docs_df.where(has_letters)
            .select(digest, text_bytes)
            .toDF("digest", "data")
            .distinct(),
            model,
        )

        def decode_prediction(match: Column) -> Column:
            language = F.when(
                has_letters, F.lit(model.languages)[F.nvl(match["language"], F.lit(0))]
            )
            score = F.nvl(match["score"], F.lit(0.0))
            return F.struct(
                language.otherwise(UNDETERMINED).alias("lang_pred"),
                score.alias(score_col),
            )

        return with_lookup(
            docs_df, {"digest": digest}, predictions_df, decode_prediction
        )
    slice_bytes = SLICE_BYTES // (1 + len(model.languages) // _LANGUAGES_PER_SLICE)
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        spark,
        partial(_predict, broadcast_model),
        f"lang_pred string, `{score_col}` double",
        slice_bytes,
    )
    return with_struct_fields(docs_df, predict_udf(text_bytes, has_letters))


def has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _backoff_order(longest_ngram: int) -> tuple[int, ...]:
    """Return the n-gram lengths in backoff order. Length 0 means the whole word."""
    return 0, *range(longest_ngram, 0, -1)


def _predict_with_joins(texts: DataFrame, model: StoredLanguageModel) -> DataFrame:
    """Join-based equivalent of `LanguageModel.predict`. Each distinct word in the corpus is scored only once."""
    words_df = settle(
        map_batches(texts, _count_words, "digest binary, spelling binary, n long"),
        "words",
    )
    words_df = words_df.withColumn("word", F.xxhash64("spelling"))
    extract_fn = partial(_extract_features, model.longest_ngram)
    features_df = map_batches(
        words_df.select("word", "spelling").distinct(),
        extract_fn,
        "word long, step int, feature long",
    )
    gains_agg = F.collect_list(F.struct("language", "gain")).alias("gains")
    matched_df = lookup(
        features_df, model.gains.groupBy("feature").agg(gains_agg), "feature"
    ).selectExpr(
        "*",
        "min(step) OVER (PARTITION BY word) AS first",
        "count(*) OVER (PARTITION BY word, step) AS known",
    )
    feature_gains_df = matched_df.where("step = first").selectExpr(
        "word", "known", "inline(gains)"
    )
    word_gains_df = feature_gains_df.groupBy("word", "language").agg(
        F.expr("sum(double(gain) / known) AS gain")
    )
    scored_df = lookup(
        words_df, word_gains_df.groupBy("word").agg(gains_agg), "word", "left"
    )
    totals_df = (
        scored_df.selectExpr("digest", "n", "posexplode_outer(gains)")
        .groupBy("digest", "col.language")
        .agg(
            F.expr("sum(n * col.gain) AS total"),
            F.expr("sum(if(pos > 0, 0, n)) AS words"),
        )
    )
    text_scores_df = totals_df.groupBy("digest").agg(
        F.expr("max_by(language, struct(total, -language)) AS language"),
        F.expr("sort_array(collect_list(total), false) AS totals"),
        F.expr("sum(words) AS words"),
        F.expr("sum(words) FILTER (WHERE total IS NOT NULL) AS scored"),
    )
    padded_totals = (
        f"concat(totals, array_repeat(0D, {len(model.languages)} - size(totals)))"
    )
    odds_sum = f"aggregate({padded_totals}, 0D, (odds, total) -> odds + exp((total - get(totals, 0)) / sqrt(words)))"
    return text_scores_df.selectExpr(
        "digest", "language", f"scored / words / {odds_sum} AS score"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in slice_batches(batches, "data"):
        for words in Words.in_parts(batch["data"].to_pylist()):
            word_ids, positions = words.distinct()
            text_idx, word_ids, counts = count_distinct_pairs(words.text, word_ids)
            yield [
                batch["digest"].take(text_idx),
                pa.array(words.spellings(positions), pa.binary()).take(word_ids),
                counts,
            ]


def _extract_features(
    longest_ngram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in slice_batches(batches, "spelling"):
        words = Words(batch["spelling"].to_pylist())
        for step, length in enumerate(_backoff_order(longest_ngram)):
            word_idx, features = words.ngrams(np.arange(len(words.hash)), length)
            yield [
                batch["word"].take(words.text[word_idx]),
                np.full(len(word_idx), step),
                features,
            ]


def _count_features(
    longest_ngram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in slice_batches(batches, "data"):
        for language in pc.unique(batch["language"]):
            for words in Words.in_parts(
                batch["data"].filter(pc.equal(batch["language"], language)).to_pylist()
            ):
                word_ids, positions = words.distinct()
                word_counts = np.bincount(word_ids)
                for length in range(longest_ngram + 1):
                    word_idx, hashes = words.ngrams(positions, length)
                    codes, features = pd.factorize(hashes)
                    totals = np.bincount(codes, word_counts[word_idx]).astype(np.int64)
                    yield [
                        pa.repeat(language, len(features)),
                        np.full(len(features), length),
                        features,
                        totals,
                    ]


def _predict(
    model: Broadcast, texts: list[bytes], with_letters: list[bool | None]
) -> list[tuple]:
    predictions = model.value.predict(texts)
    return [
        prediction if has_letters else (UNDETERMINED, 0.0)
        for prediction, has_letters in zip(predictions, with_letters)
    ]
