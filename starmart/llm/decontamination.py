"""Detect benchmark contamination in training documents.

Every document passage is run as a query against a BM25 index of the benchmark items. Each item's threshold is a lower
bound on the score of any leak of that item. Candidates that reach their threshold are then verified by n-gram matching.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import HASH_BASE, sizes_to_offsets, expand_ranges
from starmart.llm.bm25 import Bm25Index, compute_score_contributions
from starmart.llm.frames import (
    as_bytes,
    make_text_udf,
    settle,
    with_struct_fields,
    with_lookup,
)
from starmart.llm.words import Words
from starmart.operators.rows import union_all

_MIN_STRIDE = 128


@dataclass(frozen=True)
class LeakCriteria:
    """Criteria for classifying a passage as a leak of a benchmark item.

    A template, such as a shared instruction, consists of n-grams of `template_words` words that occur in more than
    `max_sharing` distinct items. An item's other words are its content words. In scripts written without spaces, each
    character counts as half a word.

    Any item is leaked if its full question is followed by its full answer within `max_gap` words. Items with fewer than
    `min_item_words` content words require this exact match, and items without an answer must match the entire text.

    Other items are also leaked by a match of `words_alone` consecutive words that are mostly content words, or by
    overlap. The overlap of a question or answer is the fraction of its content words (or of all its words, if it has
    none) covered by n-grams of `ngram` words that also occur in the passage. Both parts must reach `min_overlap`,
    though one is enough if it covers at least `words_alone` content words.

    A candidate is verified once its normalized BM25 score reaches `min_score`. The threshold is lowered for items
    whose leaks can score less.
    """

    min_score: float = 0.45
    ngram: int = 3
    min_overlap: float = 0.6
    words_alone: int = 13
    min_item_words: int = 5
    max_gap: int = 3
    template_words: int = 5
    max_sharing: int = 8


class _BenchmarkItem:
    """A tokenized item. `word_weights` gives each word's count weight, and `is_content` marks non-template words."""

    def __init__(
        self,
        name: object,
        words: np.ndarray,
        question_length: int,
        word_weights: np.ndarray,
        is_content: np.ndarray,
        criteria: LeakCriteria,
    ) -> None:
        self.item_id = name
        self.words = words
        self._rule = criteria
        self.parts = [slice(0, question_length), slice(question_length, len(words))]
        self.indexed = is_content if is_content.any() else ~is_content
        self._own = word_weights * is_content
        self._weights = [
            self._own[part] if is_content[part].any() else word_weights[part]
            for part in self.parts
        ]
        self._only_whole = self._own.sum() < max(
            criteria.min_item_words, 1
        ) or question_length == len(words)
        cum_words, cum_content = (
            np.append(0, np.cumsum(weights)) for weights in (word_weights, self._own)
        )
        ends = np.searchsorted(cum_words, cum_words + criteria.words_alone)
        starts = np.flatnonzero(ends <= len(words))
        self._run_starts = starts[
            2 * (cum_content[ends[starts]] - cum_content[starts]) > criteria.words_alone
        ]
        self._run_ends = ends[self._run_starts]

    def threshold(self, indexed_contributions: np.ndarray) -> float:
        """Return a lower bound on the score of any leak, given the score contribution of each indexed position."""
        if self._only_whole:
            return 1.0
        contributions = np.zeros(len(self.words))
        contributions[self.indexed] = indexed_contributions
        cum_scores = np.append(0, np.cumsum(contributions))
        bounds = [
            (cum_scores[self._run_ends] - cum_scores[self._run_starts]).min(
                initial=self._rule.min_score
            )
        ]
        combined_bound = 0
        for part in self.parts:
            is_content = self._own[part] > 0
            weights, costs = (
                self._own[part][is_content],
                contributions[part][is_content],
            )
            min_cost_curve = [
                np.append(0, np.cumsum(column[np.argsort(costs / weights)]))
                for column in (weights, costs)
            ]
            required_weight = self._rule.min_overlap * weights.sum()
            combined_bound += np.interp(required_weight, *min_cost_curve)
            bounds.append(
                np.interp(
                    max(required_weight, self._rule.words_alone),
                    *min_cost_curve,
                    right=1.0,
                )
            )
        return min(*bounds, combined_bound)

    def overlaps_if_leaked(
        self, passage: np.ndarray, text_word_count: int
    ) -> list[float] | None:
        criteria = self._rule
        passage_bytes = passage.tobytes()
        if self._only_whole:
            return (
                [1.0, 1.0]
                if self._stands_whole(passage_bytes, text_word_count)
                else None
            )
        masks = [
            _shared_ngram_mask(self.words[part], passage, criteria.ngram)
            for part in self.parts
        ]
        overlaps = [
            float(weights @ mask / weights.sum())
            for weights, mask in zip(self._weights, masks)
        ]
        counts = (self._own[part] @ mask for part, mask in zip(self.parts, masks))
        matched_counts = [
            count
            for count, overlap in zip(counts, overlaps)
            if overlap >= criteria.min_overlap
        ]
        if (
            len(matched_counts) == len(self.parts)
            or sum(matched_counts) >= criteria.words_alone
        ):
            return overlaps
        is_candidate = _shared_ngram_mask(self.words, passage, criteria.words_alone)[
            self._run_starts
        ]
        spans = zip(self._run_starts[is_candidate], self._run_ends[is_candidate])
        return (
            overlaps
            if any(
                self.words[start:end].tobytes() in passage_bytes for start, end in spans
            )
            else None
        )

    def _stands_whole(self, passage: bytes, text_word_count: int) -> bool:
        question, answer = (self.words[part].tobytes() for part in self.parts)
        window_size = self._rule.max_gap * self.words.itemsize + len(answer)
        end = 0
        while (start := passage.find(question, max(end - len(question) + 1, 0))) >= 0:
            end = start + len(question)
            if answer in passage[end : end + window_size]:
                return bool(answer) or text_word_count == len(self.words)
        return False


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    words_per_index: int = 1_000_000,
    text_col: str = "text",
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array of (`item_id`, `score`, `question_overlap`, `answer_overlap`).

    `benchmark` must have `item_id`, `question` and `answer` columns. If the question or answer has no words, the last
    third of the other is used as the answer. Case, punctuation and whitespace are ignored. Each index shard holds about
    `words_per_index` words, which bounds the broadcast size. Larger benchmarks need one scan of `docs` per shard, plus
    a join.

    Null and empty texts are not contaminated, and long texts are never truncated. Rows are evaluated independently, so
    duplicates get identical results. If passages tie on score for an item, the one with the highest overlap is
    reported. Duplicate items count once, and items with no words never match. Existing `contaminated` and `leaks`
    columns are overwritten. Either input may be empty.
    """
    spark = docs.sparkSession
    text_bytes = as_bytes(text_col)
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    leaks_type = f"array<struct<item_id {id_type}, score double, question_overlap double, answer_overlap double>>"
    no_leaks = F.array().cast(leaks_type)
    shards = map(
        spark.sparkContext.broadcast,
        _build_index_shards(benchmark, criteria, words_per_index),
    )
    leak_cols = [
        make_text_udf(spark, partial(_search_indexes, shard), f"leaks {leaks_type}")(
            text_bytes
        )["leaks"]
        for shard in shards
    ]

    def build_result(leaks: Column) -> Column:
        return F.struct(
            F.sort_array(leaks).alias("leaks"),
            (F.size(leaks) > 0).alias("contaminated"),
        )

    if len(leak_cols) <= 1:
        return with_struct_fields(
            docs, build_result(leak_cols[0] if leak_cols else no_leaks)
        )
    digest = F.sha2(text_bytes, 256)
    shard_results = [
        settle(docs.select(digest.alias("digest"), F.explode(leaks)), "leaks")
        for leaks in leak_cols
    ]
    leaks_by_digest = (
        union_all(shard_results)
        .groupBy("digest")
        .agg(F.collect_set("col").alias("leaks"))
    )
    return with_lookup(
        docs,
        {"digest": digest},
        leaks_by_digest,
        lambda match: build_result(F.coalesce(match["leaks"], no_leaks)),
    )


class _PassageIndex:
    """Index of items at most half a `stride` long, searched with a sliding window of passages.

    Passages are two strides long, so any leak fits in one passage along with the text that interrupts it.

    Only content words are indexed, so templates retrieve nothing. Only words in an n-gram shared with some item can
    contribute to a leak, so queries are limited to those words. This prevents incidental matches from reaching low
    thresholds. The reported score is computed over the full passage.
    """

    def __init__(
        self,
        stride: int,
        items: list[_BenchmarkItem],
        idf: pd.Series,
        mean_length: float,
        criteria: LeakCriteria,
    ) -> None:
        self._stride, self._items = stride, items
        words = [item.words[item.indexed] for item in items]
        self._shares = compute_score_contributions(words, idf, mean_length)
        thresholds = [
            item.threshold(contributions)
            for contributions, item in zip(self._shares, items)
        ]
        self._index = Bm25Index(words, idf, mean_length, np.array(thresholds))
        ngrams_by_length = defaultdict(list)
        for item in items:
            for part in (item.words, *(item.words[part] for part in item.parts)):
                if length := min(criteria.ngram, criteria.words_alone, len(part)):
                    ngrams_by_length[length].append(_hash_ngrams(part, length))
        self._runs = {
            length: pd.Index(np.unique(np.concatenate(hashes)))
            for length, hashes in ngrams_by_length.items()
        }

    def leaks(self, words: list[np.ndarray]) -> Iterator[tuple[int, tuple]]:
        """Yield (text index, best match) for each item leaked in a text. `words` has one array of hashes per text."""
        stride = self._stride
        word_counts = np.array([len(text_words) for text_words in words])
        text_ids, positions = expand_ranges(np.zeros_like(word_counts), word_counts)
        flat_words = np.concatenate(words)
        shared_idx = np.flatnonzero(
            np.any(
                [
                    _known_ngram_mask(flat_words, ngrams, length)
                    for length, ngrams in self._runs.items()
                ],
                axis=0,
            )
        )
        term_rows = self._index.postings.rows(flat_words[shared_idx])
        indexed_idx = shared_idx[term_rows >= 0]
        text_ids = text_ids[indexed_idx]
        windows = positions[indexed_idx] // stride
        term_rows = term_rows[term_rows >= 0]
        passage_offsets = sizes_to_offsets(word_counts // stride + 1)
        passage_ids = passage_offsets[text_ids] + windows
        queries = np.concatenate(
            [passage_ids, passage_ids[windows > 0] - 1]
        ), np.concatenate([term_rows, term_rows[windows > 0]])

        best_matches: dict[tuple[int, int], tuple] = {}
        for passage_id, item_idx, _ in self._index.search(*queries, 1.0):
            text_id, item = (
                int(np.searchsorted(passage_offsets, passage_id, "right")) - 1,
                self._items[item_idx],
            )
            window = passage_id - passage_offsets[text_id]
            passage = words[text_id][window * stride : (window + 2) * stride]
            if overlaps := item.overlaps_if_leaked(passage, word_counts[text_id]):
                score = float(
                    self._shares[item_idx][
                        np.isin(item.words[item.indexed], passage)
                    ].sum()
                )
                best_matches[text_id, item_idx] = max(
                    best_matches.get((text_id, item_idx), ()),
                    (round(score, 9), *overlaps),
                )
        return (
            (text_id, (self._items[item_idx].item_id, *match))
            for (text_id, item_idx), match in best_matches.items()
        )


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes = hashes * np.uint64(HASH_BASE) + words[
            offset : offset + len(hashes)
        ].view(np.uint64)
    return hashes.view(np.int64)


def _known_ngram_mask(
    words: np.ndarray, known_ngrams: pd.Index, length: int
) -> np.ndarray:
    """Return a mask of the words covered by any of `known_ngrams`, which are `length` words long."""
    mask = np.zeros(len(words), bool)
    mask[
        np.flatnonzero(known_ngrams.get_indexer(_hash_ngrams(words, length)) >= 0)[
            :, None
        ]
        + np.arange(length)
    ] = True
    return mask


def _shared_ngram_mask(
    words: np.ndarray, passage: np.ndarray, length: int
) -> np.ndarray:
    length = min(length, len(words))
    return _known_ngram_mask(
        words, pd.Index(pd.unique(_hash_ngrams(passage, length))), length
    )


def _build_index_shards(
    benchmark: DataFrame, criteria: LeakCriteria, words_per_index: int
) -> Iterator[list[_PassageIndex]]:
    schema = (
        "words array<long>, single array<boolean>, runs array<long>, question_words int"
    )
    tokenize = make_text_udf(
        benchmark.sparkSession,
        partial(_tokenize_items, criteria.template_words),
        schema,
    )
    items = benchmark.select(
        "item_id", tokenize(as_bytes("question"), as_bytes("answer")).alias("split")
    )
    items = settle(items.select("item_id", "split.*").distinct(), "items").where(
        F.size("words") > 0
    )
    num_items, total_words = items.selectExpr(
        "count(*)", "coalesce(sum(size(words)), 0)"
    ).first()
    num_shards = math.ceil(total_words / words_per_index)
    items = items.withColumn(
        "shard", F.pmod(F.xxhash64("item_id", "words"), num_shards)
    )
    grouped_by_word = items.selectExpr(
        "explode(array_distinct(words)) AS word", "shard"
    ).groupBy("word")
    idf = F.expr(f"ln(1 + ({num_items} - count(*) + 0.5D) / (count(*) + 0.5D)) AS idf")
    word_stats = grouped_by_word.agg(idf, F.collect_set("shard").alias("shards"))
    ngrams = items.selectExpr(
        "explode(runs) AS run", "xxhash64(words) AS wording", "shard"
    )
    common_ngrams = (
        ngrams.groupBy("run")
        .agg(F.count_distinct("wording").alias("n"))
        .where(F.col("n") > criteria.max_sharing)
    )
    for shard in range(num_shards):
        shard_idf = (
            word_stats.where(F.array_contains("shards", shard))
            .select("word", "idf")
            .toArrow()
        )
        idf_by_word = pd.Series(
            shard_idf["idf"].to_numpy(), shard_idf["word"].to_numpy()
        )
        templates = common_ngrams.join(
            ngrams.where(F.col("shard") == shard).select("run").distinct(), "run"
        )
        templates = pd.Index(templates.toArrow()["run"].to_numpy())
        items_by_stride = defaultdict(list)
        for row in items.where(F.col("shard") == shard).drop("runs").collect():
            words = np.array(row.words)
            word_weights = np.where(row.single, 0.5, 1)
            is_content = ~_known_ngram_mask(words, templates, criteria.template_words)
            stride = max(_MIN_STRIDE, 2 << (len(words) - 1).bit_length())
            items_by_stride[stride].append(
                _BenchmarkItem(
                    row.item_id,
                    words,
                    row.question_words,
                    word_weights,
                    is_content,
                    criteria,
                )
            )
        yield [
            _PassageIndex(stride, group, idf_by_word, total_words / num_items, criteria)
            for stride, group in items_by_stride.items()
        ]


def _tokenize_items(
    template_words: int, questions: list[bytes], answers: list[bytes]
) -> list[tuple]:
    words = Words(
        [text for item in zip(questions, answers) for text in item],
        digits=True,
        by_character=True,
    )
    starts, answer_starts, ends = (
        words.offsets[:-1:2],
        words.offsets[1::2],
        words.offsets[2::2],
    )
    answer_starts = np.where(
        (starts < answer_starts) & (answer_starts < ends),
        answer_starts,
        ends - (ends - starts) // 3,
    )
    return [
        (
            words.hash[span],
            words.single[span],
            _hash_ngrams(words.hash[span], template_words),
            answer_start - span.start,
        )
        for span, answer_start in zip(map(slice, starts, ends), answer_starts)
    ]


def _search_indexes(indexes: Broadcast, texts: list[bytes]) -> list[tuple]:
    parts = Words.in_parts(texts, digits=True, by_character=True)
    words = [
        np.concatenate(chunks)
        for chunks in zip(*(np.split(part.hash, part.offsets[1:-1]) for part in parts))
    ]
    results: list[tuple] = [([],) for _ in texts]
    for index in indexes.value:
        for text_id, leak in index.leaks(words):
            results[text_id][0].append(leak)
    return results
