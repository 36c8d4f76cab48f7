"""Remove long word spans that also occur earlier in the corpus, using suffix automata built over reference shards.

The corpus is matched against itself. Streaming all of it through every shard would be quadratic, so passages are routed:

1. The anchor (minimizer) of a window of `min_words` words is the minimum hash of its shorter n-grams, so equal windows
   have equal anchors. A segment is a run of windows with the same anchor. Segments with a unique anchor are dropped.
2. Segments that could match are assigned the same bucket (the `home` column), derived from the position of the earliest
   one. Adjacent segments in a bucket are merged back into passages, so a duplicated page stays in one piece.
3. Buckets are partitioned into reference shards of bounded size, and tasks build each shard's automaton. Hot buckets
   get separate shards whose automata are broadcast, so the most widely shared passages are never shuffled.
4. Passages are streamed through their bucket's automaton. Only its matching statistics determine what is removed.
"""

from __future__ import annotations

import math
import pickle
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starmart.llm.arrays import (
    SpanHasher,
    sizes_to_offsets,
    expand_ranges,
    find_run_starts,
)
from starmart.llm.frames import (
    ROW_KEY,
    as_bytes,
    map_batches,
    map_groups,
    make_text_udf,
    row_key_columns,
    settle,
    slice_batches,
    join_texts_by_row_key,
    with_sparse_lookup,
)
from starmart.llm.suffix_automaton import SuffixAutomaton
from starmart.operators.joins import lookup
from starmart.operators.rows import among

_BUCKET_WORDS = 1024
_CORPUS_POSITION_SQL = "id IS NULL AS unnamed, id, text_hash, first"
_IS_SPACE = np.array([bytes([code]).isspace() for code in range(256)])


@dataclass(frozen=True)
class ReferenceShardConfig:
    """Partitioning settings. None of them affect the result.

    Each shard indexes about `shard_bytes` of text. An automaton has at most two states and three transitions per word.
    Broadcast automata index at most `broadcast_bytes` in total: the most duplicated text, or all of a small corpus.
    Other shards are sent only to the tasks that stream their passages, about `lane_bytes` of passages per task. They
    are sent as text, which is several times smaller than the automaton.
    An anchor with more than `crowd` distinct segments is treated as skewed, and its windows are routed individually.
    """

    shard_bytes: int = 1 << 17
    broadcast_bytes: int = 4 << 20
    lane_bytes: int = 4 << 20
    crowd: int = 16


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 20,
    shards: ReferenceShardConfig = ReferenceShardConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every span of at least `min_words` words that also starts earlier in the corpus.

    Adds `n_words`, `n_words_removed` and `removed_spans` (maximal runs of removed words, as `start` and `end`). Words
    are split on ASCII whitespace and compared bytewise. A span's trailing whitespace is removed with it; all other
    formatting is preserved. "Earlier" means in a document with a lower id (nulls last, ties broken by text hash), or at
    a lower offset in the same document, where the two occurrences may overlap. Spans are matched against the original
    input and never cross document boundaries.

    Null and empty texts are unchanged and have zero words. Rows with the same id and text count as one document and
    all get the same result. Texts are never truncated. Input columns named like an added column are overwritten, other
    columns pass through, and empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("A span has at least one word")
    row_key = row_key_columns(id_col, text_col)
    texts = docs.select(*row_key.values(), id_col, as_bytes(text_col)).toDF(
        *ROW_KEY, "id", "data"
    )
    doc_schema = f"id {texts.schema['id'].dataType.simpleString()}, text_hash long"

    schema = f"{doc_schema}, first int, end int, anchor long, content long"
    segments = settle(
        map_batches(
            texts.drop("id_hash"), partial(_split_into_segments, min_words), schema
        ),
        "segments",
    )
    routes = _group_by_document(
        _route_segments(segments, shards.crowd),
        "crowded",
        "home",
        "streamed",
        "first",
        "end",
    )
    routed = join_texts_by_row_key(texts, settle(routes, "routes"))
    schema = "first int, home long, streamed int, words binary"
    passages = settle(
        map_batches(
            routed, partial(_extract_passages, min_words), f"{doc_schema}, {schema}"
        ),
        "passages",
    )
    matches = _find_matches(
        passages, min_words, shards, f"{doc_schema}, start long, end long"
    )
    removals = settle(_group_by_document(matches, "start", "end"), "removals")

    schema = "data binary, n_words long, n_words_removed long, removed_spans array<struct<start long, end long>>"
    remove_words_udf = make_text_udf(docs.sparkSession, _remove_words, schema)

    def build_output_struct(match: Column) -> Column:
        result = remove_words_udf(as_bytes(text_col), match["listed"])
        text = F.coalesce(result["data"].cast("string"), F.col(text_col)).alias(
            text_col
        )
        return F.struct(
            text,
            *(
                result[name].alias(name)
                for name in ("n_words", "n_words_removed", "removed_spans")
            ),
        )

    return with_sparse_lookup(docs, row_key, removals, build_output_struct)


def _group_by_document(df: DataFrame, *value_cols: str) -> DataFrame:
    return df.groupBy(F.xxhash64("id").alias("id_hash"), "text_hash").agg(
        F.collect_set(F.array(*value_cols)).alias("listed")
    )


def _route_segments(segments: DataFrame, crowd: int) -> DataFrame:
    """Assign each candidate segment a bucket (`home`) in which it is either `streamed` (1) or indexed (0).

    A duplicate segment only needs to be compared with the first occurrence of its content. Each first occurrence is
    compared with all earlier distinct contents under the same anchor. A bucket's index therefore does not grow with
    the number of duplicates.
    """

    def bucket_sql(position_col: str) -> str:
        return f"xxhash64({position_col}.id, {position_col}.text_hash, {position_col}.first div {_BUCKET_WORDS}) AS home"

    repeated_anchors = (
        segments.groupBy("anchor").count().filter("count > 1").drop("count")
    )
    candidates = lookup(segments, repeated_anchors, "anchor").selectExpr(
        "anchor", "content", f"struct({_CORPUS_POSITION_SQL}, end) AS place"
    )
    candidates = settle(candidates, "shared")
    content_stats = candidates.groupBy("anchor", "content").agg(
        F.min("place").alias("own"), F.count("*").alias("n")
    )
    content_stats = settle(content_stats, "contents")
    anchor_stats = content_stats.groupBy("anchor").agg(
        F.min("own"), F.max("own"), F.count("*")
    )
    anchor_stats = anchor_stats.toDF("anchor", "origin", "last", "variants")
    duplicate_routes = lookup(
        candidates, content_stats.filter("n > 1"), ["anchor", "content"]
    ).selectExpr(
        "place.*", "0 AS crowded", bucket_sql("own"), "int(place != own) AS streamed"
    )
    variant_routes = lookup(
        content_stats, anchor_stats.filter("variants > 1"), "anchor"
    ).selectExpr(
        "own.*",
        f"int(variants > {crowd})",
        bucket_sql("origin"),
        "explode(sequence(int(own = last), int(own != origin)))",
    )
    return duplicate_routes.union(variant_routes)


def _find_matches(
    passages: DataFrame, min_words: int, shards: ReferenceShardConfig, fields: str
) -> DataFrame:
    """Build automata from the indexed passages and return the streamed passages' matches of at least `min_words`."""
    indexed = passages.filter("streamed = 0").groupBy("home", "words")
    reference = settle(
        indexed.agg(F.expr(f"min(struct({_CORPUS_POSITION_SQL})) AS at")).select(
            "home", "at.*", "words"
        ),
        "reference",
    )
    salt = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    streamed = passages.filter("streamed = 1").withColumn("lane", salt).drop("streamed")
    hot_buckets, hot_bytes, cold_bytes = _select_hot_buckets(
        reference, streamed, shards.broadcast_bytes
    )

    def assign_shards(join_type: str, total_bytes: int) -> Iterator[DataFrame]:
        shard = F.pmod("home", math.ceil(total_bytes / shards.shard_bytes) or 1)
        for df in (reference, streamed):
            yield df.join(F.broadcast(hot_buckets), "home", join_type).withColumn(
                "shard", shard
            ).drop("home")

    hot_matches = _match_with_broadcast_automata(
        *assign_shards("left_semi", hot_bytes), min_words, fields
    )
    if not cold_bytes:
        return hot_matches
    return hot_matches.union(
        _in_lanes(
            *assign_shards("left_anti", cold_bytes),
            min_words,
            shards.lane_bytes,
            fields,
        )
    )


def _select_hot_buckets(
    reference: DataFrame, streamed: DataFrame, max_bytes: int
) -> tuple[DataFrame, int, int]:
    """Return the buckets with the highest streamed-to-indexed ratio, their indexed bytes, and those of the rest.

    Hot buckets index at most `max_bytes` in total and at least one window each, which also bounds their count. They
    are selected from a log-scale histogram of the ratio (four levels per doubling), so only a few hundred totals are
    collected and the buckets are never sorted.
    """
    sizes = reference.selectExpr("home", "length(words) AS size", "0 AS load")
    buckets = sizes.union(streamed.selectExpr("home", "0", "length(words)")).groupBy(
        "home"
    )
    level = F.expr("floor(4 * (log2(sum(load) + 1) - log2(sum(size)))) AS level")
    buckets = settle(
        buckets.agg(F.sum("size").alias("size"), level).filter("size > 0"), "homes"
    )
    histogram = sorted(buckets.groupBy("level").sum("size").collect(), reverse=True)
    cumulative_bytes = [0, *accumulate(size for _, size in histogram)]
    n_hot_levels = bisect_right(cumulative_bytes, max_bytes) - 1
    hot_buckets = buckets.filter(
        among("level", [row.level for row in histogram[:n_hot_levels]])
    ).select("home")
    return (
        hot_buckets,
        cumulative_bytes[n_hot_levels],
        cumulative_bytes[-1] - cumulative_bytes[n_hot_levels],
    )


def _match_with_broadcast_automata(
    reference: DataFrame, streamed: DataFrame, min_words: int, fields: str
) -> DataFrame:
    """Match against broadcast automata to avoid shuffling the streamed passages."""
    automata = map_groups(
        _build_automaton, "shard long, automaton binary", ["shard"], reference
    )
    broadcast_automata = reference.sparkSession.sparkContext.broadcast(
        dict(automata.collect())
    )
    by_shard = streamed.drop("lane").sortWithinPartitions("shard")
    return map_batches(
        by_shard, partial(_match_partition, broadcast_automata, min_words), fields
    )


def _in_lanes(
    reference: DataFrame,
    streamed: DataFrame,
    min_words: int,
    lane_bytes: int,
    fields: str,
) -> DataFrame:
    """Match with a salted cogroup, replicating each shard once per `lane_bytes` of its streamed passages."""
    n_salts = F.ceil(F.sum(F.length("words")) / lane_bytes).alias("lanes")
    salt_counts = settle(streamed.groupBy("shard").agg(n_salts), "lanes")
    salted = lookup(streamed, salt_counts, "shard").withColumn(
        "lane", F.pmod("lane", "lanes")
    )
    replicated = reference.join(salt_counts, "shard").selectExpr(
        *reference.columns, "explode(sequence(0, lanes - 1)) AS lane"
    )
    return map_groups(
        partial(_match_cogroup, min_words),
        fields,
        ["shard", "lane"],
        salted,
        replicated,
    )


class _ReferenceShard:
    """A shard's document keys in corpus order and the suffix automaton of their passages."""

    def __init__(self, passages: pa.Table) -> None:
        rows = sorted(_iter_passage_rows(passages))
        self._documents = list(dict.fromkeys(doc_key for doc_key, _, _ in rows))
        self._automaton = SuffixAutomaton(
            (self._place(*start), text.split()) for *start, text in rows
        )

    def packed(self) -> bytes:
        return zlib.compress(pickle.dumps(self), 1)

    @staticmethod
    def unpacked(payload: bytes) -> _ReferenceShard:
        return pickle.loads(zlib.decompress(payload))

    def matches(self, passages: pa.Table | pa.RecordBatch, min_words: int) -> list:
        """Return the document, start and end of each run of words covered by matches of at least `min_words`."""
        spans = []
        for doc_key, first, text in sorted(_iter_passage_rows(passages)):
            match_lengths = self._automaton.matching_statistics(
                text.split(), self._place(doc_key, first)
            )
            for end, (length, next_length) in enumerate(
                pairwise(chain(match_lengths, [0])), first + 1
            ):
                if next_length <= length >= min_words:
                    span_start, span_end = end - length, end
                    while (
                        spans
                        and spans[-1][:2] == doc_key[1:]
                        and span_start <= spans[-1][3]
                        and spans[-1][2] <= span_end
                    ):
                        *_, prev_start, prev_end = spans.pop()
                        span_start = min(span_start, prev_start)
                        span_end = max(span_end, prev_end)
                    spans.append((*doc_key[1:], span_start, span_end))
        return list(zip(*spans)) or [[]] * 4

    def _place(self, doc_key: tuple, word_index: int) -> int:
        """Encode a corpus position as a sortable integer. A document not in the shard ranks between its neighbors."""
        return (
            bisect_left(self._documents, doc_key)
            + bisect_right(self._documents, doc_key)
            << 32
            | word_index
        )


def _iter_passage_rows(
    passages: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[tuple, int, bytes]]:
    columns = (
        passages[name].to_pylist() for name in ("id", "text_hash", "first", "words")
    )
    return (
        ((doc_id is None, doc_id, text_hash), first, text)
        for doc_id, text_hash, first, text in zip(*columns)
    )


def _build_automaton(passages: pa.Table) -> list:
    return [[passages["shard"][0].as_py()], [_ReferenceShard(passages).packed()]]


def _match_partition(
    automata: Broadcast, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    load_shard = lru_cache(maxsize=1)(
        lambda shard_id: _ReferenceShard.unpacked(automata.value[shard_id])
    )
    for batch in batches:
        for start, end in pairwise(
            [*find_run_starts(batch["shard"].to_numpy()), len(batch)]
        ):
            yield load_shard(batch["shard"][start].as_py()).matches(
                batch[start:end], min_words
            )


def _match_cogroup(min_words: int, streamed: pa.Table, indexed: pa.Table) -> list:
    return _ReferenceShard(indexed).matches(streamed, min_words)


def _split_into_segments(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield each segment's document, window range (`first` inclusive, `end` exclusive), anchor and content hash."""
    ngram_size = math.ceil(0.4 * min_words)
    for batch in slice_batches(batches, "data"):
        word_hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in batch["data"].to_pylist()
        ]
        offsets = sizes_to_offsets([len(doc_hashes) for doc_hashes in word_hashes])
        rows, windows = expand_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - min_words + 1, 0)
        )
        if not len(windows):
            continue
        hasher = SpanHasher(np.concatenate(word_hashes))
        n_ngrams = offsets[-1] - ngram_size + 1
        anchors, positions = _sliding_minima(
            hasher(slice(0, n_ngrams), slice(ngram_size, n_ngrams + ngram_size)),
            min_words - ngram_size + 1,
        )
        run_starts = find_run_starts(positions[windows])
        starts = windows[run_starts]
        sizes = np.diff(run_starts, append=len(windows))
        rows = rows[run_starts]
        first_windows = starts - offsets[rows]
        content_hashes = hasher(starts, starts + sizes + min_words - 1)
        doc_columns = batch.select(["id", "text_hash"]).take(rows).columns
        yield [
            *doc_columns,
            first_windows,
            first_windows + sizes,
            anchors[starts],
            content_hashes,
        ]


def _sliding_minima(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum of each sliding window of `width` values and the index of its first occurrence."""
    positions, covered = np.arange(len(values)), 1
    while step := min(covered, width - covered):
        right_is_smaller = values[step:] < values[:-step]
        values, positions = (
            np.where(right_is_smaller, column[step:], column[:-step])
            for column in (values, positions)
        )
        covered += step
    return values, positions


def _extract_passages(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in slice_batches(batches, "data"):
        routes = batch["listed"].flatten().flatten().to_numpy().reshape(-1, 5)
        routes = np.column_stack([pc.list_parent_indices(batch["listed"]), routes])
        *route_keys, firsts, ends = routes[np.lexsort(routes.T[::-1])].T
        # Merge segments whose words overlap to save space, except under skewed anchors, which are routed per window.
        has_gap = firsts > np.roll(ends, 1) + np.where(route_keys[1], 0, min_words)
        run_starts = find_run_starts(*route_keys, np.cumsum(has_gap))
        merged = np.column_stack(
            [
                *(column[run_starts] for column in (*route_keys, firsts)),
                np.maximum.reduceat(ends, run_starts),
            ]
        )
        doc_ids, text_hashes, texts = (
            batch[name].to_pylist() for name in ("id", "text_hash", "data")
        )
        words = [text.split() for text in texts]
        passages = []
        for row, is_skewed, bucket, streamed, first, end in merged.tolist():
            for start, stop in (
                pairwise(range(first, end + 1)) if is_skewed else [(first, end)]
            ):
                passage = b" ".join(words[row][start : stop + min_words - 1])
                target_bucket = xxh3_64_intdigest(passage) >> 1 if is_skewed else bucket
                passages.append(
                    (
                        doc_ids[row],
                        text_hashes[row],
                        start,
                        target_bucket,
                        streamed,
                        passage,
                    )
                )
        yield list(zip(*passages))


def _remove_words(texts: list[bytes], matches: list[list | None]) -> list[tuple]:
    """Remove the matched spans from each text. Unchanged texts are returned as None to avoid sending them back."""
    return [
        (
            _remove_matched_spans(text, spans)
            if spans
            else (None, len(text.split()), 0, [])
        )
        for text, spans in zip(texts, matches)
    ]


def _remove_matched_spans(text: bytes, matches: list[list[int]]) -> tuple:
    spans: list[tuple[int, int]] = []
    for start, end in sorted(matches):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [0, *word_starts[list(chain(*spans))], len(text)]
    cleaned_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        cleaned_text,
        len(word_starts) - 1,
        sum(end - start for start, end in spans),
        spans,
    )
