"""Near-duplicate detection with 64-bit SimHash fingerprints, joined on single-wildcard variants of their segments."""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.frames import (
    ROW_KEY,
    as_bytes,
    unique_column_name,
    make_text_udf,
    row_key_columns,
    settle,
    with_lookup,
)
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_MAX_DISTANCE = 4


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    skew_threshold: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each document's `fingerprint` (a long) and `component_id`, the lowest id in its connected component.

    Two documents are linked if the Hamming distance between their fingerprints is at most `max_distance`. All such
    pairs are found; `skew_threshold` only affects the join strategy (see `find_close_pairs`).

    Null, empty and blank texts have a fingerprint of zero and are linked like any other. Texts are never truncated.
    Duplicate rows and rows that share an id are each matched on their own text. Null ids never label a component, so
    a component with only null ids has a null `component_id`. Existing `fingerprint` and `component_id` columns are
    replaced, and empty input produces an empty result.
    """
    clusters = _cluster_documents(
        docs, shingle_words, max_distance, skew_threshold, id_col, text_col
    )
    components = clusters.select(
        *ROW_KEY, "fingerprint", F.col("leader.id").alias("component_id")
    )
    return with_lookup(
        docs, row_key_columns(id_col, text_col), components, lambda match: match
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    skew_threshold: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per `find_near_duplicates` component, preserving the input columns.

    Keeps the row with the lowest id, nulls last. Ties are broken by the text hash, then by the remaining columns.
    """
    clusters = _cluster_documents(
        docs, shingle_words, max_distance, skew_threshold, id_col, text_col
    )
    # List only rows to drop or deduplicate, so the lookup table scales with the duplicates rather than the corpus.
    leader_copies_expr = (
        "if(id <=> leader.id AND text_hash = leader.text_hash, copies, 0) AS copies"
    )
    duplicates = settle(
        clusters.selectExpr(*ROW_KEY, leader_copies_expr).filter("copies != 1"),
        "duplicates",
    )
    join_keys = row_key_columns(id_col, text_col)
    copies_col = unique_column_name(docs, "copies")
    with_counts = with_lookup(
        docs,
        join_keys,
        duplicates,
        lambda match: F.struct(F.nvl(match["copies"], F.lit(1)).alias(copies_col)),
    )
    unique_rows = with_counts.filter(F.col(copies_col) == 1).drop(copies_col)
    if duplicates.filter("copies > 1").isEmpty():
        return unique_rows
    tied_rows = (
        with_counts.filter(F.col(copies_col) > 1)
        .drop(copies_col)
        .select(*join_keys.values(), F.struct("*"))
        .toDF(*ROW_KEY, "row")
    )
    return unique_rows.union(
        tied_rows.groupBy(*ROW_KEY)
        .agg(F.expr("min_by(row, to_json(row)) AS row"))
        .select("row.*")
    )


def compute_fingerprint(data: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed long: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words is
    treated as a single shingle.
    """
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, skew_threshold: int
) -> DataFrame:
    """Return all (`low`, `high`) pairs of distinct `fingerprint` values within Hamming distance `max_distance`.

    A pair may appear more than once.

    Fingerprints are split into `max_distance // 2 + 1` segments, so every close pair has a segment that differs in at
    most one bit. Such segment values are found by an equi-join on their single-wildcard variants, and the candidate
    pairs are then verified on the full fingerprints. When both values are hot keys, each shared by more than
    `skew_threshold` fingerprints, that join would be quadratic, so `_find_pairs_by_midpoint` is used instead.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_DISTANCE}")
    n_segments = max_distance // 2 + 1
    bounds = pairwise(
        _FINGERPRINT_BITS * segment // n_segments for segment in range(n_segments + 1)
    )
    stack_args = ", ".join(
        f"{low}, {high}, fingerprint & {_to_long_literal((1 << high) - (1 << low))}"
        for low, high in bounds
    )
    segments = fingerprints.selectExpr(
        "fingerprint", f"stack({n_segments}, {stack_args}) AS (segment, end, value)"
    )
    value_counts = settle(
        segments.groupBy("segment", "end", "value").count(), "segments"
    )

    equal_pairs = value_counts.filter(
        f"count BETWEEN 2 AND {skew_threshold}"
    ).selectExpr("segment", "value", "value AS other")
    one_bit_pairs = (
        _find_one_bit_pairs(value_counts)
        .filter(f"fewest <= {skew_threshold}")
        .drop("fewest")
    )
    left = lookup(segments, equal_pairs.union(one_bit_pairs), ["segment", "value"])
    right = segments.selectExpr("segment", "value AS other", "fingerprint AS partner")
    candidates = lookup(left, right, ["segment", "other"]).select(
        "fingerprint", "partner"
    )

    hot_keys = value_counts.filter(f"count > {skew_threshold}")
    if not hot_keys.isEmpty():
        hot_fingerprints = (
            lookup(segments, hot_keys, ["segment", "value"])
            .select("fingerprint")
            .distinct()
        )
        candidates = candidates.union(
            _find_pairs_by_midpoint(hot_fingerprints, max_distance)
        )
    verified = candidates.filter(
        f"bit_count(fingerprint ^ partner) BETWEEN 1 AND {max_distance}"
    )
    return verified.selectExpr(
        "least(fingerprint, partner) AS low", "greatest(fingerprint, partner) AS high"
    )


def _find_one_bit_pairs(value_counts: DataFrame) -> DataFrame:
    """Find pairs of segment values that differ in exactly one bit.

    Each variant matches at most two values, with a 0 or a 1 at the wildcard position, so the join has no hot keys.
    """
    wildcards = value_counts.selectExpr(
        "segment", "value", "count", "explode(sequence(segment, end - 1)) AS wildcard"
    )
    variants = wildcards.selectExpr("*", "value & ~shiftleft(1L, wildcard) AS variant")
    bit_set = variants.filter("value != variant").selectExpr(
        "variant", "wildcard", "count AS others"
    )
    bit_unset = variants.filter("value = variant").drop("value")
    return bit_unset.join(bit_set.hint("merge"), ["variant", "wildcard"]).selectExpr(
        "segment",
        "variant AS value",
        "variant | shiftleft(1L, wildcard) AS other",
        "least(count, others) AS fewest",
    )


def _find_pairs_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find candidate pairs by self-joining on midpoints, the values within half of `max_distance` (rounded up) of both.

    Every close pair shares a midpoint. At distance 2, at most 65 fingerprints can share the same join key.
    """
    bit_flips = (
        bits
        for n_bits in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), n_bits)
    )
    masks = ", ".join(
        _to_long_literal(sum(1 << bit for bit in bits)) for bits in bit_flips
    )
    with_masks = fingerprints.selectExpr(
        "fingerprint", f"explode(array({masks})) AS mask"
    )
    midpoints = with_masks.selectExpr("fingerprint ^ mask AS point", "fingerprint")
    return (
        midpoints.join(midpoints.toDF("point", "partner"), "point")
        .filter("fingerprint < partner")
        .drop("point")
    )


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    skew_threshold: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each distinct (id, text) with its row count (`copies`), `fingerprint` and component's `leader`."""
    simhash_udf = make_text_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
    )
    rows = docs.select(
        *row_key_columns(id_col, text_col).values(),
        id_col,
        simhash_udf(as_bytes(text_col))["fingerprint"],
    )
    rows = rows.toDF(*ROW_KEY, "id", "fingerprint")
    rows = settle(
        rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")), "fingerprints"
    )
    fingerprints = rows.groupBy("fingerprint").agg(
        F.expr("min(struct(id IS NULL, id, text_hash)) AS first")
    )
    roots = connected_components(
        find_close_pairs(
            fingerprints.select("fingerprint"), max_distance, skew_threshold
        )
    )
    with_roots = fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    leaders = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    return lookup(
        rows,
        lookup(with_roots, leaders, "root").select("fingerprint", "leader"),
        "fingerprint",
    )


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> list[tuple]:
    return [(compute_fingerprint(data, shingle_words),) for data in texts]


def _to_long_literal(bits: int) -> str:
    return f"({bits - (bits >> 63 << 64)}L)"
