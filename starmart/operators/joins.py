"""Skew-tolerant joins that split a hot key across many tasks.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle and the
skewed side is not the null-supplying side of an outer join. These functions produce plans of that shape. They never
force a broadcast of unbounded size, though Spark may still broadcast a side that it finds small enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNBOUNDED_PARTITIONS = 2**31 - 1
# Packed into arrays, a key and an int take about 15 bytes, a quarter of what a join needs: at most 150 MB in total.
_COMPACTED_KEYS = range(100_000, 10_000_000)
_KEYS_PER_PAGE = 32


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be arbitrarily skewed on the join key, to `table`.

    If `table` was just grouped by the join key, Spark would reuse that partitioning and skip the shuffle, which
    prevents AQE from splitting the skewed partition of `rows`. Coalescing without reducing the partition count moves
    no data, but makes Spark discard the known output partitioning.
    """
    return rows.join(table.coalesce(_UNBOUNDED_PARTITIONS), on, how)


def lookup_member(
    rows: DataFrame, members: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an `inner` or `left` `lookup` in `members`, which has a unique integer `key` and a numeric or boolean value.

    A dimension too large to broadcast row by row may still fit when packed into hash buckets of arrays, which avoids
    shuffling `rows`. Triggers a count of `members` unless automatic broadcasting is disabled.
    """
    broadcast_enabled = not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if (
        not broadcast_enabled
        or (member_count := members.count()) not in _COMPACTED_KEYS
    ):
        return lookup(rows, members, key, how)
    bucket = F.expr(
        f"pmod(xxhash64(bigint({key})), {member_count // _KEYS_PER_PAGE + 1})"
    )
    collected_df = members.groupBy(bucket.alias("_page")).agg(
        F.collect_list(F.struct(*members.columns)).alias("_members")
    )
    buckets_df = collected_df.selectExpr(
        "_page", *(f"_members.{name} AS _each_{name}" for name in members.columns)
    )
    array_index = F.expr(f"int(array_position(_each_{key}, {key})) - 1")
    joined_df = rows.join(
        F.broadcast(buckets_df), bucket == F.col("_page"), "left"
    ).withColumn("_place", array_index)
    value_exprs = (
        f"get(_each_{name}, _place) AS {name}"
        for name in members.columns
        if name != key
    )
    result_df = {"inner": joined_df.filter("_place >= 0"), "left": joined_df}[how]
    return result_df.selectExpr(
        key, *(name for name in rows.columns if name != key), *value_exprs
    )


def join_large(rows: DataFrame, right_df: DataFrame, key: str | list[str]) -> DataFrame:
    """Inner join two large tables with a sort-merge join. Neither is broadcast, and AQE can split skew on either."""
    return lookup(rows, right_df.hint("merge"), key)


def left_join_many(rows: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Left join two tables when either side may be skewed on `key`.

    Unions an inner join, which AQE can split on both sides, with the unmatched rows. Both branches reuse the same
    shuffle of `rows`. An anti join would prevent that reuse, because Spark pushes it below their last projection.
    """
    right_keys_df = right_df.select(key).distinct().withColumn("_matched", F.lit(True))
    unmatched_df = (
        lookup(rows, right_keys_df, key, "left")
        .filter("_matched IS NULL")
        .drop("_matched")
    )
    return lookup(rows, right_df, key).unionByName(
        unmatched_df, allowMissingColumns=True
    )
