"""Contiguous surrogate keys, assigned in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.running import BLOCK_COLUMN, add_running_totals_by_block

# An int key allows two billion members, or about half a million per block.
_KEY_BLOCK_BITS = 12


def assign_surrogate_keys(
    members_df: DataFrame, natural_key: str, name: str, after: int = 0
) -> DataFrame:
    """Assign surrogate keys to dimension members, starting at `after + 1`, as the int column `name`.

    Keys depend only on the set of natural keys, not on row order or partitioning, so a rerun or a retried task
    assigns the same keys.
    """
    blocked_df = members_df.selectExpr(
        "*",
        f"shiftrightunsigned(xxhash64({natural_key}), {64 - _KEY_BLOCK_BITS}) AS {BLOCK_COLUMN}",
    )
    numbered_df = add_running_totals_by_block(blocked_df, [natural_key], {name: "1"})
    return numbered_df.selectExpr(
        f"cast({name} + {after} AS int) AS {name}", *members_df.columns
    )


def with_row_keys(
    df: DataFrame, name: str, after: int = 0, counted: str = "true"
) -> DataFrame:
    """Number the rows matching the `counted` predicate from `after + 1`, as the bigint column `name`. Others get null.

    The first pass counts the rows per partition, and the second numbers each partition from its cumulative offset.
    Both passes read the same shuffle output, so upstream stages run once, during this call. No sort is needed, and
    duplicate rows may be in different partitions. A retried task gets the same key range, but possibly in a different
    row order, so write the result without shuffling it again.
    """
    pinned_df = _pin_partitioning(df).withColumn("_task", F.spark_partition_id())
    counts_df = pinned_df.groupBy("_task").agg(F.expr(f"count_if({counted}) AS size"))
    offsets_df = counts_df.selectExpr(
        "_task", "sum(size) OVER (ORDER BY _task) - size AS _offset"
    )
    # The ID only increments when evaluated, so it counts just the rows that get a key.
    indexed_df = pinned_df.selectExpr(
        "*",
        f"if({counted}, monotonically_increasing_id() & {(1 << 33) - 1}, NULL) AS _place",
    )
    # Safe to broadcast: the offsets have one row per partition, regardless of table size.
    joined_df = indexed_df.join(F.broadcast(offsets_df), "_task")
    return joined_df.selectExpr(
        f"_offset + _place + {after + 1} AS {name}", *df.columns
    )


def get_max_surrogate_key(table: DataFrame, name: str) -> int:
    """Return the highest surrogate key in use, or 0 if there is none."""
    return table.agg(F.max(name)).first()[0] or 0


def get_new_members(
    dimension_df: DataFrame, members_df: DataFrame, natural_key: str, name: str
) -> DataFrame:
    """Return the members missing from `dimension_df`, with surrogate keys continuing from its highest key."""
    new_members_df = members_df.join(
        dimension_df.select(natural_key), natural_key, "left_anti"
    )
    return assign_surrogate_keys(
        new_members_df,
        natural_key,
        name,
        after=get_max_surrogate_key(dimension_df, name),
    )


def _pin_partitioning(df: DataFrame) -> DataFrame:
    """Pin `df` to one physical plan. Otherwise, each query on it would rerun its shuffles and adapt them separately.

    Lineage is preserved, so the output of a lost executor is recomputed into the same partitions.
    """
    spark = df.sparkSession
    internal_rdd = df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, df._jdf.schema(), False
        ),
        spark,
    )
