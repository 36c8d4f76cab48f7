"""Global running totals that avoid moving the whole table to a single partition.

The table is split into blocks. Running totals are computed within each block and then offset by the totals of
the preceding blocks. Only the block totals, one row per block, go through a single partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.scratch import materialize

BLOCK_COLUMN = "_block"


def assign_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order_by` into blocks of similar size and add the partition id as `BLOCK_COLUMN`.

    Spark samples the range boundaries, so the result is materialized to give every consumer the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        ),
        "blocks",
    )


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Add a running total, including the current row, for each column name and SQL expression in `sum_exprs`.

    `order_by` must uniquely identify each row. Use the expression `1` to generate row numbers.
    """
    return add_running_totals_by_block(
        assign_range_blocks(df, order_by), order_by, sum_exprs
    )


def add_running_totals_by_block(
    df: DataFrame, order_by: Sequence[Column | str], sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Add running totals ordered by `BLOCK_COLUMN`, then `order_by`, to rows already split into a few blocks."""
    totals_df = df.groupBy(BLOCK_COLUMN).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
    )
    over_clause = f"OVER (ORDER BY {BLOCK_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets_df = totals_df.selectExpr(
        BLOCK_COLUMN,
        *(f"coalesce(sum({name}) {over_clause}, 0) AS _{name}" for name in sum_exprs),
    )
    block_window = (
        Window.partitionBy(BLOCK_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_df = df.withColumns(
        {
            name: F.sum(F.expr(expr)).over(block_window)
            for name, expr in sum_exprs.items()
        }
    )
    # The offsets are safe to broadcast: one row per block, regardless of table size.
    return running_df.join(F.broadcast(offsets_df), BLOCK_COLUMN).selectExpr(
        *(name for name in df.columns if name != BLOCK_COLUMN),
        *(f"{name} + _{name} AS {name}" for name in sum_exprs),
    )
