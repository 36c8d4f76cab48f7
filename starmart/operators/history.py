"""Building SCD Type 2 validity periods from timestamped observations of a value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.running import BLOCK_COLUMN, assign_range_blocks


def build_validity_periods(
    observations_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Return one row per change of `value_col`, with a 1-based `version`, `valid_from` and exclusive `valid_to`.

    `observations_df` must have at most one row per key and `valid_from`; null timestamps sort first. Values are
    compared null-safely. The latest version's `valid_to` is null.

    Partitioning a window by key alone would put all rows of a hot key in one task. Instead, the windows run within
    evenly sized range blocks of key and time, and keys that span blocks get boundary values from the other blocks.
    """
    row_window = f"OVER (PARTITION BY {key}, {BLOCK_COLUMN} ORDER BY valid_from)"
    block_window = f"OVER (PARTITION BY {key} ORDER BY {BLOCK_COLUMN})"
    blocked_df = assign_range_blocks(observations_df, [key, "valid_from"])

    last_values_df = blocked_df.groupBy(key, BLOCK_COLUMN).agg(
        F.expr(f"max_by(struct({value_col}), struct(valid_from)) AS ending")
    )
    prev_values_df = last_values_df.selectExpr(
        key, BLOCK_COLUMN, f"lag(ending) {block_window} AS inherited"
    ).dropna()
    compared_df = _join_block_boundaries(blocked_df, prev_values_df, key).selectExpr(
        *blocked_df.columns,
        f"struct({value_col}) <=> coalesce(lag(struct({value_col})) {row_window}, inherited) AS unchanged",
    )
    changes_df = compared_df.filter("NOT unchanged")

    block_stats_df = changes_df.groupBy(key, BLOCK_COLUMN).agg(
        F.count("*").alias("versions"), F.min("valid_from").alias("start")
    )
    boundaries_df = block_stats_df.selectExpr(
        key,
        BLOCK_COLUMN,
        f"sum(versions) {block_window} - versions AS earlier",
        f"lead(start) {block_window} AS next_start",
    )
    return _join_block_boundaries(
        changes_df, boundaries_df.filter("earlier > 0 OR next_start IS NOT NULL"), key
    ).selectExpr(
        key,
        f"int(row_number() {row_window} + coalesce(earlier, 0)) AS version",
        value_col,
        "valid_from",
        f"coalesce(lead(valid_from) {row_window}, next_start) AS valid_to",
    )


def _join_block_boundaries(
    df: DataFrame, boundaries_df: DataFrame, key: str
) -> DataFrame:
    # Safe to broadcast: only a block's first and last key can span blocks, so there are at most two rows per block.
    return df.join(F.broadcast(boundaries_df), [key, BLOCK_COLUMN], "left")
