"""Deduplication strategies that reduce each key to a single row.

All strategies use aggregations rather than window functions to handle skew. Partial aggregation runs before the
shuffle, so even a key with a billion duplicates shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.bloom import KeyFilter
from starmart.operators.joins import lookup
from starmart.operators.screening import REASON_COLUMN, ValidationResult
from starmart.sources.scratch import materialize

CONFLICT_REASON = "conflicting rows for one key"
# Below this row count, shuffling is faster than materializing.
_FEWEST_STORED_ROWS = 100_000

Deduplicator = Callable[[DataFrame, str], ValidationResult]


def agreed_versions(rows: DataFrame, key: str) -> ValidationResult:
    """Deduplicate keys whose rows are identical (null-safe), and quarantine all rows of conflicting keys."""
    value_columns = [name for name in rows.columns if name != key]
    all_equal = " AND ".join(
        f"min({name}) <=> max({name}) AND count({name}) IN (0, count(*))"
        for name in value_columns
    )
    # Put the check first so consumers of different columns get the same partial aggregate and reuse its shuffle.
    aggregated_df = rows.groupBy(key).agg(
        F.expr(f"{all_equal} AS _agreed"),
        *(F.expr(f"min({name}) AS {name}") for name in value_columns),
    )

    def get_conflicting_rows() -> DataFrame:
        conflicting_keys_df = aggregated_df.filter("NOT _agreed").select(key)
        return lookup(rows, conflicting_keys_df, key, "left_semi").withColumn(
            REASON_COLUMN, F.lit(CONFLICT_REASON)
        )

    return ValidationResult(
        aggregated_df.filter("_agreed").drop("_agreed"), get_conflicting_rows
    )


def stored_agreed_versions(rows: DataFrame, key: str) -> ValidationResult:
    """Apply `agreed_versions` to a large table with mostly unique keys, eagerly materializing `rows` once.

    Only the keys are shuffled to find duplicates. Nearly all rows with a unique key are accepted without a shuffle.
    """
    rows = materialize(rows, "versions")
    duplicate_key_filter = KeyFilter(
        rows.groupBy(key).count().filter("count > 1").select(key)
    ).stored()
    result = agreed_versions(duplicate_key_filter.possible(rows, key), key)
    return result.map(
        lambda deduplicated_df: deduplicated_df.unionByName(
            duplicate_key_filter.ruled_out(rows, key)
        )
    )


def choose_deduplicator(rows: DataFrame) -> Deduplicator:
    """Choose an `agreed_versions` variant by row count, for jobs that write both accepted and quarantined rows."""
    return (
        stored_agreed_versions
        if rows.count() >= _FEWEST_STORED_ROWS
        else agreed_versions
    )


def get_latest_versions(
    rows: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order_by`, with nulls sorting first."""
    value_columns = ", ".join(name for name in rows.columns if name != key)
    latest = F.expr(
        f"max_by(struct({value_columns}), struct({', '.join(order_by)})) AS _latest"
    )
    columns = (name if name == key else f"_latest.{name}" for name in rows.columns)
    return rows.groupBy(key).agg(latest).selectExpr(*columns)


def get_weighted_mode(
    rows: DataFrame, key: str, value: str, weight: str = "1"
) -> DataFrame:
    """Return each key's non-null `value` with the highest total `weight`. Ties go to the lowest value."""
    weights_df = (
        rows.filter(f"{value} IS NOT NULL")
        .groupBy(key, value)
        .agg(F.expr(f"sum({weight}) AS _uses"))
    )
    return weights_df.groupBy(key).agg(
        F.expr(f"min(struct(-_uses, {value})).{value} AS {value}")
    )
