"""Key-based upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.bloom import KeyFilter
from starmart.operators.joins import lookup
from starmart.operators.rows import among, build_summary_rows, union_all
from starmart.sources.scratch import materialize


def upsert(target_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Apply an SCD Type 1 merge: insert new keys and overwrite every column of existing ones, even with nulls.

    No rows are deleted. `key` must be unique in both inputs.
    """
    return (
        target_df.join(changes_df.select(key), key, "left_anti")
        .unionByName(changes_df)
        .select(*target_df.columns)
    )


def add_upsert_action(
    merged_df: DataFrame, before_df: DataFrame, changes_df: DataFrame, key: str
) -> DataFrame:
    """Add each row's upsert `action`: `inserted`, `updated` (even with identical values) or `kept`."""
    flagged_df = merged_df.join(
        before_df.selectExpr(key, "true AS _stored"), key, "left"
    ).join(changes_df.selectExpr(key, "true AS _changed"), key, "left")
    action = "CASE WHEN _changed IS NULL THEN 'kept' WHEN _stored THEN 'updated' ELSE 'inserted' END"
    return flagged_df.selectExpr(*merged_df.columns, f"{action} AS action")


def count_upsert_changes(
    target_df: DataFrame, changes_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Count, per column of table `name`, the values `upsert` would leave unchanged, change, fill in or set to null."""
    columns = [column for column in target_df.columns if column != key]
    change_counts = (
        F.expr(
            f"""struct('{column}' AS coluna, count_if(old.{column} <=> new.{column}) AS unchanged,
                       count_if(old.{column} != new.{column}) AS changed,
                       count_if(old.{column} IS NULL AND new.{column} IS NOT NULL) AS filled,
                       count_if(old.{column} IS NOT NULL AND new.{column} IS NULL) AS lost)"""
        )
        for column in columns
    )
    return build_summary_rows(
        target_df.alias("old").join(changes_df.alias("new"), key), name, change_counts
    )


def rebuild_affected_partitions(
    target_df: DataFrame, changes_df: DataFrame, key: str, partition_by: Sequence[str]
) -> DataFrame:
    """Return the full new contents of the `target_df` partitions affected by the materialized `changes_df`.

    Within those partitions, the changes replace all rows with the same key; keys need not be unique. Other partitions
    are pruned, and very few existing rows are shuffled: Bloom filter false positives are identified using keys alone.
    `changes_df` is not shuffled either, so it should already be clustered by the partition columns.
    """
    partition_values = changes_df.agg(*map(F.collect_set, partition_by)).first()
    existing_df = target_df.filter(
        " AND ".join(map(among, partition_by, partition_values))
    )
    changed_keys_df = changes_df.select(key).distinct()
    changed_key_filter = KeyFilter(changes_df.select(key)).stored()
    maybe_changed_df = changed_key_filter.possible(existing_df, key)
    false_positive_keys_df = materialize(
        maybe_changed_df.select(key).distinct().join(changed_keys_df, key, "left_anti"),
        "staying",
    )
    candidates_df = KeyFilter(false_positive_keys_df).possible(maybe_changed_df, key)
    retained_keys_df = false_positive_keys_df.toDF("_staying")
    retained_df = lookup(
        candidates_df,
        retained_keys_df,
        F.col(key).eqNullSafe(F.col("_staying")),
        "left_semi",
    )
    return union_all(
        [
            changed_key_filter.ruled_out(existing_df, key),
            changes_df,
            retained_df.hint("rebalance", *partition_by),
        ]
    )
