"""Helpers for creating, unioning and filtering DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import to_sql_list


def create_literal_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike `createDataFrame`, this does not start a Python worker."""
    values = ", ".join(
        f"({to_sql_list(row)})" for row in rows or [[None] * len(schema)]
    )
    columns = (
        f"cast(col{i} AS {dtype}) AS `{name}`"
        for i, (name, dtype) in enumerate(schema.items(), 1)
    )
    return spark.sql(
        f"SELECT {', '.join(columns)} FROM VALUES {values} WHERE {bool(rows)}"
    )


def among(column: str, values: Iterable[str | int]) -> str:
    """Build a SQL `IN` predicate for `column`, or `false` if `values` is empty."""
    return f"{column} IN ({in_list})" if (in_list := to_sql_list(values)) else "false"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table, with its name in `tabela` and its row count in `qtde`."""
    counts = (
        df.selectExpr(f"'{name}' AS tabela", "count(*) AS qtde")
        for name, df in tables.items()
    )
    return union_all(counts)


def build_summary_rows(
    df: DataFrame, table_name: str, summaries: Iterable[Column]
) -> DataFrame:
    """Compute one row per struct of aggregates in `summaries` in a single scan, with `table_name` in `tabela`."""
    aggregated_df = df.agg(F.array(*summaries).alias("summaries"))
    return aggregated_df.selectExpr(f"'{table_name}' AS tabela", "inline(summaries)")


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent filters on the computed `columns` from being pushed below this point. The data is unchanged.

    Spark pushes a filter through a projection by inlining the column's expression, so every predicate on a
    parsed value, including the null check that a join adds, would parse the string again. Filters on a generator's
    output are not pushed down. Column pruning and predicate pushdown still apply to the other columns.
    """
    other_columns = [name for name in df.columns if name not in columns]
    barrier_df = df.selectExpr(
        f"inline(array(struct({', '.join(columns)})))", *other_columns
    )
    return (
        barrier_df
        if [*columns, *other_columns] == df.columns
        else barrier_df.selectExpr(*df.columns)
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the computed `columns`."""
    return block_filter_pushdown(df, *columns).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
    )
