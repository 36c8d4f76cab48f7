"""Shared Spark helpers for the operators: row keys, derived columns, and Python UDFs over Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.arrays import bounded_slices
from starmart.operators.bloom import KeyFilter
from starmart.operators.joins import lookup
from starmart.session import (
    apply_session_defaults,
    get_shuffle_partitions,
    tune_shuffle_partitions,
)
from starmart.sources.scratch import materialize

ROW_KEY = ["id_hash", "text_hash"]
# Intermediate arrays use dozens of bytes per byte of text, so text is processed in slices of about this size.
SLICE_BYTES = 1 << 19

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, applying the session defaults and tuning shuffle partitions to its size."""
    tune_shuffle_partitions(apply_session_defaults(spark), path)
    return spark.read.parquet(path)


def as_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def row_key_columns(id_col: str, text_col: str) -> dict[str, Column]:
    """Return the `ROW_KEY` columns. They are never null, and rows with the same id and text have the same key."""
    return dict(zip(ROW_KEY, [F.xxhash64(id_col), F.xxhash64(text_col)]))


def deterministic_rand(*columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on `columns`, for reproducible sampling."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with one or more underscores so that it does not collide with a column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column."""
    temp_col = unique_column_name(rows, "record")
    struct_df = rows.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_lookup(
    rows: DataFrame,
    keys: Mapping[str, Column],
    table: DataFrame,
    derive_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join `table` on `keys` and add the fields `derive_fields` builds from the match (null if unmatched)."""
    key_aliases = {key: unique_column_name(rows, key) for key in keys}
    match_col = unique_column_name(rows, "match")
    values = F.struct(*(column for column in table.columns if column not in keys))
    lookup_df = table.select(
        *(F.col(key).alias(name) for key, name in key_aliases.items()),
        values.alias(match_col),
    )
    keyed_df = rows.withColumns(
        {key_aliases[key]: value for key, value in keys.items()}
    )
    joined_df = lookup(keyed_df, lookup_df, list(key_aliases.values()), "left").drop(
        *key_aliases.values()
    )
    return with_struct_fields(joined_df, derive_fields(F.col(match_col))).drop(
        match_col
    )


def with_sparse_lookup(
    rows: DataFrame,
    keys: Mapping[str, Column],
    table: DataFrame,
    derive_fields: Callable[[Column], Column],
) -> DataFrame:
    """Like `with_lookup`, for a materialized `table` matching few rows. The rest are rescanned instead of shuffled."""
    key_filter = KeyFilter(table.select(*keys))
    no_match = F.lit(None).cast(table.drop(*keys).schema)
    unmatched_df = with_struct_fields(
        key_filter.ruled_out(rows, *keys.values()), derive_fields(no_match)
    )
    return with_lookup(
        key_filter.possible(rows, *keys.values()), keys, table, derive_fields
    ).union(unmatched_df)


def join_texts_by_row_key(texts_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join texts to a materialized table on `ROW_KEY`. A Bloom filter drops most unmatched texts before the shuffle."""
    return lookup(
        KeyFilter(lookup_df.select(*ROW_KEY)).possible(texts_df, *ROW_KEY),
        lookup_df,
        ROW_KEY,
    )


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` and have Spark clean up the upstream shuffle files, unless cleanup is already configured."""
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(rows, label)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)


def make_text_udf(
    spark: SparkSession,
    function: Callable[..., list],
    fields: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a binary text column, plus any other columns, and returns a struct of `fields`.

    `function` is called on one slice of rows at a time. It receives one list per column and returns one tuple per row.
    """
    export_package_to_workers(spark)
    schema = StructType.fromDDL(fields)
    arrow_type = pa.struct(to_arrow_schema(schema))

    def wrapper(*columns: pa.Array) -> pa.Array:
        slices = bounded_slices(pc.binary_length(columns[0]).to_numpy(), slice_bytes)
        results = [
            pa.array(
                function(*(column[chunk].to_pylist() for column in columns)), arrow_type
            )
            for chunk in slices
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return F.arrow_udf(_copy_function_name(wrapper, function), schema)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator],
    fields: str,
) -> DataFrame:
    """Run `mapInArrow` with a `function` that yields each batch as a list of columns, in the order of `fields`."""
    export_package_to_workers(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, schema)
            for columns in function(batches)
            if columns
        )
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain the memory this task freed.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(_copy_function_name(wrapper, function), fields)


def map_groups(
    function: Callable[..., list], fields: str, keys: list[str], *dfs: DataFrame
) -> DataFrame:
    """Run `applyInArrow` on one grouped DataFrame or two cogrouped ones. `function` returns a list of columns.

    Groups are small but compute-heavy, so the partition count is fixed to stop AQE from coalescing them by size.
    """
    spark = dfs[0].sparkSession
    export_package_to_workers(spark)
    schema = to_arrow_schema(StructType.fromDDL(fields))
    first, *others = (
        df.repartition(get_shuffle_partitions(spark), *keys).groupBy(*keys)
        for df in dfs
    )
    if others:
        cogroup_fn = _copy_function_name(
            lambda left, right: pa.table(
                _to_record_batch(function(left, right), schema)
            ),
            function,
        )
        return first.cogroup(*others).applyInArrow(cogroup_fn, fields)
    return first.applyInArrow(
        _copy_function_name(
            lambda group: pa.table(_to_record_batch(function(group), schema)), function
        ),
        fields,
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about `slice_bytes` bytes of `column`. Rows are never split."""
    for batch in batches:
        for chunk in bounded_slices(
            pc.binary_length(batch[column]).to_numpy(), slice_bytes
        ):
            yield batch[chunk]


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists of at most `width` numbers to the rows of a zero-padded matrix. A null list becomes all zeros."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[
        np.arange(width)
        < pc.list_value_length(vectors).fill_null(0).to_numpy()[:, None]
    ] = values
    return matrix


def export_package_to_workers(spark: SparkSession) -> None:
    """Add this package to the workers' `PYTHONPATH` in local mode. On a cluster, ship it with `--py-files`."""
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def _to_record_batch(columns: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, field.type) for column, field in zip(columns, schema)],
        schema=schema,
    )


def _copy_function_name(wrapper: Callable, function: Callable) -> Callable:
    """Copy the name of `function` to `wrapper`, since query plans label Python UDFs by function name."""
    wrapper.__name__ = getattr(function, "func", function).__name__
    return wrapper
