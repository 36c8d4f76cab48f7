"""Register a store's tables in the Spark catalog as external Parquet tables with partitions, buckets and statistics.

The catalog only references directories listed in a release. This module never modifies or deletes a table's data
files, and only replaces or drops catalog entries that it created.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starmart.functions.text import sql_literal
from starmart.operators.rows import create_literal_df
from starmart.parallel import run_concurrently
from starmart.sources.files import Folder
from starmart.sources.layouts import TableLayout
from starmart.sources.raw import LazyTables, Tables

# Spark gets bucketing metadata only from the catalog, so jobs register each bucketed table version they read here.
# The database can be dropped whenever no job is running.
VERSIONS_DATABASE = "starmart_versions"
DICTIONARY_COLUMNS = {
    "tabela": "string",
    "coluna": "string",
    "data_type": "string",
    "row_count": "bigint",
    "nulls": "bigint",
    "approx_distinct": "bigint",
}

_VERSION_PROPERTY = "starmart.version"
_catalog_lock = threading.Lock()


def publish(
    spark: SparkSession,
    database: str,
    root: Folder,
    layouts: Mapping[str, TableLayout | None],
) -> None:
    """Create `database` if needed and register each table's layout under `root`. A `None` layout drops the table.

    Unchanged tables are skipped and keep their statistics.
    """
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_literal(root.address('_catalog'))}"
    )
    run_concurrently(
        spark,
        [
            partial(_register_table_version, spark, f"{database}.{name}", root, layout)
            for name, layout in layouts.items()
        ],
    )


def open_catalog_tables(spark: SparkSession, database: str) -> Tables:
    """Return a database's tables, resolved only through the catalog, as a SQL client would see them."""
    table_names = [
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {database}").collect()
        if not row.isTemporary
    ]
    return _CatalogTables(table_names, lambda name: spark.table(f"{database}.{name}"))


def analyze(spark: SparkSession, database: str, table_names: Iterable[str]) -> None:
    """Compute exact row and null counts, min/max values and approximate distinct counts for tables that lack them."""
    unanalyzed_tables = (
        name
        for name in table_names
        if _get_row_count(_describe_table(spark, f"{database}.{name}")) is None
    )
    statements = (
        f"ANALYZE TABLE {database}.{name} COMPUTE STATISTICS FOR ALL COLUMNS"
        for name in unanalyzed_tables
    )
    run_concurrently(spark, [partial(spark.sql, statement) for statement in statements])


def build_data_dictionary(
    spark: SparkSession, database: str, table_names: Iterable[str]
) -> DataFrame:
    """Return one row per column, using only catalog metadata. Counts are null for tables changed since `analyze`."""

    def describe_columns(name: str) -> list[tuple]:
        description = _describe_table(spark, f"{database}.{name}")
        rows = []
        for column in description["columns"]:
            column_info = dict(
                spark.sql(
                    f"DESCRIBE TABLE EXTENDED {database}.{name} `{column['name']}`"
                ).collect()
            )
            counts = (
                int(column_info[key]) if column_info[key].isdigit() else None
                for key in ("num_nulls", "distinct_count")
            )
            rows.append(
                (
                    name.lower(),
                    column["name"],
                    column_info["data_type"],
                    _get_row_count(description),
                    *counts,
                )
            )
        return rows

    rows_per_table = run_concurrently(
        spark, [partial(describe_columns, name) for name in table_names]
    )
    return create_literal_df(
        spark, DICTIONARY_COLUMNS, [row for rows in rows_per_table for row in rows]
    )


def read_bucketed(spark: SparkSession, root: Folder, layout: TableLayout) -> DataFrame:
    """Read a specific version of a bucketed table, whether or not it has been published."""
    table = f"{VERSIONS_DATABASE}.v{_compute_version_hash(root, layout)}"
    with _catalog_lock:
        if not spark.catalog.tableExists(table):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {VERSIONS_DATABASE}")
            _register_table_version(spark, table, root, layout)
    return spark.table(table)


def write_bucketed(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Write bucketed files to `path`. Spark requires `saveAsTable` for this, so create a table and then drop it."""
    table = f"{VERSIONS_DATABASE}.w{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {VERSIONS_DATABASE}")
    writer.saveAsTable(table, format="parquet", path=path)
    spark.sql(f"DROP TABLE {table}")


class _CatalogTables(LazyTables):
    def __getitem__(self, name: str) -> DataFrame:
        return super().__getitem__(name.lower())


def _register_table_version(
    spark: SparkSession, table: str, root: Folder, layout: TableLayout | None
) -> None:
    """Create the table under a staging name and rename it, so readers never see a partial set of partitions."""
    version = layout and _compute_version_hash(root, layout)
    if spark.catalog.tableExists(table):
        current_version = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(
            _VERSION_PROPERTY
        )
        if current_version is None:
            raise FileExistsError(
                f"{table} exists already and was not published from a store"
            )
        if current_version == version:
            return
    staging_table = layout and _create_external_table(
        spark, f"{table}_{uuid.uuid4().hex}", root, layout
    )
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    if staging_table:
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")


def _create_external_table(
    spark: SparkSession, table: str, root: Folder, layout: TableLayout
) -> str:
    partition_by, bucket_by, num_buckets = vars(layout.arrangement).values()
    locations = {
        partition: sql_literal(root.address(folder))
        for partition, folder in layout.folders.items()
    }
    if "" not in locations:
        root.create_folder("_empty")
    clauses = [
        f"CREATE TABLE {table} ({layout.schema}) USING parquet",
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else "",
        (
            f"CLUSTERED BY ({bucket_by}) SORTED BY ({bucket_by}) INTO {num_buckets} BUCKETS"
            if num_buckets
            else ""
        ),
        f"LOCATION {locations.pop('', None) or sql_literal(root.address('_empty'))}",
        f"TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{_compute_version_hash(root, layout)}')",
    ]
    spark.sql(" ".join(clauses))
    if locations:
        partition_clauses = (
            f"PARTITION ({partition.replace('/', ', ')}) LOCATION {location}"
            for partition, location in locations.items()
        )
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(partition_clauses)}")
    return table


def _compute_version_hash(root: Folder, layout: TableLayout) -> str:
    return hashlib.sha256(f"{root.address('')} {layout}".encode()).hexdigest()[:32]


def _describe_table(spark: SparkSession, table: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0])


def _get_row_count(description: dict) -> int | None:
    return description.get("statistics", {}).get("num_rows")
