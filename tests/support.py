"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import shutil
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.definitions import build_query_sql
from starmart.sources.feeds import SCHEMAS, WAREHOUSE_FEEDS
from starmart.sources.raw import LazyTables, Tables
from starmart.sources.store import TableStore

TableFactory = Callable[[str, Iterable[Sequence]], DataFrame]
FeedFactory = Callable[..., Tables]


def make_arrow_table(schema: str, values: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in values],
        arrow_schema,
    )


def make_table(
    spark: SparkSession, schema: str, values: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, values))


def parse_feed_rows(given: Iterable[str | Sequence]) -> list[Sequence]:
    """Parse feed lines such as `1;Ana;;F;2` into rows. Empty fields become null; tuples pass through unchanged."""
    return [
        [field or None for field in row.split(";")] if isinstance(row, str) else row
        for row in given
    ]


def make_feeds(spark: SparkSession, **given: Iterable[str | Sequence]) -> Tables:
    """Build all input tables. Tables omitted from `given` are empty."""
    return LazyTables(
        SCHEMAS,
        lambda name: make_table(
            spark, SCHEMAS[name], parse_feed_rows(given.get(name, []))
        ),
    )


def write_tables(folder: Path, given: Mapping[str, Iterable[str | Sequence]]) -> str:
    """Write all input tables as Parquet files. Tables omitted from `given` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, parse_feed_rows(given.get(name, []))),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_feed_files(folder: Path, given: Mapping[str, Sequence[str]]) -> str:
    """Write all eight feed files. Feeds omitted from `given` contain only a header."""
    for feed in WAREHOUSE_FEEDS:
        content = "\r\n".join([";".join(feed.columns), *given.get(feed.name, [])])
        (folder / feed.file_name).write_bytes(content.encode("utf-8-sig"))
    return str(folder)


def january_timestamp(day: int) -> datetime:
    """Return midnight UTC on the given day of January 2025."""
    return datetime(2025, 1, day, tzinfo=UTC)


def make_file_drop(drop_number: int, file_name: str, *lines: str) -> tuple:
    return drop_number, january_timestamp(1), file_name, "\n".join(["header", *lines])


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, selecting the SQL expressions in `columns` if given."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def lines(df: DataFrame, *columns: str) -> list[str]:
    """Return the output of `rows` formatted as feed lines, which keeps expected decimals and dates short."""
    return [
        ";".join("" if value is None else str(value) for value in row)
        for row in rows(df, *columns)
    ]


def reopen_store(store: TableStore) -> TableStore:
    """Open a fresh `TableStore` on the same path to simulate a new reader."""
    return TableStore(store.spark, store.folder.path)


def copy_store(store: TableStore, target: Path) -> TableStore:
    return TableStore(store.spark, str(shutil.copytree(store.folder.path, target)))


def with_failing_column(table: DataFrame, column: str) -> DataFrame:
    """Replace `column` with an expression that fails any job that reads it."""
    return table.selectExpr(
        *(
            f"string(raise_error('lost input')) AS {name}" if name == column else name
            for name in table.columns
        )
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scan_metrics(df: DataFrame, column: str) -> tuple[int, ...]:
    """Execute `df` and return the total file and row counts of the file scans that read `column`."""
    scans = [
        node
        for node in _collect_plan_nodes(df)
        if node.metrics().contains("numFiles") and column in str(node.output())
    ]
    return tuple(
        sum(scan.metrics().apply(name).value() for scan in scans)
        for name in ("numFiles", "numOutputRows")
    )


def get_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute `df` and sum `metric` (records written by default) over its shuffle exchanges."""
    exchanges = (
        node for node in _collect_plan_nodes(df) if node.nodeName() == "Exchange"
    )
    return sum(node.metrics().apply(metric).value() for node in exchanges)


def _collect_plan_nodes(df: DataFrame) -> list:
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.collect()
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return nodes


def create_duckdb_database(
    folder: Path, *query_names: str
) -> duckdb.DuckDBPyConnection:
    """Create a DuckDB database with a view per input table in `folder` and a table per named library SQL query."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder / name}.parquet'")
    for name in query_names:
        connection.execute(f"CREATE TABLE {name} AS {build_query_sql(name)}")
    return connection


def diff_against_sql(result: pa.Table, sql: str, folder: Path) -> list[tuple]:
    """Return rows found only in `result` or only in the SQL output, including duplicates. Doubles are compared to nine significant digits."""
    connection = create_duckdb_database(folder)
    connection.register("actual", result)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    expected_types = {
        name: data_type
        for name, data_type, *_ in connection.execute("DESCRIBE expected").fetchall()
    }
    actual_types = {
        name: data_type
        for name, data_type, *_ in connection.execute("DESCRIBE actual").fetchall()
    }
    assert expected_types == {name: actual_types.get(name) for name in expected_types}
    assert all(
        name.startswith("sk_") for name in actual_types.keys() - expected_types.keys()
    )
    columns = ", ".join(
        f"""printf('%.8e', "{name}" + 0)""" if data_type == "DOUBLE" else f'"{name}"'
        for name, data_type in expected_types.items()
    )
    diff_queries = (
        f"(SELECT '{left}', * FROM (SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}))"
        for left, right in (("actual", "expected"), ("expected", "actual"))
    )
    return connection.execute(" UNION ALL ".join(diff_queries)).fetchall()
