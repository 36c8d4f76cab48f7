"""Load input tables by name from a directory of Parquet tables or a catalog database."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from starmart.session import apply_session_defaults, tune_shuffle_partitions
from starmart.sources.feeds import (
    CUSTOMER_EXTRACTS,
    CUSTOMERS,
    EXTRACT_ORDER_COLUMNS,
    MASTER_EXTRACTS,
    SCHEMAS,
    SELLERS,
    Feed,
)

# The input to every job: a mapping of table name to DataFrame, such as a dict or a `TableStore`.
Tables = Mapping[str, DataFrame]

_TABLE_ALIASES = {SELLERS.name: "vendedor"}


class LazyTables(Mapping[str, DataFrame]):
    """A mapping that loads tables on first access, so only the tables a job reads need to exist."""

    def __init__(
        self, table_names: Iterable[str], load_table: Callable[[str], DataFrame]
    ) -> None:
        self._names = tuple(table_names)
        self._open = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._open(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def open_folder(spark: SparkSession, folder: str) -> Tables:
    """Lazily read each `<folder>/<name>.parquet` file or directory with its declared schema."""
    return LazyTables(
        SCHEMAS,
        lambda name: spark.read.schema(SCHEMAS[name]).parquet(
            f"{folder}/{name}.parquet"
        ),
    )


def open_query_input(spark: SparkSession, folder: str) -> Tables:
    """Wrap `open_folder` for named query entry points, applying session defaults and tuning shuffles per table read."""
    tables = open_folder(apply_session_defaults(spark), folder)

    def load_table(name: str) -> DataFrame:
        tune_shuffle_partitions(spark, f"{folder}/{name}.parquet")
        return tables[name]

    return LazyTables(SCHEMAS, load_table)


def open_database(spark: SparkSession, database: str) -> Tables:
    """Lazily read the tables of a catalog database, formatting typed columns as feed strings."""

    def load_table(name: str) -> DataFrame:
        resolved_name = (
            name
            if spark.catalog.tableExists(f"{database}.{name}")
            else _TABLE_ALIASES.get(name, name)
        )
        df = spark.table(f"{database}.{resolved_name}")
        source_types = {column.lower(): data_type for column, data_type in df.dtypes}
        declared_schema = StructType.fromDDL(SCHEMAS[name])
        return df.selectExpr(
            *(
                _cast_to_declared_sql(field, source_types.get(field.name, ""))
                for field in declared_schema
            )
        )

    return LazyTables(SCHEMAS, load_table)


def select_feed_extracts(tables: Tables, feed: Feed) -> DataFrame:
    """Return a master feed's re-extracts, with the extract ordering columns followed by the feed's columns."""
    if feed is CUSTOMERS:
        return tables[CUSTOMER_EXTRACTS]
    key_column, name_column, *other_columns = feed.columns
    extracts_df = tables[MASTER_EXTRACTS].filter(f"tabela = '{feed.name}'")
    return extracts_df.selectExpr(
        *EXTRACT_ORDER_COLUMNS,
        f"chave AS {key_column}",
        f"nome AS {name_column}",
        *other_columns,
    )


def _cast_to_declared_sql(field: StructField, source_type: str) -> str:
    value_sql = field.name
    if isinstance(field.dataType, StringType):
        if source_type.startswith(("date", "timestamp")):
            value_sql = f"date_format({value_sql}, 'dd/MM/yyyy')"
        elif source_type.startswith(("float", "double", "decimal")):
            # Use plain notation without trailing zeros: neither 1.0E7 nor 2.0 would parse as a count. Values with no
            # such representation, like NaN or 1e-19, keep their default string form and fail parsing downstream.
            string_sql = f"string({value_sql})"
            if not source_type.startswith("decimal"):
                decimal_sql = f"string(try_cast({string_sql} AS decimal(38,18)))"
                string_sql = f"if({source_type}({decimal_sql}) = {value_sql}, {decimal_sql}, {string_sql})"
            value_sql = (
                f"regexp_replace({string_sql}, '(?:[.]|([.][0-9]*[1-9]))0+$', '$1')"
            )
    return f"cast({value_sql} AS {field.dataType.simpleString()}) AS {field.name}"
