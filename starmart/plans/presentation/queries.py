"""Presentation jobs that run on a directory of Parquet tables and publish to scratch storage.

Each `merge_` function publishes a dimension's initial load, upserts the incremental input into it, and returns
the result with each row's upsert `action`.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.ages import DEFAULT_AS_OF
from starmart.operators.declared import Table
from starmart.operators.rows import create_literal_df, count_table_rows, union_all
from starmart.operators.upsert import add_upsert_action
from starmart.plans.presentation import masters, tables
from starmart.plans.presentation.build import DimensionUpserter, write_age_buckets
from starmart.plans.presentation.star import derive_star
from starmart.plans.staging import intake
from starmart.sources.feeds import ALL_FEEDS
from starmart.sources.raw import open_query_input
from starmart.sources.store import TableStore


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers by id."""
    return _merged(
        spark,
        data_dir,
        tables.CUSTOMER,
        lambda upserter: upserter.master(masters.CUSTOMERS),
    )


def merge_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cities by exact string match on id, so `012` and `12` are different keys."""
    return _merged(
        spark, data_dir, tables.CITY, lambda upserter: upserter.master(masters.CITIES)
    )


def merge_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert managers by exact string match on their code."""
    return _merged(
        spark,
        data_dir,
        tables.MANAGER,
        lambda upserter: upserter.master(masters.MANAGERS),
    )


def merge_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stores by id."""
    return _merged(
        spark, data_dir, tables.STORE, lambda upserter: upserter.master(masters.STORES)
    )


def merge_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sellers by id, taking each manager from the store as updated by the same load."""
    return _merged(spark, data_dir, tables.SELLER, DimensionUpserter.stores_and_sellers)


def merge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products by id."""
    return _merged(
        spark,
        data_dir,
        tables.PRODUCT,
        lambda upserter: upserter.master(masters.PRODUCTS),
    )


def merge_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert carriers by the numeric prefix of their name."""
    return _merged(spark, data_dir, tables.CARRIER, DimensionUpserter.carriers)


def merge_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the distinct order and delivery dates."""
    return _merged(spark, data_dir, tables.CALENDAR, DimensionUpserter.calendar)


def upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the master data values that the incremental extracts would change, fill in or set to null."""
    raw = open_query_input(spark, data_dir)
    return union_all(mapping.preview(raw) for mapping in masters.MASTER_MAPPINGS)


def _merged(
    spark: SparkSession,
    data_dir: str,
    dimension: Table,
    step: Callable[[DimensionUpserter], DataFrame],
) -> DataFrame:
    raw = open_query_input(spark, data_dir)
    store = TableStore.temporary(spark, "presentation")
    initial_draft = store.draft()
    step(DimensionUpserter.of_snapshot(initial_draft, raw))
    initial_draft.publish()
    incremental_draft = store.draft()
    changes_df = step(
        DimensionUpserter.of_later_input(
            incremental_draft, raw, intake.read_file_drops(raw)
        )
    )
    incremental_draft.publish()
    return add_upsert_action(
        store[dimension.name], initial_draft[dimension.name], changes_df, dimension.key
    )
