"""Master data jobs that run on a directory of Parquet tables. Published tables are written to temporary storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.masterdata import carriers, duplicates, history, moves
from starmart.plans.staging.intake import read_file_drops
from starmart.plans.warehouse.star import DerivedStar
from starmart.sources.raw import open_query_input
from starmart.sources.store import TableStore


def customer_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each customer's city history as validity periods."""
    return _publish_and_read(
        history.CITY_HISTORY,
        history.build_city_history(open_query_input(spark, data_dir)),
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each product's list price history as validity periods."""
    return _publish_and_read(
        history.PRICE_HISTORY,
        history.build_price_history(open_query_input(spark, data_dir)),
    )


def sales_moved_between_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order value by the customer's state at order time and their current state."""
    feeds = open_query_input(spark, data_dir)
    return moves.aggregate_sales_by_state_move(
        feeds, DerivedStar(feeds), history.build_city_history(feeds)
    )


def customer_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of customer IDs that are likely duplicates of the same person."""
    return duplicates.find_duplicate_pairs(
        DerivedStar(open_query_input(spark, data_dir))
    )


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every customer to a single master ID."""
    return duplicates.find_duplicate_groups(
        DerivedStar(open_query_input(spark, data_dir))
    )


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the golden record for each group of duplicate customers."""
    return duplicates.build_golden_records(
        DerivedStar(open_query_input(spark, data_dir))
    )


def carrier_name_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each carrier name variant in the delivery feed and file drops to its canonical carrier."""
    feeds = open_query_input(spark, data_dir)
    return carriers.resolve_carrier_spellings(
        feeds["entregas"].union(read_file_drops(feeds)["entregas"])
    )


def _publish_and_read(name: str, df: DataFrame) -> DataFrame:
    store = TableStore.temporary(df.sparkSession, "history")
    store.replace({name: df})
    return store[name]
