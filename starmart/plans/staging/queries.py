"""Run the staging steps on a directory of Parquet tables. All writes go to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.rows import union_all
from starmart.operators.screening import REASON_COLUMN
from starmart.plans.staging import by_order, intake, typed
from starmart.plans.staging.preview import preview_increment
from starmart.sources import drops
from starmart.sources.feeds import FILE_DROPS, TRANSACTION_FEEDS, WAREHOUSE_FEEDS
from starmart.sources.raw import open_query_input
from starmart.sources.store import TableStore, quarantine_table_name


def stage_file_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the received transaction files and return every stored line, valid or quarantined."""
    staging = TableStore.temporary(spark, "staging")
    draft = staging.draft()
    intake.take_in(draft, open_query_input(spark, data_dir)[FILE_DROPS])
    draft.publish()
    valid_df = union_all(
        staging[intake.received(feed)].selectExpr(
            *drops.LINEAGE_COLUMNS,
            f"'{feed.file_name}' AS arquivo",
            f"'{drops.STATUS_OK}' AS status",
            *feed.by_position(),
        )
        for feed in TRANSACTION_FEEDS
    )
    return valid_df.unionByName(
        staging[intake.BAD_LINES].withColumnRenamed(REASON_COLUMN, "status"),
        allowMissingColumns=True,
    )


def typed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, standardized customer rows that have a parseable id."""
    return typed.customers(open_query_input(spark, data_dir)["clientes"])


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order headers that have a parseable id."""
    return typed.parse_orders(open_query_input(spark, data_dir)["pedidos"])


def typed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order lines that have parseable order and product ids, with their net amount."""
    return typed.parse_order_lines(open_query_input(spark, data_dir)["itens_pedidos"])


def typed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed deliveries that have a parseable order id."""
    return typed.parse_deliveries(open_query_input(spark, data_dir)["entregas"])


def dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one header per order. Conflicting headers are written to a quarantine table instead."""
    result = typed.validate_orders(open_query_input(spark, data_dir)["pedidos"])
    TableStore.temporary(spark, "staging").replace(
        {quarantine_table_name("pedidos"): result.quarantined()}
    )
    return result.accepted


def increment_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the transactions by order, and preview how the received files would affect each order they reference."""
    feeds = open_query_input(spark, data_dir)
    draft = TableStore.temporary(spark, "staging").draft()
    by_order.stage(draft, feeds)
    return preview_increment(draft, intake.take_in(draft, feeds[FILE_DROPS]))
