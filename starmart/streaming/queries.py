"""Queries that replay a folder of Parquet tables through the streaming jobs, restarting them between batches.

Each returns the table that the job writes to the scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.staging.intake import LOAD_LOG
from starmart.plans.warehouse.star import DerivedStar
from starmart.sources.feeds import CUSTOMER_EXTRACTS, FILE_DROPS
from starmart.sources.raw import open_query_input
from starmart.sources.store import TableStore
from starmart.streaming import loads, totals
from starmart.streaming.replay import StreamReplay


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load log after staging all received files."""
    replay = StreamReplay(spark, open_query_input(spark, data_dir), [FILE_DROPS])
    staging = TableStore.temporary(spark, "staging")
    replay.through(loads.build_file_intake_writer(replay.streams[FILE_DROPS], staging))
    return staging[LOAD_LOG]


def stream_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales lines built from the received files."""
    replay = StreamReplay(spark, open_query_input(spark, data_dir), [FILE_DROPS])
    store = TableStore.temporary(spark, "sales")
    replay.through(loads.build_sales_lines_writer(replay.streams[FILE_DROPS], store))
    return loads.SALES_LINES.settle(store)


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after upserting all extracts."""
    raw = open_query_input(spark, data_dir)
    replay = StreamReplay(spark, raw, [CUSTOMER_EXTRACTS])
    store = TableStore.temporary(spark, "customers")
    loads.seed_customers(raw, store)
    replay.through(
        loads.build_customer_upsert_writer(replay.streams[CUSTOMER_EXTRACTS], store)
    )
    return loads.CUSTOMERS.settle(store)


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and net sales per product after processing all order lines."""
    feeds = open_query_input(spark, data_dir)
    replay = StreamReplay(spark, feeds, ["itens_pedidos"])
    store = TableStore.temporary(spark, "totals")
    replay.through(
        totals.build_product_totals_writer(
            replay.streams["itens_pedidos"], DerivedStar(feeds).products, store
        )
    )
    return totals.PRODUCT_TOTALS.settle(store)


def stream_store_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and value per store and day after processing all order headers."""
    feeds = open_query_input(spark, data_dir)
    replay = StreamReplay(spark, feeds, ["pedidos"])
    store = TableStore.temporary(spark, "totals")
    replay.through(
        totals.build_store_daily_orders_writer(
            replay.streams["pedidos"], DerivedStar(feeds).sellers, store
        )
    )
    return totals.STORE_DAILY_ORDERS.settle(store)


def stream_order_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's delivery status after processing all order headers and deliveries."""
    replay = StreamReplay(
        spark, open_query_input(spark, data_dir), ["pedidos", "entregas"]
    )
    store = TableStore.temporary(spark, "status")
    replay.through(
        totals.build_delivery_status_writer(
            replay.streams["pedidos"], replay.streams["entregas"], store
        )
    )
    return totals.DELIVERY_STATUS.settle(store)
