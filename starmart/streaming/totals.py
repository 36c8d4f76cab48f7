"""Streaming aggregations backed by Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.amounts import total, sum_or_zero
from starmart.operators.joins import lookup
from starmart.operators.rows import drop_null_rows
from starmart.plans.staging import typed
from starmart.sources.scratch import materialize
from starmart.sources.store import DraftRelease, TableStore
from starmart.streaming.live import LiveTable
from starmart.streaming.sink import (
    build_aggregate_upsert_writer,
    publish_each_batch_once,
)

PRODUCT_TOTALS = LiveTable("product_totals", ("id_produto",))
STORE_DAILY_ORDERS = LiveTable("store_daily_orders", ("data_pedido", "id_loja"))
DELIVERY_STATUS = LiveTable("order_delivery_status", ("id_pedido",))
KNOWN_PRODUCTS = "known_products"


def build_product_totals_writer(
    lines: DataFrame, products: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Build a writer that maintains line count, units sold, units returned and net sales per known product.

    Lines have no key, so duplicates are all counted. `products` is snapshotted on the job's first start and loaded
    into its state as a second stream, so later batches do not read the product catalog.
    """
    if KNOWN_PRODUCTS not in store:
        store.replace({KNOWN_PRODUCTS: products.select("id_produto", "categoria")})
    [folder] = store.layouts[KNOWN_PRODUCTS].folders.values()
    product_stream = store.spark.readStream.schema(
        store[KNOWN_PRODUCTS].schema
    ).parquet(store.folder.address(folder))
    priced_lines = drop_null_rows(typed.parse_order_lines(lines), "valor_liquido")
    combined = priced_lines.unionByName(
        product_stream.withColumn("known", F.lit(True)), allowMissingColumns=True
    )
    totals = combined.groupBy("id_produto").agg(
        F.max("categoria").alias("categoria"),
        F.count("valor_liquido").alias("line_count"),
        F.expr("sum(greatest(quantidade, 0)) AS units_sold"),
        F.expr("-sum(least(quantidade, 0)) AS units_returned"),
        total("valor_liquido").alias("net"),
        F.max("known").alias("known"),
    )
    return build_aggregate_upsert_writer(
        totals.filter("known AND line_count > 0").drop("known"), store, PRODUCT_TOTALS
    )


def build_store_daily_orders_writer(
    orders: DataFrame, sellers: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Build a writer that maintains order header count and value per order date and store.

    Headers are deduplicated across batches, and that set is the only streaming state. New headers are pre-aggregated
    per seller before the join to sellers, which reduces the web shop to one row per day and avoids skew. They are
    then added to the stored totals.
    """
    seller_stores = materialize(sellers.select("id_vendedor", "id_loja"), "sellers")

    def aggregate_totals(df: DataFrame, *group_by: str) -> DataFrame:
        return df.groupBy(*group_by).agg(
            F.sum("headers").alias("headers"),
            sum_or_zero("order_value").alias("order_value"),
            F.max("largest_order").alias("largest_order"),
        )

    def update_totals(draft: DraftRelease, batch_df: DataFrame) -> None:
        by_header = batch_df.selectExpr(
            "*",
            "1L AS headers",
            "valor_total AS order_value",
            "valor_total AS largest_order",
        )
        by_seller = aggregate_totals(by_header, "data_pedido", "id_vendedor")
        subtotals = lookup(by_seller, seller_stores, "id_vendedor", "left").drop(
            "id_vendedor"
        )
        if STORE_DAILY_ORDERS.changes in draft:
            dates = batch_df.select("data_pedido").distinct()
            subtotals = subtotals.unionByName(
                STORE_DAILY_ORDERS.current(draft).join(
                    dates, "data_pedido", "left_semi"
                )
            )
        STORE_DAILY_ORDERS.record(
            draft, aggregate_totals(subtotals, *STORE_DAILY_ORDERS.key)
        )

    headers = _deduplicate_stream(typed.parse_orders(orders, "data_pedido"))
    return publish_each_batch_once(
        headers, store, STORE_DAILY_ORDERS.name, update_totals
    )


def build_delivery_status_writer(
    orders: DataFrame, deliveries: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Build a writer that maintains the status and dates of each order id seen in either stream.

    The status is `no_order`, `waiting`, `undated` or `delivered`. A single aggregation over both streams keeps four
    small values per order, whereas a stream-stream join would keep every row and could not emit an unmatched one
    without a watermark.
    """
    order_events = typed.parse_orders(orders).selectExpr(
        "id_pedido", "data_pedido", "true AS is_header"
    )
    delivery_events = typed.parse_deliveries(deliveries).selectExpr(
        "id_pedido", "data_entrega", "false AS is_header"
    )
    order_state = (
        order_events.unionByName(delivery_events, allowMissingColumns=True)
        .groupBy("id_pedido")
        .agg(
            F.min("data_pedido").alias("data_pedido"),
            F.max("data_entrega").alias("data_entrega"),
            F.expr("any(is_header) AS has_header"),
            F.expr("any(NOT is_header) AS has_delivery"),
        )
    )
    status = order_state.selectExpr(
        "id_pedido",
        "data_pedido",
        "data_entrega",
        "datediff(data_entrega, data_pedido) AS lead_days",
        """CASE WHEN NOT has_header THEN 'no_order'
                WHEN NOT has_delivery THEN 'waiting'
                WHEN data_entrega IS NULL THEN 'undated'
                ELSE 'delivered' END AS status""",
    )
    return build_aggregate_upsert_writer(status, store, DELIVERY_STATUS)


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the first batch that contains it.

    Streaming `dropDuplicates` shuffles every duplicate of a row to one task, while an aggregation combines them before
    the shuffle. `current_timestamp` is fixed per batch, so a row is new if all its duplicates share one timestamp.
    """
    timestamped = stream.withColumn("seen", F.current_timestamp())
    flagged = timestamped.groupBy(*stream.columns).agg(
        F.expr("min(seen) = max(seen) AS is_new")
    )
    return flagged.filter("is_new").drop("is_new")
