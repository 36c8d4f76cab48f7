"""Tests for the shuffle cost of filtering sales by order and joining staged orders to customers."""

from __future__ import annotations

from starmart.plans.staging.by_order import OrderLayout
from starmart.plans.warehouse.sales import build_attributed_sales
from starmart.plans.warehouse.star import filter_sales_by_orders
from starmart.plans.warehouse.tables import FACT
from tests.support import rows, settings, get_shuffle_metric
from tests.test_by_order import stage_feeds
from tests.test_scale import LARGE_INPUT_CONF


def test_filter_by_orders_does_not_shuffle_unmatched_sales(spark, table):
    fact = FACT.conform(
        spark.range(9000).selectExpr(*(f"id div 3 AS {name}" for name in FACT.columns))
    )
    with settings(spark, LARGE_INPUT_CONF):
        sales = filter_sales_by_orders(
            {FACT.name: fact}, table("id_pedido bigint", [[7], [2000], [5000]])
        )[FACT.name]
        assert (
            rows(sales) == rows(fact.filter("numero_pedido IN (7, 2000)"))
            and get_shuffle_metric(sales) < 30
        )


def test_joining_headers_to_customers_does_not_shuffle_bucketed_deliveries(
    spark, store, feeds, table
):
    deliveries = [f"{delivery_id};7;;X;3" for delivery_id in range(200)]
    inputs = feeds(
        pedidos=["7;1;;1/1/2024;", "8;1;;1/1/2024;"],
        itens_pedidos=["8;1;1;2;"],
        entregas=deliveries,
    )
    stage_feeds(store, inputs, OrderLayout(2, 1, 8))
    with settings(spark, LARGE_INPUT_CONF):
        sales = build_attributed_sales(
            store, table("id_cliente bigint", [[1]]), table("id_produto bigint", [[1]])
        )
        assert rows(sales, "id_pedido") == [(8,)] and get_shuffle_metric(sales) < 30
