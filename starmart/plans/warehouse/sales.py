"""Build sales at the grain of the warehouse fact table: one row per order line, order header and delivery.

Duplicate headers and multiple deliveries fan out an order's lines and inflate its revenue. This is part of the fact
table's definition; `quality.reconciliation.compute_fanout_inflation` measures the effect.

Order-level data is joined at order grain first, so the lines, which are the largest feed, are shuffled by order only
once. Feeds that are staged in buckets by order use a bucketed join instead, and only their skewed orders are shuffled,
so that those can be split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.amounts import (
    discount_amount,
    freight_share,
    gross_amount,
    net_amount,
)
from starmart.operators.joins import join_large, lookup
from starmart.operators.rows import drop_null_rows
from starmart.plans.staging import by_order, typed
from starmart.sources.delimited import BAD_LINE_COLUMN, format_line_sql
from starmart.sources.feeds import ORDER_LINES
from starmart.sources.raw import Tables

REQUIRED_MEASURES = ("quantidade", "valor_bruto", "valor_desconto", "valor_liquido")
AMOUNT_INPUTS = (
    "quantidade",
    "preco_unitario",
    "desconto",
    "custo_frete",
    "order_quantity",
)
SALES_LINE_COLUMNS = (
    "id_pedido",
    "id_produto",
    "id_cliente",
    "id_vendedor",
    "data_pedido",
    "data_entrega",
    "transportadora",
    *REQUIRED_MEASURES,
    "valor_frete",
    "valor_total_pedido",
)


def line_amounts() -> dict[str, Column]:
    """Return the gross, discount and net expressions for a parsed line, using its unit price, not the list price."""
    return {
        "valor_bruto": gross_amount("quantidade", "preco_unitario"),
        "valor_desconto": discount_amount("quantidade", "preco_unitario", "desconto"),
        "valor_liquido": net_amount("quantidade", "preco_unitario", "desconto"),
    }


def sale_amounts() -> dict[str, Column]:
    """Return the `line_amounts` expressions plus allocated freight, all computed from `AMOUNT_INPUTS`."""
    return line_amounts() | {
        "valor_frete": freight_share("custo_frete", "quantidade", "order_quantity")
    }


def priced_lines(rows: DataFrame) -> DataFrame:
    """Parse raw order lines and add the `line_amounts` columns."""
    return typed.parse_order_lines(rows).withColumns(line_amounts())


def sum_order_quantities(lines: DataFrame) -> DataFrame:
    """Return the total quantity per order, which is the denominator for freight allocation."""
    return lines.groupBy("id_pedido").agg(F.expr("sum(quantidade) AS order_quantity"))


def build_sales_lines(feeds: Tables) -> DataFrame:
    """Return every priced line that has an order header, with allocated freight. Master data is not joined."""

    def join_feeds(subset: Tables, bucketed: bool) -> DataFrame:
        lines = priced_lines(subset["itens_pedidos"])
        shipments = _build_shipments(
            typed.parse_orders(subset["pedidos"]), subset["entregas"], bucketed
        )
        return (
            _join_lines_to_shipments_bucketed(lines, shipments)
            if bucketed
            else _join_lines_to_shipments(lines, shipments, sum_order_quantities(lines))
        )

    return _joined(feeds, join_feeds).selectExpr(*SALES_LINE_COLUMNS)


def build_attributed_sales(
    feeds: Tables,
    customers: DataFrame,
    products: DataFrame,
    keep_unpriced: bool = False,
    per_shipment: Sequence[DataFrame] = (),
    find_product: Callable[[DataFrame, DataFrame, str], DataFrame] = lookup,
) -> DataFrame:
    """Return the sales lines that have an order date and a match in both `customers` and `products`.

    The result includes all customer and product columns and the delivery lead time. Each table in `per_shipment` is
    left-joined on its first column at header and delivery grain. Lines missing any of the `REQUIRED_MEASURES` are
    dropped, unless `keep_unpriced` is set so the caller can quarantine them; their raw text is then in `bad_line`.
    Freight is allocated over the unfiltered lines, so a dropped line's share is not redistributed to the others.
    `find_product` is the function that joins the lines to `products`.
    """

    def filter_lines(lines: DataFrame) -> DataFrame:
        return lines if keep_unpriced else drop_null_rows(lines, *REQUIRED_MEASURES)

    def join_feeds(subset: Tables, bucketed: bool) -> DataFrame:
        lines = (_price_lines_keeping_raw_text if keep_unpriced else priced_lines)(
            subset["itens_pedidos"]
        )
        orders = typed.parse_orders(subset["pedidos"], "id_cliente", "data_pedido")
        if bucketed:
            # Join customers first so that, if they are too large to broadcast, only the headers lose their bucketing.
            shipments = _build_shipments(
                lookup(orders, customers, "id_cliente"), subset["entregas"], bucketed
            )
        else:
            shipments = lookup(
                _build_shipments(orders, subset["entregas"], bucketed),
                customers,
                "id_cliente",
            )
        for lookup_df in per_shipment:
            shipments = lookup(shipments, lookup_df, lookup_df.columns[0], "left")
        if bucketed:
            return find_product(
                filter_lines(_join_lines_to_shipments_bucketed(lines, shipments)),
                products,
                "id_produto",
            )
        return _join_lines_to_shipments(
            find_product(filter_lines(lines), products, "id_produto"),
            shipments,
            sum_order_quantities(lines),
        )

    return _joined(feeds, join_feeds)


def _price_lines_keeping_raw_text(rows: DataFrame) -> DataFrame:
    raw_columns = {f"_{name}": F.col(name) for name in ORDER_LINES.columns}
    is_unpriced = " OR ".join(f"{name} IS NULL" for name in REQUIRED_MEASURES)
    raw_text = F.expr(f"if({is_unpriced}, {format_line_sql(raw_columns)}, NULL)")
    return (
        priced_lines(rows.withColumns(raw_columns))
        .withColumn(BAD_LINE_COLUMN, raw_text)
        .drop(*raw_columns)
    )


def _joined(feeds: Tables, join_fn: Callable[[Tables, bool], DataFrame]) -> DataFrame:
    return by_order.joined(feeds, join_fn).withColumns(
        {
            "valor_frete": sale_amounts()["valor_frete"],
            "prazo_entrega_dias": F.datediff("data_entrega", "data_pedido"),
        }
    )


def _build_shipments(
    orders: DataFrame, raw_deliveries: DataFrame, bucketed: bool
) -> DataFrame:
    headers = orders.withColumnRenamed("valor_total", "valor_total_pedido")
    deliveries = typed.parse_deliveries(raw_deliveries)
    return by_order.join_deliveries(headers, deliveries, bucketed)


def _join_lines_to_shipments(
    lines: DataFrame, shipments: DataFrame, quantities: DataFrame
) -> DataFrame:
    # Every order has a quantity row, but a left join lets Spark eliminate the join from plans that do not use freight.
    return lookup(
        join_large(lines, shipments, "id_pedido"), quantities, "id_pedido", "left"
    )


def _join_lines_to_shipments_bucketed(
    lines: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Sort-merge join bucketed lines to shipments.

    No order is skewed here, so the order quantity can be a window aggregate that reuses the join's scan and sort.
    """
    lines_with_totals = lines.selectExpr(
        "*", "sum(quantidade) OVER (PARTITION BY id_pedido) AS order_quantity"
    )
    return lines_with_totals.join(shipments.hint("merge"), "id_pedido")
