"""A second fact table, at order grain.

Lines and deliveries are each aggregated per order before joining, which avoids fan-out and lets every measure be
summed without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.amounts import TOTAL_TYPE, total
from starmart.plans.staging import typed
from starmart.sources.raw import Tables

ORDER_FACT = "fato_pedidos"


def aggregate_line_totals(df: DataFrame) -> DataFrame:
    """Aggregate order lines into `line_count`, `priced_lines`, `units` and `lines_net` per order."""
    return (
        typed.parse_order_lines(df)
        .groupBy("id_pedido")
        .agg(
            F.count("*").alias("line_count"),
            F.count("valor_liquido").alias("priced_lines"),
            F.sum("quantidade").alias("units"),
            total("valor_liquido").alias("lines_net"),
        )
    )


def build_order_fact(feeds: Tables) -> DataFrame:
    """Return one row per order without conflicting headers, with totals for its lines and deduplicated deliveries."""
    orders_df = typed.get_unique_orders(feeds["pedidos"])
    delivery_totals_df = (
        typed.parse_deliveries(feeds["entregas"])
        .distinct()
        .groupBy("id_pedido")
        .agg(
            F.count("*").alias("deliveries"),
            total("custo_frete").alias("freight"),
            F.min("data_entrega").alias("first_delivery"),
            F.max("data_entrega").alias("last_delivery"),
        )
    )
    joined_df = orders_df.join(
        aggregate_line_totals(feeds["itens_pedidos"]), "id_pedido", "left"
    )
    return joined_df.join(delivery_totals_df, "id_pedido", "left").selectExpr(
        *orders_df.columns,
        "coalesce(line_count, 0) AS line_count",
        "coalesce(units, 0) AS units",
        f"cast(coalesce(lines_net, 0) AS {TOTAL_TYPE}) AS lines_net",
        "coalesce(deliveries, 0) AS deliveries",
        f"cast(coalesce(freight, 0) AS {TOTAL_TYPE}) AS freight",
        "first_delivery",
        "last_delivery",
        "datediff(last_delivery, data_pedido) AS lead_days",
    )
