"""Approximate per-store metrics computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import sketches
from starmart.functions.amounts import AMOUNT_TYPE
from starmart.operators.joins import lookup
from starmart.plans.staging import typed
from starmart.plans.warehouse.star import Star
from starmart.sources.raw import Tables

BUYER_SKETCHES = "buyer_sketches"
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_MONEY_SCALE = 2


def build_buyer_sketches(feeds: Tables, star: Star) -> DataFrame:
    """Return the order header count and a mergeable sketch of distinct customers per store and month."""
    orders = typed.parse_orders(
        feeds["pedidos"], "id_cliente", "id_vendedor", "data_pedido"
    )
    by_store_month = lookup(orders, star.sellers, "id_vendedor").groupBy(
        "id_loja", F.trunc("data_pedido", "month").alias("month_start")
    )
    return by_store_month.agg(
        F.count("*").alias("headers"),
        sketches.distinct_sketch("id_cliente").alias("buyers"),
    )


def estimate_distinct_buyers(buyer_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per store and month, per store, per month and overall.

    Only the output of `build_buyer_sketches` is needed. Filter it first to cover a specific range of months or
    set of stores.
    """
    cube_df = buyer_sketches.cube("id_loja", "month_start").agg(
        F.expr(
            "elt(int(grouping_id()) + 1, 'store_month', 'store', 'month', 'total') AS level"
        ),
        F.sum("headers").alias("headers"),
        F.theta_sketch_estimate(sketches.merge_distinct_sketches("buyers")).alias(
            "buyers"
        ),
    )
    return cube_df.selectExpr("level", "* EXCEPT (level)")


def estimate_order_value_quantiles(feeds: Tables, star: Star) -> DataFrame:
    """Estimate order total quantiles per store and year. Orders with unknown sellers are grouped under a null store."""
    orders = typed.parse_orders(feeds["pedidos"], "data_pedido", "valor_total")
    orders_with_store = lookup(orders, star.sellers, "id_vendedor", "left")
    by_store_year = orders_with_store.withColumn(
        "cents", sketches.to_scaled_integer("valor_total", _MONEY_SCALE)
    ).groupBy("id_loja", F.year("data_pedido").alias("ano"))
    value_sketch = sketches.quantile_sketch("cents")
    return by_store_year.agg(
        F.count("*").alias("headers"),
        *(
            sketches.sketch_quantile(value_sketch, q, _MONEY_SCALE, AMOUNT_TYPE).alias(
                name
            )
            for name, q in ORDER_VALUE_QUANTILES.items()
        ),
    )
