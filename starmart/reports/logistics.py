"""Reports on carrier performance, shipping lanes, freight allocation and undelivered orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.amounts import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    TOTAL_TYPE,
    freight_share,
    total,
    sum_or_zero,
)
from starmart.operators.joins import lookup
from starmart.operators.running import add_running_totals
from starmart.plans.staging import typed
from starmart.plans.warehouse.members import UNKNOWN_CARRIER
from starmart.plans.warehouse.star import Star
from starmart.sources.raw import Tables


def timed_deliveries(feeds: Tables) -> DataFrame:
    """Join deduplicated deliveries to their order header and add `lead_days`.

    Excludes rows without a delivery date or order date, and orders with conflicting headers.
    """
    deliveries = typed.parse_deliveries(feeds["entregas"], "data_entrega").distinct()
    joined = lookup(
        deliveries,
        typed.get_unique_orders(feeds["pedidos"], "data_pedido"),
        "id_pedido",
    )
    return joined.withColumn("lead_days", F.datediff("data_entrega", "data_pedido"))


def compute_carrier_performance(feeds: Tables) -> DataFrame:
    """Compute delivery counts, freight and lead times per carrier and delivery quarter.

    Deliveries dated before their order are counted but excluded from the lead time statistics. Percentiles are
    exact and computed from a histogram of lead days, so no task has to hold all of a carrier's deliveries.
    """
    group_cols = ("transportadora", "ano", "trimestre")
    by_lead_days = timed_deliveries(feeds).groupBy(
        F.expr(
            f"coalesce(nullif(transportadora, ''), '{UNKNOWN_CARRIER}') AS transportadora"
        ),
        F.expr("year(data_entrega) AS ano"),
        F.expr("quarter(data_entrega) AS trimestre"),
        F.expr("if(lead_days >= 0, lead_days, NULL) AS days"),
    )
    histogram = by_lead_days.agg(
        F.count("*").alias("deliveries"), total("custo_frete").alias("freight")
    )
    valid_count = F.expr("sum(if(days IS NULL, 0, deliveries))")
    group_window = Window.partitionBy(*group_cols)
    cumulative_histogram = histogram.withColumns(
        {
            "this_fast": valid_count.over(group_window.orderBy("days")),
            "timed": valid_count.over(group_window),
        }
    )
    return cumulative_histogram.groupBy(*group_cols).agg(
        F.sum("deliveries").alias("deliveries"),
        F.expr("sum(if(days IS NULL, deliveries, 0)) AS before_order"),
        sum_or_zero("freight").alias("freight"),
        F.expr("try_divide(sum(days * deliveries), max(timed)) AS mean_days"),
        F.expr("min(if(this_fast >= 0.5 * timed, days, NULL)) AS median_days"),
        F.expr("min(if(this_fast >= 0.9 * timed, days, NULL)) AS p90_days"),
    )


def get_seller_locations(star: Star) -> DataFrame:
    """Return each seller's store with its city, state and region."""
    store_locations = star.stores.select("id_loja", "id_cidade").join(
        star.cities, "id_cidade"
    )
    return lookup(star.sellers, store_locations, "id_loja").selectExpr(
        "id_vendedor",
        "id_loja",
        "id_cidade AS id_cidade_loja",
        "uf AS uf_loja",
        "regiao AS regiao_loja",
    )


def shipping_lanes(star: Star) -> DataFrame:
    """Aggregate order count, net sales, freight and mean lead time by store state and customer state."""
    customer_states = star.cities.selectExpr("id_cidade", "uf AS uf_cliente")
    sales = lookup(
        lookup(star.sales, get_seller_locations(star), "id_vendedor"),
        customer_states,
        "id_cidade",
    )
    lanes = sales.groupBy("uf_loja", "uf_cliente").agg(
        F.count_distinct("id_pedido").alias("order_count"),
        sum_or_zero("valor_liquido").alias("net"),
        sum_or_zero("valor_frete").alias("freight"),
        F.avg("prazo_entrega_dias").alias("mean_days"),
    )
    freight_share_sql = (
        "if(net > 0, double(freight) / double(net), NULL) AS freight_share"
    )
    return lanes.selectExpr("* EXCEPT (mean_days)", freight_share_sql, "mean_days")


def balanced_freight(feeds: Tables) -> DataFrame:
    """Allocate each order's freight to its products in proportion to units, preserving the total to the cent.

    The fact table rounds each allocation independently, so 10.00 over three lines sums to 9.99. This rounds the
    cumulative freight instead and takes the difference from the previous product. Returns are allocated no freight.
    If the order has no purchased units or the charge overflows the amount type, its freight is reported in a row
    with a null product.
    """
    lines = typed.parse_order_lines(feeds["itens_pedidos"], "quantidade").filter(
        "quantidade > 0"
    )
    product_units = lines.groupBy("id_pedido", "id_produto").agg(
        F.sum("quantidade").alias("units")
    )
    cumulative_units = add_running_totals(
        product_units, ["id_pedido", "id_produto"], {"so_far": "units"}
    )
    unit_ranges = cumulative_units.groupBy("id_pedido").agg(
        F.expr("min(so_far - units) AS start"), F.sum("units").alias("whole")
    )
    deliveries = typed.parse_deliveries(feeds["entregas"]).distinct()
    charges = deliveries.groupBy("id_pedido").agg(
        sum_or_zero("custo_frete").alias("freight")
    )
    charges = charges.withColumn(
        "charged", F.col("freight").try_cast(AMOUNT_TYPE)
    ).join(unit_ranges, "id_pedido", "left")
    is_allocatable = F.expr("charged IS NOT NULL AND whole IS NOT NULL")
    cum_freight, prev_cum_freight = (
        freight_share("charged", f"({end} - start)", "whole")
        for end in ("so_far", "so_far - units")
    )
    joined = lookup(cumulative_units, charges.filter(is_allocatable), "id_pedido")
    allocated = joined.select(
        *product_units.columns,
        (cum_freight - prev_cum_freight).cast(TOTAL_TYPE).alias("freight"),
    )
    return allocated.unionByName(
        charges.filter(~is_allocatable).select("id_pedido", "freight"),
        allowMissingColumns=True,
    )


def booked_and_delivered(star: Star) -> DataFrame:
    """Return net sales by order month and by delivery month, with the running undelivered balance."""
    by_month_pair = star.sales.groupBy(
        F.trunc("data_pedido", "month").alias("booked"),
        F.trunc("data_entrega", "month").alias("delivered"),
    )
    unpivoted = by_month_pair.agg(total("valor_liquido").alias("net")).selectExpr(
        "stack(2, booked, net, NULL, if(delivered IS NULL, net, NULL), delivered, NULL, net, NULL)"
        " AS (month_start, booked_net, delivered_net, never_delivered_net)"
    )
    sum_exprs = (sum_or_zero(name).alias(name) for name in unpivoted.columns[1:])
    monthly_totals = (
        unpivoted.filter("month_start IS NOT NULL")
        .groupBy("month_start")
        .agg(*sum_exprs)
    )
    # The unpartitioned window is safe: there is only one row per calendar month.
    balance_sql = f"cast(sum(booked_net - delivered_net) OVER (ORDER BY month_start) AS {TOTAL_TYPE}) AS balance"
    return monthly_totals.selectExpr("*", balance_sql)


def count_orders_in_transit(feeds: Tables, star: Star) -> DataFrame:
    """Count the orders that are placed but still awaiting their last delivery, per store and calendar date.

    To avoid exploding orders into one row per day, each emits a +1 delta on its order date and a -1 delta on its
    last delivery date. A running sum gives the store's backlog at each change, which is forward-filled to the next.
    """
    # The unpartitioned window is safe: there is only one row per calendar date.
    date_index = star.dates.selectExpr(
        "data", "row_number() OVER (ORDER BY data) AS day"
    )
    deltas = lookup(_build_transit_deltas(feeds, star), date_index, "data")
    opening_balances = star.stores.selectExpr("id_loja", "1 AS day", "0 AS orders")
    daily_deltas = (
        deltas.unionByName(opening_balances, allowMissingColumns=True)
        .groupBy("id_loja", "day")
        .agg(F.sum("orders").alias("orders"), sum_or_zero("value").alias("value"))
    )
    store_window = Window.partitionBy("id_loja").orderBy("day")
    last_day = star.dates.agg(F.count("*").cast("int")).scalar()
    backlog = daily_deltas.select(
        "id_loja",
        F.sequence(
            "day", F.coalesce(F.lead("day").over(store_window) - 1, last_day)
        ).alias("valid_on"),
        F.sum("orders").over(store_window).alias("open_orders"),
        F.sum("value").over(store_window).cast(TOTAL_TYPE).alias("open_value"),
    )
    daily_backlog = backlog.withColumn("day", F.explode("valid_on")).join(
        date_index, "day"
    )
    return daily_backlog.select("id_loja", "data", "open_orders", "open_value")


def _build_transit_deltas(feeds: Tables, star: Star) -> DataFrame:
    """Emit two backlog deltas per order in transit for at least a day: +1 when placed, -1 on its last delivery."""
    last_deliveries = (
        typed.parse_deliveries(feeds["entregas"])
        .groupBy("id_pedido")
        .agg(F.max("data_entrega").alias("done"))
    )
    orders = (
        typed.get_unique_orders(feeds["pedidos"])
        .join(last_deliveries, "id_pedido")
        .filter("done > data_pedido")
    )
    return lookup(orders, star.sellers, "id_vendedor").selectExpr(
        "id_loja",
        "stack(2, data_pedido, 1, valor_total, done, -1, -valor_total) AS (data, orders, value)",
    )
