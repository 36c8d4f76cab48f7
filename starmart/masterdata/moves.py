"""Measure how overwriting a customer's city (SCD Type 1) reattributes sales between states."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.amounts import total, sum_or_zero
from starmart.functions.dates import ceil_utc_epoch_day
from starmart.functions.geography import NOT_STATED
from starmart.operators.joins import lookup
from starmart.plans.staging import typed
from starmart.plans.warehouse.star import Star
from starmart.sources.raw import Tables


def aggregate_sales_by_state_move(
    feeds: Tables, star: Star, city_history: DataFrame
) -> DataFrame:
    """Aggregate orders by the customer's state as of 00:00 UTC on the order date and by their current state.

    Orders and city changes are unioned into one timeline per customer to avoid a range join. Orders are aggregated
    per day and only versions valid at some midnight are kept, so a timeline has at most two rows per date.
    """
    state_periods = lookup(city_history, star.cities, "id_cidade", "left").select(
        "id_cliente",
        ceil_utc_epoch_day("valid_from").alias("day"),
        ceil_utc_epoch_day("valid_to").alias("until"),
        F.coalesce("uf", F.lit(NOT_STATED)).alias("uf"),
    )
    orders = typed.get_unique_orders(feeds["pedidos"], "id_cliente", "data_pedido")
    daily_orders = orders.groupBy(
        "id_cliente", F.unix_date("data_pedido").alias("day")
    ).agg(F.count("*").alias("orders"), total("valor_total").alias("value"))
    timeline = state_periods.filter("(day = until) IS NOT TRUE").unionByName(
        daily_orders, allowMissingColumns=True
    )
    window = Window.partitionBy("id_cliente").orderBy(
        F.asc_nulls_first("day"), F.asc_nulls_first("orders")
    )
    last_state = F.last("uf", ignorenulls=True)
    with_states = timeline.withColumns(
        {
            "uf_then": F.coalesce(
                last_state.over(window.rowsBetween(Window.unboundedPreceding, 0)),
                F.lit(NOT_STATED),
            ),
            "uf_now": last_state.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    return (
        with_states.dropna(subset=["orders", "uf_now"])
        .groupBy("uf_then", "uf_now")
        .agg(
            F.sum("orders").alias("order_count"),
            F.count_distinct("id_cliente").alias("customers"),
            sum_or_zero("value").alias("order_value"),
        )
    )
