"""Reconciliation checks between the source feeds and the star schemas, and between the two star schemas."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import ages
from starmart.functions.amounts import TOTAL_TYPE, sum_or_zero
from starmart.operators.joins import lookup
from starmart.operators.rows import create_literal_df, union_all
from starmart.plans.staging import typed
from starmart.plans.warehouse.orders import aggregate_line_totals
from starmart.plans.warehouse.sales import REQUIRED_MEASURES, line_amounts
from starmart.plans.warehouse.star import Star
from starmart.sources.feeds import ORDER_LINES
from starmart.sources.raw import Tables

# Load outcomes of an order line, in the order the load checks them. The first matching condition applies.
LINE_OUTCOMES = {
    "bad_order_id": "id_pedido IS NULL",
    "bad_product_id": "id_produto IS NULL",
    "no_order": "has_customer IS NULL",
    "unknown_product": "known_product IS NULL",
    "unknown_customer": "NOT has_customer",
    "no_order_date": "NOT has_dated_customer",
    "bad_amount": "unpriced",
    "loaded": "true",
}


def count_line_outcomes(feeds: Tables, star: Star) -> DataFrame:
    """Count lines and units per load outcome. Each staged line counts once, regardless of header or delivery fan-out."""
    customers = star.customers.selectExpr("id_cliente", "true AS known")
    headers = lookup(
        typed.parse_orders(feeds["pedidos"]), customers, "id_cliente", "left"
    )
    orders = headers.groupBy("id_pedido").agg(
        F.expr("any(known IS TRUE) AS has_customer"),
        F.expr("any(known IS TRUE AND data_pedido IS NOT NULL) AS has_dated_customer"),
    )
    missing_measure_sql = " OR ".join(
        f"{measure} IS NULL" for measure in REQUIRED_MEASURES
    )
    priced_lines = typed.parse_feed(feeds["itens_pedidos"], ORDER_LINES).withColumns(
        line_amounts()
    )
    lines = priced_lines.selectExpr(
        "id_pedido", "id_produto", "quantidade", f"{missing_measure_sql} AS unpriced"
    )
    lines = lookup(
        lines,
        star.products.selectExpr("id_produto", "true AS known_product"),
        "id_produto",
        "left",
    )
    outcome_cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in LINE_OUTCOMES.items()
    )
    classified = lookup(lines, orders, "id_pedido", "left").selectExpr(
        f"CASE {outcome_cases} END AS fate", "1 AS lines", "quantidade"
    )
    zero_counts = create_literal_df(
        classified.sparkSession,
        dict(classified.dtypes),
        [(name, 0, 0) for name in LINE_OUTCOMES],
    )
    by_outcome = classified.union(zero_counts).groupBy("fate")
    return by_outcome.agg(
        F.sum("lines").alias("line_count"), F.sum("quantidade").alias("units")
    )


def find_freight_differences(feeds: Tables, star: Star) -> DataFrame:
    """Return orders whose allocated freight in the fact table differs from the carrier charges.

    `cause` is `not_in_fact` if the order has no fact rows, `rounding` if the difference is within half a cent
    per fact row, and `unallocated` otherwise.
    """
    charges = typed.parse_deliveries(feeds["entregas"]).selectExpr(
        "id_pedido", "custo_frete", "true AS charge"
    )
    allocations = star.sales.selectExpr("id_pedido", "valor_frete", "false AS charge")
    orders = (
        charges.unionByName(allocations, allowMissingColumns=True)
        .groupBy("id_pedido")
        .agg(
            sum_or_zero("custo_frete").alias("charged"),
            sum_or_zero("valor_frete").alias("allocated"),
            F.expr("count_if(NOT charge) AS fact_rows"),
        )
    )
    return orders.filter("charged != allocated").selectExpr(
        "*",
        f"cast(charged - allocated AS {TOTAL_TYPE}) AS difference",
        """CASE WHEN fact_rows = 0 THEN 'not_in_fact'
                WHEN abs(charged - allocated) <= 0.005 * fact_rows THEN 'rounding'
                ELSE 'unallocated' END AS cause""",
    )


def find_order_total_mismatches(feeds: Tables) -> DataFrame:
    """Return orders whose header total does not exactly match the net total of their lines, with a `status`."""
    orders = typed.get_unique_orders(feeds["pedidos"]).join(
        aggregate_line_totals(feeds["itens_pedidos"]), "id_pedido", "left"
    )
    compared = orders.selectExpr(
        "id_pedido",
        "valor_total",
        "coalesce(line_count, 0) AS line_count",
        "lines_net",
        f"cast(valor_total - lines_net AS {TOTAL_TYPE}) AS difference",
        """CASE WHEN line_count IS NULL THEN 'no_lines'
                WHEN valor_total IS NULL THEN 'no_total'
                WHEN priced_lines < line_count THEN 'bad_line'
                WHEN valor_total > lines_net THEN 'header_higher'
                WHEN valor_total < lines_net THEN 'header_lower' END AS status""",
    )
    return compared.filter("status IS NOT NULL")


def compute_fanout_inflation(feeds: Tables) -> DataFrame:
    """Return orders whose fact rows are duplicated by join fan-out, with the number of `copies` and excess revenue."""
    headers = typed.parse_orders(feeds["pedidos"]).selectExpr(
        "id_pedido", "true AS header"
    )
    deliveries = typed.parse_deliveries(feeds["entregas"]).selectExpr(
        "id_pedido", "false AS header"
    )
    orders = (
        headers.union(deliveries)
        .groupBy("id_pedido")
        .agg(
            F.expr("count_if(header) AS headers"),
            F.expr("count_if(NOT header) AS deliveries"),
        )
    )
    fanout_orders = orders.selectExpr(
        "*", "headers * greatest(deliveries, 1) AS copies"
    ).filter("copies > 1")
    return fanout_orders.join(
        aggregate_line_totals(feeds["itens_pedidos"]), "id_pedido"
    ).selectExpr(
        *orders.columns,
        "line_count",
        "copies",
        f"cast(coalesce(lines_net, 0) AS {TOTAL_TYPE}) AS net_once",
        f"cast(coalesce(lines_net, 0) * (copies - 1) AS {TOTAL_TYPE}) AS net_excess",
    )


def compare_stars(star: Star, presentation_fact: DataFrame) -> DataFrame:
    """Compare row counts, units and gross value of both fact tables per order month, using 0 for missing data."""
    facts_by_side = {
        "warehouse": star.sales.selectExpr(
            "data_pedido AS day", "quantidade", "valor_bruto AS gross"
        ),
        "presentation": presentation_fact.selectExpr(
            "dt_venda AS day", "quantidade", "valor_total AS gross"
        ),
    }
    combined = union_all(
        fact.withColumn("side", F.lit(side)) for side, fact in facts_by_side.items()
    )
    agg_exprs = []
    for side in facts_by_side:
        agg_exprs += [
            F.expr(f"count_if(side = '{side}') AS {side}_rows"),
            F.expr(
                f"coalesce(sum(if(side = '{side}', quantidade, 0)), 0) AS {side}_units"
            ),
            sum_or_zero(f"if(side = '{side}', gross, NULL)").alias(f"{side}_gross"),
        ]
    monthly_totals = combined.groupBy(F.trunc("day", "month").alias("month_start")).agg(
        *agg_exprs
    )
    return monthly_totals.selectExpr(
        "*",
        f"cast(warehouse_gross - presentation_gross AS {TOTAL_TYPE}) AS gross_difference",
    )


def compare_age_rules(star: Star, as_of_dates: Sequence[date]) -> DataFrame:
    """Count customers and age mismatches per as-of date, warehouse age band and presentation age bucket."""
    birth_date_counts = star.customers.groupBy("data_nascimento").count()
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in as_of_dates)
    with_ages = birth_date_counts.selectExpr(
        "*", f"explode(array({date_literals})) AS as_of"
    ).withColumns(
        {
            "completed": ages.completed_age("data_nascimento", "as_of"),
            "reached": ages.calendar_age("data_nascimento", "as_of"),
        }
    )
    grouped = with_ages.groupBy(
        "as_of",
        ages.age_band("completed").alias("sk_faixa_etaria"),
        ages.age_bucket("reached").alias("id_fx_etaria"),
    )
    return grouped.agg(
        F.expr("sum(count) AS customers"),
        F.expr("sum(if(completed != reached, count, 0)) AS ages_differ"),
    )
