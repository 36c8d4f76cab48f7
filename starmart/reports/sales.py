"""Sales reports by period, customer segment, store, seller and manager.

Each report pre-aggregates the fact table to its own grain, so subtotals and window functions run on a small input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import dates
from starmart.functions.ages import AGE_BUCKETS, UNKNOWN_AGE
from starmart.functions.amounts import TOTAL_TYPE, total, sum_or_zero
from starmart.functions.geography import NOT_STATED
from starmart.functions.text import to_sql_list
from starmart.operators.joins import lookup
from starmart.operators.rows import create_literal_df
from starmart.plans.presentation import tables as presentation
from starmart.plans.warehouse.star import Star
from starmart.sources.raw import Tables

ALL_LABEL = "ALL"

_PERIODS = {
    "ano": "year",
    "semestre": "semester",
    "trimestre": "quarter",
    "mes": "month",
}
_AMOUNTS = ("valor_bruto", "valor_desconto", "valor_liquido", "valor_frete")
_CUSTOMER_ATTRIBUTES = ("regiao", "faixa_etaria", "sexo")
_AGE_COLUMNS = ("age_unknown", "age_to_18", "age_19_30", "age_31_50", "age_over_50")


def calendar_rollup(star: Star) -> DataFrame:
    """Roll up sales metrics by month, quarter, semester and year. Includes a grand total even with no sales."""
    monthly_totals = star.sales.groupBy(
        F.trunc("data_pedido", "month").alias("day")
    ).agg(
        F.count("*").alias("fact_rows"),
        *(total(amount).alias(amount) for amount in _AMOUNTS),
        F.sum("prazo_entrega_dias").alias("lead_days"),
        F.count("prazo_entrega_dias").alias("delivered"),
    )
    placeholder_df = create_literal_df(
        monthly_totals.sparkSession, {"fact_rows": "bigint"}, [[0]]
    )
    period_exprs = (
        F.year("day"),
        dates.semester("day"),
        F.quarter("day"),
        F.month("day"),
    )
    with_periods = monthly_totals.unionByName(
        placeholder_df, allowMissingColumns=True
    ).withColumns(dict(zip(_PERIODS, period_exprs)))
    rollup_df = with_periods.rollup(*_PERIODS).agg(
        F.sum("fact_rows").alias("fact_rows"),
        *(total(amount).alias(amount) for amount in _AMOUNTS),
        F.expr("try_divide(sum(lead_days), sum(delivered)) AS prazo_medio_entrega"),
        F.expr(
            f"elt(bit_count(grouping_id()) + 1, {to_sql_list([*reversed(_PERIODS.values()), 'total'])}) AS level"
        ),
    )
    return rollup_df.filter("ano IS NOT NULL OR level = 'total'").selectExpr(
        "level", "* EXCEPT (level)"
    )


def customer_cube(star: Star) -> DataFrame:
    """Aggregate buyers, orders, units and net sales by region, age band and sex, labeling subtotals `ALL`.

    A plain cube with two distinct counts would expand each fact row 24 times. Instead, each buyer and order is
    pre-aggregated to its set of finest-grain cube cells. A buyer has one cell, and an order has several only if
    its headers reference different buyers. Only the few distinct cell sets are then exploded into subtotals.
    """
    cell_sets = _aggregate_cell_sets(_aggregate_purchases_by_cell(star))
    masked_cell_sql = f"transform(cell, (value, i) -> if(getbit(left_out, i) = 1, '{ALL_LABEL}', value))"
    grouping_masks_sql = f"sequence(0, {2 ** len(_CUSTOMER_ATTRIBUTES) - 1})"
    subtotals_sql = f"flatten(transform({grouping_masks_sql}, left_out -> transform(cells, cell -> {masked_cell_sql})))"
    exploded = cell_sets.selectExpr(
        "*", f"explode(array_distinct({subtotals_sql})) AS cell"
    )
    return exploded.groupBy(
        *(F.col("cell")[i].alias(name) for i, name in enumerate(_CUSTOMER_ATTRIBUTES))
    ).agg(
        F.sum("customers").alias("customers"),
        F.sum("orders").alias("order_count"),
        F.sum("units").alias("units"),
        total("net").alias("valor_liquido"),
    )


def store_growth(star: Star) -> DataFrame:
    """Return monthly net sales per store, with prior-month, prior-year and year-to-date values and YoY growth."""
    by_seller = star.sales.groupBy(
        "id_vendedor", F.trunc("data_pedido", "month").alias("month_start")
    )
    sales_with_store = by_seller.agg(total("valor_liquido").alias("net")).join(
        star.sellers, "id_vendedor"
    )
    monthly_totals = sales_with_store.groupBy("id_loja", "month_start").agg(
        total("net").alias("net")
    )

    def build_lagged_net_sql(lag_months: int) -> str:
        frame = f"RANGE BETWEEN {lag_months} PRECEDING AND {lag_months} PRECEDING"
        return f"max(net) OVER (PARTITION BY id_loja ORDER BY position {frame})"

    with_prior_periods = monthly_totals.withColumn(
        "position", dates.month_index("month_start")
    ).selectExpr(
        *monthly_totals.columns,
        f"{build_lagged_net_sql(1)} AS previous_month_net",
        f"{build_lagged_net_sql(12)} AS previous_year_net",
        f"cast(sum(net) OVER (PARTITION BY id_loja, year(month_start) ORDER BY position) AS {TOTAL_TYPE})"
        " AS year_to_date_net",
    )
    yoy_growth_sql = "if(previous_year_net > 0, double(net - previous_year_net) / double(previous_year_net), NULL)"
    return with_prior_periods.withColumn("yearly_growth", F.expr(yoy_growth_sql))


def seller_ranking(star: Star) -> DataFrame:
    """Return each seller's yearly net sales, rank within the store and share of its total. Ties get the same rank."""
    yearly_totals = star.sales.groupBy(
        F.year("data_pedido").alias("ano"), "id_vendedor"
    ).agg(
        F.count_distinct("id_pedido").alias("order_count"),
        total("valor_liquido").alias("net"),
    )
    return yearly_totals.join(star.sellers, "id_vendedor").selectExpr(
        "ano",
        "id_vendedor",
        "id_loja",
        "nome_vendedor",
        "order_count",
        "net",
        "rank() OVER (PARTITION BY id_loja, ano ORDER BY net DESC) AS store_rank",
        "try_divide(double(net), double(sum(net) OVER (PARTITION BY id_loja, ano))) AS store_share",
    )


def manager_sales_by_age(presentation_star: Tables) -> DataFrame:
    """Return each manager's quarterly sales, pivoted by age bucket. Sales without a manager form one group."""
    buckets = dict(zip(_AGE_COLUMNS, (UNKNOWN_AGE, *AGE_BUCKETS), strict=True))
    fact = presentation_star[presentation.FACT.name]
    by_manager_quarter = fact.groupBy(
        "id_gerente",
        F.expr("year(dt_venda) AS ano"),
        F.expr("quarter(dt_venda) AS trimestre"),
    )
    totals = by_manager_quarter.agg(
        F.count_distinct("id_loja").alias("stores"),
        *(
            sum_or_zero(f"if(id_fx_etaria = {bucket.key}, valor_total, NULL)").alias(
                name
            )
            for name, bucket in buckets.items()
        ),
        sum_or_zero("valor_total").alias("valor_total"),
    )
    with_manager = totals.join(
        presentation_star[presentation.MANAGER.name], "id_gerente", "left"
    )
    return with_manager.select(
        "id_gerente",
        "ano",
        "trimestre",
        "nome_gerente",
        "stores",
        *buckets,
        "valor_total",
    )


def _aggregate_purchases_by_cell(star: Star) -> DataFrame:
    """Aggregate units and net sales by order and buyer, with the buyer's attributes in the `cell` array column."""
    purchases = star.sales.groupBy(
        "id_pedido", "id_cliente", "id_cidade", "sk_faixa_etaria", "sexo"
    ).agg(F.sum("quantidade").alias("units"), total("valor_liquido").alias("net"))
    with_age_band = lookup(purchases, star.age_bands, "sk_faixa_etaria", "left")
    attributes_sql = ", ".join(
        f"coalesce({column}, '{NOT_STATED}')"
        for column in ("regiao", "descricao", "sexo")
    )
    return lookup(with_age_band, star.cities, "id_cidade", "left").withColumn(
        "cell", F.expr(f"array({attributes_sql})")
    )


def _aggregate_cell_sets(purchases: DataFrame) -> DataFrame:
    """Count buyers and orders by their exact set of `cells`. Units and net sales are summed from buyer rows only."""
    unpivoted = purchases.selectExpr(
        "cell",
        "stack(2, true, id_cliente, units, net, false, id_pedido, NULL, NULL) AS (is_buyer, id, units, net)",
    )
    sum_exprs = (F.sum("units").alias("units"), total("net").alias("net"))
    cells_by_entity = unpivoted.groupBy("is_buyer", "id").agg(
        F.sort_array(F.collect_set("cell")).alias("cells"), *sum_exprs
    )
    return cells_by_entity.groupBy("cells").agg(
        F.expr("count_if(is_buyer) AS customers"),
        F.expr("count_if(NOT is_buyer) AS orders"),
        *sum_exprs,
    )
