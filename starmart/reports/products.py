"""Sales reports by product, brand and category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.amounts import TOTAL_TYPE, total, sum_or_zero
from starmart.operators.joins import lookup
from starmart.operators.running import assign_range_blocks, add_running_totals_by_block
from starmart.plans.warehouse.star import Star

UNKNOWN_CATEGORY = "NÃO INFORMADO"
_CATEGORY_EXPR = (
    f"coalesce(nullif(upper(categoria), ''), '{UNKNOWN_CATEGORY}') AS category"
)

# A product gets the first class whose threshold exceeds the cumulative net sales share of the products ranked above it.
ABC_SHARES = {"A": "0.80", "B": "0.95"}


def top_by_state(star: Star, places: int = 10) -> DataFrame:
    """Return the top `places` products by net sales per customer state and year, breaking ties by lower product id.

    Spark applies the rank limit within each task before shuffling a state's products into one partition.
    """
    sales = lookup(star.sales, star.cities, "id_cidade")
    product_sales = sales.groupBy(
        "uf", F.year("data_pedido").alias("ano"), "id_produto"
    ).agg(total("valor_liquido").alias("net"), F.sum("quantidade").alias("units"))
    ranked = product_sales.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY uf, ano ORDER BY net DESC, id_produto) AS place",
    )
    top_products = ranked.filter(F.col("place") <= places).join(
        star.products, "id_produto"
    )
    return top_products.select(
        "uf", "ano", "place", "id_produto", "nome_produto", "net", "units"
    )


def abc_classes(star: Star) -> DataFrame:
    """Return every product with its rank by net sales, cumulative net sales and ABC class.

    Products with zero or negative net sales get a null rank and the class `none`.
    """
    product_ids = star.products.select("id_produto")
    sales = star.sales.select("id_produto", "valor_liquido").unionByName(
        product_ids, allowMissingColumns=True
    )
    product_totals = sales.groupBy("id_produto").agg(
        sum_or_zero("valor_liquido").alias("net")
    )
    sort_order = [F.desc("net"), "id_produto"]
    blocks = assign_range_blocks(product_totals, sort_order)
    ranked = add_running_totals_by_block(
        blocks, sort_order, {"place": "1", "so_far": "net"}
    )
    total_positive_net = blocks.filter("net > 0").agg(F.sum("net")).scalar()
    class_cases = " ".join(
        f"WHEN so_far - net < {share} * earned THEN '{name}'"
        for name, share in ABC_SHARES.items()
    )
    return ranked.withColumn("earned", total_positive_net.cast(TOTAL_TYPE)).selectExpr(
        "id_produto",
        "net",
        "if(net > 0, place, NULL) AS place",
        f"if(net > 0, cast(so_far AS {TOTAL_TYPE}), NULL) AS cumulative_net",
        f"CASE WHEN net <= 0 THEN 'none' {class_cases} ELSE 'C' END AS abc_class",
    )


def price_realization(star: Star) -> DataFrame:
    """Compute net sales as a fraction of list value per year, category and brand, excluding returns."""
    sales = star.sales.filter("quantidade > 0 AND preco_lista > 0")
    totals = sales.groupBy(
        F.year("data_pedido").alias("ano"), "categoria", "marca"
    ).agg(
        F.count("*").alias("fact_rows"),
        F.expr("count_if(valor_desconto > 0) AS discounted_rows"),
        F.expr("sum(quantidade * preco_lista) AS list_value"),
        *(
            total(amount).alias(amount)
            for amount in ("valor_bruto", "valor_desconto", "valor_liquido")
        ),
    )
    return totals.selectExpr(
        "*", "double(valor_liquido) / double(list_value) AS realization"
    )


def aggregate_daily_category_sales(star: Star) -> DataFrame:
    """Aggregate units and net sales by order date and upper-cased category."""
    return star.sales.groupBy(F.expr(_CATEGORY_EXPR), "data_pedido").agg(
        F.sum("quantidade").alias("units"), total("valor_liquido").alias("net")
    )


def category_trend(star: Star) -> DataFrame:
    """Add rolling 7-day and 28-day net sales to `aggregate_daily_category_sales`.

    The windows span calendar days, including days without sales.
    """

    def build_rolling_sum_sql(days: int) -> str:
        window_spec = f"PARTITION BY category ORDER BY unix_date(data_pedido) RANGE {days - 1} PRECEDING"
        return f"cast(sum(net) OVER ({window_spec}) AS {TOTAL_TYPE}) AS net_{days}_days"

    return aggregate_daily_category_sales(star).selectExpr(
        "*", build_rolling_sum_sql(7), build_rolling_sum_sql(28)
    )


def category_returns(star: Star) -> DataFrame:
    """Aggregate units sold and returned by category and quarter. A return is a line with a negative quantity."""
    by_category_quarter = star.sales.groupBy(
        F.expr(_CATEGORY_EXPR),
        F.year("data_pedido").alias("ano"),
        F.quarter("data_pedido").alias("trimestre"),
    )
    totals = by_category_quarter.agg(
        F.expr("sum(greatest(quantidade, 0)) AS units_sold"),
        F.expr("-sum(least(quantidade, 0)) AS units_returned"),
        sum_or_zero("if(quantidade < 0, -valor_liquido, NULL)").alias("refunded"),
    )
    return totals.selectExpr(
        "*", "try_divide(units_returned, units_sold) AS return_rate"
    )
