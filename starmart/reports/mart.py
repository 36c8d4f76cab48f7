"""Data mart of sales aggregated by store, product category and week, for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import dates
from starmart.functions.amounts import total, sum_or_zero
from starmart.operators.joins import lookup
from starmart.plans.warehouse.star import Star
from starmart.sources.store import YEAR, TableStore

WEEKLY_SALES = "weekly_store_sales"


def rebuild_weekly_mart(star: Star, marts: TableStore, year: int | None = None) -> None:
    """Rebuild and publish the mart for all years, or overwrite only the partition for `year`.

    Weeks are split at the year boundary, so no row spans two years. Pass `PublishedStar.of_year` as `star` to read
    only that year's fact files.
    """
    draft = marts.draft()
    weekly_sales = aggregate_weekly_sales(star).withColumn(YEAR, F.col("ano"))
    if year is None:
        draft.replace(WEEKLY_SALES, weekly_sales)
    else:
        draft.replace_year(
            WEEKLY_SALES, weekly_sales.filter(F.col("ano") == year), year
        )
    draft.publish()


def aggregate_weekly_sales(star: Star) -> DataFrame:
    """Aggregate sales by year, week, store and category. Missing stores and categories form their own groups."""
    sales = lookup(star.sales, star.sellers, "id_vendedor", "left").withColumns(
        {
            "ano": F.year("data_pedido"),
            "semana_ano": dates.week_number("data_pedido"),
            "weekend": dates.is_weekend("data_pedido"),
        }
    )
    return sales.groupBy("ano", "semana_ano", "id_loja", "categoria").agg(
        F.count_distinct("id_pedido").alias("order_count"),
        F.sum("quantidade").alias("units"),
        *(
            total(amount).alias(amount)
            for amount in ("valor_bruto", "valor_desconto", "valor_liquido")
        ),
        sum_or_zero("if(weekend, valor_liquido, NULL)").alias("weekend_net"),
    )
