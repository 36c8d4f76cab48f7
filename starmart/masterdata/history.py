"""SCD Type 2 history for the master data attributes that both star schemas overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.history import build_validity_periods
from starmart.plans.staging.typed import parse_feed
from starmart.plans.warehouse.star import DerivedStar
from starmart.sources.feeds import CUSTOMERS, PRODUCTS, Feed
from starmart.sources.raw import Tables, select_feed_extracts

CITY_HISTORY = "customer_city_history"
PRICE_HISTORY = "product_price_history"


def build_city_history(feeds: Tables) -> DataFrame:
    """Build consecutive validity periods for each customer's home city, which need not be in the city dimension."""
    return _build_scd2_history(
        DerivedStar(feeds).customers, feeds, CUSTOMERS, "id_cidade"
    )


def build_price_history(feeds: Tables) -> DataFrame:
    """Build consecutive validity periods for each product's list price."""
    products = DerivedStar(feeds).products.withColumnRenamed(
        "preco_lista", "preco_unitario"
    )
    return _build_scd2_history(
        products, feeds, PRODUCTS, "preco_unitario"
    ).withColumnRenamed("preco_unitario", "preco_lista")


def _build_scd2_history(
    initial_versions: DataFrame, feeds: Tables, feed: Feed, column: str
) -> DataFrame:
    """Build the validity periods of `column` from `initial_versions` and the feed's extracts.

    Initial versions have no start time. Among extracts with the same timestamp, the highest `id_recarga` is used.
    """
    key = feed.key.name
    grouped = parse_feed(select_feed_extracts(feeds, feed), feed, key).groupBy(
        key, F.col("extraido_em").alias("valid_from")
    )
    updates = grouped.agg(F.max_by(column, "id_recarga").alias(column))
    versions = updates.unionByName(
        initial_versions.select(key, column), allowMissingColumns=True
    )
    return build_validity_periods(versions, key, column)
