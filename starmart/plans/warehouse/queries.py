"""Warehouse jobs that run on a directory of Parquet tables and publish their output to scratch storage."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.ages import DEFAULT_AS_OF, AgeGroup
from starmart.functions.amounts import TOTAL_TYPE
from starmart.operators.constraints import ConstraintError
from starmart.operators.keys import get_max_surrogate_key
from starmart.operators.rows import create_literal_df, count_table_rows, union_all
from starmart.plans.staging import by_order, intake, typed
from starmart.plans.warehouse import members, orders, sales, tables
from starmart.plans.warehouse.build import WarehouseBuilder
from starmart.plans.warehouse.rebanding import (
    summarize_band_transitions,
    reassign_age_bands,
)
from starmart.plans.warehouse.star import (
    DerivedStar,
    PublishedStar,
    filter_sales_by_orders,
    filter_sales_by_period,
)
from starmart.plans.warehouse.strict import run_strict_load
from starmart.sources.feeds import CUSTOMER_EXTRACTS, FILE_DROPS
from starmart.sources.raw import open_query_input
from starmart.sources.store import TableStore

# Run timestamps for the ledger's initial load, its incremental load and the rerun of that incremental load.
LEDGER_TIMES = tuple(
    datetime(2025, month, day, 3, tzinfo=UTC)
    for month, day in ((1, 1), (2, 10), (2, 11))
)
# Age bands for the re-banding scenario. They leave a gap, and OVERLAPPING_BAND overlaps the last one.
WIDER_BANDS = (
    AgeGroup(1, "até 18 anos", 0, 18),
    AgeGroup(2, "de 19 a 30 anos", 19, 30),
    AgeGroup(3, "de 31 a 50 anos", 31, 50),
    AgeGroup(4, "65 anos ou mais", 65, None),
)
OVERLAPPING_BAND = AgeGroup(5, "acima de 50 anos", 51, None)


def dim_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the age band dimension and return it with the customer count per band."""
    bands = _publish_warehouse(spark, data_dir, WarehouseBuilder.age_bands)[
        tables.AGE_BAND.name
    ]
    customer_counts = (
        DerivedStar(open_query_input(spark, data_dir))
        .customers.groupBy("sk_faixa_etaria")
        .count()
    )
    bands_with_counts = bands.join(customer_counts, "sk_faixa_etaria", "left")
    return bands_with_counts.selectExpr(
        *bands.columns, "coalesce(count, 0) AS customers"
    )


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the city dimension."""
    return _publish_warehouse(spark, data_dir, WarehouseBuilder.cities)[
        tables.CITY.name
    ]


def dim_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the carrier dimension."""
    return _publish_warehouse(spark, data_dir, WarehouseBuilder.carriers)[
        tables.CARRIER.name
    ]


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension."""
    return _publish_warehouse(spark, data_dir, WarehouseBuilder.products)[
        tables.PRODUCT.name
    ]


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the store dimension and return it with the natural key of each store's city."""
    return PublishedStar(
        _publish_warehouse(
            spark, data_dir, WarehouseBuilder.cities, WarehouseBuilder.stores
        )
    ).stores


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seller dimension and return it with the natural key of each seller's store."""
    steps = (WarehouseBuilder.cities, WarehouseBuilder.stores, WarehouseBuilder.sellers)
    return PublishedStar(_publish_warehouse(spark, data_dir, *steps)).sellers


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension and return it with the natural key of each customer's city."""
    steps = (WarehouseBuilder.customer_parents, WarehouseBuilder.customers)
    return PublishedStar(_publish_warehouse(spark, data_dir, *steps)).customers


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the calendar dimension, built from the distinct order and delivery dates."""
    return _publish_warehouse(spark, data_dir, WarehouseBuilder.calendar)[
        tables.CALENDAR.name
    ]


def order_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total quantity per order, which is the denominator for freight allocation."""
    return sales.sum_order_quantities(
        typed.parse_order_lines(open_query_input(spark, data_dir)["itens_pedidos"])
    )


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with their header, delivery, amounts and allocated freight."""
    return sales.build_sales_lines(open_query_input(spark, data_dir))


def staged_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage transactions bucketed by order, ingest the file drops, and build sales lines with a bucketed join."""
    feeds = open_query_input(spark, data_dir)
    staging = TableStore.temporary(spark, "staging")
    initial_draft = staging.draft()
    by_order.stage(initial_draft, feeds)
    initial_draft.publish()
    incremental_draft = staging.draft()
    by_order.add(
        incremental_draft, intake.take_in(incremental_draft, feeds[FILE_DROPS])
    )
    incremental_draft.publish()
    return sales.build_sales_lines(staging)


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order fact table, with one row per order."""
    warehouse = TableStore.temporary(spark, "warehouse")
    warehouse.replace(
        {orders.ORDER_FACT: orders.build_order_fact(open_query_input(spark, data_dir))}
    )
    return warehouse[orders.ORDER_FACT]


def warehouse_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with constraints enforced, and report violations per table and whether the star schema was published."""
    return run_strict_load(
        open_query_input(spark, data_dir),
        TableStore.temporary(spark, "warehouse").draft(rebuild=True),
    )


def dimension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows a load would write to each dimension."""
    feeds = open_query_input(spark, data_dir)
    star = DerivedStar(feeds)
    known_carriers = members.extract_carriers(feeds["entregas"]).accepted
    dimensions = {
        tables.CUSTOMER: star.customers,
        tables.PRODUCT: star.products,
        tables.STORE: star.stores,
        tables.SELLER: star.sellers,
        tables.CITY: star.cities,
        tables.CARRIER: known_carriers.union(
            members.build_unknown_carrier(spark).select(*known_carriers.columns)
        ),
        tables.AGE_BAND: members.age_bands(spark),
        tables.CALENDAR: star.dates,
    }
    return count_table_rows({table.name: df for table, df in dimensions.items()})


def _publish_warehouse(
    spark: SparkSession, data_dir: str, *steps: Callable[[WarehouseBuilder], None]
) -> TableStore:
    warehouse = TableStore.temporary(spark, "warehouse")
    draft = warehouse.draft()
    builder = WarehouseBuilder(open_query_input(spark, data_dir), draft)
    for step in steps:
        step(builder)
    draft.publish()
    return warehouse
