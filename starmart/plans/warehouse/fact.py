"""Transform sales into fact table rows."""

from __future__ import annotations

from collections import ChainMap
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.bloom import KeyFilter
from starmart.operators.declared import Table
from starmart.operators.gathering import rebalance_by
from starmart.operators.joins import lookup_member
from starmart.operators.keys import with_row_keys
from starmart.operators.screening import REASON_COLUMN, add_rejection_reasons
from starmart.plans.staging import by_order, typed
from starmart.plans.warehouse import tables
from starmart.plans.warehouse.members import UNKNOWN_CARRIER_KEY
from starmart.plans.warehouse.sales import (
    AMOUNT_INPUTS,
    REQUIRED_MEASURES,
    build_attributed_sales,
    sale_amounts,
)
from starmart.sources.delimited import BAD_LINE_COLUMN
from starmart.sources.feeds import ORDER_LINES, ORDERS, Feed
from starmart.sources.layouts import PartitionSpec
from starmart.sources.raw import Tables
from starmart.sources.store import YEAR

# With daily partitions, joining a filtered calendar prunes the fact, and incremental loads rewrite only affected days.
BY_YEAR = PartitionSpec((YEAR,))
BY_DAY = PartitionSpec((YEAR, "sk_data_pedido"))

# Below this many order lines, daily files would be so small that opening them takes longer than reading them.
_DAILY_PARTITION_MIN_LINES = 20_000_000
_LOAD_GENERATED_COLUMNS = ("sk_venda", "criado_em")
_LEADING_LINE_COLUMNS = ("sk_produto", *AMOUNT_INPUTS)


def choose_partitioning(feeds: Tables) -> PartitionSpec:
    """Choose daily or yearly fact partitions based on the number of order lines in `feeds`."""
    return (
        BY_DAY
        if feeds[ORDER_LINES.name].count() >= _DAILY_PARTITION_MIN_LINES
        else BY_YEAR
    )


def fact_rows(
    feeds: Tables,
    dimensions: Tables,
    arrangement: PartitionSpec,
    after: int = 0,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Build fact rows from `feeds`, with keys from the stored `dimensions` and a `YEAR`, rebalanced by partition.

    Unpriced rows get a `reason` and their raw text in `bad_line`. Other rows get sequential keys from `after + 1`. All
    are timestamped with `loaded_at` (default: now), truncated to seconds. A naive datetime is treated as UTC.

    The joins run once, eagerly. Write the result without further transformations; see `with_row_keys`.
    """
    # Compute amounts after the last shuffle, since their inputs compress much better. Order-level columns also
    # compress better when they are adjacent.
    amounts = sale_amounts()
    other_columns = (
        name
        for name in tables.FACT.columns
        if name not in (*_LOAD_GENERATED_COLUMNS, *_LEADING_LINE_COLUMNS, *amounts)
    )
    columns = [*_LEADING_LINE_COLUMNS, *other_columns]
    sales_df = build_keyed_sales(by_order.indexed(feeds), dimensions)
    projected_df = sales_df.selectExpr(
        *columns, f"year(data_pedido) AS {YEAR}", BAD_LINE_COLUMN
    )
    rebalanced_df = rebalance_by(
        projected_df, arrangement.partition_by, feeds[ORDER_LINES.name].count()
    )
    keyed_df = with_row_keys(
        rebalanced_df, tables.FACT.key, after, counted=f"{BAD_LINE_COLUMN} IS NULL"
    )
    load_time = loaded_at or datetime.now(UTC)
    epoch_seconds = int(load_time.replace(tzinfo=load_time.tzinfo or UTC).timestamp())
    fact_df = keyed_df.withColumns(amounts).withColumn(
        "criado_em", F.timestamp_seconds(F.lit(epoch_seconds))
    )
    return tables.FACT.conform(
        add_rejection_reasons(fact_df, tables.FACT.faults(REQUIRED_MEASURES)),
        YEAR,
        BAD_LINE_COLUMN,
        REASON_COLUMN,
    )


def prune_dimensions(feeds: Tables, dimensions: Tables) -> Tables:
    """Bloom-filter out nearly all customers and products not referenced by `feeds`, to avoid shuffling them."""

    def prune_dimension(dimension: Table, feed: Feed) -> DataFrame:
        key = tables.get_natural_key(dimension)
        return KeyFilter(typed.parse_feed(feeds[feed.name].select(key), feed)).possible(
            dimensions[dimension.name], key
        )

    large_dimensions = {tables.CUSTOMER: ORDERS, tables.PRODUCT: ORDER_LINES}
    return ChainMap(
        {
            dimension.name: prune_dimension(dimension, feed)
            for dimension, feed in large_dimensions.items()
        },
        dimensions,
    )


def build_keyed_sales(feeds: Tables, dimensions: Tables) -> DataFrame:
    """Return sales with their ten dimension keys.

    The store and the store's city are resolved through the seller, so an unknown seller leaves all three keys
    null. A missing or unmatched carrier maps to the unknown member.
    """
    calendar_df = dimensions[tables.CALENDAR.name]
    optional_lookups = (
        get_seller_keys(dimensions),
        dimensions[tables.CARRIER.name].selectExpr(
            "nome_transportadora AS transportadora", "sk_transporte"
        ),
        calendar_df.selectExpr("data AS data_pedido", "sk_data AS sk_data_pedido"),
        calendar_df.selectExpr("data AS data_entrega", "sk_data AS sk_data_entrega"),
    )
    customers_df = get_customer_keys(dimensions)
    products_df = get_product_keys(dimensions)
    sales_df = build_attributed_sales(
        feeds,
        customers_df,
        products_df,
        keep_unpriced=True,
        per_shipment=optional_lookups,
        find_product=lookup_member,
    )
    return sales_df.withColumns(
        {
            "numero_pedido": F.col("id_pedido"),
            "sk_transporte": F.expr(f"coalesce(sk_transporte, {UNKNOWN_CARRIER_KEY})"),
        }
    )


def get_customer_keys(dimensions: Tables) -> DataFrame:
    """Return a lookup from customer id to the customer, city and age band surrogate keys."""
    keys = ("sk_cliente", "sk_cidade AS sk_cidade_cliente", "sk_faixa_etaria")
    return dimensions[tables.CUSTOMER.name].selectExpr("id_cliente", *keys)


def get_product_keys(dimensions: Tables) -> DataFrame:
    """Return a lookup from product id to the product surrogate key."""
    return dimensions[tables.PRODUCT.name].select("id_produto", "sk_produto")


def get_seller_keys(dimensions: Tables) -> DataFrame:
    """Return a lookup from seller id to the seller, store and store city surrogate keys."""
    keys = ("sk_vendedor", "sk_loja", "sk_loja.sk_cidade AS sk_cidade_loja")
    return tables.SELLER.resolve(dimensions, "id_vendedor", *keys)
