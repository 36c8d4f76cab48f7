"""Reporting views of the warehouse on natural keys, read from a published star schema or derived from the feeds."""

from __future__ import annotations

from collections import ChainMap
from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.ages import DEFAULT_AS_OF
from starmart.operators.bloom import KeyFilter
from starmart.operators.declared import Table
from starmart.operators.joins import lookup
from starmart.plans.warehouse import members, tables
from starmart.plans.warehouse.sales import REQUIRED_MEASURES, build_attributed_sales
from starmart.sources.raw import Tables
from starmart.sources.store import YEAR, TableStore

_MEASURES = (*REQUIRED_MEASURES, "valor_frete", "prazo_entrega_dias")
_CUSTOMER_COLUMNS = ("id_cliente", "sexo")
_PRODUCT_COLUMNS = ("id_produto", "nome_produto", "categoria", "marca", "preco_lista")


class Star(Protocol):
    """Interface for the tables that reports read.

    `sales` has one row per fact row, with `id_pedido`, the order and delivery dates, the measures, the product columns,
    and the customer's `id_cliente`, `sexo`, `sk_faixa_etaria` and `id_cidade`. `id_cidade` and `id_vendedor` are
    only valid when they have a match in `cities` and `sellers`, respectively.
    """

    age_bands: DataFrame
    cities: DataFrame
    stores: DataFrame
    sellers: DataFrame
    customers: DataFrame
    products: DataFrame
    dates: DataFrame
    sales: DataFrame


class DerivedStar:
    """The star schema a load of `feeds` would publish, as lazy DataFrames. Only what a report uses is computed."""

    def __init__(self, feeds: Tables, as_of: date = DEFAULT_AS_OF) -> None:
        self._feeds = feeds
        self._as_of = as_of

    @cached_property
    def age_bands(self) -> DataFrame:
        return members.age_bands(self._feeds["clientes"].sparkSession)

    @cached_property
    def cities(self) -> DataFrame:
        return members.cities(self._feeds["cidades"]).accepted

    @cached_property
    def stores(self) -> DataFrame:
        return members.stores(self._feeds["lojas"], self.cities).accepted

    @cached_property
    def sellers(self) -> DataFrame:
        return members.sellers(self._feeds["vendedores"], self.stores).accepted

    @cached_property
    def customers(self) -> DataFrame:
        return members.customers(self._feeds["clientes"], self._as_of).accepted

    @cached_property
    def products(self) -> DataFrame:
        return members.products(self._feeds["produtos"]).accepted

    @cached_property
    def dates(self) -> DataFrame:
        return members.extract_distinct_dates(
            self._feeds["pedidos"], self._feeds["entregas"]
        )

    @cached_property
    def sales(self) -> DataFrame:
        return build_attributed_sales(self._feeds, self.customers, self.products)


def filter_sales_by_period(warehouse: TableStore, period: str) -> Tables:
    """Return the warehouse with sales filtered to order dates matching `period`, a SQL predicate on the calendar.

    Dynamic partition pruning ensures that only the matching fact partitions are read.
    """
    # Spark only prunes when the filter contains a comparison, which a bare boolean column does not. This predicate is
    # true for every date.
    calendar = warehouse[tables.CALENDAR.name].filter("sk_data > 0")
    days = calendar.filter(period).selectExpr(
        f"ano AS {YEAR}", "sk_data AS sk_data_pedido"
    )
    # Safe to broadcast: even 10,000 years of dates is fewer than 4 million rows.
    sales = warehouse.table(tables.FACT.name).join(
        F.broadcast(days), days.columns, "left_semi"
    )
    return ChainMap({tables.FACT.name: sales.select(*tables.FACT.columns)}, warehouse)


def filter_sales_by_orders(warehouse: Tables, order_ids: DataFrame) -> Tables:
    """Return the warehouse with sales filtered to `order_ids`, which must be a stored table.

    A Bloom filter removes almost all non-matching sales before the shuffle.
    """
    candidates = KeyFilter(order_ids).possible(
        warehouse[tables.FACT.name], "numero_pedido"
    )
    sales = lookup(
        candidates, order_ids.toDF("numero_pedido"), "numero_pedido", "left_semi"
    )
    return ChainMap({tables.FACT.name: sales.select(*tables.FACT.columns)}, warehouse)


class PublishedStar:
    """A stored star schema, read by joining its tables on their surrogate keys."""

    def __init__(self, stored_tables: Tables) -> None:
        self._stored = stored_tables

    @classmethod
    def of_year(cls, warehouse: TableStore, year: int) -> PublishedStar:
        """Return the star schema with only the sales ordered in `year`. Other fact partitions are not read."""
        return cls(filter_sales_by_period(warehouse, f"ano = {year}"))

    @cached_property
    def age_bands(self) -> DataFrame:
        return self._stored[tables.AGE_BAND.name]

    @cached_property
    def cities(self) -> DataFrame:
        return self._stored[tables.CITY.name]

    @cached_property
    def stores(self) -> DataFrame:
        return self._with_natural_parent(tables.STORE, tables.CITY)

    @cached_property
    def sellers(self) -> DataFrame:
        return self._with_natural_parent(tables.SELLER, tables.STORE)

    @cached_property
    def customers(self) -> DataFrame:
        return self._with_natural_parent(tables.CUSTOMER, tables.CITY)

    @cached_property
    def products(self) -> DataFrame:
        return self._stored[tables.PRODUCT.name]

    @cached_property
    def dates(self) -> DataFrame:
        return self._stored[tables.CALENDAR.name].select("data")

    @cached_property
    def sales(self) -> DataFrame:
        return tables.FACT.resolve(
            self._stored,
            "numero_pedido AS id_pedido",
            *(f"sk_cliente.{column}" for column in _CUSTOMER_COLUMNS),
            *(f"sk_produto.{column}" for column in _PRODUCT_COLUMNS),
            "sk_cidade_cliente.id_cidade",
            "sk_faixa_etaria",
            "sk_vendedor.id_vendedor",
            "sk_data_pedido.data AS data_pedido",
            "sk_data_entrega.data AS data_entrega",
            *_MEASURES,
        )

    def fact_by_id(self) -> DataFrame:
        """Return the fact table with its foreign keys resolved to natural keys."""
        return tables.FACT.resolve(
            self._stored,
            "sk_venda",
            "numero_pedido",
            "sk_cliente.id_cliente",
            "sk_produto.id_produto",
            "sk_loja.id_loja",
            "sk_vendedor.id_vendedor",
            "sk_cidade_cliente.id_cidade AS id_cidade_cliente",
            "sk_cidade_loja.id_cidade AS id_cidade_loja",
            "sk_transporte.nome_transportadora",
            "sk_faixa_etaria",
            "sk_data_pedido.data AS data_pedido",
            "sk_data_entrega.data AS data_entrega",
            *_MEASURES,
            "valor_total_pedido",
        )

    def fact_by_name(self, *extra_columns: str) -> DataFrame:
        """Return the fact table with human-readable dimension names, plus the fact columns in `extra_columns`."""
        return tables.FACT.resolve(
            self._stored,
            "numero_pedido",
            "sk_data_pedido.data AS data_pedido",
            "sk_data_entrega.data AS data_entrega",
            "sk_cliente.nome_cliente",
            "sk_faixa_etaria.descricao AS faixa_etaria",
            "sk_cidade_cliente.regiao AS regiao_cliente",
            "sk_produto.nome_produto",
            "sk_vendedor.nome_vendedor",
            "sk_loja.nome_loja",
            "sk_cidade_loja.regiao AS regiao_loja",
            "sk_transporte.nome_transportadora",
            *_MEASURES,
            *extra_columns,
        )

    def _with_natural_parent(self, dimension: Table, parent: Table) -> DataFrame:
        key_paths = {parent.key: f"{parent.key}.{tables.get_natural_key(parent)}"}
        return dimension.resolve(
            self._stored, *(key_paths.get(name, name) for name in dimension.columns)
        )
