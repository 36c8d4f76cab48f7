"""Pre-load checks for raw data that a load would drop, set to null or reject. Bad values never raise an error."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.rows import drop_null_rows, build_summary_rows, union_all
from starmart.plans.presentation import masters
from starmart.plans.presentation import tables as presentation
from starmart.plans.warehouse import tables as warehouse
from starmart.sources.feeds import (
    ALL_FEEDS,
    CITIES,
    CUSTOMERS,
    DELIVERIES,
    ORDER_LINES,
    ORDERS,
    POSITIONAL_COLUMNS,
    PRODUCTS,
    SELLERS,
    STORES,
    WAREHOUSE_FEEDS,
    Feed,
)
from starmart.sources.raw import Tables

# Columns that must be populated for a row to be loaded into the warehouse.
REQUIRED_COLUMNS = {
    CUSTOMERS: ("id_cliente", "nome"),
    CITIES: ("id_cidade", "nome_cidade", "uf"),
    PRODUCTS: ("id_produto", "nome"),
    STORES: ("id_loja", "nome", "id_cidade"),
    SELLERS: ("id_vendedor", "id_loja"),
    ORDERS: ("id_pedido", "id_cliente", "data_pedido"),
    ORDER_LINES: ("id_pedido", "id_produto", "quantidade", "preco_unitario"),
    DELIVERIES: ("id_pedido",),
}

# Maps each parent feed to the feeds that reference it. Each foreign key column has the same name as the parent's key.
CHILD_FEEDS = {
    CITIES: (CUSTOMERS, STORES),
    STORES: (SELLERS,),
    SELLERS: (ORDERS,),
    CUSTOMERS: (ORDERS,),
    PRODUCTS: (ORDER_LINES,),
    ORDERS: (ORDER_LINES, DELIVERIES),
}


class WidthLimit(NamedTuple):
    """The maximum length that a star schema allows for a feed column."""

    star: str
    feed: Feed
    column: str
    width: int


def find_duplicate_keys(feeds: Tables) -> DataFrame:
    """Return keys that appear in multiple rows. `versions` is 1 for exact duplicates and higher for conflicts."""
    keyed_df = union_all(
        feeds[feed.name].selectExpr(
            f"'{feed.name}' AS tabela",
            f"string({feed.key.value}) AS chave",
            *feed.by_position()[1:],
        )
        for feed in ALL_FEEDS
        if feed is not ORDER_LINES
    )
    versions = (
        drop_null_rows(keyed_df, "chave")
        .groupBy("tabela", "chave", *POSITIONAL_COLUMNS[1:])
        .count()
    )
    key_counts = versions.groupBy("tabela", "chave").agg(
        F.expr("sum(count) AS row_count"), F.expr("count(*) AS versions")
    )
    return key_counts.filter("row_count > 1")


def count_missing_values(feeds: Tables) -> DataFrame:
    """Count the null, blank and unparseable values in each required column."""

    def build_counts(feed: Feed, column: str) -> Column:
        is_unparseable = f"trim({column}) != '' AND {feed.field(column).value} IS NULL"
        return F.expr(
            f"""struct('{column}' AS coluna, count(*) AS row_count, count_if({column} IS NULL) AS nulls,
                       count_if(trim({column}) = '') AS blanks, count_if({is_unparseable}) AS unreadable)"""
        )

    return union_all(
        build_summary_rows(
            feeds[feed.name],
            feed.name,
            [build_counts(feed, column) for column in columns],
        )
        for feed, columns in REQUIRED_COLUMNS.items()
    )


def find_orphan_keys(feeds: Tables) -> DataFrame:
    """Return parseable foreign key values that have no match in the parent feed, with their row counts."""

    def find_orphans(parent: Feed, children: tuple[Feed, ...]) -> DataFrame:
        related_feeds = (parent, *children)
        ids = union_all(
            feeds[feed.name].selectExpr(
                f"{parent.key.value} AS missing_id", f"{index} AS holder"
            )
            for index, feed in enumerate(related_feeds)
        )
        count_exprs = (
            F.expr(f"count_if(holder = {index}) AS {feed.name}")
            for index, feed in enumerate(related_feeds)
        )
        orphans = (
            drop_null_rows(ids, "missing_id")
            .groupBy("missing_id")
            .agg(*count_exprs)
            .filter(f"{parent.name} = 0")
        )
        unpivoted_df = orphans.unpivot(
            "missing_id", [feed.name for feed in children], "tabela", "row_count"
        )
        return unpivoted_df.selectExpr(
            "tabela", f"'{parent.key.name}' AS coluna", "missing_id", "row_count"
        )

    return union_all(
        find_orphans(*relationship) for relationship in CHILD_FEEDS.items()
    ).filter("row_count > 0")


def count_width_violations(feeds: Tables) -> DataFrame:
    """Return the number of over-length values and the maximum length for each text column in either star schema."""

    def build_counts(limit: WidthLimit) -> Column:
        length = (
            f"length(trim({limit.column}))"
            if limit.star == "warehouse"
            else f"length({limit.column})"
        )
        return F.expr(
            f"""struct('{limit.star}' AS star, '{limit.column}' AS coluna, {limit.width} AS width,
                       count_if({length} > {limit.width}) AS too_long, max({length}) AS longest)"""
        )

    limits = list(iter_width_limits())
    summaries = union_all(
        build_summary_rows(
            feeds[feed.name],
            feed.name,
            [build_counts(limit) for limit in limits if limit.feed is feed],
        )
        for feed in dict.fromkeys(limit.feed for limit in limits)
    )
    return summaries.selectExpr("star", "* EXCEPT (star)")


def iter_width_limits() -> Iterator[WidthLimit]:
    """Yield each free-text feed column loaded into a star schema, with the declared width of its target column."""
    warehouse_mappings = (
        (CUSTOMERS, warehouse.CUSTOMER, {"nome": "nome_cliente"}),
        (CITIES, warehouse.CITY, {"nome_cidade": "nome_cidade", "uf": "uf"}),
        (
            PRODUCTS,
            warehouse.PRODUCT,
            {"nome": "nome_produto", "categoria": "categoria", "marca": "marca"},
        ),
        (STORES, warehouse.STORE, {"nome": "nome_loja", "gerente": "gerente"}),
        (SELLERS, warehouse.SELLER, {"nome": "nome_vendedor"}),
        (DELIVERIES, warehouse.CARRIER, {"transportadora": "nome_transportadora"}),
    )
    for feed, table, column_mapping in warehouse_mappings:
        for column, target in column_mapping.items():
            yield WidthLimit("warehouse", feed, column, table.widths[target])
    for mapping in masters.MASTER_MAPPINGS:
        for column, width in mapping.widths.items():
            yield WidthLimit("presentation", mapping.feed, column, width)
    yield WidthLimit(
        "presentation", STORES, "gerente", presentation.SELLER.widths["id_gerente"]
    )
    yield WidthLimit(
        "presentation",
        DELIVERIES,
        "transportadora",
        presentation.CARRIER.widths["nome_transportadora"],
    )


def find_unparseable_values(feeds: Tables) -> DataFrame:
    """Return each distinct value that fails to parse as its column's type, with the failure reason and row count."""

    def get_parse_results(feed: Feed) -> DataFrame:
        reasons = {
            field.name: field.kind.failure_sql(field.name)
            for field in feed.fields
            if field.kind
        }
        # Parse failures are rare, so filter to the failing rows before unpivoting.
        invalid_df = feeds[feed.name].filter(
            f"coalesce({', '.join(reasons.values())}) IS NOT NULL"
        )
        stack_args = ", ".join(
            f"'{name}', {name}, {reason}" for name, reason in reasons.items()
        )
        stack_sql = f"stack({len(reasons)}, {stack_args}) AS (coluna, valor, reason)"
        return invalid_df.selectExpr(f"'{feed.name}' AS tabela", stack_sql)

    failures = union_all(map(get_parse_results, WAREHOUSE_FEEDS)).filter(
        "reason IS NOT NULL"
    )
    return failures.groupBy(*failures.columns).agg(F.count("*").alias("row_count"))
