"""Parse staged text into typed rows.

Unparseable values become null; a row is dropped only if it lacks a required id. The results are the same
whether or not the input was cleansed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.functions.amounts import net_amount
from starmart.functions.text import code_or_null, upper_trimmed
from starmart.operators.rows import drop_null_rows
from starmart.operators.screening import ValidationResult
from starmart.operators.versions import stored_agreed_versions
from starmart.sources.feeds import (
    CUSTOMERS,
    DELIVERIES,
    ORDER_BLOCK,
    ORDER_KEY,
    ORDER_LINES,
    ORDERS,
    Feed,
)


def parse_feed(df: DataFrame, feed: Feed, *required: str) -> DataFrame:
    """Parse each of the feed's fields to its declared type, and drop rows where a `required` field is null."""
    parse_exprs = {
        field.name: f"{field.value} AS {field.name}"
        for field in feed.fields
        if field.kind
    }
    if ORDER_KEY in df.columns:
        # Only alias the stored numeric key, so Spark still knows that the rows are bucketed by it.
        parse_exprs["id_pedido"] = f"{ORDER_KEY} AS id_pedido"
        df = df.filter(f"{ORDER_KEY} IS NOT NULL") if "id_pedido" in required else df
        required = tuple(name for name in required if name != "id_pedido")
    parsed_df = df.selectExpr(
        *(
            parse_exprs.get(name, name)
            for name in df.columns
            if name not in (ORDER_KEY, ORDER_BLOCK)
        )
    )
    return drop_null_rows(parsed_df, *required) if required else parsed_df


def customers(df: DataFrame) -> DataFrame:
    """Parse customers with a valid id, upper-casing the name and normalizing sex to `M`, `F` or null."""
    standardized_columns = {
        "nome": upper_trimmed("nome"),
        "sexo": code_or_null("sexo", ("M", "F")),
    }
    parsed_df = parse_feed(df, CUSTOMERS, "id_cliente")
    return parsed_df.withColumns(standardized_columns).withColumnRenamed(
        "nome", "nome_cliente"
    )


def parse_orders(df: DataFrame, *required: str) -> DataFrame:
    """Parse order headers with a valid order id and `required` fields. Duplicates are kept."""
    return parse_feed(df, ORDERS, "id_pedido", *required)


def parse_order_lines(df: DataFrame, *required: str) -> DataFrame:
    """Parse order lines with valid order and product ids and `required` fields, and add the net amount."""
    lines_df = parse_feed(df, ORDER_LINES, "id_pedido", "id_produto", *required)
    return lines_df.withColumn(
        "valor_liquido", net_amount("quantidade", "preco_unitario", "desconto")
    )


def parse_deliveries(df: DataFrame, *required: str) -> DataFrame:
    """Parse deliveries with a valid order id and `required` fields, and upper-case the carrier."""
    parsed_df = parse_feed(df, DELIVERIES, "id_pedido", *required)
    return parsed_df.withColumn("transportadora", upper_trimmed("transportadora"))


def validate_orders(df: DataFrame) -> ValidationResult:
    """Parse and deduplicate headers to one per order, rejecting orders whose headers conflict."""
    return stored_agreed_versions(parse_orders(df), "id_pedido")


def get_unique_orders(df: DataFrame, *required: str) -> DataFrame:
    """Return the headers accepted by `validate_orders` with non-null `required` fields, for order-level processing."""
    accepted_df = validate_orders(df).accepted
    return accepted_df.dropna(subset=list(required)) if required else accepted_df
