"""Build rows for the dimensions that are not simple projections of a master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.ages import AGE_BUCKETS, UNKNOWN_AGE
from starmart.functions.dates import month_name
from starmart.functions.parsing import CARRIER_NUMBER, DATE, ID
from starmart.operators.joins import lookup
from starmart.operators.rows import block_filter_pushdown, create_literal_df
from starmart.operators.screening import (
    REASON_COLUMN,
    ValidationResult,
    validate_rows,
    too_long,
)
from starmart.operators.versions import get_weighted_mode
from starmart.plans.presentation import masters, tables
from starmart.sources.raw import Tables


def build_age_buckets(spark: SparkSession) -> DataFrame:
    """Build the age bucket dimension: four buckets plus the unknown member."""
    rows = [(bucket.key, bucket.label) for bucket in (UNKNOWN_AGE, *AGE_BUCKETS)]
    return create_literal_df(spark, tables.AGE_BUCKET.types, rows)


def get_seller_stores(star: Tables) -> DataFrame:
    """Return current sellers with their store id, left-joined to the store's city and manager."""
    sellers_df = star[masters.SELLERS.records].selectExpr(
        "id_vendedor", "nome AS nome_vendedor", f"{ID.sql('id_loja')} AS id_loja"
    )
    stores_df = star[masters.STORES.records].selectExpr(
        "id_loja", "id_cidade AS id_cidade_loja", "gerente AS id_gerente"
    )
    return lookup(sellers_df, stores_df, "id_loja", "left")


def sellers(star: Tables) -> ValidationResult:
    """Return sellers with their store's manager, rejecting over-long manager ids (a name instead of a code)."""
    return validate_rows(
        get_seller_stores(star),
        too_long({"id_gerente": tables.SELLER.widths["id_gerente"]}),
    )


def carriers(feeds: Tables) -> ValidationResult:
    """Return one carrier per numeric prefix, using its most frequent spelling and breaking ties by code point order.

    Each rejected spelling is quarantined once, with its delivery count.
    """
    id_column, name_column = tables.CARRIER.columns
    name_counts_df = (
        feeds["entregas"]
        .selectExpr(f"transportadora AS {name_column}")
        .dropna()
        .groupBy(name_column)
        .count()
    )
    parsed_df = block_filter_pushdown(
        name_counts_df.withColumn(id_column, CARRIER_NUMBER.read(name_column)),
        id_column,
    )
    rules = {"no carrier number": f"{id_column} IS NULL"} | too_long(
        tables.CARRIER.widths
    )

    def select_canonical_names(valid_df: DataFrame) -> ValidationResult:
        canonical_df = get_weighted_mode(
            valid_df, id_column, name_column, weight="count"
        )
        reason = F.lit("less used spelling of a carrier number")
        return ValidationResult(
            canonical_df,
            lambda: valid_df.join(canonical_df, name_column, "left_anti").withColumn(
                REASON_COLUMN, reason
            ),
        )

    return validate_rows(parsed_df, rules).then(select_canonical_names)


def calendar(feeds: Tables, language: str) -> ValidationResult:
    """Return distinct order and delivery dates. Each unparseable value is quarantined once, with its row count."""
    raw_dates_df = (
        feeds["pedidos"]
        .selectExpr("data_pedido AS text")
        .union(feeds["entregas"].select("data_entrega"))
    )
    parsed_df = (
        raw_dates_df.dropna()
        .groupBy("text")
        .count()
        .withColumn("id_data", DATE.read("text"))
    )
    attributes = {
        "ano": F.year("id_data"),
        "mes": F.month("id_data"),
        "dia": F.dayofmonth("id_data"),
        "trimestre": F.quarter("id_data"),
        "mes_nome": month_name("id_data", language),
        "dia_semana": F.dayofweek("id_data"),
    }
    validated = validate_rows(
        block_filter_pushdown(parsed_df, "id_data"),
        {"unreadable date": "id_data IS NULL"},
    )
    return validated.map(
        lambda df: df.select("id_data").distinct().withColumns(attributes)
    )
