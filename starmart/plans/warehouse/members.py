"""Derive the members of each warehouse dimension from the feeds, identified by natural key.

All master data feeds follow the same rules. Rows without a parseable id or a required parent are dropped. Rows with
a missing or over-length value are quarantined. Exact duplicates are then removed, and if an id still has conflicting
rows, all of them are quarantined because there is no way to tell which is correct. Later extracts are dated, so for
those the latest valid row is kept instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import ages, dates
from starmart.functions.geography import state_region
from starmart.functions.parsing import DATE
from starmart.functions.text import sentence_case, upper_trimmed
from starmart.operators.bands import count_band_violations, lookup_band
from starmart.operators.constraints import ConstraintError, Violation
from starmart.operators.declared import Table
from starmart.operators.joins import lookup
from starmart.operators.rows import (
    block_filter_pushdown,
    drop_null_rows,
    create_literal_df,
)
from starmart.operators.screening import ValidationResult, validate_rows
from starmart.operators.versions import (
    Deduplicator,
    agreed_versions,
    get_latest_versions,
)
from starmart.plans.staging import typed
from starmart.plans.warehouse import tables
from starmart.sources.feeds import (
    CITIES,
    EXTRACT_ORDER_COLUMNS,
    ORDER_BLOCK,
    ORDER_KEY,
    PRODUCTS,
    SELLERS,
    STORES,
)

# The unknown member, used for missing or invalid carriers, and its fixed surrogate key.
UNKNOWN_CARRIER = "NÃO INFORMADO"
UNKNOWN_CARRIER_KEY = 1

# Negative ages have no band, and no two dates are more than 10,000 years apart.
_AGE_DOMAIN = range(10_000)
_BAND_BOUNDS = (tables.AGE_BAND.key, "idade_min", "idade_max")


def age_bands(spark: SparkSession) -> DataFrame:
    """Return the seven default age bands with their fixed keys."""
    return create_literal_df(spark, tables.AGE_BAND.types, ages.AGE_BANDS)


def validate_bands(bands_df: DataFrame) -> DataFrame:
    """Cast age bands to the declared schema. Raises `ConstraintError` if an age could match more than one band."""
    conformed_df = tables.AGE_BAND.conform(bands_df)
    if violations := count_band_violations(conformed_df.select(*_BAND_BOUNDS)):
        raise ConstraintError(
            [
                Violation(tables.AGE_BAND.name, *violation)
                for violation in violations.items()
            ]
        )
    return conformed_df


def add_age_band(df: DataFrame, bands_df: DataFrame) -> DataFrame:
    """Add the key of the age band containing each row's `idade`, or null if none matches."""
    return lookup_band(df, "idade", bands_df.select(*_BAND_BOUNDS), _AGE_DOMAIN)


def cities(df: DataFrame) -> ValidationResult:
    """Build city members, upper-casing the name and state and adding the state's region."""
    standardized_columns = {name: upper_trimmed(name) for name in ("nome_cidade", "uf")}
    candidates_df = typed.parse_feed(df, CITIES, "id_cidade").withColumns(
        standardized_columns
    )
    return _members(candidates_df, tables.CITY).map(
        lambda valid_df: valid_df.withColumn("regiao", state_region("uf"))
    )


def products(
    df: DataFrame, deduplicate: Deduplicator = agreed_versions
) -> ValidationResult:
    """Build product members, upper-casing the brand. An unparseable list price becomes null."""
    candidates_df = typed.parse_feed(df, PRODUCTS, "id_produto").selectExpr(
        "id_produto",
        "trim(nome) AS nome_produto",
        "trim(categoria) AS categoria",
        "upper(trim(marca)) AS marca",
        "preco_unitario AS preco_lista",
        *_get_extract_date_columns(df),
    )
    return _members(candidates_df, tables.PRODUCT, deduplicate)


def stores(df: DataFrame, cities_df: DataFrame) -> ValidationResult:
    """Build store members, keeping only those whose city is in `cities_df`."""
    candidates_df = typed.parse_feed(df, STORES, "id_loja", "id_cidade").selectExpr(
        "id_loja",
        "trim(nome) AS nome_loja",
        "id_cidade",
        "trim(gerente) AS gerente",
        *_get_extract_date_columns(df),
    )
    return _members(
        lookup(candidates_df, cities_df, "id_cidade", "left_semi"), tables.STORE
    )


def sellers(df: DataFrame, stores_df: DataFrame) -> ValidationResult:
    """Build seller members with sentence-case names, keeping only those whose store is in `stores_df`."""
    parsed_df = typed.parse_feed(df, SELLERS, "id_vendedor", "id_loja")
    candidates_df = parsed_df.select(
        "id_vendedor",
        sentence_case("nome").alias("nome_vendedor"),
        "id_loja",
        *_get_extract_date_columns(df),
    )
    return _members(
        lookup(candidates_df, stores_df, "id_loja", "left_semi"), tables.SELLER
    )


def validate_customer_rows(df: DataFrame) -> ValidationResult:
    """Parse customers and apply row-level validation, without deduplicating."""
    return _validate_members(typed.customers(df), tables.CUSTOMER)


def customers(
    df: DataFrame,
    as_of: date,
    bands_df: DataFrame | None = None,
    deduplicate: Deduplicator = agreed_versions,
) -> ValidationResult:
    """Build customer members with their age on `as_of` and its band from `bands_df` or the defaults. Allows unknown cities."""
    return _members(typed.customers(df), tables.CUSTOMER, deduplicate).map(
        lambda valid_df: _add_age_and_band(valid_df, as_of, bands_df)
    )


def build_unknown_carrier(spark: SparkSession) -> DataFrame:
    """Return the unknown member row, which is always present in the carrier dimension."""
    return create_literal_df(
        spark, tables.CARRIER.types, [(UNKNOWN_CARRIER_KEY, UNKNOWN_CARRIER)]
    )


def extract_carriers(deliveries_df: DataFrame) -> ValidationResult:
    """Extract the distinct upper-cased carrier names from all deliveries, excluding the unknown member."""

    def validate_names(df: DataFrame) -> ValidationResult:
        names_df = df.drop(ORDER_KEY, ORDER_BLOCK).withColumn(
            "nome_transportadora", upper_trimmed("transportadora")
        )
        return _validate_members(
            names_df.filter(f"nome_transportadora NOT IN ('', '{UNKNOWN_CARRIER}')"),
            tables.CARRIER,
        )

    # Upper-casing is slow and at most triples a name's length, so apply it only to distinct or possibly too-long names.
    long_names_df = deliveries_df.filter(
        f"length(transportadora) * 3 > {tables.CARRIER.widths['nome_transportadora']}"
    )
    accepted_df = validate_names(
        deliveries_df.select("transportadora").distinct()
    ).accepted
    return ValidationResult(
        accepted_df.select("nome_transportadora").distinct(),
        lambda: validate_names(long_names_df).quarantined(),
    )


def extract_distinct_dates(orders_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Return the distinct parseable order and delivery dates as `data`, even from otherwise invalid rows."""
    raw_dates_df = (
        orders_df.selectExpr("data_pedido AS data")
        .union(deliveries_df.select("data_entrega"))
        .distinct()
    )
    return drop_null_rows(
        raw_dates_df.select(DATE.read("data").alias("data")), "data"
    ).distinct()


def calendar(dates_df: DataFrame, after: int = 0) -> DataFrame:
    """Build calendar rows from distinct dates, assigning surrogate keys in date order from `after + 1`."""
    return dates_df.withColumns(
        {
            # An unpartitioned window is safe here: 10,000 years contain fewer than four million dates.
            "sk_data": F.expr(f"row_number() OVER (ORDER BY data) + {after}"),
            "ano": F.year("data"),
            "semestre": dates.semester("data"),
            "trimestre": F.quarter("data"),
            "mes": F.month("data"),
            "nome_mes": dates.month_name("data", "pt"),
            "dia": F.dayofmonth("data"),
            "dia_semana": F.dayofweek("data"),
            "nome_dia": dates.day_name("data"),
            "semana_ano": dates.week_number("data"),
            "fim_de_semana": dates.is_weekend("data"),
        }
    )


def _validate_members(candidates_df: DataFrame, dimension: Table) -> ValidationResult:
    return validate_rows(
        block_filter_pushdown(candidates_df, *candidates_df.columns),
        dimension.faults(candidates_df.columns),
    )


def _members(
    candidates_df: DataFrame,
    dimension: Table,
    deduplicate: Deduplicator = agreed_versions,
) -> ValidationResult:
    result = _validate_members(candidates_df, dimension)
    key = tables.get_natural_key(dimension)
    if _get_extract_date_columns(candidates_df):
        return result.map(
            lambda df: get_latest_versions(df, key, EXTRACT_ORDER_COLUMNS).drop(
                *EXTRACT_ORDER_COLUMNS
            )
        )
    return result.then(lambda df: deduplicate(df, key))


def _get_extract_date_columns(df: DataFrame) -> list[str]:
    """Return the extract date columns in `df`. Only later extracts have them; base feeds do not."""
    return [name for name in EXTRACT_ORDER_COLUMNS if name in df.columns]


def _add_age_and_band(
    df: DataFrame, as_of: date, bands_df: DataFrame | None
) -> DataFrame:
    with_age_df = df.withColumn("idade", ages.completed_age("data_nascimento", as_of))
    return (
        with_age_df.withColumn("sk_faixa_etaria", ages.age_band("idade"))
        if bands_df is None
        else add_age_band(with_age_df, bands_df)
    )
