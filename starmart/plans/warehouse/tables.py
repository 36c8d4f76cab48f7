"""Schemas of the nine warehouse tables: the columns, widths and keys that downstream consumers depend on."""

from starmart.functions.amounts import AMOUNT_TYPE
from starmart.operators.declared import Attribute, Table, key, foreign_key, text

AGE_BAND = Table(
    "dim_faixa_etaria",
    (
        key("sk_faixa_etaria", "int"),
        text("descricao", 40, required=True),
        Attribute("idade_min", "int"),
        Attribute("idade_max", "int"),
    ),
)
CITY = Table(
    "dim_cidade",
    (
        key("sk_cidade", "int"),
        key("id_cidade", "bigint"),
        text("nome_cidade", 120, required=True),
        text("uf", 2, required=True),
        text("regiao", 30, required=True),
    ),
)
CARRIER = Table(
    "dim_transporte",
    (key("sk_transporte", "int"), key("nome_transportadora", "string", width=120)),
)
PRODUCT = Table(
    "dim_produto",
    (
        key("sk_produto", "int"),
        key("id_produto", "bigint"),
        text("nome_produto", 200, required=True),
        text("categoria", 100),
        text("marca", 100),
        Attribute("preco_lista", AMOUNT_TYPE),
    ),
    large=True,
)
STORE = Table(
    "dim_loja",
    (
        key("sk_loja", "int"),
        key("id_loja", "bigint"),
        text("nome_loja", 200, required=True),
        foreign_key("sk_cidade", CITY, required=True),
        text("gerente", 200),
    ),
)
SELLER = Table(
    "dim_vendedor",
    (
        key("sk_vendedor", "int"),
        key("id_vendedor", "bigint"),
        text("nome_vendedor", 200, required=True),
        foreign_key("sk_loja", STORE, required=True),
    ),
)
CUSTOMER = Table(
    "dim_cliente",
    (
        key("sk_cliente", "int"),
        key("id_cliente", "bigint"),
        text("nome_cliente", 200, required=True),
        text("sexo", 1),
        Attribute("data_nascimento", "date"),
        Attribute("idade", "int"),
        foreign_key("sk_faixa_etaria", AGE_BAND),
        foreign_key("sk_cidade", CITY),
    ),
    large=True,
)
CALENDAR = Table(
    "dim_tempo",
    (
        key("sk_data", "int"),
        key("data", "date"),
        Attribute("ano", "int", required=True),
        Attribute("semestre", "int", required=True),
        Attribute("trimestre", "int", required=True),
        Attribute("mes", "int", required=True),
        text("nome_mes", 20, required=True),
        Attribute("dia", "int", required=True),
        Attribute("dia_semana", "int", required=True),
        text("nome_dia", 20, required=True),
        Attribute("semana_ano", "int", required=True),
        Attribute("fim_de_semana", "boolean", required=True),
    ),
)
FACT = Table(
    "fato_vendas",
    (
        # Unique by construction. A uniqueness check would shuffle one value per fact row.
        Attribute("sk_venda", "bigint", required=True),
        foreign_key("sk_cliente", CUSTOMER, required=True),
        foreign_key("sk_produto", PRODUCT, required=True),
        foreign_key("sk_loja", STORE),
        foreign_key("sk_vendedor", SELLER),
        foreign_key("sk_cidade_cliente", CITY),
        foreign_key("sk_cidade_loja", CITY),
        foreign_key("sk_transporte", CARRIER),
        foreign_key("sk_faixa_etaria", AGE_BAND),
        foreign_key("sk_data_pedido", CALENDAR, required=True),
        foreign_key("sk_data_entrega", CALENDAR),
        Attribute("numero_pedido", "bigint", required=True),
        Attribute("quantidade", "int", required=True),
        Attribute("valor_bruto", AMOUNT_TYPE, required=True),
        Attribute("valor_desconto", AMOUNT_TYPE, required=True),
        Attribute("valor_liquido", AMOUNT_TYPE, required=True),
        Attribute("valor_frete", AMOUNT_TYPE),
        Attribute("prazo_entrega_dias", "int"),
        Attribute("valor_total_pedido", AMOUNT_TYPE),
        Attribute("criado_em", "timestamp"),
    ),
)

DIMENSIONS = (AGE_BAND, CITY, CARRIER, PRODUCT, STORE, SELLER, CUSTOMER, CALENDAR)
STAR_TABLES = (*DIMENSIONS, FACT)


def get_natural_key(dimension: Table) -> str:
    """Return the name of the dimension's natural key, which is the column right after the surrogate key."""
    return dimension.columns[1]
