"""Schemas of the ten presentation tables: the columns, maximum lengths and keys that consumers rely on."""

from starmart.functions.ages import UNKNOWN_AGE
from starmart.operators.declared import Attribute, Table, key, foreign_key, text

AMOUNT_TYPE = "decimal(14,2)"

CUSTOMER = Table(
    "DIM_CLIENTE",
    (
        key("id_cliente", "bigint"),
        text("nome", 100),
        text("sexo", 1),
        text("id_cidade_cli", 50),
    ),
    large=True,
)
AGE_BUCKET = Table(
    "DIM_FX_ETARIA", (key("id_fx_etaria", "int"), text("faixa", 30, required=True))
)
CITY = Table(
    "DIM_CIDADE",
    (key("id_cidade", "string", width=50), text("nome_cidade", 100), text("uf", 2)),
)
MANAGER = Table(
    "DIM_GERENTE", (key("id_gerente", "string", width=10), text("nome_gerente", 100))
)
STORE = Table(
    "DIM_LOJA",
    (key("id_loja", "bigint"), text("nome_loja", 100), text("id_cidade", 50)),
)
SELLER = Table(
    "DIM_VENDEDOR",
    (key("id_vendedor", "bigint"), text("nome_vendedor", 100), text("id_gerente", 10)),
)
PRODUCT = Table(
    "DIM_PRODUTO",
    (
        key("id_produto", "bigint"),
        text("nome_produto", 150),
        text("marca", 60),
        text("categoria", 100),
    ),
    large=True,
)
CARRIER = Table(
    "DIM_TRANSPORTE",
    (key("id_transportadora", "int"), text("nome_transportadora", 120)),
)
CALENDAR = Table(
    "DIM_TEMPO",
    (
        key("id_data", "date"),
        Attribute("ano", "smallint", required=True),
        Attribute("mes", "tinyint", required=True),
        Attribute("dia", "tinyint", required=True),
        Attribute("trimestre", "tinyint", required=True),
        text("mes_nome", 15),
        Attribute("dia_semana", "tinyint"),
    ),
)
FACT = Table(
    "FATO_VENDA",
    (
        foreign_key("dt_venda", CALENDAR, required=True),
        foreign_key("dt_envio", CALENDAR),
        foreign_key("dt_entrega", CALENDAR),
        foreign_key("id_cliente", CUSTOMER, required=True),
        Attribute(
            "id_fx_etaria",
            "int",
            required=True,
            parent=AGE_BUCKET,
            default=str(UNKNOWN_AGE.key),
        ),
        foreign_key("id_cidade_cli", CITY),
        foreign_key("id_produto", PRODUCT, required=True),
        foreign_key("id_vendedor", SELLER),
        foreign_key("id_loja", STORE),
        foreign_key("id_cidade_loja", CITY),
        foreign_key("id_gerente", MANAGER),
        foreign_key("id_transporte", CARRIER),
        Attribute("quantidade", "int"),
        Attribute("valor_total", AMOUNT_TYPE),
        Attribute("valor_frete", AMOUNT_TYPE),
        Attribute("valor_desconto", AMOUNT_TYPE),
    ),
)

STAR_TABLES = (
    CUSTOMER,
    AGE_BUCKET,
    CITY,
    MANAGER,
    STORE,
    SELLER,
    PRODUCT,
    CARRIER,
    CALENDAR,
    FACT,
)
