"""Input table schemas: column names, field types and maximum staging widths."""

from __future__ import annotations

from dataclasses import dataclass

from starmart.functions.parsing import COUNT, DATE, ID, MONEY, RATE, FieldType


@dataclass(frozen=True)
class Field:
    """A string column of a feed. A field without a `kind` is free text."""

    name: str
    width: int | None = None
    kind: FieldType | None = None

    @property
    def value(self) -> str:
        """SQL expression for the field's parsed value."""
        return self.kind.sql(self.name) if self.kind else self.name


@dataclass(frozen=True)
class Feed:
    """A source table delivered as delimited text, with its fields in file order."""

    name: str
    file_name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def key(self) -> Field:
        """The business key, which is always the first field. It is not guaranteed to be unique."""
        return self.fields[0]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def by_position(self) -> list[str]:
        """Return SQL expressions aliasing the fields to `POSITIONAL_COLUMNS`, so different feeds can share a table."""
        padded_columns = self.columns + ["cast(NULL AS string)"] * len(
            POSITIONAL_COLUMNS
        )
        return [
            f"{column} AS {position}"
            for column, position in zip(padded_columns, POSITIONAL_COLUMNS)
        ]


POSITIONAL_COLUMNS = ("c1", "c2", "c3", "c4", "c5")

# Feed file schemas: field names, staging widths and field types.
CUSTOMERS = Feed(
    "clientes",
    "clientes.csv",
    (
        Field("id_cliente", 20, ID),
        Field("nome", 200),
        Field("data_nascimento", 20, DATE),
        Field("sexo", 10),
        Field("id_cidade", 20, ID),
    ),
)
CITIES = Feed(
    "cidades",
    "cidades.csv",
    (Field("id_cidade", 20, ID), Field("nome_cidade", 200), Field("uf", 10)),
)
PRODUCTS = Feed(
    "produtos",
    "produtos.csv",
    (
        Field("id_produto", 20, ID),
        Field("nome", 200),
        Field("categoria", 100),
        Field("marca", 100),
        Field("preco_unitario", 50, MONEY),
    ),
)
STORES = Feed(
    "lojas",
    "lojas.csv",
    (
        Field("id_loja", 20, ID),
        Field("nome", 200),
        Field("id_cidade", 20, ID),
        Field("gerente", 200),
    ),
)
SELLERS = Feed(
    "vendedores",
    "vendedor.csv",
    (Field("id_vendedor", 20, ID), Field("nome", 200), Field("id_loja", 20, ID)),
)
ORDERS = Feed(
    "pedidos",
    "pedidos.csv",
    (
        Field("id_pedido", 20, ID),
        Field("id_cliente", 20, ID),
        Field("id_vendedor", 20, ID),
        Field("data_pedido", 20, DATE),
        Field("valor_total", 50, MONEY),
    ),
)
ORDER_LINES = Feed(
    "itens_pedidos",
    "itens_pedidos.csv",
    (
        Field("id_pedido", 20, ID),
        Field("id_produto", 20, ID),
        Field("quantidade", 20, COUNT),
        Field("preco_unitario", 50, MONEY),
        Field("desconto", 50, RATE),
    ),
)
DELIVERIES = Feed(
    "entregas",
    "entregas.csv",
    (
        Field("id_entrega", 20, ID),
        Field("id_pedido", 20, ID),
        Field("data_entrega", 20, DATE),
        Field("transportadora", 200),
        Field("custo_frete", 50, MONEY),
    ),
)
MANAGERS = Feed(
    "gerentes", "gerentes.csv", (Field("id_gerente"), Field("nome_gerente"))
)

TRANSACTION_FEEDS = (ORDERS, ORDER_LINES, DELIVERIES)
MASTER_FEEDS = (CUSTOMERS, CITIES, PRODUCTS, STORES, SELLERS)
WAREHOUSE_FEEDS = (*MASTER_FEEDS, *TRANSACTION_FEEDS)
ALL_FEEDS = (*WAREHOUSE_FEEDS, MANAGERS)

# Incremental inputs that arrive after the initial feed snapshot: transaction file drops and master data re-extracts.
FILE_DROPS = "remessas"
CUSTOMER_EXTRACTS = "clientes_recarga"
MASTER_EXTRACTS = "cadastros_recarga"
EXTRACT_ORDER_COLUMNS = ("extraido_em", "id_recarga")
# Manually entered order lines pending review. No load reads them.
MANUAL_ENTRY_LINES = "itens_digitados"
# Extra columns on transactions staged by order: a numeric copy of the order ID, and the block that contains it.
ORDER_KEY = "order_key"
ORDER_BLOCK = "order_block"

SCHEMAS = {
    **{feed.name: feed.schema for feed in ALL_FEEDS},
    FILE_DROPS: "id_remessa bigint, recebido_em timestamp, arquivo string, conteudo string",
    CUSTOMER_EXTRACTS: f"id_recarga bigint, extraido_em timestamp, {CUSTOMERS.schema}",
    MASTER_EXTRACTS: (
        "id_recarga bigint, extraido_em timestamp, tabela string, chave string, nome string, uf string,"
        " id_cidade string, gerente string, id_loja string, categoria string, marca string,"
        " preco_unitario string"
    ),
    MANUAL_ENTRY_LINES: f"id_digitacao bigint, {ORDER_LINES.schema}",
}
