"""Tests for which columns are shuffled when building the warehouse fact table."""

from __future__ import annotations

from starmart.operators.keys import with_row_keys
from starmart.plans.warehouse import fact
from starmart.plans.warehouse.build import WarehouseBuilder
from tests.support import lines

AMOUNT_COLUMNS = ("valor_bruto", "valor_desconto", "valor_liquido", "valor_frete")


def test_amounts_are_computed_after_the_last_shuffle(feeds, store, monkeypatch):
    shuffled_columns = []

    def spy_with_row_keys(df, *args, **kwargs):
        shuffled_columns.extend(df.columns)
        return with_row_keys(df, *args, **kwargs)

    monkeypatch.setattr(fact, "with_row_keys", spy_with_row_keys)
    input_feeds = feeds(
        clientes=["1;Ana;;;"],
        produtos=["1;Sacola;;;"],
        pedidos=["7;1;;1/1/2024;"],
        itens_pedidos=["7;1;3;10;0,1", "7;9;1;5;"],
        entregas=["1;7;2/1/2024;X;8"],
    )
    dimensions = store.draft()
    WarehouseBuilder(input_feeds, dimensions).dimensions()
    assert lines(
        fact.fact_rows(input_feeds, dimensions, fact.BY_YEAR), *AMOUNT_COLUMNS
    ) == ["30.00;3.00;27.00;6.00"]
    assert shuffled_columns and set(shuffled_columns).isdisjoint(AMOUNT_COLUMNS)
