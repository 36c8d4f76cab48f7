"""Tests for the presentation jobs on a small synthetic retail dataset."""

from __future__ import annotations

from datetime import date

import pytest
from starmart.plans.presentation import tables
from starmart.plans.presentation.star import derive_star
from starmart.sources.feeds import ALL_FEEDS
from starmart.sources.store import TableStore
from tests.support import january_timestamp, lines, make_file_drop, rows

BASE_FEEDS = {
    "cidades": ["1;Porto Alegre;rs", "01;Outra;SP"],
    "gerentes": ["G1;Gina", "G2;Gil"],
    "lojas": ["001;Centro;01;G1", "2;Bairro;1;Nome No Lugar Do Código"],
    "vendedores": ["1;Vera;1", "2;Vitor;2"],
    "clientes": [
        "1; Ana ;31/12/2005;f;1",
        "2;Bruno;;M;7",
        "3;Caio;;M;1",
        "3;Caio;1/1/2000;M;1",
    ],
    "produtos": ["1;Panela;Cozinha;marca;10"],
    "pedidos": ["100;1;1;05/01/2024;", "101;2;;06/01/2024;", "102;1;2;07/01/2024;"],
    "itens_pedidos": [
        "100;1;3;1,005;0,125",
        "100;1;;;",
        "100;1;2,0;1;",
        "101;1;1;5;",
        "102;1;1;6;",
    ],
    "entregas": ["1;100;08/01/2024;101 Norte;9", "2;900;;101 Sul;", "3;900;;Veloz;"],
}
INCREMENTAL_FEEDS = {
    "cadastros_recarga": [
        (1, january_timestamp(1), "cidades", "7", "Nova", "BA", *[None] * 6),
        (2, january_timestamp(1), "lojas", "1", "Centro", None, "1", "G2", *[None] * 4),
    ],
    "clientes_recarga": [(1, january_timestamp(1), "1", "Ana", None, None, "01")],
    "remessas": [
        make_file_drop(
            1, "entregas.csv", "4;101;01/02/2025;101 Norte Novo;1", "5;900;ontem;Moto;"
        )
    ],
}
FACT_TABLE = tables.FACT.name
PRESENTATION_COLUMNS = "id_cliente id_fx_etaria id_cidade_cli id_cidade_loja id_gerente valor_total valor_desconto".split()
FACT_LINES = ["1;2;1;01;G1;;", "1;2;1;01;G1;3.02;0.13"]


def test_age_band_uses_reference_year(feeds):
    assert lines(
        derive_star(feeds(**BASE_FEEDS), date(2023, 1, 1))[FACT_TABLE], "id_fx_etaria"
    ) == ["1", "1"]
