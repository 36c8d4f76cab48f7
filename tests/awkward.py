"""Synthetic malformed and edge-case rows to add to a copy of the sample tables.

They use ids from 9000 up and reference each other, so that extreme values survive the joins and reach the reports.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.functions.parsing import COUNT, DATE, ID, MONEY, RATE
from starmart.sources import feeds
from starmart.sources.feeds import SCHEMAS, Feed, Field

ID_RANGES = {
    "id_cidade": 12,
    "id_loja": 12,
    "id_vendedor": 20,
    "id_cliente": 80,
    "id_produto": 25,
    "id_pedido": 150,
}
# Maps a field kind or column name to (typical values, edge cases).
EDGE_CASE_VALUES = {
    ID: (
        [],
        [
            "-1",
            "0",
            "9223372036854775807",
            "9223372036854775808",
            "9001.0",
            "\t9001",
            "9001\n",
            "٩",
            "+",
        ],
    ),
    COUNT: (
        ["1", "2", "3", " +04 "],
        ["0", "-1", "-3", "2147483647", "-2147483648", "2147483648", "2,0", "1e1"],
    ),
    MONEY: (
        ["10,05", "7.5", " 1,005 ", "3,", ",5"],
        [
            "0",
            "-2,345",
            "9999999999999999,99",
            "9999999999999999,995",
            "999999999999,99",
            "1e2",
            "1.234,56",
            ",",
        ],
    ),
    RATE: (
        ["0", "0,1", ",33335"],
        ["1", "-0,1", "999999,9999", "999999,99995", "9999999999999", "10%"],
    ),
    DATE: (
        [
            "1/2/2024",
            "29/02/2024",
            "31/12/2023",
            "01/01/2024",
            " 30/6/2024 ",
            "01/07/2024",
            "2/10/2024",
        ],
        [
            "01/01/0001",
            "31/12/9999",
            "10/10/1582",
            "31/12/2000",
            "29/02/2023",
            "01/01/0000",
            "2024-02-01",
            "1/2/24",
        ],
    ),
    "nome": (
        ["Ana", "ANA ", "Anna", "Ama", "Amaé", "Ama😀"],
        ["a\tb", '"q;\\', "x" * 101, "é" * 151, "y" * 201],
    ),
    "uf": (["SP", "rs", "AM"], [" ba ", "xx", "SPX", "z" * 11]),
    "sexo": (["M", "f"], [" F ", "x", "Fem"]),
    "gerente": (
        ["G900", "G901", "G902"],
        [" G900", "g900", "Nome De Gerente", "g" * 201],
    ),
    "transportadora": (
        ["901 Norte", "901 norte", "902 Sul"],
        [
            " 901 Norte",
            "-90 Oeste",
            "9",
            "Sem Número",
            "não informado",
            "903" + "t" * 118,
            "t" * 201,
        ],
    ),
}
_COLUMN_ALIASES = {"id_gerente": "gerente"}


def write_edge_case_copy(source: Path, target: Path, seed: int = 7) -> None:
    """Copy the tables in `source` to `target`, appending edge-case rows to each."""
    for name, rows in EdgeCaseRowGenerator(seed).tables().items():
        original = pq.read_table(source / f"{name}.parquet")
        extra = pa.Table.from_pylist(
            [dict(zip(original.column_names, row, strict=True)) for row in rows],
            original.schema,
        )
        pq.write_table(pa.concat_tables([original, extra]), target / f"{name}.parquet")


class EdgeCaseRowGenerator:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        sizes = {feed.name: ID_RANGES.get(feed.key.name, 3) for feed in feeds.ALL_FEEDS}
        rows = {
            feed.name: [self._row(feed, i) for i in range(sizes[feed.name])]
            for feed in feeds.ALL_FEEDS
        }
        for feed, extra_count in (
            (feeds.ORDER_LINES, 600),
            (feeds.DELIVERIES, 200),
            (feeds.ORDERS, 20),
        ):
            rows[feed.name] += [self._row(feed) for _ in range(extra_count)]
        for feed in feeds.ALL_FEEDS:
            rows[feed.name].append(self._row(feed))
        rows[feeds.FILE_DROPS] = [self._file(file_id) for file_id in range(9000, 9040)]
        rows[feeds.CUSTOMER_EXTRACTS] = [
            (n, self._instant(), *self._row(feeds.CUSTOMERS)) for n in range(9000, 9200)
        ]
        rows[feeds.MASTER_EXTRACTS] = [
            self._master_extract(extract_id) for extract_id in range(9000, 9060)
        ]
        rows[feeds.MANUAL_ENTRY_LINES] = [
            (n, *line)
            for n, line in enumerate(rows[feeds.ORDER_LINES.name][:100], 10**6)
        ]
        return {
            name: rows[name] + self._random.sample(rows[name], 3) for name in SCHEMAS
        }

    def _value(self, field: Field, index: int | None = None) -> str | None:
        typical, edge_cases = EDGE_CASE_VALUES.get(
            field.kind or _COLUMN_ALIASES.get(field.name, field.name),
            EDGE_CASE_VALUES["nome"],
        )
        if self._random.random() < (0.05 if field.kind is ID else 0.15):
            return self._random.choice([*edge_cases, None, "", "  "])
        if field.kind is ID:
            index = (
                self._random.randrange(ID_RANGES.get(field.name, 200) + 1)
                if index is None
                else index
            )
            return self._random.choice(["{}"] * 12 + ["00{}", " +{} "]).format(
                9000 + index
            )
        return self._random.choice(typical) if index is None else typical[index]

    def _row(self, feed: Feed, index: int | None = None) -> tuple:
        return self._value(feed.key, index), *(
            self._value(field) for field in feed.fields[1:]
        )

    def _instant(self) -> datetime:
        offset = timedelta(
            days=self._random.choice([0, 31, 59, 182]),
            microseconds=self._random.choice([-1, 0, 0, 1]),
        )
        return datetime(2024, 1, 1, tzinfo=UTC) + offset

    def _file(self, file_id: int) -> tuple:
        choice = self._random.choice
        feed = choice(feeds.TRANSACTION_FEEDS)
        lines = [
            ";".join(value or "" for value in self._row(feed))
            for _ in range(choice([0, 1, 15]))
        ]
        content = choice(["\n", "\r\n"]).join(
            [choice(["﻿header", ""]), *lines, choice(["", "\r", " ", "a;b", ";;;;;"])]
        )
        return (
            file_id,
            self._instant(),
            choice([feed.file_name] * 9 + ["Pedidos.csv"]),
            content + choice(["", "\r", "\n"]),
        )

    def _master_extract(self, extract_id: int) -> tuple:
        feed = self._random.choice(
            [feeds.CITIES, feeds.MANAGERS, feeds.STORES, feeds.SELLERS, feeds.PRODUCTS]
        )
        values = dict(zip(["chave", "nome", *feed.columns[2:]], self._row(feed)))
        columns = [
            column.split()[0] for column in SCHEMAS[feeds.MASTER_EXTRACTS].split(",")
        ]
        return (
            extract_id,
            self._instant(),
            feed.name,
            *(values.get(name) for name in columns[3:]),
        )
