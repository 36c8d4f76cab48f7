"""Tests for loading files into staging tables. All malformed lines are synthetic test data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from starmart.plans.staging import intake
from starmart.plans.staging.cleansing import cleanse
from starmart.sources import drops
from starmart.sources.delimited import read_feed, write_feed
from starmart.sources.feeds import CITIES, DELIVERIES, FILE_DROPS, ORDERS
from starmart.sources.raw import open_database
from tests.support import january_timestamp, get_final_plan, lines, make_file_drop, rows


def test_read_feed_scans_once_and_skips_one_header_per_file_regardless_of_splits(
    spark, tmp_path
):
    (tmp_path / "cidades.csv").mkdir()
    for file_index, line_count in enumerate([0, 1, 600_000, *[3] * 20]):
        (tmp_path / "cidades.csv" / f"{file_index}.csv").write_text(
            "id;\N{REPLACEMENT CHARACTER};uf\n" * line_count
        )
    counts_df = read_feed(spark, CITIES, str(tmp_path)).groupBy("reason").count()
    assert (
        counts_df.sparkSession is spark
        and get_final_plan(counts_df).count("FileScan") == 1
    )
    assert rows(counts_df) == [(None, 599_999 + 2 * 20)]


def test_values_survive_write_read_round_trip(spark, feeds, tmp_path):
    preserved_rows = [
        ("#1", ' "a" ', "\\"),
        ("\0a\0", "\t", '""'),
        (None, None, None),
        (" ", " 😀", "﻿"),
    ]
    write_feed(
        feeds(cidades=[*preserved_rows, ("a;b", "c\r\nd", "")])["cidades"],
        CITIES,
        str(tmp_path),
    )
    expected_df = feeds(cidades=[*preserved_rows, ("a b", "c  d", None)])["cidades"]
    assert rows(read_feed(spark, CITIES, str(tmp_path))) == rows(
        expected_df, "*", "NULL", "NULL"
    )


def test_cleansing_preserves_ids_and_is_idempotent(feeds):
    cleansed_df = cleanse(
        feeds(entregas=[" 1 ; 2 ; 1/1/2024 ; ação\t ; 1,5 ", ";;;  ;"])["entregas"],
        DELIVERIES,
    )
    assert rows(cleansed_df) == [
        (None, None, None, "", None),
        (" 1 ", " 2 ", "1/1/2024", "AÇÃO\t", "1.5"),
    ]
    assert rows(cleanse(cleansed_df, DELIVERIES)) == rows(cleansed_df)


def test_file_drops_are_parsed_into_numbered_lines(feeds):
    content = '﻿1;2;3;4;5\r\n1;; 3;"4;5\r\n\r\n;;;\n' + "1" * 21 + ";;;;\na;b;c;d;e\r\r"
    files_df = feeds(
        remessas=[(1, january_timestamp(1), "pedidos.csv", content)] * 2
        + [(2, january_timestamp(1), "outro.csv", content)]
    )[FILE_DROPS]
    assert rows(
        drops.parse_lines(drops.deduplicate_transaction_files(files_df)).drop(
            "id_remessa", "arquivo"
        )
    ) == [
        (2, "ok", "1", None, " 3", '"4', "5", None),
        (4, "field_count", None, None, None, None, None, ";;;"),
        (5, "too_long", None, None, None, None, None, "1" * 21 + ";;;;"),
        (6, "ok", "a", "b", "c", "d", "e\r", None),
    ]


def test_each_file_is_ingested_only_once(store, feeds):
    first_file = make_file_drop(1, "pedidos.csv", "1;;;;", "bad")
    second_file = make_file_drop(2, "pedidos.csv", "2;;;;")
    for files, expected_new_lines in (
        ([first_file], ["1;;;;"]),
        ([first_file, second_file, make_file_drop(3, "entregas.csv")], ["2;;;;"]),
    ):
        draft = store.draft()
        assert (
            lines(intake.take_in(draft, feeds(remessas=files)[FILE_DROPS])["pedidos"])
            == expected_new_lines
        )
        draft.publish()
    assert lines(store[intake.received(ORDERS)], "id_pedido") == ["1", "2"]
    assert lines(store[intake.BAD_LINES]) == ["1;3;pedidos.csv;bad;field_count"]
    assert lines(
        store[intake.LOAD_LOG], "id_remessa", "staged_lines", "rejected_lines"
    ) == ["1;1;1", "2;1;0", "3;0;0"]


def test_typed_catalog_columns_are_read_as_feed_formatted_strings(spark, table):
    spark.sql("CREATE DATABASE typed_raw")
    orders_schema = "ID_PEDIDO bigint, id_cliente int, id_vendedor decimal(5,0), data_pedido date, valor_total double"
    table(
        orders_schema, [(10, None, Decimal(20), date(2024, 2, 1), 12000000.5)]
    ).write.saveAsTable("typed_raw.pedidos")
    table(
        "id_loja int, nome string, id_vendedor int", [(1, "Ana", 2)]
    ).write.saveAsTable("typed_raw.vendedor")
    raw_tables = open_database(spark, "typed_raw")
    assert rows(raw_tables["pedidos"]) == [
        ("10", None, "20", "01/02/2024", "12000000.5")
    ]
    assert rows(raw_tables["vendedores"]) == [("2", "Ana", "1")]


def test_nan_and_extreme_catalog_numbers_remain_unparseable(spark, table):
    spark.sql("CREATE DATABASE odd_raw")
    schema = "id_pedido double, id_produto double, quantidade float, preco_unitario decimal(38,30), desconto double"
    input_df = table(
        schema,
        [
            (float("nan"), 1e20, 100.0, Decimal("2e-25"), None),
            (0.0, 0.1, 0.1, None, 1e-19),
        ],
    )
    input_df.write.saveAsTable("odd_raw.itens_pedidos")
    assert lines(open_database(spark, "odd_raw")["itens_pedidos"]) == [
        "0;0.1;0.1;;1.0E-19",
        f"NaN;1.0E20;100;0.{'0' * 24}2;",
    ]
