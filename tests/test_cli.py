"""End-to-end CLI tests using a single synthetic order."""

from __future__ import annotations

from starmart.catalog import all_queries
from starmart.cli import main
from tests.support import lines, reopen_store, write_feed_files, write_tables

SINGLE_ORDER_FEEDS = {
    "clientes": ["1;Ana;01/07/2000;F;"],
    "produtos": ["1;Panela;;;"],
    "pedidos": ["7;1;;01/01/2025;"],
    "itens_pedidos": ["7;1;2;10,50;"],
}


def test_strict_load_fails_on_a_violation(store, tmp_path):
    files = write_feed_files(tmp_path, SINGLE_ORDER_FEEDS | {"produtos": ["1;;;;"]})
    assert (
        main(
            [
                "load-warehouse",
                "--strict",
                "--store",
                store.folder.path,
                "--files",
                files,
            ]
        )
        == 1
    )
    assert reopen_store(store).release == 0


def test_staged_tables_are_not_purged_by_default(store, tmp_path):
    assert (
        main(
            [
                "stage",
                "--store",
                store.folder.path,
                "--tables",
                write_tables(tmp_path, SINGLE_ORDER_FEEDS),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "load-presentation",
                "--staging",
                store.folder.path,
                "--store",
                str(tmp_path / "star"),
            ]
        )
        == 0
    )
    assert lines(reopen_store(store)["pedidos"]) == SINGLE_ORDER_FEEDS["pedidos"]


def test_restage_preserves_raw_values_of_tables_staged_by_order(store, tmp_path):
    store_args = ["--store", store.folder.path]
    assert (
        main(
            [
                "stage",
                "--by-order",
                *store_args,
                "--tables",
                write_tables(tmp_path, SINGLE_ORDER_FEEDS),
            ]
        )
        == 0
    )
    assert main(["restage", *store_args]) == 0
    assert lines(
        reopen_store(store)["itens_pedidos"], "order_key", "preco_unitario"
    ) == ["7;10,50"]


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["list-queries"]) == 0
    listed_queries = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_queries] == list(all_queries())
