"""Tests for registering published tables in the Spark catalog."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from starmart.sources import metastore
from starmart.sources.layouts import PartitionSpec
from starmart.sources.store import YEAR, TableStore
from tests.support import get_final_plan, lines, reopen_store, rows, get_scan_metrics

PARTITIONED_SCHEMA = f"k int, v string, {YEAR} int"


@pytest.fixture
def database() -> str:
    return f"d{uuid.uuid4().hex}"


def exchange(store, df) -> None:
    draft = store.draft()
    draft.exchange("t", df)
    draft.publish()


def test_catalog_tables_match_the_store(spark, store, table, database):
    store.replace(
        {
            name: table(
                PARTITIONED_SCHEMA, [(1, "a", 2023), (2, "a", 2024), (None, "a", 1)]
            )
            for name in ("t", "purged")
        }
    )
    draft = store.draft()
    draft.empty("purged")
    draft.append("log", table("amount decimal(18,2), day date", [(None, None)]))
    draft.replace_screened(
        "SCREENED", table("k int, reason string", [(1, None), (2, "bad")]), ["k"]
    )
    draft.publish()
    for _ in range(2):
        store.register(database)
    exchange(
        reopen_store(store), table(PARTITIONED_SCHEMA, [(3, "c", 2024), (4, "c", 2025)])
    )

    published = reopen_store(store)
    catalog = metastore.open_catalog_tables(spark, database)
    assert lines(catalog["t"]) == [";a;1", "1;a;2023", "3;c;2024", "4;c;2025"]
    assert {
        entry.tableType
        for entry in spark.catalog.listTables(database)
        if not entry.isTemporary
    } == {"EXTERNAL"}
    assert set(catalog) == {name.lower() for name in published}
    for name in published:
        stored_df = published.table(name)
        assert (catalog[name].dtypes, lines(catalog[name])) == (
            stored_df.dtypes,
            lines(stored_df),
        )
    assert get_scan_metrics(
        spark.sql(f"SELECT v FROM {database}.t WHERE {YEAR} = 2023"), "v"
    ) == (1, 1)


def test_bucketing_is_registered_and_preserved_when_partitions_are_added(
    spark, store, table, database
):
    store.register(database)
    draft = store.draft()
    draft.replace(
        "t",
        table(PARTITIONED_SCHEMA, [(k, "a", 2023) for k in range(9)]),
        PartitionSpec((YEAR,), "k", 4),
    )
    draft.publish()
    exchange(store, table(PARTITIONED_SCHEMA, [(k, "b", 2024) for k in range(9)]))
    counts_df = spark.sql(f"SELECT k, count(*) FROM {database}.t GROUP BY k")
    assert "Exchange" not in get_final_plan(counts_df) and rows(counts_df) == [
        (k, 2) for k in range(9)
    ]


def test_statistics_are_invalidated_on_change_and_listed_without_a_scan(
    spark, store, table, database
):
    store.replace(
        {
            "t": table(PARTITIONED_SCHEMA, [(1, None, 2023)] * 2),
            "same": table("n int", [[1], [None]]),
        }
    )
    store.replace({"none": table("n int", [])})
    store.register(database)

    def list_statistics():
        return lines(
            metastore.build_data_dictionary(spark, database, store).filter(
                f"coluna != '{YEAR}'"
            )
        )

    metastore.analyze(spark, database, store)
    exchange(store, table(PARTITIONED_SCHEMA, [(None, "x", 2024)]))
    # Deliberately corrupt the unchanged table's files so that any scan of it fails.
    for path in Path(store.folder.path, "same").rglob("*.parquet"):
        path.write_bytes(b"damaged")
    assert list_statistics() == [
        "none;n;int;0;0;0",
        "same;n;int;2;1;1",
        "t;k;int;;;",
        "t;v;string;;;",
    ]
    metastore.analyze(spark, database, store)
    assert list_statistics()[2:] == ["t;k;int;3;1;1", "t;v;string;3;2;1"]


def test_statistics_can_be_refreshed_on_every_release(spark, store, table, database):
    store.register(database, analyzed=True)
    for year in (2023, 2024):
        exchange(reopen_store(store), table(PARTITIONED_SCHEMA, [(1, None, year)]))
    assert "t;v;string;2;2;0" in lines(
        metastore.build_data_dictionary(spark, database, ["t"])
    )


def test_registers_only_selected_tables_and_unregisters_those_dropped_by_rebuild(
    spark, store, table, database
):
    store.replace({name: table("n int", [[1]]) for name in ("a", "quarantine_a", "b")})
    store.register(database, ["a"])
    assert set(metastore.open_catalog_tables(spark, database)) == {"a", "quarantine_a"}
    reader = reopen_store(store)
    store.draft(rebuild=True).publish()
    assert not metastore.open_catalog_tables(spark, database) and lines(
        reader["a"]
    ) == ["1"]


def test_table_not_owned_by_the_store_is_never_overwritten(
    spark, store, table, database
):
    spark.sql(f"CREATE DATABASE {database}")
    table("n int", [[1]]).write.saveAsTable(f"{database}.t")
    store.replace({"t": table("n int", [[2]])})
    with pytest.raises(FileExistsError):
        store.register(database)
    store.replace({"t": table("n int", [[3]])})
    assert lines(spark.table(f"{database}.t")) == ["1"]


def test_catalog_resolves_relative_store_path_containing_a_space(
    spark, table, database, tmp_path
):
    store = TableStore(spark, os.path.relpath(tmp_path / "a store"))
    store.replace(
        {
            "t": table(PARTITIONED_SCHEMA, [(1, "a", 2023)]),
            "plain": table("n int", [[1]]),
        }
    )
    store.register(database)
    assert lines(
        spark.sql(f"SELECT * FROM {database}.t JOIN {database}.plain ON k = n")
    ) == ["1;a;2023;1"]
