"""Tests for the streaming jobs, run one micro-batch at a time with crashes injected between publish and commit."""

from __future__ import annotations

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart.sources.feeds import CUSTOMER_EXTRACTS, FILE_DROPS, SCHEMAS
from starmart.sources.store import DraftRelease
from starmart.streaming import live, loads, totals
from starmart.streaming.replay import read_stream
from tests.support import (
    make_arrow_table,
    january_timestamp,
    parse_feed_rows,
    lines,
    make_file_drop,
    reopen_store,
    settings,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def stream(spark, tmp_path):
    def open_stream(feed_name):
        (tmp_path / feed_name).mkdir(exist_ok=True)
        return read_stream(spark, feed_name, str(tmp_path / feed_name))

    return open_stream


@pytest.fixture
def run(store, tmp_path, monkeypatch):
    """Return a function that writes one input batch and runs a job on a reopened store, simulating a new process."""
    file_counter = count()
    original_publish = DraftRelease.publish

    def publish_and_crash(draft):
        original_publish(draft)
        raise OSError("power cut")

    def run_to_completion(build_writer):
        build_writer(reopen_store(store)).trigger(
            availableNow=True
        ).start().awaitTermination()

    def run_batch(build_writer, feed_name, batch, crash=False):
        (tmp_path / feed_name).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(SCHEMAS[feed_name], parse_feed_rows(batch)),
            tmp_path / feed_name / f"{next(file_counter)}.parquet",
        )
        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(DraftRelease, "publish", publish_and_crash)
                run_to_completion(build_writer)
        run_to_completion(build_writer)
        return reopen_store(store)

    return run_batch


def test_batch_replaces_all_rows_for_its_keys_before_and_after_compaction(
    store, table, monkeypatch
):
    monkeypatch.setattr(live, "_SETTLE_AFTER_BATCHES", 2)
    live_table = live.LiveTable("t", ("k",))
    first_batch = [(1, "a"), (1, "a"), (2, "a"), (None, "a")]
    for batch in (
        first_batch,
        [(1, "b"), (None, "b"), (4, "b")],
        [(1, "c"), (1, "c")],
        [],
        [(4, "d")],
        [(4, "e")],
    ):
        draft = store.draft()
        live_table.record(draft, table("k int, v string", batch))
        draft.publish()
    assert lines(live_table.current(reopen_store(store))) == [
        ";b",
        "1;c",
        "1;c",
        "2;a",
        "4;e",
    ]
    assert lines(store[live_table.changes]) == ["4;e"] and "4;d" in lines(store["t"])
    assert (
        lines(live_table.settle(store))
        == lines(live_table.current(store))
        == [";b", "1;c", "1;c", "2;a", "4;e"]
    )


def test_replayed_batch_does_not_double_count_order_lines(run, stream, table):
    products_df = table(
        "id_produto bigint, categoria string", [(1, "Cozinha"), (2, None)]
    )

    def build_writer(store):
        return totals.build_product_totals_writer(
            stream("itens_pedidos"), products_df, store
        )

    run(build_writer, "itens_pedidos", ["1;1;2;5;", "1;2;1;1;", "1;9;1;1;", "1;1;1;x;"])
    reopened_store = run(
        build_writer, "itens_pedidos", ["1;1;2;5;", "2;1;-1;5;"], crash=True
    )
    assert lines(totals.PRODUCT_TOTALS.current(reopened_store)) == [
        "1;Cozinha;3;4;1;15.00",
        "2;;1;1;0;1.00",
    ]


def test_order_headers_are_deduplicated_across_batches(run, stream, table):
    sellers_df = table("id_vendedor bigint, id_loja bigint", [(1, 5)])

    def build_writer(store):
        return totals.build_store_daily_orders_writer(
            stream("pedidos"), sellers_df, store
        )

    run(build_writer, "pedidos", ["1;;1;2/1/2024;10", "2;;9;2/1/2024;"])
    reopened_store = run(
        build_writer,
        "pedidos",
        ["01;;1;02/01/2024;10,00", "2;;9;2/1/2024;3", "3;;1;1/1/2000;"],
        crash=True,
    )
    expected = [
        "2000-01-01;5;1;0.00;",
        "2024-01-02;;2;3.00;3.00",
        "2024-01-02;5;1;10.00;10.00",
    ]
    assert lines(totals.STORE_DAILY_ORDERS.current(reopened_store)) == expected
    assert (
        lines(
            totals.STORE_DAILY_ORDERS.current(
                run(build_writer, "pedidos", ["3;;1;1/1/2000;"])
            )
        )
        == expected
    )
    assert reopened_store.folder.list(
        f"_progress/{totals.STORE_DAILY_ORDERS.name}/state"
    ) == ["0"]


def test_delivery_is_matched_to_late_arriving_order(run, stream):
    def build_writer(store):
        return totals.build_delivery_status_writer(
            stream("pedidos"), stream("entregas"), store
        )

    assert lines(
        totals.DELIVERY_STATUS.current(
            run(build_writer, "entregas", [";1;5/1/2024;;"])
        ),
        "status",
    ) == ["no_order"]
    status_df = totals.DELIVERY_STATUS.current(
        run(build_writer, "pedidos", ["1;;;2/1/2024;", "2;;;;"])
    )
    assert lines(status_df, "id_pedido", "lead_days", "status") == [
        "1;3;delivered",
        "2;;waiting",
    ]


def test_sales_lines_are_recomputed_as_related_order_records_arrive(run, stream):
    def build_writer(store):
        return loads.build_sales_lines_writer(stream(FILE_DROPS), store)

    def ingest_and_get_sales_lines(*files, crash=False):
        return lines(
            loads.SALES_LINES.current(run(build_writer, FILE_DROPS, files, crash)),
            "id_produto",
            "valor_frete",
        )

    items_file = make_file_drop(1, "itens_pedidos.csv", "7;1;1;10;")
    assert ingest_and_get_sales_lines(items_file) == []
    assert ingest_and_get_sales_lines(
        make_file_drop(2, "pedidos.csv", "7;1;1;1/1/2025;")
    ) == ["1;0.00"]
    late_files = [
        make_file_drop(3, "entregas.csv", "1;7;3/1/2025;X;8"),
        make_file_drop(4, "itens_pedidos.csv", "7;2;3;10;"),
    ]
    assert ingest_and_get_sales_lines(items_file, *late_files, crash=True) == [
        "1;2.00",
        "2;6.00",
    ]


def test_older_extract_does_not_overwrite_newer_extract(run, stream, store, feeds):
    loads.seed_customers(feeds(clientes=["1;First;;;", "2;Untouched;;;"]), store)

    def build_writer(store):
        return loads.build_customer_upsert_writer(stream(CUSTOMER_EXTRACTS), store)

    def make_extract(extract_id, day, customer_id, name):
        return extract_id, january_timestamp(day), customer_id, name, None, None, None

    run(
        build_writer,
        CUSTOMER_EXTRACTS,
        [make_extract(5, 9, "1", "Newest"), make_extract(6, 9, "x", "Refused")],
    )
    second_batch = [
        make_extract(7, 2, "1", "Older"),
        make_extract(6, 9, "x", "Refused"),
        make_extract(8, 1, "3", None),
    ]
    reopened_store = run(build_writer, CUSTOMER_EXTRACTS, second_batch, crash=True)
    customers_df = loads.CUSTOMERS.current(reopened_store)
    assert lines(customers_df, "id_cliente", "nome", "id_recarga") == [
        "1;Newest;5",
        "2;Untouched;",
        "3;;8",
    ]
    assert lines(
        loads.QUARANTINED_EXTRACTS.current(reopened_store), "id_recarga", "reason"
    ) == ["6;unreadable id_cliente"]
