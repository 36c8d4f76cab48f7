"""Tests for transactions staged by order: scan pruning on order lookups and shuffles in full joins."""

from __future__ import annotations

import pytest
from starmart.plans.staging import by_order
from starmart.plans.staging.by_order import OrderLayout
from starmart.plans.warehouse.sales import build_sales_lines
from starmart.sources.feeds import ALL_FEEDS, TRANSACTION_FEEDS
from starmart.sources.metastore import open_catalog_tables
from starmart.sources.raw import open_folder
from starmart.sources.store import TableStore
from tests.awkward import write_edge_case_copy
from tests.support import (
    get_final_plan,
    lines,
    rows,
    get_scan_metrics,
    settings,
    get_shuffle_metric,
)
from tests.test_scale import LARGE_INPUT_CONF, SKEWED_KEY_SQL, get_skew_join_flags

ORDER_LINES_TABLE = "itens_pedidos"


@pytest.fixture(autouse=True)
def few_listing_tasks(spark):
    with settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "4"}
    ):
        yield


def make_order_lines(spark, row_count, order_id_sql):
    other_columns = (
        "'1' AS quantidade",
        "string(id) AS preco_unitario",
        "'0' AS desconto",
    )
    range_df = spark.range(0, row_count, numPartitions=6)
    return range_df.selectExpr(
        f"string({order_id_sql}) AS id_pedido",
        "string(xxhash64(id)) AS id_produto",
        *other_columns,
    )


def stage_feeds(store, feeds, layout) -> TableStore:
    draft = store.draft()
    by_order.stage(draft, feeds, layout)
    draft.publish()
    return store


def test_sparse_lookup_prunes_blocks_and_outlier_ids_add_no_partitions(
    spark, store, feeds, monkeypatch
):
    order_lines_df = make_order_lines(spark, 6400, "id * 1024").union(
        make_order_lines(spark, 2000, "xxhash64(id)")
    )
    stage_feeds(
        store,
        {**feeds(), ORDER_LINES_TABLE: order_lines_df},
        OrderLayout(buckets=1, blocks=640, block_orders=10_240),
    )
    assert len(store.layouts[ORDER_LINES_TABLE].folders) == 640
    order_ids_df = spark.range(500).selectExpr("id * 10240 + 3072 AS id_pedido")
    for max_listed_orders in (500, 499):
        monkeypatch.setattr(by_order, "_LISTED_ORDERS", max_listed_orders)
        prefiltered_df = by_order.prefilter_by_orders(store, order_ids_df)[
            ORDER_LINES_TABLE
        ]
        assert get_scan_metrics(prefiltered_df, "id_produto")[0] == 500
        assert rows(
            by_order.filter_by_orders(store, order_ids_df)[ORDER_LINES_TABLE],
            "bigint(id_pedido)",
        ) == rows(order_ids_df)


def test_single_order_lookup_scans_one_block_and_skips_other_pages(
    spark, store, feeds, table
):
    stage_feeds(
        store,
        {
            **feeds(),
            ORDER_LINES_TABLE: make_order_lines(spark, 200_000, "id * 7919 % 100000"),
        },
        OrderLayout(2, 2, 50_000),
    )
    prefiltered_df = by_order.prefilter_by_orders(
        store, table("id_pedido bigint", [[12_345]])
    )[ORDER_LINES_TABLE]
    assert lines(prefiltered_df, "id_pedido") == ["12345"] * 2
    files_read, rows_read = get_scan_metrics(prefiltered_df, "id_produto")
    assert files_read == 2 and 0 < rows_read <= 25_000


def test_appends_add_blocks_and_lookup_scans_only_matching_batches(store, feeds, table):
    for batch in (["7;1;1;1,5;"], ["90000;1;1;2;", "x;1;1;2;"], [], [" 007;2;1;3;"]):
        draft = store.draft()
        by_order.add(draft, feeds(itens_pedidos=batch))
        assert (
            draft.layouts[ORDER_LINES_TABLE].folders.items()
            >= (store.layouts[ORDER_LINES_TABLE].folders if store else {}).items()
        )
        draft.publish()
    prefiltered_df = by_order.prefilter_by_orders(
        store, table("id_pedido bigint", [[7]])
    )[ORDER_LINES_TABLE]
    assert lines(prefiltered_df, "id_pedido", "preco_unitario") == [
        " 007;3",
        "7;1.5",
    ] and get_scan_metrics(prefiltered_df, "id_produto") == (2, 2)
    assert (
        lines(
            by_order.filter_by_orders(store, table("id_pedido bigint", []))[
                ORDER_LINES_TABLE
            ]
        )
        == []
    )


def test_sales_lines_from_catalog_tables_match_raw_feeds_without_shuffle(
    spark, store, test_data, tmp_path
):
    write_edge_case_copy(test_data / "sf0.001", tmp_path)
    input_feeds = open_folder(spark, str(tmp_path))
    stage_feeds(
        store, input_feeds, OrderLayout(buckets=3, blocks=2, block_orders=500)
    ).register("by_order")
    with settings(spark, LARGE_INPUT_CONF):
        result = build_sales_lines(open_catalog_tables(spark, "by_order"))
        plan = get_final_plan(result)
    assert "Exchange" not in plan and plan.count("FileScan") == 3
    assert rows(result) == rows(build_sales_lines(input_feeds))


def test_restage_compacts_each_order_into_one_block_and_preserves_rows(
    spark, store, feeds, table
):
    for batch in (["7;1;1;1,5;", "x;1;1;2;"], ["8;1;1;2;"], [" 007;2;1;3;"]):
        draft = store.draft()
        by_order.add(
            draft,
            feeds(
                itens_pedidos=batch, pedidos=["7;1;1;1/1/2024;"], entregas=["1;7;;X;3"]
            ),
        )
        draft.publish()
    rows_before = {
        feed: rows(store[feed.name], *feed.columns) for feed in TRANSACTION_FEEDS
    }
    order_ids_df = table("id_pedido bigint", [[7]])
    sales_before = rows(build_sales_lines(store))
    assert (
        get_scan_metrics(
            by_order.prefilter_by_orders(store, order_ids_df)[ORDER_LINES_TABLE],
            "id_produto",
        )[0]
        == 3
    )

    by_order.restage(store, OrderLayout(buckets=2, blocks=2, block_orders=8))
    assert {
        feed: rows(store[feed.name], *feed.columns) for feed in TRANSACTION_FEEDS
    } == rows_before
    assert (
        len(
            set(
                rows(
                    store[ORDER_LINES_TABLE].filter("order_key = 7"),
                    "input_file_name()",
                )
            )
        )
        == 1
    )
    assert rows(store[by_order.ORDER_INDEX], "sum(row_count)") == [(10,)]
    assert (
        rows(build_sales_lines(store)) == sales_before
        and get_shuffle_metric(build_sales_lines(store)) == 0
    )


def test_skewed_order_is_split_on_write_and_join(spark, store, feeds):
    input_feeds = feeds(
        pedidos=["0;1;1;1/1/2024;", "5000;1;1;1/1/2024;"],
        entregas=["1;0;2/1/2024;X;200", "2;5000;;X;7"],
    )
    with settings(spark, LARGE_INPUT_CONF):
        stage_feeds(
            store,
            {
                **input_feeds,
                ORDER_LINES_TABLE: make_order_lines(spark, 60_000, SKEWED_KEY_SQL),
            },
            OrderLayout(4, 1, 60_000),
        )
        result = build_sales_lines(store)
        assert (
            sum(get_skew_join_flags(result)) == 2
            and get_final_plan(result).count("Bucketed: true") == 3
        )
    assert rows(result, "count(*)", "sum(valor_frete)") == [(20_001, 207)]
    assert (
        len(
            set(
                rows(
                    store[ORDER_LINES_TABLE].filter("order_key = 0"),
                    "input_file_name()",
                )
            )
        )
        > 1
    )


@pytest.mark.parametrize("count", [0, 10**6, 10**9, 10**13])
def test_default_layout_avoids_small_files_and_bounds_bucket_size(spark, count):
    layout = OrderLayout.for_lines(spark, count)
    assert count / layout.buckets < 2 * 10**8 and layout.blocks < 200
    assert layout.buckets * layout.blocks <= count / 50_000 + 1
    assert layout.blocks * layout.block_orders == pytest.approx(
        count / 4, abs=layout.blocks
    )


@pytest.mark.parametrize("count", [55 * 10**6, 330 * 10**6, 10**10])
def test_bucket_fits_task_memory_as_line_count_grows(spark, count):
    assert count / OrderLayout.for_lines(spark, count).buckets < 2 * 10**6
