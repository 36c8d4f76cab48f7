"""Tests for approximate aggregations and order sampling, checked against exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from starmart.plans.warehouse.star import DerivedStar
from starmart.quality import queries as quality
from starmart.quality.profile import find_hot_keys, profile_numeric_columns
from starmart.quality.sampling import sample_orders
from starmart.reports import queries as reports
from starmart.reports.estimates import estimate_order_value_quantiles
from tests.support import lines, rows, create_duckdb_database


@pytest.fixture(scope="module")
def folder(test_data):
    return test_data / "sf0.01"


@pytest.fixture(scope="module")
def exact(folder):
    return create_duckdb_database(folder, "typed_orders", "dim_seller", "feed_numbers")


def is_near_quantile(value, sorted_values: list, quantile: float) -> bool:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.005 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_distinct_buyers_at_every_grouping_level(spark, folder, exact):
    exact_counts = exact.execute(
        """SELECT id_loja, date_trunc('month', data_pedido)::DATE AS m, count(*), count(DISTINCT id_cliente)
           FROM typed_orders JOIN dim_seller USING (id_vendedor)
           WHERE data_pedido IS NOT NULL AND id_cliente IS NOT NULL GROUP BY CUBE (id_loja, m)"""
    ).fetchall()
    estimates = {
        row[1:3]: row
        for row in reports.approx_distinct_buyers(spark, str(folder)).collect()
    }
    assert len(estimates) == len(exact_counts)
    for store_id, month, header_count, buyer_count in exact_counts:
        row = estimates[store_id, month]
        assert row.level == (
            "_".join(["store"] * bool(store_id) + ["month"] * bool(month)) or "total"
        )
        assert row.headers == header_count and abs(row.buyers - buyer_count) <= max(
            0.05 * buyer_count, 2
        )


def test_order_value_quantiles(spark, folder, exact):
    groups = exact.execute(
        """SELECT id_loja, year(data_pedido), list(valor_total ORDER BY valor_total)
           FROM typed_orders LEFT JOIN dim_seller USING (id_vendedor)
           WHERE data_pedido IS NOT NULL AND valor_total IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    estimates = {
        row[:2]: row
        for row in reports.approx_order_value_quantiles(spark, str(folder)).collect()
    }
    assert len(estimates) == len(groups)
    for store_id, year, values in groups:
        row = estimates[store_id, year]
        assert row.headers == len(values) and row.p50 <= row.p90 <= row.p99
        assert all(
            is_near_quantile(row[f"p{percentile}"], values, percentile / 100)
            for percentile in (50, 90, 99)
        )


def test_quantile_preserves_decimal_precision(feeds):
    input_feeds = feeds(pedidos=["1;;;1/1/2024;9999999999999999,99"])
    assert rows(
        estimate_order_value_quantiles(input_feeds, DerivedStar(input_feeds)), "p99"
    ) == [(Decimal("9999999999999999.99"),)]


def test_feed_profile(spark, folder, exact):
    column_values = exact.execute(
        "SELECT tabela, coluna, list(number ORDER BY number) FROM feed_numbers GROUP BY ALL"
    )
    profiles = {
        row[:2]: row
        for row in quality.approx_feed_profile(spark, str(folder)).collect()
    }
    for feed, column, values in column_values.fetchall():
        row = profiles.pop((feed, column))
        assert row[2:6] == (
            len(values),
            sum(value < 0 for value in values),
            values[0],
            values[-1],
        )
        assert abs(row.distinct_values - len(set(values))) <= max(
            0.05 * len(set(values)), 2
        )
        assert is_near_quantile(row.median, values, 0.5) and is_near_quantile(
            row.p99, values, 0.99
        )
    assert not profiles


def test_profile_of_columns_without_values(feeds):
    assert (
        lines(
            profile_numeric_columns(feeds(pedidos=["1;;;;x"])).drop("tabela", "coluna")
        )
        == ["0;0;;;0;;"] * 6
    )


def test_finds_hot_keys_when_cardinality_exceeds_tracking_limit(spark, feeds):
    product_id_sql = "CASE WHEN id % 3 = 0 THEN '07' WHEN id % 99 = 1 THEN '-8' WHEN id % 201 = 2 THEN '-9' ELSE id || '0' END"
    order_lines_df = spark.range(300_000).selectExpr(
        "'x' AS id_pedido", f"{product_id_sql} AS id_produto"
    )
    hot_keys = find_hot_keys({**feeds(), "itens_pedidos": order_lines_df}).collect()
    assert {row[:2] + (row.total_rows,) for row in hot_keys} == {
        ("itens_pedidos", "id_produto", 300_000)
    }
    assert {row.id: row.estimated_rows for row in hot_keys} == pytest.approx(
        {7: 100_000, -8: 3031}, abs=750
    )


def test_order_sample_is_uniform_and_consistent_across_feeds(feeds):
    ids = [*range(20_000), *range(40_000_000_000, 40_002_000_000, 100)]
    input_feeds = feeds(
        pedidos=[f"{n};;;;" for n in ids] + ["x;;;;"],
        entregas=[f"1; 0{n};;;" for n in ids[::-2]] * 2,
    )
    sample = sample_orders(input_feeds)
    sampled_ids = [int(raw_id) for raw_id in lines(sample["pedidos"], "id_pedido")]
    for id_range in (ids[:20_000], ids[20_000:]):
        assert abs(len(set(id_range) & set(sampled_ids)) - 200) <= 1 + 5 * math.sqrt(
            200
        )
    assert sorted(map(int, lines(sample["entregas"], "id_pedido"))) == sorted(
        [*set(sampled_ids) & set(ids[::-2])] * 2
    )


def test_audit_sample_lists_raw_rows_with_order_id(spark, folder, exact):
    sample = quality.order_audit_sample(spark, str(folder)).collect()
    sampled_ids = {row.id_pedido for row in sample}
    expected_header_ids = [
        order_id
        for (order_id,) in exact.execute(
            "SELECT id_pedido FROM typed_orders"
        ).fetchall()
        if order_id in sampled_ids
    ]
    assert (
        sorted(row.id_pedido for row in sample if row.tabela == "pedidos")
        == sorted(expected_header_ids)
        != []
    )
    assert all(
        row.id_pedido == int(row.c2 if row.tabela == "entregas" else row.c1)
        for row in sample
    )
