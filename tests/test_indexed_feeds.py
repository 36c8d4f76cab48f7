"""Tests for joining large unstaged feeds using an order index."""

from __future__ import annotations

import pytest

from starmart.plans.staging import by_order
from starmart.plans.warehouse.sales import build_sales_lines
from tests.support import rows, settings, get_shuffle_metric
from tests.test_by_order import ORDER_LINES_TABLE, make_order_lines
from tests.test_scale import LARGE_INPUT_CONF, SKEWED_KEY_SQL, get_skew_join_flags


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(by_order, "_FEWEST_INDEXED_LINES", 0)
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def shipments(feeds):
    return feeds(
        pedidos=["0;1;1;1/1/2024;", "5000;1;1;1/1/2024;"],
        entregas=["1;0;2/1/2024;X;200", "2;5000;;X;7"],
    )


def test_each_row_is_shuffled_once(spark, shipments):
    input_feeds = {
        **shipments,
        ORDER_LINES_TABLE: make_order_lines(spark, 600, "id div 3"),
    }
    indexed_df = build_sales_lines(by_order.indexed(input_feeds))
    baseline_df = build_sales_lines(input_feeds)
    assert rows(indexed_df) == rows(baseline_df) and get_shuffle_metric(
        indexed_df
    ) == 604 < get_shuffle_metric(baseline_df)


def test_skewed_order_still_uses_skew_join(spark, shipments):
    result = build_sales_lines(
        by_order.indexed(
            {
                **shipments,
                ORDER_LINES_TABLE: make_order_lines(spark, 60_000, SKEWED_KEY_SQL),
            }
        )
    )
    assert sum(get_skew_join_flags(result)) == 2
    assert rows(result, "count(*)", "sum(valor_frete)") == [(20_001, 207)]
