"""Tests for deduplicating order headers when only a few order IDs are duplicated."""

from __future__ import annotations

from starmart.plans.staging.typed import validate_orders
from tests.support import lines, rows, get_shuffle_metric


def test_only_headers_with_duplicate_order_ids_are_shuffled(feeds):
    headers = [
        *(f"{order_id};1;;5/1/2024;1,50" for order_id in range(2000)),
        "007;1;;05/01/2024;1.5",
        "8;2;;5/1/2024;1,50",
    ]
    orders = validate_orders(feeds(pedidos=headers)["pedidos"])
    assert rows(orders.accepted, "id_pedido") == [
        (order_id,) for order_id in range(2000) if order_id != 8
    ]
    assert lines(orders.quarantined(), "id_pedido", "id_cliente") == ["8;1", "8;2"]
    assert (
        get_shuffle_metric(orders.accepted) + get_shuffle_metric(orders.quarantined())
        < 30
    )
