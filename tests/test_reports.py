"""Tests for report edge cases that the sample data does not cover, using synthetic rows."""

from __future__ import annotations

from datetime import timedelta

from starmart.masterdata.history import build_city_history
from starmart.masterdata.moves import aggregate_sales_by_state_move
from starmart.plans.warehouse.star import DerivedStar
from starmart.reports import customers, logistics, products, sales
from tests.support import january_timestamp, lines

MASTER_DATA = {
    "cidades": ["1;A;SP", "2;B;RS", "3;C;AM"],
    "lojas": ["1;Centro;1;", "2;Bairro;1;"],
    "vendedores": ["1;Vera;1", "2;Vitor;1", "3;Vilma;1"],
    "clientes": ["1;Ana;;F;1", "2;Bruno;;M;1"],
    "produtos": [f"{product_id};Produto;;;" for product_id in range(1, 7)],
}


def test_rfm_ties_share_a_score_and_can_leave_gaps(feeds):
    customer_ids = [1, 2, 3, 4, 4, 5, 5, 5]
    scored = customers.compute_rfm_scores(
        feeds(
            pedidos=[
                f"{n};{customer_id};;01/12/2024;-1"
                for n, customer_id in enumerate(customer_ids)
            ]
        )
    )
    expected = ["1;1;1;3", "2;1;1;3", "3;1;1;3", "4;1;4;2", "5;1;5;1"]
    assert lines(scored, "id_cliente", "r_score", "f_score", "m_score") == expected


def test_abc_class_thresholds_are_inclusive(feeds):
    order_lines = ["1;1;1;80;", "1;2;1;15;", "1;3;1;2,5;", "1;4;1;2,5;", "1;5;-1;50;"]
    star = DerivedStar(
        feeds(**MASTER_DATA, pedidos=["1;1;;1/1/2024;"], itens_pedidos=order_lines)
    )
    assert lines(products.abc_classes(star).drop("net")) == [
        "1;1;80.00;A",
        "2;2;95.00;B",
        "3;3;97.50;C",
        "4;4;100.00;C",
        "5;;;none",
        "6;;;none",
    ]


def test_order_with_two_customers_counts_once_in_subtotal(feeds):
    star = DerivedStar(
        feeds(
            **MASTER_DATA,
            pedidos=["1;1;;1/1/2024;", "1;2;;1/1/2024;"],
            itens_pedidos=["1;1;1;10;"],
        )
    )
    by_sex = sales.customer_cube(star).filter("regiao = 'ALL' AND faixa_etaria = 'ALL'")
    assert lines(by_sex.drop("regiao", "faixa_etaria")) == [
        "ALL;2;1;2;20.00",
        "F;1;1;1;10.00",
        "M;1;1;1;10.00",
    ]


def test_rollup_returns_grand_total_for_empty_input(feeds):
    assert lines(sales.calendar_rollup(DerivedStar(feeds()))) == ["total;;;;;0;;;;;"]


def test_seller_share_is_null_when_store_net_sales_are_zero(feeds):
    orders = [f"{seller};1;{seller};1/1/2024;" for seller in (1, 2, 3)]
    star = DerivedStar(
        feeds(
            **MASTER_DATA,
            pedidos=orders,
            itens_pedidos=["1;1;1;5;", "2;1;1;5;", "3;1;-2;5;"],
        )
    )
    assert lines(
        sales.seller_ranking(star), "id_vendedor", "store_rank", "store_share"
    ) == ["1;1;", "2;1;", "3;3;"]


def test_order_is_in_transit_until_day_before_last_delivery(feeds):
    inputs = feeds(
        **MASTER_DATA,
        pedidos=["1;;1;1/1/2024;10", "2;;2;2/1/2024;", "3;;1;2/1/2024;7"],
        entregas=[";1;2/1/2024;;", ";1;9/1/2024;;", ";2;5/1/2024;;", ";3;2/1/2024;;"],
    )
    in_transit = lines(
        logistics.count_orders_in_transit(inputs, DerivedStar(inputs)),
        "id_loja",
        "day(data)",
        "open_orders",
    )
    assert in_transit == [
        "1;1;1",
        "1;2;2",
        "1;5;1",
        "1;9;0",
        "2;1;0",
        "2;2;0",
        "2;5;0",
        "2;9;0",
    ]


def test_freight_allocation_preserves_totals_after_rounding(feeds):
    order_lines = [
        "1;1;1;;",
        "1;2;1;;",
        "1;3;1;;",
        "1;4;-1;;",
        "2;1;1;;",
        "2;1;2;;",
        "2;2;1;;",
        "3;1;1;;",
    ]
    inputs = feeds(
        itens_pedidos=order_lines,
        entregas=["1;1;;;10", "1;1;;;10", "2;2;;;1", "3;2;;;3"],
    )
    expected = ["1;1;1;3.33", "1;2;1;3.34", "1;3;1;3.33", "2;1;3;3.00", "2;2;1;1.00"]
    assert lines(logistics.balanced_freight(inputs)) == expected


def test_unallocatable_freight_stays_at_order_level(feeds):
    max_amount = "9" * 16
    deliveries = ["1;1;;;7", "2;2;;;5", f"3;3;;;{max_amount}", f"4;3;;;{max_amount}"]
    inputs = feeds(itens_pedidos=["1;1;-1;;", "3;1;1;;"], entregas=deliveries)
    assert lines(logistics.balanced_freight(inputs)) == [
        "1;;;7.00",
        "2;;;5.00",
        "3;;;19999999999999998.00",
    ]


def test_city_change_takes_effect_at_first_midnight_at_or_after_it(feeds):
    city_changes = [
        (january_timestamp(2), "2"),
        (january_timestamp(2) + timedelta(microseconds=1), "1"),
        (january_timestamp(3) - timedelta(hours=1), "3"),
    ]
    inputs = feeds(
        **MASTER_DATA,
        pedidos=[f"{day};1;;{day}/1/2025;{day}" for day in (1, 2, 3)],
        clientes_recarga=[
            (n, changed_at, "1", "Ana", None, None, city)
            for n, (changed_at, city) in enumerate(city_changes)
        ],
    )
    result = aggregate_sales_by_state_move(
        inputs, DerivedStar(inputs), build_city_history(inputs)
    )
    assert lines(result, "uf_then", "uf_now", "order_value") == [
        "AM;AM;3.00",
        "RS;AM;2.00",
        "SP;AM;1.00",
    ]
