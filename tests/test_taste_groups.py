"""Tests for clustering customers by product preference, using synthetic purchases."""

from __future__ import annotations

import re

from starmart.models import recommendations
from starmart.sources.scratch import materialize
from tests.support import get_final_plan, rows


def test_lifts_are_summed_after_shuffling_purchases_by_customer(spark, monkeypatch):
    plans = []

    def materialize_spy(df, label):
        plans.append(get_final_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    monkeypatch.setattr(recommendations, "_PRODUCTS_PER_ROW", 3)
    products_expr = "explode(if(id = 0, array(1L, 2L, 5L), if(id < 300, array(1L, 2L), array(3L, 4L)))) AS id_produto"
    clusters_df = recommendations._cluster_customers(
        spark.range(320).selectExpr("id AS id_cliente", products_expr)
    )
    assert rows(clusters_df.groupBy("taste", "products").count()) == [
        (1, 2, 299),
        (1, 3, 1),
        (3, 2, 20),
    ]
    upstream_operator_match = re.search(
        r"Exchange \w+\((\w+)|Join", plans[-1].partition("partial_sum(ln(")[2]
    )
    assert upstream_operator_match[1] == "id_cliente"
