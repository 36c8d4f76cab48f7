"""Tests for reassigning the age bands of stored sales, with and without a shuffle."""

from __future__ import annotations

import pytest

from starmart.plans.warehouse import rebanding, tables
from starmart.sources.store import YEAR
from tests.support import rows, settings, get_shuffle_metric


@pytest.mark.parametrize(("most_blocks", "moved"), [(100, False), (1, True)])
def test_sales_are_shuffled_only_when_band_lookup_exceeds_broadcast_limit(
    spark, store, table, monkeypatch, most_blocks, moved
):
    monkeypatch.setattr(rebanding, "_MOST_BLOCKS", most_blocks)
    band_expr = "array(700, -2, NULL)[int(id % 3)] AS sk_faixa_etaria"
    key_expr = "int(id) AS sk_cliente"
    draft = store.draft()
    draft.replace(tables.AGE_BAND.name, table("sk_faixa_etaria int", [[700], [-2]]))
    draft.replace(
        tables.CUSTOMER.name, spark.range(300).selectExpr(key_expr, band_expr)
    )
    draft.replace(
        tables.FACT.name,
        spark.range(500).selectExpr(
            key_expr, "1 AS sk_faixa_etaria", f"2024 AS {YEAR}"
        ),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sales = rebanding._make_band_lookup(draft)(tables.FACT.name)
        assert bool(get_shuffle_metric(sales)) == moved
    assert rows(sales) == [
        (n, (700, -2, None)[n % 3] if n < 300 else None, 2024) for n in range(500)
    ]
