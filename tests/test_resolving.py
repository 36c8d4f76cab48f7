"""Tests for resolving a fact table's foreign keys to dimension attributes."""

from __future__ import annotations

import re

import pytest

from starmart.plans.presentation import tables as presentation
from starmart.plans.warehouse import tables as warehouse
from tests.support import get_final_plan, lines, settings


@pytest.fixture
def resolved(spark):
    def resolve(fact, small_dim_key, large_dim_key):
        dfs = {
            fact.name: spark.range(3).selectExpr(
                f"id AS {small_dim_key}", f"id AS {large_dim_key}"
            )
        }
        for fk_column, attribute, join_hint in (
            (small_dim_key, "caption", "broadcast"),
            (large_dim_key, "name", "merge"),
        ):
            dimension = fact.parents[fk_column]
            dfs[dimension.name] = (
                spark.range(2)
                .selectExpr(f"id AS {dimension.key}", f"string(id) AS {attribute}")
                .hint(join_hint)
            )
        dfs[fact.name] = dfs[fact.name].repartition(2)
        result = fact.resolve(dfs, f"{small_dim_key}.caption", f"{large_dim_key}.name")
        return re.findall(
            r"BroadcastHashJoin|SortMergeJoin", get_final_plan(result)
        ), lines(result)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield resolve


def test_warehouse_fact_joins_small_dimensions_after_shuffle_joins(resolved):
    joins, result = resolved(warehouse.FACT, "sk_faixa_etaria", "sk_produto")
    assert joins == ["BroadcastHashJoin", "SortMergeJoin"] and result == [
        ";",
        "0;0",
        "1;1",
    ]


def test_presentation_fact_joins_small_dimensions_after_shuffle_joins(resolved):
    joins, result = resolved(presentation.FACT, "id_fx_etaria", "id_cliente")
    assert joins == ["BroadcastHashJoin", "SortMergeJoin"] and result == [
        ";",
        "0;0",
        "1;1",
    ]
